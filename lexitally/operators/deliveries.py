"""Data quality checks on delivered lines: duplicates, name collisions and unreported documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
    zeroifnull,
)

from lexitally.functions.timestamps import is_late_arrival, utc_date
from lexitally.operators.counting import count_hits, count_hits_with_oov
from lexitally.operators.joins import prefilter_by_keys, salted_join
from lexitally.storage.scratch import store
from lexitally.vocabulary import Vocabulary

LINE_KEY = ["file_id", "byte_offset"]


def arrival_order() -> Column:
    """Return a sort key for a line's deliveries: arrival time, then write time with nulls last."""
    return struct(
        "arrived_at", col("written_at").isNull().alias("undated"), "written_at"
    )


def classify_deliveries(lines: DataFrame) -> DataFrame:
    """Add each row's arrival ``day`` and rejection ``reason``, which is null for accepted rows.

    Rows with null text are rejected as ``no_text``. Among the other rows with the same file and
    byte offset, the earliest by arrival time, then write time, is accepted and the duplicates are
    rejected as ``repeat``.

    Args:
        lines: Delivered lines with a unique ``row_id``, the tiebreaker for exact duplicates.
    """
    has_text = col("text").isNotNull()
    precedence = struct(arrival_order(), "row_id")
    key_stats = lines.groupBy(LINE_KEY).agg(
        count("*").alias("deliveries"),
        F.min(when(has_text, precedence)).getField("row_id").alias("accepted"),
    )
    duplicate_keys = store(key_stats.filter(col("deliveries") > 1))
    joined = salted_join(
        lines,
        duplicate_keys,
        LINE_KEY,
        fact_rows="deliveries",
        spread_by="row_id",
        how="left",
    )
    reason = when(~has_text, "no_text").when(col("accepted") != col("row_id"), "repeat")
    return joined.select(
        *lines.drop("row_id").columns,
        reason.alias("reason"),
        utc_date("arrived_at").alias("day")
    )


def summarize_daily_deliveries(classified: DataFrame) -> DataFrame:
    """Count the rows received per arrival day, in total and by outcome."""
    is_loaded = col("reason").isNull()
    return classified.groupBy("day").agg(
        count("*").alias("received"),
        count_if(is_loaded).alias("loaded"),
        count_if(col("reason") == "no_text").alias("no_text"),
        count_if(col("reason") == "repeat").alias("repeats"),
        count_if(is_loaded & is_late_arrival()).alias("late"),
        count_if(is_loaded & col("written_at").isNull()).alias("undated"),
    )


def find_name_collisions(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return document names shared by multiple files, each with the file that has the most hits."""
    files_per_doc = lines.groupBy("doc").agg(
        count_distinct("file_id").alias("files"),
        count_distinct("folder").alias("folders"),
        F.min("file_id").alias("first_file_id"),
    )
    collisions = store(files_per_doc.filter(col("files") > 1))
    counts = count_hits(
        prefilter_by_keys(lines, collisions.select("doc")),
        vocabulary,
        ["doc", "file_id"],
    )
    file_hits = counts.groupBy("doc", "file_id").agg(F.sum("cnt").alias("hits"))
    doc_hits = file_hits.groupBy("doc").agg(
        F.sum("hits").alias("hits"),
        F.min(struct(-col("hits"), "file_id", "hits")).alias("top"),
    )
    return collisions.join(doc_hits, "doc", "left").select(
        "doc",
        "files",
        "folders",
        zeroifnull("hits").alias("hits"),
        coalesce("top.file_id", "first_file_id").alias("top_file_id"),
        zeroifnull("top.hits").alias("top_file_hits"),
    )


def find_unreported_documents(
    lines: DataFrame, catalog: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return delivered or catalogued documents without hits, with the first matching ``reason``."""
    line_counts = lines.groupBy("doc").agg(
        count("*").alias("lines"), count("text").alias("texts")
    )
    token_counts = (
        count_hits_with_oov(lines, vocabulary)
        .groupBy("doc")
        .agg(F.sum("cnt").alias("tokens"), count("word").alias("words_hit"))
    )
    all_docs = (
        line_counts.join(token_counts, "doc")
        .join(catalog.select("doc"), "doc", "full")
        .fillna(0)
    )
    reason = (
        when(col("lines") == 0, "no_lines")
        .when(col("texts") == 0, "no_text")
        .when(col("tokens") == 0, "no_tokens")
        .otherwise("no_hits")
    )
    unreported = all_docs.filter(col("words_hit") == 0)
    return unreported.select("doc", reason.alias("reason"), "lines", "tokens")
