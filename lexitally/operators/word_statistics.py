"""Corpus-level word frequency and dispersion statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping,
    grouping_id,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    try_divide,
    when,
)

from lexitally.functions.timestamps import utc_date
from lexitally.operators import counting
from lexitally.operators.ordering import SortedRows, add_row_numbers, top_n_per_group
from lexitally.operators.vectors import with_document_columns, with_word_columns
from lexitally.storage.scratch import checkpoint, store
from lexitally.vocabulary import Vocabulary


def per_million(count: Column, tokens: Column) -> Column:
    """Return the frequency per million tokens, or null if there are no tokens."""
    return try_divide(count * 1e6, tokens)


def corpus_word_totals(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute each vocabulary word's total count and per-document maximum.

    The report's "Total" line shows the maximum, not the sum.
    """
    word_stats = checkpoint(
        counting.count_hits_with_oov(lines, vocabulary)
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("total"),
            F.count("*").alias("docs"),
            F.max("cnt").alias("max_cnt"),
        )
    )
    total_tokens = word_stats.agg(F.sum("total")).scalar()
    vocab_stats = vocabulary.table.join(word_stats, "word", "left").fillna(0)
    return vocab_stats.withColumn(
        "per_million", per_million(col("total"), total_tokens)
    )


def top_documents_per_word(
    lines: DataFrame, vocabulary: Vocabulary, limit: int = 10
) -> DataFrame:
    """Return each word's top documents by count, with their ``share`` of its occurrences."""
    counts = counting.count_hits(lines, vocabulary)
    top_docs = top_n_per_group(counts, ["word"], [desc("cnt"), "doc"], limit)
    return vocabulary.attach(top_docs, counting.word_totals(counts)).select(
        "word", "rank", "doc", "cnt", (col("cnt") / col("total")).alias("share")
    )


def get_most_frequent_words(totals: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top words by ``cnt`` with their ``rank``, breaking ties by word.

    ``totals`` must have one row per ``word``.
    """
    top_words = totals.orderBy(desc("cnt"), "word").limit(limit)
    ranked = counting.rank_corpus_terms(top_words).select(
        posexplode("terms").alias("pos", "term")
    )
    return ranked.select((col("pos") + 1).alias("rank"), "term.*")


def word_frequency_list(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return every word with its frequency ``rank`` and cumulative share of all tokens."""
    word_counts = counting.word_totals(counting.count_words(lines)).withColumnRenamed(
        "total", "cnt"
    )
    ordered = SortedRows(word_counts, [desc("cnt"), "word"])
    share = ordered.running_sum("cnt") / ordered.rows.agg(F.sum("cnt")).scalar()
    ranked = ordered.rows.select(
        *word_counts.columns,
        ordered.row_number().alias("rank"),
        share.alias("cumulative_share")
    )
    return vocabulary.mark(ranked, "in_vocabulary")


def compute_word_count_histogram(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute a histogram of per-document counts for each word, including a zero bin.

    Zero counts are never materialized: their bin is derived by subtraction from the total number
    of documents. Each window partition holds a word's distinct counts, so its size is bounded by
    the square root of twice the word's occurrences.
    """
    total_docs = lines.agg(count_distinct("doc")).scalar()
    nonzero_bins = counting.count_hits(lines, vocabulary).groupBy("word", "cnt").count()
    zero_bins = vocabulary.table.withColumns({"cnt": lit(0), "count": lit(0)})
    count_desc_window = Window.partitionBy("word").orderBy(desc("cnt"))
    bins = nonzero_bins.unionByName(zero_bins).withColumn(
        "above", F.sum("count").over(count_desc_window) - col("count")
    )
    cumulative_docs = total_docs - col("above")
    return bins.select(
        "word",
        "cnt",
        when(col("cnt") == 0, cumulative_docs).otherwise(col("count")).alias("docs"),
        try_divide(cumulative_docs, total_docs).alias("cumulative_share"),
    ).filter(col("docs") > 0)


def compute_word_dispersion(lines: DataFrame) -> DataFrame:
    """Compute each word's deviation of proportions (Gries, 2008).

    The score is 0 for an evenly distributed word and near 1 for a highly concentrated one. The
    observed and expected proportions each sum to 1, so half the sum of their absolute differences
    equals the sum of the positive ones. Documents without the word can therefore be skipped.
    """
    counts = store(counting.count_words(lines))
    doc_totals = store(counting.document_totals(counts))
    word_totals = store(counting.word_totals(counts))
    total_tokens = doc_totals.agg(F.sum("tokens")).scalar()
    excess = col("cnt") / col("total") - col("tokens") / total_tokens
    joined = with_word_columns(with_document_columns(counts, doc_totals), word_totals)
    return (
        joined.withColumn("excess", greatest(excess, lit(0.0)))
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("docs"),
            F.sum("excess").alias("deviation"),
        )
    )


def build_frequency_cube(
    lines: DataFrame, catalog: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build a cube of word counts over folder, genre and decade.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for folder, 2 for genre and 1 for decade.
    A document has one genre and decade but may span folders. Rolling up folders first leaves one
    row per document in each cell, so the remaining aggregation needs no distinct count.
    """
    decade = col("pub_year") - pmod("pub_year", lit(10))
    labels = catalog.select("doc", "genre", decade.alias("decade"))
    doc_counts = (
        counting.count_hits(lines, vocabulary, ["doc", "folder"])
        .groupingSets(
            [["doc", "word", "folder"], ["doc", "word"]], "doc", "word", "folder"
        )
        .agg(grouping("folder").alias("all_folders"), F.sum("cnt").alias("hits"))
    )
    base_keys = ["all_folders", "folder", "word"]
    grouping_sets = [
        [*base_keys, *dims] for dims in (["genre", "decade"], ["genre"], ["decade"], [])
    ]
    cube = (
        doc_counts.join(labels, "doc", "left")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grouping_id().alias("label_level"),
            F.sum("hits").alias("cnt"),
            F.count("*").alias("docs"),
            F.max("hits").alias("max_cnt"),
        )
    )
    level = (4 * col("all_folders") + col("label_level")).cast("int").alias("level")
    return cube.select(
        level, "folder", "genre", "decade", "word", "cnt", "docs", "max_cnt"
    )


def compute_word_trends_by_year(
    lines: DataFrame, catalog: DataFrame, vocabulary: Vocabulary, radius: int = 2
) -> DataFrame:
    """Compute word frequencies per publication year, raw and smoothed over +/- ``radius`` years."""
    doc_years = catalog.filter(col("pub_year").isNotNull()).select("doc", "pub_year")
    counts = checkpoint(
        counting.count_hits_with_oov(lines, vocabulary)
        .join(doc_years, "doc")
        .groupBy("pub_year", "word")
        .agg(F.sum("cnt").alias("cnt"))
    )
    totals = (
        counts.groupBy("pub_year")
        .agg(F.sum("cnt").alias("tokens"))
        .filter(col("tokens") > 0)
    )
    all_years = totals.agg(collect_list(struct("pub_year", "tokens"))).scalar()
    word_years = vocabulary.table.withColumn("years", all_years).select(
        "word", inline("years")
    )
    window = Window.partitionBy("word").orderBy(col("pub_year").cast("bigint"))
    window = window.rangeBetween(-radius, radius)
    smoothed = per_million(F.sum("cnt").over(window), F.sum("tokens").over(window))
    return (
        word_years.join(counts, ["word", "pub_year"], "left")
        .fillna(0, "cnt")
        .withColumn("per_million", per_million(col("cnt"), col("tokens")))
        .withColumn("smoothed", smoothed)
        .drop("tokens")
    )


def fit_zipf(texts: DataFrame, group_col: str) -> DataFrame:
    """Fit a least-squares regression of log count on log rank over each group's distinct words."""
    counts = counting.count_words(texts, [group_col])
    ranked = add_row_numbers(counts, [desc("cnt"), "word"], "rank", within=[group_col])
    y, x = log("cnt"), log("rank")
    has_variance = F.max("cnt") > F.min("cnt")
    fits = ranked.groupBy(group_col).agg(
        F.sum("cnt").alias("tokens"),
        F.count("*").alias("distinct_words"),
        when(has_variance, regr_slope(y, x)).otherwise(0.0).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
        when(has_variance, regr_r2(y, x)).alias("r_squared"),
    )
    return fits.filter(col("distinct_words") >= 2)


def compute_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Count tokens, distinct words and new words per ``written_at`` date, with running totals.

    Both windows hold at most one row per calendar day in each partition, regardless of corpus size.
    """
    dated = lines.filter(col("written_at").isNotNull()).withColumn(
        "day", utc_date("written_at")
    )
    daily_stats = (
        counting.count_words(dated, ["day"])
        .withColumn("first_day", F.min("day").over(Window.partitionBy("word")))
        .groupBy("day")
        .agg(
            F.sum("cnt").alias("tokens"),
            F.count("*").alias("distinct_words"),
            count_if(col("day") == col("first_day")).alias("new_words"),
        )
    )
    cumulative_window = Window.orderBy("day")
    return daily_stats.select(
        "*",
        F.sum("tokens").over(cumulative_window).alias("tokens_so_far"),
        F.sum("new_words").over(cumulative_window).alias("words_so_far"),
    )
