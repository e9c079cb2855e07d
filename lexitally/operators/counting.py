"""Tokenization, word counts, and per-document and per-word aggregations of those counts.

Counting always groups by key *and* word, and Spark applies map-side partial aggregation, so a
document that holds a third of the text is distributed across the cluster like any other. Functions
that collect a document's counts into one row expect vocabulary counts, which bounds the row size.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from lexitally.functions.terms import collect_ranked_terms
from lexitally.functions.text import normalized, tokens
from lexitally.session import parallel_tasks
from lexitally.vocabulary import Vocabulary

BY_DOCUMENT = ("doc",)
COUNTS_SCHEMA = "doc string, word string, cnt bigint"
LINES_PER_TASK = 200_000
COUNTS_PER_TASK = 1_000_000


def normalize_text(lines: DataFrame) -> DataFrame:
    """Lowercase ``text`` and replace non-token characters with whitespace."""
    return lines.withColumn("text", normalized("text"))


def tokenize(lines: DataFrame, keep_cols: Sequence[str] = BY_DOCUMENT) -> DataFrame:
    """Return one row per token, with ``keep_cols`` and ``word``."""
    return lines.select(*keep_cols, explode(tokens("text")).alias("word"))


def tokenize_with_positions(
    lines: DataFrame, keep_cols: Sequence[str] = BY_DOCUMENT
) -> DataFrame:
    """Like :func:`tokenize`, but add the token's 1-based position in its line as ``pos``."""
    exploded = lines.select(*keep_cols, posexplode(tokens("text")).alias("pos", "word"))
    return exploded.withColumn("pos", col("pos") + 1)


def count_words(lines: DataFrame, by: Sequence[str] = BY_DOCUMENT) -> DataFrame:
    """Count the occurrences of each token per group, as ``word`` and ``cnt``.

    The number of (document, word) pairs grows with the input. Large tables are therefore
    pre-aggregated per batch, then shuffled to one partition per ``LINES_PER_TASK`` rows, so task
    memory depends on neither the file split size nor the session's shuffle partition count.
    """
    counts = _count_tokens(lines, by)
    if "doc" not in by or lines.isStreaming:
        return counts
    num_partitions = estimate_num_partitions(lines, LINES_PER_TASK)
    if not num_partitions:
        return counts
    partial_counts = lines.select(*by, tokens("text").alias("word")).mapInArrow(
        _count_batches, counts.schema
    )
    return (
        partial_counts.repartition(num_partitions, *by, "word")
        .groupBy(*by, "word")
        .agg(F.sum("cnt").alias("cnt"))
    )


def count_hits(
    lines: DataFrame, vocabulary: Vocabulary, by: Sequence[str] = BY_DOCUMENT
) -> DataFrame:
    """Count the occurrences of each vocabulary word per group.

    For an inline vocabulary, Spark pushes the filter below the aggregation. Any other vocabulary
    is joined to the counts, which are far fewer and less skewed than the tokens.
    """
    count_fn = _count_tokens if vocabulary.is_inline else count_words
    return vocabulary.keep(count_fn(lines, by))


def count_hits_with_oov(
    lines: DataFrame, vocabulary: Vocabulary, by: Sequence[str] = BY_DOCUMENT
) -> DataFrame:
    """Like :func:`count_hits`, but count out-of-vocabulary tokens under a null word.

    This gives both hits and token totals in one pass. A group without tokens has one row, with a
    count of 0.
    """
    words = lines.select(*by, explode_outer(tokens("text")).alias("word"))
    matched_word = when(col("is_hit"), col("word"))
    total = count("word")
    if not vocabulary.is_inline:
        # Aggregate before the vocabulary join, as raw tokens are far more skewed than counts.
        words = words.groupBy(*by, "word").agg(total.alias("cnt"))
        total = F.sum("cnt")
    counts = vocabulary.mark(words).groupBy(*by, matched_word.alias("hit")).agg(total)
    return counts.toDF(*by, "word", "cnt")


def estimate_num_partitions(table: DataFrame, rows_per_partition: int) -> int:
    """Return the partition count for a materialized table, or 0 if one per core is enough."""
    num_partitions = math.ceil(table.count() / rows_per_partition)
    return num_partitions if num_partitions > parallel_tasks(table.sparkSession) else 0


def repartition_and_group(counts: DataFrame, *key: str, tasks: int = 0) -> GroupedData:
    """Repartition and group counts by key, for an aggregation that builds an array.

    An input partition holds only one or two counts per key, so map-side aggregation would save
    nothing and cost a sort and a serialization per row. After the shuffle a partition holds all
    counts for its keys, so for unfiltered word counts ``tasks`` must scale with the input. Pass 0
    to use the session's partition count.
    """
    return counts.repartition(*([tasks] if tasks else []), *key).groupBy(*key)


def rank_terms(counts: DataFrame) -> DataFrame:
    """Add each word's 1-based ``rank`` in its document, by descending count, then word."""
    window = Window.partitionBy("doc").orderBy(desc("cnt"), "word")
    return counts.withColumn("rank", row_number().over(window))


def build_count_vectors(counts: DataFrame) -> DataFrame:
    """Return each document's non-zero ``counts`` in alphabetical word order, without labels."""
    terms = sort_array(collect_list(struct("word", "cnt")))
    return repartition_and_group(counts, "doc").agg(
        terms.getField("cnt").alias("counts")
    )


def build_term_maps(counts: DataFrame) -> DataFrame:
    """Return each document's ``terms`` as a word-to-count map, with its size and total count."""
    return repartition_and_group(counts, "doc").agg(
        map_from_entries(sort_array(collect_list(struct("word", "cnt")))).alias(
            "terms"
        ),
        count("*").cast("int").alias("n_terms"),
        F.sum("cnt").alias("hits"),
    )


def rank_document_terms(
    counts: DataFrame, by: Sequence[str] = BY_DOCUMENT
) -> DataFrame:
    """Return each document's ``terms`` as an array sorted by descending count, then word."""
    return repartition_and_group(counts, *by).agg(collect_ranked_terms().alias("terms"))


def max_term_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each word's maximum count in any single document."""
    return counts.groupBy(*by, "word").agg(F.max("cnt").alias("cnt"))


def rank_corpus_terms(max_counts: DataFrame) -> DataFrame:
    """Collect the maximum counts into exactly one row of ranked ``terms``, even for empty input."""
    return max_counts.agg(collect_ranked_terms().alias("terms"))


def word_totals(counts: DataFrame) -> DataFrame:
    """Return each word's corpus frequency as ``total`` and document frequency as ``docs``."""
    return counts.groupBy("word").agg(
        F.sum("cnt").alias("total"), count("*").alias("docs")
    )


def document_totals(counts: DataFrame) -> DataFrame:
    """Return the number of ``tokens`` and ``distinct_words`` in each document."""
    return counts.groupBy("doc").agg(
        F.sum("cnt").alias("tokens"), count("*").alias("distinct_words")
    )


def _count_tokens(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    return tokenize(lines, by).groupBy(*by, "word").agg(count("*").alias("cnt"))


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = pa.table(batch.drop_columns("word")).take(
            batch["word"].value_parent_indices()
        )
        pairs = group_keys.append_column("word", batch["word"].flatten())
        counts = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "cnt"}).to_batches()
