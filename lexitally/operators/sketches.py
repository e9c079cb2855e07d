"""Approximate statistics using sketches whose size is bounded regardless of input size."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from lexitally.functions.timestamps import utc_date
from lexitally.operators import counting
from lexitally.vocabulary import Vocabulary

# 2^15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_PRECISION = 15

# Each count-min row overestimates by more than 0.001% of all tokens with probability below 1/5,
# so the minimum of five rows does so for under 0.03% of the words.
COUNT_MIN_WIDTH = 1 << 19
COUNT_MIN_DEPTH = 5

# Enough counters to bound the frequent-items error to 0.006% of the tokens seen.
FREQUENT_WORD_COUNTERS = 49_000
_MERGE_FAN_IN = 512

_QUANTILE_ACCURACY = 5_000


def distinct_word_sketches(lines: DataFrame) -> DataFrame:
    """Count ``tokens`` and build a HyperLogLog ``sketch`` of words per folder and arrival day."""
    group_cols = ["folder", "day"]
    words = counting.tokenize(
        lines.withColumn("day", utc_date("arrived_at")), group_cols
    )
    sketch = hll_sketch_agg("word", DISTINCT_PRECISION)
    return words.groupBy(group_cols).agg(
        count("*").alias("tokens"), sketch.alias("sketch")
    )


def estimate_distinct_words(sketches: DataFrame) -> DataFrame:
    """Estimate distinct words over the cube of folder and day. Rolled-up dimensions are null.

    Sketches from separate runs can be unioned beforehand.
    """
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    totals = sketches.cube("folder", "day").agg(
        F.sum("tokens").alias("tokens"), estimate.alias("distinct_words")
    )
    return totals.filter(col("tokens") > 0)


def find_frequent_words(lines: DataFrame, min_share: float = 0.0009) -> DataFrame:
    """Return the words whose ``estimate`` is at least ``min_share`` of their folder's tokens.

    The default threshold returns every word above 0.1% and none below 0.08%. Partial sketches are
    merged in two stages, so no single task has to merge all of a large folder's sketches.
    """
    top_k = math.ceil(2 / min_share)
    sketches = (
        counting.tokenize(lines, ["folder"])
        .withColumn("branch", floor(spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("folder", "branch")
        .agg(
            count("*").alias("tokens"),
            expr(f"approx_top_k_accumulate(word, {FREQUENT_WORD_COUNTERS})").alias(
                "summary"
            ),
        )
        .groupBy("folder")
        .agg(
            F.sum("tokens").alias("tokens"),
            expr(f"approx_top_k_combine(summary, {FREQUENT_WORD_COUNTERS})").alias(
                "summary"
            ),
        )
    )
    top_words = inline(expr(f"approx_top_k_estimate(summary, {top_k})"))
    words = sketches.select("folder", "tokens", top_words.alias("word", "estimate"))
    return words.filter(col("estimate") >= min_share * col("tokens")).drop("tokens")


def build_count_min_sketch(lines: DataFrame) -> DataFrame:
    """Build a count-min sketch of all tokens (Cormode and Muthukrishnan, 2005).

    Only non-zero cells are returned. To merge sketches of separate runs, sum ``cnt`` per ``cell``.
    """
    cells = counting.count_words(lines, []).select(_explode_sketch_cells("word"), "cnt")
    return cells.groupBy("cell").agg(F.sum("cnt").alias("cnt"))


def estimate_counts(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Add an ``estimate`` for each ``word`` that never undercounts. Rows must be distinct."""
    cells = words.select("*", _explode_sketch_cells("word")).join(
        sketch, "cell", "left"
    )
    return cells.groupBy(words.columns).agg(F.min(zeroifnull("cnt")).alias("estimate"))


def estimate_rate_quantiles(
    lines: DataFrame,
    vocabulary: Vocabulary,
    percentiles: tuple[int, ...] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of each word's ``rate`` across the documents that contain it."""
    doc_length = F.sum("cnt").over(Window.partitionBy("doc"))
    rates = (
        counting.count_hits_with_oov(lines, vocabulary)
        .withColumn("rate", try_divide("cnt", doc_length))
        .filter(col("word").isNotNull())
    )
    quantiles = percentile_approx(
        "rate", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    word_stats = rates.groupBy("word").agg(
        count("*").alias("docs"), quantiles.alias("rate")
    )
    exploded_quantiles = inline(
        arrays_zip(lit(list(percentiles)).alias("percent"), "rate")
    )
    return word_stats.select("word", "docs", exploded_quantiles).select(
        "word", "percent", "docs", "rate"
    )


def sampled_word_totals(
    lines: DataFrame, vocabulary: Vocabulary, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each word's total and its standard error from a random sample of the lines.

    Args:
        lines: Lines with a unique ``row_id``. Sampling is based on its hash, so it is deterministic
            across clusters and retries.
        sampling_factor: The inverse of the probability that a line is sampled.
    """
    sample = lines.filter(
        pmod(xxhash64("row_id", lit(seed)), lit(sampling_factor)) == 0
    )
    variance = sampling_factor * (sampling_factor - 1) * F.sum(F.pow("cnt", 2))
    estimates = (
        counting.count_hits(sample, vocabulary, ["row_id"])
        .groupBy("word")
        .agg(
            (sampling_factor * F.sum("cnt")).alias("estimate"),
            sqrt(variance).alias("std_error"),
        )
    )
    return vocabulary.table.join(estimates, "word", "left").fillna(0)


def _explode_sketch_cells(word_col: str) -> Column:
    cells = (
        pmod(xxhash64(lit(row), word_col), lit(COUNT_MIN_WIDTH)) + row * COUNT_MIN_WIDTH
        for row in range(COUNT_MIN_DEPTH)
    )
    return explode(array(*cells)).alias("cell")
