"""Detect the point in each file where the distribution of vocabulary words changes most.

A split point's score is the likelihood-ratio statistic comparing separate word distributions on
either side with a single distribution for the whole file. It is a sum of one term per word, minus
the same term for all hits combined. A line only affects the terms of the words it contains, so one
cumulative sum of those deltas scores every split point, in time independent of vocabulary size.

Files are partitioned into blocks by byte offset, and only block totals carry over between blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, lit, log

from lexitally.operators.counting import count_hits
from lexitally.operators.joins import salted_join
from lexitally.operators.ordering import rounded_desc, top_n_per_group
from lexitally.session import get_shuffle_partitions
from lexitally.storage.scratch import store
from lexitally.vocabulary import Vocabulary

BLOCK_BYTES = 16 << 20
SCORE_DECIMALS = 4

# Terms are integer multiples of this fraction of a file's hit count. Their deltas sum exactly, so
# scores accumulate no rounding error from earlier lines and do not depend on block boundaries.
_FIXED_POINT_UNIT = 2.0**-60
_BLOCK_KEY = ["file_id", "block"]


def detect_change_points(
    lines: DataFrame, vocabulary: Vocabulary, min_hits: int = 50
) -> DataFrame:
    """Return each file's highest-scoring split point from :func:`score_split_points`.

    Scores are compared to four decimal places, with ties broken by the lowest byte offset.
    """
    split_points = score_split_points(lines, vocabulary, min_hits)
    order = [rounded_desc("score", SCORE_DECIMALS), "byte_offset"]
    return top_n_per_group(split_points, ["file_id"], order, 1).drop("rank")


def score_split_points(
    lines: DataFrame, vocabulary: Vocabulary, min_hits: int
) -> DataFrame:
    """Score every line offset that has a hit and at least ``min_hits`` hits on each side.

    Lines are deduplicated by offset and text within each file. The result has ``file_id``,
    ``byte_offset``, ``hits_before``, ``hits_after`` (including the line at the offset) and ``score``.
    """
    line_key = ["file_id", "byte_offset"]
    block_index = expr(f"byte_offset div {BLOCK_BYTES}")
    distinct_lines = lines.select(*line_key, "text").distinct()
    hits = store(count_hits(distinct_lines, vocabulary, line_key)).withColumn(
        "block", block_index
    )
    word_counts = store(_count_words_by_block(hits, 2 * min_hits))
    blocks = word_counts.groupBy(*_BLOCK_KEY, "hits").agg(*_segment_aggregates())
    blocks = blocks.select(
        *_BLOCK_KEY, "hits", *_exclusive_prefix_sums(["file_id"], "block")
    )
    blocks = blocks.toDF(*_BLOCK_KEY, "hits", "earlier_hits", "earlier_terms")

    # Seed each word's running count in a block with one row holding its hits from earlier blocks.
    seed_rows = word_counts.select(
        *_BLOCK_KEY, "word", (col("seen") - col("cnt")).alias("cnt"), "total"
    )
    seeded_hits = hits.unionByName(seed_rows, allowMissingColumns=True)
    seeded_hits = seeded_hits.repartition(
        get_shuffle_partitions(lines.sparkSession), *_BLOCK_KEY
    ).join(blocks, _BLOCK_KEY)
    word_window = _running_window(
        [*_BLOCK_KEY, "word"], "byte_offset", Window.currentRow
    )
    running_cols = {
        "seen": F.sum("cnt").over(word_window),
        "total": F.max("total").over(word_window),
    }
    seeded_hits = seeded_hits.withColumns(running_cols).filter(
        col("byte_offset").isNotNull()
    )
    split_points = seeded_hits.groupBy(*blocks.columns, "byte_offset").agg(
        *_segment_aggregates()
    )

    prefix_hits, prefix_terms = _exclusive_prefix_sums(_BLOCK_KEY, "byte_offset")
    hits_before = col("earlier_hits") + prefix_hits
    total_hits = col("hits")
    log_ratio = (
        col("earlier_terms")
        + prefix_terms
        - _log_likelihood_term(hits_before, total_hits)
    )
    scored = split_points.select(
        *line_key,
        hits_before.alias("hits_before"),
        (total_hits - hits_before).alias("hits_after"),
        (greatest(log_ratio, lit(0)) * _FIXED_POINT_UNIT * 2 * total_hits).alias(
            "score"
        ),
    )
    return scored.filter(least("hits_before", "hits_after") >= min_hits)


def _count_words_by_block(hits: DataFrame, min_file_hits: int) -> DataFrame:
    """Count each word per block, for files with at least ``min_file_hits`` hits.

    ``cnt`` is the word's count in the block, ``seen`` its cumulative count through that block and
    ``total`` its count in the file. ``hits`` is the file's total across all words.
    """
    block_counts = hits.groupBy(*_BLOCK_KEY, "word").agg(F.sum("cnt").alias("cnt"))
    frame_ends = {"seen": Window.currentRow, "total": Window.unboundedFollowing}
    windows = {
        name: _running_window(["file_id", "word"], "block", end)
        for name, end in frame_ends.items()
    }
    word_counts = store(
        block_counts.withColumns(
            {name: F.sum("cnt").over(windows[name]) for name in frame_ends}
        )
    )
    file_totals = word_counts.groupBy("file_id").agg(
        F.sum("cnt").alias("hits"), count("*").alias("rows")
    )
    file_totals = store(file_totals.filter(col("hits") >= min_file_hits))
    return salted_join(
        word_counts, file_totals, ["file_id"], fact_rows="rows", spread_by="block"
    )


def _segment_aggregates() -> list[Column]:
    """Return aggregates for a block or line: hit count (``cnt``) and log-likelihood delta (``change``)."""
    running_count = col("seen")
    total = col("total")
    delta = _log_likelihood_term(running_count, total) - _log_likelihood_term(
        running_count - col("cnt"), total
    )
    return [F.sum("cnt").alias("cnt"), F.sum(delta).alias("change")]


def _exclusive_prefix_sums(partition_cols: list[str], order: str) -> list[Column]:
    preceding_window = _running_window(partition_cols, order, -1)
    return [
        coalesce(F.sum(name).over(preceding_window), lit(0))
        for name in ("cnt", "change")
    ]


def _log_likelihood_term(hits_before: Column, total: Column) -> Column:
    """Return the log-likelihood of dividing ``total`` hits across a split, in fixed-point units."""
    left, right = (
        n * log(greatest(n, lit(1)) / total) for n in (hits_before, total - hits_before)
    )
    return ((left + right) / col("hits") / _FIXED_POINT_UNIT).cast("long")


def _running_window(partition_cols: list[str], order: str, end: int) -> WindowSpec:
    return (
        Window.partitionBy(partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, end)
    )
