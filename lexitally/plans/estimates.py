"""Approximate jobs that use fixed-size sketches or sampling, with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import sketches
from lexitally.operators.word_lists import get_valid_entries
from lexitally.sources.tables import Tables
from lexitally.storage.scratch import store


def approx_distinct_words(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per folder and day, then estimate distinct word counts with subtotals.

    Returns one row per ``folder`` and arrival ``day``, with either or both null in total rows.
    ``tokens`` is exact, and the error of ``distinct_words`` is well below 5%.
    """
    stored_sketches = store(
        sketches.distinct_word_sketches(Tables(spark, tables_dir).lines), output
    )
    return sketches.estimate_distinct_words(stored_sketches)


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each folder's frequent words (heavy hitters) as vocabulary candidates.

    Includes every word with at least 0.1% of a folder's tokens, and none below 0.08%. Returns one
    row per ``folder`` and ``word``, with an ``estimate`` accurate to within 0.01% of those tokens.
    """
    return sketches.find_frequent_words(Tables(spark, tables_dir).lines)


def approx_word_lookup(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write a count-min sketch of all words, then estimate the counts of word list entries.

    Returns one row per ``list_name`` and valid ``word``. The ``estimate`` never undercounts, and
    very rarely overcounts by more than 0.001% of all tokens.
    """
    tables = Tables(spark, tables_dir)
    stored_sketch = store(sketches.build_count_min_sketch(tables.lines), output)
    return sketches.estimate_counts(
        stored_sketch, get_valid_entries(tables.read("word_lists"))
    )


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate percentiles of each vocabulary word's per-document rate.

    Returns one row per ``word`` and ``percent`` (10, 50, 90 and 99), with the number of ``docs``
    containing the word and their ``rate`` at that percentile.
    """
    tables = Tables(spark, tables_dir)
    return sketches.estimate_rate_quantiles(tables.lines, tables.vocabulary)


def sampled_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each vocabulary word's total from a reproducible 10% random sample of lines.

    Returns one row per ``word``, with the ``estimate`` and its ``std_error``.
    """
    tables = Tables(spark, tables_dir)
    return sketches.sampled_word_totals(
        tables.read_with_row_ids("corpus_lines"), tables.vocabulary
    )
