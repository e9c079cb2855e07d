"""Stylometry jobs that analyze differences in vocabulary usage."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.learning.author_tree import build_author_tree
from lexitally.learning.rate_effects import rate_effects
from lexitally.operators.change_points import detect_change_points
from lexitally.operators.vectors import build_dense_vectors
from lexitally.sources.tables import Tables


def style_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the strongest change point in vocabulary usage within each file.

    Redelivered lines are deduplicated, and a split needs at least 50 hits on each side. Returns one
    row per ``file_id`` that can be split, with the best split's ``byte_offset``, ``hits_before``,
    ``hits_after`` and log-likelihood ratio as ``score``.
    """
    tables = Tables(spark, tables_dir)
    return detect_change_points(tables.lines, tables.vocabulary)


def author_style_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster authors hierarchically by relative word frequency, with bootstrap support.

    Returns one row per average-linkage ``step``, with the merged cluster's ``authors``, the merge
    ``height`` and its ``support`` across resamples of each author's documents. Results are
    deterministic.
    """
    tables = Tables(spark, tables_dir)
    doc_vectors = build_dense_vectors(tables.lines, tables.vocabulary).filter(
        "hits > 0"
    )
    return build_author_tree(
        doc_vectors.join(tables.catalog.dropna(subset="author_id"), "doc")
    )


def word_rate_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the separate effects of author, genre and year on each vocabulary word's rate.

    Uses documents that have all three labels and are not held out. Returns one row per ``word``,
    ``factor`` (``base``, ``trend``, ``author`` or ``genre``) and ``level``, with the word's ``cnt``
    and rate ``multiplier``. The trend is per decade, and the base is the rate in 2000.
    """
    tables = Tables(spark, tables_dir)
    labels = tables.catalog.filter("NOT held_out").dropna()
    return rate_effects(tables.lines, labels, tables.vocabulary)
