"""Jobs that turn documents into feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import vectors
from lexitally.operators.counting import count_words
from lexitally.sources.tables import Tables
from lexitally.storage.scratch import new_scratch_path, store


def dense_count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return fixed-length, zero-filled count vectors in vocabulary order.

    Unlike the report's vectors, these can be compared element-wise. Returns one row per ``doc``,
    including documents with no tokens, with ``counts`` and their sum ``hits``.
    """
    tables = Tables(spark, tables_dir)
    return vectors.build_dense_vectors(tables.lines, tables.vocabulary).drop("tokens")


def sparse_count_vectors(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write a dictionary of words found in at least two documents, and sparse vectors over it.

    Writes ``dictionary`` (indexed from 0 by descending frequency) and ``vectors`` under ``output``.
    Returns one row per ``doc``, with the dictionary ``size``, ascending ``indices`` and their
    ``counts``.
    """
    root = output or new_scratch_path(spark)
    counts = store(count_words(Tables(spark, tables_dir).lines))
    dictionary = store(
        vectors.build_dictionary(counts, min_docs=2), f"{root}/dictionary"
    )
    return store(vectors.build_sparse_vectors(counts, dictionary), f"{root}/vectors")


def hashed_count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sparse vectors over all words, feature-hashed to keep indices stable across runs.

    Returns one row per ``doc`` that has tokens, with ascending ``slots`` and their ``counts``.
    """
    return vectors.build_hashed_vectors(Tables(spark, tables_dir).lines)
