"""Tests for per-task memory use when joining all word counts and aggregating them into vectors."""

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from lexitally.operators import counting, joins, vectors
from lexitally.plans.catalog import JOBS
from lexitally.storage.scratch import store
from tests.comparing import collect_sorted_rows
from tests.definitions import assert_job_result


def make_stored_counts(spark, n_documents):
    """Materialize word counts with ten words per document.

    One word appears in every document; the other nine are shared with one other document.
    """
    word_expr = "if(id % 10 = 0, 'the', concat('w', id div 20, 'x', id % 10)) AS word"
    counts_df = spark.range(10 * n_documents).selectExpr(
        "string(id div 10) AS doc", word_expr, "2L AS cnt"
    )
    return store(counts_df)


def count_rows_per_partition(df):
    return np.bincount([row[0] for row in df.select(spark_partition_id()).collect()])


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
@pytest.mark.parametrize("size", [2, 6])
def test_sparse_vector_partition_count_scales_with_input(
    spark, monkeypatch, size, broadcast_bytes
):
    monkeypatch.setattr(counting, "COUNTS_PER_TASK", 1000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    n_tasks = size * spark.sparkContext.defaultParallelism
    counts_df = make_stored_counts(spark, 100 * n_tasks)
    vectors_df = vectors.build_sparse_vectors(
        counts_df, store(vectors.build_dictionary(counts_df, 2))
    )
    docs_per_partition = count_rows_per_partition(vectors_df)
    assert docs_per_partition.sum() == 100 * n_tasks
    assert docs_per_partition.max() < 150


def test_hashed_vector_partition_count_scales_with_input(spark, monkeypatch):
    monkeypatch.setattr(counting, "LINES_PER_TASK", 100)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    lines_df = spark.range(100 * n_tasks).selectExpr(
        "string(id) AS doc", "'A b, a' AS text"
    )
    assert count_rows_per_partition(vectors.build_hashed_vectors(lines_df)).max() < 150


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("rows_per_lane", [5, joins.ROWS_PER_LANE])
@pytest.mark.parametrize(
    ("join", "totals", "key"),
    [
        (vectors.with_word_columns, counting.word_totals, "word"),
        (vectors.with_document_columns, counting.document_totals, "doc"),
    ],
)
def test_count_joins_avoid_sorting(
    spark, monkeypatch, capsys, join, totals, key, rows_per_lane
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", rows_per_lane)
    counts_df = make_stored_counts(spark, 40)
    lookup_df = store(totals(counts_df))
    joined_df = join(counts_df, lookup_df)
    joined_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        counts_df.join(lookup_df, key)
    )


def test_hash_join_partition_count_scales_with_lookup_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 100 * joins.ROW_OVERHEAD_BYTES)
    counts_df = make_stored_counts(spark, 500)
    joined_df = vectors.with_word_columns(
        counts_df, store(counting.word_totals(counts_df))
    )
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count_distinct("word").alias("words")
    )
    assert max(row.words for row in partition_stats_df.collect()) < 150


@pytest.mark.parametrize("name", ["sparse_count_vectors", "tf_idf_keywords"])
def test_results_are_unchanged_with_many_small_tasks(
    spark, sample_tables, monkeypatch, name
):
    monkeypatch.setattr(counting, "COUNTS_PER_TASK", 3000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 100)
    assert_job_result(name, JOBS[name](spark, sample_tables), sample_tables)
