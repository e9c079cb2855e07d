"""Tests for word counting on tables large enough to need more than one task per core."""

import pytest

from lexitally.operators import counting
from lexitally.plans.catalog import JOBS
from tests.comparing import collect_sorted_rows
from tests.definitions import assert_job_result


@pytest.mark.parametrize("size", [2, 6])
def test_partition_count_scales_with_input(spark, monkeypatch, size):
    monkeypatch.setattr(counting, "LINES_PER_TASK", 10)
    n_tasks = size * spark.sparkContext.defaultParallelism
    lines_df = spark.range(10 * n_tasks).selectExpr(
        "string(id % 2) AS doc", "'A b, a' AS text"
    )
    counts_df = counting.count_words(lines_df)
    assert counts_df.rdd.getNumPartitions() == n_tasks
    assert collect_sorted_rows(counts_df) == [
        (d, w, n * n_tasks) for d in "01" for w, n in (("a", 10), ("b", 5))
    ]


def test_inverted_index_is_unchanged_with_batched_counting(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(counting, "parallel_tasks", lambda _: 0)
    job_name = "inverted_index"
    assert_job_result(job_name, JOBS[job_name](spark, awkward_tables), awkward_tables)


def test_sparse_vectors_are_unchanged_with_batched_counting(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(counting, "LINES_PER_TASK", 500)
    job_name = "sparse_count_vectors"
    assert_job_result(job_name, JOBS[job_name](spark, sample_tables), sample_tables)
