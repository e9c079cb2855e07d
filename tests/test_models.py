"""Tests for properties of estimates and trained models that go beyond a single run's output."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lexitally.learning import clusters
from lexitally.operators import sketches
from lexitally.operators.counting import count_words, document_totals
from lexitally.operators.matrices import from_matrix
from lexitally.operators.vectors import build_dense_vectors
from lexitally.plans.catalog import JOBS
from lexitally.sources.tables import Tables
from lexitally.storage.scratch import store
from tests import inputs
from tests.brute_force import InputTables
from tests.comparing import collect_sorted_rows
from tests.definitions import assert_job_result


@pytest.mark.parametrize(("name", "columns"), [("sampled_word_totals", [])])
def test_results_are_independent_of_partitioning(
    spark, sample_tables, configure, name, columns
):
    baseline = collect_sorted_rows(JOBS[name](spark, sample_tables), *columns)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "100000",
        }
    )
    assert collect_sorted_rows(JOBS[name](spark, sample_tables), *columns) == baseline


def test_empty_clusters_are_reinitialized(spark, monkeypatch):
    distant_centroids = np.array([[0.0], [100.0], [200.0]])
    monkeypatch.setattr(
        clusters, "seed_centres", lambda *args, **kwargs: distant_centroids
    )
    rows = [(f"d{n}", [float(n)]) for n in range(9)]
    vectors_df = spark.createDataFrame(rows, "doc string, rates array<double>")
    assert clusters.fit_clusters(vectors_df, 3).sizes.all()


def make_vector_table(spark, vector_column, matrix):
    docs = np.arange(len(matrix)).astype(str)
    return store(
        spark.createDataFrame(
            pa.table({"doc": docs, vector_column: from_matrix(matrix)})
        )
    )


def test_small_outlier_groups_get_separate_clusters(spark):
    inliers = (
        np.random.default_rng(0).poisson(30 / np.arange(1, 21), (60_000, 20)) / 400
    )
    rates = np.concatenate([inliers, np.repeat(np.eye(20)[10:15], 8, axis=0)])
    vectors_df = make_vector_table(spark, "rates", rates)
    cost_df = (
        clusters.fit_clusters(vectors_df)
        .assign(vectors_df)
        .selectExpr("sum(distance * distance)")
    )
    # The upper bound is the cost of one cluster per outlier group plus one for all inliers.
    assert cost_df.first()[0] <= np.square(inliers - inliers.mean(axis=0)).sum()


def test_frequent_word_bounds_hold_when_sketch_capacity_is_exceeded(spark, tmp_path):
    words = [f"rare{n}" for n in range(300_000)]
    words += [f"common{n}" for n in range(100) for _ in range(250 + n)]
    random.Random(0).shuffle(words)
    lines = [inputs.make_line("a", " ".join(words[start::50])) for start in range(50)]
    tables = inputs.write_tables(tmp_path, corpus_lines=lines)
    assert_job_result(
        "approx_frequent_words", JOBS["approx_frequent_words"](spark, tables), tables
    )


def test_sketches_from_separate_runs_are_mergeable(spark, awkward_tables):
    lines_df = Tables(spark, awkward_tables).lines
    even_df, odd_df = (
        lines_df.filter(col("file_id") % 2 == parity) for parity in (0, 1)
    )
    sketch = sketches.distinct_word_sketches
    estimate = sketches.estimate_distinct_words
    assert collect_sorted_rows(
        estimate(sketch(even_df).union(sketch(odd_df)))
    ) == collect_sorted_rows(estimate(sketch(lines_df)))
    partial_sketches_df = sketches.build_count_min_sketch(even_df).union(
        sketches.build_count_min_sketch(odd_df)
    )
    assert collect_sorted_rows(
        partial_sketches_df.groupBy("cell").sum("cnt")
    ) == collect_sorted_rows(sketches.build_count_min_sketch(lines_df))
