"""Tests for per-task data volume when counting bigrams. All text is synthetic."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from lexitally.operators import associations
from lexitally.plans.catalog import JOBS
from tests.comparing import collect_sorted_rows
from tests.definitions import assert_job_result


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("size", [2, 5])
def test_task_count_scales_with_input_size(spark, monkeypatch, written, size):
    monkeypatch.setattr(associations, "TEXT_BYTES_PER_TASK", 1300)
    n_tasks = size * max(spark.sparkContext.defaultParallelism, 8)
    text_expr = "format_string('a%05d b%05d', id, id) AS text"
    lines_df = spark.range(0, 100 * n_tasks, numPartitions=1).selectExpr(
        "string(id div 2) AS doc", text_expr
    )
    associations.find_collocations(lines_df)
    path = next(path for path, df in written.items() if "docs" in df.columns)
    rows_per_file = (
        spark.read.parquet(path).groupBy(input_file_name()).count().collect()
    )
    assert sum(row["count"] for row in rows_per_file) == 100 * n_tasks
    assert max(row["count"] for row in rows_per_file) < 150
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_only_documents_within_task_limit_are_colocated(spark, monkeypatch):
    original_word_pairs = associations.word_pairs
    partition_sizes = []

    def word_pairs_spy(df):
        partition_sizes.extend(df.groupBy(spark_partition_id()).count().collect())
        return original_word_pairs(df)

    monkeypatch.setattr(associations, "word_pairs", word_pairs_spy)
    monkeypatch.setattr(associations, "TEXT_BYTES_PER_TASK", 600)
    n_rows = 1000 * spark.sparkContext.defaultParallelism
    doc_expr = (
        "CASE id % 10 WHEN 0 THEN 'huge' WHEN 1 THEN NULL ELSE string(id) END AS doc"
    )
    lines_df = spark.range(0, n_rows, numPartitions=4).selectExpr(
        doc_expr, "'of the' AS text"
    )
    assert collect_sorted_rows(associations.find_collocations(lines_df)) == [
        ("of", "the", n_rows, n_rows * 0.8 + 2, 0)
    ]
    assert max(row["count"] for row in partition_sizes) <= max(n_rows / 20, 150)


@pytest.mark.parametrize("most_large", [1, associations.MAX_HOT_KEYS])
def test_repartitioning_preserves_counts_for_edge_case_lines(
    spark, monkeypatch, most_large
):
    lines = [
        (doc, "Over and over, and over") for doc in ("long", None) for _ in range(200)
    ]
    lines += [
        (f"d{n}", text) for n in range(40) for text in ("and over", "alone", "", None)
    ] * 2
    lines_df = spark.createDataFrame(
        [*lines, ("no text", None)], "doc string, text string"
    )
    baseline = collect_sorted_rows(associations.find_collocations(lines_df))
    assert [row[:4] for row in baseline] == [
        ("and", "over", 880, 42),
        ("over", "and", 800, 2),
    ]
    monkeypatch.setattr(associations, "TEXT_BYTES_PER_TASK", 120)
    monkeypatch.setattr(associations, "MAX_HOT_KEYS", most_large)
    assert collect_sorted_rows(associations.find_collocations(lines_df)) == baseline


def test_results_match_reference_with_many_small_tasks(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(associations, "TEXT_BYTES_PER_TASK", 20_000)
    job_name = "bigram_collocations"
    assert_job_result(job_name, JOBS[job_name](spark, sample_tables), sample_tables)
