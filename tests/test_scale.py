"""Tests that exercise large-data code paths on small inputs by lowering size thresholds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, greatest, lit, spark_partition_id

from lexitally.operators import counting, passages, reports, search
from lexitally.operators.batches import iter_ordered_batches
from lexitally.operators.joins import salted_join
from lexitally.operators.matrices import compute_column_products
from lexitally.operators.ordering import (
    PARTITION_ID_COLUMN,
    SortedRows,
    add_row_numbers,
)
from lexitally.plans.catalog import JOBS
from lexitally.sources.tables import Tables, as_lines
from tests.comparing import collect_sorted_rows

LOW_LIMITS = {
    "lexitally.operators.joins.MAX_BROADCAST_BYTES": 0,
    "lexitally.operators.joins.ROWS_PER_LANE": 1,
    "lexitally.operators.joins.MAX_LANES": 7,
    "lexitally.operators.joins.MAX_HOT_KEYS": 50,
    "lexitally.operators.matrices.MAX_CELLS": 2048,
    "lexitally.operators.passages.BLOCK_BYTES": 40,
    "lexitally.operators.passages.PASSAGE_TOKENS": 3,
    "lexitally.learning.authors.DOCUMENTS_PER_BLOCK": 20,
    "lexitally.learning.authors.PROFILES_PER_BLOCK": 5,
    "lexitally.learning.centrality.LINKS_PER_LANE": 20,
    "lexitally.learning.neighbours.BLOCK_POINTS": 40,
    "lexitally.learning.neighbours.CELL_SIZE": 12,
    "lexitally.learning.neighbours.MIN_CELL_SIZE": 12,
    "lexitally.learning.neighbours.MAX_CELLS": 100,
    "lexitally.learning.tiles.TILE_ENTRIES": 1800,
    "lexitally.learning.word_sets.MAX_CELLS": 10_000,
}


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_report_prunes_columns_filters_early_and_stays_in_jvm(
    spark, sample_tables, vocabulary
):
    corpus_df = spark.read.parquet(f"{sample_tables}/corpus_lines.parquet")
    counts_df = counting.count_hits(as_lines(corpus_df, "doc", "text"), vocabulary)
    plan = get_executed_plan(reports.word_distribution(counts_df))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<doc:string,text:string>" in plan
    assert plan.index("partial_count") < plan.index("INSET") < plan.index("Generate")
    assert "Python" not in plan and "Join" not in plan


@pytest.mark.usefixtures("many_partitions")
def test_passages_are_not_reshuffled_after_blocks_are_built(
    spark, sample_tables, capsys
):
    passages.split_into_passages(Tables(spark, sample_tables).lines, 5, 5).explain(
        "formatted"
    )
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    exchanges = [node for node in plan_nodes if ") Exchange" in node]
    assert exchanges and not any(
        "words#" in node or "text#" in node for node in exchanges
    )


def test_column_products_of_sparse_and_dense_rows(spark):
    rng = np.random.default_rng(0)
    nonzero_mask = rng.random((200, 40)) < rng.random((200, 1)) ** 3
    matrix = rng.integers(1, 9, nonzero_mask.shape) * nonzero_mask
    rows = [(np.flatnonzero(row).tolist(), row[row > 0].tolist()) for row in matrix]
    vectors_df = spark.createDataFrame(rows, "indices array<int>, values array<bigint>")
    cooccurrences = np.sign(matrix).T @ np.sign(matrix)
    dot_products = matrix.T @ matrix
    expected = [
        (a, b, cooccurrences[a, b], dot_products[a, b])
        for a, b in zip(*np.triu_indices(40, 1))
    ]
    assert collect_sorted_rows(compute_column_products(vectors_df, 40)) == expected


def test_top_k_limit_is_applied_before_shuffle(spark, sample_tables):
    plan = get_executed_plan(JOBS["top_documents_per_word"](spark, sample_tables))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_distributes_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("lexitally.operators.joins.ROWS_PER_LANE", 100)
    facts_df = spark.range(12_000).withColumn("key", greatest(col("id"), lit(9_000)))
    key_counts_df = facts_df.groupBy("key").count().filter("key % 2 = 0")
    joined_df = salted_join(
        facts_df, key_counts_df, ["key"], fact_rows="count", spread_by="id", how="left"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(key_counts_df, "key", "left")
    )
    partition_ids = [
        row.task for row in joined_df.withColumn("task", spark_partition_id()).collect()
    ]
    assert np.bincount(partition_ids).max() < len(partition_ids) / 4


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_and_running_sums_continue_across_partitions(spark):
    sorted_rows = SortedRows(spark.range(1, 501), [desc("id")])
    assert sorted_rows.rows.select(PARTITION_ID_COLUMN).distinct().count() == 8
    actual = collect_sorted_rows(
        sorted_rows.rows.select(
            sorted_rows.row_number(), "id", sorted_rows.running_sum("id")
        )
    )
    assert actual == [(n, 501 - n, sum(range(501 - n, 501))) for n in range(1, 501)]


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_restart_per_group_including_null_group(spark):
    df = spark.range(500).withColumn("group", expr("if(id < 400, NULL, id div 2)"))
    actual = collect_sorted_rows(
        add_row_numbers(df, ["id"], "place", within=["group"]), "id", "place"
    )
    assert actual == [(n, n + 1 if n < 400 else n % 2 + 1) for n in range(500)]


@pytest.mark.usefixtures("many_partitions")
def test_long_posting_lists_split_into_full_blocks_with_word_filter_pushdown(
    spark, tmp_path
):
    lines_df = spark.range(2500).select(
        col("id").cast("string").alias("doc"), lit("a b a")
    )
    search.inverted_index(lines_df.toDF("doc", "text")).write.parquet(
        f"{tmp_path}/index"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    doc_names = sorted(map(str, range(2500)))
    blocks = collect_sorted_rows(index_df.filter("word = 'b'"), "block_no", "docs")
    assert blocks == [
        (0, doc_names[:1000]),
        (1, doc_names[1000:2000]),
        (2, doc_names[2000:]),
    ]
    assert collect_sorted_rows(search.get_postings(index_df, "a")) == [
        (name, 2) for name in doc_names
    ]
    assert "EqualTo(word,a)" in get_executed_plan(search.get_postings(index_df, "a"))


def test_batches_contain_each_row_once_at_bigint_boundaries(spark):
    ids = [-(2**63), -1, 5, 5, 5, 2**62 + 1, 2**63 - 2, 2**63 - 1]
    df = spark.createDataFrame([(row_id,) for row_id in ids], "id bigint")
    batches = [
        collect_sorted_rows(batch)
        for _, batch in iter_ordered_batches(df, col("id"), 5)
    ]
    assert len(batches) > 2
    assert [row_id for batch in batches for (row_id,) in batch] == ids
