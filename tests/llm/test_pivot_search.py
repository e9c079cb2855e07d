"""Tests comparing exact top-k search with brute-force and SQL references."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lexitally.llm import pivot_search, queries
from lexitally.llm.definitions import NEAREST_EMBEDDINGS_SQL
from lexitally.llm.pivot_search import PivotTable, quantize, top_inner_products
from tests.comparing import assert_same_table
from tests.llm.samples import sort_rows, collect_sorted_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force(query_rows, rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in rows if n != query_id
        ]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(results)


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(NEAREST_EMBEDDINGS_SQL))
    assert_same_table(queries.nearest_embeddings(spark, sample_tables), expected)


@pytest.mark.parametrize(("growth", "k"), [(8, 5), (3, 5), (3, 150)])
def test_handles_ties_and_edge_cases_across_blocks_and_rounds(
    spark, monkeypatch, growth, k
):
    monkeypatch.setattr(pivot_search, "WAVE_GROWTH", growth)
    monkeypatch.setattr(pivot_search, "MAX_REGIONS", growth + 1)
    monkeypatch.setattr(pivot_search, "LANE_QUERIES", 30)
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (rng.integers(-2, 3, (200, 4)) * rng.choice([1, 9], (200, 1))).tolist()
        )
    )
    rows += [(n, [18, 18, 18, 18]) for n in range(200, 300)] + [(300, []), (301, [5])]
    invalid_rows = [(400, None), (401, [99, None, 99, 99]), (None, [99, 99, 99, 99])]
    df = with_conflicting_columns(
        make_vectors_df(spark, rows + rows[:20] + invalid_rows)
    )
    result_df = top_inner_products(df.filter("vec_id % 4 = 0"), df, k, block_rows=40)
    assert collect_sorted_rows(result_df) == brute_force(rows[::4], rows, k)


def test_scores_beyond_float_precision_and_fewer_candidates_than_k(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3])]
    df = make_vectors_df(spark, rows)
    assert collect_sorted_rows(top_inner_products(df, df, 5)) == brute_force(
        rows, rows, 5
    )


def test_handles_empty_input_and_raises_on_overflow(spark):
    empty_df = make_vectors_df(spark, [])
    overflow_df = make_vectors_df(spark, [(0, [2**40])])
    assert top_inner_products(overflow_df, empty_df, 5).collect() == []
    assert top_inner_products(empty_df, empty_df, 5).collect() == []
    with pytest.raises(OverflowError):
        top_inner_products(overflow_df, overflow_df, 5)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.5, -0.001],
        [1.0, float("nan")],
        [float("-inf")],
        [None, 1.0],
        None,
    ]
    df = spark.createDataFrame(
        [(values,) for values in embeddings], "embedding array<float>"
    )
    actual = [row[0] for row in df.select(quantize(col("embedding"), 256)).collect()]
    assert actual == [[128, -1], None, None, None, None]


def test_prunes_most_tiles_of_clustered_vectors_before_shuffle(spark, monkeypatch):
    rng = np.random.default_rng(3)
    shuffle_counts = []
    original_tiles = pivot_search.Regions.tiles

    def tiles_spy(*args):
        if tile_dfs := original_tiles(*args):
            shuffle_counts.append([tile_df.count() for tile_df in tile_dfs])
        return tile_dfs

    monkeypatch.setattr(pivot_search.Regions, "tiles", tiles_spy)
    monkeypatch.setattr(pivot_search, "LANE_QUERIES", 5)
    centroids = rng.choice([-100, 100], (20, 24))[np.arange(2000) % 20]
    rows = list(enumerate((centroids + rng.integers(-2, 3, centroids.shape)).tolist()))
    df = make_vectors_df(spark, rows)
    result_df = top_inner_products(df.filter("vec_id < 100"), df, 5, block_rows=50)
    assert collect_sorted_rows(result_df) == brute_force(rows[:100], rows, 5)
    n_query_rows, n_candidate_rows = np.sum(shuffle_counts, axis=0)
    assert n_query_rows < 100 * 40 / 10 and n_candidate_rows < 2000 * 20 / 10


def test_pivot_bounds_prune_most_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-200, 200, (40, 16))
    points = centroids[np.arange(4000) % 40] + rng.integers(-2, 3, (4000, 16))
    distances = np.linalg.norm(points[:, None] - points[:32], axis=2).astype(np.float32)
    table = PivotTable(np.arange(4000), points, distances)
    ids, _ = table.search(-1, points[35], distances[35], 5)
    assert ids.tolist() == np.argsort(-points @ points[35], kind="stable")[:5].tolist()
    assert table.n_scored < 1000


@pytest.mark.parametrize(("floor", "expected"), [(980, [99, 98]), (991, [])])
def test_min_score_is_inclusive_and_prunes_lower_candidates(floor, expected):
    points = np.arange(100)[:, None]
    table = PivotTable(np.arange(100), points, points.astype(np.float32))
    ids, _ = table.search(-1, points[10], points[10].astype(np.float32), 5, floor)
    assert ids.tolist() == expected and table.n_scored == len(expected)
