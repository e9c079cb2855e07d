"""Exact top-k search by integer inner product, using a pivot table to prune candidates.

For any pivot p, ``|d(q, p) - d(x, p)|`` is at most the Euclidean distance ``d(q, x)``, and so is
its maximum over many pivots (Micó, Oncina and Vidal, 1994). As ``2 q.x = |q|² + |x|² - d(q, x)²``,
this lower bound on the distance gives an upper bound on the score. Candidates are scored in
descending order of upper bound until the next bound is below the k-th best score, at which point
no remaining candidate can enter the top k.

Candidates are sorted by nearest pivot and norm, so that nearby vectors fall in the same region. A
region's minimum and maximum pivot distances bound all of its scores, and a query skips any region
whose upper bound is below its current k-th best score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from lexitally.functions.literals import array_literal
from lexitally.llm.columns import index_array
from lexitally.llm.frames import hash_sample, numpy_columns, stored
from lexitally.operators.ordering import add_row_numbers, top_n_per_group
from lexitally.session import get_shuffle_partitions

PIVOT_SAMPLE_ROWS = 1024
INITIAL_BATCH_SIZE = 32
WAVE_GROWTH = 8
MAX_REGIONS = 4096
LANE_QUERIES = 1024
NO_THRESHOLD = -(2**63)
# Distances are stored as 32-bit floats. Bounds are relaxed by far more than their rounding error.
_TOLERANCE = 1e-6
_MATCH_COLUMNS = ("query_id", "query_key", "vec_id", "score")


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    components = embedding.cast("array<double>")
    all_finite = forall(components, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(all_finite, transform(components, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    n_pivots: int = 32,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. Candidates are split into blocks,
    which are grouped into at most ``MAX_REGIONS`` regions, and each task searches one block for one
    bucket of queries (a ``lane``). A query searches regions in descending order of upper bound, in
    rounds of increasing size, and its k-th best score so far is the threshold for the next round.
    Pivots are selected from a sample of ``PIVOT_SAMPLE_ROWS`` candidates; the sample never affects
    the result.

    Ties are broken by the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns
    them all. Candidates with the same id as the query are excluded. Rows with a null id, vector or
    component are dropped, duplicate rows are removed, and short or empty vectors are zero-padded.

    Raises:
        OverflowError: If a score might not fit in 64 bits.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    (n_queries, *query_stats), (n_candidates, *candidate_stats) = _compute_vector_stats(
        queries
    ), _compute_vector_stats(candidates)
    n_dims = max(1, query_stats[0], candidate_stats[0])
    if math.sqrt(query_stats[1] * candidate_stats[1]) >= 2**62:
        raise OverflowError("The vectors are too large for exact 64-bit inner products")
    sample = hash_sample(candidates, "key", PIVOT_SAMPLE_ROWS)
    pivots = _select_farthest_pivots(
        _to_matrix(sample["vector"], n_dims).astype(float), n_pivots
    )

    @arrow_udf("array<float>")
    def compute_pivot_distances(vectors: pa.Array) -> pa.Array:
        points = _to_matrix(vectors, n_dims)
        distances = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in pivots]
        )
        offsets = np.arange(len(points) + 1, dtype=np.int32) * len(pivots)
        return pa.ListArray.from_arrays(offsets, distances.astype(np.float32).ravel())

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows, k, n_dims, len(pivots))

    queries = stored(queries.withColumn("distances", compute_pivot_distances("vector")))
    candidates = stored(
        candidates.withColumn("distances", compute_pivot_distances("vector"))
    )
    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    top_k = queries.sparkSession.createDataFrame([], f"{schema}, rank int").limit(0)
    regions = Regions(candidates, n_candidates, len(pivots), block_rows)
    for search_round in _iter_search_rounds(regions.count):
        if not (
            tiles := regions.tiles(
                _with_score_thresholds(queries, top_k, k), search_round
            )
        ):
            break
        n_partitions, tile_keys = get_shuffle_partitions(top_k.sparkSession), [
            "block",
            "lane",
        ]
        query_groups, candidate_groups = (
            df.repartition(n_partitions, *tile_keys).groupBy(tile_keys) for df in tiles
        )
        matches = (
            query_groups.cogroup(candidate_groups)
            .applyInArrow(search, schema)
            .union(top_k.drop("rank"))
        )
        sort_keys = [desc("score"), "vec_id"]
        top_k = stored(
            top_n_per_group(matches, ["query_id", "query_key"], sort_keys, k)
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


class Regions:
    """Sorted candidate blocks grouped into ``count`` regions, each with min/max pivot distances."""

    def __init__(
        self, candidates: DataFrame, n_candidates: int, n_pivots: int, block_rows: int
    ):
        self._n_blocks = math.ceil(n_candidates / block_rows)
        self._size = max(1, math.ceil(self._n_blocks / MAX_REGIONS))
        distances = col("distances")
        norm = distances[0]
        other_distances = F.slice(distances, 2, n_pivots)
        sort_keys = [
            array_position(other_distances, array_min(other_distances)),
            norm,
            "key",
        ]
        block_id = expr(f"(place - 1) div {block_rows}")
        blocks = add_row_numbers(candidates, sort_keys, "place").withColumn(
            "block", block_id
        )
        self._candidates = blocks.withColumn(
            "region", expr(f"int(block div {self._size})")
        )

        min_max_exprs = [
            array([agg(distances[i]) for i in range(n_pivots)])
            for agg in (F.min, F.max)
        ]
        stats = (
            self._candidates.groupBy("region")
            .agg(*min_max_exprs)
            .toArrow()
            .sort_by("region")
        )
        self._ranges = [
            _to_matrix(column, n_pivots).astype(float) for column in stats.columns[1:]
        ]
        self.count = len(stats)

    def tiles(
        self, queries: DataFrame, search_round: range
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the queries and candidates to cogroup on ``block`` and ``lane``, or None if empty.

        Args:
            search_round: The regions to consider in this round, as indices into each query's list
                of regions sorted by descending upper bound.
        """
        min_distances, max_distances = self._ranges

        @arrow_udf("array<int>")
        def select_regions(distances: pa.Array, thresholds: pa.Array) -> pa.Array:
            selected = []
            for query_distances, threshold in zip(
                _to_matrix(distances, min_distances.shape[1]), thresholds.to_numpy()
            ):
                upper_bounds = _region_upper_bounds(
                    query_distances.astype(float), min_distances, max_distances
                )
                region_ids = np.argsort(-upper_bounds, kind="stable")[
                    search_round.start : search_round.stop
                ]
                selected.append(
                    region_ids[upper_bounds[region_ids] >= threshold].tolist()
                )
            return pa.array(selected, pa.list_(pa.int32()))

        query_regions = stored(
            queries.withColumn("regions", select_regions("distances", "floor"))
        )
        query_regions = query_regions.withColumn("region", explode("regions")).drop(
            "regions"
        )
        if not (
            query_counts := dict(query_regions.groupBy("region").count().collect())
        ):
            return None
        lane_counts = (
            math.ceil(query_counts.get(region, 0) / LANE_QUERIES)
            for region in range(self.count)
        )
        n_lanes = array_literal(lane_counts, "bigint")[col("region")]
        first_block = col("region").cast("long") * self._size
        last_block = least(first_block + self._size, lit(self._n_blocks)) - 1
        tile_columns = {
            "block": explode(sequence(first_block, last_block)),
            "lane": pmod("key", n_lanes),
        }
        replicated_candidates = self._candidates.withColumn(
            "lane", explode(index_array(n_lanes))
        )
        return query_regions.withColumns(tile_columns), replicated_candidates


class PivotTable:
    """A block of candidates with their distances to all pivots.

    Attributes:
        n_scored: The number of inner products computed across all searches so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._distances = np.ascontiguousarray(distances.T)
        self._farthest = distances.max(initial=0)
        self._squares = np.square(vectors, dtype=float).sum(axis=1)
        self.n_scored = 0

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        distances: np.ndarray,
        k: int,
        threshold=NO_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's top ``k`` ids and scores at or above ``threshold``, highest first."""
        diffs = self._distances - distances[:, None]
        distance_bounds = np.abs(diffs, out=diffs).max(axis=0).astype(float)
        distance_bounds = np.maximum(
            distance_bounds - _TOLERANCE * (self._farthest + distances.max()), 0
        )
        squared_norm_sums = self._squares + np.square(vector, dtype=float).sum()
        upper_bounds = (squared_norm_sums * (1 + _TOLERANCE) - distance_bounds**2) / 2
        pending = np.flatnonzero((upper_bounds >= threshold) & (self._ids != query_id))
        pending = pending[np.argsort(-upper_bounds[pending])]

        ids = scores = np.zeros(0, np.int64)
        batch_size = max(k, INITIAL_BATCH_SIZE)
        while len(batch := pending[:batch_size]):
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            self.n_scored += len(batch)
            products = self._vectors.take(batch, axis=0) @ vector
            meets_threshold = products >= threshold
            ids = np.append(ids, self._ids[batch[meets_threshold]])
            scores = np.append(scores, products[meets_threshold])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            threshold = scores[-1] if len(scores) == k else threshold
            pending = pending[: np.count_nonzero(upper_bounds[pending] >= threshold)]
        return ids, scores


def _region_upper_bounds(
    distances: np.ndarray, min_distances: np.ndarray, max_distances: np.ndarray
) -> np.ndarray:
    """Return an upper bound on a query's score in each region. The first pivot is the origin."""
    gaps = np.maximum(min_distances - distances, distances - max_distances).max(axis=1)
    distance_bounds = np.maximum(
        gaps - _TOLERANCE * (max_distances.max() + distances.max()), 0
    )
    query_norm = distances[0] * (1 + _TOLERANCE)
    max_norms = max_distances[:, 0] * (1 + _TOLERANCE)
    return np.minimum(
        (query_norm**2 + max_norms**2 - distance_bounds**2) / 2, query_norm * max_norms
    )


def _iter_search_rounds(n_regions: int) -> Iterator[range]:
    start, stop = 0, 1
    while start < n_regions:
        yield range(start, min(stop, n_regions))
        start, stop = stop, stop * WAVE_GROWTH


def _with_score_thresholds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add a ``floor`` column with the minimum score needed to enter each query's top ``k``."""
    kth_scores = top_k.filter(col("rank") == k).select("query_id", "query_key", "score")
    joined = queries.join(
        kth_scores.toDF("vec_id", "key", "floor"), ["vec_id", "key"], "left"
    )
    return joined.withColumn("floor", coalesce("floor", lit(NO_THRESHOLD)))


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, n_dims: int, n_pivots: int
) -> pa.Table:
    def unpack(rows: pa.Table) -> tuple[np.ndarray, ...]:
        matrices = _to_matrix(rows["vector"], n_dims), _to_matrix(
            rows["distances"], n_pivots
        )
        return rows["vec_id"].to_numpy(), *matrices

    pivot_table = PivotTable(*unpack(candidates))
    matches = []
    keys, thresholds = numpy_columns(queries, "key", "floor")
    for key, threshold, query_id, vector, distances in zip(
        keys, thresholds, *unpack(queries)
    ):
        top_k = pivot_table.search(query_id, vector, distances, k, threshold)
        matches += [(query_id, key, vec_id, score) for vec_id, score in zip(*top_k)]
    return pa.table(
        list(np.array(matches, np.int64).reshape(-1, 4).T), names=_MATCH_COLUMNS
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    rows = rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return stored(rows.distinct().withColumn("key", xxhash64("vec_id", "vector")))


def _compute_vector_stats(rows: DataFrame) -> list:
    """Return the vector count, maximum dimension and maximum squared norm."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    stats = rows.agg(F.count("*"), F.max(size("vector")), F.max(squared_norm)).first()
    return [stat or 0 for stat in stats]


def _to_matrix(lists: pa.Array | pa.ChunkedArray, n_columns: int) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), n_columns), values.dtype)
    matrix[np.arange(n_columns) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        values
    )
    return matrix


def _select_farthest_pivots(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Select up to ``count`` pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.full(len(points), np.inf)
    for _ in range(min(count - 1, len(points))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
        pivots.append(points[min_distances.argmax()])
    return pivots
