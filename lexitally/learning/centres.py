"""Centre initialization for centroid-based clustering, sampled from the full dataset."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, xxhash64

from lexitally.operators.matrices import sum_over_batches, to_matrix
from lexitally.session import parallel_tasks

SEEDING_PASSES = 4
MIN_SAMPLES_PER_PASS = 64


def seed_centres(
    vectors: DataFrame, column: str, n_centres: int, attempts: int = 1
) -> np.ndarray:
    """Seed centres for a checkpointed, non-empty table with k-means|| (Bahmani et al., 2012).

    Each pass samples candidates from all rows, weighted by squared distance to the nearest existing
    candidate, so that even a small outlying cluster is found. The candidates, weighted by their
    assigned row counts, are clustered ``attempts`` times, and the result with the lowest cost over
    all rows is kept. Sampling uses hashes of ``doc``, so it does not depend on partitioning.

    Returns:
        ``n_centres`` centres, or one per distinct vector if that is fewer.
    """
    sample_size = max(MIN_SAMPLES_PER_PASS, n_centres)
    candidates = _sample_candidates(vectors, column, None, sample_size)
    passes = 1
    while passes < SEEDING_PASSES or len(candidates) < n_centres:
        if (
            sampled := _sample_candidates(vectors, column, candidates, sample_size)
        ) is None:
            break
        candidates = np.concatenate([candidates, sampled])
        passes = passes + 1

    sizes, means = compute_cluster_means(vectors, column, candidates)
    rng = np.random.default_rng(0)
    seed_sets = (
        _greedy_kmeans_plus_plus(means, sizes, n_centres, rng) for _ in range(attempts)
    )
    refined_sets = [_refine_centres(means, sizes, centres) for centres in seed_sets]
    if attempts == 1:
        return refined_sets[0]

    def compute_costs(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch[column])
        return np.array(
            [
                relative_squared_distances(points, centres).min(axis=1).sum()
                for centres in refined_sets
            ]
        )

    costs = sum_over_batches(vectors.select(column), compute_costs, (attempts,))
    return refined_sets[np.isclose(costs, costs.min(), rtol=1e-9, atol=0).argmax()]


def compute_cluster_means(
    vectors: DataFrame, column: str, centres: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign rows to their nearest centre and return each non-empty cluster's size and mean."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch[column])
        return one_hot_assignments(points, centres).T @ np.column_stack(
            [np.ones(len(points)), points]
        )

    n_centres, n_features = centres.shape
    totals = sum_over_batches(
        vectors.select(column), aggregate_batch, (n_centres, n_features + 1)
    )
    totals = totals[totals[:, 0] > 0]
    return totals[:, 0], totals[:, 1:] / totals[:, :1]


def relative_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared point-to-centre distances, omitting each point's constant squared norm."""
    return np.square(centres).sum(axis=1) - 2 * points @ centres.T


def one_hot_assignments(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """One-hot encode the nearest centre of each point, one row per point."""
    return np.eye(len(centres))[
        relative_squared_distances(points, centres).argmin(axis=1)
    ]


def _sample_candidates(
    vectors: DataFrame, column: str, earlier: np.ndarray | None, sample_size: int
) -> np.ndarray | None:
    """Sample distinct vectors, weighted by squared distance to the nearest earlier candidate."""
    salt = lit(0 if earlier is None else len(earlier))
    uniform = (shiftrightunsigned(xxhash64("doc", salt), 11) + 1) / 2.0**53
    keyed = vectors.select(col(column).alias("vector"), (-log(uniform)).alias("time"))
    keyed = keyed.coalesce(parallel_tasks(vectors.sparkSession))
    if earlier is not None:
        keyed = keyed.mapInArrow(partial(_compute_sampling_keys, earlier), keyed.schema)
    sampled = keyed.orderBy("time").limit(sample_size).toArrow()
    return np.unique(to_matrix(sampled["vector"]), axis=0) if len(sampled) else None


def _compute_sampling_keys(
    earlier: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = to_matrix(batch["vector"])
        weights = np.square(
            points - earlier[relative_squared_distances(points, earlier).argmin(axis=1)]
        ).sum(axis=1)
        nonzero = np.flatnonzero(weights)
        keys = batch["time"].to_numpy()[nonzero] / weights[nonzero]
        yield pa.record_batch({"vector": batch["vector"].take(nonzero), "time": keys})


def _greedy_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, n_centres: int, rng: np.random.Generator
) -> np.ndarray:
    """Select each centre by sampling a few candidates and keeping the one with the lowest cost."""
    distances = np.stack([np.square(points - point).sum(axis=1) for point in points])
    selected = [rng.choice(len(points), p=weights / weights.sum())]
    min_distances = distances[selected[0]]
    while len(selected) < n_centres and min_distances.any():
        sampled = rng.choice(
            len(points), 4, p=weights * min_distances / (weights @ min_distances)
        )
        selected.append(
            sampled[(np.minimum(min_distances, distances[sampled]) @ weights).argmin()]
        )
        min_distances = np.minimum(min_distances, distances[selected[-1]])
    return points[selected]


def _refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run weighted Lloyd iterations while the cost decreases and no cluster becomes empty."""
    cost = np.inf
    while True:
        assignments = one_hot_assignments(points, centres) * weights[:, None]
        new_centres = assignments.T @ points / assignments.sum(axis=0)[:, None]
        previous_cost = cost
        cost = weights @ relative_squared_distances(points, new_centres).min(axis=1)
        if (
            cost >= previous_cost
            or not one_hot_assignments(points, new_centres).any(axis=0).all()
        ):
            return centres
        centres = new_centres
