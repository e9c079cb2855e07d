"""K-means clustering of documents by word rates."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from lexitally.learning.centres import (
    one_hot_assignments,
    relative_squared_distances,
    seed_centres,
)
from lexitally.operators.matrices import from_matrix, sum_over_batches, to_matrix

# Fitting has converged once at most this fraction of documents would change cluster.
MAX_UNCONVERGED_FRACTION = 0.0075
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Clustering:
    """The ``centres`` used for assignment, and the resulting cluster ``sizes`` and ``means``."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster``, with its ``size`` and ``mean_rates``."""
        columns = {
            "cluster": np.arange(len(self.sizes), dtype=np.int32),
            "size": self.sizes.astype(np.int64),
            "mean_rates": from_matrix(self.means),
        }
        return spark.createDataFrame(pa.table(columns))

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return each document's ``cluster`` and its ``distance`` from that cluster's mean."""
        schema = "doc string, cluster int, distance double"
        return vectors.mapInArrow(
            partial(_assign_clusters, self.centres, self.means), schema
        )


def fit_clusters(vectors: DataFrame, count: int = 10) -> Clustering:
    """Cluster checkpointed ``rates`` with Lloyd's algorithm, using one full pass per iteration.

    Unlike MLlib's k-means, the result does not depend on partitioning, empty clusters are reseeded,
    and convergence is measured by the fraction of documents that would be reassigned.
    """
    if vectors.isEmpty():
        return Clustering(np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    seeds = seed_centres(vectors, "rates", count, attempts=8)
    current, _ = _step(vectors, seeds, seeds)
    for _ in range(MAX_ITERATIONS):
        updated, n_reassigned = _step(
            vectors, _next_centres(vectors, current), current.centres
        )
        if (
            current.sizes.all()
            and n_reassigned <= MAX_UNCONVERGED_FRACTION * current.sizes.sum()
        ):
            return current
        current = updated
    raise RuntimeError(f"The clusters have not settled after {MAX_ITERATIONS} passes")


def _step(
    vectors: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> tuple[Clustering, int]:
    """Run one Lloyd iteration and return the clustering and the number of reassigned documents."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["rates"])
        assignments = one_hot_assignments(points, centres)
        is_reassigned = (
            assignments != one_hot_assignments(points, previous_centres)
        ).any(axis=1)
        return assignments.T @ np.column_stack(
            [points, np.ones(len(points)), is_reassigned]
        )

    n_clusters, n_features = centres.shape
    totals = sum_over_batches(
        vectors.select("rates"), aggregate_batch, (n_clusters, n_features + 2)
    )
    sums = totals[:, :n_features]
    sizes = totals[:, n_features]
    reassigned = totals[:, n_features + 1]
    return Clustering(centres, sizes, sums / np.maximum(sizes, 1)[:, None]), int(
        reassigned.sum()
    )


def _next_centres(vectors: DataFrame, clustering: Clustering) -> np.ndarray:
    """Return the cluster means, reseeding empty clusters at the document farthest from its mean."""
    centres = clustering.means.copy()
    if not clustering.sizes.all():
        farthest = clustering.assign(vectors).orderBy(desc("distance"), "doc").first()
        centres[clustering.sizes == 0] = (
            vectors.filter(col("doc") == farthest.doc).first().rates
        )
    return centres


def _assign_clusters(
    centres: np.ndarray, means: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = to_matrix(batch["rates"])
        clusters = (
            relative_squared_distances(points, centres).argmin(axis=1).astype(np.int32)
        )
        distances = np.linalg.norm(points - means[clusters], axis=1)
        yield pa.record_batch(
            {"doc": batch["doc"], "cluster": clusters, "distance": distances}
        )
