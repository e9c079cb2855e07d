"""Principal component analysis (PCA) of document word rates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, xxhash64

from lexitally.functions.literals import array_literal
from lexitally.operators.matrices import (
    from_matrix,
    map_vectors,
    sum_over_batches,
    to_matrix,
)


@dataclass(frozen=True)
class Components:
    """A PCA model: ``mean`` rates, ``axes`` as unit columns, and explained variance ratios."""

    mean: np.ndarray
    axes: np.ndarray
    variance_shares: np.ndarray

    def describe(self, spark: SparkSession, words: list[str]) -> DataFrame:
        """Return one row per ``word``, with its ``mean_rate`` and component ``weights``."""
        columns = {
            "word": pa.array(words, pa.string()),
            "mean_rate": self.mean,
            "weights": from_matrix(self.axes),
        }
        return spark.createDataFrame(pa.table(columns))

    def project(self, vectors: DataFrame) -> DataFrame:
        """Return each document's ``score`` on each ``component``, numbered from 1."""
        mean, axes = self.mean, self.axes
        scores = map_vectors("rates", lambda rates: (rates - mean) @ axes)
        variance_share = array_literal(self.variance_shares, "double")[col("pos")]
        return vectors.select("doc", posexplode(scores).alias("pos", "score")).select(
            "doc",
            (col("pos") + 1).alias("component"),
            "score",
            variance_share.alias("variance_share"),
        )


def fit_components(
    vectors: DataFrame, n_features: int, n_components: int = 3
) -> Components:
    """Fit the top principal components of checkpointed ``rates``.

    Each component is oriented so that its largest-magnitude weight is positive. No components are
    returned unless the table has more than ``n_components`` distinct vectors, since fewer cannot
    span that many axes.
    """
    rates = vectors.select("rates")
    totals = sum_over_batches(
        rates,
        lambda batch: np.append(to_matrix(batch[0]).sum(axis=0), len(batch)),
        (n_features + 1,),
    )
    mean = totals[:n_features] / max(totals[n_features], 1)
    if (
        len(rates.select(xxhash64("rates")).distinct().take(n_components + 1))
        <= n_components
    ):
        return Components(mean, np.zeros((n_features, 0)), np.zeros(0))

    def compute_scatter_matrix(batch: pa.RecordBatch) -> np.ndarray:
        centred = to_matrix(batch[0]) - mean
        return centred.T @ centred

    eigenvalues, eigenvectors = np.linalg.eigh(
        sum_over_batches(rates, compute_scatter_matrix, (n_features, n_features))
    )
    axes = eigenvectors[:, ::-1][:, :n_components]
    largest_weights = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=0, keepdims=True), axis=0
    )
    return Components(
        mean,
        axes * np.sign(largest_weights),
        eigenvalues[::-1][:n_components] / eigenvalues.sum(),
    )
