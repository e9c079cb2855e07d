"""Word vectors from latent semantic analysis: the leading right singular vectors of TF-IDF."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    expr,
    lit,
    log,
    log1p,
)

from lexitally.learning.tiles import TiledMatrix, seeded_random_vector
from lexitally.operators.counting import count_words
from lexitally.operators.matrices import (
    SparseRows,
    map_vectors,
    sum_over_batches,
    to_matrix,
)
from lexitally.operators.vectors import build_dictionary
from lexitally.storage.scratch import checkpoint, store

# Stop iterating when the relative gain in captured energy falls below this threshold.
MIN_IMPROVEMENT = 0.01
_EPSILON = 1e-10


def latent_word_vectors(
    lines: DataFrame, dimensions: int = 20, min_docs: int = 5
) -> DataFrame:
    """Compute a ``vector`` for each word that occurs in at least ``min_docs`` documents.

    The vectors form a matrix with orthonormal columns.
    """
    counts = store(count_words(lines))
    dictionary = store(build_dictionary(counts, min_docs))
    dimensions = min(dimensions, dictionary.count())
    if dimensions == 0:
        return dictionary.select("word", "docs", array(lit(0.0)).alias("vector"))

    n_docs = counts.agg(count_distinct("doc")).scalar()
    matrix = TiledMatrix(counts, dictionary, log1p("cnt") * log(n_docs / col("docs")))
    subspace = _leading_subspace(matrix, dictionary, dimensions)
    return _orthonormalize(
        subspace.join(dictionary, col("node") == col("index")), dimensions
    )


def _leading_subspace(
    matrix: TiledMatrix, dictionary: DataFrame, dimensions: int
) -> DataFrame:
    """Run randomized subspace iteration (Halko, Martinsson and Tropp, 2011) with 2x oversampling.

    Only the Gram matrix is collected to the driver. Each tile applies the orthonormalizing rotation
    as part of the next matrix multiplication.
    """
    width, energy = 2 * dimensions, None
    words = matrix.word_factors(dictionary, seeded_random_vector("word", width))
    rotation = np.eye(width)
    while True:
        if matrix.has_parts:
            documents = matrix.apply(
                words, width, partial(_project_to_documents, rotation)
            )
            words = matrix.apply(documents, width, _project_to_words)
        else:
            words = matrix.apply(words, width, partial(_project_round_trip, rotation))
        eigvecs, eigvals, _ = np.linalg.svd(_gram_matrix(words, width), hermitian=True)
        energies = np.sqrt(eigvals)
        rotation = eigvecs / np.where(eigvals > _EPSILON * eigvals[0], energies, np.inf)
        # Ignore the first iteration's energies: the random initial vectors are not orthonormal.
        prev_energy = energy
        energy = 0.0 if energy is None else energies[:dimensions].sum()
        if prev_energy is not None and energy - prev_energy <= MIN_IMPROVEMENT * energy:
            projection = rotation[:, :dimensions]
            return words.withColumn(
                "vector", map_vectors("vector", lambda rows: rows @ projection)
            )


def _project_to_documents(
    rotation: np.ndarray, rows: SparseRows, _parts, _documents, words: np.ndarray
):
    return rows.times(words) @ rotation, None


def _project_to_words(
    rows: SparseRows, _parts, documents: np.ndarray, words: np.ndarray
):
    return None, rows.transposed(len(words)).times(documents)


def _project_round_trip(
    rotation: np.ndarray, rows: SparseRows, _parts, _documents, words: np.ndarray
):
    """Apply both projections in one pass, since vectors of unsplit documents need no shuffle."""
    return None, rows.transposed(len(words)).times(rows.times(words) @ rotation)


def _gram_matrix(rows: DataFrame, width: int) -> np.ndarray:
    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["vector"])
        return vectors.T @ vectors

    return sum_over_batches(rows.select("vector"), compute_batch_gram, (width, width))


def _orthonormalize(words: DataFrame, dimensions: int) -> DataFrame:
    """Orthonormalize the columns of the word vector matrix using only its Gram matrix.

    Unit vectors for the first words are appended as a fallback for rank-deficient matrices.
    """
    fallback = expr(f"transform(sequence(0, {dimensions - 1}), n -> double(index = n))")
    padded = checkpoint(
        words.select("word", "docs", concat("vector", fallback).alias("vector"))
    )
    basis_change = _gram_schmidt(_gram_matrix(padded, 2 * dimensions), dimensions)
    return padded.withColumn(
        "vector", map_vectors("vector", lambda vectors: vectors @ basis_change)
    )


def _gram_schmidt(gram: np.ndarray, dimensions: int) -> np.ndarray:
    """Return coefficients that orthonormalize the first ``dimensions`` independent columns."""
    basis = np.zeros((len(gram), 0))
    for candidate, norm_sq in zip(np.eye(len(gram)), gram.diagonal()):
        for _ in range(2):
            candidate = candidate - basis @ (basis.T @ gram @ candidate)
        residual_norm_sq = candidate @ gram @ candidate
        if basis.shape[1] < dimensions and residual_norm_sq > _EPSILON * max(
            norm_sq, 1
        ):
            basis = np.column_stack([basis, candidate / np.sqrt(residual_norm_sq)])
    return basis
