"""Distributed matrix operations: NumPy computes per-task results and Spark aggregates them."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lexitally.session import parallel_tasks

# Maximum number of cells in any one of a task's working matrices.
MAX_CELLS = 1 << 22

# Rows up to this density use sparse multiplication; denser rows use a dense matrix product.
_SPARSE_DENSITY_THRESHOLD = 0.1
_CHUNK_SCHEMA = "start bigint, cells binary"


class SparseRows(NamedTuple):
    """A batch of sparse vectors in coordinate (COO) format, ordered by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, indices: pa.ListArray, values: pa.ListArray | None = None) -> Self:
        """Build from two Arrow list columns of equal shape. Without values, every entry is 1."""
        rows = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
        columns = indices.flatten().to_numpy().astype(np.intp, copy=False)
        entries = np.ones(len(rows)) if values is None else values.flatten().to_numpy()
        return cls(len(indices), rows, columns, entries)

    def by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each row length, yield the row indices and a matrix of their entries' offsets."""
        lengths = np.bincount(self.rows, minlength=self.height)
        row_offsets = np.cumsum(lengths) - lengths
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            yield rows, row_offsets[rows, None] + np.arange(length)

    def to_dense(self, width: int) -> np.ndarray:
        """Convert to a dense matrix with ``width`` columns."""
        dense = np.zeros((self.height, width))
        dense[self.rows, self.columns] = self.values
        return dense

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        result_columns = [
            np.bincount(self.rows, self.values * column[self.columns], self.height)
            for column in np.ascontiguousarray(matrix.T)
        ]
        return np.array(result_columns).T

    def transposed(self, width: int) -> Self:
        """Return the transpose by swapping the row and column indices."""
        return type(self)(width, self.columns, self.rows, self.values)


def to_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    height, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(height + 1, dtype=np.int32) * width, matrix.ravel()
    )


def map_vectors(
    vectors: Column | str, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix function to a column of dense vectors, one batch at a time."""

    @arrow_udf("array<double>")
    def transform_batch(batch: pa.Array) -> pa.Array:
        return from_matrix(func(to_matrix(batch)))

    return transform_batch(vectors)


def sum_over_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``summarize`` returns for each record batch.

    Each core computes one partial sum. If these are too large to collect together, they are split
    into chunks and reduced on the cluster, so only the final sum reaches the driver.
    """
    num_cores = parallel_tasks(df.sparkSession)
    total = np.zeros(math.prod(shape))
    chunk_size = max(1, MAX_CELLS // num_cores)
    sum_partition = partial(_partial_sum_chunks, summarize, chunk_size)
    chunks = df.coalesce(num_cores).mapInArrow(sum_partition, _CHUNK_SCHEMA)
    if total.size > chunk_size:
        chunks = chunks.groupBy("start").applyInArrow(_sum_chunks, _CHUNK_SCHEMA)
    for start, cells in zip(*chunks.toArrow().columns):
        total[start.as_py() : start.as_py() + chunk_size] += np.frombuffer(
            cells.as_buffer()
        )
    return total.reshape(shape)


def compute_column_products(vectors: DataFrame, width: int) -> DataFrame:
    """Compute the ``dot`` product and co-occurrence count ``both`` for each column pair ``a < b``.

    Each task sums the products for its own partition, so pairs of entries are never shuffled.
    A result too large for one task is computed in stripes, with one pass over the rows per stripe.

    Args:
        vectors: A sparse matrix with one matrix row per record, as ``indices`` and ``values``.
    """
    # A zero row leaves the sums unchanged and ensures every pair appears, even for empty input.
    zero_row = vectors.sparkSession.sql("SELECT array() AS indices, array() AS values")
    rows = vectors.select("indices", "values").unionByName(zero_row)
    stripe_size = max(1, MAX_CELLS // max(1, width))
    stripes = (
        rows.mapInArrow(
            partial(
                _multiply_stripe, range(start, min(start + stripe_size, width)), width
            ),
            "a bigint, b bigint, both bigint, dot double",
        )
        for start in range(0, max(1, width), stripe_size)
    )
    by_pair = reduce(DataFrame.union, stripes).groupBy("a", "b")
    return by_pair.agg(F.sum("both").alias("both"), F.sum("dot").alias("dot"))


def _partial_sum_chunks(
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = sum(summarize(batch).ravel() for batch in batches if batch.num_rows)
    if isinstance(total, np.ndarray):
        for start in range(0, total.size, size):
            yield _make_chunk_batch(start, total[start : start + size])


def _sum_chunks(pieces: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(cells.as_buffer()) for cells in pieces["cells"])
    return pa.table(_make_chunk_batch(pieces["start"][0].as_py(), total))


def _make_chunk_batch(start: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": [start], "cells": [cells.astype(np.float64).tobytes()]}
    )


def _group_rows_by_length(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded column index and value matrices for equal-length rows with 2+ entries."""
    for batch in batches:
        rows = SparseRows.of(*batch.columns)
        for _, offsets in rows.by_length():
            height, length = offsets.shape
            if length > 1:
                chunk_size = max(
                    1,
                    MAX_CELLS
                    // max(
                        width, min(length, int(_SPARSE_DENSITY_THRESHOLD * width)) ** 2
                    ),
                )
                for chunk_offsets in np.split(
                    offsets, range(chunk_size, height, chunk_size)
                ):
                    yield rows.columns[chunk_offsets], rows.values[
                        chunk_offsets
                    ].astype(np.float64)


def _multiply_stripe(
    stripe: range, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dot, cooccurrences = np.zeros((2, len(stripe), width))
    for columns, values in _group_rows_by_length(batches, width):
        if columns.shape[1] <= _SPARSE_DENSITY_THRESHOLD * width:
            in_stripe = (columns >= stripe.start) & (columns < stripe.stop)
            rows = np.nonzero(in_stripe)[0]
            cell_indices = columns[in_stripe][:, None] - stripe.start, columns[rows]
            products = values[in_stripe][:, None] * values[rows]
            np.add.at(dot, cell_indices, products)
            np.add.at(cooccurrences, cell_indices, products != 0)
        else:
            dense = np.zeros((len(columns), width))
            np.put_along_axis(dense, columns, values, axis=1)
            nonzero_mask = (dense != 0).astype(np.float64)
            dot += dense[:, stripe.start : stripe.stop].T @ dense
            cooccurrences += (
                nonzero_mask[:, stripe.start : stripe.stop].T @ nonzero_mask
            )
    a, b = np.triu_indices(len(stripe), stripe.start + 1, width)
    yield pa.record_batch(
        {
            "a": a + stripe.start,
            "b": b,
            "both": cooccurrences[a, b].astype(np.int64),
            "dot": dot[a, b],
        }
    )
