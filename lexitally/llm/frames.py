"""DataFrame utilities shared by several operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexitally.session import use_default_settings
from lexitally.storage.scratch import store

GROUP_BATCH_ROWS = 8192

# Keep batches small: each batch of texts has several off-heap copies across the JVM and Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"
_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    _BATCH_SETTING: _BATCH_BYTES,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a compressed table in the shared scratch directory.

    Its shuffle files are cleaned up afterwards. Spark splits skewed keys in upstream joins, but
    only when the other side is also a materialized table, not an aggregate on the join key.
    """
    with use_default_settings(df.sparkSession, _STORE_SETTINGS):
        return store(df)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size for the rest of the session, unless the user has already set it."""
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)


def hash_sample(df: DataFrame, key: str, size: int) -> pa.Table:
    """Collect at most ``size`` rows of a materialized table, ordered by the hash column ``key``."""
    # Downsample first so that each partition does not send a full sample to the final merge.
    modulus = max(1, df.count() // (2 * size))
    return df.filter(df[key] % modulus == 0).orderBy(key).limit(size).toArrow()


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sort the rows within each group and apply ``func`` to batches of complete groups.

    Groups must be bounded in size, and keys must be non-null integers. Unlike ``applyInArrow``,
    this is efficient for a large number of very small groups.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, _rebatch_by_group(batches, keys))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(map_partition, schema)
    )


def numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator:
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), GROUP_BATCH_ROWS):
            rows = batch.slice(start, GROUP_BATCH_ROWS)
            if last_group_start := np.flatnonzero(
                group_starts(*numpy_columns(rows, *keys))
            )[-1]:
                yield pa.concat_batches([*buffered, rows.slice(0, last_group_start)])
                buffered = []
            buffered.append(rows.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
