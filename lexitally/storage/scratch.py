"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from lexitally.storage import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_WORKSPACE: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster must name one,
    since its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or dirname(current_dir) != filesystem.qualify_path(
            spark, configured_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexitally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the active workspace, or in the shared directory if there is none."""
    return _make_unique_path(_WORKSPACE.get() or get_shared_dir(spark))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope scratch tables to a temporary directory that is deleted on exit.

    Yields a function that stores a result outside that directory so that it survives cleanup.
    """
    parent_dir = _WORKSPACE.get() or get_shared_dir(spark)
    with filesystem.temporary_folder(spark, parent_dir) as temp_dir:
        token = _WORKSPACE.set(temp_dir)
        try:
            yield lambda df: store(df, _make_unique_path(parent_dir))
        finally:
            _WORKSPACE.reset(token)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table (a scratch path by default) and read it back.

    Compared with a checkpoint, this uses less space, allows column pruning and gives the planner
    accurate size statistics, but does not preserve partitioning.
    """
    spark = frame.sparkSession
    path = path or new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _make_unique_path(parent_dir: str) -> str:
    return f"{parent_dir}/lexitally-{uuid.uuid4().hex}"
