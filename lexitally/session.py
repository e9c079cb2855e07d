"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint every step, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One key may hold a third of all rows, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression doubles the cost of planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return builder.getOrCreate()


def parallel_tasks(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently, accounting for dynamic allocation."""
    parallelism = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return parallelism
    if max_executors := spark.conf.get("spark.dynamicAllocation.maxExecutors", None):
        return max(
            parallelism,
            int(max_executors) * int(spark.conf.get("spark.executor.cores", "1")),
        )
    return max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages that must not be coalesced by size."""
    return max(
        parallel_tasks(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply defaults for settings that the user has not configured."""
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return forced_settings(spark, missing_settings)
