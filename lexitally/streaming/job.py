"""Base class for streaming jobs, with one commit per micro-batch and exactly-once semantics."""

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexitally.session import use_default_settings, parallel_tasks
from lexitally.sources.options import listing_settings
from lexitally.storage.commits import Commit, CommitLog

# Late rows are never dropped, so state has no watermark and must be able to grow beyond the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its results and checkpoints under one root directory.

    Spark may replay a micro-batch after a restart. Commit numbers match batch IDs, so a committed
    batch is not applied twice, while an uncommitted one is invisible to readers and is retried.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.log = CommitLog(spark, f"{root}/commits")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, commit: Commit) -> None:
        """Write the changes from one micro-batch of the transformed stream to a pending commit."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the latest commit."""

    def run(
        self,
        stream: DataFrame,
        every: str | None = None,
        poll: Callable[[], None] = lambda: None,
    ) -> None:
        """Process the data that has arrived since the last run, then stop.

        Args:
            every: Trigger interval, such as ``"1 minute"``. If set, the job keeps running.
            poll: Callback that refreshes the source. Called at startup and once per interval.
        """
        spark = stream.sparkSession
        trigger = {"processingTime": every} if every else {"availableNow": True}
        # State cannot be repartitioned later, and Spark's default of 200 rarely suits the cluster.
        shuffle_settings = {"spark.sql.shuffle.partitions": str(parallel_tasks(spark))}
        settings = _STATE_STORE_DEFAULTS | shuffle_settings | listing_settings(spark)
        with use_default_settings(spark, settings):
            poll()
            last_poll_time, poll_interval = time.monotonic(), _interval_to_seconds(
                spark, every
            )
            writer = self.transform(stream).writeStream.outputMode(self.output_mode)
            writer = writer.foreachBatch(self._commit).trigger(**trigger)
            query = writer.start(checkpointLocation=f"{self.root}/checkpoints/results")
            try:
                while not query.awaitTermination(1):
                    if time.monotonic() - last_poll_time >= poll_interval:
                        last_poll_time = time.monotonic()
                        poll()
            finally:
                query.stop()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        last_committed_id = self.log.last.number if self.log.last else -1
        if batch_id == last_committed_id + 1:
            with self.log.commit("batch") as commit:
                self.apply(batch, commit)
        elif batch_id == last_committed_id:
            # Already committed, but Spark's state store only advances if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoints and commits under {self.root} are out of step"
            )


def _interval_to_seconds(spark: SparkSession, interval: str | None) -> float:
    if interval is None:
        return math.inf
    timestamp_expr = "timestamp_seconds(0) + cast(:interval AS interval)"
    return spark.sql(
        f"SELECT double({timestamp_expr})", {"interval": interval}
    ).first()[0]
