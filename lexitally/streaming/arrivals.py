"""Discover new raw files under a path and expose their paths as a stream."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources.listing import list_files
from lexitally.sources.options import UNLIMITED_FILE_AGE
from lexitally.sources.text_files import read_files
from lexitally.storage import filesystem
from lexitally.storage.scratch import workspace

MAX_BATCH_FILES = 100_000

_SCHEMA = "file string, size bigint"


class FileArrivalLog:
    """An append-only table that records each discovered file once, regardless of its age.

    Spark's file stream source silently skips some file names. Streaming this table instead gives
    a job exactly the files that a batch run reads.
    """

    def __init__(self, spark: SparkSession, watched_path: str, table_path: str):
        self._spark = spark
        self._watched_path = watched_path
        self._table_path = table_path
        filesystem.make_directory(spark, table_path)

    def poll(self) -> None:
        """Append the files that are not yet in the table."""
        known_files = self._spark.read.schema(_SCHEMA).parquet(self._table_path)
        with workspace(self._spark):
            current_files = list_files(self._spark, self._watched_path).select(
                known_files.columns
            )
            if not (
                new_files := current_files.join(known_files, "file", "left_anti")
            ).isEmpty():
                writer = new_files.hint("rebalance").write.option(
                    "maxRecordsPerFile", MAX_BATCH_FILES
                )
                writer.parquet(self._table_path, mode="append")

    def stream(self) -> DataFrame:
        """Stream ``file`` and ``size`` rows, at most ``MAX_BATCH_FILES`` per micro-batch."""
        reader = self._spark.readStream.schema(_SCHEMA).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.option("maxFilesPerTrigger", 1).parquet(self._table_path)


def read_batch_lines(batch: DataFrame) -> DataFrame:
    """Read the lines of the files in one micro-batch of :meth:`FileArrivalLog.stream`."""
    return read_files(batch)
