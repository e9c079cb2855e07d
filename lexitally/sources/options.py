"""Reader options shared by the file sources."""

from pyspark.sql import SparkSession

from lexitally.session import parallel_tasks

# Read recursively, and fail on corrupt or missing files even if the session would ignore them.
READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

# Hadoop's default local file system cannot build a checksum path for file names with a colon.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

BATCH_BYTES_PER_CORE = 512 << 20

# By default a stream ignores files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "100000d"


def stream_options(spark: SparkSession) -> dict[str, str]:
    """Return options that accept files of any age and size micro-batches to the cluster."""
    batch_bytes = BATCH_BYTES_PER_CORE * parallel_tasks(spark)
    return {"maxFileAge": UNLIMITED_FILE_AGE, "maxBytesPerTrigger": str(batch_bytes)}


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings to list files with one task per core, not Spark's default of one per path."""
    n_cores = parallel_tasks(spark)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores)}
