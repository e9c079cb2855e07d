"""Backfills that replay stored input through a streaming job.

Rerunning a backfill with the same root resumes where it stopped.
"""

import math
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from lexitally.operators.batches import iter_ordered_batches
from lexitally.session import parallel_tasks
from lexitally.sources.file_archive import unpack_files
from lexitally.sources.options import UNLIMITED_FILE_AGE
from lexitally.sources.tables import Tables, get_schema_ddl
from lexitally.storage.commits import CommitLog
from lexitally.streaming.job import StreamJob
from lexitally.streaming.reports import StreamingBagOfWords

MIN_BATCHES = 3
MAX_BATCH_FILES_PER_CORE = 4

_ARRIVAL_ORDER_COLUMNS = {"corpus_lines": "arrived_at", "doc_changes": "change_id"}
_PART_FILES_SCHEMA = "file string, size bigint, modified bigint"
_COPIED, _IN_PLACE = "copied", "in-place"


def replay_table(job: StreamJob, tables: Tables, table_name: str) -> DataFrame:
    """Stream an input table through a job in several micro-batches and return the job's result.

    Files may be added to the table between runs. Each file is processed once.

    Raises:
        FileExistsError: If a file recorded by an earlier run has been modified or deleted.
    """
    spark = tables.read(table_name).sparkSession
    source_path = _prepare_stream_source(
        tables, table_name, CommitLog(spark, f"{job.root}/input")
    )
    num_files = spark.read.load(source_path, "binaryFile").count()
    num_cores = parallel_tasks(spark)
    files_per_batch = min(
        math.ceil(num_files / MIN_BATCHES), MAX_BATCH_FILES_PER_CORE * num_cores
    )
    reader = spark.readStream.schema(get_schema_ddl(table_name)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    job.run(reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(source_path))
    return job.result()


def replay_files(job: StreamingBagOfWords, files: DataFrame) -> DataFrame:
    """Unpack a file table into a watched directory, oldest first, and return the job's result.

    The job is restarted after each batch of files, as it would be by a periodic scheduler.
    """
    landing_dir = f"{job.root}/inbox"
    for _, batch in iter_ordered_batches(
        files, unix_micros("modified_at"), MIN_BATCHES
    ):
        job.watch(unpack_files(batch, landing_dir))
    return job.result()


def _prepare_stream_source(tables: Tables, table_name: str, log: CommitLog) -> str:
    """Record the table's new files and return the source path for streaming all of its rows.

    Micro-batches consume whole files, so a table that starts with too few is repartitioned into a
    copy. Otherwise it is read in place. The first run fixes this mode, because the stream tracks
    processed files by path. A file's log entry and its copy are committed together, so an
    interruption neither loses nor duplicates it.
    """
    known_files = log.read_all("files", _PART_FILES_SCHEMA)
    current_files = tables.parts(table_name)
    if log.last and (stale_entry := known_files.subtract(current_files).first()):
        raise FileExistsError(
            f"{stale_entry.file} has changed or gone since {log.root} recorded it"
        )
    new_files = current_files.subtract(known_files) if log.last else current_files
    if not log.last or not new_files.isEmpty():
        initial_mode = _COPIED if current_files.count() < MIN_BATCHES else _IN_PLACE
        with log.commit(log.last.label if log.last else initial_mode) as pending_commit:
            new_files.write.parquet(f"{pending_commit.path}/files")
            if pending_commit.label == _COPIED:
                new_rows = tables.read_parts(
                    table_name, new_files.toArrow()["file"].to_pylist()
                )
                num_partitions = MIN_BATCHES * parallel_tasks(log.spark)
                repartitioned = new_rows.repartitionByRange(
                    num_partitions, _ARRIVAL_ORDER_COLUMNS[table_name]
                )
                repartitioned.write.parquet(f"{pending_commit.path}/rows")
    if log.last.label == _IN_PLACE:
        return tables.path(table_name)
    commit_dirs = ",".join(basename(commit.path) for commit in log.commits)
    return f"{log.root}/{{{commit_dirs}}}/rows"
