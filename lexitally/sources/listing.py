"""Parallel, single-pass file listing into a DataFrame.

Spark's built-in listing holds every path in driver memory and skips directories whose names start
with ``_`` or a dot. Here, tasks traverse the directories and write out the results. Each task
returns the directories beyond its quota for the next round, so a deep or wide subtree is quickly
redistributed across the cluster. File systems accessible only through Hadoop are listed by a thread
pool instead, with the same output schema.
"""

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched, chain
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from lexitally.functions.paths import HIDDEN_PREFIXES
from lexitally.session import parallel_tasks
from lexitally.storage.direct import FileSystemCache, get_direct_schemes
from lexitally.storage.filesystem import FileEntry, FileLister, qualify_path
from lexitally.storage.scratch import new_scratch_path, store

FOLDERS_PER_QUOTA = 128
TASKS_PER_CORE = 4
NUM_LISTING_THREADS = 16
ENTRIES_AT_ONCE = 100_000
MAX_INLINE_ENTRIES = 1000

_SCHEMA = "file string, is_folder boolean, size bigint, modified bigint"
_ENTRY_ARROW_TYPE = pa.struct(
    {"file": "string", "is_folder": "bool", "size": "int64", "modified": "int64"}
)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List files as ``file`` (full path), ``size`` and ``modified`` (epoch milliseconds).

    The path may be a file, a directory (listed recursively) or a glob. Files whose base names start
    with ``_`` or a dot are excluded. The result is a snapshot: reusing it does not list files again.

    Raises:
        FileNotFoundError: If nothing matches the path. An empty directory returns no rows instead.
    """
    lister = FileLister(spark, path)
    matches = filter(_should_include, lister.matches())
    if not supports_direct_access(spark, path):
        return _entries_to_dataframe(spark, _list_with_threads(lister, matches)).drop(
            "is_folder"
        )

    listings = [_entries_to_dataframe(spark, matches)]
    max_tasks = TASKS_PER_CORE * parallel_tasks(spark)
    while n_dirs := (pending_dirs := listings[-1].filter("is_folder")).count():
        partitioned_dirs = (
            pending_dirs.repartition(min(n_dirs, max_tasks))
            if n_dirs > 1
            else pending_dirs
        )
        listings.append(store(partitioned_dirs.mapInArrow(_list_in_partition, _SCHEMA)))
    return reduce(DataFrame.union, listings).filter(~col("is_folder")).drop("is_folder")


def supports_direct_access(spark: SparkSession, path: str) -> bool:
    """Return whether tasks may list and open files under the path directly through PyArrow."""
    return qualify_path(spark, path).partition(":")[0] in get_direct_schemes(spark)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of files under a path, without reading them."""
    hash_row = (
        list_files(spark, path)
        .agg(bit_xor(xxhash64("file", "size", "modified")))
        .first()
    )
    return hashlib.sha256(repr(hash_row[0]).encode()).hexdigest()[:16]


def _list_in_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def walk(root: str) -> Iterator[FileEntry]:
        pending_dirs = deque([root])
        for _ in range(FOLDERS_PER_QUOTA):
            if pending_dirs:
                yield from _split_files_and_folders(
                    fs_cache.children(pending_dirs.popleft()), pending_dirs
                )
        yield from (FileEntry(directory, True, 0, 0) for directory in pending_dirs)

    fs_cache = FileSystemCache()
    roots = (root for batch in batches for root in batch["file"].to_pylist())
    return map(
        _entries_to_record_batch,
        batched(chain.from_iterable(map(walk, roots)), ENTRIES_AT_ONCE),
    )


def _list_with_threads(
    lister: FileLister, matches: Iterable[FileEntry]
) -> Iterator[FileEntry]:
    """List files with a thread pool, traversing depth-first to limit pending directories."""
    pending_dirs = deque()
    yield from _split_files_and_folders(matches, pending_dirs)
    with ThreadPoolExecutor(NUM_LISTING_THREADS) as pool:
        while pending_dirs:
            dirs = [
                pending_dirs.pop()
                for _ in range(min(len(pending_dirs), NUM_LISTING_THREADS**2))
            ]
            dir_batches = [
                dirs[i::NUM_LISTING_THREADS]
                for i in range(min(len(dirs), NUM_LISTING_THREADS))
            ]
            for children in pool.map(lister.children, dir_batches):
                yield from _split_files_and_folders(children, pending_dirs)


def _split_files_and_folders(
    entries: Iterable[FileEntry], pending_dirs: deque
) -> Iterator[FileEntry]:
    for entry in filter(_should_include, entries):
        if entry.is_folder:
            pending_dirs.append(entry.path)
        else:
            yield entry


def _should_include(entry: FileEntry) -> bool:
    return entry.is_folder or not basename(entry.path).startswith(HIDDEN_PREFIXES)


def _entries_to_dataframe(
    spark: SparkSession, entries: Iterable[FileEntry]
) -> DataFrame:
    """Build a DataFrame, writing entries to Parquet in chunks unless they fit inline in the plan."""
    chunks = batched(entries, ENTRIES_AT_ONCE)
    if len(first_chunk := next(chunks, ())) < min(MAX_INLINE_ENTRIES, ENTRIES_AT_ONCE):
        return spark.createDataFrame(pa.table(_entries_to_record_batch(first_chunk)))
    path = new_scratch_path(spark)
    for chunk in chain([first_chunk], chunks):
        chunk_df = spark.createDataFrame(pa.table(_entries_to_record_batch(chunk)))
        chunk_df.coalesce(1).write.parquet(path, mode="append")
    return spark.read.schema(_SCHEMA).parquet(path)


def _entries_to_record_batch(entries: tuple[FileEntry, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(entries, _ENTRY_ARROW_TYPE))
