"""File system operations that Spark's readers and writers do not provide, for any Hadoop URI."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
STATUSES_AT_ONCE = 10_000

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


class FileEntry(NamedTuple):
    """A file or directory, with its size in bytes and modification time in epoch milliseconds."""

    path: str
    is_folder: bool
    size: int
    modified: int


class FileLister:
    """Lists the entries matching a path or glob and the contents of directories. Thread-safe."""

    def __init__(self, spark: SparkSession, pattern: str):
        jvm_class = partial(getattr, spark._jvm)
        self._pattern = pattern
        self._system, self._location = _resolve_hadoop_path(spark, pattern)
        self._path = jvm_class("org.apache.hadoop.fs.Path")
        self._arrays = jvm_class("java.util.Arrays")
        self._object = jvm_class("java.lang.Object")
        self._copy = jvm_class("java.lang.System").arraycopy
        self._new_array = spark.sparkContext._gateway.new_array
        self._java = jvm_class
        self._map = jvm_class("org.apache.commons.collections4.CollectionUtils").collect
        self._join = jvm_class("org.apache.commons.lang3.StringUtils").join

    def matches(self) -> Iterator[FileEntry]:
        """Return the entries matching the pattern. A non-glob path matches only itself.

        Raises:
            FileNotFoundError: If nothing matches.
        """
        if _GLOB_CHARACTER.search(self._pattern):
            if statuses := self._system.globStatus(self._location):
                return self._entries(statuses)
        elif self._system.exists(self._location):
            status = self._system.getFileStatus(self._location)
            metadata = (
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            return iter([FileEntry(status.getPath().toString(), *metadata)])
        raise FileNotFoundError(f"Path does not exist: {self._pattern}")

    def children(self, folders: Sequence[str]) -> Iterator[FileEntry]:
        """List the direct children of the directories eagerly and return a lazy iterator."""
        hadoop_paths = self._new_array(self._path, len(folders))
        for i, folder in enumerate(folders):
            hadoop_paths[i] = self._path(folder)
        return self._entries(self._system.listStatus(hadoop_paths))

    def _entries(self, statuses) -> Iterator[FileEntry]:
        """Convert statuses in batches, fetching each field as one string to minimize Py4J calls."""
        for start in range(0, len(statuses), STATUSES_AT_ONCE):
            array = self._new_array(
                self._object, min(STATUSES_AT_ONCE, len(statuses) - start)
            )
            self._copy(statuses, start, array, 0, len(array))
            batch = self._arrays.asList(array)
            paths, dir_flags, sizes, mtimes = (
                self._join(self._map(batch, getter), "\0").split("\0")
                for getter in self._getters
            )
            for path, dir_flag, size, mtime in zip(paths, dir_flags, sizes, mtimes):
                yield FileEntry(path, dir_flag == "true", int(size), int(mtime))

    @cached_property
    def _getters(self) -> list:
        """Getters of the public ``FileStatus``, as some file systems return a private subclass."""
        status_class = self._java("org.apache.hadoop.fs.FileStatus")._java_lang_class
        transformer_class = self._java(
            "org.apache.commons.collections4.Transformer"
        )._java_lang_class
        unreflect = (
            self._java("java.lang.invoke.MethodHandles").publicLookup().unreflect
        )
        make_proxy = self._java(
            "java.lang.invoke.MethodHandleProxies"
        ).asInterfaceInstance
        names = "getPath", "isDirectory", "getLen", "getModificationTime"
        return [
            make_proxy(transformer_class, unreflect(status_class.getMethod(name, None)))
            for name in names
        ]


def literally(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def fail_if_exists(spark: SparkSession, path: str) -> None:
    """Fail fast if an output path already exists, before any output is computed."""
    if exists(spark, path):
        raise FileExistsError(f"Output path {path} already exists")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, unescaped path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_bytes(spark: SparkSession, file: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, file)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def make_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory under ``parent`` and delete it on exit."""
    folder = f"{parent}/lexitally-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the success marker in a directory, unless Spark's writer already has."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.createNewFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains the success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
