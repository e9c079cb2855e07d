"""Direct file access from tasks, using PyArrow instead of Hadoop.

PyArrow reads storage endpoints and credentials from its own environment, so it is used only for the
URI schemes listed in ``spark.lexitally.directSchemes``, such as ``file,hdfs,s3a``.
"""

import re

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from lexitally.storage.filesystem import FileEntry

DIRECT_SCHEMES_CONFIG_KEY = "spark.lexitally.directSchemes"

_URI = re.compile(r"(?s)([^:/]+:(?://[^/]*)?)(.*)")


def get_direct_schemes(spark: SparkSession) -> list[str]:
    """Return the URI schemes that tasks may access directly. Defaults to ``file`` only."""
    return [
        scheme.strip()
        for scheme in spark.conf.get(DIRECT_SCHEMES_CONFIG_KEY, "file").split(",")
    ]


class FileSystemCache:
    """Per-task cache of PyArrow file system connections for Hadoop-style paths."""

    def __init__(self):
        self._connections = {"file:": (fs.LocalFileSystem(), "")}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a Hadoop-style path to a PyArrow file system and the path within it."""
        fs_uri, uri_path = _URI.fullmatch(path).groups()
        if fs_uri not in self._connections:
            self._connections[fs_uri] = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", fs_uri)
            )
        arrow_fs, base_path = self._connections[fs_uri]
        return arrow_fs, base_path.rstrip("/") + uri_path

    def children(self, directory: str) -> list[FileEntry]:
        """List the immediate children of a directory."""
        arrow_fs, fs_path = self.locate(directory)
        return [
            FileEntry(
                f"{directory.rstrip('/')}/{child.base_name}",
                child.type == fs.FileType.Directory,
                child.size or 0,
                (child.mtime_ns or 0) // 1_000_000,
            )
            for child in arrow_fs.get_file_info(fs.FileSelector(fs_path))
        ]

    def open(self, path: str) -> NativeFile:
        """Open a file for random-access reads, without decompressing it."""
        arrow_fs, fs_path = self.locate(path)
        return arrow_fs.open_input_file(fs_path)
