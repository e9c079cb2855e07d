"""Extraction of raw files stored in a table, with one ``path`` and ``content`` per row."""

import posixpath
from collections.abc import Iterable
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, Row

from lexitally.storage import filesystem
from lexitally.storage.direct import FileSystemCache
from lexitally.storage.scratch import new_scratch_path


def unpack_files(files: DataFrame, output_dir: str | None = None) -> str:
    """Write each row's content to its path under a shared directory, and return that directory.

    Defaults to a new scratch directory. Executors write the files and a retried task rewrites the
    same bytes, so read the directory only after this returns. Writes go through PyArrow, which
    reads remote storage credentials from its own environment rather than the Hadoop configuration.
    """
    spark = files.sparkSession
    root = filesystem.qualify_path(spark, output_dir or new_scratch_path(spark))
    filesystem.make_directory(spark, root)
    files.select("path", "content").foreachPartition(partial(_write_files, root))
    return root


def _write_files(root: str, files: Iterable[Row]) -> None:
    arrow_fs, base_path = FileSystemCache().locate(root)
    if (
        root.startswith("file:")
        and arrow_fs.get_file_info(base_path).type != fs.FileType.Directory
    ):
        raise FileNotFoundError(f"{root} is not shared with this executor")
    for path, content in files:
        if posixpath.isabs(path) or ".." in path.split("/"):
            raise ValueError(f"File path {path!r} leads out of the target folder")
        target_path = posixpath.join(base_path, path)
        arrow_fs.create_dir(posixpath.dirname(target_path))
        with arrow_fs.open_output_stream(target_path, compression=None) as stream:
            stream.write(content)
