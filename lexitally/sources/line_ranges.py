"""Byte-range splits for reading one text file in parallel.

A line belongs to the range that contains its first byte. Adjacent ranges align their shared
boundary to the same line start, so each line is read exactly once and no character or CRLF is split.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence, when

PROBE_BYTES = 16 << 10
# Each read from remote storage is a separate request.
BUFFER_BYTES = 4 << 20

_LINE_ENDING = re.compile(rb"\r\n?|\n")


def split_into_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Expand rows of ``file`` and ``size`` into byte ranges: ``file``, ``start`` and ``stop``.

    The last range of each file has a null ``stop``. Empty files and gzip files, which are not
    splittable, produce a single range.
    """
    file, start = col("file"), col("start")
    last_byte = when(file.endswith(".gz"), 0).otherwise(
        greatest(col("size") - 1, lit(0))
    )
    ranges = files.withColumn(
        "start", explode(sequence(lit(0), last_byte, lit(range_bytes)))
    )
    stop = start + range_bytes
    return ranges.select(file, start, when(stop <= last_byte, stop).alias("stop"))


def open_line_range(file: pa.NativeFile, start: int, stop: int | None) -> pa.NativeFile:
    """Open a stream over the lines that begin in ``[start, stop)``, including line endings."""
    size = file.size()
    stop = size if stop is None else stop
    aligned_start = _find_next_line_start(file, start, stop)
    n_bytes = (
        _find_next_line_start(file, stop, size) - aligned_start
        if aligned_start < stop
        else 0
    )
    return pa.BufferedInputStream(
        file.get_stream(aligned_start, n_bytes), min(n_bytes + 1, BUFFER_BYTES)
    )


def _find_next_line_start(file: pa.NativeFile, position: int, limit: int) -> int:
    """Return the offset of the first line starting at or after ``position``, capped at ``limit``.

    The limit prevents every range within a very long line from scanning to the end of that line.
    """
    if position in (0, limit):
        return position
    for offset in range(position - 1, limit, PROBE_BYTES):
        # Read one extra byte to detect a CRLF that spans the probe boundary.
        match = _LINE_ENDING.search(file.read_at(PROBE_BYTES + 1, offset))
        if match and match.start() < PROBE_BYTES:
            return min(offset + match.end(), limit)
    return limit
