"""Line-oriented readers for raw text files.

The path may be a file, a directory (read recursively) or a glob, on any Hadoop file system. Lines
end with LF, CR or CRLF, a leading byte-order mark is dropped, and files are decompressed based on
their extension. Files whose base names start with ``_`` or a dot are skipped; directory names are
not filtered. Any other unreadable file fails the job, regardless of the session's defaults.

A collection may have more file paths than fit in driver memory, so the listing is partitioned
across tasks that open the files directly. Large uncompressed files are first split into byte
ranges. Spark's text source, which needs every path on the driver, is used for large files when
there are few of them, for uncommon codecs, and for file systems accessible only through Hadoop.
"""

import gzip
import io
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from posixpath import basename

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    substr,
    substring_index,
    when,
)

from lexitally.functions.paths import base_name, is_hidden, decode_uri
from lexitally.session import use_default_settings, parallel_tasks
from lexitally.sources.line_ranges import split_into_ranges, open_line_range
from lexitally.sources.listing import supports_direct_access, list_files
from lexitally.sources.options import (
    READ_OPTIONS,
    NO_CHECKSUM_OPTIONS,
    listing_settings,
)
from lexitally.storage import filesystem
from lexitally.storage.direct import FileSystemCache, get_direct_schemes

SMALL_FILE_BYTES = 16 << 20
MAX_NAMED_LARGE_FILES = 10_000
TASK_BYTES = 128 << 20
# Estimated cost of opening a file, in bytes read. This bounds the number of files per task.
FILE_OPEN_COST_BYTES = 16 << 10
BATCH_CHARACTERS = 1 << 19

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Hadoop codec extensions, except lowercase ``.gz``.
_OTHER_CODEC_PATTERN = (
    r"\.(?!gz\z)(?i:bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zstd?)\z"
)
# Spark's file sources skip files with this suffix, even when their paths are passed explicitly.
_COPYING_SUFFIX = "._COPYING_"
# Every path that Spark's listing skips has a component matching this pattern.
_HIDDEN_PATH_PATTERN = rf"(\A|/)[_.]|{re.escape(_COPYING_SUFFIX)}(/|\z)"
_HADOOP_TEXT_INPUT_CLASSES = (
    "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
    "org.apache.hadoop.io.LongWritable",
    "org.apache.hadoop.io.Text",
)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under a path into a single ``text`` column."""
    return read_corpus(spark, path).select("text")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``path`` (relative to the input directory), ``doc`` (base name) and ``text``."""
    files = list_files(spark, path)
    prefix_length = len(_get_base_path(spark, path))

    def to_relative_path(column: str) -> Column:
        return substr(column, lit(prefix_length + 1))

    if supports_direct_access(spark, path):
        lines = read_files(files)
    else:
        hidden_path_lines = read_files(
            files.filter(to_relative_path("file").rlike(_HIDDEN_PATH_PATTERN))
        )
        lines = _read_through_spark(spark, [path])
        lines = lines.filter(
            ~to_relative_path("path").rlike(_HIDDEN_PATH_PATTERN)
        ).union(hidden_path_lines)
    return lines.withColumn("path", to_relative_path("path"))


def read_files(files: DataFrame) -> DataFrame:
    """Read files listed by ``file`` and ``size`` into lines: full ``path``, ``doc`` and ``text``."""
    spark = files.sparkSession
    file = col("file")
    size = col("size")
    has_direct_scheme = substring_index(file, ":", 1).isin(get_direct_schemes(spark))
    use_direct_read = (
        has_direct_scheme & size.isNotNull() & ~file.rlike(_OTHER_CODEC_PATTERN)
    )
    is_large = use_direct_read & (size > SMALL_FILE_BYTES)
    read_costs = [
        when(condition, size + FILE_OPEN_COST_BYTES)
        for condition in (use_direct_read, is_large)
    ]
    totals = files.agg(
        count("*"), *map(count, read_costs), *map(F.sum, read_costs)
    ).first()
    n_files, n_direct, n_large, n_bytes, large_bytes = (total or 0 for total in totals)
    if n_large <= MAX_NAMED_LARGE_FILES:
        use_direct_read &= ~is_large
        n_direct = n_direct - n_large
        n_bytes = n_bytes - large_bytes

    line_dfs = []
    if n_direct:
        n_tasks = max(
            min(n_direct, parallel_tasks(spark)), math.ceil(n_bytes / TASK_BYTES)
        )
        ranges = split_into_ranges(files.filter(use_direct_read), SMALL_FILE_BYTES)
        partitioned_ranges = ranges.repartition(n_tasks, "file", "start")
        lines = partitioned_ranges.mapInArrow(
            _read_partition, "path string, text string"
        )
        line_dfs.append(lines.select("path", base_name("path").alias("doc"), "text"))
    if n_direct < n_files or not line_dfs:
        fallback_paths = files.filter(~use_direct_read).toArrow()["file"].to_pylist()
        spark_paths = [
            filesystem.literally(f)
            for f in fallback_paths
            if not f.endswith(_COPYING_SUFFIX)
        ]
        line_dfs.append(_read_through_spark(spark, spark_paths))
        line_dfs += [
            _read_with_hadoop(spark, f)
            for f in fallback_paths
            if f.endswith(_COPYING_SUFFIX)
        ]
    return reduce(DataFrame.union, line_dfs)


def _read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    chunks = []
    buffered_chars = 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        for chunk in _read_range_chunks(fs_cache, **row):
            chunks.append((row["file"], chunk))
            if (buffered_chars := buffered_chars + len(chunk) + 1) >= BATCH_CHARACTERS:
                yield _chunks_to_line_batch(chunks)
                chunks, buffered_chars = [], 0
    if chunks:
        yield _chunks_to_line_batch(chunks)


def _read_range_chunks(
    fs_cache: FileSystemCache, file: str, start: int, stop: int | None
) -> Iterator[str]:
    """Yield the lines that begin in a file's byte range, as chunks of LF-separated lines."""
    try:
        with fs_cache.open(file) as raw_file:
            byte_stream = open_line_range(raw_file, start, stop)
            if file.endswith(".gz"):
                byte_stream = gzip.GzipFile(fileobj=byte_stream, mode="rb")
            reader = io.TextIOWrapper(byte_stream, "utf-8", "replace")
            bom = "" if start else _BYTE_ORDER_MARK
            while chunk := (
                reader.read(BATCH_CHARACTERS) + reader.readline()
            ).removeprefix(bom):
                yield chunk.removesuffix("\n")
                bom = ""
    except Exception as error:
        raise OSError(f"Cannot read {file}: {error}") from error


def _chunks_to_line_batch(chunks: Sequence[tuple[str, str]]) -> pa.RecordBatch:
    files, texts = map(pa.array, zip(*chunks))
    lines = pc.split_pattern(texts, "\n")
    paths = files.take(np.repeat(np.arange(len(files)), lines.value_lengths()))
    return pa.record_batch({"path": paths, "text": lines.flatten()})


def _read_through_spark(spark: SparkSession, paths: list[str]) -> DataFrame:
    with use_default_settings(spark, listing_settings(spark)):
        raw_df = spark.read.load(paths, "text", **READ_OPTIONS, **NO_CHECKSUM_OPTIONS)
    file_name = col("_metadata.file_name")
    file_path = col("_metadata.file_path")
    return raw_df.filter(~is_hidden(file_name)).select(
        decode_uri(file_path).alias("path"),
        decode_uri(file_name).alias("doc"),
        make_valid_utf8("value").alias("text"),
    )


def _read_with_hadoop(spark: SparkSession, file: str) -> DataFrame:
    # The setting is a comma-separated list of globs, so it needs a second level of escaping.
    escaped_path = re.sub(r"[,\\]", r"\\\g<0>", filesystem.literally(file))
    hadoop_conf = {"mapreduce.input.fileinputformat.inputdir": escaped_path}
    records = spark.sparkContext.newAPIHadoopRDD(
        *_HADOOP_TEXT_INPUT_CLASSES, conf=hadoop_conf
    )
    lines = spark.createDataFrame(records, "offset long, text string")
    return lines.select(
        lit(file).alias("path"), lit(basename(file)).alias("doc"), "text"
    )


def _get_base_path(spark: SparkSession, path: str) -> str:
    """Return the deepest directory containing all possible matches, with a trailing slash."""
    qualified_path = filesystem.qualify_path(spark, path)
    literal_prefix = re.split(r"[*?\[{\\]", qualified_path, maxsplit=1)[0]
    if literal_prefix == qualified_path and not filesystem.is_file(spark, path):
        return f"{qualified_path.rstrip('/')}/"
    return literal_prefix[: literal_prefix.rindex("/") + 1]
