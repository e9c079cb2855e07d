"""Reassemble files from delivered lines and list the byte ranges that need redelivery.

A line is misplaced if earlier lines overlap its offset, and there is a gap if they end short of
it, so a running maximum of end offsets is enough to validate a file. It is computed within offset
blocks, and only each block's maximum is carried forward, so no task has to hold an entire file.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    nvl,
    octet_length,
    sort_array,
    struct,
    try_add,
    when,
)

from lexitally.functions.checksums import combine_crc32
from lexitally.operators.joins import salted_join
from lexitally.storage.commits import CommitLog
from lexitally.storage.scratch import store, workspace

BLOCK_BYTES = 16 << 20
PIECE_BYTES = 1 << 18

_BLOCK_KEY = ["file_id", "block"]
_CONTENTS_SCHEMA = "file_id bigint, start bigint, content binary"
_MAX_POSITION = 2**63 - 1


def reassemble(lines: DataFrame, source: str, root: str) -> DataFrame:
    """Write the four reassembly tables in one commit and return the ``files`` table.

    ``files`` summarizes every file. ``contents`` holds the bytes of complete files, in chunks
    sorted by ``file_id`` and ``start``. ``redelivery`` lists each ``missing`` range and each
    ``lost`` offset, from ``first`` to ``last``. ``set_aside`` holds the lines of all other files.

    Args:
        source: A fingerprint of the input. The write is skipped if it matches the last commit.
    """
    spark = lines.sparkSession

    def write(folder: str) -> None:
        with workspace(spark):
            _write_tables(
                store(
                    _flag_gaps_and_misplaced_lines(store(_deduplicate_by_offset(lines)))
                ),
                folder,
            )

    return spark.read.parquet(
        f"{CommitLog(spark, root).write_once(source, write)}/files"
    )


def read_file(spark: SparkSession, root: str, file_id: int) -> Iterator[bytes]:
    """Iterate over a file's byte chunks in the last commit. Only complete files have chunks."""
    chunks = CommitLog(spark, root).read_last("contents", _CONTENTS_SCHEMA)
    sorted_chunks = chunks.filter(col("file_id") == file_id).orderBy("start")
    return (bytes(chunk.content) for chunk in sorted_chunks.toLocalIterator())


def _deduplicate_by_offset(lines: DataFrame) -> DataFrame:
    """Keep the longest ``text`` per file offset and add its trailing LF's position as ``end``."""
    size = octet_length("text")
    longest_text = F.min(when(size.isNotNull(), struct(-size, "text")))["text"].alias(
        "text"
    )
    end = when(size.isNotNull(), nvl(try_add("byte_offset", size), lit(_MAX_POSITION)))
    deduplicated = lines.groupBy("file_id", "byte_offset").agg(longest_text)
    return deduplicated.withColumns(
        {"end": end, "block": expr(f"byte_offset div {BLOCK_BYTES}")}
    )


def _flag_gaps_and_misplaced_lines(lines: DataFrame) -> DataFrame:
    """Add a ``misplaced`` flag and ``gap``, the missing byte range that ends at each row."""
    offset = col("byte_offset")
    has_text = col("text").isNotNull()
    file_window = Window.partitionBy("file_id")
    block_window = Window.partitionBy(_BLOCK_KEY)
    preceding_frame = Window.unboundedPreceding, -1
    blocks = lines.groupBy(_BLOCK_KEY).agg(
        F.max("end").alias("end"), F.max(offset).alias("final")
    )
    block_bounds = blocks.select(
        *_BLOCK_KEY,
        F.max("end")
        .over(file_window.orderBy("block").rowsBetween(*preceding_frame))
        .alias("carried"),
        F.max("final").over(file_window).alias("final"),
    )
    block_running_max = F.max("end").over(
        block_window.orderBy(offset).rowsBetween(*preceding_frame)
    )
    max_prev_end = col("reach")
    is_last_line_lost = ~has_text & (offset == col("final"))
    gap_end = when(has_text & (offset > 0), offset - 1).when(is_last_line_lost, offset)
    gap = when(
        max_prev_end < gap_end,
        struct((max_prev_end + 1).alias("first"), gap_end.alias("last")),
    )
    # Treat negative offsets as already covered, so lines starting there are flagged as misplaced.
    file_running_max = greatest("carried", block_running_max, lit(-1))
    rows = lines.join(block_bounds, _BLOCK_KEY).withColumn("reach", file_running_max)
    misplaced = (has_text & (offset <= max_prev_end)).alias("misplaced")
    return rows.select("file_id", offset, "text", misplaced, gap.alias("gap"))


def _write_tables(rows: DataFrame, folder: str) -> None:
    files = store(_summarize_files(rows))
    is_complete = col("status") == "whole"
    lost_lines = rows.filter(col("text").isNull())
    redelivery = rows.filter(col("gap").isNotNull()).select(
        "file_id", lit("missing"), "gap.*"
    )
    redelivery = redelivery.union(
        lost_lines.select("file_id", lit("lost"), "byte_offset", "byte_offset")
    )
    redelivery.toDF("file_id", "kind", "first", "last").write.parquet(
        f"{folder}/redelivery"
    )

    lines = rows.filter(col("text").isNotNull()).select(
        "file_id", "byte_offset", "text"
    )
    file_statuses = files.select("file_id", "status", "size", "lines")
    lines = salted_join(
        lines, file_statuses, ["file_id"], fact_rows="lines", spread_by="byte_offset"
    )
    lines.filter(~is_complete).drop("size", "lines").write.parquet(
        f"{folder}/set_aside"
    )

    chunks = store(
        _concat_lines_into_chunks(lines.filter(is_complete)), f"{folder}/contents"
    )
    content = col("content")
    checksum = combine_crc32(content, col("size") - col("start") - length(content))
    checksums = chunks.groupBy("file_id").agg(checksum.alias("checksum"))
    files.join(checksums, "file_id", "left").write.parquet(f"{folder}/files")


def _summarize_files(rows: DataFrame) -> DataFrame:
    missing_bytes = coalesce(F.sum(col("gap.last") - col("gap.first") + 1), lit(0))
    n_lost = count_if(col("text").isNull())
    n_misplaced = count_if("misplaced")
    is_complete = (n_lost == 0) & (missing_bytes == 0)
    status = (
        when(n_misplaced > 0, "conflict")
        .when(is_complete, "whole")
        .otherwise("incomplete")
    )
    return rows.groupBy("file_id").agg(
        count("text").alias("lines"),
        n_lost.alias("lost"),
        missing_bytes.alias("missing_bytes"),
        n_misplaced.alias("misplaced"),
        status.alias("status"),
        when(status == "whole", F.sum(octet_length("text") + 1)).alias("size"),
    )


def _concat_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Concatenate lines that start in the same ``PIECE_BYTES`` offset range into one chunk."""
    sorted_texts = sort_array(collect_list(struct("byte_offset", "text")))["text"]
    content = (
        concat(array_join(sorted_texts, "\n"), lit("\n"))
        .cast("binary")
        .alias("content")
    )
    bucketed = lines.withColumn("piece", expr(f"byte_offset div {PIECE_BYTES}"))
    grouped = bucketed.repartition("file_id", "piece").groupBy(
        "file_id", "piece", "size"
    )
    chunks = grouped.agg(F.min("byte_offset").alias("start"), content).drop("piece")
    return chunks.sortWithinPartitions("file_id", "start")
