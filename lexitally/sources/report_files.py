"""Reports stored as directories of text files, which preserve line order when read by file name.

The success marker is written last. Writing to an existing output path fails without modifying it.
"""

import codecs

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract,
    row_number,
    when,
)

from lexitally.functions.paths import folder_name, decode_uri
from lexitally.operators.ordering import (
    ROW_POSITION_COLUMN,
    SortedRows,
    running_sum_in_blocks,
)
from lexitally.operators.reports import REPORT_ORDER
from lexitally.session import parallel_tasks
from lexitally.sources.options import READ_OPTIONS
from lexitally.storage import filesystem
from lexitally.storage.commits import PATH_IN_COMMIT, CommitLog
from lexitally.storage.scratch import checkpoint

# Spark numbers part files with five digits; more parts would not sort by name.
MAX_PARTS = 100_000


def write_report(report: DataFrame, path: str, parts: int | None = None) -> SortedRows:
    """Write a sorted report and return its sorted rows.

    Args:
        parts: Target number of files. Defaults to the shuffle partition count if configured,
            otherwise one per core. With 1, counting, formatting and sorting are still distributed,
            and a single task concatenates the sorted partitions.
    """
    spark = report.sparkSession
    if parts is not None and not 0 < parts <= MAX_PARTS:
        raise ValueError(f"A report has from 1 to {MAX_PARTS} parts, not {parts}")
    filesystem.fail_if_exists(spark, path)
    if parts == 1:
        sorted_rows = SortedRows(report, REPORT_ORDER)
        # Coalesce preserves partition order in practice, but Spark doesn't guarantee it, so verify.
        is_ordered = sorted_rows.row_number() == monotonically_increasing_id() + 1
        checked_line = when(is_ordered, col("line")).otherwise(
            raise_error("Slices out of order")
        )
        output_df = sorted_rows.rows.coalesce(1).withColumn("line", checked_line)
    else:
        sorted_rows = SortedRows(
            report, REPORT_ORDER, parts or _default_num_parts(spark)
        )
        output_df = sorted_rows.rows
    output_df.select("line").write.text(path)
    return sorted_rows


def write_reports(reports: DataFrame, group_column: str, root: str) -> SortedRows:
    """Write one report per group and return the rows sorted by group and line.

    Each call adds one commit under ``root``, with a ``<group_column>=<name>`` directory for each
    group in ``reports``; large groups span several files. To regenerate a report, call again with
    only that group. Other groups are unaffected, and :func:`get_latest_report_path` finds the
    latest version.
    """
    sorted_rows = SortedRows(reports, [group_column, *REPORT_ORDER])
    encoded_df = sorted_rows.rows.withColumn(
        group_column, folder_name(col(group_column))
    )
    lines = encoded_df.sortWithinPartitions(group_column, ROW_POSITION_COLUMN).select(
        group_column, "line"
    )
    with CommitLog(reports.sparkSession, root).commit("reports") as pending_commit:
        lines.write.partitionBy(group_column).text(pending_commit.path)
    return sorted_rows


def get_latest_report_path(
    spark: SparkSession, root: str, group_column: str, group_name: str
) -> str:
    """Return the directory of a group's latest complete report from :func:`write_reports`."""
    partition_value = spark.range(1).select(folder_name(lit(group_name))).first()[0]
    for commit in reversed(CommitLog(spark, root).commits):
        path = f"{commit.path}/{group_column}={partition_value}"
        if filesystem.exists(spark, path):
            return path
    raise FileNotFoundError(f"No report for {group_column} {group_name!r} under {root}")


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read all reports under a path as ``report`` (the directory), ``line_no`` and ``line``."""
    return _add_line_numbers(_scan_reports(spark, path))


def read_latest_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read reports like :func:`read_reports`, excluding uncommitted and superseded versions.

    For reports in a commit log, only the latest complete version is returned. A leading U+FEFF in a
    part file is preserved, since it is the start of a document name.
    """
    lines = checkpoint(_scan_reports(spark, path))
    unread_bytes = F.max("file_size") - F.sum(octet_length("line") + 1)
    parts = checkpoint(
        lines.groupBy("report", "part").agg(unread_bytes.alias("unread"))
    )

    log_root, commit, subpath = (
        regexp_extract("report", PATH_IN_COMMIT, group) for group in (1, 2, 3)
    )
    commit_path = concat_ws("/", log_root, commit)
    attempts = parts.filter(commit != "").select(commit_path).distinct().collect()
    incomplete_paths = [
        path for (path,) in attempts if not filesystem.is_complete(spark, path)
    ]
    version_window = Window.partitionBy(
        log_root, subpath, when(commit == "", col("report"))
    )
    complete_df = (
        parts.filter(~commit_path.isin(incomplete_paths)).select("report").distinct()
    )
    latest_df = complete_df.withColumn(
        "newest", commit == F.max(commit).over(version_window)
    ).filter("newest")

    file_path = concat_ws("/", "report", decode_uri(col("part")))
    bom_candidates = (
        parts.filter(col("unread") == len(codecs.BOM_UTF8)).select(file_path).collect()
    )
    bom_files = [
        f
        for (f,) in bom_candidates
        if filesystem.read_first_bytes(spark, f, 3) == codecs.BOM_UTF8
    ]
    split_window = Window.partitionBy("report", "part", "split").orderBy("serial")
    is_first_line = (col("split") == 0) & (row_number().over(split_window) == 1)
    bom_prefix = when(file_path.isin(bom_files) & is_first_line, "\N{BYTE ORDER MARK}")
    restored_lines = (
        lines.withColumn("line", concat_ws("", bom_prefix, "line"))
        if bom_files
        else lines
    )
    return _add_line_numbers(restored_lines.join(latest_df, "report", "left_semi"))


def _scan_reports(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.options(**READ_OPTIONS).text(path)
    file_path = col("_metadata.file_path")
    file_name = col("_metadata.file_name")
    return raw_df.select(
        decode_uri(left(file_path, length(file_path) - length(file_name) - 1)).alias(
            "report"
        ),
        file_name.alias("part"),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    numbered_lines = running_sum_in_blocks(
        lines,
        lit(1),
        "line_no",
        within=["report"],
        blocks=["part", "split"],
        order=["serial"],
    )
    return numbered_lines.select("report", "line_no", "line")


def _default_num_parts(spark: SparkSession) -> int:
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return min(max(2, int(shuffle_partitions or parallel_tasks(spark))), MAX_PARTS)
