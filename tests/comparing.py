"""Helpers for inspecting DataFrames and output files, and for comparing results with SQL."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from lexitally.sources.tables import TABLE_SCHEMAS


def run_sql(query, tables_dir):
    """Run a query in DuckDB over a directory of input tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def assert_same_table(actual_df, expected):
    """Assert that a DataFrame matches an Arrow table's schema and rows, ignoring row order."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _to_sorted_rows(df.select(*columns or "*").toArrow())


def max_partition_fraction(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


def read_report_lines(report_dir):
    """Read a completed report's lines, concatenating part files in name order like a shell glob."""
    report_dir = Path(str(report_dir).removeprefix("file:"))
    assert (report_dir / "_SUCCESS").exists() or (
        report_dir.parent / "_SUCCESS"
    ).exists()
    content = b"".join(part.read_bytes() for part in sorted(report_dir.glob("part-*")))
    return content.decode().split("\n")[:-1]


def snapshot_mtimes(directory):
    """Return the modification time of every file under a directory, for change detection."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def _normalize_type(arrow_type):
    if pa.types.is_nested(arrow_type):
        return [
            _normalize_type(arrow_type.field(i).type)
            for i in range(arrow_type.num_fields)
        ]
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _to_sorted_rows(table):
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_row_sort_key)


def _normalize_value(value):
    return (
        value.replace(tzinfo=value.tzinfo or UTC)
        if isinstance(value, datetime)
        else value
    )


def _row_sort_key(row):
    return [
        (value is None, value) for value in row if not isinstance(value, float | list)
    ]


def _values_match(value, expected):
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-10)
    return value == expected


def count_table_readers(path, dfs):
    """Count the DataFrames that read the table at ``path``."""
    table_dir = f"{path.removeprefix('file:')}/"
    return sum(any(table_dir in file for file in df.inputFiles()) for df in dfs)
