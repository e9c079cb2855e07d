"""Tests for reading large files by byte range. All data, including malformed input, is synthetic."""

import gzip

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.sources import line_ranges, text_files
from lexitally.sources.line_ranges import split_into_ranges, open_line_range
from lexitally.sources.text_files import read_corpus
from tests import inputs
from tests.comparing import max_partition_fraction, collect_sorted_rows


def force_range_reads(monkeypatch, range_bytes):
    monkeypatch.setattr(text_files, "SMALL_FILE_BYTES", range_bytes)
    monkeypatch.setattr(text_files, "MAX_NAMED_LARGE_FILES", 0)
    monkeypatch.delattr(text_files, "_read_through_spark")


@settings(deadline=None, max_examples=500)
@given(
    st.text("a\r\n", max_size=30).map(str.encode), st.integers(1, 9), st.integers(1, 4)
)
def test_range_contains_lines_starting_within_it(content, range_bytes, probe_bytes):
    starts = range(0, len(content), range_bytes)
    offset = 0
    expected = [b""] * len(starts)
    for line in content.splitlines(keepends=True):
        expected[offset // range_bytes] += line
        offset += len(line)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(line_ranges, "PROBE_BYTES", probe_bytes)
        ranges = zip(starts, [*starts[1:], None])
        assert [
            open_line_range(pa.BufferReader(content), *bounds).read()
            for bounds in ranges
        ] == expected


def test_only_uncompressed_files_are_split(spark):
    file_sizes = [("empty", 0), ("even", 20), ("odd", 11), ("packed.gz", 99)]
    ranges_df = split_into_ranges(
        spark.createDataFrame(file_sizes, "file string, size long"), 10
    )
    assert collect_sorted_rows(ranges_df) == [
        ("empty", 0, None),
        ("even", 0, 10),
        ("even", 10, None),
        ("odd", 0, 10),
        ("odd", 10, None),
        ("packed.gz", 0, None),
    ]


def test_range_reads_match_spark_text_source(spark, tmp_path, monkeypatch):
    text = "\ufeffthe\r\n\ufeffof\r\r\n\n" + "é😀" * 30 + "\rand\r\n"
    content = text.encode() * 3 + b"\xf0\x9f\n\xfflast"
    files = {
        "a/plain": content,
        "a/packed.gz": gzip.compress(content),
        "ends": "the\r\n",
        "no": "",
    }
    input_dir = inputs.write_files(tmp_path, files)
    monkeypatch.setattr(text_files, "SMALL_FILE_BYTES", 2)
    expected = collect_sorted_rows(read_corpus(spark, input_dir))
    force_range_reads(monkeypatch, 2)
    assert (
        len(expected) == 41
        and collect_sorted_rows(read_corpus(spark, input_dir)) == expected
    )


def test_large_file_is_split_across_partitions(spark, tmp_path, monkeypatch):
    texts = [f"line {number}" for number in range(5000)]
    force_range_reads(monkeypatch, 200)
    monkeypatch.setattr(text_files, "TASK_BYTES", 8000)
    lines_df = read_corpus(
        spark, inputs.write_files(tmp_path, {"large.txt": "\n".join(texts)})
    )
    assert collect_sorted_rows(lines_df, "text") == sorted(zip(texts))
    assert max_partition_fraction(lines_df) < 0.25
