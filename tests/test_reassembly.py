"""Tests for reassembling files from lines. All data, including corrupt input, is synthetic."""

import random
from itertools import accumulate

import pytest

from lexitally.incremental import reassembly
from lexitally.plans.catalog import JOBS
from lexitally.storage.commits import CommitLog
from tests import inputs
from tests.comparing import collect_sorted_rows, snapshot_mtimes
from tests.definitions import assert_job_result
from tests.stopping import stopping_at_commit

DAMAGED_FILES = {
    2: [(3, "ab"), (4, None), (9, None), (30, "é"), (40, None)],
    3: [(0, "x" * 200), (70, "inside"), (201, "")],
    4: [(-2, "abc"), (2, "d")],
    5: [(-7, None)],
}


@pytest.mark.usefixtures("many_partitions")
def test_multi_block_files_are_reassembled_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reassembly, "BLOCK_BYTES", 16)
    monkeypatch.setattr(reassembly, "PIECE_BYTES", 64)
    monkeypatch.setattr("lexitally.operators.joins.ROWS_PER_LANE", 20)
    texts = ["".join(random.Random(n).choices("aé \r😀", k=n % 30)) for n in range(300)]
    intact_lines = list(
        zip(accumulate((len(text.encode()) + 1 for text in texts), initial=0), texts)
    )
    files = {
        1: intact_lines + [(n, text[:3]) for n, text in intact_lines] + [(0, None)],
        **DAMAGED_FILES,
    }
    files[6] = [(0, "b"), (0, "a"), (0, "a")]
    rows = [
        inputs.make_line("", text, file_id=f, offset=n)
        for f in files
        for n, text in files[f]
    ]
    tables = inputs.write_tables(tmp_path / "in", corpus_lines=rows)
    output_dir = f"{tmp_path}/out"

    with stopping_at_commit(1):
        JOBS["reassemble_files"](spark, tables, output_dir)
    assert_job_result(
        "reassemble_files", JOBS["reassemble_files"](spark, tables, output_dir), tables
    )
    contents = [
        b"".join(reassembly.read_file(spark, output_dir, file_id)).decode()
        for file_id in (1, 2, 6)
    ]
    assert contents == ["\n".join(texts) + "\n", "", "a\n"]

    commit_path = CommitLog(spark, output_dir).last.path
    assert collect_sorted_rows(spark.read.parquet(f"{commit_path}/redelivery")) == [
        *((2, "lost", offset, offset) for offset in (4, 9, 40)),
        *((2, "missing", *gap) for gap in ((0, 2), (6, 29), (33, 40))),
        (5, "lost", -7, -7),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{commit_path}/set_aside")) == [
        (file_id, offset, text, "incomplete" if file_id == 2 else "conflict")
        for file_id, lines in DAMAGED_FILES.items()
        for offset, text in lines
        if text is not None
    ]
    mtimes_before = snapshot_mtimes(output_dir)
    JOBS["reassemble_files"](spark, tables, output_dir)
    assert snapshot_mtimes(output_dir) == mtimes_before
