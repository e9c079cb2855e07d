"""Tests for file ingestion and report output. All data, including corrupt files, is synthetic."""

import gzip
import random

import pytest
from py4j.protocol import Py4JJavaError

from lexitally.incremental.report_merge import merge_report_files
from lexitally.operators.file_audit import audit_files
from lexitally.plans.catalog import JOBS
from lexitally.sources.file_archive import unpack_files
from lexitally.sources.report_files import (
    MAX_PARTS,
    get_latest_report_path,
    read_reports,
    write_report,
)
from lexitally.sources.text_files import read_corpus
from lexitally.vocabulary import COMMON_WORDS
from tests import brute_force, inputs
from tests.comparing import read_report_lines, collect_sorted_rows, snapshot_mtimes
from tests.promises import expected_audit_row
from tests.stopping import stopping_at_commit


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ("", "p/a b.txt"),
        ("/", "p/a b.txt"),
        ("/*", "p/a b.txt"),
        ("/p/a b.txt", "a b.txt"),
    ],
)
def test_paths_are_relative_to_input_directory(spark, tmp_path, given, expected):
    folder = inputs.write_files(tmp_path / "50% + more", {"p/a b.txt": "the"})
    assert collect_sorted_rows(read_corpus(spark, folder + given)) == [
        (expected, "a b.txt", "the")
    ]


def test_lines_are_preserved_across_input_splits(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr("lexitally.sources.text_files.SMALL_FILE_BYTES", 100)
    configure({"spark.sql.files.maxPartitionBytes": "101"})
    content = "".join(
        random.Random(0).choices(["the é", "\r", "\n", "\r\n"], k=1000)
    ).encode()
    folder = inputs.write_files(tmp_path, {"part-0": content})
    lines = [line.decode() for line in content.splitlines()]
    assert collect_sorted_rows(read_corpus(spark, folder), "text") == sorted(
        (line,) for line in lines
    )
    assert collect_sorted_rows(read_reports(spark, folder), "line_no", "line") == list(
        enumerate(lines, 1)
    )


def test_unpack_rejects_path_traversal(spark, tmp_path):
    files_df = inputs.make_dataframe(
        spark, "text_files", [("../escaped.txt", b"the", inputs.START_TIME)]
    )
    with pytest.raises(Py4JJavaError, match="leads out of the target folder"):
        unpack_files(files_df, str(tmp_path / "target"))
    assert not (tmp_path / "escaped.txt").exists()


@pytest.mark.parametrize("piece_size", [9, 64, 1 << 18])
def test_audit_is_independent_of_chunk_size(spark, vocabulary, monkeypatch, piece_size):
    monkeypatch.setattr("lexitally.operators.file_audit.PIECE_CHARACTERS", piece_size)
    parts = [b"because", b"a", b"x" * 30, b" ", b" ", b"\r", b"\n", "İ Know é".encode()]
    choose = random.Random(0).choices
    contents = [
        b"".join(choose(parts + [b"\xe2\x82"] * (n % 2), k=n)) for n in range(80)
    ]
    compressed = gzip.compress(b"the " * 500)
    files = {
        **{f"plain/{n}": content for n, content in enumerate(contents)},
        **{
            f"packed/{n}.gz": gzip.compress(content)
            for n, content in enumerate(contents)
        },
        "bad/no bytes.gz": b"",
        "bad/not packed.gz": b"the",
        "bad/_cut short.gz": compressed[:-3],
        "bad/wrong checksum.gz": compressed[:-8] + bytes(4) + compressed[-4:],
        "bad/garbled.gz": compressed[:10] + b"\xff" * 20,
        "bad/trailing junk.gz": compressed + b"junk",
    }
    files_df = inputs.make_dataframe(
        spark, "text_files", [(*file, inputs.START_TIME) for file in files.items()]
    )
    expected = sorted(expected_audit_row(*file, COMMON_WORDS) for file in files.items())
    assert collect_sorted_rows(audit_files(files_df, vocabulary)) == expected


def test_corrupt_files_are_quarantined_with_content(spark, awkward_tables, tmp_path):
    JOBS["input_file_audit"](spark, awkward_tables, str(tmp_path))
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/damaged_files"), "path", "content"
    )
    assert [path for path, _ in quarantined] == ["p/_k=v.txt.gz", "p/_upload.txt.gz"]
    assert quarantined[0][1] == b"the"


@pytest.mark.usefixtures("many_partitions")
def test_folder_reports_are_ordered_and_can_be_rerun_independently(
    spark, sample_tables, tmp_path
):
    root = f"{tmp_path}/reports"
    rows = brute_force.InputTables(sample_tables).rows(
        "corpus_lines", "folder", "doc", "text"
    )
    rerun_folder, *others = sorted({folder for folder, _, _ in rows})
    JOBS["folder_reports"](spark, sample_tables, root)
    mtimes_before = snapshot_mtimes(root)

    blank_lines = [
        inputs.make_line("a", "", folder=folder) for folder in (rerun_folder, *others)
    ]
    blank_tables = inputs.write_tables(tmp_path / "emptied", corpus_lines=blank_lines)
    JOBS["folder_reports"](spark, blank_tables, root, folder=rerun_folder)

    assert snapshot_mtimes(root).items() > mtimes_before.items()
    assert read_report_lines(
        get_latest_report_path(spark, root, "folder", rerun_folder)
    ) == ["Total"]
    for folder in others:
        hits = brute_force.count_tokens_by_key(
            (row[1:] for row in rows if row[0] == folder), COMMON_WORDS
        )
        actual = read_report_lines(
            get_latest_report_path(spark, root, "folder", folder)
        )
        assert actual == brute_force.format_distribution_lines(hits)
    with pytest.raises(FileNotFoundError):
        get_latest_report_path(spark, root, "folder", "never seen")


def test_writes_word_list_reports_and_quarantines_invalid_entries(
    spark, awkward_tables, tmp_path
):
    JOBS["word_list_reports"](spark, awkward_tables, str(tmp_path))
    report = get_latest_report_path(
        spark, f"{tmp_path}/reports", "list_name", "a/b=c é"
    )
    assert read_report_lines(report) == ["total 42,1", "Total 42,1"]
    invalid_df = spark.read.parquet(f"{tmp_path}/unusable_entries").filter(
        "list_name = 'watch'"
    )
    assert collect_sorted_rows(invalid_df, "entry", "reason") == [
        ("", "blank"),
        ("a b", "not_one_token"),
        ("of\n", "not_one_token"),
        (None, "missing"),
    ]


def test_merge_quarantines_malformed_lines_and_validates_footers(
    spark, tmp_path, caplog
):
    files = {
        "good/part-0": "Total the,1\n",
        "good/part-1": "a, b of,2 the,2\nTotal the,2 of,2\n",
        "bare/part-0": "Total\n",
        "edited/part-0": "a, b the,5\nTotal the,4\n",
        "cut/part-0": "Total of,1\nz of,1\n",
        "noisy/part-0": f"junk\nx the,0\nx the,{'9' * 20}\nx a,1 a,2\na, b the,1\nTotal the,1\n",
    }
    folder = inputs.write_files(tmp_path / "in", files)
    merged_df = merge_report_files(spark, folder, f"{tmp_path}/out")

    assert collect_sorted_rows(merged_df) == [
        ("Total", "the", 1, 1),
        ("a, b", "of", 2, 1),
        ("a, b", "the", 3, 2),
    ]
    malformed = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/malformed_lines"), "line_no", "problem"
    )
    assert malformed == [
        (1, "no_counts"),
        (2, "bad_count"),
        (3, "bad_count"),
        (4, "repeated_word"),
    ]
    checks_df = spark.read.parquet(f"{tmp_path}/out/report_checks")
    assert {
        report.rsplit("/", 1)[1]: status for report, status in checks_df.collect()
    } == {
        "good": "ok",
        "bare": "ok",
        "noisy": "ok",
        "edited": "maxima_differ",
        "cut": "no_closing_line",
    }
    assert "2 reports do not match" in caplog.text


def test_merge_uses_only_latest_committed_report_per_folder(spark, tmp_path):
    def write_corpus(name, *texts):
        rows = [
            inputs.make_line("\ufeffa", text, folder=folder)
            for folder, text in zip("pq", texts)
        ]
        return inputs.write_tables(tmp_path / name, corpus_lines=rows)

    job = JOBS["folder_reports"]
    root = f"{tmp_path}/reports"
    job(spark, write_corpus("first", "the", "the the"), root)
    job(spark, write_corpus("redone", "the of", "never read"), root, folder="p")
    uncommitted_path = "00000002_reports_0123456789ab/folder=q/part-0"
    inputs.write_files(root, {uncommitted_path: "a and,1\nTotal and,1\n"})
    merged_df = merge_report_files(spark, root, f"{tmp_path}/out")
    assert collect_sorted_rows(merged_df) == [
        ("\ufeffa", "of", 1, 1),
        ("\ufeffa", "the", 3, 2),
    ]


def test_merge_does_not_double_count_after_restart(spark, tmp_path):
    tables = inputs.write_tables(
        tmp_path / "in", corpus_lines=[inputs.make_line("a", "the the")]
    )
    job = JOBS["merge_distribution_reports"]
    root = f"{tmp_path}/out"
    with stopping_at_commit(1, marked=True):
        job(spark, tables, root)
    assert collect_sorted_rows(job(spark, tables, root)) == [("a", "the", 2, 1)]


def test_files_counted_by_audit_match_report(spark, awkward_tables):
    counted = (
        JOBS["input_file_audit"](spark, awkward_tables)
        .filter("status = 'counted'")
        .collect()
    )
    reported = JOBS["stream_bag_of_words_files"](spark, awkward_tables).collect()
    assert {row.path.rsplit("/", 1)[1] for row in counted} == {
        row.doc for row in reported
    }
    assert {"b.txt", "c [1].txt", "d._COPYING_", "log 12:30.txt"} < {
        row.doc for row in reported
    }


@pytest.mark.parametrize("parts", [0, MAX_PARTS + 1])
def test_write_report_rejects_out_of_range_part_count(spark, tmp_path, parts):
    with pytest.raises(ValueError, match="parts"):
        write_report(spark.range(1), f"{tmp_path}/report", parts)


def test_report_diff_writes_old_and_new_reports(spark, tmp_path):
    tables = inputs.write_tables(
        tmp_path / "in",
        corpus_lines=[inputs.make_line("a", "the the"), inputs.make_line("b", "of")],
        doc_changes=[(1, "a", "put", "and", inputs.START_TIME)],
    )
    assert len(JOBS["report_diff"](spark, tables, f"{tmp_path}/out").collect()) == 2
    assert read_report_lines(tmp_path / "out/old") == [
        "a the,2",
        "b of,1",
        "Total the,2 of,1",
    ]
    assert read_report_lines(tmp_path / "out/new") == [
        "a and,1",
        "b of,1",
        "Total and,1 of,1",
    ]
