"""End-to-end CLI tests. All inputs, including corrupt files, are synthetic."""

import gzip
import subprocess
import sys
from pathlib import Path

import pytest

from lexitally.cli import main
from tests import brute_force
from tests.comparing import read_report_lines, collect_sorted_rows, snapshot_mtimes
from tests.inputs import write_files

pytestmark = pytest.mark.usefixtures("spark")

# Each case holds input files and the hand-computed bag-of-words and word-distribution lines.
GOLDEN_CASES = {
    "maxima are not sums": (
        {"f10.txt": "the the the of of and", "f2.txt": "of of of of the"},
        ["f10.txt 1, 2, 3", "f2.txt 4, 1"],
        ["f10.txt the,3 of,2 and,1", "f2.txt of,4 the,1", "Total of,4 the,3 and,1"],
    ),
    "ties and a file without hits": (
        {
            "a.txt": "The cat and the dog.\nIt's the END of a day, a good day!\n",
            "b.txt": "To be, or not to be: that is the question.\n",
            "c.txt": "zebra 42\n",
        },
        ["a.txt 2, 1, 2, 1, 1, 1, 3", "b.txt 2, 1, 1, 1, 1, 2"],
        [
            "a.txt the,3 a,2 day,2 and,1 good,1 it,1 of,1",
            "b.txt be,2 to,2 not,1 or,1 that,1 the,1",
            "Total the,3 a,2 be,2 day,2 to,2 and,1 good,1 it,1 not,1 of,1 or,1 that,1",
        ],
    ),
    "no hits": ({"empty.txt": "", "junk.txt": "zebra ?! 42\n\n"}, [], ["Total"]),
    "separators": (
        {"t.txt": "the1 the_of 2be\r\ncafé éa\tTHE\rI'll"},
        ["t.txt 1, 1, 1, 2"],
        ["t.txt the,2 a,1 i,1 of,1", "Total the,2 a,1 i,1 of,1"],
    ),
    "one name in two folders": (
        {"p/s.txt": "the", "q/s.txt": "the a"},
        ["s.txt 1, 2"],
        ["s.txt the,2 a,1", "Total the,2 a,1"],
    ),
    "unusual names": (
        {
            "a b.txt": "the",
            "c+d.txt": "of of",
            "50%.txt": "and and and",
            "Total": "to to to to",
            "_skip.txt": "be",
            ".skip.txt": "be",
        },
        ["50%.txt 3", "Total 4", "a b.txt 1", "c+d.txt 2"],
        [
            "50%.txt and,3",
            "Total to,4",
            "a b.txt the,1",
            "c+d.txt of,2",
            "Total to,4 and,3 of,2 the,1",
        ],
    ),
    "names that differ after an at sign": (
        {"x@1.txt": "the the", "x@2.txt": "the a a a"},
        ["x@1.txt 2", "x@2.txt 3, 1"],
        ["x@1.txt the,2", "x@2.txt a,3 the,1", "Total a,3 the,2"],
    ),
    "gzip and bad bytes": (
        {"z.txt.gz": gzip.compress(b"\xef\xbb\xbfand\xffto")},
        ["z.txt.gz 1, 1"],
        ["z.txt.gz and,1 to,1", "Total and,1 to,1"],
    ),
}


def run(*args):
    return main([str(arg) for arg in args])


@pytest.mark.parametrize("case", GOLDEN_CASES)
def test_text_file_reports_match_golden_output(case, tmp_path):
    files, *expected = GOLDEN_CASES[case]
    source = write_files(tmp_path / "in", files)
    for command, lines in zip(("bag-of-words", "word-distribution"), expected):
        assert run(command, source, tmp_path / command) == 0
        assert read_report_lines(tmp_path / command) == lines
        assert len(list((tmp_path / command).glob("part-*"))) == 1


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("p/a.txt", ["a.txt 1"]),
        ("p", ["a.txt 1", "b.log 2"]),
        ("*/*.txt", ["a.txt 4"]),
        ("none", []),
    ],
)
def test_accepts_file_directory_or_glob_input(path, expected, tmp_path):
    write_files(tmp_path / "in", {"p/a.txt": "a", "p/b.log": "a a", "q/a.txt": "a a a"})
    (tmp_path / "in" / "none").mkdir()
    assert run("bag-of-words", tmp_path / "in" / path, tmp_path / "out") == 0
    assert read_report_lines(tmp_path / "out") == expected


def test_accepts_custom_vocabulary(tmp_path):
    write_files(
        tmp_path,
        {"in/a.txt": "the zebra, the ZEBRA", "words.txt": " Zebra\n\nzebra\na b"},
    )
    words_option = ("--words", tmp_path / "words.txt")
    assert (
        run("word-distribution", tmp_path / "in", tmp_path / "out", *words_option) == 0
    )
    assert read_report_lines(tmp_path / "out") == ["a.txt zebra,2", "Total zebra,2"]


def test_table_input_produces_multiple_ordered_part_files(sample_tables, tmp_path):
    table = f"{sample_tables}/corpus_lines.parquet"
    assert (
        run("word-distribution", table, tmp_path / "out", "--table", "doc", "text") == 0
    )
    expected = brute_force.format_distribution_lines(
        brute_force.InputTables(sample_tables).hits
    )
    assert read_report_lines(tmp_path / "out") == expected
    assert len(list((tmp_path / "out").glob("part-*"))) > 1


def test_missing_column_fails(sample_tables, tmp_path):
    table = f"{sample_tables}/corpus_lines.parquet"
    assert run("bag-of-words", table, tmp_path / "out", "--table", "doc", "body") == 1
    assert not (tmp_path / "out").exists()


def test_missing_input_fails(tmp_path):
    assert run("bag-of-words", tmp_path / "absent", tmp_path / "out") == 1
    assert not (tmp_path / "out").exists()


def test_corrupt_file_fails_even_with_ignore_corrupt_files_enabled(tmp_path, configure):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    files = {"a.txt": "the", "b.txt.gz": gzip.compress(b"the " * 999)[:-9]}
    assert (
        run("bag-of-words", write_files(tmp_path / "in", files), tmp_path / "out") == 1
    )
    assert not (tmp_path / "out").exists()


def test_existing_output_is_not_overwritten(tmp_path):
    write_files(tmp_path, {"in/a.txt": "the", "out/keep.txt": "mine"})
    mtimes_before = snapshot_mtimes(tmp_path)
    assert run("bag-of-words", tmp_path / "in", tmp_path / "out") == 1
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_invalid_arguments_fail():
    assert run("bag-of-words", "only one path") == 1


def test_both_reports_writes_vectors_and_distribution(tmp_path, capsys):
    source = write_files(tmp_path / "in", {"a.txt": "the of the"})
    assert run("both-reports", source, tmp_path / "out") == 0
    paths = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert read_report_lines(paths["vectors"]) == ["a.txt 1, 2"]
    assert read_report_lines(paths["distribution"]) == [
        "a.txt the,2 of,1",
        "Total the,2 of,1",
    ]


def test_both_reports_rejects_existing_output_when_input_changes(tmp_path):
    source = write_files(tmp_path / "in", {"a.txt": "the"})
    assert [run("both-reports", source, tmp_path / "out") for _ in range(2)] == [0, 0]
    write_files(source, {"_late/b.txt": "of"})
    assert run("both-reports", source, tmp_path / "out") == 1


def test_merges_reports_from_separate_runs(spark, tmp_path):
    for name, text in {"monday": "the of", "tuesday": "the the"}.items():
        source = write_files(tmp_path / name, {"a.txt": text})
        assert run("word-distribution", source, tmp_path / "reports" / name) == 0
    assert run("merge-reports", tmp_path / "reports", tmp_path / "out") == 0
    counts_df = spark.read.parquet(str(tmp_path / "out" / "counts"))
    assert collect_sorted_rows(counts_df) == [
        ("a.txt", "of", 1, 1),
        ("a.txt", "the", 3, 2),
    ]


def test_watch_processes_only_new_files(tmp_path, capsys):
    for folder in ("p", "q"):
        source = write_files(tmp_path / "in", {f"{folder}/a.txt": "the"})
        assert run("watch", source, tmp_path / "out") == 0
    first, second = capsys.readouterr().out.splitlines()
    assert (read_report_lines(first), read_report_lines(second)) == (
        ["a.txt 1"],
        ["a.txt 2"],
    )


def test_lists_describes_and_runs_jobs_by_name(spark, awkward_tables, tmp_path, capsys):
    assert run("jobs") == 0
    assert "derived_vocabulary_report" in capsys.readouterr().out
    assert run("jobs", "term_counts") == 0
    assert "without zeros" in " ".join(capsys.readouterr().out.split())
    options = ("--files", tmp_path / "files")
    assert (
        run(
            "run",
            "derived_vocabulary_report",
            awkward_tables,
            tmp_path / "out",
            *options,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "line_no",
        "doc",
        "line",
    ]
    words = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "files" / "vocabulary"))
    )
    texts = brute_force.InputTables(awkward_tables).rows("corpus_lines", "text")
    totals = brute_force.count_tokens_by_key((0, text) for (text,) in texts)[0]
    assert words == [
        (rank, *term) for rank, term in enumerate(brute_force.rank_terms(totals), 1)
    ]


def test_module_entry_point_propagates_exit_code(tmp_path):
    source = write_files(tmp_path / "in", {"a.txt": "the"})
    command = [
        sys.executable,
        "-m",
        "lexitally",
        "bag-of-words",
        source,
        tmp_path / "out",
    ]
    options = {"cwd": Path(__file__).parents[1], "capture_output": True, "timeout": 300}
    assert [subprocess.run(command, **options).returncode for _ in range(2)] == [0, 1]
    assert read_report_lines(tmp_path / "out") == ["a.txt 1"]
