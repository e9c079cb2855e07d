"""Tests for persisted results across interruptions, restarts and replayed input."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from lexitally.incremental.daily_history import DailyHistory
from lexitally.incremental.document_counts import DocumentCounts
from lexitally.incremental.report_delivery import publish_reports
from lexitally.plans.catalog import JOBS
from lexitally.sources.tables import Tables
from lexitally.storage.commits import CommitLog
from lexitally.storage.layered import CountTable, UpsertTable
from lexitally.vocabulary import Vocabulary
from tests import inputs
from tests.comparing import (
    assert_same_table,
    read_report_lines,
    collect_sorted_rows,
    run_sql,
    snapshot_mtimes,
)
from tests.definitions import SQL_DEFINITIONS, assert_job_result


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with pytest.raises(KeyError), log.commit("first") as pending_commit:
        spark.range(5).write.parquet(f"{pending_commit.path}/numbers")
        raise KeyError

    log = CommitLog(spark, str(tmp_path))
    assert log.last is None
    with log.commit("first") as pending_commit:
        spark.range(2).write.parquet(f"{pending_commit.path}/numbers")
    assert collect_sorted_rows(
        CommitLog(spark, str(tmp_path)).read_all("numbers", "id long")
    ) == [(0,), (1,)]


def test_detects_concurrent_writer(spark, tmp_path):
    slow_writer = CommitLog(spark, str(tmp_path))
    fast_writer = CommitLog(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another job"), slow_writer.commit("slow"):
        fast_writer.write_once("fast", spark.range(1).write.parquet)
    assert [commit.label for commit in CommitLog(spark, str(tmp_path)).commits] == [
        "fast"
    ]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (UpsertTable, [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]),
        (CountTable, [(0, 0), (1, 1), (2, 3), (3, 5), (4, 3)]),
    ],
)
def test_layers_merge_across_snapshots(spark, tmp_path, monkeypatch, kind, expected):
    monkeypatch.setattr("lexitally.storage.layered.MAX_LAYERS", 2)
    table = kind(
        CommitLog(spark, str(tmp_path)), "counts", "id bigint, cnt bigint", ["id"]
    )
    assert table.read().isEmpty()
    for step in range(4):
        with table.log.commit(step) as pending_commit:
            table.write(
                pending_commit,
                spark.range(step, step + 2).selectExpr("id", f"{step}L AS cnt"),
            )

    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.lookup(spark.range(2, 4))) == expected[2:4]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "snapshot",
        "changes",
    }
    assert not any(
        table.log.commits[1].path in file for file in table.read().inputFiles()
    )


def test_partially_written_report_is_rebuilt_from_stored_counts(
    spark, vocabulary, tmp_path
):
    lines_df = spark.createDataFrame([("a", "the")], "doc string, text string")
    initial_dirs = publish_reports(
        lines_df, "same input", vocabulary, str(tmp_path), ["vectors"]
    )
    inputs.write_files(
        tmp_path, {"distribution/00000000_distribution_0123456789ab/part-0": "a t"}
    )

    unreadable_df = lines_df.withColumn(
        "text", raise_error("text was read again").cast("string")
    )
    report_dirs = publish_reports(
        unreadable_df, "same input", vocabulary, str(tmp_path)
    )
    assert report_dirs["vectors"] == initial_dirs["vectors"]
    assert read_report_lines(report_dirs["distribution"]) == ["a the,1", "Total the,1"]


def test_each_input_row_is_stored_once_as_clean_or_quarantined(spark, tmp_path):
    rows = [
        inputs.make_line("a", None),
        inputs.make_line("a", "undated", written=None, arrived=1),
        inputs.make_line("a", "first", arrived=1),
        inputs.make_line("a", "first", arrived=1),
        inputs.make_line("a", "next day", arrived=1440),
    ]
    tables = inputs.write_tables(tmp_path / "in", corpus_lines=rows[:2])
    JOBS["validated_line_load"](spark, tables, f"{tmp_path}/out")
    inputs.write_tables(tables, corpus_lines=rows)
    JOBS["validated_line_load"](spark, tables, f"{tmp_path}/out")

    commit_path = CommitLog(spark, f"{tmp_path}/out").last.path
    clean_df = spark.read.parquet(f"{commit_path}/destination=clean")
    assert collect_sorted_rows(clean_df, "text", "day") == [("first", date(2024, 3, 1))]
    assert collect_sorted_rows(
        spark.read.parquet(f"{commit_path}/destination=quarantine"), "text", "reason"
    ) == [
        ("first", "repeat"),
        ("next day", "repeat"),
        ("undated", "repeat"),
        (None, "no_text"),
    ]


def test_new_files_load_incrementally_unless_they_supersede_a_loaded_line(
    spark, tmp_path
):
    tables = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"

    def append_and_load(*rows):
        writer = inputs.make_dataframe(spark, "corpus_lines", list(rows)).write.mode(
            "append"
        )
        writer.parquet(f"{tables}/corpus_lines.parquet")
        summary = collect_sorted_rows(
            JOBS["validated_line_load"](spark, tables, output_dir)
        )
        assert summary == collect_sorted_rows(
            JOBS["validated_line_load"](spark, tables)
        )
        return collect_sorted_rows(
            spark.read.parquet(CommitLog(spark, output_dir).last.path), "text", "reason"
        )

    assert append_and_load(inputs.make_line("a", "first", arrived=1440)) == [
        ("first", None)
    ]
    new_rows = inputs.make_line("a", "again", arrived=2880), inputs.make_line(
        "a", "other", offset=9
    )
    assert append_and_load(*new_rows) == [("again", "repeat"), ("other", None)]
    mtimes_before = snapshot_mtimes(output_dir)
    JOBS["validated_line_load"](spark, tables, output_dir)
    assert snapshot_mtimes(output_dir) == mtimes_before
    assert append_and_load(inputs.make_line("a", "earlier", arrived=1)) == [
        ("again", "repeat"),
        ("earlier", None),
        ("first", "repeat"),
        ("other", None),
    ]


def test_incremental_load_reads_no_rows_from_already_loaded_files(spark, tmp_path):
    table_dir = tmp_path / "corpus_lines.parquet"
    table_dir.mkdir()
    for offset in (0, 9):
        file = table_dir / f"{offset}.parquet"
        row = inputs.make_line("a", "the", offset=offset)
        pq.write_table(
            inputs.make_dataframe(spark, "corpus_lines", [row]).toArrow(), file
        )
        summary_df = JOBS["validated_line_load"](
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        # Simulate corruption: zero the Parquet pages but preserve the footer, size and mtime.
        file_stat = file.stat()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            bytes(file_stat.st_size - footer_size) + file.read_bytes()[-footer_size:]
        )
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert collect_sorted_rows(summary_df, "received", "loaded") == [(2, 2)]


def test_merge_is_order_independent_and_idempotent(spark, awkward_tables, tmp_path):
    tables = Tables(spark, awkward_tables)
    doc_counts = DocumentCounts(CommitLog(spark, str(tmp_path)), tables.vocabulary)
    doc_counts.initialize(tables.lines)
    for condition in ("change_id > 2", "change_id <= 2", "change_id > 2"):
        with doc_counts.log.commit("batch") as pending_commit:
            doc_counts.merge(pending_commit, tables.changes.filter(condition))

    assert_job_result("term_counts_upsert", doc_counts.counts(), awkward_tables)
    replay_path = doc_counts.log.last.path
    assert spark.read.parquet(f"{replay_path}/documents/changes").isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(f"{replay_path}/quarantine"), "change_id", "reason"
    ) == [
        (4, "no_document"),
        (5, "unknown_action"),
        (6, "unknown_action"),
        (7, "no_time"),
    ]


def test_daily_append_handles_overlapping_date_ranges(spark, awkward_tables, tmp_path):
    tables = Tables(spark, awkward_tables)
    for day in (1, 2, 2, 5, 9):
        daily_history = DailyHistory(CommitLog(spark, str(tmp_path)), tables.vocabulary)
        daily_history.append(tables.lines, through=date(2024, 3, day))

    assert_job_result(
        "term_counts_daily_append", daily_history.history(), awkward_tables
    )
    expected_counts = run_sql(
        SQL_DEFINITIONS["term_counts"], awkward_tables
    ).drop_columns("rank")
    assert_same_table(daily_history.counts.read(), expected_counts)


def test_rerun_completes_partial_day_and_rejects_backdated_lines(spark, tmp_path):
    rows = [
        inputs.make_line("a", "the", arrived=minute)
        for minute in (0, 1500, 1600, 1700, 2900)
    ]
    job = JOBS["term_counts_daily_append"]
    output_dir = f"{tmp_path}/out"
    job(
        spark,
        inputs.write_tables(tmp_path / "early", corpus_lines=rows[:2]),
        output_dir,
    )
    full_tables = inputs.write_tables(tmp_path / "grown", corpus_lines=rows)
    assert collect_sorted_rows(
        job(spark, full_tables, output_dir), "day", "total", "docs", "max_cnt"
    ) == [
        (date(2024, 3, day), total, 1, total) for day, total in ((1, 1), (2, 4), (3, 5))
    ]
    with pytest.raises(ValueError, match="claim to have arrived"):
        job(
            spark,
            inputs.write_tables(tmp_path / "backdated", corpus_lines=rows + rows[:1]),
            output_dir,
        )


def test_published_reports_are_not_reused_for_different_input(
    spark, vocabulary, tmp_path
):
    lines_df = spark.createDataFrame([("a", "the")], "doc string, text string")
    publish_reports(lines_df, "monday", vocabulary, str(tmp_path), [])
    for source, vocab in (
        ("tuesday", vocabulary),
        ("monday", Vocabulary.of(spark, ["the"])),
    ):
        with pytest.raises(FileExistsError, match="another input"):
            publish_reports(lines_df, source, vocab, str(tmp_path))


def test_small_changes_avoid_full_table_scan_and_rewrite(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr("lexitally.storage.layered.MAX_LAYERS", 2)
    table = CountTable(
        CommitLog(spark, str(tmp_path)), "counts", "id bigint, cnt bigint", ["id"]
    )
    for n_rows in (400_000, 1, 2, 3):
        with table.log.commit(n_rows) as pending_commit:
            table.write(
                pending_commit,
                spark.range(n_rows, numPartitions=1).selectExpr("id", "1L AS cnt"),
            )
    assert not list(tmp_path.rglob("snapshot"))
    assert table.read().agg(F.sum("cnt")).first()[0] == 400_006

    configure({"spark.sql.adaptive.enabled": "false"})
    result_df = table.lookup(spark.range(1))
    assert result_df.collect() == [(0, 4)]
    leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(n)
        for n in range(leaves.size())
        if "Scan" in leaves.apply(n).nodeName()
    ]
    assert len(scans) == 2
    assert sum(scan.metrics().apply("numOutputRows").value() for scan in scans) < 40_000
