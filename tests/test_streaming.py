"""Tests for streaming jobs with restarts, late data and duplicate deliveries."""

import os
from concurrent.futures import ThreadPoolExecutor
from time import sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lexitally.plans.catalog import JOBS
from lexitally.sources.tables import read_table_stream
from lexitally.streaming.alerts import TrendingWords, WatchWordBursts
from lexitally.streaming.counts import HourlyCounts, DeduplicatedCounts
from lexitally.streaming.reports import (
    StreamingBagOfWords,
    StreamingMaxima,
    StreamingWordDistribution,
)
from lexitally.vocabulary import Vocabulary
from tests import inputs
from tests.comparing import read_report_lines, collect_sorted_rows
from tests.inputs import timestamp_at, make_line
from tests.stopping import stopping_at_commit


def append_and_rerun(job, rows, table="corpus_lines"):
    """Append rows to the job's input, restart the job and return its sorted result rows."""
    spark = job.log.spark
    input_dir = f"{job.root}/inbox"
    inputs.make_dataframe(spark, table, rows).write.mode("append").parquet(input_dir)
    job.run(read_table_stream(spark, input_dir, table))
    return collect_sorted_rows(job.result())


def make_incremental_tables(base_dir, table):
    """Write the edge-case tables, leaving ``table`` empty.

    Return their directory and a function that writes a given quarter of that table's rows.
    """
    rows_by_table = inputs.make_edge_case_rows()
    inputs.write_tables(base_dir, but=table, **rows_by_table)
    (base_dir / f"{table}.parquet").mkdir()

    def write_part(part_index):
        part = inputs.make_arrow_table(table, rows_by_table[table][part_index::4])
        pq.write_table(
            part, base_dir / f"{table}.parquet" / f"part [{part_index}].parquet"
        )

    return str(base_dir), write_part


@pytest.mark.parametrize("n_files", [1, 3])
def test_rejects_file_modified_after_ingestion(spark, tmp_path, n_files):
    tables_dir, write_part = make_incremental_tables(tmp_path / "in", "corpus_lines")
    for part_index in range(n_files):
        write_part(part_index)
    with stopping_at_commit(1, marked=True):
        JOBS["stream_trending_words"](spark, tables_dir, f"{tmp_path}/out")
    write_part(0)
    with pytest.raises(FileExistsError, match="has changed or gone"):
        JOBS["stream_trending_words"](spark, tables_dir, f"{tmp_path}/out")


def test_rejects_commits_without_matching_checkpoint(spark, vocabulary, tmp_path):
    job = StreamingWordDistribution(spark, str(tmp_path), vocabulary)
    for _ in range(2):
        with job.log.commit("batch") as pending_commit:
            job.apply(
                inputs.make_dataframe(spark, "corpus_lines", [make_line("a", "the")]),
                pending_commit,
            )
    with pytest.raises(StreamingQueryException, match="out of step"):
        append_and_rerun(job, [make_line("a", "the")])


def test_ingests_files_regardless_of_age(spark, vocabulary, tmp_path):
    job = StreamingBagOfWords(spark, f"{tmp_path}/out", vocabulary)
    input_dir = inputs.write_files(tmp_path / "in", {"new/a.txt": "the"})
    job.watch(input_dir)
    inputs.write_files(input_dir, {"old/a.txt": "the of"})
    os.utime(f"{input_dir}/old/a.txt", (1, 1))
    job.watch(input_dir)
    assert read_report_lines(job.report_folder) == ["a.txt 1, 2"]


def test_job_with_trigger_interval_keeps_running(spark, vocabulary, tmp_path):
    job = StreamingBagOfWords(spark, f"{tmp_path}/out", vocabulary)
    input_dir = inputs.write_files(tmp_path / "in", {"a.txt": "the"})
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.watch, input_dir, every="1 second")
        while not (job.log.last or future.done()):
            sleep(0.1)
        inputs.write_files(input_dir, {"_upload": "of of"})
        os.rename(f"{input_dir}/_upload", f"{input_dir}/b.txt")
        while not (len(job.log.commits) > 1 or future.done()):
            sleep(0.1)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert read_report_lines(job.report_folder) == ["a.txt 1", "b.txt 2"]


def test_maxima_cover_documents_spanning_batches(spark, vocabulary, tmp_path):
    job = StreamingWordDistribution(spark, str(tmp_path), vocabulary)
    assert collect_sorted_rows(job.result()) == [(1, None, "Total")]
    append_and_rerun(job, [make_line("a", "the the"), make_line("b", "the the the of")])
    assert append_and_rerun(job, [make_line("a", "the the", written=None)]) == [
        (0, "a", "a the,4"),
        (0, "b", "b the,3 of,1"),
        (1, None, "Total the,4 of,1"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.log.last.path}/documents/changes"), "doc"
    ) == [("a",)]


def test_deduplicates_lines_regardless_of_redelivery_delay(spark, vocabulary, tmp_path):
    job = DeduplicatedCounts(spark, str(tmp_path), vocabulary)
    append_and_rerun(
        job,
        [make_line("a", "the"), make_line("a", "the"), make_line("a", None, offset=4)],
    )
    later_rows = [
        make_line("a", "the", arrived=10**6),
        make_line("a", "the", offset=4),
        make_line("a:the", "of"),
    ]
    assert append_and_rerun(job, [*later_rows, make_line("a", "the:of")]) == [
        ("a", "of", 1),
        ("a", "the", 3),
        ("a:the", "of", 1),
    ]


def test_quarantines_late_and_undated_lines(spark, vocabulary, tmp_path):
    job = HourlyCounts(spark, str(tmp_path), vocabulary)
    append_and_rerun(
        job,
        [
            make_line("punctual", "the", arrived=60),
            make_line("undated", "the", written=None),
        ],
    )
    late_row = make_line("late", "the the", written=59, arrived=120)
    assert append_and_rerun(job, [late_row]) == [(timestamp_at(0), "the", 1, 2)]
    assert collect_sorted_rows(job.set_aside(), "doc", "reason") == [
        ("late", "late"),
        ("undated", "undated"),
    ]


def test_hourly_counts_read_each_line_once(spark, vocabulary, tmp_path):
    rows = [make_line("a", "the"), make_line("b", "the", written=None)]
    input_dir = f"{tmp_path}/inbox"
    inputs.make_dataframe(spark, "corpus_lines", rows).write.parquet(input_dir)
    stream = read_table_stream(spark, input_dir, "corpus_lines")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job = HourlyCounts(spark, f"{tmp_path}/out", vocabulary)
    job.run(stream.mapInArrow(count_rows, stream.schema))
    assert (rows_read.value, job.result().count(), job.set_aside().count()) == (2, 1, 1)


def test_delete_lowers_maximum_and_stale_upsert_is_ignored(spark, vocabulary, tmp_path):
    job = StreamingMaxima(spark, str(tmp_path), vocabulary)
    upserts = [
        (1, "a", "put", "the the the", timestamp_at(0)),
        (2, "b", "put", "the", timestamp_at(0)),
    ]
    assert append_and_rerun(job, upserts, "doc_changes") == [("the", 3, "a", 4, 2)]
    for change in (
        (3, "a", "delete", None, timestamp_at(9)),
        (4, "a", "put", "the the", timestamp_at(5)),
    ):
        assert append_and_rerun(job, [change], "doc_changes") == [("the", 1, "b", 1, 1)]


def test_changes_to_non_top_documents_update_statistics(spark, tmp_path):
    job = StreamingMaxima(spark, str(tmp_path), Vocabulary.of(spark))
    upserts = [
        (1, "m", "put", "the the", timestamp_at(0)),
        (2, "x", "put", "the", timestamp_at(0)),
    ]
    append_and_rerun(
        job, [*upserts, (3, "y", "put", "the", timestamp_at(0))], "doc_changes"
    )
    changes = [
        (4, "x", "delete", None, timestamp_at(1)),
        (5, "y", "put", "of", timestamp_at(1)),
    ]
    assert append_and_rerun(
        job, [*changes, (6, "a", "put", "the the", timestamp_at(1))], "doc_changes"
    ) == [
        ("of", 1, "y", 1, 1),
        ("the", 2, "a", 4, 2),
    ]


def test_late_line_updates_subsequent_windows(spark, tmp_path):
    job = TrendingWords(spark, str(tmp_path))
    assert (timestamp_at(1440), 1, "zebra", 1, 0, 1.1) in append_and_rerun(
        job, [make_line("a", "zebra", written=1440)]
    )
    assert (timestamp_at(1440), 1, "zebra", 1, 1, 1.0) in append_and_rerun(
        job, [make_line("a", "zebra", written=0)]
    )


def test_late_line_merges_two_bursts(spark, tmp_path):
    job = WatchWordBursts(spark, str(tmp_path), Vocabulary.of(spark, ["x", "y"]))
    initial_bursts = append_and_rerun(
        job, [make_line("a", "x x x", written=0), make_line("a", "x x x", written=60)]
    )
    assert initial_bursts == [
        ("a", timestamp_at(0), timestamp_at(0), 3, 1),
        ("a", timestamp_at(60), timestamp_at(60), 3, 1),
    ]
    assert append_and_rerun(job, [make_line("a", "y", written=30)]) == [
        ("a", timestamp_at(0), timestamp_at(60), 7, 2)
    ]


def test_new_session_rewrites_only_sessions_overlapping_its_day(spark, tmp_path):
    job = WatchWordBursts(spark, str(tmp_path), Vocabulary.of(spark, ["x", "y"]))
    day_minutes = 1440
    history = [make_line("a", "x x x", written=n * day_minutes + 600) for n in range(5)]
    initial_bursts = append_and_rerun(
        job, [*history, make_line("a", "x", written=9 * day_minutes - 10)]
    )
    bursts = append_and_rerun(
        job, [make_line("a", "y y", written=9 * day_minutes + 10)]
    )
    assert bursts == [
        *initial_bursts,
        (
            "a",
            timestamp_at(9 * day_minutes - 10),
            timestamp_at(9 * day_minutes + 10),
            3,
            2,
        ),
    ]
    rewritten_df = spark.read.parquet(f"{job.log.last.path}/runs/changes")
    assert set(collect_sorted_rows(rewritten_df, "first_at")) == {
        (timestamp_at(9 * day_minutes - 10),)
    }


def test_maximum_tie_break_after_delete_includes_unchanged_documents(
    spark, vocabulary, tmp_path
):
    job = StreamingMaxima(spark, str(tmp_path), vocabulary)
    append_and_rerun(
        job,
        [
            (1, "a", "put", "the", timestamp_at(0)),
            (2, "b", "put", "the", timestamp_at(0)),
        ],
        "doc_changes",
    )
    changes = [
        (3, "a", "delete", None, timestamp_at(1)),
        (4, "c", "put", "the", timestamp_at(1)),
    ]
    assert append_and_rerun(job, changes, "doc_changes") == [("the", 1, "b", 2, 2)]
