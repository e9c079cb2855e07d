"""Jobs that process appends and edits to a document collection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from lexitally.functions.timestamps import utc_date
from lexitally.incremental.daily_history import DailyHistory
from lexitally.incremental.document_counts import DocumentCounts
from lexitally.operators import changes, reports
from lexitally.operators.batches import iter_ordered_batches
from lexitally.operators.counting import count_hits
from lexitally.operators.joins import prefilter_by_keys
from lexitally.sources.report_files import write_report
from lexitally.sources.tables import Tables
from lexitally.storage.commits import CommitLog
from lexitally.storage.scratch import checkpoint, new_scratch_path

# Process a backlog in this many commits, so an interrupted job loses only part of its progress.
NUM_BATCHES = 2


def term_counts_upsert(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Merge document inserts, updates and deletes into the stored word counts.

    Other documents are unaffected. Each batch of the change feed is one commit under ``output``,
    with invalid changes written to ``quarantine``. A rerun resumes after the last commit. Returns
    one row per ``doc`` and ``word``, with ``cnt`` and the ``change_id`` in effect (null for
    unchanged documents).
    """
    tables = Tables(spark, tables_dir)
    state = DocumentCounts(
        CommitLog(spark, output or new_scratch_path(spark)), tables.vocabulary
    )
    state.initialize(tables.lines)
    state.catch_up(tables.changes, NUM_BATCHES)
    return state.counts()


def term_counts_daily_append(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Append newly arrived days to the stored counts and maintain a daily history per word.

    A rerun resumes after the last line committed under ``output``, even partway through a day.
    Returns one row per ``day`` and ``word`` seen so far, with ``total``, ``docs`` and ``max_cnt``
    as of the end of that day.
    """
    tables = Tables(spark, tables_dir)
    state = DailyHistory(
        CommitLog(spark, output or new_scratch_path(spark)), tables.vocabulary
    )
    for last_day, _ in iter_ordered_batches(
        tables.lines, unix_date(utc_date("arrived_at")), NUM_BATCHES
    ):
        state.append(tables.lines, through=date(1970, 1, 1) + timedelta(days=last_day))
    return state.history()


def report_diff(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the word distribution before and after applying the change feed, and return the diff.

    Writes the ``old`` and ``new`` reports under ``output``. Returns one row per changed line, with
    ``section``, ``doc``, ``old_line`` (null if added) and ``new_line`` (null if removed).
    """
    tables = Tables(spark, tables_dir)
    root = output or new_scratch_path(spark)
    old_counts = checkpoint(count_hits(tables.lines, tables.vocabulary))
    new_counts = changes.apply_changes(old_counts, tables.changes, tables.vocabulary)
    old_report = write_report(reports.word_distribution(old_counts), f"{root}/old")
    new_report = write_report(reports.word_distribution(new_counts), f"{root}/new")
    changed_docs = checkpoint(tables.changes.select("doc").distinct())

    def filter_candidates(report: DataFrame) -> DataFrame:
        is_footer = col("doc").isNull()
        return prefilter_by_keys(report.filter(~is_footer), changed_docs).unionByName(
            report.filter(is_footer)
        )

    return reports.diff_reports(
        filter_candidates(old_report.rows), filter_candidates(new_report.rows)
    )


def revision_word_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute word count changes between consecutive revisions of each document.

    Returns one row per ``change_id`` and changed word, with ``doc``, ``word``, ``old_cnt`` and
    ``new_cnt``.
    """
    tables = Tables(spark, tables_dir)
    return changes.compute_revision_deltas(
        tables.lines, tables.changes, tables.vocabulary
    )
