"""Streaming jobs, each run as a backfill over a stored table."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.word_lists import get_list_vocabulary
from lexitally.sources.tables import Tables
from lexitally.storage.scratch import new_scratch_path
from lexitally.streaming.alerts import TrendingWords, WatchWordBursts
from lexitally.streaming.counts import HourlyCounts, DeduplicatedCounts
from lexitally.streaming.replay import replay_files, replay_table
from lexitally.streaming.reports import (
    StreamingBagOfWords,
    StreamingMaxima,
    StreamingWordDistribution,
)


def stream_bag_of_words_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Watch folders for new text files and update the count-vector report.

    Each commit under ``output`` contains the full sorted ``report``. Returns one row per ``doc``,
    with its final ``line``.
    """
    tables = Tables(spark, tables_dir)
    job = StreamingBagOfWords(
        spark, output or new_scratch_path(spark), tables.vocabulary
    )
    return replay_files(job, tables.files)


def stream_word_distribution(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Update each document's ranked words and the "Total" line of maximum counts as lines arrive.

    Returns one row per final report line, with ``section``, ``doc`` and ``line``. The "Total" line
    is in section 1 and has no ``doc``.
    """
    tables = Tables(spark, tables_dir)
    job = StreamingWordDistribution(
        spark, output or new_scratch_path(spark), tables.vocabulary
    )
    return replay_table(job, tables, "corpus_lines")


def stream_replay_safe_counts(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate lines from an at-least-once stream and count their words.

    The deduplication key is document, file, offset and text. Returns one row per ``doc`` and
    ``word``, with ``cnt``.
    """
    tables = Tables(spark, tables_dir)
    job = DeduplicatedCounts(
        spark, output or new_scratch_path(spark), tables.vocabulary
    )
    return replay_table(job, tables, "corpus_lines")


def stream_hourly_word_counts(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Count vocabulary words per event-time hour, tracking late arrivals separately.

    Returns one row per ``hour_start`` and ``word``, with ``cnt`` and, for lines delayed by over an
    hour, ``late_cnt``. Late lines and lines without a timestamp are written to each commit's
    ``set_aside`` under ``output``.
    """
    tables = Tables(spark, tables_dir)
    job = HourlyCounts(spark, output or new_scratch_path(spark), tables.vocabulary)
    return replay_table(job, tables, "corpus_lines")


def stream_changed_maxima(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each word's maximum and total count over a stream of document upserts and deletes.

    Starts from an empty state and writes invalid changes to each commit's ``quarantine``. Returns
    one row per ``word``, with ``max_cnt``, the ``doc`` with that count, ``total`` and ``docs``.
    """
    tables = Tables(spark, tables_dir)
    job = StreamingMaxima(spark, output or new_scratch_path(spark), tables.vocabulary)
    return replay_table(job, tables, "doc_changes")


def stream_trending_words(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top ten trending words relative to the previous 24 hours.

    Uses 24-hour windows that slide every six hours. Returns one row per ``window_start`` and
    ``rank``, with ``word``, ``cnt``, ``previous_cnt`` and the smoothed count ratio ``lift``.
    """
    job = TrendingWords(spark, output or new_scratch_path(spark))
    return replay_table(job, Tables(spark, tables_dir), "corpus_lines")


def stream_watch_word_bursts(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each burst of watchlist words within a document.

    A burst is a session of three or more matches with no gap over 30 minutes. Returns one row per
    burst, with ``doc``, ``first_at``, ``last_at``, ``matches`` and distinct ``words``.
    """
    tables = Tables(spark, tables_dir)
    watchlist = get_list_vocabulary(tables.read("word_lists"))
    job = WatchWordBursts(spark, output or new_scratch_path(spark), watchlist)
    return replay_table(job, tables, "corpus_lines")
