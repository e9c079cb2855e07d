"""Streaming alerts for trending words and bursts of watchlist words."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    sequence,
    size,
    when,
)

from lexitally.functions.literals import array_literal, isin_literals
from lexitally.functions.timestamps import (
    to_micros,
    micros_between,
    period_number,
    period_start,
)
from lexitally.operators import counting
from lexitally.operators.ordering import top_n_per_group
from lexitally.storage.commits import Commit
from lexitally.storage.layered import CountTable, UpsertTable
from lexitally.storage.scratch import checkpoint
from lexitally.streaming.job import StreamJob
from lexitally.vocabulary import Vocabulary

SLOT_DURATION = timedelta(hours=6)
SLOTS_PER_WINDOW = 4
LIFT_SMOOTHING = 10
NUM_TRENDING_WORDS = 10
# Offsets from a slot to the start of each window that contains it or whose preceding 24 hours do.
_WINDOW_START_OFFSETS = range(1 - SLOTS_PER_WINDOW, 1 + SLOTS_PER_WINDOW)

BURST_GAP = timedelta(minutes=30)
MIN_BURST_MATCHES = 3

_SLOT_COUNTS_SCHEMA = "slot bigint, word string, cnt bigint"
_RANKINGS_SCHEMA = "window_start timestamp, rank int, word string, cnt bigint, previous_cnt bigint, lift double"
_DAY = timedelta(days=1)
_SESSIONS_SCHEMA = (
    "doc string, day bigint, first_at timestamp, last_at timestamp, matches bigint,"
    " words array<string>"
)


class TrendingWords(StreamJob):
    """Ranks words in sliding 24-hour windows by their lift over the preceding 24 hours.

    Each token is counted once, in its six-hour slot, and window counts are sums of slot counts.
    A batch re-ranks only the windows affected by its slots, so late data updates past rankings.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._slots = CountTable(
            self.log, "slots", _SLOT_COUNTS_SCHEMA, ["slot", "word"], found_by=["slot"]
        )
        self._rankings = UpsertTable(
            self.log, "rankings", _RANKINGS_SCHEMA, ["window_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        timestamped = stream.filter(col("written_at").isNotNull())
        return timestamped.select(
            period_number("written_at", SLOT_DURATION).alias("slot"), "text"
        )

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        batch_counts = self._slots.write(commit, counting.count_words(batch, ["slot"]))
        updated_slots = [
            row.slot for row in batch_counts.select("slot").distinct().collect()
        ]
        stale_windows = {
            slot + offset for slot in updated_slots for offset in _WINDOW_START_OFFSETS
        }
        required_slots = {
            start - offset
            for start in stale_windows
            for offset in _WINDOW_START_OFFSETS
        }
        slot_col = explode(array_literal(required_slots, "bigint")).alias("slot")
        counts = self._slots.lookup(self.log.spark.range(1).select(slot_col), commit)
        # Repartition by word first to avoid another shuffle after exploding counts into windows.
        window_starts = array(
            *(col("slot") + offset for offset in _WINDOW_START_OFFSETS)
        )
        windowed = counts.repartition("word").withColumn(
            "first_slot", explode(window_starts)
        )
        self._rankings.write(
            commit,
            _rank_by_lift(windowed.filter(isin_literals("first_slot", stale_windows))),
        )

    def result(self) -> DataFrame:
        return self._rankings.read()


class WatchWordBursts(StreamJob):
    """Detects bursts by sessionizing each document's watchlist matches with a 30-minute gap.

    A batch's matches are pre-aggregated into 30-minute tumbling buckets, since no gap within a
    bucket can end a session. Every session, including those still below the alert threshold, is
    stored under each day on which a match could extend it. A batch therefore merges its buckets
    only with sessions for the same document and day, not with the document's full history. Spark's
    session windows would require a watermark and so would drop late lines.
    """

    def __init__(self, spark: SparkSession, root: str, watchlist: Vocabulary):
        super().__init__(spark, root)
        self._watched = watchlist
        lookup_cols = ["doc", "day"]
        self._runs = UpsertTable(
            self.log, "runs", _SESSIONS_SCHEMA, [*lookup_cols, "first_at"], lookup_cols
        )

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        timestamped = batch.filter(col("written_at").isNotNull())
        tokens = counting.tokenize(timestamped, ["doc", "written_at"])
        bucket = period_number("written_at", BURST_GAP).alias("spell")
        buckets = tokens.groupBy("doc", bucket, "word").agg(
            F.min("written_at").alias("first_at"),
            F.max("written_at").alias("last_at"),
            count("*").alias("matches"),
            array("word").alias("words"),
        )
        buckets = checkpoint(self._watched.keep(buckets).drop("spell", "word"))
        lookup_keys = buckets.select(
            "doc", period_number("first_at", _DAY).alias("day")
        ).distinct()
        stored = self._runs.lookup(lookup_keys).filter(col("matches") > 0)
        existing_sessions = checkpoint(
            stored.drop("day").dropDuplicates(["doc", "first_at"])
        )

        # A session merged into an earlier one is overwritten by a tombstone with zero matches.
        tombstones = existing_sessions.withColumn("matches", lit(0))
        candidates = _merge_sessions(
            buckets.unionByName(existing_sessions)
        ).unionByName(tombstones)
        sessions = top_n_per_group(
            candidates, ["doc", "first_at"], [desc("matches")], 1
        ).drop("rank")
        padded_bounds = (col("first_at") - BURST_GAP, col("last_at") + BURST_GAP)
        day = explode(
            sequence(*(period_number(bound, _DAY) for bound in padded_bounds))
        )
        self._runs.write(commit, sessions.withColumn("day", day))

    def result(self) -> DataFrame:
        is_start_day = col("day") == period_number("first_at", _DAY)
        bursts = self._runs.read().filter(
            is_start_day & (col("matches") >= MIN_BURST_MATCHES)
        )
        return bursts.withColumn("words", size("words").cast("bigint")).drop("day")


def _rank_by_lift(windowed: DataFrame) -> DataFrame:
    in_window = col("slot") >= col("first_slot")
    counts = windowed.groupBy("first_slot", "word").agg(
        F.sum(when(in_window, col("cnt")).otherwise(0)).alias("cnt"),
        F.sum(when(in_window, 0).otherwise(col("cnt"))).alias("previous_cnt"),
    )
    lift = (col("cnt") + LIFT_SMOOTHING) / (col("previous_cnt") + LIFT_SMOOTHING)
    scored = counts.filter(col("cnt") > 0).withColumn("lift", lift)
    top_words = top_n_per_group(
        scored, ["first_slot"], [desc("lift"), "word"], NUM_TRENDING_WORDS
    )
    window_start = period_start(col("first_slot"), SLOT_DURATION)
    return top_words.withColumn("window_start", window_start).drop("first_slot")


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each document's buckets and sessions that are at most ``BURST_GAP`` apart."""
    doc_window = Window.partitionBy("doc").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = micros_between(previous_end, "first_at") > to_micros(BURST_GAP)
    return (
        intervals.withColumn("opens_run", is_new_session)
        .withColumn("run", count_if("opens_run").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("matches").alias("matches"),
            array_distinct(flatten(collect_set("words"))).alias("words"),
        )
        .drop("run")
    )
