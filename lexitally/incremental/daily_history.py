"""Incrementally loaded word counts, with daily snapshots of each word's cumulative totals."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    unix_micros,
)

from lexitally.functions.literals import array_literal
from lexitally.functions.timestamps import utc_date
from lexitally.operators.counting import COUNTS_SCHEMA, count_hits
from lexitally.storage.commits import CommitLog
from lexitally.storage.layered import CountTable, UpsertTable
from lexitally.storage.scratch import store
from lexitally.vocabulary import Vocabulary

_HISTORY_SCHEMA = "day date, word string, total bigint, docs bigint, max_cnt bigint"
_EPOCH = datetime.fromtimestamp(0, UTC)


class DailyHistory:
    """Counts per document and word over all loaded lines, by UTC arrival date.

    Each commit label stores the high-water mark (the latest loaded ``arrived_at``, in microseconds)
    and the cumulative line count.
    """

    def __init__(self, log: CommitLog, vocabulary: Vocabulary):
        self.log = log
        self.counts = CountTable(
            log, "counts", COUNTS_SCHEMA, ["doc", "word"], found_by=["doc"]
        )
        self._history = UpsertTable(log, "history", _HISTORY_SCHEMA, ["day"])
        self._vocabulary = vocabulary

    @property
    def loaded_until(self) -> datetime | None:
        """The high-water mark: the arrival time of the latest loaded line."""
        if self.log.last is None:
            return None
        return _EPOCH + timedelta(microseconds=int(self.log.last.label.split("_")[0]))

    def history(self) -> DataFrame:
        """Return end-of-day snapshots of each word's ``total``, ``docs`` and ``max_cnt``."""
        return self._history.read()

    def append(self, lines: DataFrame, through: date) -> None:
        """Load the lines after :attr:`loaded_until` in one commit, without rereading earlier text.

        Args:
            through: The last day to load, inclusive. If the day is still in progress, a later call
                updates its snapshot.

        Raises:
            ValueError: If new lines have an arrival time at or before the high-water mark.
        """
        arrived_at, n_loaded = col("arrived_at"), 0
        if self.loaded_until:
            n_loaded = int(self.log.last.label.split("_")[1])
            if lines.filter(arrived_at <= self.loaded_until).count() > n_loaded:
                raise ValueError(
                    f"New lines claim to have arrived by {self.loaded_until}"
                )
            lines = lines.filter(arrived_at > self.loaded_until)
        lines = lines.filter(arrived_at <= _end_of_day(through)).withColumn(
            "day", utc_date(arrived_at)
        )
        arrival_stats = (
            lines.groupBy("day")
            .agg(F.max(unix_micros(arrived_at)), count("*"))
            .collect()
        )
        if not arrival_stats:
            return

        days, max_arrival_micros, line_counts = zip(*sorted(arrival_stats))
        with self.log.commit(
            f"{max_arrival_micros[-1]}_{n_loaded + sum(line_counts)}"
        ) as pending_commit:
            daily_counts = store(count_hits(lines, self._vocabulary, ["doc", "day"]))
            count_deltas = daily_counts.groupBy("doc", "word").agg(
                F.sum("cnt").alias("cnt")
            )
            self.counts.write(pending_commit, count_deltas)
            self._history.write(
                pending_commit, self._extend_history(daily_counts, days)
            )

    def _extend_history(
        self, daily_counts: DataFrame, days: Sequence[date]
    ) -> DataFrame:
        """Apply daily deltas to the latest snapshot, forward-filling days when a word is absent."""
        existing_counts = self.counts.lookup(daily_counts.select("doc").distinct())
        # Existing counts have a null day, so they sort first and seed each running sum.
        running_sum = F.sum("cnt").over(
            Window.partitionBy("doc", "word").orderBy("day")
        )
        running_counts = (
            daily_counts.unionByName(existing_counts, allowMissingColumns=True)
            .withColumn("reached", running_sum)
            .filter(col("day").isNotNull())
        )
        daily_deltas = running_counts.groupBy("day", "word").agg(
            F.sum("cnt").alias("total"),
            count_if(col("reached") == col("cnt")).alias("docs"),
            F.max("reached").alias("max_cnt"),
        )
        last_day = self.loaded_until and self.loaded_until.date()
        last_snapshot = self._history.read().filter(col("day") == last_day)
        word_window = Window.partitionBy("word").orderBy("day")
        cumulative_stats = daily_deltas.unionByName(last_snapshot).select(
            "word",
            col("day").alias("since"),
            lead("day").over(word_window).alias("until"),
            F.sum("total").over(word_window).alias("total"),
            F.sum("docs").over(word_window).alias("docs"),
            F.max("max_cnt").over(word_window).alias("max_cnt"),
        )
        effective_days = F.filter(
            array_literal(map(str, days), "date"),
            lambda day: (day >= col("since")) & coalesce(day < col("until"), lit(True)),
        )
        return cumulative_stats.select(
            explode(effective_days).alias("day"), "word", "total", "docs", "max_cnt"
        )


def _end_of_day(day: date) -> datetime:
    return datetime.combine(day, time.max, UTC)
