"""Streaming word counts that handle late and duplicate lines."""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count_if,
    octet_length,
    sha2,
    unhex,
    when,
)

from lexitally.functions.text import tokens
from lexitally.functions.timestamps import is_late_arrival, period_number, period_start
from lexitally.operators import counting
from lexitally.sources.tables import get_schema_ddl
from lexitally.storage.commits import Commit
from lexitally.storage.layered import CountTable
from lexitally.streaming.job import StreamJob
from lexitally.vocabulary import Vocabulary

_HOUR = timedelta(hours=1)
_HOURLY_COUNTS_SCHEMA = "hour_start timestamp, word string, cnt bigint, late_cnt bigint"


class DeduplicatedCounts(StreamJob):
    """Counts each distinct line once, no matter how often or how late it is redelivered.

    Before the shuffle, each line is reduced to its vocabulary hits and a 32-byte digest. Only the
    digest is kept in the state store.
    """

    def __init__(self, spark: SparkSession, root: str, vocabulary: Vocabulary):
        super().__init__(spark, root)
        self._vocabulary = vocabulary
        self._counts = CountTable(
            self.log, "counts", counting.COUNTS_SCHEMA, ["doc", "word"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        dedup_key = concat_ws(
            ":", "file_id", "byte_offset", octet_length("doc"), "doc", "text"
        )
        digest = unhex(sha2(dedup_key, 256)).alias("digest")
        hits = array_join(self._vocabulary.thin(tokens("text")), " ").alias("text")
        lines = stream.filter(col("text") != "").select("doc", hits, digest)
        return lines.mapInArrow(_drop_local_duplicates, lines.schema).dropDuplicates(
            ["digest"]
        )

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        self._counts.write(commit, counting.count_hits(batch, self._vocabulary))

    def result(self) -> DataFrame:
        return self._counts.read()


class HourlyCounts(StreamJob):
    """Counts vocabulary hits per event-time hour, with separate on-time and late counts.

    Lateness is determined from each line's own event and arrival times. A watermark would make it
    depend on other rows and would drop the line. Late and undated lines are also quarantined
    unchanged. Each batch is read once, and its counts and quarantined lines are committed together.
    """

    def __init__(self, spark: SparkSession, root: str, vocabulary: Vocabulary):
        super().__init__(spark, root)
        self._vocabulary = vocabulary
        self._hours = CountTable(
            self.log, "hourly_counts", _HOURLY_COUNTS_SCHEMA, ["hour_start", "word"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        reason = when(col("written_at").isNull(), "undated").when(
            is_late_arrival(), "late"
        )
        return stream.withColumn("reason", reason)

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        lines = batch.persist()
        try:
            self._hours.write(commit, self._count(lines))
            lines.filter(col("reason").isNotNull()).write.parquet(
                f"{commit.path}/set_aside"
            )
        finally:
            lines.unpersist()

    def result(self) -> DataFrame:
        return self._hours.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined late and undated lines from all commits, with their ``reason``."""
        return self.log.read_all(
            "set_aside", f"{get_schema_ddl('corpus_lines')}, reason string"
        )

    def _count(self, lines: DataFrame) -> DataFrame:
        hour_start = period_start(period_number("written_at", _HOUR), _HOUR)
        timestamped = lines.filter(col("written_at").isNotNull())
        hourly_lines = timestamped.withColumns(
            {"hour_start": hour_start, "late": is_late_arrival()}
        )
        hits = self._vocabulary.keep(
            counting.tokenize(hourly_lines, ["hour_start", "late"])
        )
        return hits.groupBy("hour_start", "word").agg(
            count_if(~col("late")).alias("cnt"), count_if("late").alias("late_cnt")
        )


def _drop_local_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to avoid skew from heavily repeated lines."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))
