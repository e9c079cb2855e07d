"""Streaming jobs that maintain the bag-of-words report, distribution report and per-word maxima."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit, struct

from lexitally.functions.terms import TERMS_TYPE
from lexitally.incremental.document_counts import DocumentCounts
from lexitally.operators import counting, reports
from lexitally.operators.joins import broadcast_if_small
from lexitally.operators.ordering import top_n_per_group
from lexitally.sources.report_files import write_report
from lexitally.storage.commits import Commit
from lexitally.storage.layered import CountTable, UpsertTable
from lexitally.storage.scratch import checkpoint
from lexitally.streaming.arrivals import FileArrivalLog, read_batch_lines
from lexitally.streaming.job import StreamJob
from lexitally.vocabulary import Vocabulary

_REPORT_LINES_SCHEMA = f"terms {TERMS_TYPE}, section int, doc string, line string"
_MAXIMA_SCHEMA = "word string, max_cnt bigint, doc string, total bigint, docs bigint"


class StreamingBagOfWords(StreamJob):
    """Counts words in incoming raw files and publishes the full sorted report after each batch."""

    def __init__(self, spark: SparkSession, root: str, vocabulary: Vocabulary):
        super().__init__(spark, root)
        self._vocabulary = vocabulary
        self._counts = CountTable(
            self.log, "counts", counting.COUNTS_SCHEMA, ["doc", "word"]
        )

    @property
    def report_folder(self) -> str | None:
        """The path of the latest report, which is committed atomically with the counts."""
        return f"{self.log.last.path}/report" if self.log.last else None

    def watch(self, path: str, every: str | None = None) -> None:
        """Process the new files under a path and stop, or keep polling if ``every`` is set."""
        arrivals = FileArrivalLog(self.log.spark, path, f"{self.root}/arrivals")
        self.run(arrivals.stream(), every, arrivals.poll)

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        self._counts.write(
            commit, counting.count_hits(read_batch_lines(batch), self._vocabulary)
        )
        write_report(
            reports.bag_of_words(self._counts.read(commit)), f"{commit.path}/report"
        )

    def result(self) -> DataFrame:
        return reports.bag_of_words(self._counts.read()).select("doc", "line")


class StreamingWordDistribution(StreamJob):
    """Maintains each document's distribution line and the total line from a stream of lines.

    Only the documents in a batch are rewritten. Counts never decrease, so the new maxima can be
    computed from the previous maxima and those documents alone.
    """

    def __init__(self, spark: SparkSession, root: str, vocabulary: Vocabulary):
        super().__init__(spark, root)
        self._vocabulary = vocabulary
        self._documents = UpsertTable(
            self.log, "documents", _REPORT_LINES_SCHEMA, ["doc"]
        )

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        batch_counts = checkpoint(counting.count_hits(batch, self._vocabulary))
        existing_docs = self._documents.lookup(batch_counts.select("doc").distinct())
        combined = batch_counts.unionByName(
            existing_docs.select("doc", inline("terms"))
        )
        counts = combined.groupBy("doc", "word").agg(F.sum("cnt").alias("cnt"))
        lines = reports.format_distributions(
            counting.rank_document_terms(counts), ["terms"]
        )
        changed_docs = self._documents.write(commit, lines)

        candidate_counts = changed_docs.unionByName(self._total()).select(
            inline("terms")
        )
        _build_total_line(candidate_counts).write.parquet(f"{commit.path}/total")

    def result(self) -> DataFrame:
        return reports.append_total(self._documents.read(), self._total()).drop("terms")

    def _total(self) -> DataFrame:
        stored = self.log.read_last("total", _REPORT_LINES_SCHEMA)
        return (
            stored
            if self.log.last
            else _build_total_line(stored.select(inline("terms")))
        )


class StreamingMaxima(StreamJob):
    """Maintains each word's maximum and total count from a stream of document upserts and deletes.

    Statistics are normally computed from their previous values and the changed documents. Stored
    counts are scanned only for words whose maximum decreased, as any document may now rank first.
    """

    def __init__(self, spark: SparkSession, root: str, vocabulary: Vocabulary):
        super().__init__(spark, root)
        self._documents = DocumentCounts(self.log, vocabulary)

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        changed_docs = self._documents.merge(commit, batch)
        old_stats = self.result()
        retractions = self._documents.counts_of(changed_docs).select(
            "word", (-col("cnt")).alias("total"), lit(-1).alias("docs")
        )
        additions = _counts_to_stats(changed_docs.select("doc", inline("terms")))
        combined = old_stats.unionByName(additions).unionByName(
            retractions, allowMissingColumns=True
        )
        totals = combined.groupBy("word").agg(
            F.sum("total").alias("total"), F.sum("docs").alias("docs")
        )

        top_docs = checkpoint(
            _get_max_count_docs(
                old_stats.join(changed_docs, "doc", "left_anti").unionByName(additions)
            )
        )
        # Also recompute on a tie with a later doc name: an unchanged document may sort in between.
        sort_key = struct(-col("max_cnt"), "doc")
        compared = top_docs.join(
            old_stats.select("word", sort_key.alias("old")), "word"
        )
        valid_maxima = compared.filter(sort_key <= col("old"))
        stale_words = checkpoint(
            old_stats.select("word").join(valid_maxima, "word", "left_anti")
        )
        if not stale_words.isEmpty():
            candidate_counts = self._documents.counts(commit).join(
                broadcast_if_small(stale_words), "word"
            )
            top_docs = _get_max_count_docs(
                _counts_to_stats(candidate_counts)
                .select(top_docs.columns)
                .union(top_docs)
            )
        top_docs.join(totals, "word").write.parquet(f"{commit.path}/maxima")

    def result(self) -> DataFrame:
        return self.log.read_last("maxima", _MAXIMA_SCHEMA)


def _build_total_line(counts: DataFrame) -> DataFrame:
    maxima = counting.rank_corpus_terms(counting.max_term_counts(counts))
    return reports.format_total(maxima, ["terms"])


def _counts_to_stats(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "word", "cnt AS max_cnt", "doc", "cnt AS total", "1 AS docs"
    )


def _get_max_count_docs(stats: DataFrame) -> DataFrame:
    top_docs = top_n_per_group(stats, ["word"], [desc("max_cnt"), "doc"], 1)
    return top_docs.select("word", "max_cnt", "doc")
