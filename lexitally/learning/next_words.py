"""Trigram language model with interpolated Kneser-Ney smoothing.

A fixed discount is subtracted from every count, and each context's discounted probability mass is
redistributed by the next lower-order model (Chen and Goodman, 1999). Lower-order models use
continuation counts (the number of distinct preceding words) instead of occurrence counts.
"""

from bisect import insort
from collections.abc import Iterable, Iterator
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    nvl,
    octet_length,
    pmod,
    split,
    struct,
    xxhash64,
)

from lexitally.functions.literals import array_literal
from lexitally.functions.text import tokens
from lexitally.operators.joins import BloomFilter, fits_broadcast, salted_join
from lexitally.operators.ordering import rounded_desc, top_n_per_group
from lexitally.session import parallel_tasks
from lexitally.storage.scratch import store

DISCOUNT = 0.75
DECIMALS = 12
TEXT_BYTES_PER_TASK = 8 << 20

TRIGRAM_COLUMNS = ["first_word", "second_word", "next_word"]
_CONTEXT = TRIGRAM_COLUMNS[:2]
_BIGRAM = TRIGRAM_COLUMNS[1:]
_MIDDLE = TRIGRAM_COLUMNS[1:2]
_WORD = TRIGRAM_COLUMNS[2:]


class TrigramModel:
    """A trigram model stored as five tables in one folder, usable without the source text.

    The ``uses`` columns count the distinct trigrams that a row belongs to, to identify hot keys.

    Attributes:
        trigrams: Each trigram with its ``cnt``, and the continuation count of its last two words as
            ``leads``. ``is_first`` flags one trigram per such suffix.
        contexts: Each two-word context, with its ``total`` count and backoff weight ``spare``.
        bigrams: Each two-word suffix, with its bigram probability ``given_one``.
        middles: Each second word, with its backoff weight ``spare_of_one``.
        words: Each last word, with its unigram continuation probability ``given_none``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        names = "trigrams", "contexts", "bigrams", "middles", "words"
        tables = (spark.read.parquet(f"{folder}/{name}") for name in names)
        self.trigrams, self.contexts, self.bigrams, self.middles, self.words = tables

    @classmethod
    def fit(cls, lines: DataFrame, folder: str) -> Self:
        """Count the trigrams within each row, including overlapping ones, and save the model."""
        n_types = F.count("*")
        total = F.sum("cnt")
        total_uses = F.sum("uses")
        trigrams = store(_count_trigrams(lines), f"{folder}/trigrams")

        backoff = (DISCOUNT * n_types / total).alias("spare")
        contexts = trigrams.groupBy(_CONTEXT).agg(
            n_types.alias("uses"), total.alias("total"), backoff
        )
        contexts.write.parquet(f"{folder}/contexts")

        # Grouping sets aggregate the bigrams by each word in one pass, leaving the other word null.
        pairs = trigrams.filter("is_first").select(*_BIGRAM, col("leads").alias("uses"))
        by_word = pairs.groupingSets([_MIDDLE, _WORD], *_BIGRAM)
        marginals = store(by_word.agg(total_uses.alias("uses"), n_types.alias("kinds")))
        middles, words = (marginals.filter(isnotnull(column)) for column in _BIGRAM)

        backoff = (DISCOUNT * col("kinds") / col("uses")).alias("spare_of_one")
        middles = store(middles.select(*_MIDDLE, "uses", backoff), f"{folder}/middles")
        unigram_prob = (
            col("kinds") / (words.agg(F.sum("kinds")).first()[0] or 1)
        ).alias("given_none")
        words = store(words.select(*_WORD, "uses", unigram_prob), f"{folder}/words")

        bigrams = _with_bigram_probability(pairs, "uses", middles, words)
        bigrams.write.parquet(f"{folder}/bigrams")
        return cls(lines.sparkSession, folder)

    def probabilities(self, trigrams: DataFrame) -> DataFrame:
        """Return each distinct trigram with its ``cnt`` and the ``probability`` of its last word.

        An unseen context backs off entirely to the lower-order model, and an unseen word gets 0.
        """
        rows = (
            trigrams.select(TRIGRAM_COLUMNS)
            .distinct()
            .join(self.trigrams, TRIGRAM_COLUMNS, "left")
        )
        tables = self.contexts, self.bigrams, self.middles, self.words
        for table, key in zip(tables, (_CONTEXT, _BIGRAM, _MIDDLE, _WORD)):
            rows = _join_model_table(rows, table, key, "left")
        rows = rows.fillna(
            {"cnt": 0, "total": 1, "spare": 1, "spare_of_one": 1, "given_none": 0}
        )
        rows = rows.withColumn(
            "given_one", nvl("given_one", expr("spare_of_one * given_none"))
        )
        return rows.select(*TRIGRAM_COLUMNS, "cnt", _probability())

    def suggestions(self, count: int = 5, min_total: int = 5) -> DataFrame:
        """Rank the top ``count`` next words for each context seen at least ``min_total`` times.

        Ties at twelve decimals are broken alphabetically. Words never seen after a context rank by
        their bigram probability, so only a few backoff candidates need scoring, not every word.
        """
        contexts = store(self.contexts.filter(col("total") >= min_total))
        order = [rounded_desc("probability", DECIMALS), *_WORD]
        context_hash = xxhash64(*_CONTEXT)
        seen = BloomFilter(contexts, context_hash).keep(
            self.trigrams.drop("is_first"), context_hash
        )
        seen = _with_bigram_probability(
            _join_model_table(seen, contexts, _CONTEXT),
            "leads",
            self.middles,
            self.words,
        )
        seen = top_n_per_group(
            seen.select(*TRIGRAM_COLUMNS, "cnt", _probability()), _CONTEXT, order, count
        )
        unseen = _join_model_table(
            contexts.drop("uses"), store(self._stand_ins(contexts, count)), _MIDDLE
        )
        unseen = unseen.withColumn("cnt", lit(0)).select(
            *TRIGRAM_COLUMNS, "cnt", _probability()
        )
        candidates = (
            seen.drop("rank")
            .union(unseen)
            .repartition(*_CONTEXT)
            .groupBy(TRIGRAM_COLUMNS)
        )
        deduplicated = candidates.agg(
            F.max("cnt").alias("cnt"), F.max("probability").alias("probability")
        )
        ranked = top_n_per_group(deduplicated, _CONTEXT, order, count)
        return ranked.select(*_CONTEXT, "rank", *_WORD, "cnt", "probability")

    def _stand_ins(self, contexts: DataFrame, count: int) -> DataFrame:
        """Return the top backoff candidates per second word, including possible rounding ties."""
        tolerance = (2 * 10.0**-DECIMALS / F.min("spare")).alias("slack")
        middles = contexts.groupBy(_MIDDLE).agg(
            tolerance, F.count("*").alias("contexts")
        )
        middles = store(middles.join(self.middles, _MIDDLE))
        backoff = col("spare_of_one")

        max_tolerance = middles.agg(F.max(col("slack") / backoff)).first()[0]
        top_unigrams, threshold = self._leading_words(count, max_tolerance or 0.0)
        eligible = F.filter(
            top_unigrams,
            lambda word: word["given_none"] >= threshold - col("slack") / backoff,
        )
        unseen = middles.select(*_MIDDLE, backoff, inline(eligible))
        unseen = unseen.select(
            *_BIGRAM, (backoff * col("given_none")).alias("given_one")
        )
        # Prune seen bigrams below the probability that the top unigrams reach by backoff alone.
        thresholds = middles.select(
            *_MIDDLE, "uses", (backoff * threshold - col("slack")).alias("bar")
        )
        seen = _join_model_table(self.bigrams.drop("uses"), thresholds, _MIDDLE).filter(
            "given_one >= bar"
        )
        candidates = seen.select(unseen.columns).union(unseen).groupBy(_BIGRAM)
        candidates = store(candidates.agg(F.max("given_one").alias("given_one")))

        top_candidates = _select_top_candidates(candidates, middles, count)
        pruned = top_n_per_group(top_candidates, [*_MIDDLE, "given_one"], _WORD, count)
        return pruned.select(*_BIGRAM, "given_one", col("contexts").alias("uses"))

    def _leading_words(self, count: int, tolerance: float) -> tuple[Column, float]:
        """Return the unigrams that could rank in the top ``count``, and the cutoff probability.

        A word is excluded if ``count`` others are at least as likely and sort before it.
        """
        order = desc("given_none"), *_WORD
        threshold = min(
            (row.given_none for row in self.words.orderBy(*order).take(count)),
            default=0.0,
        )
        candidates = self.words.filter(col("given_none") >= threshold - tolerance)
        sorted_words, top_unigrams = [], []
        for row in (
            top_n_per_group(candidates, ["given_none"], _WORD, count)
            .orderBy(*order)
            .collect()
        ):
            if len(sorted_words) < count or row.next_word < sorted_words[count - 1]:
                insort(sorted_words, row.next_word)
                top_unigrams.append(row.asDict())
        return (
            array_literal(
                top_unigrams, "struct<next_word: string, given_none: double>"
            ),
            threshold,
        )


def _count_trigrams(lines: DataFrame) -> DataFrame:
    """Build the ``trigrams`` table in a single shuffle, bucketed by the last two words.

    Per-row shuffle overhead outweighs a three-word payload, so each batch pre-aggregates its
    trigrams and serializes them into one string per bucket.
    """
    text_bytes = lines.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(
        parallel_tasks(lines.sparkSession), text_bytes // TEXT_BYTES_PER_TASK
    )
    n_trigrams = greatest(array_size("words") - 2, lit(0))
    shifted = (
        F.slice("words", n, n_trigrams).alias(name)
        for n, name in enumerate(TRIGRAM_COLUMNS, 1)
    )
    trigrams = lines.select(tokens("text").alias("words")).select(
        inline(arrays_zip(*shifted))
    )
    bucket = pmod(F.hash(*_BIGRAM), lit(n_partitions)).alias("bucket")
    trigrams = trigrams.select(
        bucket, concat_ws(" ", *TRIGRAM_COLUMNS).alias("trigram")
    )
    packed = trigrams.mapInArrow(
        _preaggregate_trigrams, "bucket int, sums string"
    ).repartitionById(n_partitions, "bucket")

    partial_counts = packed.select("bucket", explode(split("sums", ",")).alias("sum"))
    partial_counts = partial_counts.select("bucket", split("sum", " ").alias("parts"))
    words = (col("parts")[n].alias(name) for n, name in enumerate(TRIGRAM_COLUMNS))
    counts = partial_counts.groupBy("bucket", *words).agg(
        F.sum(col("parts")[3].cast("long")).alias("cnt")
    )
    suffix_window = Window.partitionBy(*_BIGRAM, "bucket")
    continuation_count = F.count("*").over(suffix_window).alias("leads")
    is_first = (col("first_word") == F.min("first_word").over(suffix_window)).alias(
        "is_first"
    )
    return counts.select(*TRIGRAM_COLUMNS, "cnt", continuation_count, is_first)


def _preaggregate_trigrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(["bucket", "trigram"], use_threads=False)
        counts = grouped.aggregate([([], "count_all")])
        fields = (counts[name].cast("string") for name in ("trigram", "count_all"))
        counts = pa.table(
            {
                "bucket": counts["bucket"],
                "sum": pc.binary_join_element_wise(*fields, " "),
            }
        )
        by_bucket = counts.group_by("bucket", use_threads=False).aggregate(
            [("sum", "list")]
        )
        packed = {
            "bucket": by_bucket["bucket"],
            "sums": pc.binary_join(by_bucket["sum_list"], ","),
        }
        yield from pa.table(packed).to_batches()


def _with_bigram_probability(
    rows: DataFrame, count_column: str, middles: DataFrame, words: DataFrame
) -> DataFrame:
    """Add the bigram probability ``given_one`` from the continuation counts in ``count_column``."""
    middles = middles.withColumn("total_of_one", col("uses"))
    bigram_prob = _smoothed_probability(
        count_column, "total_of_one", "spare_of_one", "given_none"
    ).alias("given_one")
    return _join_model_table(
        _join_model_table(rows, words, _WORD), middles, _MIDDLE
    ).select(*rows.columns, bigram_prob)


def _select_top_candidates(
    candidates: DataFrame, middles: DataFrame, count: int
) -> DataFrame:
    """Keep the top ``count`` words per second word, plus any within ``slack`` of the cutoff."""
    top_n = top_n_per_group(
        candidates.drop(*_WORD), _MIDDLE, [desc("given_one")], count
    )
    thresholds = (
        top_n.groupBy(_MIDDLE)
        .agg(F.min("given_one").alias("bar"))
        .join(middles, _MIDDLE)
    )
    thresholds = thresholds.select(
        *_MIDDLE, "uses", "contexts", (col("bar") - col("slack")).alias("bar")
    )
    return _join_model_table(candidates, store(thresholds), _MIDDLE).filter(
        "given_one >= bar"
    )


def _join_model_table(
    rows: DataFrame, table: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    if len(key) == 1 and fits_broadcast(table.drop("uses")):
        return rows.join(broadcast(table.drop("uses")), key, how)
    lookup = table.withColumnRenamed("uses", "_uses")
    salt_source = struct([name for name in TRIGRAM_COLUMNS if name in rows.columns])
    return salted_join(
        rows, lookup, key, fact_rows="_uses", spread_by=salt_source, how=how
    ).drop("_uses")


def _smoothed_probability(
    count: str, total: str, spare: str, lower_order: str
) -> Column:
    discounted = greatest(col(count) - DISCOUNT, lit(0.0)) / col(total)
    return discounted + col(spare) * col(lower_order)


def _probability() -> Column:
    return _smoothed_probability("cnt", "total", "spare", "given_one").alias(
        "probability"
    )
