"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

The source and target corpora are each modelled as a bag of hashed word n-grams. A document's weight
is its log-likelihood ratio of the target model to the source model. Adding Gumbel noise and taking
the top scores samples documents without replacement, in proportion to these likelihood ratios.

The text is scanned twice and never shuffled: once to count buckets and once to compute weights.
Each batch interns its n-grams, so the bucket is computed only once per distinct n-gram.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    floor,
    lit,
    log,
    when,
)

from lexitally.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    text_chunk_slices,
    utf8_bytes,
)
from lexitally.llm.columns import (
    seeded_random_uint32,
    unique_column_name,
    text_or_empty,
)
from lexitally.llm.frames import numpy_columns, stored
from lexitally.llm.interning import InternTable
from lexitally.llm.word_hashes import WordSpans
from lexitally.operators.joins import broadcast_if_small
from lexitally.operators.ordering import add_row_numbers

PORTION_BYTES = 1 << 19
MAX_BUCKETS = 1 << 22
# Log ratios and noise are integer thousandths of a nat, so their sums are exact in any order.
UNITS_PER_NAT = 1000

_LOWERCASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IN_WORD = np.array([bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256)])


@dataclass(frozen=True)
class Features:
    """Settings for hashed n-gram features of ``min_words`` to ``max_words`` space-joined words.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    An n-gram's bucket is the CRC-32 of its UTF-8 bytes modulo ``n_buckets``.
    """

    min_words: int = 1
    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if not (
            1 <= self.min_words <= self.max_words and 1 <= self.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Features need one word at least, and 1 to {MAX_BUCKETS} buckets"
            )


class FeatureTable:
    """Interned n-grams of a batch of texts, with a bucket and a count for each distinct n-gram.

    Attributes:
        offsets: Boundaries of each text's n-gram occurrences.
    """

    def __init__(self, texts: pa.Array, features: Features):
        data, text_offsets = utf8_bytes(texts)
        words = WordSpans(data, text_offsets, _IN_WORD[data])
        data, starts = _LOWERCASE[data], words.starts
        if features.max_words > 1:
            data, starts = _join_words_with_spaces(data, words)

        ngram_sizes = np.arange(features.min_words, features.max_words + 1)
        n_ngrams = np.maximum(
            np.diff(words.offsets)[:, None] - ngram_sizes + 1, 0
        ).ravel()
        first_word = concat_ranges(
            np.repeat(words.offsets[:-1], len(ngram_sizes)), n_ngrams
        )
        last_word = first_word + np.repeat(
            np.tile(ngram_sizes - 1, len(texts)), n_ngrams
        )
        self.offsets = lengths_to_offsets(n_ngrams)[:: len(ngram_sizes)]

        lengths = (starts + words.lengths)[last_word] - starts[first_word]
        self._table = table = InternTable(data, starts[first_word], lengths)
        checksums = np.fromiter(
            map(zlib.crc32, table.strings()), np.uint32, len(table.used)
        )
        self._buckets = np.zeros(table.size, np.int32)
        self._buckets[table.used] = checksums % features.n_buckets

    def add_counts(self, totals: np.ndarray) -> None:
        """Add each n-gram's count to its bucket in ``totals``, in place."""
        used_slots = self._table.used
        np.add.at(totals, self._buckets[used_slots], self._table.counts[used_slots])

    def weigh(self, log_ratios: np.ndarray) -> np.ndarray:
        """Sum the bucket log ratios over the n-gram occurrences of each text."""
        return segment_sums(log_ratios[self._buckets[self._table.slots]], self.offsets)


def count_buckets(texts: DataFrame, features: Features) -> np.ndarray:
    """Count the n-grams of the ``text`` column per bucket, including those of duplicate rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for text_slice in text_chunk_slices(batch[0], PORTION_BYTES):
                FeatureTable(batch[0][text_slice], features).add_counts(totals)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = texts.select(text_or_empty().cast("binary")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(features.n_buckets, np.int64)
    np.put(counts, *numpy_columns(bucket_totals, "bucket", "n"))
    return counts


def bucket_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-source log ratio, with add-one smoothing, rounded down."""
    source = source_counts + 1.0
    target = target_counts + 1.0
    ratios = (target * source.sum() / (source * target.sum())).tolist()
    return np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios])


def weigh(
    documents: DataFrame, target: DataFrame, features: Features = Features()
) -> DataFrame:
    """Add ``n_features`` and ``weight``, the sum of the features' log ratios, to every row.

    Null, empty and wordless texts have no features and zero weight. Long texts are not truncated.
    Duplicate rows are all counted and get the same weight. A target with no words is treated as
    a uniform distribution over the buckets.

    Args:
        target: Rows whose ``text`` represents the target distribution.
    """
    log_ratios = bucket_log_ratios(
        count_buckets(documents, features), count_buckets(target, features)
    )
    broadcast_log_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf("n_features long, weight long")
    def compute_weights(texts: pa.Array) -> pa.Array:
        results = []
        for text_slice in text_chunk_slices(texts, PORTION_BYTES):
            table = FeatureTable(texts[text_slice], features)
            results.append(
                [np.diff(table.offsets), table.weigh(broadcast_log_ratios.value)]
            )
        return pa.StructArray.from_arrays(np.hstack(results), ["n_features", "weight"])

    temp_column = unique_column_name(documents, "weights")
    weighted = documents.withColumn(
        temp_column, compute_weights(text_or_empty().cast("binary"))
    )
    return weighted.withColumns(
        {field: col(temp_column)[field] for field in ("n_features", "weight")}
    ).drop(temp_column)


def rank_by_importance(
    documents: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    *,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    The score is the weight plus Gumbel noise derived from the SHA-256 of ``<seed>:<doc_id>``. Of
    the rows with at least ``min_words`` words, the top ``percent`` (rounded down) are sampled and
    ranked from 1; all other rows get a null rank. Ties go to the smaller id. A null id is hashed as
    an empty string and sorts last in ties. Duplicate rows are ranked separately, and empty input
    returns no rows. See :func:`weigh` for null, empty and long texts.
    """
    if not (0 <= percent <= 100 and min_words >= features.min_words):
        raise ValueError(
            "Draw 0 to 100 percent, from documents that have a feature at least"
        )
    weighted = weigh(documents.select("doc_id", "text"), target, features).drop("text")
    scored = stored(weighted.withColumn("score", col("weight") + _gumbel_noise(seed)))

    ngram_sizes = range(features.min_words, features.max_words + 1)
    is_eligible = col("n_features") >= sum(
        max(min_words - size + 1, 0) for size in ngram_sizes
    )
    eligible = scored.filter(is_eligible)
    order = [desc("score"), asc_nulls_last("doc_id")]
    ranked = add_row_numbers(eligible, [*order, "n_features"], "rank")
    rank = when(col("rank") <= percent * eligible.count() // 100, col("rank")).alias(
        "rank"
    )
    ineligible = scored.filter(~is_eligible).withColumn("rank", lit(None))
    return ranked.select(*scored.columns, rank).union(ineligible)


def filter_sampled_documents(documents: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the documents whose id was sampled by :func:`rank_by_importance`, with all columns."""
    join_key = unique_column_name(documents, "drawn")
    sampled_ids = (
        ranks.filter(col("rank").isNotNull())
        .select(col("doc_id").alias(join_key))
        .distinct()
    )
    join_condition = col("doc_id").eqNullSafe(col(join_key))
    return documents.join(
        broadcast_if_small(stored(sampled_ids)), join_condition, "left_semi"
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (seeded_random_uint32(seed, 0) + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))


def _join_words_with_spaces(
    data: np.ndarray, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-terminated words and their start offsets, making each n-gram contiguous."""
    offsets = lengths_to_offsets(words.lengths + 1)
    joined = data.take(concat_ranges(words.starts, words.lengths + 1), mode="clip")
    joined[offsets[1:] - 1] = ord(" ")
    return joined, offsets[:-1]
