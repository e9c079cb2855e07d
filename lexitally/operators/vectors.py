"""Build document feature vectors with a consistent word-to-index mapping across rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lexitally.operators import counting
from lexitally.operators.joins import fits_broadcast, salted_hash_join
from lexitally.operators.ordering import add_row_numbers
from lexitally.vocabulary import Vocabulary

HASH_SLOTS = 1 << 18

# Below this length, a document's word rates are dominated by noise.
MIN_TOKENS_FOR_RATES = 100


def build_dense_vectors(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's dense ``counts`` in vocabulary order, plus ``hits`` and ``tokens``."""
    is_hit = col("word").isNotNull()
    terms = map_from_entries(collect_list(when(is_hit, struct("word", "cnt"))))
    documents = counting.repartition_and_group(
        counting.count_hits_with_oov(lines, vocabulary), "doc"
    ).agg(
        terms.alias("terms"),
        F.sum(when(is_hit, col("cnt")).otherwise(0)).alias("hits"),
        F.sum("cnt").alias("tokens"),
    )
    words = vocabulary.as_array()
    zeros = map_from_arrays(words, array_repeat(lit(0), size(words)))
    # Zipping keeps the key order of the first map, and is linear where lookups would be quadratic.
    dense_counts = map_zip_with(
        zeros, "terms", lambda word, zero, count: coalesce(count, zero)
    )
    return documents.select(
        "doc", map_values(dense_counts).alias("counts"), "hits", "tokens"
    )


def build_rate_vectors(
    lines: DataFrame, vocabulary: Vocabulary, min_tokens: int = MIN_TOKENS_FOR_RATES
) -> DataFrame:
    """Return word ``rates`` (count / total tokens) for documents with at least ``min_tokens``."""
    documents = build_dense_vectors(lines, vocabulary).filter(
        col("tokens") >= min_tokens
    )
    rates = transform("counts", lambda count: count / col("tokens"))
    return documents.select("doc", rates.alias("rates"))


def build_dictionary(counts: DataFrame, min_docs: int) -> DataFrame:
    """Assign a 0-based ``index`` by descending total to words in ``min_docs`` or more documents."""
    frequent_words = counting.word_totals(counts).filter(col("docs") >= min_docs)
    ranked = add_row_numbers(frequent_words, [desc("total"), "word"], "rank")
    return ranked.select((col("rank") - 1).alias("index"), "word", "total", "docs")


def with_word_columns(counts: DataFrame, words: DataFrame, tasks: int = 0) -> DataFrame:
    """Join counts to a materialized table of one row per word, using ``docs`` to find hot keys."""
    return salted_hash_join(
        counts, words, "word", fact_rows="docs", spread_by="doc", tasks=tasks
    )


def with_document_columns(counts: DataFrame, documents: DataFrame) -> DataFrame:
    """Join counts to a materialized per-document table; ``distinct_words`` identifies hot keys."""
    return salted_hash_join(
        counts, documents, "doc", fact_rows="distinct_words", spread_by="word"
    )


def build_sparse_vectors(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each document's dictionary ``indices`` in ascending order, with their ``counts``.

    Both inputs should be materialized. The partition count scales with the input to bound task size.
    """
    num_partitions = counting.estimate_num_partitions(counts, counting.COUNTS_PER_TASK)
    # A broadcast dictionary is joined map-side, one file split at a time, with no repartitioning.
    join_partitions = (
        num_partitions if num_partitions and not fits_broadcast(dictionary) else 0
    )
    indexed = with_word_columns(counts, dictionary, join_partitions)
    entries = sort_array(collect_list(struct("index", "cnt"))).alias("entries")
    documents = counting.repartition_and_group(
        indexed, "doc", tasks=num_partitions
    ).agg(entries)
    return documents.select(
        "doc",
        dictionary.agg(F.count("*")).scalar().alias("size"),
        col("entries.index").alias("indices"),
        col("entries.cnt").alias("counts"),
    )


def build_hashed_vectors(lines: DataFrame, num_features: int = HASH_SLOTS) -> DataFrame:
    """Return each document's feature-hashed ``slots`` in ascending order, with their ``counts``.

    A word's slot is its CRC-32 modulo ``num_features``. No dictionary is needed, so vectors from
    separate runs are comparable, and no vector has more than ``num_features`` entries.
    """
    slot = (crc32(col("word").cast("binary")) % num_features).cast("int").alias("slot")
    counts = (
        counting.tokenize(lines).groupBy("doc", slot).agg(F.count("*").alias("cnt"))
    )
    entries = sort_array(collect_list(struct("slot", "cnt"))).alias("entries")
    return (
        counting.repartition_and_group(
            counts,
            "doc",
            tasks=counting.estimate_num_partitions(lines, counting.LINES_PER_TASK),
        )
        .agg(entries)
        .select(
            "doc",
            col("entries.slot").alias("slots"),
            col("entries.cnt").alias("counts"),
        )
    )
