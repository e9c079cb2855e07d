"""Frequent itemset mining on documents' top words with Apriori (Agrawal and Srikant, 1994)."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, array_remove, col, explode, transform

from lexitally.functions.literals import array_literal
from lexitally.operators.counting import count_hits, rank_document_terms
from lexitally.operators.matrices import MAX_CELLS, SparseRows, sum_over_batches
from lexitally.storage.scratch import checkpoint
from lexitally.vocabulary import Vocabulary

_WORD_SETS_SCHEMA = pa.schema(
    {"words": pa.string(), "size": pa.int32(), "docs": pa.int64()}
)


def frequent_word_sets(
    lines: DataFrame,
    vocabulary: Vocabulary,
    top_k: int = 10,
    min_support: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Find word sets within the ``top_k`` words of at least a ``min_support`` fraction of documents.

    A document supports ``2 ** top_k`` itemsets, so at most ``2 ** top_k / min_support`` can be
    frequent, regardless of corpus size. Each pass extends the itemsets by one word and counts their
    support in a small matrix. FP-growth would skew most documents into a few tasks, because nearly
    all of them share their most common words.
    """
    ranked = rank_document_terms(count_hits(lines, vocabulary))
    top_words = checkpoint(
        ranked.select(F.slice("terms.word", 1, top_k).alias("words"))
    )
    min_docs = max(1, ceil(top_words.count() * min_support))
    # Frequent itemsets contain only individually frequent words, which are few enough to collect.
    doc_freqs = top_words.select(explode("words").alias("word")).groupBy("word").count()
    words = sorted(
        row.word for row in doc_freqs.filter(col("count") >= min_docs).collect()
    )
    words_literal = array_literal(words, "string")
    positions = transform("words", lambda word: array_position(words_literal, word) - 1)
    baskets = top_words.select(array_remove(positions, -1).alias("positions"))

    results, itemsets = [], [()] if words else []
    while itemsets:
        count_support = partial(
            _count_extensions, _indicator_matrix(itemsets, len(words))
        )
        support = sum_over_batches(baskets, count_support, (len(itemsets), len(words)))
        extended = {
            (*itemsets[row], item): int(support[row, item])
            for row, item in np.argwhere(support >= min_docs)
            if item > max(itemsets[row], default=-1)
        }
        results += (
            {
                "words": " ".join(sorted(words[p] for p in itemset)),
                "size": len(itemset),
                "docs": n,
            }
            for itemset, n in extended.items()
        )
        itemsets = list(extended)
    return lines.sparkSession.createDataFrame(
        pa.Table.from_pylist(results, _WORD_SETS_SCHEMA)
    )


def _indicator_matrix(sets: Sequence[tuple[int, ...]], width: int) -> np.ndarray:
    matrix = np.zeros((len(sets), width))
    np.put_along_axis(matrix, np.array(sets, dtype=np.intp), 1, axis=1)
    return matrix


def _count_extensions(sets: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """For each itemset and word, count the baskets that contain both."""
    support = np.zeros(sets.shape)
    chunk_size = max(1, MAX_CELLS // max(sets.shape))
    for start in range(0, batch.num_rows, chunk_size):
        baskets = SparseRows.of(batch["positions"].slice(start, chunk_size)).to_dense(
            sets.shape[1]
        )
        is_subset = sets @ baskets.T == sets.sum(axis=1, keepdims=True)
        support += is_subset.astype(np.float64) @ baskets
    return support
