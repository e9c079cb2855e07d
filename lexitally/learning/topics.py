"""Topic modelling with probabilistic latent semantic analysis (Hofmann, 1999), fitted with EM.

Each word or document vector holds its expected counts per topic. An extra final element returns
the log-likelihood of a word's occurrences from each iteration.
"""

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    lit,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lexitally.functions.literals import array_literal
from lexitally.learning.tiles import TiledMatrix, seeded_random_vector
from lexitally.operators.counting import count_words
from lexitally.operators.matrices import SparseRows
from lexitally.operators.vectors import build_dictionary
from lexitally.storage.scratch import store
from lexitally.vocabulary import Vocabulary

MIN_ITERATIONS = 5
# Stop when an iteration improves the mean log-likelihood per token by less than this.
MIN_IMPROVEMENT = 0.01

_MIXTURE_STEPS = 8
_MIXTURE_SMOOTHING = 0.01
_TOPIC_SMOOTHING = 0.001


def fit_topic_model(
    lines: DataFrame, stop_words: Vocabulary, n_topics: int = 16, min_docs: int = 5
) -> DataFrame:
    """Fit a topic model, excluding stop words and words in fewer than ``min_docs`` documents.

    Returns:
        A DataFrame of ``kind``, ``name`` and ``weights``, with one weight per topic. A ``doc`` row
        holds the document's topic mixture and sums to 1. A ``word`` row holds the word's
        probability in each topic, so each position sums to 1 over all words.
    """
    flagged = stop_words.mark(count_words(lines))
    counts = store(flagged.filter(~col("is_hit")).drop("is_hit"))
    dictionary = store(build_dictionary(counts, min_docs))
    if dictionary.isEmpty():
        schema = "kind string, name string, weights array<double>"
        return lines.sparkSession.createDataFrame([], schema)

    matrix = TiledMatrix(counts, dictionary, col("cnt"))
    factors = store(_initial_factors(matrix, counts, dictionary, n_topics))
    (*sizes, _), score = _word_totals(factors, n_topics), -np.inf
    for iteration in count(1):
        # Only documents that span tiles need their previous topic mixture.
        input_factors = factors if matrix.has_parts else factors.filter("node >= 0")
        factors = matrix.apply(
            input_factors, n_topics + 1, partial(_run_em_step, np.array(sizes))
        )
        *sizes, log_likelihood = _word_totals(factors, n_topics)
        prev_score = score
        score = log_likelihood / sum(sizes)
        if iteration >= MIN_ITERATIONS and score - prev_score < MIN_IMPROVEMENT:
            break

    topic_counts = F.slice("vector", 1, n_topics)
    total = aggregate(topic_counts, lit(0.0), lambda acc, x: acc + x)
    mixtures = zip_with(
        topic_counts, array_repeat(total, n_topics), lambda x, doc_total: x / doc_total
    )
    sizes = array_literal(sizes, "double")
    weights = zip_with(
        topic_counts, sizes, lambda x, size: (x + _TOPIC_SMOOTHING) / size
    )
    documents = factors.join(matrix.documents, "node").select(
        lit("doc"), "doc", mixtures
    )
    words = factors.join(dictionary, col("node") == col("index"))
    combined = documents.union(words.select(lit("word"), "word", weights))
    return combined.toDF("kind", "name", "weights")


def _initial_factors(
    matrix: TiledMatrix, counts: DataFrame, dictionary: DataFrame, n_topics: int
) -> DataFrame:
    """Seed each topic with noise plus one random document, as similar topics are slow to separate."""
    seed_docs = [
        row.doc for row in matrix.documents.orderBy(xxhash64("doc")).take(n_topics)
    ]
    seed_counts = counts.filter(col("doc").isin(seed_docs))
    lengths = dict(seed_counts.groupBy("doc").sum("cnt").collect())
    term_freqs = [
        F.sum(when(col("doc") == doc, col("cnt") / lengths[doc])) for doc in seed_docs
    ]
    boosts = seed_counts.groupBy("word").agg(array(term_freqs).alias("boosts"))
    n_words = dictionary.count()
    vector = zip_with(
        seeded_random_vector("word", n_topics + 1),
        coalesce("boosts", array()),
        lambda noise, boost: 1 + noise / 2 + n_words * zeroifnull(boost),
    )
    return matrix.word_factors(dictionary.join(boosts, "word", "left"), vector)


def _word_totals(factors: DataFrame, n_topics: int) -> tuple[float, ...]:
    """Return each topic's smoothed token count, followed by the total log-likelihood."""
    size_exprs = (
        f"sum(vector[{topic}] + {_TOPIC_SMOOTHING}D)" for topic in range(n_topics)
    )
    return tuple(
        factors.filter("node >= 0")
        .selectExpr(*size_exprs, f"sum(vector[{n_topics}])")
        .first()
    )


def _run_em_step(
    sizes: np.ndarray,
    rows: SparseRows,
    is_part: np.ndarray,
    documents: np.ndarray,
    words: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one EM step on a tile.

    Topic mixtures of complete documents are estimated from scratch. Documents that span tiles
    continue from their previous mixture.
    """
    weights = (words[:, :-1] + _TOPIC_SMOOTHING) / sizes
    mixtures = documents[:, :-1] + _MIXTURE_SMOOTHING
    probabilities = np.empty(len(rows.values))
    for row_indices, entries in rows.by_length():
        counts = rows.values[entries]
        likelihoods = weights[rows.columns[entries]]
        mixture = np.ones((len(row_indices), len(sizes)))
        for _ in range(_MIXTURE_STEPS):
            mixture *= np.vecmat(counts / np.matvec(likelihoods, mixture), likelihoods)
            mixture += _MIXTURE_SMOOTHING
        mixture = np.where(is_part[row_indices, None], mixtures[row_indices], mixture)
        mixtures[row_indices] = mixture / mixture.sum(axis=1, keepdims=True)
        probabilities[entries] = np.matvec(likelihoods, mixtures[row_indices])

    scaled_counts = rows._replace(values=rows.values / probabilities)
    log_likelihoods = np.bincount(rows.columns, rows.values * np.log(probabilities))
    doc_topic_counts = mixtures * scaled_counts.times(weights)
    word_topic_counts = weights * scaled_counts.transposed(len(weights)).times(mixtures)
    return np.pad(doc_topic_counts, ((0, 0), (0, 1))), np.column_stack(
        [word_topic_counts, log_likelihoods]
    )
