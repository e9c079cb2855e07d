"""Per-document word usage statistics and comparisons with the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lit,
    log2,
    posexplode,
    stddev_samp,
    try_divide,
    when,
)

from lexitally.operators import counting
from lexitally.operators.vectors import build_rate_vectors
from lexitally.storage.scratch import checkpoint
from lexitally.vocabulary import Vocabulary


def compute_lexical_profiles(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute document length, lexical diversity, vocabulary ``coverage`` and ``entropy`` (bits)."""
    count = col("cnt")
    word_stats = (
        vocabulary.mark(counting.count_words(lines))
        .groupBy("doc")
        .agg(
            F.sum(count).alias("tokens"),
            F.sum(when(col("is_hit"), count)).alias("hits"),
            F.count("*").alias("distinct_words"),
            count_if(count == 1).alias("once_words"),
            F.sum(count * log2(count)).alias("weighted_logs"),
        )
    )
    # Express entropy in terms of sums to avoid joining each count to its document's length.
    entropy = log2("tokens") - try_divide("weighted_logs", "tokens")
    line_counts = lines.groupBy("doc").agg(F.count("*").alias("lines"))
    return (
        line_counts.join(word_stats, "doc", "left")
        .fillna(0)
        .withColumn("coverage", try_divide("hits", "tokens"))
        .withColumn("entropy", when(col("distinct_words") == 1, 0.0).otherwise(entropy))
        .drop("weighted_logs")
    )


def explode_rate_vectors(vectors: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode rate vectors to one row per document and word: ``doc``, ``pos``, ``word``, ``rate``."""
    exploded = vectors.select("doc", posexplode("rates").alias("pos", "rate"))
    return exploded.withColumn("word", vocabulary.as_array()[col("pos")])


def summarize_rates(rates: DataFrame) -> DataFrame:
    """Return each word's document count (``docs``), ``mean`` rate and ``spread``.

    ``spread`` is the sample standard deviation, or null if the rate is constant.
    """
    has_variance = F.max("rate") > F.min("rate")
    return rates.groupBy("pos", "word").agg(
        F.count("*").alias("docs"),
        avg("rate").alias("mean"),
        when(has_variance, stddev_samp("rate")).alias("spread"),
    )


def compute_word_z_scores(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the z-score of each word's rate in each document, relative to all documents."""
    rates = explode_rate_vectors(
        checkpoint(build_rate_vectors(lines, vocabulary)), vocabulary
    )
    z_score = (col("rate") - col("mean")) / col("spread")
    rates_with_stats = vocabulary.attach(rates, summarize_rates(rates).drop("pos"))
    return rates_with_stats.select("doc", "word", "rate", z_score.alias("z"))


def compute_js_divergences(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the Jensen-Shannon divergence in bits between document and corpus hit distributions.

    A word absent from a document contributes only its corpus probability, so all absent words are
    summed in a single term and only words that occur are processed.
    """
    counts = counting.count_hits(lines, vocabulary)
    totals = counting.word_totals(counts)
    corpus_counts = totals.withColumn("all_hits", totals.agg(F.sum("total")).scalar())
    doc_counts = counts.withColumn("hits", F.sum("cnt").over(Window.partitionBy("doc")))

    p_doc = col("cnt") / col("hits")
    p_corpus = col("total") / col("all_hits")
    mixture = (p_doc + p_corpus) / 2
    present_term = F.sum(
        p_doc * log2(p_doc / mixture) + p_corpus * log2(p_corpus / mixture)
    )
    absent_term = 1 - F.sum("total") / F.max("all_hits")
    divergence = greatest((present_term + absent_term) / 2, lit(0.0))
    per_document = vocabulary.attach(doc_counts, corpus_counts).groupBy("doc", "hits")
    return per_document.agg(divergence.alias("divergence"))
