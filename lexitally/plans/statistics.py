"""Jobs that compute word, document and association statistics for the corpus."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import associations, document_statistics, word_statistics
from lexitally.sources.tables import Tables


def corpus_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each vocabulary word's total count and per-document maximum.

    Returns one row per ``word``, even if it never occurs, with ``total``, ``docs``, ``max_cnt`` and
    its frequency ``per_million`` tokens. The report's "Total" line corresponds to ``max_cnt``.
    """
    tables = Tables(spark, tables_dir)
    return word_statistics.corpus_word_totals(tables.lines, tables.vocabulary)


def top_documents_per_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top ten documents by count for each vocabulary word.

    This shows the source of each reported maximum. Returns one row per ``word`` and ``rank``, with
    ``doc``, ``cnt`` and its ``share`` of the word's occurrences.
    """
    tables = Tables(spark, tables_dir)
    return word_statistics.top_documents_per_word(tables.lines, tables.vocabulary)


def word_frequency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative token coverage.

    This shows how well the vocabulary fits the corpus. Returns one row per ``word``, with ``cnt``,
    ``docs``, ``rank``, ``cumulative_share`` and ``in_vocabulary``.
    """
    tables = Tables(spark, tables_dir)
    return word_statistics.word_frequency_list(tables.lines, tables.vocabulary)


def word_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram of per-document counts for each vocabulary word.

    The report shows only the maximum. Returns one row per ``word`` and ``cnt``, including zero,
    with the number of ``docs`` at that count and the ``cumulative_share`` at or below it.
    """
    tables = Tables(spark, tables_dir)
    return word_statistics.compute_word_count_histogram(tables.lines, tables.vocabulary)


def word_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how evenly each word is distributed across documents.

    Returns one row per ``word``, with ``cnt``, ``docs`` and ``deviation``, which ranges from 0
    (evenly distributed) to nearly 1 (concentrated in a few documents).
    """
    return word_statistics.compute_word_dispersion(Tables(spark, tables_dir).lines)


def frequency_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate vocabulary counts by every combination of folder, genre and decade.

    Returns one row per word and group that has a hit, with ``cnt``, ``docs`` and ``max_cnt``.
    ``level`` distinguishes subtotals from null values. It is a bitmask of the rolled-up dimensions:
    4 for folder, 2 for genre and 1 for decade.
    """
    tables = Tables(spark, tables_dir)
    return word_statistics.build_frequency_cube(
        tables.lines, tables.catalog, tables.vocabulary
    )


def word_trends_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each vocabulary word's raw and smoothed frequency by publication year.

    Returns one row per ``word`` and ``pub_year`` that has tokens, with ``cnt``, ``per_million`` and
    the frequency ``smoothed`` over a window of +/- 2 years.
    """
    tables = Tables(spark, tables_dir)
    return word_statistics.compute_word_trends_by_year(
        tables.lines, tables.catalog, tables.vocabulary
    )


def zipf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit Zipf's law per language by regressing log count on log rank.

    Natural text has a slope near -1. Returns one row per ``lang`` that has at least two distinct
    words, with ``tokens``, ``distinct_words``, ``slope``, ``intercept`` and ``r_squared``.
    """
    return word_statistics.fit_zipf(Tables(spark, tables_dir).documents, "lang")


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the new words that appear in the corpus each day.

    Returns one row per UTC ``day`` of ``written_at``, with ``tokens``, ``distinct_words``,
    ``new_words``, ``tokens_so_far`` and ``words_so_far``. Lines without a timestamp are excluded.
    """
    return word_statistics.compute_vocabulary_growth(Tables(spark, tables_dir).lines)


def document_lexical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's length, lexical diversity and vocabulary coverage.

    Returns one row per ``doc``, with ``lines``, ``tokens``, ``hits``, ``distinct_words``,
    ``once_words`` (hapax legomena), ``coverage`` (hits per token) and word ``entropy`` in bits.
    """
    tables = Tables(spark, tables_dir)
    return document_statistics.compute_lexical_profiles(tables.lines, tables.vocabulary)


def word_z_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute z-scores of each document's word rates to identify overused and underused words.

    Returns one row per ``doc`` of at least 100 tokens and vocabulary ``word``, with its ``rate``
    per token and ``z``, which is null if the rate has zero variance across documents.
    """
    tables = Tables(spark, tables_dir)
    return document_statistics.compute_word_z_scores(tables.lines, tables.vocabulary)


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon divergence of each document's word distribution from the corpus's.

    Returns one row per ``doc`` that has a vocabulary hit, with ``hits`` and ``divergence`` (0 to 1).
    """
    tables = Tables(spark, tables_dir)
    return document_statistics.compute_js_divergences(tables.lines, tables.vocabulary)


def genre_keyness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 50 most overrepresented words in each genre relative to all other genres.

    Returns one row per ``genre`` and ``rank``, with the ``word``, its ``cnt`` in that genre, its
    ``other_cnt`` in the others, and the log-likelihood ratio as ``keyness``.
    """
    tables = Tables(spark, tables_dir)
    return associations.compute_genre_keyness(tables.lines, tables.catalog)


def word_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise co-occurrence and correlation of vocabulary words across documents.

    Uses documents of at least 100 tokens. Returns one row per pair ``word_a`` < ``word_b``, with
    ``both_docs`` and the ``correlation`` of their rates.
    """
    tables = Tables(spark, tables_dir)
    return associations.compute_word_correlations(tables.lines, tables.vocabulary)


def bigram_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bigrams within lines and score them by pointwise mutual information.

    Returns one row per ``first_word`` and ``second_word`` pair that occurs at least five times,
    with ``cnt``, ``docs`` and ``pmi``.
    """
    return associations.find_collocations(Tables(spark, tables_dir).lines)


def folder_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the pairwise similarity of input folders by word usage.

    Returns one row per pair ``folder_a`` < ``folder_b``, with ``shared_words``, the ``jaccard``
    similarity of their word sets and the ``cosine`` similarity of their counts.
    """
    return associations.compute_folder_similarity(Tables(spark, tables_dir).lines)
