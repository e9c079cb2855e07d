"""Jobs for keyword extraction, indexing and full-text search."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import passages, search
from lexitally.operators.word_lists import get_list_vocabulary
from lexitally.sources.tables import Tables
from lexitally.storage.scratch import store


def tf_idf_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each document's top ten keywords by TF-IDF.

    Returns one row per ``doc`` and ``rank``, with the ``word``, its ``cnt``, document frequency
    ``docs`` and TF-IDF ``weight``.
    """
    return search.tf_idf_keywords(Tables(spark, tables_dir).lines)


def inverted_index(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index with a sorted postings list for each word.

    Returns one row per ``word`` and ``block_no``, with up to 1,000 ``docs`` and their ``counts``.
    Use :func:`lexitally.operators.search.get_postings` to read one word's postings.
    """
    return store(search.inverted_index(Tables(spark, tables_dir).lines), output)


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten most relevant documents for each saved search.

    Returns one row per ``search_id`` and ``rank``, with the ``doc`` and its BM25 ``score``.
    """
    tables = Tables(spark, tables_dir)
    return search.ranked_search(tables.lines, tables.read("saved_searches"))


def keyword_in_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every occurrence of a watchlist word with five words of context on each side.

    Context can span lines but not files, and redelivered lines are deduplicated. Returns one row
    per ``file_id`` and token position ``pos``, with ``word``, ``left_words`` and ``right_words``.
    """
    tables = Tables(spark, tables_dir)
    return passages.keyword_in_context(
        tables.lines, get_list_vocabulary(tables.read("word_lists"))
    )


def phrase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each saved phrase in each file, including matches that span lines.

    Overlapping matches all count, and redelivered lines are deduplicated. Returns one row per
    ``search_id`` and ``file_id``, with ``cnt`` and the token position ``first_pos``.
    """
    tables = Tables(spark, tables_dir)
    return passages.phrase_counts(tables.lines, tables.read("saved_searches"))
