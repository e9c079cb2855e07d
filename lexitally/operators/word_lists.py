"""Validate and apply user-supplied word lists, given as rows of ``list_name`` and ``entry``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim, when

from lexitally.functions.text import typed_word
from lexitally.operators.counting import count_hits
from lexitally.operators.joins import fixed_salt_join
from lexitally.storage.scratch import store
from lexitally.vocabulary import Vocabulary

WATCH_LIST = "watch"


def get_valid_entries(word_lists: DataFrame) -> DataFrame:
    """Return each list's distinct words: entries that are one token once trimmed and lowercased."""
    words = word_lists.select("list_name", typed_word("entry").alias("word"))
    return words.filter(col("word").isNotNull()).distinct()


def find_invalid_entries(word_lists: DataFrame) -> DataFrame:
    """Return the entries that can never match a token, with the ``reason``."""
    reason = (
        when(col("entry").isNull(), "missing")
        .when(trim("entry") == "", "blank")
        .otherwise("not_one_token")
    )
    return word_lists.filter(typed_word("entry").isNull()).withColumn("reason", reason)


def get_list_vocabulary(
    word_lists: DataFrame, list_name: str = WATCH_LIST
) -> Vocabulary:
    """Build a vocabulary from the valid entries of one list."""
    return Vocabulary(
        get_valid_entries(word_lists.filter(col("list_name") == list_name))
    )


def count_hits_per_list(lines: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Count hits per ``list_name``, document and word, scanning the text once for all lists."""
    entries = store(get_valid_entries(word_lists))
    combined_vocabulary = Vocabulary(entries.select("word").distinct())
    return fixed_salt_join(count_hits(lines, combined_vocabulary), entries, "word")
