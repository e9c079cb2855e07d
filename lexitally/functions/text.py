"""Canonical tokenization rules: a word is a maximal run of ``a-z0-9`` in lowercased text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

TOKEN_PATTERN = "[a-z0-9]+"


def unicode_lower(text: Column | str) -> Column:
    """Lowercase using full Unicode rules. Plain ``lower`` would depend on the JVM locale."""
    text = col(text) if isinstance(text, str) else text
    return lower(text.cast("string collate UNICODE")).cast("string")


def normalized(text: Column | str) -> Column:
    """Lowercase the text and replace each character outside ``a-z0-9`` with a space."""
    return regexp_replace(unicode_lower(text), "[^a-z0-9 ]", " ")


def tokens(text: Column | str) -> Column:
    """Tokenize text, preserving order. ``It's`` yields ``it`` and ``s``; null returns null."""
    return regexp_extract_all(unicode_lower(text), lit(TOKEN_PATTERN), 0)


def adjacent_pairs(words: Column | str) -> Column:
    """Return the bigrams of a token array as ``(first_word, second_word)`` structs."""
    n_pairs = greatest(array_size(words) - 1, lit(0))
    return arrays_zip(
        F.slice(words, 1, n_pairs).alias("first_word"),
        F.slice(words, 2, n_pairs).alias("second_word"),
    )


def typed_word(entry: Column | str) -> Column:
    """Trim and lowercase a user-entered word. Return null unless it is exactly one token."""
    cleaned = unicode_lower(trim(entry))
    return when(cleaned.rlike(rf"\A{TOKEN_PATTERN}\z"), cleaned)
