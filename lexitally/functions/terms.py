"""Sorting, report formatting and parsing of terms, which are ``(word, cnt)`` structs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
)

from lexitally.functions.text import TOKEN_PATTERN

TERMS_TYPE = "array<struct<word: string, cnt: bigint>>"


def sort_terms_by_count(terms: Column) -> Column:
    """Sort an array of terms by count descending, then by word ascending."""
    rank_keys = transform(terms, lambda term: _rank_key(term.word, term.cnt))
    return _from_rank_keys(rank_keys)


def collect_ranked_terms() -> Column:
    """Aggregate a group's ``word`` and ``cnt`` columns into terms in rank order."""
    return _from_rank_keys(collect_list(_rank_key(col("word"), col("cnt"))))


def format_vector_line(name: Column, counts: Column) -> Column:
    """A count-vector line, such as ``f10.txt 1, 2, 3``."""
    return concat(name, lit(" "), array_join(counts.cast("array<string>"), ", "))


def format_distribution_line(name: Column, terms: Column) -> Column:
    """Format a distribution line, such as ``f10.txt the,3 of,2``, or just the name if no terms."""
    pairs = transform(terms, lambda term: concat(term.word, lit(","), term.cnt))
    return concat_ws(" ", name, pairs)


def trailing_terms_text(line: Column) -> Column:
    """Extract a line's trailing `` word,count`` pairs, or an empty string if there are none.

    Names may contain spaces and commas, so a line must be parsed from the right. Matching the
    reversed text does that in one pass without backtracking.
    """
    return reverse(
        regexp_extract(reverse(line), rf"\A(?:[0-9]+,{TOKEN_PATTERN} )*+", 0)
    )


def parse_terms(text: Column) -> Column:
    """Parse `` word,count`` pairs into terms. A count that overflows bigint becomes null."""
    return transform(
        array_remove(split(text, " "), ""),
        lambda pair: struct(
            substring_index(pair, ",", 1).alias("word"),
            substring_index(pair, ",", -1).try_cast("bigint").alias("cnt"),
        ),
    )


def _rank_key(word: Column, count: Column) -> Column:
    return struct((-count).alias("negated"), word.alias("word"))


def _from_rank_keys(keys: Column) -> Column:
    return transform(
        sort_array(keys),
        lambda key: struct(key.word.alias("word"), (-key.negated).alias("cnt")),
    )
