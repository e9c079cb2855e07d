"""The vocabulary of words that a job counts."""

import re
from collections.abc import Iterable
from functools import cached_property
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, coalesce, col, lit, xxhash64

from lexitally.functions.literals import array_literal, isin_literals
from lexitally.functions.text import TOKEN_PATTERN
from lexitally.operators.joins import fixed_salt_join
from lexitally.storage.scratch import store

# The 100 most common words in written English, most frequent first.
COMMON_WORDS = """
    the be to of and a in that have i
    it for not on with he as you do at
    this but his by from they we say her she
    or an will my one all would there their what
    so up out if about who get which go me
    when make can like time no just him know take
    people into year your good some could them see other
    than then now look only come its over think also
    back after use two how our work first well way
    even new want because any these give day most us
""".split()

MAX_INLINE_WORDS = 20_000


class Vocabulary:
    """A table of distinct words that picks the cheapest token lookup strategy for its size.

    Up to ``MAX_INLINE_WORDS`` words are inlined in the query plan as a hash set, so other tokens
    are filtered out before any shuffle. Larger vocabularies are joined as a table.
    """

    def __init__(self, table: DataFrame, order_by: str = "word"):
        self._source = table
        self._order_by = order_by

    @classmethod
    def of(cls, spark: SparkSession, words: Iterable[str] = COMMON_WORDS) -> Self:
        """Create a vocabulary from ``words`` (``COMMON_WORDS`` by default), preserving order."""
        distinct_words = pa.array(list(dict.fromkeys(words)), pa.string())
        indices = pa.array(range(len(distinct_words)), pa.int64())
        return cls(
            spark.createDataFrame(pa.table({"word": distinct_words, "no": indices})),
            "no",
        )

    @property
    def is_inline(self) -> bool:
        """Whether the vocabulary is inlined in the query plan instead of joined."""
        return self._inline is not None

    @cached_property
    def table(self) -> DataFrame:
        """A DataFrame with one row per ``word``."""
        words = self._source.select("word")
        return words if self.is_inline else store(words)

    @cached_property
    def words(self) -> list[str]:
        """The words in their declared order, for jobs that map each word to a vector index.

        The collected list is only as long as the vector that every row of those jobs already holds.
        """
        if self.is_inline:
            return self._inline
        return (
            self._source.orderBy(self._order_by, "word").toArrow()["word"].to_pylist()
        )

    @cached_property
    def fingerprint(self) -> str:
        """An order-independent hash of the words."""
        return self.table.agg(F.hex(bit_xor(xxhash64("word")))).first()[0] or "0"

    def as_array(self) -> Column:
        """Return :attr:`words` as an array literal."""
        return array_literal(self.words, "string")

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose ``word`` is in the vocabulary."""
        if not self.is_inline:
            return fixed_salt_join(df, self.table, "word").select(df.columns)
        # Filter nulls explicitly. Otherwise a downstream join would add the null check to its own
        # plan branch only, and differing branches cannot reuse a shuffle exchange.
        return df.filter(col("word").isNotNull() & self._holds_word)

    def mark(self, df: DataFrame, flag_col: str = "is_hit") -> DataFrame:
        """Add a boolean column indicating whether each row's ``word`` is in the vocabulary."""
        if not self.is_inline:
            joined = fixed_salt_join(
                df, self.table.withColumn(flag_col, lit(True)), "word", "left"
            )
            return joined.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))
        return df.withColumn(flag_col, coalesce(self._holds_word, lit(False)))

    def attach(self, df: DataFrame, word_stats: DataFrame) -> DataFrame:
        """Join ``df`` with ``word_stats``, which must have at most one row per vocabulary word."""
        if not self.is_inline:
            return fixed_salt_join(df, store(word_stats), "word")
        return df.join(broadcast(word_stats), "word")

    def thin(self, tokens: Column) -> Column:
        """Pre-filter a token array to vocabulary words. A no-op unless the vocabulary is inline."""
        if not self.is_inline:
            return tokens
        return F.filter(tokens, lambda token: token.isin(self._inline))

    @cached_property
    def _inline(self) -> list[str] | None:
        rows = self._source.select(self._order_by, "word").take(MAX_INLINE_WORDS + 1)
        return (
            [word for _, word in sorted(rows)]
            if len(rows) <= MAX_INLINE_WORDS
            else None
        )

    @cached_property
    def _holds_word(self) -> Column:
        return isin_literals(
            "word", filter(re.compile(TOKEN_PATTERN).fullmatch, self.words)
        )
