"""Keyword and phrase searches that treat each file as one token sequence, across line breaks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from lexitally.functions.text import tokens
from lexitally.operators.joins import fixed_salt_join
from lexitally.operators.ordering import (
    ROW_POSITION_COLUMN,
    PARTITION_ID_COLUMN,
    SortedRows,
    running_sum_in_blocks,
)
from lexitally.session import forced_settings
from lexitally.storage.scratch import checkpoint, store
from lexitally.vocabulary import Vocabulary

BLOCK_BYTES = 1 << 16
PASSAGE_TOKENS = 1024

_BLOCK_KEY = ["file_id", "block"]


def split_into_passages(lines: DataFrame, before: int, after: int) -> DataFrame:
    """Split each file's tokens into overlapping passages that can be searched independently.

    A file's lines are deduplicated and ordered by ``byte_offset``, then ``text``. Each passage has
    a core range of up to ``PASSAGE_TOKENS`` positions, plus ``before`` and ``after`` tokens of
    overlap, so even a huge file is searched in parallel, in rows of bounded size.

    The text is shuffled and tokenized once, in blocks of byte offsets. Only block lengths and
    boundary tokens are exchanged between blocks.

    Returns:
        ``file_id``, ``words``, the first word's 1-based position as ``start``, and the bounds of
        the core range as ``first`` and ``last``.
    """
    blocks = _tokenize_blocks(lines)
    lengths = SortedRows(
        blocks.select(*_BLOCK_KEY, size("words").alias("length")), _BLOCK_KEY
    ).rows
    block_ends = running_sum_in_blocks(
        lengths,
        col("length"),
        "end",
        within=["file_id"],
        blocks=[PARTITION_ID_COLUMN],
        order=[ROW_POSITION_COLUMN],
    )
    bounds = store(
        block_ends.select(
            *_BLOCK_KEY, (col("end") - col("length") + 1).alias("begin"), "end"
        )
    )
    blocks_with_bounds = blocks.join(bounds, _BLOCK_KEY)
    left, right = (coalesce(side, array()) for side in ("left", "right"))
    with_context = blocks_with_bounds.join(
        _collect_block_context(blocks_with_bounds, bounds, before, after),
        _BLOCK_KEY,
        "left",
    )
    with_context = with_context.select(
        "file_id", "begin", "end", concat(left, "words", right).alias("all")
    )

    first = col("first")
    context_start = greatest(col("begin") - before, lit(1))
    start = greatest(first - before, lit(1))
    last = least(first + PASSAGE_TOKENS - 1, "end")
    words = F.slice(
        "all",
        (start - context_start + 1).cast("int"),
        (last + after - start + 1).cast("int"),
    )
    exploded = with_context.withColumn(
        "first", explode(sequence("begin", "end", lit(PASSAGE_TOKENS)))
    )
    passages = exploded.select("file_id", words, start, first, last)
    return passages.toDF("file_id", "words", "start", "first", "last")


def keyword_in_context(
    lines: DataFrame, keywords: Vocabulary, context_size: int = 5
) -> DataFrame:
    """Return each keyword occurrence with its ``pos`` in the file and left and right context."""
    index = col("index")
    left_size = least(index, lit(context_size))
    left = F.slice("words", index - left_size + 1, left_size)
    right = F.slice("words", index + 2, context_size)
    with_context = _explode_passage_tokens(
        split_into_passages(lines, context_size, context_size)
    ).select(
        "file_id",
        "pos",
        "word",
        array_join(left, " ").alias("left_words"),
        array_join(right, " ").alias("right_words"),
    )
    return keywords.keep(with_context)


def phrase_counts(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the match count and first match position of each search phrase in each file.

    Candidate n-grams are built only from tokens that start a phrase, and only at those phrases'
    lengths. They are then matched to the phrases with an equi-join, so extra searches are cheap.
    """
    phrases = store(
        searches.select("search_id", tokens("text").alias("words"))
        .filter(size("words") > 0)
        .select(
            "search_id",
            get("words", 0).alias("word"),
            size("words").alias("length"),
            array_join("words", " ").alias("phrase"),
        )
    )
    first_words = store(phrases.select("word", "length").distinct())
    max_phrase_length = first_words.agg(F.max("length")).first()[0] or 1
    lookahead = F.slice("words", col("index") + 1, max_phrase_length).alias("onward")
    passage_tokens = _explode_passage_tokens(
        split_into_passages(lines, 0, max_phrase_length - 1)
    )
    candidates = (
        fixed_salt_join(
            passage_tokens.select("file_id", "pos", "word", lookahead),
            first_words,
            "word",
        )
        .filter(size("onward") >= col("length"))
        .select(
            "file_id",
            "pos",
            array_join(F.slice("onward", 1, "length"), " ").alias("phrase"),
        )
    )
    return (
        fixed_salt_join(candidates, phrases, "phrase")
        .groupBy("search_id", "file_id")
        .agg(count("*").alias("cnt"), F.min("pos").alias("first_pos"))
    )


def _tokenize_blocks(lines: DataFrame) -> DataFrame:
    """Return the ``words`` of each block that has tokens. Lines are first deduplicated map-side."""
    distinct_lines = sort_array(collect_set(struct("byte_offset", "text")))
    blocks = (
        lines.filter(col("text") != "")
        .groupBy("file_id", expr(f"byte_offset div {BLOCK_BYTES}").alias("block"))
        .agg(tokens(array_join(distinct_lines["text"], " ")).alias("words"))
    )
    # With AQE disabled the checkpoint keeps its partitioning, so later joins do not reshuffle it.
    with forced_settings(lines.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(blocks).filter(size("words") > 0)


def _collect_block_context(
    blocks: DataFrame, bounds: DataFrame, before: int, after: int
) -> DataFrame:
    """Return each block's ``left`` and ``right`` context tokens, which may span multiple blocks."""
    pos = col("pos")
    begin = col("begin")
    end = col("end")
    boundary_tokens = (
        blocks.select(
            "file_id", "begin", "end", posexplode("words").alias("index", "word")
        )
        .withColumn("pos", begin + col("index"))
        .filter((pos < begin + after) | (pos > end - before))
        .select("file_id", "pos", "word")
    )
    context_range = concat(sequence(begin - before, begin), sequence(end, end + after))
    context_positions = bounds.withColumn("pos", explode(context_range)).filter(
        ~pos.between(begin, end)
    )

    def collect_ordered_words(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("pos", "word"))))["word"]

    by_block = context_positions.join(boundary_tokens, ["file_id", "pos"]).groupBy(
        _BLOCK_KEY
    )
    return by_block.agg(
        collect_ordered_words(pos < begin).alias("left"),
        collect_ordered_words(pos > end).alias("right"),
    )


def _explode_passage_tokens(passages: DataFrame) -> DataFrame:
    """Return one row per token, excluding overlap, with its passage ``index`` and file ``pos``."""
    return (
        passages.select("*", posexplode("words").alias("index", "word"))
        .withColumn("pos", col("start") + col("index"))
        .filter(col("pos").between(col("first"), col("last")))
    )
