"""Spelling correction using an exact edit-distance join between rare and trusted words.

Two words within distance d become equal after deleting at most d letters from each (Mor and
Fraenkel, 1982). Trusted words that produce the same deletion variant from the same positions
require the same edits, so only the top-ranked one is joined. This bounds the matches per join key
regardless of the number of words.

Long words have too many deletion variants. They are split into d + 1 segments instead, one of which
must appear unchanged in any word within distance d (Li et al., 2011). Words are bucketed by segment
and small buckets are compared directly. In large buckets, the shared segment is removed and the
same join is applied to the remaining letters.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from lexitally.operators.counting import count_words, word_totals
from lexitally.operators.joins import salted_join
from lexitally.session import get_shuffle_partitions
from lexitally.storage.scratch import store
from lexitally.vocabulary import Vocabulary

SHORT_LETTERS = 10
MAX_DIRECT_WORDS = 64


def spelling_corrections(
    lines: DataFrame, vocabulary: Vocabulary, min_docs: int = 5, max_distance: int = 2
) -> DataFrame:
    """Return each untrusted ``word`` with its ``cnt`` and best ``correction``, if any.

    Words containing digits are skipped. A word is trusted if it is in the vocabulary or appears in
    at least ``min_docs`` documents. Candidates are ranked by edit distance, then descending
    frequency, then byte order. Each row also includes the correction's ``distance``,
    ``correction_cnt`` and ``in_vocabulary`` flag.
    """
    totals = word_totals(count_words(lines).filter(~col("word").rlike("[0-9]")))
    vocabulary_words = vocabulary.table.withColumn("listed", lit(True))
    cnt = coalesce("total", lit(0))
    in_vocabulary = col("listed").isNotNull()
    words = totals.join(vocabulary_words, "word", "full").select(
        "word",
        cnt.alias("cnt"),
        (in_vocabulary | (col("docs") >= min_docs)).alias("trusted"),
        struct((-cnt).alias("rarity"), "word", in_vocabulary.alias("listed")).alias(
            "choice"
        ),
    )
    words = store(words)
    rare_words = words.filter(~col("trusted")).select("word", "cnt")
    corrections = find_nearest_words(
        rare_words.select("word"), words.filter("trusted"), max_distance
    )
    return rare_words.join(corrections, "word", "left").select(
        "word",
        "cnt",
        col("choice.word").alias("correction"),
        "distance",
        (-col("choice.rarity")).alias("correction_cnt"),
        col("choice.listed").alias("in_vocabulary"),
    )


def find_nearest_words(
    words: DataFrame, choices: DataFrame, max_distance: int
) -> DataFrame:
    """Return the nearest ``choice`` and its ``distance`` for each ``word``.

    Words with no match within ``max_distance`` are omitted.

    Args:
        choices: Each ``choice`` is a struct with a ``word`` field. Ties go to the smallest struct.
    """
    if not 0 <= max_distance < SHORT_LETTERS:
        raise ValueError(f"The distance must be from 0 to {SHORT_LETTERS - 1}")
    bucket = lit(0).cast("long").alias("bucket")
    num_partitions = get_shuffle_partitions(words.sparkSession)
    # Each word explodes into dozens of join keys, so repartition rather than rely on input size.
    queries = words.select("word", bucket, col("word").alias("rest")).repartition(
        num_partitions
    )
    candidates = choices.select(
        "choice", bucket, col("choice.word").alias("rest")
    ).repartition(num_partitions)

    pairs = reduce(DataFrame.union, _candidates(queries, candidates, max_distance))
    distance = levenshtein("word", "choice.word", max_distance).alias("distance")
    matches = pairs.select("word", distance, "choice").filter(col("distance") >= 0)
    best_matches = matches.groupBy("word").agg(
        F.min(struct("distance", "choice")).alias("best")
    )
    return best_matches.select("word", "best.*")


def _candidates(
    seekers: DataFrame, offers: DataFrame, reach: int
) -> Iterator[DataFrame]:
    """Yield ``word``/``choice`` pairs that share a ``bucket``, including each word's best match."""
    length = F.length("rest")
    while True:
        short_queries = seekers.filter(length <= SHORT_LETTERS + reach)
        yield _match_by_deletions(
            short_queries, offers.filter(length <= SHORT_LETTERS), reach
        )

        seekers = store(_bucket_by_segment(seekers, reach, reach))
        offers = store(_bucket_by_segment(offers, reach, 0))
        bucket_sizes = [df.groupBy("bucket").count() for df in (seekers, offers)]
        bucket_sizes = store(
            bucket_sizes[0]
            .join(bucket_sizes[1], "bucket")
            .toDF("bucket", "seekers", "offers")
        )
        is_large = col("offers") > MAX_DIRECT_WORDS
        direct_candidates = offers.drop("rest").join(
            bucket_sizes.filter(~is_large), "bucket"
        )
        direct_pairs = salted_join(
            seekers,
            direct_candidates,
            ["bucket"],
            fact_rows="seekers",
            spread_by="word",
        )
        yield direct_pairs.select("word", "choice").distinct()

        if (large_buckets := bucket_sizes.filter(is_large)).isEmpty():
            return
        seekers, offers = (
            salted_join(
                df, large_buckets, ["bucket"], fact_rows=count_col, spread_by="rest"
            )[df.columns]
            for df, count_col in ((seekers, "seekers"), (offers, "offers"))
        )


def _match_by_deletions(seekers: DataFrame, offers: DataFrame, reach: int) -> DataFrame:
    join_keys = ["bucket", "rest"]
    position_cols = [f"place{i}" for i in range(reach)]
    by_variant = _generate_deletion_variants(offers, position_cols).groupBy(
        *join_keys, *position_cols
    )
    best_candidates = by_variant.agg(F.min("choice").alias("choice")).drop(
        *position_cols
    )
    return (
        _generate_deletion_variants(seekers, position_cols)
        .join(best_candidates, join_keys)
        .select("word", "choice")
    )


def _generate_deletion_variants(rows: DataFrame, places: list[str]) -> DataFrame:
    """Generate all deletion variants of ``rest`` at descending positions; 0 means no deletion."""
    max_position = F.length("rest")
    for col_name in places:
        rows = rows.withColumn(col_name, explode(sequence(lit(0), max_position)))
        position = col(col_name)
        variant = when(position > 0, _remove_substring(position - 1, 1)).otherwise(
            col("rest")
        )
        rows = rows.withColumn("rest", variant)
        max_position = greatest(position - 1, lit(0))
    return rows


def _bucket_by_segment(rows: DataFrame, reach: int, max_edits: int) -> DataFrame:
    """Emit a row per segment of a long ``rest``, removing it and hashing it into ``bucket``.

    If ``max_edits`` is non-zero, use every substring that could be a segment of a word within that
    edit distance. The search is limited because at least one unchanged segment has no more edits
    than segments on each side of it.
    """
    num_segments = reach + 1
    length = F.length("rest")
    offsets = range(-max_edits, max_edits + 1)
    alignments_sql = ", ".join(
        f"named_struct('part', {part}, 'shift', {shift}, 'growth', {length_diff})"
        for part in range(num_segments)
        for shift in offsets
        for length_diff in offsets
        if abs(shift) <= part and abs(length_diff - shift) <= reach - part
    )
    part = col("part")
    target_length = length - col("growth")
    segment_start, segment_end = (
        floor(target_length * n / num_segments).cast("int") for n in (part, part + 1)
    )
    start = segment_start + col("shift")
    size = segment_end - segment_start
    bucket = xxhash64("bucket", target_length, part, substring("rest", start + 1, size))
    long_words = rows.filter(length + max_edits > SHORT_LETTERS)
    alignments = long_words.select("*", expr(f"inline(array({alignments_sql}))"))
    valid_alignments = alignments.filter(
        (target_length > SHORT_LETTERS) & (start >= 0) & (start + size <= length)
    )
    bucketed = valid_alignments.withColumns(
        {"bucket": bucket, "rest": _remove_substring(start, size)}
    )
    return bucketed.select(rows.columns).distinct()


def _remove_substring(start: Column, size: Column | int) -> Column:
    return overlay("rest", lit(""), start + 1, size)
