"""Find maximal repeated phrases (closed n-grams) of any length across documents.

Two pruning rules also apply to every extension of a phrase: it appears in too few documents, or it
is always preceded by the same token. Each pass therefore doubles the maximum phrase length and
counts only at the remaining candidate positions. A long line duplicated across many documents
retains a single candidate position, its first token.

The first pass groups short phrases by their text, so they need no join back to the source lines.
Longer phrases are grouped by hash. Every n-gram of ``span`` tokens has a 128-bit hash, and a phrase
of up to twice that length is identified by the hashes of its first and last n-gram (Karp, Miller
and Rosenberg, 1972). This keeps the row size fixed regardless of phrase length.

Most phrases occur only once. The shortest n-grams are therefore counted first, by hash alone, so
that phrases starting or ending with a rare n-gram are filtered out before the shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    get,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lexitally.functions.text import tokens
from lexitally.operators import joins
from lexitally.operators.joins import BloomFilter, prefilter_by_keys, salted_join
from lexitally.session import parallel_tasks
from lexitally.storage.scratch import store

OCCURRENCES_PER_TASK = 1_000_000

_PHRASE_KEY = ["size", "high", "low"]
_CONTEXT_COLUMNS = ["before", "after"]
_OUTPUT_COLUMNS = ["phrase", "size", "cnt", "docs"]


def find_recurring_phrases(
    lines: DataFrame, min_size: int = 3, min_docs: int = 5
) -> DataFrame:
    """Return each recurring ``phrase`` with its ``size`` in tokens, ``cnt`` and number of ``docs``.

    Phrases do not span rows. Overlapping occurrences and duplicate rows are all counted. A phrase
    is excluded if it is always preceded by the same token or always followed by the same token. A
    row boundary does not count as a token.
    """
    if min_size < 1:
        raise ValueError("A phrase has at least one token")
    line_id = monotonically_increasing_id().alias("line")
    texts = store(lines.select(line_id, "doc", tokens("text").alias("words")))
    all_starts = sequence(lit(0), F.size("words") - min_size)
    candidates = texts.filter(F.size("words") >= min_size).withColumn(
        "starts", all_starts
    )
    heads = store(_find_frequent_ngrams(candidates, min_size, min_docs))
    bloom_filter = BloomFilter(heads, col("high"))

    occurrences = _find_occurrences(candidates, min_size, min_size, bloom_filter)
    short_phrases = store(
        _count(occurrences, heads, min_size + 1, min_docs, ["phrase"])
    )
    short_phrases = short_phrases.withColumn("words", split("phrase", " ")).withColumn(
        "size", F.size("words")
    )
    closed_short = short_phrases.filter("ends_vary").select(_OUTPUT_COLUMNS)
    phrase_hash = _name(
        _ngram_hash(0, min_size), _ngram_hash(min_size, min_size)
    ).alias("name")
    heads = short_phrases.filter(col("size") == 2 * min_size).select(
        "size", phrase_hash, "cnt"
    )
    heads = store(heads.select("size", "name.*", "cnt"))

    long_phrase_dfs, span = [], min_size
    ngram_hashes = transform(all_starts, lambda start: _ngram_hash(start, min_size))
    example = F.min("line").alias("line"), min_by("start", "line").alias("start")
    while not heads.isEmpty():
        starts = store(
            _collect_phrase_starts(
                heads, _find_occurrences(candidates, span, 2 * span, bloom_filter)
            )
        )
        candidates = _join_start_positions(candidates, starts)
        if span == min_size:
            # Only these lines can contain a longer phrase, so the others are not scanned again.
            candidates = candidates.withColumn("names", ngram_hashes)
            texts = candidates = store(
                candidates.withColumn("names", _doubled_ngram_hashes(span))
            )
        else:
            candidates = store(
                candidates.withColumn("names", _doubled_ngram_hashes(span))
            )
        span, bloom_filter = 2 * span, None
        occurrences = _find_occurrences(candidates, span, span + 1, bloom_filter)
        long_phrase_dfs.append(
            store(_count(occurrences, heads, span, min_docs, _PHRASE_KEY, *example))
        )
        heads = (
            long_phrase_dfs[-1]
            .filter(col("size") == 2 * span)
            .select(*_PHRASE_KEY, "cnt")
        )

    if not long_phrase_dfs:
        return closed_short
    closed_long = (
        reduce(DataFrame.union, long_phrase_dfs).filter("ends_vary").join(texts, "line")
    )
    return closed_short.union(
        closed_long.withColumn("phrase", _phrase_text()).select(_OUTPUT_COLUMNS)
    )


def _find_frequent_ngrams(texts: DataFrame, span: int, min_count: int) -> DataFrame:
    """Return the ``high`` hash half and ``cnt`` of n-grams seen at least ``min_count`` times."""
    high = _ngram_hash(col("start"), span)["high"].alias("high")
    by_hash = texts.withColumn("start", explode_outer("starts")).groupBy(high)
    return by_hash.agg(count("*").alias("cnt")).filter(col("cnt") >= min_count)


def _find_occurrences(
    candidates: DataFrame, span: int, min_size: int, bloom_filter: BloomFilter | None
) -> DataFrame:
    """Return the phrases of ``min_size`` to ``2 * span`` tokens at all ``starts``, with their keys.

    If a Bloom filter is given, both the first n-gram (``head``) and the last must pass it. Without
    precomputed hashes in ``names``, n-grams are hashed per position, which avoids computing full
    hashes for rows that the filter drops.
    """

    def get_ngram_hash(position: Column) -> Column:
        return (
            col("names")[position]
            if "names" in candidates.columns
            else _ngram_hash(position, span)
        )

    def filter_by_ngram(df: DataFrame, col_name: str, ngram_hash: Column) -> DataFrame:
        df = df.withColumn(col_name, ngram_hash["high"])
        return bloom_filter.keep(df, col(col_name)) if bloom_filter else df

    start, size, words = map(col, ("start", "size", "words"))
    max_size = least(F.size(words) - start, lit(2 * span))
    positions = candidates.withColumn("start", explode_outer("starts")).filter(
        max_size >= min_size
    )
    head = get_ngram_hash(start)
    tail = get_ngram_hash(start + size - span)
    sizes = explode(sequence(lit(min_size), max_size))
    occurrences = filter_by_ngram(positions, "head", head).withColumn("size", sizes)
    return filter_by_ngram(occurrences, "tail", tail).select(
        "line",
        "doc",
        start,
        size,
        *(_name(head, tail)[half].alias(half) for half in ("high", "low")),
        _phrase_text().alias("phrase"),
        "head",
        get(words, start - 1).alias("before"),
        get(words, start + size).alias("after"),
    )


def _count(
    occurrences: DataFrame,
    heads: DataFrame,
    sizes: int,
    min_docs: int,
    key: list[str],
    *example: Column,
) -> DataFrame:
    """Count phrases by ``key`` and return the unpruned ones, with any ``example`` aggregates.

    Occurrences are shuffled once. Those with a hot prefix are salted by document, which avoids skew
    on frequent phrases and lets the distinct document counts be summed across salt buckets.
    """
    max_occurrences = sizes * (heads.agg(F.sum("cnt")).first()[0] or 0)
    num_partitions = max(
        parallel_tasks(heads.sparkSession), max_occurrences // OCCURRENCES_PER_TASK
    )
    hot_keys = heads.filter(col("cnt") > joins.ROWS_PER_LANE).groupBy(
        col("high").alias("head")
    )
    hot_keys = hot_keys.agg(ceil(F.sum("cnt") / joins.ROWS_PER_LANE).alias("lanes"))
    hot_keys = hot_keys.orderBy(desc("lanes"), "head").limit(joins.MAX_HOT_KEYS)
    salted = occurrences.join(broadcast(hot_keys), "head", "left")
    salted = salted.withColumn("lane", pmod(xxhash64("doc"), "lanes")).drop(
        "head", "lanes"
    )

    by_salt = salted.repartition(num_partitions, *key, "lane").groupBy(*key, "lane")
    partial_counts = by_salt.agg(
        count("*").alias("cnt"),
        count_distinct("doc").alias("docs"),
        *(
            _common_neighbour(when(isnotnull(side), xxhash64(side))).alias(side)
            for side in _CONTEXT_COLUMNS
        ),
        *example,
    )
    candidates = partial_counts.filter(isnotnull("lane") | (col("docs") >= min_docs))
    totals = candidates.groupBy(key).agg(
        F.sum("cnt").alias("cnt"),
        F.sum("docs").alias("docs"),
        _common_neighbour(col("before")).isNull().alias("starts_vary"),
        _common_neighbour(col("after")).isNull().alias("ends_vary"),
        *example,
    )
    return totals.filter((col("docs") >= min_docs) & col("starts_vary"))


def _collect_phrase_starts(phrases: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each ``line`` that contains any of the given phrases, with their ``starts``."""
    candidates = BloomFilter(phrases, col("high")).keep(occurrences, col("high"))
    candidates = candidates.select("line", "start", *_PHRASE_KEY)
    matches = salted_join(
        candidates,
        phrases,
        _PHRASE_KEY,
        fact_rows="cnt",
        spread_by=struct("line", "start"),
    )
    return matches.groupBy("line").agg(collect_list("start").alias("starts"))


def _join_start_positions(texts: DataFrame, starts: DataFrame) -> DataFrame:
    return prefilter_by_keys(texts.drop("starts"), starts.select("line")).join(
        starts, "line"
    )


def _doubled_ngram_hashes(span: int) -> Column:
    """Combine the hashes of adjacent n-grams into hashes of ``2 * span`` tokens."""
    halves = (
        F.slice("names", start, F.size("names") - span) for start in (1, span + 1)
    )
    return zip_with(*halves, lambda left, right: _name(left, right))


def _common_neighbour(neighbour: Column) -> Column:
    """Return the neighbour shared by all rows, or null if the values differ or any is null."""
    all_equal = bool_and(neighbour.isNotNull()) & (F.min(neighbour) == F.max(neighbour))
    return when(all_equal, F.min(neighbour))


def _phrase_text() -> Column:
    return array_join(F.slice("words", col("start") + 1, "size"), " ")


def _ngram_hash(start: Column | int, span: int) -> Column:
    return _name(F.slice("words", start + 1, span))


def _name(*parts: Column) -> Column:
    high, low = (xxhash64(lit(salt), *parts) for salt in range(2))
    return struct(high.alias("high"), low.alias("low"))
