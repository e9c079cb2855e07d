"""Distributed prefix doubling over byte positions, with run-length encoded ranks.

Suffixes are ranked by their first few bytes. Each round then pairs the rank at each position with
the rank at ``position + offset``, sorts the pairs in Spark and reranks them, which doubles the
compared length (Manber and Myers, 1993). A suffix is dropped as soon as its rank is unique.

Duplicate detection only needs to know which suffixes tie, so the *rank* of a prefix is the position
of its first occurrence. Within duplicated text, consecutive positions then have consecutive ranks,
and one row encodes a whole *run*: ``count`` positions starting at ``position``, with ranks starting
at ``rank``. Every byte position is ranked exactly, but the row count scales with the number of
duplicate span boundaries rather than with span length.

Positions are global byte offsets across all documents, with a gap between documents. ``base`` is
the position of a document's first byte and serves as its id. The same applies to symbols wider than
a byte, such as word ids.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    substring,
    xxhash64,
)

from lexitally.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    unpack_symbols,
    text_chunk_slices,
)
from lexitally.llm.columns import index_array
from lexitally.llm.frames import group_starts, map_sorted_groups, numpy_columns, stored
from lexitally.llm.minimizers import find_minimizer_runs
from lexitally.operators.joins import broadcast_if_small, salted_join

PORTION_BYTES = 1 << 18
MAX_BUCKET_PREFIXES = 500_000
# Runs are split where their rank crosses a multiple of this, which bounds the rows per group.
RANK_BLOCK = 256

_TIES_SCHEMA = "ties array<struct<skip: long, count: long, rank: long>>"
_PAIR_COLUMNS = ["rank", "gap", "count"]
_DIGEST_COLUMNS = ["high", "low"]


def find_tied_suffixes(
    regions: DataFrame, length: int, seed_length: int, width: int = 1
) -> DataFrame:
    """Return runs of suffixes that share their first ``length`` symbols with another suffix.

    Args:
        regions: The text to search, as ``base``, ``position`` and binary ``content``. Regions must
            not overlap or be adjacent, and comparisons never cross a region boundary.
        seed_length: The prefix length, in symbols, used for the initial ranks.
        width: Bytes per symbol: 1, 2, 4 or 8.
    """
    prefix_length = min(seed_length, length)
    runs = _initial_ranks(regions, prefix_length, width)
    while prefix_length < length:
        offset = min(prefix_length, length - prefix_length)
        runs = _rerank(_rank_pairs_at(runs, offset))
        prefix_length = prefix_length + offset
    return runs


def find_shared_suffixes(
    regions: DataFrame, priorities: DataFrame, length: int, seed_length: int, width: int
) -> DataFrame:
    """Like :func:`find_tied_suffixes`, but return only cross-document ties, with their ``owner``.

    The final doubling round labels equal pairs with the ``base`` of the owning document instead of
    their first position.

    Args:
        priorities: A ``seniority`` for every ``base``. Among the documents that share a prefix, the
            one with the lowest value is its owner.
    """
    offset = length // 2
    pairs = _rank_pairs_at(
        find_tied_suffixes(regions, length - offset, seed_length, width), offset
    )
    grouped_pairs = pairs.join(priorities, "base").groupBy(_PAIR_COLUMNS)
    distinct_pairs = grouped_pairs.agg(
        F.min(struct("seniority", "base")).alias("eldest"),
        (F.min("base") != F.max("base")).alias("several"),
        count("*").alias("copies"),
    )
    pair_owners = _sort_pairs(distinct_pairs, "eldest", _find_owners)
    return _expand_ties_to_duplicates(
        pairs, pair_owners, _PAIR_COLUMNS
    ).withColumnRenamed("rank", "owner")


def _initial_ranks(regions: DataFrame, length: int, width: int) -> DataFrame:
    """Rank suffixes by their first ``length`` symbols, shuffled as snippets keyed by minimizer."""
    schema = "base long, position long, bucket long, content binary"
    snippets = regions.mapInArrow(partial(_extract_snippets, length, width), schema)
    digest = [
        xxhash64(lit(salt), "content").alias(name)
        for salt, name in enumerate(_DIGEST_COLUMNS)
    ]
    distinct_snippets = stored(
        _deduplicate_rows(snippets, ["bucket", "content"])
    ).select("*", *digest)

    n_prefixes = expr(f"length(content) div {width}") - length + 1
    bucket_sizes = distinct_snippets.groupBy("bucket").agg(
        F.sum(n_prefixes).alias("size")
    )
    oversized_buckets = bucket_sizes.filter(col("size") > MAX_BUCKET_PREFIXES).select(
        "bucket"
    )
    ranked_dfs = []
    if oversized_buckets.count():
        oversized_buckets = broadcast_if_small(stored(oversized_buckets))
        skewed_snippets = distinct_snippets.join(
            oversized_buckets, "bucket", "left_semi"
        )
        ranked_dfs.append(
            _rank_oversized_buckets(skewed_snippets, n_prefixes, length, width)
        )
        distinct_snippets = distinct_snippets.join(
            oversized_buckets, "bucket", "left_anti"
        )
    rank_batch = partial(_rank_snippets, length, width)
    schema = f"high long, low long, copies long, {_TIES_SCHEMA}"
    ranked_dfs.append(
        map_sorted_groups(distinct_snippets, ["bucket"], [], rank_batch, schema)
    )
    occurrences = snippets.select("base", "position", *digest)
    return _expand_ties_to_duplicates(
        occurrences, reduce(DataFrame.union, ranked_dfs), _DIGEST_COLUMNS
    )


def _rank_oversized_buckets(
    snippets: DataFrame, n_prefixes: Column, length: int, width: int
) -> DataFrame:
    """Rank oversized buckets using one row per prefix, so no task has to load a whole bucket."""
    prefix = substring("content", (col("skip") * width + 1).cast("int"), length * width)
    prefixes = snippets.withColumn("skip", explode(index_array(n_prefixes)))
    prefixes = prefixes.withColumn("content", prefix)
    ranks = prefixes.groupBy("content").agg(
        F.min(col("first") + col("skip")).alias("rank"),
        F.sum("copies").alias("suffixes"),
        count("*").alias("rows"),
    )
    ranks = stored(ranks.filter(col("suffixes") > 1))
    tied = salted_join(prefixes, ranks, ["content"], fact_rows="rows", spread_by="high")
    tie = struct("skip", lit(1).alias("count"), "rank")
    return tied.groupBy(*_DIGEST_COLUMNS, "copies").agg(collect_list(tie).alias("ties"))


def _rank_pairs_at(runs: DataFrame, offset: int) -> DataFrame:
    """Build rank pairs as the first ``rank`` and the ``gap`` to the second (constant per run)."""
    schema = "base long, position long, rank long, gap long, count long"
    return stored(
        map_sorted_groups(
            runs, ["base"], ["position"], partial(_build_rank_pairs, offset), schema
        )
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort runs of rank pairs and assign a new rank to every non-unique pair."""
    return _expand_ties_to_duplicates(
        pairs,
        _sort_pairs(_deduplicate_rows(pairs, _PAIR_COLUMNS), "rank", _rank_pairs),
        _PAIR_COLUMNS,
    )


def _sort_pairs(
    distinct_pairs: DataFrame, order: str, find_ties: Callable
) -> DataFrame:
    blocks = distinct_pairs.withColumn("block", expr(f"rank div {RANK_BLOCK}"))
    schema = f"rank long, gap long, count long, copies long, {_TIES_SCHEMA}"
    return map_sorted_groups(blocks, ["block", "gap"], [order], find_ties, schema)


def _deduplicate_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate on ``key`` before ranking, so even a very common passage takes only a few rows."""
    return rows.groupBy(key).agg(
        F.min("position").alias("first"), count("*").alias("copies")
    )


def _expand_ties_to_duplicates(
    rows: DataFrame, ranked: DataFrame, key: list[str]
) -> DataFrame:
    """Join the ties of deduplicated rows back to every occurrence and explode them into runs."""
    joined = salted_join(
        rows, stored(ranked), key, fact_rows="copies", spread_by="position"
    )
    runs = joined.select("base", "position", inline("ties"))
    return runs.withColumn("position", col("position") + col("skip")).drop("skip")


def _extract_snippets(
    length: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["content"], PORTION_BYTES):
            bases, positions = numpy_columns(batch[chunk], "base", "position")
            symbols, offsets = unpack_symbols(batch["content"][chunk], width)
            runs = find_minimizer_runs(symbols, offsets, length, core=length // 4 + 1)
            # Periodic text produces long minimizer runs, so split them to bound the snippet size.
            run_idx, run_offsets, counts = _split_at_block_boundaries(
                np.zeros_like(runs.count), runs.count
            )
            starts = runs.start[run_idx] + run_offsets
            region_idx = runs.text[run_idx]
            sizes = counts + length - 1
            yield pa.record_batch(
                {
                    "base": bases[region_idx],
                    "position": positions[region_idx] + starts - offsets[region_idx],
                    "bucket": runs.minimizer[run_idx],
                    "content": binary_array(
                        symbols[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
                    ),
                }
            )


def _rank_snippets(length: int, width: int, snippets: pa.RecordBatch) -> pa.RecordBatch:
    symbols, offsets = unpack_symbols(snippets["content"], width)
    counts = np.diff(offsets) - length + 1
    prefixes = sliding_window_view(symbols, length)[concat_ranges(offsets[:-1], counts)]
    buffers = [None, pa.py_buffer(prefixes)]
    values = pa.Array.from_buffers(pa.binary(length * width), len(prefixes), buffers)
    return _with_ties(
        snippets, _DIGEST_COLUMNS, counts, values.dictionary_encode().indices.to_numpy()
    )


def _rank_pairs(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Map pairs to dense class ids and find ties. Overlapping runs are adjacent in sorted order."""
    block, gap, rank, counts = numpy_columns(pairs, "block", "gap", "rank", "count")
    starts = np.cumsum(group_starts(block, gap)) * RANK_BLOCK + rank % RANK_BLOCK
    prev_max_stops = np.append(0, np.maximum.accumulate(starts + counts)[:-1])
    starts -= np.cumsum(np.maximum(starts - prev_max_stops, 0))
    return _with_ties(pairs, _PAIR_COLUMNS, counts, concat_ranges(starts, counts))


def _with_ties(
    rows: pa.RecordBatch, key: list[str], counts: np.ndarray, class_ids: np.ndarray
) -> pa.RecordBatch:
    """Return the rows with tied suffixes, given the equivalence class id of each suffix."""
    first_positions, copies = numpy_columns(rows, "first", "copies")
    positions = concat_ranges(first_positions, counts)
    row_idx = np.repeat(np.arange(len(rows)), counts)
    class_sizes = np.bincount(class_ids, copies[row_idx])
    ranks = np.full(len(class_sizes), np.iinfo(np.int64).max)
    np.minimum.at(ranks, class_ids, positions)

    tied_idx = np.flatnonzero(class_sizes[class_ids] > 1)
    row_idx = row_idx[tied_idx]
    positions = positions[tied_idx]
    ranks = ranks[class_ids[tied_idx]]
    run_starts = np.flatnonzero(
        group_starts(row_idx, tied_idx - np.arange(len(tied_idx)), positions - ranks)
    )
    fields = (
        positions[run_starts] - first_positions[row_idx[run_starts]],
        np.diff(run_starts, append=len(tied_idx)),
        ranks[run_starts],
    )
    return _list_ties(rows, key, row_idx[run_starts], fields)


def _find_owners(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Find each shared pair's owner from the first run that covers it, in ``seniority`` order."""
    ranks, counts, is_multi_doc = numpy_columns(runs, "rank", "count", "several")
    bases = runs["eldest"].field("base").to_numpy()
    row_idx = np.repeat(np.arange(len(runs)), counts)
    group_ids = np.cumsum(group_starts(*numpy_columns(runs, "block", "gap")))
    starts = group_ids * RANK_BLOCK + ranks % RANK_BLOCK
    pair_ids = concat_ranges(starts, counts)
    _, first_idx, class_ids = np.unique(
        pair_ids, return_index=True, return_inverse=True
    )
    owners = bases[row_idx[first_idx]][class_ids]

    shared_idx = np.flatnonzero(
        np.bincount(class_ids, is_multi_doc[row_idx] | (bases[row_idx] != owners))[
            class_ids
        ]
    )
    row_idx, run_offsets, owners = (
        row_idx[shared_idx],
        pair_ids[shared_idx] - starts[row_idx[shared_idx]],
        owners[shared_idx],
    )
    run_starts = np.flatnonzero(
        group_starts(row_idx, shared_idx - np.arange(len(shared_idx)), owners)
    )
    fields = (
        run_offsets[run_starts],
        np.diff(run_starts, append=len(shared_idx)),
        owners[run_starts],
    )
    return _list_ties(runs, _PAIR_COLUMNS, row_idx[run_starts], fields)


def _list_ties(
    rows: pa.RecordBatch,
    key: list[str],
    tied_row_idx: np.ndarray,
    fields: tuple[np.ndarray, ...],
) -> pa.RecordBatch:
    row_idx, n_ties = np.unique(tied_row_idx, return_counts=True)
    ties = pa.StructArray.from_arrays(fields, ["skip", "count", "rank"])
    ties_per_row = pa.ListArray.from_arrays(
        lengths_to_offsets(n_ties).astype(np.int32), ties
    )
    return (
        rows.select([*key, "copies"]).take(row_idx).append_column("ties", ties_per_row)
    )


def _build_rank_pairs(offset: int, runs: pa.RecordBatch) -> pa.RecordBatch:
    """Pair each rank with the one ``offset`` positions later. Drop pairs where either is unique."""
    bases, starts, counts, ranks = numpy_columns(
        runs, "base", "position", "count", "rank"
    )
    run_starts = np.flatnonzero(
        group_starts(starts - lengths_to_offsets(counts)[:-1], ranks - starts)
    )
    bases = bases[run_starts]
    shifts = (ranks - starts)[run_starts]
    starts = starts[run_starts]
    stops = starts + np.add.reduceat(counts, run_starts)

    first_overlap = np.searchsorted(stops, starts + offset, "right")
    n_overlaps = np.searchsorted(starts, stops + offset) - first_overlap
    left_idx = np.repeat(np.arange(len(starts)), n_overlaps)
    right_idx = concat_ranges(first_overlap, n_overlaps)
    positions = np.maximum(starts[left_idx], starts[right_idx] - offset)
    counts = np.minimum(stops[left_idx], stops[right_idx] - offset) - positions
    pair_idx, ranks, counts = _split_at_block_boundaries(
        positions + shifts[left_idx], counts
    )
    left_idx = left_idx[pair_idx]
    right_idx = right_idx[pair_idx]
    return pa.record_batch(
        {
            "base": bases[left_idx],
            "position": ranks - shifts[left_idx],
            "rank": ranks,
            "gap": shifts[right_idx] - shifts[left_idx] + offset,
            "count": counts,
        }
    )


def _split_at_block_boundaries(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges at ``RANK_BLOCK`` multiples. Return each part's range index, start and count."""
    stops = starts + counts
    first_blocks = starts // RANK_BLOCK
    n_parts = (stops - 1) // RANK_BLOCK - first_blocks + 1
    range_idx = np.repeat(np.arange(len(starts)), n_parts)
    block_starts = concat_ranges(first_blocks, n_parts) * RANK_BLOCK
    part_starts = np.maximum(starts[range_idx], block_starts)
    return (
        range_idx,
        part_starts,
        np.minimum(stops[range_idx], block_starts + RANK_BLOCK) - part_starts,
    )
