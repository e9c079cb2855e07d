"""Near-duplicate detection using SimHash, with pigeonring filtering of candidate pairs.

For a maximum Hamming distance t, a fingerprint is split into a ring of t + 1 segments. By the
pigeonring principle (Qin and Xiao, 2018), two similar fingerprints have a starting segment from
which every chain of n consecutive segments differs in at most ``n * t / (t + 1)`` bits.

The two shortest chains form the shuffle key: the first segment matches exactly, and the second
differs in at most one bit, so it matches once the slice containing that bit is masked out. Within a
bucket, longer chains prune candidates further, and only the remaining pairs get a full Hamming check.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lexitally.llm.arrays import chunk_slices, concat_ranges
from lexitally.llm.columns import unique_column_name, text_or_empty
from lexitally.llm.components import connected_components, merge_component_labels
from lexitally.llm.frames import group_starts, map_sorted_groups, numpy_columns, stored
from lexitally.operators.joins import broadcast_if_small, salted_join
from lexitally.session import get_shuffle_partitions

BITS = 64
HASH_SEED = 42
SLICES = 4
BLOCK_FINGERPRINTS = 1024
PAIR_BATCH_SIZE = 1 << 18
SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed integer: the bits set in over half its shingles' XXH64.

    Only A to Z are lowercased, and words are delimited by ASCII whitespace. Every occurrence of a
    shingle counts. A text shorter than a shingle is a single shingle; one without words hashes to zero.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.array(
            [xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in shingles],
            "<u8",
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(hash_text(content.as_py() or b"") for content in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest ``doc_id``. Null, empty and blank texts have fingerprint
    zero and are matched normally. Duplicate rows are preserved. ``component_id`` is null only if
    every ``doc_id`` in the component is null.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    component_id = col("leader.doc_id").alias("component_id")
    return grouped.select("identity.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns.

    The retained row has the group's smallest ``doc_id``, even if ids or entire rows are duplicated.
    """
    key_col = unique_column_name(documents, "identity")
    doc_key = col("identity")
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = (doc_key == col("leader")).alias("leads")
    key_counts = grouped.groupBy(doc_key.alias(key_col), is_canonical).count()
    duplicate_keys = stored(key_counts.filter(~col("leads") | (col("count") > 1)))
    keyed = documents.withColumn(key_col, _document_key())
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    duplicate_canonical_keys = duplicate_keys.filter("leads").select(key_col)
    if not duplicate_canonical_keys.isEmpty():
        canonical_copies = keyed.join(
            broadcast_if_small(duplicate_canonical_keys), key_col, "left_semi"
        )
        deduplicated = deduplicated.union(canonical_copies.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` giving distinct fingerprints the same components as all similar pairs.

    Oversized buckets are split into blocks, and each pair of blocks forms a tile that can be
    processed independently. Tasks emit only a spanning forest of the pairs they find.
    """
    ring = Ring(max_distance)
    tile_keys = ["start", "bucket", "low", "high"]
    tiles = replicate_to_tiles(fingerprints, ring)
    return map_sorted_groups(
        tiles, tile_keys, ["block"], ring.spanning_links, "a long, b long"
    )


def replicate_to_tiles(fingerprints: DataFrame, ring: "Ring") -> DataFrame:
    """Replicate each fingerprint in a non-singleton bucket to every tile containing its ``block``.

    Oversized buckets are first repartitioned by block to spread the replication across tasks.
    """
    probes = [
        struct(lit(start).alias("start"), lit(_to_signed(mask)).alias("mask"))
        for start, mask in ring.probes()
    ]
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    entries = fingerprints.select("fingerprint", inline(array(probes)))
    entries = entries.select("fingerprint", "start", bucket)
    bucket_keys = ["start", "bucket"]
    bucket_sizes = stored(entries.groupBy(bucket_keys).count().filter(col("count") > 1))
    with_sizes = salted_join(
        entries, bucket_sizes, bucket_keys, fact_rows="count", spread_by="fingerprint"
    )

    n_blocks = ceil(col("count") / BLOCK_FINGERPRINTS)
    with_blocks = with_sizes.withColumn(
        "block", pmod(xxhash64("fingerprint"), n_blocks)
    )
    if not bucket_sizes.filter(n_blocks > 1).isEmpty():
        with_blocks = with_blocks.repartition(
            get_shuffle_partitions(with_blocks.sparkSession), *bucket_keys, "block"
        )
    replicated = with_blocks.withColumn(
        "other", explode(sequence(lit(0), n_blocks - 1))
    )
    tile_cols = {"low": least("block", "other"), "high": greatest("block", "other")}
    return replicated.withColumns(tile_cols).drop("count", "other")


class Ring:
    """A pigeonring filter: the fingerprint segments and chain masks used to prune candidate pairs."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < BITS:
            raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")
        self._distance = max_distance
        self._size = max_distance + 1
        self._segments = _split_evenly(range(BITS), self._size)
        masks = np.array(list(map(_mask, self._segments)), np.uint64)
        self._chains = np.cumsum(
            [np.roll(masks, -step) for step in range(max_distance)], axis=0
        )

    def probes(self) -> Iterator[tuple[int, int]]:
        """Yield (start segment, mask) tuples. Every similar pair matches under at least one mask."""
        for start, segment in enumerate(self._segments):
            next_segment = self._segments[(start + 1) % self._size]
            for ignored_bits in _split_evenly(
                next_segment, min(SLICES, len(next_segment))
            ):
                yield start, _mask(segment) | _mask(next_segment) & ~_mask(ignored_bits)

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs within the distance bound of every chain from their start."""
        candidates = np.arange(len(differences))
        for length, chain in enumerate(self._chains, 1):
            distances = np.bitwise_count(
                differences[candidates] & chain[starts[candidates]]
            )
            candidates = candidates[distances <= length * self._distance // self._size]
        return candidates

    def spanning_links(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Compare pairs within a block or across a tile's two blocks, emitting a star graph per group."""
        fingerprints, block = numpy_columns(tiles, "fingerprint", "block")
        start, bucket, low, high = numpy_columns(
            tiles, "start", "bucket", "low", "high"
        )
        bits = fingerprints.view(np.uint64)
        row_indices = np.arange(len(fingerprints))
        tile_ends = _group_ends(start, bucket, low, high)
        first_candidate = np.where(
            low == high, row_indices + 1, _group_ends(tile_ends, block)
        )
        n_candidates = tile_ends - first_candidate

        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        labels = np.arange(len(nodes))
        for batch in chunk_slices(n_candidates, PAIR_BATCH_SIZE):
            left = np.repeat(row_indices[batch], n_candidates[batch])
            right = concat_ranges(first_candidate[batch], n_candidates[batch])
            differences = bits[left] ^ bits[right]
            pairs = self.viable(differences, start[left])
            pairs = pairs[np.bitwise_count(differences[pairs]) <= self._distance]
            labels = merge_component_labels(
                labels, node_indices[left[pairs]], node_indices[right[pairs]]
            )
        is_non_root = nodes[labels] != nodes
        return pa.record_batch(
            {"a": nodes[labels][is_non_root], "b": nodes[is_non_root]}
        )


def _document_key() -> Column:
    """Build a composite key of ``doc_id`` and text hash that sorts by id, with nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``identity``), ``fingerprint`` and group's canonical key (``leader``)."""
    fingerprint_expr = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprinted = stored(
        documents.select(_document_key().alias("identity"), fingerprint_expr)
    )
    by_fingerprint = fingerprinted.groupBy("fingerprint")
    distinct_fingerprints = stored(
        by_fingerprint.agg(F.min("identity").alias("first"), F.count("*").alias("rows"))
    )
    components = connected_components(
        link_similar_fingerprints(distinct_fingerprints, max_distance)
    )
    members = stored(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint"
        )
    )
    by_component = members.groupBy("component")
    canonical_keys = stored(
        by_component.agg(F.min("first").alias("leader"), F.count("*").alias("size"))
    )
    with_canonical = salted_join(
        members,
        canonical_keys,
        ["component"],
        fact_rows="size",
        spread_by="fingerprint",
    )
    lookup = distinct_fingerprints.join(
        with_canonical.select("fingerprint", "leader"), "fingerprint", "left"
    )
    lookup = stored(
        lookup.select("fingerprint", nvl("leader", "first").alias("leader"), "rows")
    )
    return salted_join(
        fingerprinted, lookup, ["fingerprint"], fact_rows="rows", spread_by="identity"
    )


def _group_ends(*keys: np.ndarray) -> np.ndarray:
    is_group_start = group_starts(*keys)
    return np.append(np.flatnonzero(is_group_start), len(is_group_start))[
        np.cumsum(is_group_start)
    ]


def _split_evenly(bits: range, count: int) -> list[range]:
    return [
        bits[a:b] for a, b in pairwise(len(bits) * n // count for n in range(count + 1))
    ]


def _mask(bits: range) -> int:
    return (1 << bits.stop) - (1 << bits.start)


def _to_signed(mask: int) -> int:
    return mask - (mask >> BITS - 1 << BITS)
