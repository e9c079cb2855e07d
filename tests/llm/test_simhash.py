"""Tests comparing SimHash near-duplicate groups with a brute-force all-pairs reference."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lexitally.llm import components, frames, queries, simhash
from lexitally.llm.components import connected_components
from lexitally.llm.simhash import Ring, drop_near_duplicates, near_duplicate_groups
from lexitally.operators import joins
from tests.comparing import max_partition_fraction
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def compute_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component under the Hamming distance threshold."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a in groups:
        for b in groups:
            if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[
                a
            ] is not groups[b]:
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force(rows):
    hashed_rows = [(doc_id, compute_fingerprint(text)) for doc_id, text in rows]
    groups = find_connected_components([fingerprint for _, fingerprint in hashed_rows])
    rows_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in hashed_rows
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (n for n, other in rows_with_id if other in groups[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    ]


def group_by_label(components_df):
    members = {}
    for node, component in components_df.collect():
        members.setdefault(component, set()).add(node)
    return set(map(frozenset, members.values()))


def test_near_duplicates_query_matches_brute_force(spark, sample_tables, sample_texts):
    grouped_rows = brute_force(sample_texts.items())
    expected = [
        (n, f"{fingerprint:016x}", canonical_id)
        for n, fingerprint, canonical_id in grouped_rows
    ]
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_tables)
    ) == sort_rows(expected)


def test_deduplicates_edge_case_rows_and_skewed_group(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 5)
    rows = make_edge_case_rows() + [
        (100 + n, f"{prose('hot', 900)} end{n % 20}") for n in range(60)
    ]
    df = with_conflicting_columns(documents(spark, rows))
    expected = brute_force(rows)
    grouped_rows = near_duplicate_groups(df).collect()
    actual = [
        (n, fingerprint % 2**64, canonical_id)
        for n, fingerprint, canonical_id in grouped_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    groups = find_connected_components([fingerprint for _, fingerprint, _ in expected])
    expected_canonical = {
        (canonical_id, min(groups[fingerprint]))
        for _, fingerprint, canonical_id in expected
    }
    actual_canonical = [
        (row.doc_id, min(groups[compute_fingerprint(row.text)]))
        for row in deduplicated_df.collect()
    ]
    assert sort_rows(actual_canonical) == sort_rows(expected_canonical)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_skewed_buckets_preserve_connected_components(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", 8)
    monkeypatch.setattr(frames, "GROUP_BATCH_ROWS", 10)
    rng = random.Random(distance)
    centroids = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        for _ in range(600)
    )
    fingerprints = {(rng.choice(centroids) ^ mask) - 2**63 for mask in flip_masks}
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    actual = group_by_label(
        connected_components(simhash.link_similar_fingerprints(df, distance))
    )
    assert actual == {
        frozenset(g)
        for g in find_connected_components(fingerprints, distance).values()
        if len(g) > 1
    }


@pytest.mark.usefixtures("many_partitions")
def test_skewed_bucket_replication_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", 20)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 20)
    tiles_df = simhash.replicate_to_tiles(
        spark.range(2000).toDF("fingerprint"), Ring(3)
    )
    largest_bucket = max(
        tiles_df.groupBy("bucket").count().collect(), key=lambda row: row["count"]
    )
    # The nondeterministic rand() term stops Spark from pushing the filter below the shuffles.
    largest_bucket_df = tiles_df.filter(
        f"bucket = {largest_bucket.bucket} OR rand() > rand() + 1"
    )
    assert (
        largest_bucket["count"] == 2000 * 100
        and max_partition_fraction(largest_bucket_df) < 0.3
    )


def test_ring_filter_keeps_all_pairs_within_distance_and_prunes_others():
    ring = Ring(3)
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    xor_diffs = np.unique(bits[:, None, None] | bits[:, None] | bits)
    matched = np.zeros(len(xor_diffs), bool)
    for start, mask in ring.probes():
        candidates = ring.viable(xor_diffs, np.full(len(xor_diffs), start))
        matched[candidates] |= xor_diffs[candidates] & np.uint64(mask) == 0
    assert matched.all()
    assert (
        len(
            ring.viable(
                np.array([0b11 << 16, 0b111 << 32], np.uint64), np.zeros(2, int)
            )
        )
        == 0
    )


def test_connected_components_contracts_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", 40)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    actual = group_by_label(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert actual == {frozenset(range(301)), frozenset(range(1000, 1200))}
