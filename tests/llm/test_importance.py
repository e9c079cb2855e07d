"""Test importance resampling against a Python reference, and interning under hash collisions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from lexitally.llm import importance, interning, queries
from lexitally.llm.arrays import lengths_to_offsets
from lexitally.llm.importance import (
    Features,
    filter_sampled_documents,
    rank_by_importance,
    weigh,
)
from lexitally.llm.interning import InternTable, xxhash64
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def split_words(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force(rows, targets, features, percent=10, min_words=20, seed=0):
    def hash_ngrams(text):
        words = split_words(text)
        sizes = range(features.min_words, features.max_words + 1)
        ngrams = (
            words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.n_buckets
            for ngram in ngrams
        ]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    n_source, n_target = (
        counts.total() + features.n_buckets for counts in (source_counts, target_counts)
    )
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log((target_counts[bucket] + 1) * n_source / ((n + 1) * n_target))
        )
        for bucket, n in source_counts.items()
    }
    eligible, ineligible = [], []
    for doc_id, text in rows:
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        log_weight = sum(map(log_ratios.get, hash_ngrams(text)))
        scored_row = (
            doc_id,
            len(hash_ngrams(text)),
            log_weight,
            log_weight + gumbel_noise,
        )
        (eligible if len(split_words(text)) >= min_words else ineligible).append(
            scored_row
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    n_sampled = percent * len(eligible) // 100
    return sort_rows(
        (*row, rank if rank <= n_sampled else None)
        for rank, row in enumerate(eligible + ineligible, 1)
    )


def pack_byte_strings(strings):
    lengths = np.array(list(map(len, strings)), np.int64)
    return (
        np.frombuffer(b"".join(strings), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )


def test_job_matches_brute_force(spark, sample_tables, sample_texts):
    targets = [
        row.text
        for row in queries.read_table(spark, sample_tables, "benchmark").collect()
    ]
    expected = brute_force(sample_texts.items(), targets, Features(1, 1), seed=2024)
    assert (
        collect_sorted_rows(queries.importance_ranks(spark, sample_tables)) == expected
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("features", "targets"),
    [
        (Features(1, 1), []),
        (Features(1, 2, 97), [None, prose(1, 50)]),
        (Features(2, 4), ["a b"]),
    ],
)
def test_handles_edge_cases_and_higher_order_ngrams(
    spark, monkeypatch, features, targets
):
    monkeypatch.setattr(importance, "PORTION_BYTES", 200)
    rows = (
        make_edge_case_rows()
        + [(100 + n, prose(n, n)) for n in range(12)]
        + [(99, "x" * 70_000 + " y")]
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    target_df = documents(spark, enumerate(targets))
    result_df = rank_by_importance(
        docs_df, target_df, features, percent=90, min_words=5
    )
    assert collect_sorted_rows(result_df) == brute_force(
        rows, targets, features, percent=90, min_words=5
    )


def test_sample_matches_target_distribution_and_preserves_columns(spark):
    def make_topic_text(topic, seed, n_words):
        return " ".join(
            f"{topic}{n}" for n in random.Random(seed).choices(range(30), k=n_words)
        )

    rows = [(n, make_topic_text("law" if n % 10 else "art", n, 40)) for n in range(300)]
    target_df = documents(spark, [(0, make_topic_text("art", -1, 9000))])
    docs_df = with_conflicting_columns(documents(spark, rows))
    sampled_df = filter_sampled_documents(
        docs_df, rank_by_importance(docs_df, target_df)
    )
    assert sampled_df.columns == docs_df.columns
    assert collect_sorted_rows(sampled_df, "doc_id", "text") == sort_rows(rows[::10])
    assert set(collect_sorted_rows(weigh(docs_df, target_df), "weights")) == {("own",)}


def test_empty_input_returns_no_rows(spark):
    assert (
        rank_by_importance(documents(spark, []), documents(spark, [])).collect() == []
    )


def test_xxhash64_matches_reference_library_across_lengths():
    strings = [random.Random(n).randbytes(n % 70) for n in range(300)]
    assert xxhash64(*pack_byte_strings(strings)).tolist() == list(
        map(xxh64_intdigest, strings)
    )


@pytest.mark.parametrize("hash_bits", [64, 2, 0])
@settings(deadline=None)
@given(
    st.lists(st.text("a\0", max_size=3).map(str.encode)),
    st.sampled_from([b"", b"long stem"]),
)
def test_strings_share_slot_iff_bytes_are_equal(hash_bits, suffixes, prefix):
    strings = [prefix + suffix for suffix in suffixes]
    with pytest.MonkeyPatch.context() as patch:
        # Setting the high bits forces collision probes to run past the end of the table.
        high_bits_mask = np.uint64(2**64 - 2**hash_bits)
        patch.setattr(
            interning, "xxhash64", lambda *args: xxhash64(*args) | high_bits_mask
        )
        table = InternTable(*pack_byte_strings(strings))
    strings_by_slot = dict(zip(table.used, table.strings()))
    assert [strings_by_slot[slot] for slot in table.slots] == strings
    assert sorted(zip(strings_by_slot.values(), table.counts[table.used])) == sorted(
        Counter(strings).items()
    )
