"""Tests comparing repeated-passage detection with brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import compress

import pytest
from pyspark.sql.functions import col

from lexitally.llm import frames, minimizers, prefix_doubling, queries, suffix_dedup
from lexitally.llm.columns import text_or_empty
from lexitally.llm.suffix_dedup import (
    find_repeats,
    find_shared_passages,
    bytes_outside_repeats,
    remove_repeats,
    remove_shared_passages,
)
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


def brute_force(rows, length):
    """Yield each row's ID, its repeated byte ranges and the bytes outside those ranges."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(content):
        return (hash(content[n : n + length]) for n in range(len(content) - length + 1))

    window_counts = Counter(
        window for _, content in contents for window in hash_windows(content)
    )
    for doc_id, content in contents:
        keep_mask = bytearray([1]) * len(content)
        for start, window in enumerate(hash_windows(content)):
            if window_counts[window] > 1:
                keep_mask[start : start + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, spans, bytes(compress(content, keep_mask))


def brute_force_shared_passages(rows, length):
    """Yield each row's ID, its shared word ranges and the ranges also found in an earlier row."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    word_lists = [(text or "").encode().split() for _, text in rows]
    rows_by_window = defaultdict(set)

    def hash_windows(words):
        return (
            hash(tuple(words[n : n + length])) for n in range(len(words) - length + 1)
        )

    for row_index, words in enumerate(word_lists):
        for window in hash_windows(words):
            rows_by_window[window].add(row_index)
    for row_index, words in enumerate(word_lists):
        shared_mask, copied_mask = bytearray(len(words)), bytearray(len(words))
        for start, row_indices in enumerate(
            map(rows_by_window.get, hash_windows(words))
        ):
            for mask, should_mark in (
                (shared_mask, len(row_indices) > 1),
                (copied_mask, min(row_indices) < row_index),
            ):
                if should_mark:
                    mask[start : start + length] = b"x" * length
        spans = (
            [match.span() for match in re.finditer(b"x+", mask)]
            for mask in (shared_mask, copied_mask)
        )
        yield rows[row_index][0], *spans


def assert_passages_match_brute_force(df, rows, length, **kwargs):
    actual = find_shared_passages(df, length, **kwargs).select(
        "doc_id", "passages", "copied"
    )
    actual = [
        (n, *(list(map(tuple, spans)) for spans in span_lists))
        for n, *span_lists in actual.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_shared_passages(rows, length))


def make_short_word_text(seed, n_words):
    """Generate text with words short enough that 51 of them take well under 400 bytes."""
    return " ".join(
        f"{n:x}" for n in random.Random(seed).choices(range(256), k=n_words)
    )


@pytest.fixture
def every_group_is_hot(monkeypatch):
    monkeypatch.setattr(prefix_doubling, "MAX_BUCKET_PREFIXES", 150)
    monkeypatch.setattr(prefix_doubling, "RANK_BLOCK", 16)
    monkeypatch.setattr(minimizers, "CHUNK_WINDOWS", 101)
    monkeypatch.setattr(frames, "GROUP_BATCH_ROWS", 50)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


def assert_matches_brute_force(df, rows, length, **kwargs):
    actual = find_repeats(df, length, **kwargs)
    actual = actual.select(
        "doc_id", "repeats", bytes_outside_repeats(text_or_empty(), col("repeats"))
    ).collect()
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, length))


def test_repeated_passages_query_matches_brute_force(
    spark, sample_tables, sample_texts
):
    expected, passage_stats = [], {}
    for doc_id, *span_lists in brute_force_shared_passages(sample_texts.items(), 51):
        passage_stats[doc_id] = bool(span_lists[0]), *(
            sum(end - start for start, end in spans) for spans in span_lists
        )
    for doc_id, spans, remaining in brute_force(sample_texts.items(), 400):
        n_bytes = len(sample_texts[doc_id].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                len(spans),
                digest,
                *passage_stats[doc_id],
            )
        )
    assert collect_sorted_rows(
        queries.repeated_passages(spark, sample_tables)
    ) == sort_rows(expected)


def test_find_repeats_handles_edge_cases_periodic_text_and_boundary_lengths(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=3000))
    texts = [
        "x" * 400,
        "y" * 401,
        "zw" * 201,
        "vu" * 200 + "v",
        "t" * 70_000,
        letters[:150] * 5,
    ]
    for start, size in ((200, 399), (700, 400), (1200, 401)):
        texts += [
            f"{delimiter}{letters[start : start + size]}{delimiter}"
            for delimiter in "12"
        ]
    # These repeats either cross a document boundary or end inside a multibyte character.
    texts += [letters[2000:2250], letters[2250:2500], letters[2000:2500]]
    texts += [letters[2500:2899] + "é", letters[2500:2899] + "è"]
    # The second text's only matches are inside the periodic region of the first.
    texts += [f"<{'go on. ' * 500}|{'go on. ' * 150}>", f"[{('go on. ' * 60)[3:403]}]"]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, 400
    )


@pytest.mark.usefixtures("every_group_is_hot")
@pytest.mark.parametrize(("length", "seed_bytes"), [(1, 50), (13, 2), (37, 11)])
def test_dense_repeats_with_forced_skew_handling(spark, length, seed_bytes):
    rng = random.Random(length)
    shared_text = prose("shared", 20)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    substrings = (shared_text[rng.randrange(50) : rng.randrange(99)] for _ in range(90))
    rows = list(
        enumerate(make_noise() + substring + make_noise() for substring in substrings)
    )
    assert_matches_brute_force(
        documents(spark, rows), rows, length, seed_bytes=seed_bytes
    )


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    shared_text = prose("shared", 100)
    rows = [
        (1, f"à{shared_text}é!"),
        (2, f"Ġ{shared_text}è?"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    df = with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "repeats", "Repeats"
    )
    result_df = remove_repeats(df)
    assert result_df.columns == df.columns
    expected = [(1, "é!"), (2, "è?"), (4, None), (5, ""), (6, "own")]
    assert collect_sorted_rows(result_df, "doc_id", "text", "repeats") == [
        (*row, "own") for row in expected
    ]


def test_find_shared_passages_handles_edge_cases_and_boundary_lengths(spark):
    below_threshold = make_short_word_text(1, 50)
    at_threshold = make_short_word_text(2, 51)
    unshared = make_short_word_text(3, 60)
    texts = [
        f"{delimiter} {passage} {delimiter}"
        for passage in (below_threshold, at_threshold)
        for delimiter in "xy"
    ]
    texts += [
        at_threshold.replace(" ", " \t\r\n"),
        f"{unshared} {unshared}",
        at_threshold.upper(),
        at_threshold + "\0",
    ]
    texts += [f"{'long-stemmed-word ' * 50}long-stemmed-{suffix}" for suffix in "ab"]
    texts += [f"< {'go on. ' * 3000}>", f"on. {'go on. ' * 25}"]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))[::-1]
    assert_passages_match_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, 51
    )


@pytest.mark.usefixtures("every_group_is_hot")
def test_dense_shared_passages_with_forced_skew_handling(spark):
    rng = random.Random(0)
    rows = [(-n, " ".join(rng.choices("ab", k=rng.randrange(70)))) for n in range(60)]
    rows += [(n, f"{n} {make_short_word_text(0, 20 + n)}") for n in range(1, 40)]
    assert_passages_match_brute_force(documents(spark, rows), rows, 11, seed_words=6)


def test_periodic_text_with_partial_phase_overlap(spark):
    rng, rows = random.Random(1), []
    for pattern_id in range(60):
        periodic_words = [
            f"{pattern_id}{letter}"
            for letter in rng.choices("abc", k=1 + pattern_id % 7)
        ] * 90
        for size in (rng.randint(25, 80), rng.choice([10, 11, 12, 70])):
            words = [
                rng.choice("xy"),
                *periodic_words[rng.randrange(7) :][:size],
                rng.choice("xy"),
            ]
            rows.append((rng.getrandbits(40), " ".join(words)))
    assert_passages_match_brute_force(documents(spark, rows), rows, 11)
    assert_matches_brute_force(documents(spark, rows), rows, 30)


def test_removes_all_boilerplate_but_keeps_first_near_duplicate(spark):
    boilerplate = make_short_word_text(0, 51)
    original = make_short_word_text(1, 200)
    boilerplate_rows = [
        (n, f" {prose(n, 30)}\n{boilerplate}\t{prose(-n, 30)} ") for n in range(1, 21)
    ]
    rows = [
        *boilerplate_rows,
        (32, original),
        (31, f"{original} the end"),
        (30, f"title {original}"),
    ]
    unchanged_rows = [(40, None), (41, ""), (42, prose(42, 60) * 3)]
    df = with_conflicting_columns(documents(spark, rows + unchanged_rows))
    result_df = remove_shared_passages(df)
    assert len(boilerplate) < 200 and result_df.dtypes == df.dtypes
    expected = [
        (n, text.replace(f"{boilerplate}\t", "")) for n, text in boilerplate_rows
    ]
    expected += [rows[-1], (31, "the end"), *unchanged_rows]
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(expected)


@pytest.mark.usefixtures("many_partitions")
def test_passage_in_every_document_does_not_skew_joins(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    partition_fractions = []

    def salted_join_spy(*args, **kwargs):
        joined_df = joins.salted_join(*args, **kwargs)
        partition_fractions.append(max_partition_fraction(joined_df))
        return joined_df

    for module in (suffix_dedup, prefix_doubling):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    rows = [(n, f"{n}: {make_short_word_text(0, 51)}") for n in range(3000)]
    assert_passages_match_brute_force(documents(spark, rows), rows, 51, seed_words=26)
    assert len(partition_fractions) == 3 and max(partition_fractions) < 0.25


def test_handles_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []
