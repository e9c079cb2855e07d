"""Tests that sequence packing is lossless, contiguous and within 1% of best-fit decreasing."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from lexitally.llm import queries
from lexitally.llm.packing import assemble_sequences, tokenize_and_chunk, pack_sequences
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    assert len(end_offsets) <= 1.01 * best_fit_decreasing(
        [row.length for row in rows], capacity
    )


def split_into_pieces(rows, encode, capacity):
    for doc_id, text in rows:
        ids = np.array([*encode(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def test_packed_sequences_query_packs_every_token(
    spark, sample_tables, sample_texts, word_ids
):
    rows = queries.packed_sequences(spark, sample_tables).collect()
    chunks = split_into_pieces(sample_texts.items(), word_ids, 2048)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    assert_well_packed(rows, 2048)


def test_edge_case_rows_round_trip_through_sequences(spark, word_file, word_ids):
    packed_df = pack_sequences(
        tokenize_and_chunk(
            with_conflicting_columns(documents(spark, make_edge_case_rows())),
            word_file,
            0,
            512,
        ),
        512,
    )
    rows = packed_df.collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        split_into_pieces(make_edge_case_rows(), word_ids, 512)
    )
    assert_well_packed(rows, 512)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 5000 + [60, 70],
        [50] * 101 + [100] * 3,
        random.Random(0).choices(range(1, 101), k=2000),
        random.Random(1).choices(range(15, 40), k=2000),
    ],
    ids=["tiny", "ties", "uniform", "short"],
)
def test_packs_various_length_distributions(spark, lengths):
    df = spark.createDataFrame([(n,) for n in [*lengths, None, 0]], "length long")
    rows = pack_sequences(with_conflicting_columns(df), 100).collect()
    assert [(row.sequence_id, row.offset) for row in rows if not row.length] == [
        (None, None)
    ] * 2
    assert sorted(row.length for row in rows if row.length) == sorted(lengths)
    assert_well_packed([row for row in rows if row.length], 100)


def test_assigns_each_chunk_to_best_fit_sequence(spark, many_partitions):
    df = spark.createDataFrame([(n,) for n in (60, 70, 80, 19, 29, 39)], "length long")
    sequence_by_length = {
        row.length: row.sequence_id for row in pack_sequences(df, 100).collect()
    }
    assert [sequence_by_length[n] for n in (19, 29, 39)] == [
        sequence_by_length[n] for n in (80, 70, 60)
    ]


def test_handles_empty_input_and_rejects_oversized_chunk(spark, word_file):
    assert (
        pack_sequences(
            tokenize_and_chunk(documents(spark, []), word_file, 0, 8), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack_sequences(spark.createDataFrame([(9,)], "length long"), 8)
