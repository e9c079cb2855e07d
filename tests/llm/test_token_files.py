"""Round-trip tests for the range coder and token files."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm import queries
from lexitally.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from lexitally.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)


def bits_per_id(ids, vocab_size=50_000):
    block = encode_block(np.array(ids), vocab_size)
    assert decode_block(block).tolist() == ids
    return 8 * len(block) / len(ids)


def test_token_file_index_query_matches_reference_tokenizer(
    spark, sample_tables, sample_texts, byte_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*byte_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(
        queries.token_file_index(spark, sample_tables)
    ) == sort_rows(expected)


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, many_partitions, tmp_path, byte_file, byte_ids
):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    path = str(tmp_path / "tokens")
    write_token_files(df, path, byte_file, 2, block_ids=9000)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)

    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sort_rows(decoded) == sort_rows(
        (n, [*byte_ids(text), 2]) for n, text in make_edge_case_rows()
    )
    assert [row.start for row in rows] == [0] + [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    files = sorted(Path(path).glob("part-*"))
    doc_ids_per_frame = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(files) > 2 and sum(doc_ids_per_frame, []) == doc_ids


def test_handles_empty_input(spark, tmp_path, byte_file):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), byte_file, 2)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


@settings(deadline=None, max_examples=40)
@given(st.data(), st.sampled_from([1, 2, 5, 300, 70_000]), st.integers(1, 40))
def test_arbitrary_token_ids_round_trip(data, vocab_size, n_repeats):
    ids = data.draw(st.lists(st.integers(0, vocab_size - 1), min_size=1, max_size=70))
    assert bits_per_id(ids * n_repeats, vocab_size) > 0


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    assert bits_per_id(rng.integers(0, 50_000, MAX_BLOCK_IDS).tolist()) < 16.5
    assert bits_per_id(rng.integers(0, 16, 30_000).tolist()) < 4.5
    assert bits_per_id(list(range(17)) * 2000) < 0.5
    # Requires an order-2 context: each ID has two possible successors, but each pair has one.
    assert bits_per_id([1, 1, 2, 2] * 8000) < 0.5


def test_decode_rejects_corrupt_blocks():
    block = encode_block(np.random.default_rng(0).integers(0, 40, 120), 1000)
    # Simulate corruption by changing one header or payload byte, or by truncating the block.
    mutated_blocks = [
        block[:n] + bytes([block[n] ^ 0x41]) + block[n + 1 :] for n in range(0, 90, 3)
    ]
    for corrupt_block in [*mutated_blocks, block[:-1], block[:40], b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
