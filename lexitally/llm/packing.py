"""Pack documents into fixed-length training sequences with bulk-synchronous best-fit bin packing.

Each round range-sorts the pending chunks together with the gaps (free space) of all open sequences,
by descending size. Treating each gap as an opening bracket and each chunk as a closing one, bracket
matching assigns every chunk the smallest fitting gap not taken by a longer or higher-ranked chunk.
The nesting depth is derived from a row's rank, so matching needs only one small window partition
per depth. Each gap then shrinks by the length of its assigned chunks before the next round.

Only counts per length are collected to the driver, to determine how many new sequences to open.
Each round places all chunks that fit into a sequence the same number of times as the longest one.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from lexitally.functions.literals import array_literal
from lexitally.llm.arrays import binary_array, concat_ranges, text_chunk_slices
from lexitally.llm.columns import index_array, unique_column_name, text_or_empty
from lexitally.llm.frames import stored
from lexitally.llm.tokenizing import PORTION_BYTES, TokenizerFile
from lexitally.operators.ordering import SortedRows

# Once the longest chunk fits into a sequence this many times, open all remaining sequences at once.
SHORT_CHUNKS = 4


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` and split into chunks of at most ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset
    in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a
    document's last chunk can be shorter than the capacity. A null or empty text produces just
    ``eos_id``. Duplicate rows are chunked separately.
    """
    tokenizer = TokenizerFile(documents.sparkSession, tokenizer_file)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in text_chunk_slices(batch["text"], PORTION_BYTES):
                token_ids, offsets = tokenizer.encoder().encode(
                    batch["text"][text_slice], eos_id
                )
                n_chunks = -(-np.diff(offsets) // capacity)
                doc_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)
                chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
                bounds = np.append(
                    offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][text_slice].take(doc_indices),
                        "piece": chunk_indices.astype(np.int32),
                        "start": chunk_indices * capacity,
                        "length": np.diff(bounds),
                        "ids": binary_array(token_ids, bounds),
                    }
                )

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_partition, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack chunks into sequences, adding ``sequence_id`` and ``offset`` to every row.

    The rows of a sequence are contiguous from offset 0, with a total ``length`` of at most
    ``capacity``. The packing rounds use only lengths. Equal lengths are placed in input order,
    duplicate rows are placed separately, and rows with a null or non-positive length get nulls.

    Raises:
        ValueError: If a row is longer than the capacity.
    """
    join_key = unique_column_name(chunks, "piece_key")
    chunks = chunks.drop("sequence_id", "offset").withColumn(
        join_key, monotonically_increasing_id()
    )
    chunks = stored(chunks)
    state = chunks.filter(col("length") > 0).select(
        *_state_columns(False, col(join_key), col("length"))
    )
    placements = [
        chunks.sparkSession.createDataFrame(
            [], "id long, sequence_id long, offset long"
        )
    ]
    n_sequences = 0
    while (histogram := _SizeHistogram(state, capacity)).longest:
        n_new = histogram.open_sequences()
        new_sequences = chunks.sparkSession.range(n_sequences, n_sequences + n_new)
        state = state.union(
            new_sequences.select(*_state_columns(True, col("id"), lit(capacity)))
        )
        round_result = stored(
            _apply_placements(_match_best_fit(state, histogram), capacity)
        )
        is_placed = col("offset").isNotNull()
        placements.append(
            round_result.filter(is_placed).select("id", "sequence_id", "offset")
        )
        state = round_result.filter(~is_placed & (col("size") > 0)).select(
            "is_gap", "id", "size"
        )
        n_sequences += n_new
    all_placements = reduce(DataFrame.union, placements).withColumnRenamed(
        "id", join_key
    )
    return chunks.join(all_placements, join_key, "left").drop(join_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Merge chunks into one row per sequence: ``sequence_id``, ``doc_ids``, ``offsets``, ``ids``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )


class _SizeHistogram:
    """Counts of pending chunks (``pieces``) and free slots (``seats``) by size.

    A gap that fits the longest chunk several times provides that many *slots*, so that short chunks
    can fill it in a single round.
    """

    def __init__(self, state: DataFrame, capacity: int):
        self._capacity = capacity
        self.pieces, gaps = counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
            if size > capacity:
                raise ValueError(f"A piece of length {size} does not fit {capacity}")
            counts[int(is_gap), size] = count
        chunk_sizes = np.flatnonzero(self.pieces).tolist() or [0]
        self.shortest = chunk_sizes[0]
        self.longest = chunk_sizes[-1]
        all_sizes = np.arange(capacity + 1)
        gaps[: self.shortest] = 0
        self.seats = gaps * np.maximum(all_sizes // max(self.longest, 1), 1)
        self._excess = all_sizes @ (self.pieces - gaps)

    def open_sequences(self) -> int:
        """Return a lower bound on the number of new sequences needed, and add their slots."""
        slots_per_sequence = self._capacity // self.longest
        longest_class = np.arange(
            self._capacity, self._capacity // (slots_per_sequence + 1), -1
        )
        slot_deficit = max(
            np.cumsum((self.pieces - self.seats)[longest_class]).max(), 0
        )
        n_new = math.ceil(slot_deficit / slots_per_sequence)
        if slots_per_sequence >= SHORT_CHUNKS:
            n_new = max(n_new, math.ceil(self._excess / self._capacity))
        self.seats[self._capacity] += n_new * slots_per_sequence
        return n_new


def _state_columns(is_gap: bool, identifier: Column, size: Column) -> list[Column]:
    """Build the state columns for a pending chunk (key, length) or gap (sequence id, free space)."""
    return [
        lit(is_gap).alias("is_gap"),
        identifier.alias("id"),
        size.cast("int").alias("size"),
    ]


def _match_best_fit(state: DataFrame, histogram: _SizeHistogram) -> DataFrame:
    """Assign each chunk the ``sequence_id`` of its best-fitting free slot, or null if none fits."""
    is_gap = col("is_gap")
    size = col("size")
    slot = col("seat")
    n_slots = when(is_gap, greatest(floor(size / histogram.longest), lit(1))).otherwise(
        1
    )
    exploded = state.filter(size >= histogram.shortest).withColumn(
        "seat", explode(index_array(n_slots))
    )
    # Equal-sized slots are matched last to first, so this order fills one sequence before the next.
    ordered = SortedRows(exploded, [desc("size"), desc("is_gap"), "id", "seat"])

    def count_at_least(counts: np.ndarray, min_size: Column) -> Column:
        return array_literal([*np.cumsum(counts[::-1])[::-1].tolist(), 0], "bigint")[
            min_size
        ]

    rank = col("rank")
    depth = when(
        is_gap, rank - 2 * count_at_least(histogram.pieces, size + 1)
    ).otherwise(2 * count_at_least(histogram.seats, size) - rank + 1)
    with_depth = ordered.rows.withColumn("rank", ordered.row_number()).withColumn(
        "depth", depth
    )
    # Slots and chunks alternate at each depth, with at most one of each per size.
    previous_id = lag("id").over(Window.partitionBy("depth").orderBy("rank"))
    matched = with_depth.withColumn(
        "sequence_id", when(is_gap, col("id")).otherwise(previous_id)
    )
    return matched.filter(slot == 0).select("is_gap", "id", "size", "sequence_id")


def _apply_placements(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign each matched chunk an ``offset`` and subtract its length from its sequence's gap."""
    is_gap = col("is_gap")
    size = col("size")
    is_unmatched = col("sequence_id").isNull()
    sequence_window = Window.partitionBy("sequence_id", when(is_unmatched, col("id")))
    ordered_window = sequence_window.orderBy(desc("is_gap"), desc("size"), "id")
    used = when(is_gap, capacity - size).otherwise(size)
    remaining = (capacity - F.sum(used).over(sequence_window)).cast("int")
    return matched.withColumns(
        {
            "offset": when(
                ~is_gap & ~is_unmatched, F.sum(used).over(ordered_window) - size
            ),
            "size": when(is_gap, remaining).otherwise(size),
        }
    )
