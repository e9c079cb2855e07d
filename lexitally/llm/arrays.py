"""NumPy and Arrow helpers for the work that operators do inside tasks."""

import sys
from collections.abc import Callable, Hashable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa

CELL_BYTES = 8

_CELL_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(CELL_BYTES + 1)], np.uint64
)
_WORKER_CACHE = "lexitally_worker_cache"


def get_or_create_per_worker[T](kind: str, key: Hashable, build: Callable[[], T]) -> T:
    """An object that a Python worker keeps from task to task, until one with another key is asked.

    Functions travel with each task and get fresh globals, so it is kept in a module of its own.
    """
    cache = vars(sys.modules.setdefault(_WORKER_CACHE, ModuleType(_WORKER_CACHE)))
    if kind not in cache or cache[kind][0] != key:
        cache.pop(kind, None)
        cache[kind] = key, build()
    return cache[kind][1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of integers or flags. The runs cover all values and may be empty."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=np.int64)
    return sums


def chunk_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose lengths sum to the limit at most. A longer item is on its own."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, not copied, and the offsets of each value."""
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_symbols(contents: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`utf8_bytes`, for binaries that hold unsigned integers of ``width`` bytes."""
    data, offsets = utf8_bytes(contents)
    return data.view(f"<u{width}"), offsets // width


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of a contiguous array as Arrow binaries. The offsets count elements, not bytes."""
    bounds = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def text_chunk_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Slices of whole texts with about ``limit`` bytes each, which bounds a task's work arrays."""
    return chunk_slices(np.diff(utf8_bytes(texts)[1]), limit)


def read_cells(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first eight bytes of each of several byte ranges, padded with zeros, as one integer."""
    padded = np.append(data, np.zeros(CELL_BYTES, np.uint8))
    cells = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return cells[starts] & _CELL_MASKS.take(lengths, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers, with the finaliser of the SplitMix64 generator."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
