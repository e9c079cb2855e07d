"""Byte string interning with an open-addressing hash table in NumPy.

Linear probing is vectorized over all strings in a batch. A string is keyed by its XXH64 and matches
a slot only if the bytes are also equal, so hash collisions never merge distinct strings.
"""

import numpy as np
from xxhash import xxh64_intdigest

from lexitally.llm.arrays import (
    CELL_BYTES,
    lengths_to_offsets,
    concat_ranges,
    read_cells,
    segment_sums,
)

# The five XXH64 primes, and the minimum input length that XXH64 processes in stripes.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32

_EMPTY_SLOT = -1


class InternTable:
    """Hash table that deduplicates byte ranges of one buffer, with a load factor of at most 0.5.

    Attributes:
        size: The number of slots.
        slots: The slot of each range. Two ranges share a slot if and only if their bytes are equal.
        counts: The number of ranges in each slot.
        used: The occupied slots, in ascending order.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self.size = 2 << len(starts).bit_length()
        hashes = xxhash64(data, starts, lengths)
        keys = np.zeros(self.size, np.uint64)
        self._owners = np.full(self.size, _EMPTY_SLOT, np.int32)
        self.slots = (hashes & np.uint64(self.size - 1)).astype(np.int64)

        pending = np.arange(len(starts))
        while len(pending):
            probed = self.slots[pending]
            is_empty = self._owners[probed] == _EMPTY_SLOT
            # If several ranges claim the same slot at once, the last write wins.
            claimed = probed[is_empty]
            self._owners[claimed] = pending[is_empty]
            keys[claimed] = hashes[self._owners[claimed]]

            owners = self._owners[probed]
            is_match = keys[probed] == hashes[pending]
            to_verify = np.flatnonzero(is_match & (owners != pending))
            is_match[to_verify] = self._same_bytes(
                pending[to_verify], owners[to_verify]
            )
            pending = pending[~is_match]
            self.slots[pending] = (self.slots[pending] + 1) % self.size
        self.counts = np.bincount(self.slots, minlength=self.size)
        self.used = np.flatnonzero(self._owners != _EMPTY_SLOT)

    def strings(self) -> list[bytes]:
        """Return the string stored in each slot of :attr:`used`."""
        owners = self._owners[self.used]
        return _byte_slices(self._data, self._starts[owners], self._lengths[owners])

    def _same_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.minimum(self._lengths[left], self._lengths[right])
        n_cells = -(-lengths // CELL_BYTES)
        pair = np.repeat(np.arange(len(left)), n_cells)
        offsets = concat_ranges(np.zeros_like(n_cells), n_cells) * CELL_BYTES
        left_cells, right_cells = (
            read_cells(
                self._data, self._starts[side][pair] + offsets, lengths[pair] - offsets
            )
            for side in (left, right)
        )
        n_mismatches = segment_sums(
            left_cells != right_cells, lengths_to_offsets(n_cells)
        )
        return (n_mismatches == 0) & (self._lengths[left] == self._lengths[right])


def xxhash64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash (seed 0) of each byte range.

    Library call overhead exceeds the cost of hashing a word, so short ranges are grouped by length
    and hashed with vectorized operations.
    """
    hashes = np.empty(len(starts), np.uint64)
    length_groups = np.minimum(lengths, _STRIPE_BYTES)
    padded = np.append(data, np.zeros(CELL_BYTES, np.uint8))
    order = np.argsort(length_groups.astype(np.uint8), kind="stable")
    for length, indices in enumerate(
        np.split(order, np.cumsum(np.bincount(length_groups))[:-1])
    ):
        if length == _STRIPE_BYTES:
            strings = _byte_slices(data, starts[indices], lengths[indices])
            hashes[indices] = np.fromiter(map(xxh64_intdigest, strings), np.uint64)
        elif len(indices):
            hashes[indices] = _short_xxhash64(padded, starts[indices], length)
    return hashes


def _short_xxhash64(padded: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    def read_uint(offset: int, size: int) -> np.ndarray:
        view = np.ndarray(len(padded) - size + 1, f"<u{size}", padded, strides=(1,))
        return view[starts + offset].astype(np.uint64, copy=False)

    state = np.full(len(starts), _PRIME_5 + np.uint64(length))
    for offset in range(0, length - 7, 8):
        state ^= _rotate_left(read_uint(offset, 8) * _PRIME_2, 31) * _PRIME_1
        state = _rotate_left(state, 27) * _PRIME_1 + _PRIME_4
    if length % 8 >= 4:
        state = (
            _rotate_left(state ^ read_uint(length - length % 8, 4) * _PRIME_1, 23)
            * _PRIME_2
            + _PRIME_3
        )
    for offset in range(length - length % 4, length):
        state = _rotate_left(state ^ read_uint(offset, 1) * _PRIME_5, 11) * _PRIME_1
    for shift, prime in ((33, _PRIME_2), (29, _PRIME_3)):
        state = (state ^ state >> shift) * prime
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    buffer = data.tobytes()
    return [
        buffer[start:stop]
        for start, stop in zip(starts.tolist(), (starts + lengths).tolist())
    ]
