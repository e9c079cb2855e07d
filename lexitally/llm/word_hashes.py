"""Vectorized word splitting and hashing for batches of texts."""

import numpy as np

from lexitally.llm.arrays import (
    CELL_BYTES,
    lengths_to_offsets,
    concat_ranges,
    read_cells,
    mix64,
)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))


class WordSpans:
    """Word spans in concatenated texts: the maximal runs of ``in_word`` bytes within each text.

    Attributes:
        starts: Byte offset of each word.
        lengths: Byte length of each word.
        offsets: Word indices delimiting each text.
    """

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray):
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self._data = data

    def prefix_hashes(self, prefix_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``prefix_bytes`` bytes (at most 8)."""
        cells = read_cells(
            self._data, self.starts, np.minimum(self.lengths, prefix_bytes)
        )
        return mix64(cells + np.uint64(prefix_bytes))

    def codes(self) -> np.ndarray:
        """Return a 64-bit key per word: its packed bytes and length if they fit, else a hash."""
        fits_inline = self.lengths < CELL_BYTES
        lengths = self.lengths.astype(np.uint64)
        packed = read_cells(self._data, self.starts, self.lengths) << 8 | lengths
        return np.where(fits_inline, packed, mix64(self.hashes() + lengths) << 3)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = self.prefix_hashes(CELL_BYTES)
        long_words = np.flatnonzero(self.lengths > CELL_BYTES)
        n_cells = (self.lengths[long_words] - 1) // CELL_BYTES
        word_idx = np.repeat(long_words, n_cells)
        offsets = concat_ranges(np.ones_like(n_cells), n_cells) * CELL_BYTES
        cells = read_cells(
            self._data,
            self.starts[word_idx] + offsets,
            self.lengths[word_idx] - offsets,
        )
        tail_hashes = mix64(cells ^ mix64(offsets))
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_cells)[:-1]
        )
        return hashes
