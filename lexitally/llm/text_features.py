"""Feature extraction for the quality classifier: text statistics and hashed n-grams."""

import string

import numpy as np
import pyarrow as pa

from lexitally.llm.arrays import segment_sums, mix64, text_chunk_slices, utf8_bytes
from lexitally.llm.word_hashes import WordSpans

PORTION_BYTES = 1 << 20
PAIR_BUCKETS, WORD_BUCKETS = 256, 64
# Most words in a text are rare, so word buckets are noisier than byte-pair buckets.
WORD_SCALE = 0.25

# Ratios are relative to either the number of bytes in words or the word count.
STATISTICS = (
    "log_words",
    "log_bytes_per_word",
    "repeated_word_pairs",
    "doubled_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
)
BYTE_PAIR_SLICE = slice(len(STATISTICS), len(STATISTICS) + PAIR_BUCKETS)
NUM_FEATURES = BYTE_PAIR_SLICE.stop + WORD_BUCKETS

_PUNCTUATION = ".,;:!?'\"-()"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` non-negative float16 features for each text.

    The ``STATISTICS`` come first, followed by byte bigrams and words, hashed into separate sets of
    buckets. Each bucket's value is the square root of its relative frequency.
    """
    pair_buckets = (mix64(np.arange(1 << 16)) % PAIR_BUCKETS).astype(np.int32)
    features = []
    for chunk in text_chunk_slices(texts, PORTION_BYTES):
        data, offsets = utf8_bytes(texts[chunk])
        words = WordSpans(data, offsets, data > ord(" "))
        hashes = words.hashes()
        prev_bytes = np.append(np.uint16(0), data)
        prev_bytes[offsets] = ord(" ")
        pair_freqs = _bucket_frequencies(
            pair_buckets[prev_bytes[:-1] << 8 | data], offsets, PAIR_BUCKETS
        )
        word_freqs = _bucket_frequencies(
            (hashes % WORD_BUCKETS).astype(np.int32), words.offsets, WORD_BUCKETS
        )
        statistics = _compute_statistics(data, offsets, words, hashes)
        features.append(
            np.hstack(
                [statistics, pair_freqs, WORD_SCALE * word_freqs], dtype=np.float16
            )
        )
    return np.concatenate(features)


def _bucket_frequencies(
    buckets: np.ndarray, offsets: np.ndarray, n_buckets: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    flat_idx = np.repeat(np.arange(len(sizes)) * n_buckets, sizes) + buckets
    counts = np.bincount(flat_idx, minlength=len(sizes) * n_buckets).reshape(
        -1, n_buckets
    )
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def _compute_statistics(
    data: np.ndarray, offsets: np.ndarray, words: WordSpans, hashes: np.ndarray
) -> np.ndarray:
    n_words = np.diff(words.offsets)
    n_texts = len(offsets) - 1
    n_bytes = np.maximum(segment_sums(words.lengths, words.offsets), 1)

    text_idx = np.repeat(np.arange(n_texts), n_words)
    same_text = text_idx[1:] == text_idx[:-1]
    pair_hashes = (mix64(hashes[:-1]) ^ hashes[1:]).view(np.int64) & (1 << 40) - 1
    pairs = np.sort((text_idx[1:] << 40 | pair_hashes)[same_text])
    n_repeated = np.bincount(
        pairs[1:][pairs[1:] == pairs[:-1]] >> 40, minlength=n_texts
    )
    n_doubled = np.bincount(
        text_idx[1:][same_text & (hashes[1:] == hashes[:-1])], minlength=n_texts
    )

    non_lower_idx = np.flatnonzero(
        (data > ord(" ")) & (data - np.uint8(ord("a")) >= 26)
    )
    masks = (
        np.isin(np.arange(256), list(chars.encode()))[data[non_lower_idx]]
        for chars in _BYTE_CLASSES
    )
    class_ratios = [
        np.diff(np.searchsorted(non_lower_idx[mask], offsets)) / n_bytes
        for mask in masks
    ]
    mean_length, *repeat_ratios = np.stack(
        [n_bytes, n_repeated, n_doubled]
    ) / np.maximum(n_words, 1)
    return np.column_stack(
        [np.log1p(n_words), np.log1p(mean_length), *repeat_ratios, *class_ratios]
    )
