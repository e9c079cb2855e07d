"""Encode text to token ids with a ``tokenizers`` file, encoding each distinct word only once.

Words repeat often, and the supported tokenizers never merge across a space. Texts are therefore
split into words with vectorized operations, and the library only encodes per-worker cache misses.
"""

import codecs
import hashlib
import json
import os
import re
from itertools import chain, compress, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lexitally.llm.arrays import (
    CELL_BYTES,
    lengths_to_offsets,
    get_or_create_per_worker,
    concat_ranges,
    read_cells,
    mix64,
    utf8_bytes,
)

PORTION_BYTES = 2 << 20
CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 23
WORDS_AT_ONCE = 1 << 14

# Number of 64-bit cells in a cache key, which packs a word's bytes and length.
_KEY_CELLS = 3

# Pre-tokenization pattern for word-level BPE: contractions, letters, single digits and symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizer and pre-tokenizer configs for the two supported tokenizer families.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")


def byte_alphabet() -> str:
    """Return the byte-level alphabet: printable Latin-1 maps to itself, the rest to U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    substitutes = count(0x100)
    return "".join(
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenizerFile:
    """A tokenizer definition, read on the driver and broadcast to the executors.

    Attributes:
        word_level: Whether it lowercases, drops whitespace and splits by ``WORD_PATTERN``.
        splits_into_words: Whether a text can be encoded word by word.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_text("utf-8")
        definition = json.loads(content)
        steps = definition["normalizer"], definition["pre_tokenizer"]
        added_tokens_supported = not any(
            re.search(r"[\s\x00-/]", token["content"])
            or any(
                token[option]
                for option in ("lstrip", "rstrip", "single_word", "normalized")
            )
            for token in definition["added_tokens"]
        )
        self.word_level = added_tokens_supported and steps == (
            {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
            {"type": "Sequence", "pretokenizers": _WORD_SPLITTERS},
        )
        byte_level = added_tokens_supported and steps == (
            None,
            {**_BYTE_LEVEL, "use_regex": True},
        )
        self.splits_into_words = self.word_level or byte_level
        self.digest = hashlib.sha256(content.encode()).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def definition(self) -> dict:
        """Return the parsed tokenizer JSON."""
        return json.loads(self._content.value)

    def load(self) -> Tokenizer:
        """Load the ``Tokenizer`` with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encoder(self) -> "WordEncoder":
        """Return this worker's cached encoder for the tokenizer."""
        return get_or_create_per_worker(
            "tokenizer", ("ids", self.digest), lambda: WordEncoder(self)
        )


class WordEncoder:
    """Encodes texts to the same ids as ``tokenizers``, using a bounded cache keyed by word."""

    def __init__(self, file: TokenizerFile):
        self._tokenizer = file.load()
        self._word_level = file.word_level
        self._splits_into_words = file.splits_into_words
        self.id_limit = max(self._tokenizer.get_vocab().values()) + 1
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` appended to each text, and per-text offsets."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_into_words:
            self._mark_word_starts(data, is_boundary)
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)

        batches = (
            bounds[i : i + WORDS_AT_ONCE + 1]
            for i in range(0, len(bounds), WORDS_AT_ONCE)
        )
        encoded = [
            self._encode_words(data[batch[0] : batch[-1]], batch - batch[0])
            for batch in batches
        ]
        ids, lengths = map(np.concatenate, zip(*encoded))
        offsets = lengths_to_offsets(lengths)[np.searchsorted(bounds, text_offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _mark_word_starts(self, data: np.ndarray, is_boundary: np.ndarray) -> None:
        """Mark the positions where both pre-tokenizers split, regardless of wider context."""
        before, after = data[:-1], data[1:]
        is_printable = ((after > ord(" ")) & (after < 0x7F)) | (
            (after >= 0xC3) & (after < 0xE0)
        )
        is_line_start = (before == ord("\n")) & is_printable
        is_boundary[:-2] = is_line_start | ((before == ord(" ")) & is_printable)
        is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
        is_letter[1:] |= (before[:-1] == 0xC3) & (before[1:] | 0x20 != 0xB7)
        is_boundary[1:-1] |= is_line_start | (is_letter & (after < ord("0")))

    def _forget(self) -> None:
        """Reset the cache. Each slot holds a word's key and its packed pool offset and id count."""
        self._slots = np.zeros((CACHE_SLOTS, _KEY_CELLS + 1), np.uint64)
        self._pool, self._pooled = np.empty(CACHE_IDS, "<u4"), 0

    def _encode_words(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts for the words delimited by ``bounds``."""
        if self._pooled >= CACHE_IDS:
            self._forget()
        keys, cacheable = _build_cache_keys(data, bounds)
        hashes = mix64(keys[0] + 1021 * keys[1] + 65599 * keys[2])
        slots = hashes.view(np.int64) & CACHE_SLOTS - 1
        *cached_keys, entries = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            np.logical_or.reduce([~cacheable, *map(np.not_equal, cached_keys, keys)])
        )

        content, word_index = data.tobytes(), {}
        spans = zip(bounds[misses].tolist(), bounds[misses + 1].tolist())
        indices = [
            word_index.setdefault(content[start:stop], len(word_index))
            for start, stop in spans
        ]
        entries[misses] = self._add_to_pool(self._library_ids(list(word_index)))[
            indices
        ]
        to_cache = misses[cacheable[misses]]
        self._slots[slots[to_cache]] = np.column_stack(
            [*keys[:, to_cache], entries[to_cache]]
        )

        starts = entries.view(np.int64) >> 32
        lengths = entries.view(np.int64) & (1 << 32) - 1
        return self._pool.take(concat_ranges(starts, lengths)), lengths

    def _add_to_pool(self, id_lists: list[list[int]]) -> np.ndarray:
        offsets = self._pooled + lengths_to_offsets(list(map(len, id_lists)))
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._pooled : offsets[-1]] = np.fromiter(
            chain.from_iterable(id_lists), "<u4"
        )
        self._pooled = offsets[-1]
        return offsets[:-1] << 32 | np.diff(offsets)

    def _library_ids(self, words: list[bytes]) -> list[list[int]]:
        """Return each word's token ids. Words of only Latin letters skip pre-tokenization."""
        latin_matches = [
            self._splits_into_words and _LATIN_WORD.fullmatch(word) for word in words
        ]
        joined = b".".join(compress(words, latin_matches))
        alphabet = byte_alphabet()
        if self._word_level:
            joined = joined.replace(b" ", b"").decode().lower().encode()
        byte_level_text, _ = codecs.charmap_decode(joined, "strict", alphabet)
        latin_tokens = map(self._tokenizer.model.tokenize, byte_level_text.split("."))

        def encode_with_pipeline(word: bytes) -> list[int]:
            text = word.decode(errors="replace")
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        return [
            (
                [token.id for token in next(latin_tokens)]
                if is_latin
                else encode_with_pipeline(word)
            )
            for word, is_latin in zip(words, latin_matches)
        ]


def _build_cache_keys(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cache keys, one row per cell, and a mask of the words that fit in a key."""
    starts, lengths = bounds[:-1], np.diff(bounds)
    keys = np.zeros((_KEY_CELLS, len(starts)), np.uint64)
    keys[0] = read_cells(data, starts, lengths)
    for cell in range(1, _KEY_CELLS):
        offset = cell * CELL_BYTES
        long_words = np.flatnonzero(lengths > offset)
        keys[cell, long_words] = read_cells(
            data, starts[long_words] + offset, lengths[long_words] - offset
        )
    keys[-1] |= lengths.view(np.uint64) << 56
    return keys, lengths < _KEY_CELLS * CELL_BYTES
