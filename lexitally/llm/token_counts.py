"""Exact token counts from a finite-state form of the tokenizer, without materializing tokens.

Each text is converted to a symbol sequence and split into short chunks. The transducer processes
all chunks of a batch in parallel and summarises each as a map from entry state to exit state and
token count. These maps compose associatively, so a logarithmic-depth scan gives each text's total.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length
from tokenizers import Tokenizer

from lexitally.llm.arrays import (
    lengths_to_offsets,
    get_or_create_per_worker,
    chunk_slices,
    segment_sums,
    text_chunk_slices,
)
from lexitally.llm.columns import text_or_empty
from lexitally.llm.tokenizing import TokenizerFile
from lexitally.llm.transducer import (
    PADDING,
    START_STATE,
    WORD_END,
    CountingTransducer,
    MergeRules,
)

PORTION_BYTES = 1 << 20
# A prime, so that the chunks of a periodic text cover all its phases within a few passes.
CHUNK_SYMBOLS = 127
LOOK_BACK = 16

_UNKNOWN, _SPACE, _LETTER, _DIGIT, _MARK = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NON_LATIN_1_PATTERN = re.compile(r"[^\x00-\xff]")
_PASSAGE_PATTERN = re.compile(r".{1,262144}[^ \n]*", re.DOTALL)
_EMPTY_MODEL_CONFIG = {
    "model": {"type": "BPE", "vocab": {}, "merges": []},
    "added_tokens": [],
}


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, without a shuffle.

    Counts match the ``tokenizers`` library with no special tokens added; a special token that
    appears in the text counts as one. Null, empty and blank texts have zero tokens, long texts are
    never truncated, and duplicate rows are each counted.

    Raises:
        ValueError: If the file is not a lowercasing byte-level BPE with an end-of-word suffix.
    """
    n_bytes = octet_length(text_or_empty()).cast("long")
    n_tokens = token_count_column(documents.sparkSession, tokenizer_file)
    return documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def token_count_column(spark: SparkSession, tokenizer_file: str) -> Column:
    """Return the ``n_tokens`` of :func:`count_tokens` as a column expression over ``text``."""
    file = TokenizerFile(spark, tokenizer_file)
    model = file.definition()["model"]
    is_unsupported = any(
        map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix"))
    )
    if not file.word_level or not model.get("end_of_word_suffix") or is_unsupported:
        raise ValueError(f"{tokenizer_file} is not a byte-level BPE with word ends")

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counter = get_or_create_per_worker(
            "tokenizer", ("counts", file.digest), lambda: TokenCounter(file)
        )
        parts = text_chunk_slices(texts, PORTION_BYTES)
        return pa.array(
            np.concatenate([counter.count(texts[part].to_pylist()) for part in parts])
        )

    return n_tokens(make_valid_utf8(text_or_empty()))


class TokenCounter:
    """Normalises texts, marks their word ends and counts their tokens with the transducer."""

    def __init__(self, file: TokenizerFile):
        definition = file.definition()
        # Skip loading the large BPE model: only the normalizer and pre-tokenizer are needed.
        tokenizer = Tokenizer.from_str(json.dumps(definition | _EMPTY_MODEL_CONFIG))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._transducer = CountingTransducer(MergeRules(definition["model"]))
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return each text's token count. Long texts are split into passages at whitespace."""
        split_texts = [_PASSAGE_PATTERN.findall(text) for text in texts]
        passages = [passage for text in split_texts for passage in text]
        counts = np.zeros(len(passages), np.int64)
        for part in chunk_slices(np.array(list(map(len, passages))), PORTION_BYTES):
            stripped, n_specials = zip(
                *(self._specials.subn(" ", text) for text in passages[part])
            )
            symbols, lengths = self._symbols(list(map(self._normalize, stripped)))
            self._transducer.trim()
            counts[part] = scan_counts(self._transducer, symbols, lengths) + n_specials
        return segment_sums(counts, lengths_to_offsets(list(map(len, split_texts))))

    def _normalize(self, text: str) -> str:
        """Normalise a text, with a fast path for Latin-1.

        Latin-1 is already in NFC and lowercases identically in all Unicode versions.
        """
        if text.isascii() or not _NON_LATIN_1_PATTERN.search(text):
            return text.lower()
        return self._normalizer.normalize_str(text)

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, with word ends marked, and each text's symbol count."""
        joined = " ".join(["", *texts, "  "])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        for code_point in np.unique(
            code_points[self._classes.take(code_points) == _UNKNOWN]
        ):
            self._classes[code_point] = self._class_of(chr(code_point))
        classes = self._classes.take(code_points)
        in_word = classes != _SPACE
        ends_word = _find_word_ends(code_points, classes)

        data = np.frombuffer(joined.encode(), np.uint8)
        if len(data) > len(code_points):
            char_idx = np.cumsum(data & 0xC0 != 0x80) - 1
            in_word = in_word.take(char_idx)
            ends_word = ends_word.take(char_idx)
            ends_word[:-1] &= char_idx[:-1] != char_idx[1:]
        offsets = lengths_to_offsets([len(text.encode()) + 1 for text in texts])
        return (data + ends_word * np.int16(WORD_END))[in_word], segment_sums(
            in_word, offsets
        )

    def _class_of(self, character: str) -> int:
        """Classify a character with the pre-tokenizer, whose Unicode tables may not be Python's."""
        probes = character * 2, "a" + character
        n_doubled, n_after_letter = (
            len(self._splitter.pre_tokenize_str(probe)) for probe in probes
        )
        return (_SPACE, _LETTER if n_after_letter == 1 else _MARK, _DIGIT)[n_doubled]


def scan_counts(
    transducer: CountingTransducer, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the token count of each of several concatenated symbol sequences."""
    chunk_offsets = lengths_to_offsets(lengths // CHUNK_SYMBOLS + 1)
    first_chunks = chunk_offsets[:-1]
    last_chunks = chunk_offsets[1:] - 1
    chunk_sizes = np.full(chunk_offsets[-1], CHUNK_SYMBOLS)
    chunk_sizes[last_chunks] = lengths % CHUNK_SYMBOLS
    chunks = np.full((len(chunk_sizes), CHUNK_SYMBOLS), PADDING, np.int16)
    chunks[np.arange(CHUNK_SYMBOLS) < chunk_sizes[:, None]] = symbols

    state_maps = _iter_state_maps(
        transducer, chunks, first_chunks, continues=chunk_sizes == CHUNK_SYMBOLS
    )
    entries, successors, counts = map(np.concatenate, zip(*state_maps))
    order = np.argsort(entries)
    next_idx = order[np.searchsorted(entries[order], successors)]
    next_idx[successors < 0] = -1
    # Pointer jumping: each pass composes every map with the next, doubling the chunks it spans.
    while len(active := np.flatnonzero(next_idx >= 0)):
        counts[active] += counts[next_idx[active]]
        next_idx[active] = next_idx[next_idx[active]]
    return counts[first_chunks]


def _iter_state_maps(
    transducer: CountingTransducer,
    chunks: np.ndarray,
    first_chunks: np.ndarray,
    continues: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield state map entries until each chunk's map covers the previous chunk's exit states.

    Entries and successors each pack a chunk index and a state into one integer. The first pass
    yields one entry per chunk, in order, with the state predicted from the preceding symbols.
    """
    look_back = np.roll(chunks[:, -LOOK_BACK:], 1, axis=0).T
    predicted_states, _ = transducer.run(np.full(len(chunks), START_STATE), look_back)
    predicted_states[first_chunks] = START_STATE
    visited = entries = np.arange(len(chunks)) << 32 | predicted_states
    while len(entries):
        chunk_idx, states = np.divmod(entries, 1 << 32)
        exit_states, counts = transducer.run(
            states, np.ascontiguousarray(chunks[chunk_idx].T)
        )
        successors = np.where(
            continues[chunk_idx], chunk_idx + 1 << 32 | exit_states, -1
        )
        yield entries, successors, counts
        entries = np.setdiff1d(successors[successors >= 0], visited)
        visited = np.concatenate([visited, entries])


def _find_word_ends(code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return a mask of the split pattern's word ends, which depend only on nearby characters."""
    ends = (classes != np.roll(classes, -1)) | (classes == _DIGIT)
    apostrophes = np.flatnonzero(code_points == ord("'"))
    apostrophes = apostrophes[classes[apostrophes - 1] != _MARK]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        ends[matches], ends[matches + len(suffix)] = False, True
    return ends
