"""An adaptive context-mixing range coder for blocks of token ids.

The probability of an id is a weighted sum of three predictions:

* order 2: the most common recent successor of the previous two ids,
* order 1: the most common recent successor of the previous id,
* order 0: the id frequencies in the block so far, smoothed to allow for unseen ids.

The weights depend on the confidence of orders 1 and 2 and on whether they agree, and are learned by
crediting each prediction with its contribution to the probability of recently coded ids. The model
is reset for each block, so blocks decode independently. All arithmetic uses integers, so results
are identical across platforms.

A block is split into equal-length *streams* that share the model but have separate coder states.
Each vectorized step codes the next id of every stream. The block layout is little-endian: the id
count, the vocabulary size and the CRC-32 of the ids as 32-bit integers; each stream's word count
as a 16-bit integer; and the streams' 32-bit words.
"""

import struct
import zlib

import numpy as np

from lexitally.llm.arrays import lengths_to_offsets

MAX_BLOCK_IDS = 1 << 20
MAX_VOCABULARY = 1 << 20
STREAM_IDS = 256

_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_PROBABILITY_BITS = 28
_MIN_RANGE_BITS = 30
_WORD_BITS = 32
_FULL_RANGE = 1 << _MIN_RANGE_BITS + _WORD_BITS
_PAIR_SLOTS = 1 << 17
_CREDIT = 256
_STEPS_PER_CREDIT = 8
_N_MIXER_CONTEXTS = 32


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or its decoded ids fail checksum validation."""


class _ContextModel:
    """A fixed-order lookup table mapping contexts to a predicted id and a confidence from 0 to 3."""

    def __init__(self, size: int):
        self._entries = np.zeros(size, np.int32)

    def predict(self, slots: np.ndarray) -> None:
        """Set each stream's predicted ``ids`` and their ``confidence``."""
        entries = self._entries.take(slots)
        self._slots, self.ids, self.confidence = slots, entries >> 2, entries & 3

    def learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        """Raise the confidence on a hit. On a miss, lower it, or replace the id if it is already low.

        If several streams share a context, the last write wins.
        """
        updated_ids = ids + (self.ids - ids) * (self.confidence >> 1)
        confidence = self.confidence + 2 * hits - 1
        self._entries[self._slots] = updated_ids << 2 | confidence.clip(
            np.int32(1), np.int32(3)
        )


class _MixtureModel:
    """The probability model that encoder and decoder keep in sync. Intervals are in ascending id order."""

    def __init__(self, n_steps: int, n_streams: int, vocabulary: int):
        self.ids = np.zeros((n_steps, n_streams), np.min_scalar_type(vocabulary))
        self._counts = np.zeros(vocabulary, np.int64)
        self._first = _ContextModel(vocabulary)
        self._second = _ContextModel(_PAIR_SLOTS)
        self._credits = np.full((3, _N_MIXER_CONTEXTS), _CREDIT)
        self._last = self._before_last = np.zeros(n_streams, np.intp)
        self._step = self._counted = 0
        self._recount()

    def predict(self) -> None:
        """Look up both contexts and allocate probability mass to the three predictions."""
        if self._step > 3 * self._counted:
            self._recount()
        order1, order2 = self._first, self._second
        order1.predict(self._last)
        order2.predict(self._last * 40503 + self._before_last & _PAIR_SLOTS - 1)
        mixer_context = (
            8 * order1.confidence + 2 * order2.confidence + (order1.ids == order2.ids)
        )
        self._situation = mixer_context = mixer_context.astype(np.intp)
        self._unit, self._first_mass, self._second_mass = self._masses.take(
            mixer_context, axis=1
        )

    def id_at(self, point: np.ndarray) -> np.ndarray:
        """Return the id whose probability interval contains ``point`` for each stream."""
        order1_ids = self._first.ids
        order2_ids = self._second.ids
        unit = self._unit
        order1_offset = (
            point
            - unit * self._below.take(order1_ids)
            - self._second_mass * (order2_ids < order1_ids)
        )
        order2_offset = (
            point
            - unit * self._below.take(order2_ids)
            - self._first_mass * (order1_ids <= order2_ids)
        )
        point = point - np.minimum(
            order1_offset * (order1_offset > 0), self._first_mass
        )
        point -= np.minimum(order2_offset * (order2_offset > 0), self._second_mass)
        if self._id_by_unit is None:
            all_ids = np.arange(len(self._counts), dtype=self.ids.dtype)
            self._id_by_unit = np.repeat(all_ids, self._frequencies)
        return self._id_by_unit.take(point // unit, mode="clip")

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with one id per stream, and return its pre-update interval start and size."""
        self.ids[self._step], ids, indices = (
            ids,
            ids.astype(np.int32),
            ids.astype(np.intp),
        )
        start = self._unit * self._below.take(indices)
        contributions = [self._unit * self._frequencies.take(indices)]
        for context_model, mass in (
            (self._first, self._first_mass),
            (self._second, self._second_mass),
        ):
            hits = (context_model.ids == ids).astype(np.int32)
            start += mass * (context_model.ids < ids)
            contributions.append(mass * hits)
            context_model.learn(ids, hits)
        size = contributions[0] + contributions[1] + contributions[2]
        if self._step < _STEPS_PER_CREDIT or self._step % _STEPS_PER_CREDIT == 0:
            self._credits = (self._credits + _CREDIT) // 2
            for credits, contribution in zip(self._credits, contributions):
                np.add.at(
                    credits, self._situation, contribution * np.int64(_CREDIT) // size
                )
            self._reweigh()
        self._before_last, self._last, self._step = self._last, indices, self._step + 1
        return start.astype(np.int64), size.astype(np.int64)

    def _recount(self) -> None:
        """Refresh the order-0 frequencies. Called whenever the number of coded ids has tripled."""
        new_ids, self._counted = self.ids[self._counted : self._step], self._step
        self._counts += np.bincount(new_ids.ravel(), minlength=len(self._counts))
        n_seen = self.ids[: self._step].size
        # Estimate the probability of an unseen id from the singleton count, as in Good-Turing.
        odds = min(n_seen // (np.count_nonzero(self._counts == 1) + 1), 15)
        frequencies = 1 + self._counts * (odds * len(self._counts)) // max(n_seen, 1)
        self._frequencies, self._id_by_unit = frequencies.astype(np.int32), None
        self._below = lengths_to_offsets(frequencies).astype(np.int32)
        self._reweigh()

    def _reweigh(self) -> None:
        """Recompute each mixer context's mass per frequency unit and its order-1 and order-2 masses."""
        total = int(self._below[-1])
        masses = (
            self._credits
            * ((1 << _PROBABILITY_BITS) - total)
            // self._credits.sum(axis=0)
        )
        masses[0] = masses[0] // total + 1
        self._masses = masses.astype(np.int32)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Compress 1 to ``MAX_BLOCK_IDS`` ids, all of which must be less than ``vocabulary``."""
    if not (0 < len(ids) <= MAX_BLOCK_IDS and ids.max() < vocabulary <= MAX_VOCABULARY):
        raise ValueError("A block is empty or too long, or an id is too large")
    n_steps, n_streams = _block_shape(len(ids))
    model = _MixtureModel(n_steps, n_streams, vocabulary)
    padded = np.pad(ids, (0, n_steps * n_streams - len(ids))).reshape(
        n_streams, n_steps
    )

    low = np.zeros(n_streams, np.int64)
    range_size = np.full(n_streams, _FULL_RANGE)
    words, stream_indices = [], []
    for row in np.ascontiguousarray(padded.astype(model.ids.dtype).T):
        model.predict()
        start, size = model.accept(row)
        range_size >>= _PROBABILITY_BITS
        low += range_size * start
        range_size *= size
        to_renormalize = np.flatnonzero(range_size < 1 << _MIN_RANGE_BITS)
        pending_low = low.take(to_renormalize)
        words.append(pending_low >> _MIN_RANGE_BITS)
        stream_indices.append(to_renormalize)
        low[to_renormalize] = (pending_low & (1 << _MIN_RANGE_BITS) - 1) << _WORD_BITS
        range_size[to_renormalize] <<= _WORD_BITS

    # Flush each stream with a word inside its final interval, then propagate carries backwards.
    stream_indices = np.concatenate([*stream_indices, np.arange(n_streams)]).astype(
        np.uint16
    )
    words = np.concatenate([*words, -(-low >> _MIN_RANGE_BITS)])[
        np.argsort(stream_indices, kind="stable")
    ]
    while (carries := words >> _WORD_BITS).any():
        words &= (1 << _WORD_BITS) - 1
        words[:-1] += carries[1:]
    header = struct.pack(
        _HEADER_FORMAT, len(ids), vocabulary, zlib.crc32(ids.astype("<u4"))
    )
    return (
        header
        + np.bincount(stream_indices).astype("<u2").tobytes()
        + words.astype("<u4").tobytes()
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block and return its ids as little-endian unsigned 32-bit integers.

    Raises:
        CorruptBlockError: If the block is malformed or fails checksum validation.
    """
    n_ids, vocabulary, checksum, stream_offsets, words = _parse_block(block)
    n_steps, n_streams = _block_shape(n_ids)
    model = _MixtureModel(n_steps, n_streams, vocabulary)
    words = np.insert(words, stream_offsets[1:], 0)
    cursor = stream_offsets[:-1] + np.arange(n_streams)
    # The coder state is 62 bits rather than two full words, so read the words shifted by two bits.
    offset = words[cursor].astype(np.int64) >> 2 << _WORD_BITS
    words = words[:-1] << _MIN_RANGE_BITS | words[1:] >> 2
    offset |= words[cursor]
    range_size = np.full(n_streams, _FULL_RANGE)
    for _ in range(n_steps):
        model.predict()
        range_size >>= _PROBABILITY_BITS
        start, size = model.accept(model.id_at((offset // range_size).astype(np.int32)))
        offset -= range_size * start
        range_size *= size
        to_renormalize = np.flatnonzero(range_size < 1 << _MIN_RANGE_BITS)
        cursor[to_renormalize] += 1
        offset[to_renormalize] = offset[to_renormalize] << _WORD_BITS | words.take(
            cursor[to_renormalize], mode="clip"
        )
        range_size[to_renormalize] <<= _WORD_BITS

    ids = model.ids.T.ravel()[:n_ids].astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("A block of token ids does not match its checksum")
    return ids


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of steps and streams for a block of ``n_ids`` ids."""
    n_streams = -(-n_ids // STREAM_IDS)
    return -(-n_ids // n_streams), n_streams


def _parse_block(block: bytes) -> tuple[int, int, int, np.ndarray, np.ndarray]:
    """Parse a block into its three header fields, per-stream word offsets and encoded words."""
    try:
        n_ids, vocabulary, checksum = struct.unpack_from(_HEADER_FORMAT, block)
        if not (0 < n_ids <= MAX_BLOCK_IDS and 0 < vocabulary <= MAX_VOCABULARY):
            raise ValueError("impossible header")
        n_words = np.frombuffer(block, "<u2", _block_shape(n_ids)[1], _HEADER_BYTES)
        words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + n_words.nbytes)
        if n_words.sum() != len(words) or not n_words.all():
            raise ValueError("wrong length")
    except (ValueError, struct.error) as error:
        raise CorruptBlockError(
            f"A block of token ids is malformed: {error}"
        ) from error
    return n_ids, vocabulary, checksum, lengths_to_offsets(n_words), words
