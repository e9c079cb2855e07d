"""A small convolutional network for text (Kim, 2014) over hashed word embeddings, in NumPy.

A word's vector is the sum of several embedding table rows: two indexed by hashes of the word, to
limit the impact of a single collision, and two by hashes of its prefixes, which inflected forms
share. Filters of several widths are convolved over the whole text, followed by global max pooling
and a logistic output layer.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from lexitally.llm.arrays import lengths_to_offsets, concat_ranges, sigmoid, utf8_bytes
from lexitally.llm.word_hashes import WordSpans

BUCKET_BITS = 19
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
STEM_PREFIX_BYTES = (5, 7)
WINDOWS_AT_ONCE = 1 << 13
BATCH_SIZE = 32
MIN_STEPS = 300
LEARNING_RATE = 0.1
EMBEDDING_LEARNING_RATE = 0.5
EMBEDDING_NOISE = 0.02
WEIGHT_DECAY = 2.0
# The log-likelihood ratio range over which confidence in a bucket's counts rises from 0 to 1.
EVIDENCE_RANGE = (4, 10)

_GRID = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_INDEX = 1 << BUCKET_BITS


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return embedding row indices, one column per word, and the column offsets of each text.

    Words are lowercased runs of letters, digits and non-ASCII characters. Every text is followed by
    padding, so no filter spans two texts and an empty text still has a window.
    """
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    words = WordSpans(data, offsets, in_word)
    word_hashes = words.hashes()
    n_words = np.diff(words.offsets)
    offsets = lengths_to_offsets(n_words + _MAX_FILTER_WIDTH)
    keys = word_hashes, word_hashes >> 32, *map(words.prefix_hashes, STEM_PREFIX_BYTES)
    rows = np.full((len(keys), offsets[-1]), _PADDING_INDEX, np.int32)
    columns = concat_ranges(offsets[:-1], n_words)
    for row, hashes in zip(rows, keys):
        row[columns] = hashes.astype(np.int32) & _PADDING_INDEX - 1
    return rows, offsets


class TextCnn:
    """A text CNN with fixed-size parameters. All logits are zero before training."""

    def __init__(self, seed: int = 0):
        self._random = rng = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self._mask = (
            np.arange(_MAX_FILTER_WIDTH * DIMENSIONS) < widths[:, None] * DIMENSIONS
        )
        self.embeddings = np.zeros((_PADDING_INDEX + 1, DIMENSIONS), np.float32)
        self.filters = (rng.normal(0, 0.3, self._mask.shape) * self._mask).astype(
            np.float32
        )
        self.biases = np.full(len(widths), 0.1)
        self.weights = np.zeros(len(widths))
        self.intercept = np.zeros(1)

    def logits(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each text encoded by :func:`hash_words`."""
        pooled = np.full((len(self.filters), len(offsets) - 1), -np.inf, np.float32)
        for start in range(0, offsets[-1] - _MAX_FILTER_WIDTH + 1, WINDOWS_AT_ONCE):
            responses = self._responses(
                rows[:, start : start + WINDOWS_AT_ONCE + _MAX_FILTER_WIDTH - 1]
            )
            first_text = np.searchsorted(offsets, start, "right") - 1
            text_slice = slice(
                first_text, np.searchsorted(offsets, start + responses.shape[1])
            )
            maxima = np.maximum.reduceat(
                responses, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            np.maximum(pooled[:, text_slice], maxima, out=pooled[:, text_slice])
        return np.maximum(pooled.T + self.biases, 0) @ self.weights + self.intercept

    def train(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, epochs: int
    ) -> None:
        """Minimise the logistic loss. Each text is given as its columns from :func:`hash_words`."""
        noise = self._random.standard_normal((_PADDING_INDEX, DIMENSIONS), np.float32)
        self.embeddings[:_PADDING_INDEX] = EMBEDDING_NOISE * noise
        self._start_from_counts(texts, labels)
        dense_params = self.filters, self.biases, self.weights, self.intercept
        squared_grad_sums = [
            np.full(parameter.shape, 1e-6) for parameter in dense_params
        ]
        n_batches = -(-len(texts) // BATCH_SIZE)
        for _ in range(max(epochs, -(-MIN_STEPS // n_batches))):
            for batch in np.array_split(
                self._random.permutation(len(texts)), n_batches
            ):
                grads, rows, embedding_grads = self.gradients(
                    [texts[i] for i in batch], labels[batch]
                )
                for parameter, grad, squared_grad_sum in zip(
                    dense_params, grads, squared_grad_sums
                ):
                    if parameter is not self.intercept:
                        grad += WEIGHT_DECAY / len(texts) * parameter
                    squared_grad_sum += grad**2
                    parameter -= LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
                # Use plain SGD for embeddings: AdaGrad would overfit to words seen only once.
                for row in rows:
                    np.subtract.at(
                        self.embeddings, row, EMBEDDING_LEARNING_RATE * embedding_grads
                    )
                self.embeddings[_PADDING_INDEX] = 0
        # Quantize the parameters so that sums are exact and scores do not depend on batching.
        for parameter in (self.embeddings, *dense_params):
            parameter[:] = np.round(parameter * _GRID) / _GRID

    def gradients(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> tuple:
        """Return the mean loss's dense gradients, the embedding rows used, and their gradients."""
        rows = np.concatenate(texts, axis=1)
        offsets = lengths_to_offsets([t.shape[1] for t in texts])
        responses = np.split(self._responses(rows), offsets[1:-1], axis=1)
        max_positions = (
            np.stack([response.argmax(axis=1) for response in responses])
            + offsets[:-1, None]
        )
        used_rows = rows[:, max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)]
        windows = (
            self.embeddings[used_rows].sum(axis=0).reshape(*max_positions.shape, -1)
        )
        pooled = np.maximum((windows * self.filters).sum(axis=2) + self.biases, 0)

        errors = (sigmoid(pooled @ self.weights + self.intercept) - labels) / len(
            labels
        )
        response_grads = errors[:, None] * self.weights * (pooled > 0)
        filter_grads = np.einsum("tf,tfw->fw", response_grads, windows) * self._mask
        embedding_grads = (
            (response_grads[:, :, None] * self.filters)
            .reshape(-1, DIMENSIONS)
            .astype(np.float32)
        )
        dense_grads = (
            filter_grads,
            response_grads.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        )
        return dense_grads, used_rows.reshape(len(rows), -1), embedding_grads

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        """Return the (filters, windows) responses, masking windows that reach the next text."""
        vectors = self.embeddings.take(rows, axis=0).sum(axis=0)
        windows = sliding_window_view(vectors.ravel(), _MAX_FILTER_WIDTH * DIMENSIONS)[
            ::DIMENSIONS
        ]
        responses = self.filters @ np.ascontiguousarray(windows).T
        is_padding = rows[0] == _PADDING_INDEX
        responses[
            :, is_padding[: len(windows)] & ~is_padding[_MAX_FILTER_WIDTH - 1 :]
        ] = -np.inf
        responses[:, is_padding[: len(windows)] & ~is_padding[1 : len(windows) + 1]] = (
            -np.inf
        )
        return responses

    def _start_from_counts(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialise one embedding dimension from each bucket's association with label 1.

        Max pooling propagates gradients only to the words it selects, so a random initialisation
        would seldom find rare predictive words. With so many buckets, some correlate with a label
        by chance, so weak evidence is discounted.
        """
        counts = np.zeros((2, len(self.embeddings)))
        for text, label in zip(texts, labels):
            counts[label, text.ravel()] += 1
        priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
        expected = priors[:, None] * counts.sum(axis=0)
        log_lifts = np.log(
            np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
        )
        confidence = np.interp((counts * log_lifts).sum(axis=0), EVIDENCE_RANGE, (0, 1))
        purity = np.maximum(counts[1] - expected[1], 0) / (expected[0] + 1)
        self.embeddings[:_PADDING_INDEX, 0] = (4 * confidence * purity**2)[
            :_PADDING_INDEX
        ]
