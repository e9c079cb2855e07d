"""A document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the labelled positives, and unlabelled text is a mixture of positives (high
quality) and negatives (low quality). Given the class prior, the negative-class loss can be
estimated without negative labels: it is the loss on all text minus the prior times the loss on
trusted text. Training minimises the non-negative PU risk (Kiryo et al., 2017). The prior itself
comes from best bin estimation on a preliminary model (Garg et al., 2021).

The model is a logistic regression with a weight for each hashed n-gram bucket and a piecewise
linear spline for each text statistic, with knots at corpus quantiles. One additional statistic is
learned: the surprisal of a text's byte pairs under their distribution in trusted text. Training
uses every document. The text is read once, and each Newton step computes fixed-size aggregates over
the materialised feature vectors.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, count, count_if, lit

from lexitally.llm.arrays import binary_array, sigmoid, utf8_bytes
from lexitally.llm.columns import text_or_empty
from lexitally.llm.frames import numpy_columns, stored
from lexitally.llm.text_features import (
    BYTE_PAIR_SLICE,
    STATISTICS,
    NUM_FEATURES,
    extract_features,
)
from lexitally.operators.joins import broadcast_if_small
from lexitally.operators.matrices import sum_over_batches
from lexitally.storage.scratch import workspace

MAX_LOCAL_DOCUMENTS = 20_000
RIDGE, MIN_RIDGE = 0.1, 1e-5
NGRAM_SCALE = 0.5
CONFIDENCE = 0.9
TOLERANCE = 1e-5
SCORE_BINS = 1024

# Low-quality text is a minority found in the tails of a statistic, so the knots are densest there.
KNOT_QUANTILES = (0.01, 0.04, 0.16, 0.5, 0.84, 0.92, 0.96, 0.98, 0.995)

_N_CURVES = len(STATISTICS) + 1
_N_WEIGHTS = _N_CURVES * (len(KNOT_QUANTILES) - 1) + NUM_FEATURES - len(STATISTICS) + 1
_N_FLOAT16_VALUES = 1 << 15


@dataclass(frozen=True)
class Basis:
    """The basis expansion that maps text features to model inputs.

    Attributes:
        surprises: The surprisal (negative log probability) of each byte-pair bucket in trusted text.
        knots: For each statistic, its values at the ``KNOT_QUANTILES``.
    """

    surprises: np.ndarray
    knots: np.ndarray

    def design(self, values: np.ndarray) -> np.ndarray:
        """Build the design matrix: median-centred ramps between knots, n-grams and an intercept."""

        def compute_ramps(statistics: np.ndarray) -> np.ndarray:
            knot_offsets = statistics[..., None] - self.knots[:, :-1]
            return (np.clip(knot_offsets, 0, widths) * slopes).reshape(
                len(statistics), slopes.size
            )

        widths = np.diff(self.knots)
        medians = self.knots[None, :, KNOT_QUANTILES.index(0.5)]
        # Narrow ramps get a smaller height, so the ridge penalty stops splines from fitting noise.
        scales = np.sqrt(widths * widths.sum(axis=1, keepdims=True))
        slopes = np.divide(1, scales, out=np.zeros_like(widths), where=widths > 0)
        spline_features = compute_ramps(
            _statistics(values, self.surprises)
        ) - compute_ramps(medians)
        ngrams = NGRAM_SCALE * values[:, len(STATISTICS) :].astype(np.float32)
        return np.hstack([spline_features, ngrams, np.ones_like(ngrams[:, :1])])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier.

    Attributes:
        weights: One coefficient per column of the design matrix.
        prior: The estimated fraction of high-quality documents in the corpus.
    """

    basis: Basis
    weights: np.ndarray
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            terms = self.basis.design(extract_features(texts)) * self.weights
            return pa.array(sigmoid(terms.sum(axis=1)))

        return quality(coalesce(text, lit("")))


def fit_quality_model(
    documents: DataFrame, trusted: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a classifier using all documents as unlabelled data and the trusted ones as positives.

    Every row of ``documents`` is used, including duplicates and rows with a null id or text. If
    there are no trusted documents, training is skipped and every text scores 0.5.

    Args:
        trusted: The ``doc_id`` of a random sample of the high-quality documents. Null, duplicate
            and unknown ids are ignored.
        prior: The fraction of high-quality documents, if known.
    """
    with workspace(documents.sparkSession):
        return fit_examples(Examples(documents, trusted), prior)


class Examples:
    """The feature vectors of all documents, each with a ``trusted`` flag.

    Datasets of up to ``MAX_LOCAL_DOCUMENTS`` rows are collected to the driver to avoid running a
    Spark job for every aggregation.
    """

    def __init__(self, documents: DataFrame, trusted: DataFrame):
        @arrow_udf("binary")
        def encode_features(texts: pa.Array) -> pa.Array:
            return binary_array(
                extract_features(texts).ravel(),
                np.arange(len(texts) + 1) * NUM_FEATURES,
            )

        labels = broadcast_if_small(
            trusted.select("doc_id", lit(True).alias("mark")).distinct()
        )
        features = documents.select(
            "doc_id", encode_features(text_or_empty()).alias("values")
        )
        joined = features.join(labels, "doc_id", "left")
        self._rows = stored(
            joined.select("values", col("mark").isNotNull().alias("trusted"))
        )
        self.n_all, self.n_trusted = self._rows.agg(
            count("*"), count_if("trusted")
        ).first()
        self._local = None
        if 0 < self.n_all <= MAX_LOCAL_DOCUMENTS:
            table = self._rows.orderBy(self._rows.columns).toArrow()
            self._local = _unpack_batch(pa.concat_batches(table.to_batches()))

    def sum(
        self, summarize: Callable[..., np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply ``summarize`` to each batch of features and trusted flags, and sum the results."""
        if self._local:
            return summarize(*self._local)
        return sum_over_batches(
            self._rows, lambda batch: summarize(*_unpack_batch(batch)), shape
        )


def fit_examples(examples: Examples, prior: float | None = None) -> QualityModel:
    """Learn the basis, estimate the prior unless it is given, and minimise the risk."""
    n_trusted = examples.n_trusted
    if not n_trusted:
        zero_basis = Basis(
            np.zeros(NUM_FEATURES)[BYTE_PAIR_SLICE],
            np.zeros((_N_CURVES, len(KNOT_QUANTILES))),
        )
        return QualityModel(
            zero_basis, np.zeros(_N_WEIGHTS), 0.5 if prior is None else prior
        )
    basis = _learn_basis(examples)
    training_prior = prior
    if prior is None:
        prior = _estimate_prior(examples, basis)
        # Shrink the prior: too high leaves false positives unpenalised, too low only dampens scores.
        training_prior = prior * max(1 - _dkw_margin(examples), 0.9)
    risk = Risk(
        basis,
        training_prior / n_trusted,
        training_prior / n_trusted,
        1 / examples.n_all,
    )
    weights = _minimise(risk, examples.sum, max(RIDGE / n_trusted, MIN_RIDGE))
    return QualityModel(basis, weights, prior)


@dataclass(frozen=True)
class Risk:
    """The sum of the positive- and negative-class logistic losses, with the latter clamped at 0.

    Attributes:
        as_good: The weight of each trusted document in the positive-class loss.
        not_bad: The weight subtracted for each trusted document in the negative-class loss.
        as_bad: The weight of every document in the negative-class loss.
    """

    basis: Basis
    as_good: float
    not_bad: float
    as_bad: float

    def sums(
        self,
        weights: np.ndarray,
        multiplier: float,
        values: np.ndarray,
        is_trusted: np.ndarray,
    ) -> np.ndarray:
        """Return a row of gradient and value per loss, then the Hessian at this ``multiplier``."""
        design = self.basis.design(values)
        logits = (design @ weights.astype(np.float32)).astype(float)
        pos_weights = self.as_good * is_trusted
        neg_weights = self.as_bad - self.not_bad * is_trusted
        probs = sigmoid(logits)
        sums = np.zeros((_N_WEIGHTS + 2, _N_WEIGHTS + 1))
        sums[:2, -1] = pos_weights @ np.logaddexp(
            0, -logits
        ), neg_weights @ np.logaddexp(0, logits)
        sums[:2, :-1] = (
            np.float32([pos_weights * (probs - 1), neg_weights * probs]) @ design
        )
        design *= np.sqrt(
            (pos_weights + multiplier * neg_weights) * probs * (1 - probs)
        )[:, None]
        sums[2:, :-1] = design.T @ design
        return sums


def _minimise(risk: Risk, aggregate: Callable, ridge: float) -> np.ndarray:
    """Minimise the risk plus a ridge penalty using Newton's method with backtracking line search.

    The risk is convex, but not differentiable where the negative-class loss is zero. Each step
    weights that loss by the multiplier, clipped to [0, 1], that would bring it exactly to zero.
    """

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = aggregate(
            partial(risk.sums, weights, multiplier), (_N_WEIGHTS + 2, _N_WEIGHTS + 1)
        )
        return sums[0, -1] + max(sums[1, -1], 0) + ridge * weights @ weights / 2, sums

    weights, multiplier = np.zeros(_N_WEIGHTS), 1.0
    objective, sums = evaluate(weights)
    while True:
        gradients = sums[:2, :-1] + np.outer([ridge, 0], weights)
        neg_loss = sums[1, -1]
        directions = np.linalg.solve(
            sums[2:, :-1] + ridge * np.eye(_N_WEIGHTS), gradients.T
        )
        neg_decreases = gradients[1] @ directions
        multiplier = (
            float(np.clip((neg_loss - neg_decreases[0]) / neg_decreases[1], 0, 1))
            if neg_decreases[1] > 0
            else 0.0
        )
        step = directions @ [1, multiplier]
        expected_decrease = (
            gradients[0] @ step
            + max(neg_loss, 0)
            - max(neg_loss - gradients[1] @ step, 0)
        )
        while expected_decrease > TOLERANCE:
            if (trial := evaluate(weights - step))[
                0
            ] <= objective - expected_decrease / 10:
                break
            step = step / 2
            expected_decrease = expected_decrease / 2
        else:
            return weights
        weights, (objective, sums) = weights - step, trial


def _learn_basis(examples: Examples) -> Basis:
    """Fit the surprisals and knots. Knots are exact quantiles from a full float16 histogram."""

    def sum_trusted_frequencies(
        values: np.ndarray, is_trusted: np.ndarray
    ) -> np.ndarray:
        return np.square(values[is_trusted], dtype=float).sum(axis=0)

    def build_histograms(values: np.ndarray, _: np.ndarray) -> np.ndarray:
        bit_patterns = _statistics(values, surprisals).view(np.uint16)
        return np.stack(
            [
                np.bincount(column, minlength=_N_FLOAT16_VALUES)
                for column in bit_patterns.T
            ]
        )

    frequencies = examples.sum(sum_trusted_frequencies, (NUM_FEATURES,))[
        BYTE_PAIR_SLICE
    ]
    surprisals = np.float32(
        np.log((frequencies.sum() + 1) / (frequencies + 1 / len(frequencies)))
    )
    histograms = examples.sum(build_histograms, (_N_CURVES, _N_FLOAT16_VALUES))
    ranks = np.multiply(KNOT_QUANTILES, examples.n_all)
    bit_patterns = [
        np.searchsorted(cum_counts, ranks) for cum_counts in histograms.cumsum(axis=1)
    ]
    return Basis(
        surprisals, np.uint16(bit_patterns).view(np.float16).astype(np.float32)
    )


def _statistics(values: np.ndarray, surprisals: np.ndarray) -> np.ndarray:
    mean_surprisal = (
        np.square(values[:, BYTE_PAIR_SLICE], dtype=np.float32) * surprisals
    ).sum(axis=1)
    return np.hstack(
        [values[:, : len(STATISTICS)], mean_surprisal[:, None]], dtype=np.float16
    )


def _estimate_prior(examples: Examples, basis: Basis) -> float:
    """Estimate the class prior by best bin estimation with two-fold cross-fitting.

    In a top score range that contains only positives, the fraction of all documents is ``prior``
    times the fraction of trusted documents. A model overestimates the scores of the trusted
    documents it was trained on, so each fold is scored by the model fitted on the other.
    """

    def build_score_histograms(
        weights: np.ndarray, values: np.ndarray, is_trusted: np.ndarray
    ) -> np.ndarray:
        bins = (sigmoid(-basis.design(values) @ weights) * (SCORE_BINS - 1)).astype(int)
        return np.stack(
            [
                np.bincount(subset, minlength=SCORE_BINS)
                for subset in (bins[is_trusted], bins)
            ]
        )

    trusted_vs_all_risk = Risk(basis, 2 / examples.n_trusted, 0.0, 2 / examples.n_all)
    fold_aggregators = [partial(_sum_over_fold, examples, fold) for fold in range(2)]
    tail_counts = 0
    for aggregate_train, aggregate_holdout in (
        fold_aggregators,
        fold_aggregators[::-1],
    ):
        weights = _minimise(
            trusted_vs_all_risk, aggregate_train, 2 / examples.n_trusted
        )
        tail_counts += aggregate_holdout(
            partial(build_score_histograms, weights), (2, SCORE_BINS)
        ).cumsum(axis=1)
    trusted_tail, unlabelled_tail = tail_counts / tail_counts[:, -1:]
    best_bin = np.argmax(trusted_tail / (unlabelled_tail + _dkw_margin(examples)))
    return float(min(1, unlabelled_tail[best_bin] / trusted_tail[best_bin]))


def _sum_over_fold(
    examples: Examples, half: int, summarize: Callable, shape: tuple
) -> np.ndarray:
    def summarize_fold(values: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
        in_fold = values.view(np.uint16).sum(axis=1) % 2 == half
        return summarize(values[in_fold], is_trusted[in_fold])

    return examples.sum(summarize_fold, shape)


def _dkw_margin(examples: Examples) -> float:
    """Return the combined Dvoretzky-Kiefer-Wolfowitz error bound on both samples' tail fractions."""
    coefficient = math.sqrt(math.log(4 / (1 - CONFIDENCE)) / 2)
    return coefficient / math.sqrt(examples.n_trusted) + coefficient / math.sqrt(
        examples.n_all
    )


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = utf8_bytes(batch["values"])[0].view(np.float16).reshape(-1, NUM_FEATURES)
    return values, *numpy_columns(batch, "trusted")
