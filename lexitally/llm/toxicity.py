"""Toxicity scoring with a text CNN and per-language threshold calibration."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lead,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from lexitally.llm.arrays import sigmoid, text_chunk_slices
from lexitally.llm.columns import unique_column_name, text_or_empty
from lexitally.llm.frames import hash_sample, numpy_columns, stored
from lexitally.llm.text_cnn import TextCnn, hash_words
from lexitally.operators.joins import broadcast_if_small, prefilter_by_keys

PORTION_BYTES = 1 << 20
DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 1000
CALIBRATION_FOLDS = 3


class TrainingSample:
    """A bounded, deduplicated, pseudo-random sample of whole labelled documents.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1). Other values and null ids are ignored, and a
            document with conflicting labels is treated as toxic.
        max_documents: Maximum number of documents in the sample.
        max_bytes: Maximum total text size of the sample.
    """

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_documents: int = 20_000,
        max_bytes: int = 48 << 20,
        epochs: int = 3,
    ):
        text = make_valid_utf8(text_or_empty()).alias("text")
        keyed_docs = documents.select(
            "doc_id", xxhash64("doc_id", text).alias("key"), text
        )
        sizes = keyed_docs.select("doc_id", "key", octet_length("text").alias("size"))
        labelled = (
            sizes.filter(col("size") <= max_bytes)
            .join(_clean_labels(labels), "doc_id")
            .distinct()
        )
        candidates = hash_sample(stored(labelled), "key", max_documents)
        candidates = candidates.filter(
            np.cumsum(candidates["size"].to_numpy()) <= max_bytes
        )
        sample_keys = broadcast(
            documents.sparkSession.createDataFrame(candidates.select(["key", "toxic"]))
        )
        sample = keyed_docs.join(sample_keys, "key").select(
            "key", "toxic", "text", _fold_id().alias("fold")
        )
        sample = sample.distinct().toArrow()
        self._texts = []
        self._epochs = epochs
        for chunk in sample["text"].chunks:
            for batch in text_chunk_slices(chunk, PORTION_BYTES):
                word_hashes, offsets = hash_words(chunk[batch])
                self._texts += np.split(word_hashes, offsets[1:-1], axis=1)
        keys, self._toxic, self._folds = numpy_columns(sample, "key", "toxic", "fold")
        self._order = np.argsort(keys)

    def train(self, holdout_fold: int = -1) -> TextCnn:
        """Train a model on the sample, optionally holding out one fold."""
        model = TextCnn()
        train_indices = self._order[self._folds[self._order] != holdout_fold]
        if len(train_indices):
            model.train(
                [self._texts[i] for i in train_indices],
                self._toxic[train_indices],
                self._epochs,
            )
        return model


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, **options: int
) -> TextCnn:
    """Train a model on a :class:`TrainingSample`. With no labels, every text scores 0.5."""
    return TrainingSample(documents, labels, **options).train()


def score_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] that depends only on the document's full text.

    Null and empty texts are scored as having no words. Duplicate rows get the same score.
    """
    return _add_scores(documents, [model], lit(0))


def score_out_of_fold(
    documents: DataFrame, labels: DataFrame, sample: TrainingSample
) -> DataFrame:
    """Add an out-of-fold ``score`` to labelled documents, from a model not trained on them.

    This lets every label be used for both final training and threshold calibration. Unlabelled
    documents are filtered out unless doing so would require a shuffle.
    """
    labelled = prefilter_by_keys(documents, _clean_labels(labels).select("doc_id"))
    return _add_scores(
        labelled, map(sample.train, range(CALIBRATION_FOLDS)), _fold_id()
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, language: Column, min_examples: int = 10
) -> DataFrame:
    """Find the ``threshold`` that maximizes ``f1`` over all labelled documents per ``language``.

    The scores should come from :func:`score_out_of_fold`. Ties go to the threshold closest to
    0.5. Null is treated as a separate language. Languages with fewer than ``min_examples``
    documents in either class are omitted.
    """
    score_bin, toxic = col("step"), col("toxic")
    histogram = (
        scored.select("doc_id", language.alias("language"), "score")
        .join(_clean_labels(labels), "doc_id")
        .groupBy("language", floor(col("score") * THRESHOLD_STEPS).alias("step"))
        .agg(F.sum(toxic).alias("toxic"), count("*").alias("all"))
    )
    language_window = Window.partitionBy("language")
    desc_window = language_window.orderBy(score_bin.desc())
    # All thresholds in (next lower score, current score] flag the same documents.
    lower_bound = lead(score_bin, default=-1).over(desc_window) + 1
    closest_to_default = least(
        greatest(lower_bound, lit(DEFAULT_THRESHOLD * THRESHOLD_STEPS)), score_bin
    )
    n_toxic = F.sum(toxic).over(language_window)
    n_flagged = F.sum("all").over(desc_window)
    candidates = histogram.select(
        "language",
        (2 * F.sum(toxic).over(desc_window) / (n_toxic + n_flagged)).alias("f1"),
        (closest_to_default / THRESHOLD_STEPS).alias("threshold"),
        least(n_toxic, F.sum("all").over(language_window) - n_toxic).alias("examples"),
    )
    best = F.max(
        struct("f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    )
    eligible = candidates.filter(col("examples") >= min_examples).groupBy("language")
    return stored(
        eligible.agg(best["threshold"].alias("threshold"), best["f1"].alias("f1"))
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame, language: Column) -> DataFrame:
    """Add the per-language ``threshold`` (default 0.5) and ``flagged`` for scores at or above it.

    ``calibrated`` is false where the language had too few labels and fell back to the default.
    """
    join_key = unique_column_name(scored, "language")
    threshold_col = unique_column_name(scored, "limit")
    lookup = thresholds.select(
        col("language").alias(join_key), col("threshold").alias(threshold_col)
    )
    joined = scored.join(
        broadcast_if_small(lookup), language.eqNullSafe(col(join_key)), "left"
    )
    threshold = coalesce(threshold_col, lit(DEFAULT_THRESHOLD))
    flagged = joined.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )
    return flagged.withColumn("calibrated", col(threshold_col).isNotNull()).drop(
        join_key, threshold_col
    )


def _add_scores(
    documents: DataFrame, models: Iterable[TextCnn], model_index: Column
) -> DataFrame:
    """Add a ``score`` to each row using the model selected by ``model_index``."""
    model_params = [
        vars(model) | {"embeddings": np.float16(model.embeddings)} for model in models
    ]
    broadcast_params = documents.sparkSession.sparkContext.broadcast(model_params)

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array, model_indices: pa.Array) -> pa.Array:
        logits, network = np.zeros(len(texts)), TextCnn()
        for index, params in enumerate(broadcast_params.value):
            vars(network).update(params, embeddings=np.float32(params["embeddings"]))
            for batch in text_chunk_slices(texts, PORTION_BYTES):
                if len(
                    rows := batch.start
                    + np.flatnonzero(model_indices[batch].to_numpy() == index)
                ):
                    logits[rows] = network.logits(*hash_words(texts.take(rows)))
        return pa.array(sigmoid(logits))

    return documents.withColumn(
        "score", predict_toxicity(make_valid_utf8(text_or_empty()), model_index)
    )


def _fold_id() -> Column:
    return pmod(xxhash64(col("doc_id").cast("long")), lit(CALIBRATION_FOLDS))


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid = labels.filter(col("toxic").isin(0, 1))
    return valid.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
