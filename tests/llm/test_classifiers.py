"""Tests for the quality and toxicity classifiers, including evaluation on held-out documents."""

import math
import random
import re
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lexitally.llm import quality_classifier, queries, text_cnn, toxicity
from lexitally.llm.quality_classifier import fit_quality_model
from lexitally.llm.text_cnn import TextCnn, hash_words
from lexitally.llm.text_features import extract_features
from tests.llm.samples import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    write_tables,
)

JOBS = [
    (queries.quality_scores, "quality", 0.3),
    (queries.toxicity_scores, "toxic", 0.5),
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_toxic_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_held_out_accuracy(spark, sample_tables, job, label, threshold):
    tables_dir = Path(sample_tables).with_name("sf0.1")
    scored = job(spark, str(tables_dir)).toArrow().to_pandas()
    assert len(scored) == pq.read_metadata(tables_dir / "documents.parquet").num_rows
    assert (scored.held_out == scored.doc_id.map(is_held_out)).all()
    assert (scored.predicted == (scored.score >= threshold)).all()
    held_out = scored[scored.held_out].merge(
        pq.read_table(tables_dir / "labels.parquet").to_pandas()
    )
    is_correct = held_out.predicted == held_out[label]
    # About 10% of the documents labelled toxic contain no abusive word, which limits recall.
    assert (
        is_correct.mean() > 0.97
        and is_correct.groupby(held_out[label]).mean().min() > 0.8
    )
    if label == "toxic":
        assert (
            scored.calibrated.all()
            and (held_out.flagged == held_out.toxic).mean() > 0.97
        )


@pytest.mark.parametrize("job", [job for job, *_ in JOBS])
def test_scores_ignore_held_out_labels_language_and_source(
    spark, tmp_path_factory, job
):
    texts = make_edge_case_rows() + [
        (n, (prose if n % 4 else junk)(n, 40)) for n in range(100, 200)
    ]

    def compute_scores(flip_labels, lang, source):
        labels = [
            (n, *[int(n % 4 > 0) ^ (flip_labels and is_held_out(n))] * 2)
            for n in range(100, 200)
        ]
        labels += [(None, 1, 1), (3, None, None), labels[0]]
        rows = [(*row, lang, source) for row in texts]
        tables_dir = write_tables(tmp_path_factory.mktemp("tables"), rows, labels)
        return collect_sorted_rows(job(spark, tables_dir), "doc_id", "score")

    baseline = compute_scores(False, "en", "web")
    assert baseline == compute_scores(True, None, None)
    assert len(baseline) == len(texts) and all(0 <= score <= 1 for _, score in baseline)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    labels_df = make_toxic_labels(spark, [])
    quality_score = fit_quality_model(docs_df, labels_df).score(col("text"))
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity_model(docs_df, labels_df)
    )
    assert collect_sorted_rows(scored_df, "score", quality_score) == [(0.5, 0.5)] * len(
        rows
    )


@pytest.mark.parametrize("share", [0.3, 0.8, 1.0])
def test_estimates_prior_and_detects_low_quality_text_from_positive_labels(
    spark, share
):
    rng = random.Random(0)
    n_positive = int(3000 * share)
    rows = [
        (n, (prose if n < n_positive else junk)(n, rng.randint(20, 90)))
        for n in range(3000)
    ]
    docs_df = documents(spark, rows)
    model = fit_quality_model(
        docs_df, docs_df.where(f"doc_id < {n_positive} AND doc_id % 2 = 0")
    )
    assert model.prior == pytest.approx(share, abs=0.03)
    scores = collect_sorted_rows(docs_df, "doc_id", model.score(col("text")))
    assert np.mean([(score >= 0.3) == (n < n_positive) for n, score in scores]) > 0.99


def test_rejects_random_letter_text(spark):
    rng = random.Random(0)
    texts = [prose(n, rng.randint(40, 120)) for n in range(3400)]
    # Synthetic gibberish: randomise letters in every tenth text, keeping lengths and punctuation.
    for n in range(0, len(texts), 10):
        texts[n] = re.sub(
            "[a-z]", lambda _: rng.choice(string.ascii_lowercase), texts[n]
        )
    docs_df = documents(spark, enumerate(texts))
    train_df = docs_df.where("doc_id < 3000")
    test_df = docs_df.where("doc_id >= 3000")
    model = fit_quality_model(train_df, train_df.where("doc_id % 2 = 1"))
    scores = collect_sorted_rows(test_df, "doc_id", model.score(col("text")))
    assert np.mean([(score >= 0.3) == (n % 10 > 0) for n, score in scores]) > 0.99


@pytest.mark.parametrize(("prior", "collected"), [(0.6, 1000), (0.9, 1000), (0.9, 0)])
def test_weights_minimise_reference_non_negative_pu_risk(
    spark, monkeypatch, prior, collected
):
    monkeypatch.setattr(quality_classifier, "MAX_LOCAL_DOCUMENTS", collected)
    texts = [(prose if n % 4 else junk)(n, 40) for n in range(200)]
    docs_df = documents(spark, enumerate(texts))
    model = fit_quality_model(docs_df, docs_df.where("doc_id % 2 = 1"), prior)
    design_matrix = model.basis.design(extract_features(pa.array(texts)))

    def mean_loss(logits, label):
        return sum(math.log1p(math.exp(-label * logit)) for logit in logits) / len(
            logits
        )

    def compute_risk(weights):
        logits = design_matrix @ weights
        negative_class_risk = mean_loss(logits, -1) - prior * mean_loss(
            logits[1::2], -1
        )
        penalty = quality_classifier.RIDGE / len(texts[1::2]) * sum(weights**2) / 2
        return (
            prior * mean_loss(logits[1::2], 1) + max(0, negative_class_risk) + penalty
        )

    directions = np.vstack(
        [design_matrix, np.eye(design_matrix.shape[1]), model.weights]
    )
    perturbed = (
        model.weights + step * d
        for step in (-0.1, -0.01, 0.01, 0.1)
        for d in directions
    )
    assert compute_risk(model.weights) < min(map(compute_risk, perturbed)) + 1e-4


def test_out_of_fold_scores_ignore_their_own_label(spark):
    docs_df = documents(spark, [(n, prose(n, 20)) for n in range(60)])

    def compute_scores(first_label):
        labels_df = make_toxic_labels(
            spark, [(0, first_label), *((n, n % 2) for n in range(1, 50))]
        )
        scored_df = toxicity.score_out_of_fold(
            docs_df, labels_df, toxicity.TrainingSample(docs_df, labels_df)
        )
        return dict(collect_sorted_rows(scored_df, "doc_id", "score"))

    before = compute_scores(0)
    after = compute_scores(1)
    assert set(before) == set(range(50)) and before[0] == after[0] and before != after


def test_wide_filters_detect_word_order_in_long_text(spark):
    # Synthetic toxic phrase: two nonsense words that are toxic in one order only.
    phrases = ["blarg zonk", "zonk blarg"]
    rows = [(n, f"{prose(n, 9)} {phrases[n % 2]} {prose(-n, 9)}") for n in range(1500)]
    labels_df = make_toxic_labels(spark, [(n, n % 2) for n, _ in rows])
    model = toxicity.fit_toxicity_model(
        documents(spark, rows), labels_df, max_documents=1200
    )
    test_rows = [
        (n, f"{prose('long', 20_000)} {phrases[n]} {prose('end', 9)}") for n in range(2)
    ]
    scored_df = toxicity.score_toxicity(documents(spark, test_rows), model)
    scores = dict(collect_sorted_rows(scored_df, "doc_id", "score"))
    assert scores[0] < 0.5 < scores[1]


def make_random_network():
    network, rng = TextCnn(), np.random.default_rng(0)
    network.embeddings[:-1] = rng.normal(size=network.embeddings[:-1].shape)
    network.weights[:] = rng.normal(0, 0.1, len(network.weights))
    return network


@pytest.mark.parametrize("text", ["", "one", "two words", prose(3, 30)])
def test_forward_pass_matches_reference_implementation(text):
    network, (indices, offsets) = make_random_network(), hash_words(pa.array([text]))
    vectors = [sum(network.embeddings[index] for index in word) for word in indices.T]
    widths = np.repeat(text_cnn.FILTER_WIDTHS, text_cnn.FILTERS_PER_WIDTH)
    logit = network.intercept[0]
    for width, kernel, bias, weight in zip(
        widths, network.filters, network.biases, network.weights
    ):
        kernel, starts = kernel.reshape(-1, text_cnn.DIMENSIONS), range(
            len(text.split()) + 1
        )
        feature_map = [
            sum(kernel[n] @ vectors[start + n] for n in range(width))
            for start in starts
        ]
        logit += weight * max(max(feature_map) + bias, 0)
    assert network.logits(indices, offsets) == pytest.approx([logit], abs=1e-4)


def test_batched_logits_match_unbatched_logits(monkeypatch):
    network = make_random_network()
    texts = ["", "one", prose(1, 50), "", "two words", prose(2, 7)]
    unbatched = [network.logits(*hash_words(pa.array([text])))[0] for text in texts]
    monkeypatch.setattr(text_cnn, "WINDOWS_AT_ONCE", 5)
    assert network.logits(*hash_words(pa.array(texts))) == pytest.approx(
        unbatched, abs=1e-5
    )


def test_gradients_match_finite_differences():
    network = make_random_network()
    labels = np.array([0, 1])
    indices, offsets = hash_words(pa.array([prose(1, 12), prose(2, 5)]))
    gradients, *_ = network.gradients(np.split(indices, offsets[1:-1], axis=1), labels)

    def compute_loss():
        return np.logaddexp(
            0, (1 - 2 * labels) * network.logits(indices, offsets)
        ).mean()

    for parameter, gradient in zip(
        (network.filters, network.biases, network.weights), gradients
    ):
        parameter.flat[-1] -= 1e-3
        loss_minus = compute_loss()
        parameter.flat[-1] += 2e-3
        numerical_gradient = (compute_loss() - loss_minus) / 2e-3
        parameter.flat[-1] -= 1e-3
        assert numerical_gradient == pytest.approx(
            gradient.flat[-1], rel=0.05, abs=1e-3
        )


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"low": (0.05, 0.25), "high": (0.75, 0.95), None: (0.1, 0.9)}
    rows = [
        (lang, scores[n % 2])
        for lang, scores in scores_by_lang.items()
        for n in range(30)
    ]
    rows = [(n, *row) for n, row in enumerate([*rows, ("rare", 0.1), ("rare", 0.2)])]
    scored_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, lang string, score double")
    )
    labels_df = make_toxic_labels(spark, [(n, n % 2) for n, *_ in rows])
    thresholds = toxicity.calibrate_thresholds(scored_df, labels_df, col("lang"))
    results = toxicity.flag_toxic(scored_df, thresholds, col("lang")).collect()
    expected = {"low": 0.25, "high": 0.751, None: 0.5, "rare": 0.5}
    assert {row.lang: row.threshold for row in results} == expected
    assert all(
        row.flagged == (row.doc_id % 2 == 1 and row.lang != "rare") for row in results
    )
