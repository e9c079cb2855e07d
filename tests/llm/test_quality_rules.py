"""Tests for quality metrics against a Python reference, and the cutoffs' false rejection bound."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from lexitally.llm import queries
from lexitally.llm.quality_rules import (
    METRIC_COLUMNS,
    apply_cutoffs,
    calibrate_cutoffs,
    max_rejections,
    add_quality_metrics,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    junk,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_quality_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_quality_verdicts_query_matches_brute_force(spark, sample_tables, sample_texts):
    result_df = queries.quality_verdicts(spark, sample_tables)
    expected = sort_rows((n, *brute_force(text)) for n, text in sample_texts.items())
    assert (
        collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS, "base_failed")
        == expected
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_applies_only_base_rule_to_unlabelled_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (50, "a a a a"),
        (51, "x\nx\n x\n\n \n \nx\r"),
        (52, "a b c d a b c"),
    ]
    metrics_df = add_quality_metrics(with_conflicting_columns(documents(spark, rows)))
    stratum = col("stratum")
    result_df = apply_cutoffs(
        metrics_df,
        calibrate_cutoffs(metrics_df, make_quality_labels(spark, []), stratum),
        stratum,
    )
    expected = [
        (n, *brute_force(text), not brute_force(text)[-1], "own") for n, text in rows
    ]
    actual = collect_sorted_rows(
        result_df, "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "counts"
    )
    assert actual == sort_rows(expected)
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_input(spark):
    metrics_df = add_quality_metrics(documents(spark, []))
    stratum = lit("all")
    cutoffs_df = calibrate_cutoffs(
        metrics_df, make_quality_labels(spark, [(1, 1)]), stratum
    )
    assert apply_cutoffs(metrics_df, cutoffs_df, stratum).collect() == []


@pytest.mark.parametrize("trials", [1, 89, 90, 500, 20_000])
def test_max_rejections_matches_exact_binomial_bound(spark, trials):
    terms = (comb(trials, k) * 19 ** (trials - k) for k in range(trials // 20 + 1))
    limit = Fraction(20**trials, 100)
    expected = sum(tail <= limit for tail in accumulate(terms)) - 1
    assert (
        spark.range(1).select(max_rejections(lit(trials), 0.05, 0.01)).first()[0]
        == expected
    )


def test_relaxes_cutoffs_for_stratum_with_excess_false_rejections(spark):
    good_rows = [(n, prose(n, 60), "plain" if n % 2 else None) for n in range(800)]
    # High-quality documents in this stratum have a high symbol ratio, like source code.
    good_rows += [
        (n, prose(n, 60).replace(" ", "### "), "code") for n in range(800, 1000)
    ]
    good_rows += [(n, prose(n, 60), "rare") for n in range(1000, 1020)]
    bad_rows = [
        (n, junk(3 * n, 60), "plain" if n % 2 else None) for n in range(2000, 2600)
    ]
    labels = [(n, int(n < 2000)) for n, *_ in good_rows + bad_rows] + [
        (0, 1),
        (1, None),
        (None, 0),
    ]
    metrics_df = add_quality_metrics(
        documents(spark, good_rows + bad_rows, ", kind string")
    ).cache()

    cutoffs_df = calibrate_cutoffs(
        metrics_df, make_quality_labels(spark, labels), col("kind")
    )
    cutoffs_by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert set(cutoffs_by_stratum) == {"plain", None, "code"}
    assert (
        cutoffs_by_stratum["plain"].step
        == cutoffs_by_stratum[None].step
        == 0
        < cutoffs_by_stratum["code"].step
    )
    assert all(
        row.n_rejected <= row.max_rejected for row in cutoffs_by_stratum.values()
    )
    accepted_rows = (
        apply_cutoffs(metrics_df, cutoffs_df, col("kind")).filter("kept").collect()
    )
    assert all(row.doc_id < 2000 for row in accepted_rows)
    accepted_counts = Counter(row.kind for row in accepted_rows)
    assert all(
        accepted_counts[stratum] >= 0.95 * n
        for stratum, n in Counter(row[2] for row in good_rows).items()
    )


def reference_grades(row):
    ratios = [
        (row.n_symbols, row.word_chars),
        (row.n_capitals, row.word_chars),
        (row.n_dup_lines, row.n_lines),
        (row.n_repeat_words, row.n_words),
        (row.n_words, row.word_chars),
        (row.word_chars - row.n_words, row.word_chars),
    ]
    return [int(numerator / denominator * 1000) for numerator, denominator in ratios]


def reference_calibration(rows, labels):
    """Return the accepted document IDs by trying every relaxation step for each stratum."""
    scores = {row.doc_id: reference_grades(row) for row in rows if not row.base_failed}
    labelled_rows = [
        row for row in rows if row.doc_id in scores and row.doc_id in labels
    ]
    train_ids = [row.doc_id for row in labelled_rows if row.proposes]
    initial_cutoffs = []
    for rule in range(6):
        distinct_scores = sorted({scores[n][rule] for n in train_ids})
        candidates = [
            (
                sum(1 - 2 * labels[n] for n in train_ids if scores[n][rule] > low),
                (low + high) // 2,
            )
            for low, high in pairwise(distinct_scores)
        ]
        initial_cutoffs.append(max([(0, 1000), *candidates])[1])

    def passes_cutoffs(doc_id, step):
        return all(
            score <= cutoff + step * (1000 - cutoff) // 100
            for score, cutoff in zip(scores[doc_id], initial_cutoffs)
        )

    holdout = [row for row in labelled_rows if not row.proposes and labels[row.doc_id]]
    steps = {}
    for stratum, n in (stratum_sizes := Counter(row.kind for row in holdout)).items():
        binomial_cdf = list(
            accumulate(comb(n, k) * 0.05**k * 0.95 ** (n - k) for k in range(n + 1))
        )
        for step in reversed(range(101)):
            n_rejected = sum(
                not passes_cutoffs(row.doc_id, step)
                for row in holdout
                if row.kind == stratum
            )
            if binomial_cdf[n_rejected] <= 0.05 / len(stratum_sizes):
                steps[stratum] = step
    scored_rows = (row for row in rows if row.doc_id in scores)
    return {
        row.doc_id
        for row in scored_rows
        if passes_cutoffs(row.doc_id, steps.get(row.kind, 100))
    }


def test_accepted_documents_match_reference_calibration(spark):
    rng = random.Random(0)
    rows = []
    labels = {n: int(n % 3 > 0) for n in range(900)}
    for n in range(1000):
        stratum = rng.choices(["plain", None, "rare"], [12, 7, 1])[0]
        n_symbols = int(rng.expovariate(1 / (3 if stratum else 9))) + (
            0 if n % 3 else 15
        )
        rows.append(
            (n, prose(n, rng.randint(45, 90)).replace(" ", "# ", n_symbols), stratum)
        )
    metrics_df = add_quality_metrics(documents(spark, rows, ", kind string")).cache()
    stratum = col("kind")
    cutoffs_df = calibrate_cutoffs(
        metrics_df, make_quality_labels(spark, list(labels.items())), stratum
    )
    is_train = xxhash64("doc_id") % 4 == 0
    result_rows = (
        apply_cutoffs(metrics_df, cutoffs_df, stratum)
        .withColumn("proposes", is_train)
        .collect()
    )
    assert len({row.step for row in cutoffs_df.collect()}) == 2
    assert {row.doc_id for row in result_rows if row.kept} == reference_calibration(
        result_rows, labels
    )
