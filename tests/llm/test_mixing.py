"""Tests for raking (iterative proportional fitting) and sampling to target weights."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, length

from lexitally.llm import mixing, queries, topics
from lexitally.llm.mixing import SubsetWeights, UnreachableTargetWarning, mix
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 0.3, 1: 0.7},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de"], [4 if source == "web" else 1, 1])[0]
        rows.append((doc_id, "", source, lang, rng.randrange(2), rng.randint(1, 50)))
    return documents(
        spark, rows, ", source string, lang string, topic int, tokens long"
    ).cache()


def run_mix(corpus, targets=TARGETS, **kwargs):
    margins = [(col(name), target) for name, target in targets.items()]
    return mix(corpus, margins, col("tokens"), rate_column="rate", **kwargs)


def test_expected_and_sampled_tokens_match_marginal_targets(corpus):
    rows = corpus.collect()
    sampled_rows = run_mix(corpus, budget=0.2).collect()
    token_budget = 0.2 * sum(row.tokens for row in rows)
    rates = {row[2:5]: row.rate for row in sampled_rows}
    assert len({row.doc_id for row in sampled_rows}) == len(sampled_rows)
    assert not any(row.source == "spam" for row in sampled_rows)
    for name, weights in TARGETS.items():
        for value, weight in weights.items():
            target = token_budget * weight / sum(weights.values())
            expected = sum(
                r.tokens * rates.get(r[2:5], 0) for r in rows if r[name] == value
            )
            assert expected == pytest.approx(target, rel=1e-4)
            sampled_tokens = sum(
                row.tokens for row in sampled_rows if row[name] == value
            )
            assert sampled_tokens == pytest.approx(target, rel=0.1)


def test_distributed_and_local_raking_sample_same_documents(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "TOLERANCE", 1e-2)
    targets = {"source": 0.5, "lang": TARGETS["lang"]}
    local_sample = collect_sorted_rows(run_mix(corpus, targets, budget=0.2), "doc_id")
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", 0)
    assert (
        collect_sorted_rows(
            run_mix(corpus.repartition(5), targets, budget=0.2), "doc_id"
        )
        == local_sample
    )


def test_rates_above_one_oversample_documents(corpus):
    copy_counts = Counter(
        collect_sorted_rows(
            run_mix(corpus, budget=1.5, max_repeats=10), "doc_id", "rate"
        )
    )
    assert max(copy_counts.values()) > 2
    assert all(abs(count - rate) < 1 for (_, rate), count in copy_counts.items())


def test_warns_on_unreachable_targets(corpus):
    with pytest.warns(UnreachableTargetWarning):
        sampled_df = run_mix(corpus, budget=0.8)
    assert max(row.rate for row in sampled_df.collect()) == 1


def test_proportional_sampling_at_full_budget_keeps_all_edge_case_rows(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    sampled_df = mix(df, [(col("doc_id") % 3, 1.0)], length("text"), budget=1)
    assert sampled_df.columns == df.columns
    assert collect_sorted_rows(sampled_df, "doc_id", "text", "rate") == sort_rows(
        (*r, "own") for r in make_edge_case_rows()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, rows):
    sampled_df = mix(
        documents(spark, rows), [(col("doc_id"), 0.5)], length("text"), budget=1
    )
    assert collect_sorted_rows(sampled_df) == rows


def test_subset_weights_preserve_share_of_unlisted_values(corpus):
    sampled_df = run_mix(
        corpus,
        {"source": SubsetWeights({"web": 1, "books": 1, "absent": 9})},
        budget=0.2,
    )
    rates = dict(collect_sorted_rows(sampled_df, "source", "rate"))
    tokens = dict(corpus.groupBy("source").sum("tokens").collect())
    assert [rates[None], rates["spam"]] == pytest.approx([0.2, 0.2])
    assert rates["web"] * tokens["web"] == pytest.approx(
        rates["books"] * tokens["books"]
    )


def compute_marginal_totals(cells, margin):
    totals = Counter()
    for cell, tokens in cells.items():
        totals[cell[margin]] += tokens
    return totals


def reference_raking(cells, targets, budget):
    rates = dict.fromkeys(cells, budget)
    for _ in range(500):
        for margin, target in enumerate(targets):
            totals = compute_marginal_totals(
                {cell: cells[cell] * rates[cell] for cell in cells}, margin
            )
            rates = {
                c: min(1, r * target[c[margin]] / totals[c[margin]])
                for c, r in rates.items()
            }
    return rates


@pytest.mark.filterwarnings("error::lexitally.llm.mixing.UnreachableTargetWarning")
def test_source_mixture_query_meets_token_targets(
    spark, sample_tables, word_ids, monkeypatch
):
    input_rows = []

    def mix_spy(df, *args, **kwargs):
        input_rows.extend(df.collect())
        return mix(df, *args, **kwargs)

    monkeypatch.setattr(mixing, "mix", mix_spy)
    sampled_rows = queries.source_mixture(spark, sample_tables).collect()
    cells, lang_topic_tokens = Counter(), Counter()
    for row in input_rows:
        assert row.n_tokens == len(word_ids(row.text))
        cells[row.lang, row.topic, row.source] += row.n_tokens
        lang_topic_tokens[row.lang, row.topic] += row.n_tokens

    token_budget = queries.MIX_BUDGET * cells.total()
    lang_targets, source_targets = (
        {
            value: token_budget * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        for weights in (queries.LANGUAGE_WEIGHTS, queries.SOURCE_WEIGHTS)
    )
    max_topic_tokens = {
        lang: tokens for (lang, _), tokens in reversed(lang_topic_tokens.most_common())
    }
    lang_topic_tokens = {
        p: min(math.sqrt(n * max_topic_tokens[p[0]]), 1.6 * n)
        for p, n in lang_topic_tokens.items()
    }
    lang_topic_tokens = {
        p: lang_targets[p[0]]
        * weight
        / compute_marginal_totals(lang_topic_tokens, 0)[p[0]]
        for p, weight in lang_topic_tokens.items()
    }
    targets = (
        lang_targets,
        dict(compute_marginal_totals(lang_topic_tokens, 1)),
        source_targets,
    )
    rates = reference_raking(cells, targets, queries.MIX_BUDGET)

    assert len(targets[1]) == queries.TOPICS
    for row in sampled_rows:
        assert row.sampling_rate == pytest.approx(
            rates[row.lang, row.topic, row.source], rel=1e-3
        )
    for margin, target in enumerate(targets):
        expected = compute_marginal_totals(
            {cell: cells[cell] * rates[cell] for cell in cells}, margin
        )
        assert dict(expected) == pytest.approx(target, rel=1e-3)
    assert sum(row.n_tokens for row in sampled_rows) == pytest.approx(
        token_budget, rel=0.1
    )


def test_clustering_assigns_one_topic_per_vocabulary(spark):
    rng = random.Random(0)
    vocabularies = [
        ["".join(rng.choices("abcdefgh", k=6)) for _ in range(15)] for _ in range(4)
    ]
    rows = [
        (n, " of the ".join(rng.choices(vocabularies[n % 4], k=60))) for n in range(200)
    ]
    df = (
        documents(spark, rows)
        .withColumn("sketch", topics.embed_text(col("text")))
        .cache()
    )
    assignments = set(
        collect_sorted_rows(
            df, col("doc_id") % 4, topics.cluster_topics(df, col("sketch"), 4)
        )
    )
    assert len(assignments) == len({topic for _, topic in assignments}) == 4
