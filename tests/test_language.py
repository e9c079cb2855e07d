"""Tests for phrases, spelling correction, next-word prediction and summaries on synthetic text."""

import random
from itertools import product

import pytest
from pytest import approx

from lexitally.learning.next_words import TRIGRAM_COLUMNS, TrigramModel
from lexitally.operators import spelling
from lexitally.operators.phrases import find_recurring_phrases
from lexitally.plans.catalog import JOBS
from tests import inputs, plain_models
from tests.comparing import collect_sorted_rows
from tests.definitions import assert_job_result


@pytest.fixture
def hot_keys(monkeypatch, many_partitions):
    """Disable broadcast joins and salt all but the rarest join keys."""
    monkeypatch.setattr("lexitally.operators.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("lexitally.operators.joins.ROWS_PER_LANE", 5)


def write_corpus_tables(directory, lines):
    return inputs.write_tables(
        directory, corpus_lines=[inputs.make_line(*row) for row in lines]
    )


def assert_job_result_for_lines(spark, directory, job_name, lines):
    tables = write_corpus_tables(directory, lines)
    assert_job_result(job_name, JOBS[job_name](spark, tables), tables)


def collect_recurring_phrases(spark, lines):
    return collect_sorted_rows(
        find_recurring_phrases(spark.createDataFrame(lines, "doc string, text string"))
    )


def misspell(rng, word, alphabet):
    for _ in range(rng.randint(1, 3)):
        pos, (n_deleted, n_inserted) = rng.randint(0, len(word)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        word = word[:pos] + rng.choice(alphabet) * n_inserted + word[pos + n_deleted :]
    return word


@pytest.mark.usefixtures("hot_keys")
def test_nested_overlapping_and_periodic_phrases(spark):
    rng = random.Random(0)
    passage = rng.choices("abcdef", k=30)
    lines = [
        (f"d{n % 9}", " ".join(rng.choices("xy", k=rng.randrange(14))))
        for n in range(80)
    ]
    lines += [
        (f"d{n}", " ".join(passage[n % 4 : rng.randint(20, 30)])) for n in range(40)
    ]
    lines += [(f"d{n}", "La, " * (24 + n)) for n in range(7)] + [
        ("d0", None),
        ("d0", ""),
    ]
    assert collect_recurring_phrases(spark, lines) == plain_models.recurring_phrases(
        lines
    )


def test_long_duplicated_line_yields_single_phrase(spark):
    text = " ".join(f"w{n}" for n in range(700))
    lines = [(f"d{n}", f"{n} {text} {n}") for n in range(5)] * 2
    assert collect_recurring_phrases(spark, lines) == [(text, 700, 10, 5)]


@pytest.mark.usefixtures("hot_keys")
def test_corrections_with_hot_blocking_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spelling, "SHORT_LETTERS", 6)
    monkeypatch.setattr(spelling, "MAX_DIRECT_WORDS", 2)
    rng = random.Random(0)
    trusted_words = [
        "".join(rng.choices("xyz", k=rng.randint(1, 12))) for _ in range(250)
    ]
    trusted_words += [f"xyzzyxxyz{a}{b}{c}" for a, b, c in product("xyz", repeat=3)]
    lines = [
        (f"d{n}", " ".join(trusted_words + rng.sample(trusted_words, 40)))
        for n in range(5)
    ]
    lines += [("typos", misspell(rng, word, "xyzq")) for word in trusted_words * 6]
    assert_job_result_for_lines(spark, tmp_path, "spelling_corrections", lines)


def test_corrections_of_very_short_and_very_long_words(spark, tmp_path):
    long_word = "".join(random.Random(0).choices("abcdefgh", k=9000))
    two_edit_typo = f"z{long_word[:4000]}{long_word[4001:]}"
    three_edit_typo = f"zzz{long_word}"
    lines = [(f"d{n}", f"{long_word} zebra") for n in range(5)]
    lines += [
        ("typos", f"{two_edit_typo} {three_edit_typo} q Zebar zebar becuse zebr4")
    ]
    JOBS["spelling_corrections"](
        spark, write_corpus_tables(tmp_path, lines), f"{tmp_path}/out"
    )
    assert set(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"))) == {
        (two_edit_typo, 1, long_word, 2, 5, False),
        (three_edit_typo, 1, None, None, None, None),
        ("q", 1, "a", 1, 0, True),
        ("zebar", 2, "zebra", 2, 5, False),
        ("becuse", 1, "because", 1, 0, True),
    }


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_candidates = spelling._candidates

    def candidates_spy(*args):
        candidate_dfs = list(original_candidates(*args))
        pair_counts.extend(pairs_df.count() for pairs_df in candidate_dfs)
        return candidate_dfs

    monkeypatch.setattr(spelling, "_candidates", candidates_spy)
    rng = random.Random(0)
    words = [
        ("stemming" + "".join(rng.choices("abcdefghijkl", k=4)),) for _ in range(6500)
    ]
    rare_df, trusted_df = (
        spark.createDataFrame(rows, ["word"]) for rows in (words[:500], words[500:])
    )
    nearest_df = spelling.find_nearest_words(
        rare_df, trusted_df.selectExpr("struct(word) AS choice"), 2
    )
    assert (
        nearest_df.count() == len(set(words[:500]))
        and sum(pair_counts) < 500 * 6000 / 20
    )


def make_random_lines(seed, n_lines, n_words):
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(n_words)] + ["the"]
    weights = [rng.random() ** 4 for _ in words]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(14)))
        for _ in range(n_lines)
    ]


@pytest.mark.usefixtures("hot_keys")
def test_suggestion_order_breaks_ties_caused_by_rounding(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lexitally.learning.next_words.DECIMALS", 2)
    texts = (
        make_random_lines(0, 150, 40) + ["ever w3 after"] * 300 + ["once w5 upon"] * 12
    )
    result_df = JOBS["next_word_suggestions"](
        spark, write_corpus_tables(tmp_path, [("d", t) for t in texts])
    )
    expected = plain_models.KneserNey(texts).suggestions(decimals=2)
    assert collect_sorted_rows(result_df) == [
        (*row[:-1], approx(row[-1])) for row in expected
    ]


def test_saved_model_scores_rare_and_unseen_contexts(spark, tmp_path):
    texts = [*make_random_lines(1, 40, 8), "rare pair w1"]
    tables = write_corpus_tables(tmp_path, [("d", t) for t in texts])
    reference = plain_models.KneserNey(texts)
    JOBS["next_word_suggestions"](spark, tables, f"{tmp_path}/out")
    expected = {("new", "pair", "unheard"): 0}
    for context in [*reference.after_two, ("new", "pair"), ("all", "new")]:
        expected |= {
            (*context, w): p
            for w, p in zip(reference.words, reference.probabilities(*context))
        }
    model = TrigramModel(spark, f"{tmp_path}/out/model")
    actual = model.probabilities(
        spark.createDataFrame(list(expected), TRIGRAM_COLUMNS)
    ).collect()
    assert {row[:3]: row.probability for row in actual} == approx(expected)


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("inline_words", [100, 1])
def test_oversized_document_summaries_match_reference(
    spark, tmp_path, monkeypatch, inline_words
):
    monkeypatch.setattr("lexitally.vocabulary.MAX_INLINE_WORDS", inline_words)
    monkeypatch.setattr("lexitally.operators.summaries.MAX_GATHERED_BYTES", 600)
    monkeypatch.setattr("lexitally.operators.summaries.OFFERED_LINES", 25)
    lines = [
        (f"d{n}", text) for n in range(12) for text in make_random_lines(n, n * n, 60)
    ]
    lines += [
        *lines[::7],
        ("d9", "w1 " * 51),
        ("d9", None),
        ("only long", "zebra " * 200),
    ]
    assert_job_result_for_lines(spark, tmp_path, "document_summaries", lines)
