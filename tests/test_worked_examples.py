"""Tests for statistics and search jobs on a corpus small enough to verify by hand.

Document ``a`` is "the cat / the cat sat", with its first line duplicated. ``b`` is "the dog".
"""

from math import log

import pytest
from pytest import approx

from lexitally.plans.catalog import JOBS
from tests import inputs
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    first_line = inputs.make_line("a", "The cat")
    lines = [first_line, first_line, inputs.make_line("a", "the cat sat.", offset=8)]
    tables_dir = inputs.write_tables(
        tmp_path_factory.mktemp("worked"),
        corpus_lines=[*lines, inputs.make_line("b", "the dog", file_id=2)],
        saved_searches=[(1, "cat THE"), (2, "dog")],
        word_lists=[("watch", "cat")],
    )
    return lambda job_name: JOBS[job_name](spark, tables_dir)


def test_word_totals(run):
    assert collect_sorted_rows(
        run("corpus_word_totals").filter("word IN ('the', 'of')")
    ) == [
        ("of", 0, 0, 0, 0),
        ("the", 4, 2, 3, approx(4e6 / 9)),
    ]


def test_word_frequency_list(run):
    assert collect_sorted_rows(
        run("word_frequency_list"), "rank", "word", "cnt", "cumulative_share"
    ) == [
        (1, "the", 4, approx(4 / 9)),
        (2, "cat", 3, approx(7 / 9)),
        (3, "dog", 1, approx(8 / 9)),
        (4, "sat", 1, 1),
    ]


def test_tf_idf_keywords(run):
    assert collect_sorted_rows(
        run("tf_idf_keywords").filter("doc = 'a'"), "rank", "word", "weight"
    ) == [
        (1, "cat", approx(3 * log(2))),
        (2, "sat", approx(log(2))),
        (3, "the", 0),
    ]


def test_bm25_search(run):
    expected_score = log(2) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / 4.5))
    assert collect_sorted_rows(run("ranked_search").filter("search_id = 2")) == [
        (2, 1, "b", approx(expected_score))
    ]


def test_contexts_and_phrases_span_line_boundaries(run):
    assert collect_sorted_rows(run("keyword_in_context")) == [
        (1, 2, "cat", "the", "the cat sat"),
        (1, 4, "cat", "the cat the", "sat"),
    ]
    assert collect_sorted_rows(run("phrase_counts")) == [(1, 1, 1, 2), (2, 2, 1, 2)]
