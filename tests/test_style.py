"""Tests for change points, author trees and rate effects on synthetic text."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from lexitally.learning import author_tree
from lexitally.operators import change_points
from lexitally.plans.catalog import JOBS
from lexitally.sources.tables import Tables
from lexitally.vocabulary import COMMON_WORDS
from tests import inputs, plain_models
from tests.comparing import max_partition_fraction, collect_sorted_rows
from tests.definitions import assert_job_result
from tests.inputs import make_line


def make_styled_text(style, seed, n_words):
    weights = [random.Random(f"{style} {word}").random() for word in COMMON_WORDS[:8]]
    return " ".join(random.Random(seed).choices(COMMON_WORDS[:8], weights, k=n_words))


@pytest.mark.usefixtures("many_partitions")
def test_large_file_is_scored_in_multiple_blocks(
    spark, vocabulary, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_points, "BLOCK_BYTES", 500)
    monkeypatch.setattr("lexitally.operators.joins.ROWS_PER_LANE", 50)
    rows = [
        make_line("big", make_styled_text(n < 700, n, 6), offset=50 * n - 990)
        for n in range(1000)
    ]
    rows += [
        *rows[::9],
        make_line("big", "the end", offset=10),
        make_line("big", None, offset=20),
    ]
    rows += [
        make_line("even", "the of " * 10, file_id=2, offset=400 * n) for n in range(9)
    ]
    rows += [
        make_line("edge", "to " * 50, file_id=3, offset=n)
        for n in (-(2**63), 2**63 - 1)
    ]
    rows += [
        make_line("short", "to " * size, file_id=4, offset=size) for size in (49, 60)
    ]
    tables_dir = inputs.write_tables(tmp_path, corpus_lines=rows)

    result_df = JOBS["style_change_points"](spark, tables_dir).cache()
    assert_job_result("style_change_points", result_df, tables_dir)
    assert collect_sorted_rows(result_df, "byte_offset") == [
        (1200,),
        (approx(34_010, abs=500),),
        (2**63 - 1,),
    ]
    split_points_df = change_points.score_split_points(
        Tables(spark, tables_dir).lines, vocabulary, 50
    )
    assert max_partition_fraction(split_points_df) < 0.25


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=12)
)
def test_linkage_breaks_ties_lexicographically_by_members(points):
    distances = np.abs(np.array(points)[:, None] - points).sum(axis=2) / 7
    actual = [
        (tuple(cluster), height)
        for cluster, height in author_tree.average_linkage(distances)
    ]
    expected = plain_models.average_linkage(range(len(points)), distances)
    assert actual == [(cluster, approx(height)) for cluster, height in expected]


def test_blocks_combine_into_uniform_bootstrap_sample(monkeypatch):
    monkeypatch.setattr(author_tree, "BLOCK_DOCUMENTS", 3)
    weights = np.hstack(
        [
            author_tree.draw_bootstrap_weights([0], 14, block, 20_000)
            for block in range(5)
        ]
    )
    assert (weights.sum(axis=1) == 14).all() and weights.mean(axis=0) == approx(
        1, abs=0.03
    )
    assert np.cov(weights.T) == approx(np.eye(14) - 1 / 14, abs=0.04)


def test_prolific_author_is_resampled_in_blocks_deterministically(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(author_tree, "BLOCK_DOCUMENTS", 7)
    authors = [-(2**63)] * 60 + [1, 2, 3, 2**63 - 1] * 4 + [5]
    tables_dir = inputs.write_tables(
        tmp_path,
        corpus_lines=[
            make_line(f"d{n}", make_styled_text(a % 2, n, 30))
            for n, a in enumerate(authors)
        ],
        doc_catalog=[
            (f"d{n}", author, None, None, n % 2 == 0)
            for n, author in enumerate(authors)
        ],
    )
    tree_df = JOBS["author_style_tree"](spark, tables_dir)
    assert_job_result("author_style_tree", tree_df, tables_dir)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted_rows(
        JOBS["author_style_tree"](spark, tables_dir)
    ) == collect_sorted_rows(tree_df)


@pytest.mark.parametrize(("n_authors", "n_genres"), [(9, 2), (1, 5)])
def test_rate_effects_with_confounded_labels_and_rare_words(
    spark, tmp_path, monkeypatch, n_authors, n_genres
):
    monkeypatch.setattr("lexitally.learning.rate_effects.MAX_CELLS", 200)
    texts = [f"{make_styled_text(n % 3, n, 40)} zebra" for n in range(40)] + [
        "us " * 5000,
        "?",
    ]
    years = [1990 + n % 7 for n in range(39)] + [0, 2020, 2000]
    tables_dir = inputs.write_tables(
        tmp_path,
        corpus_lines=[make_line(f"d{n}", text) for n, text in enumerate(texts)],
        doc_catalog=[
            (f"d{n}", n % n_authors, "G" * (n % n_genres), year, False)
            for n, year in enumerate(years)
        ],
    )
    assert_job_result(
        "word_rate_effects", JOBS["word_rate_effects"](spark, tables_dir), tables_dir
    )
