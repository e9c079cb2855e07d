"""Tests for the trigram model's table scans and shuffle volume on synthetic text."""

import pytest
from pytest import approx

from lexitally.learning import next_words
from lexitally.plans.catalog import JOBS
from tests import inputs, plain_models
from tests.comparing import count_table_readers, collect_sorted_rows


def test_rare_contexts_are_stored_but_never_joined(spark, tmp_path, monkeypatch):
    original_join = next_words.salted_join
    join_row_counts = []

    def join_spy(fact_df, *args, **kwargs):
        join_row_counts.append(fact_df.count())
        return original_join(fact_df, *args, **kwargs)

    monkeypatch.setattr(next_words, "salted_join", join_spy)
    texts = [f"a{n} b{n} c{n % 9}" for n in range(500)] + [
        f"of the c{n % 7}" for n in range(20)
    ]
    lines_df = spark.createDataFrame(
        [(text,) for text in [*texts, None, ""]], "text string"
    )
    model = next_words.TrigramModel.fit(lines_df, f"{tmp_path}/model")
    expected = plain_models.KneserNey(texts).suggestions(decimals=12)
    assert collect_sorted_rows(model.suggestions()) == [
        (*row[:-1], approx(row[-1])) for row in expected
    ]
    assert model.trigrams.count() == 507
    assert sum(join_row_counts) < 50


def test_large_tables_are_not_rescanned_for_every_step(
    spark, tmp_path, written, capsys
):
    lines = [inputs.make_line("d", f"of the c{n % 7} and d{n}") for n in range(40)]
    tables_dir = inputs.write_tables(tmp_path, corpus_lines=lines)
    output_dir = f"{tmp_path}/out"
    JOBS["next_word_suggestions"](spark, tables_dir, output_dir)
    for table, max_readers in {"trigrams": 4, "contexts": 1, "bigrams": 1}.items():
        assert (
            1
            <= count_table_readers(f"{output_dir}/model/{table}", written.values())
            <= max_readers
        )
    written[f"{output_dir}/suggestions"].explain()
    assert "Window" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "texts",
    [
        [None, "", "two words"],
        [None, "", "?!", *["a a a a"] * 3, *["One, two three"] * 5],
        [f"of the w{n}" for n in range(30)]
        + [f"x{n} y{n % 3} w{n % 6}" for n in range(30)] * 2,
    ],
    ids=["no trigram", "fewer words than ranks", "ties and copies"],
)
def test_suggestions_match_reference_on_edge_cases(spark, tmp_path, texts):
    lines_df = spark.createDataFrame([(text,) for text in texts], "text string")
    model = next_words.TrigramModel.fit(lines_df, f"{tmp_path}/model")
    expected = plain_models.KneserNey([text or "" for text in texts]).suggestions(
        decimals=12
    )
    assert collect_sorted_rows(model.suggestions()) == [
        (*row[:-1], approx(row[-1])) for row in expected
    ]
    assert model.middles.columns == ["second_word", "uses", "spare_of_one"]
    assert model.words.columns == ["next_word", "uses", "given_none"]
