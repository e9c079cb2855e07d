"""Tests for scans and shuffle volume in recurring phrase detection. All text is synthetic."""

import pytest

from lexitally.operators import phrases
from tests import plain_models
from tests.comparing import count_table_readers, collect_sorted_rows


def test_phrases_that_occur_once_are_not_shuffled(spark, monkeypatch):
    original_count = phrases._count
    shuffled_row_counts = []

    def count_spy(occurrences_df, *args):
        shuffled_row_counts.append(occurrences_df.count())
        return original_count(occurrences_df, *args)

    monkeypatch.setattr(phrases, "_count", count_spy)
    lines = [
        (f"d{n}", " ".join(f"w{n}x{pos}" for pos in range(20))) for n in range(200)
    ]
    lines += [(f"d{n}", f"{n} over and over again") for n in range(5)]
    result_df = phrases.find_recurring_phrases(
        spark.createDataFrame(lines, "doc string, text string")
    )
    assert collect_sorted_rows(result_df) == [("over and over again", 4, 5, 5)]
    assert sum(shuffled_row_counts) < 100


@pytest.mark.parametrize(("size", "passes"), [(4, 2), (30, 4)])
def test_reconstructing_phrase_text_does_not_rescan_corpus(
    spark, written, size, passes
):
    shared_phrase = " ".join(f"w{n}" for n in range(size))
    lines = [
        (f"d{n}", text)
        for n in range(5)
        for text in (f"{n} {shared_phrase}", f"so it goes {n}")
    ]
    result_df = phrases.find_recurring_phrases(
        spark.createDataFrame(lines, "doc string, text string")
    )
    assert collect_sorted_rows(result_df) == [
        ("so it goes", 3, 5, 5),
        (shared_phrase, size, 5, 5),
    ]
    tokenized_path = next(iter(written))
    assert count_table_readers(tokenized_path, [result_df]) == 0
    assert count_table_readers(tokenized_path, written.values()) == passes


@pytest.mark.parametrize("min_size", [1, 3])
def test_phrase_lengths_at_pass_boundaries_with_edge_case_lines(spark, min_size):
    texts = [
        " ".join(f"s{size}w{n}" for n in range(size)) for size in (2, 3, 6, 7, 12, 13)
    ]
    lines = [(f"d{n}", text) for n in range(5) for text in [*texts, None, "", "?!"]] * 2
    lines += [(f"d{n}", "in just four documents") for n in range(4)]
    null_doc_lines = [(None, "in just four documents"), (None, texts[1])]
    lines_df = spark.createDataFrame(lines + null_doc_lines, "doc string, text string")
    expected = [
        (phrase, size, cnt + (phrase == texts[1]), docs)
        for phrase, size, cnt, docs in plain_models.recurring_phrases(lines, min_size)
    ]
    assert (
        collect_sorted_rows(phrases.find_recurring_phrases(lines_df, min_size))
        == expected
    )
