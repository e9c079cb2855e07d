"""Tests for reading the input tables and the vocabulary."""

import pytest
from pyspark.errors import SparkRuntimeException

from lexitally.operators.vectors import build_dense_vectors
from lexitally.sources.tables import SchemaError, Tables, as_lines, enforce_schema
from lexitally.vocabulary import COMMON_WORDS, MAX_INLINE_WORDS, Vocabulary
from tests.comparing import collect_sorted_rows


def test_built_in_words_match_vocabulary_table(spark, sample_tables):
    assert Tables(spark, sample_tables).vocabulary.words == COMMON_WORDS
    assert len(set(COMMON_WORDS)) == 100


@pytest.mark.parametrize("inline_limit", [0, 100])
def test_vocabulary_supports_inline_and_table_lookups(spark, monkeypatch, inline_limit):
    monkeypatch.setattr("lexitally.vocabulary.MAX_INLINE_WORDS", inline_limit)
    vocabulary = Vocabulary.of(spark, ["the", "it's", "the"])
    words_df = spark.createDataFrame(
        [(1, "the"), (2, "it"), (3, None)], "id int, word string"
    )
    assert collect_sorted_rows(vocabulary.keep(words_df)) == [(1, "the")]
    assert collect_sorted_rows(vocabulary.mark(words_df), "id", "is_hit") == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_empty_vocabulary_filters_out_all_rows(spark):
    words_df = spark.createDataFrame([("the",)], "word string")
    assert Vocabulary.of(spark, []).keep(words_df).isEmpty()


def test_dense_vectors_support_vocabulary_too_large_to_inline(spark):
    words = [f"w{n}" for n in range(MAX_INLINE_WORDS, -1, -1)]
    lines_df = spark.createDataFrame(
        [("a", "w0 w1 w0 other")], "doc string, text string"
    )
    (row,) = build_dense_vectors(lines_df, Vocabulary.of(spark, words)).collect()
    assert row == ("a", [0] * (MAX_INLINE_WORDS - 1) + [1, 2], 3, 4)


def test_reports_all_missing_and_mistyped_columns(spark):
    df = spark.createDataFrame([], "search_id string")
    with pytest.raises(
        SchemaError, match="search_id should be bigint.*text should be string"
    ):
        enforce_schema(df, "saved_searches")


def test_widens_integers_and_drops_extra_columns(spark):
    df = spark.createDataFrame([], "note string, text string, search_id int")
    assert enforce_schema(df, "saved_searches").dtypes == [
        ("search_id", "bigint"),
        ("text", "string"),
    ]


def test_as_lines_maps_arbitrary_columns(spark):
    df = spark.createDataFrame([(7, "the")], "`page.id` int, body string")
    assert collect_sorted_rows(as_lines(df, "page.id", "body")) == [("7", "the")]
    with pytest.raises(SchemaError, match="No column text"):
        as_lines(df, "page.id", "text")


def test_null_document_name_raises_error(spark):
    df = spark.createDataFrame([(None, "the")], "name string, body string")
    with pytest.raises(SparkRuntimeException, match="must name a document"):
        as_lines(df, "name", "body").collect()


def test_duplicate_rows_get_unique_row_ids(spark, awkward_tables):
    lines_df = Tables(spark, awkward_tables).read_with_row_ids("corpus_lines")
    assert lines_df.drop("row_id").distinct().count() < lines_df.count()
    assert lines_df.select("row_id").distinct().count() == lines_df.count()
