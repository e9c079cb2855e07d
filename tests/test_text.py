"""Tests for tokenization and related column expressions."""

import re

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lexitally.functions.paths import folder_name
from lexitally.functions.terms import trailing_terms_text
from lexitally.functions.text import adjacent_pairs, normalized, tokens, typed_word
from tests import brute_force


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(st.text(), min_size=50, max_size=50))
@example(texts=["It's the1 the_of éa", "\N{KELVIN SIGN}İt", "\U0001f600a\tb", ""])
def test_tokens_and_normalized_text_match_python_reference(spark, texts):
    assert evaluate(spark, tokens, texts) == [
        brute_force.tokens(text) for text in texts
    ]
    expected_normalized = [re.sub("[^a-z0-9]", " ", text.lower()) for text in texts]
    assert evaluate(spark, normalized, texts) == expected_normalized


def test_only_two_non_ascii_characters_produce_tokens(spark):
    characters = [
        chr(code_point)
        for code_point in range(128, 0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    assert evaluate(spark, tokens, [" ".join(characters)]) == [["i", "k"]]


def test_adjacent_pairs_overlap_and_require_two_tokens(spark):
    pairs = evaluate(
        spark, lambda text: adjacent_pairs(tokens(text)), ["a, a b", "a", "", None]
    )
    assert pairs == [[("a", "a"), ("a", "b")], [], [], None]


def test_typed_word_requires_exactly_one_token(spark):
    entries = ["  The ", "42", "a b", "a-b", "café", "the\n", "\tthe", " ", None]
    assert evaluate(spark, typed_word, entries) == ["the", "42"] + [None] * 7


def test_extracts_trailing_terms_from_line(spark):
    many_terms = " a,1" * 50_000
    lines = [
        "a, b the,3 of,2",
        "a,1 the,3",
        "Total",
        "x the,3 of,",
        f"long{many_terms}",
    ]
    assert evaluate(spark, trailing_terms_text, lines) == [
        " the,3 of,2",
        " the,3",
        "",
        "",
        many_terms,
    ]


def test_folder_names_are_safe_and_distinct(spark):
    labels = ["inbox", "Inbox", "", "..", "a/b", "a_b", "é", "x" * 300]
    names = evaluate(spark, folder_name, labels)
    assert names[0] == "inbox"
    assert len(set(names)) == len(labels)
    assert all(re.fullmatch("[a-z0-9_~-]{1,64}", name) for name in names)


def test_lowercasing_ignores_turkish_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert evaluate(spark, normalized, ["IT IS IN é"]) == ["it is in  "]
        assert evaluate(spark, tokens, ["IT IS İN"]) == [["it", "is", "i", "n"]]
    finally:
        locale_class.setDefault(original_locale)
