"""Tests comparing the compiled transducer and cached word encoder with the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexitally.llm import queries, tokenizing, transducer
from lexitally.llm.token_counts import TokenCounter, count_tokens
from lexitally.llm.tokenizing import TokenizerFile, WordEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def counter(spark, word_file):
    return TokenCounter(TokenizerFile(spark, word_file))


@pytest.fixture(scope="module", params=["word", "byte"])
def encoders(request, spark):
    """Return the cached encoder and the library's reference encoder for each tokenizer."""
    tokenizer_file = TokenizerFile(
        spark, request.getfixturevalue(f"{request.param}_file")
    )
    return WordEncoder(tokenizer_file), request.getfixturevalue(f"{request.param}_ids")


def assert_same_ids(encoders, texts):
    cached_encoder, reference_encode = encoders
    ids, offsets = cached_encoder.encode(pa.array(texts, pa.string()), 7)
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [[*reference_encode(text), 7] for text in texts]


def test_document_token_counts_query_matches_reference_tokenizer(
    spark, sample_tables, sample_texts, word_ids
):
    counts = [
        (n, len(text.encode()), len(word_ids(text))) for n, text in sample_texts.items()
    ]
    expected = sort_rows((*row, row[2] > 2048) for row in counts)
    assert (
        collect_sorted_rows(queries.document_token_counts(spark, sample_tables))
        == expected
    )


def test_counts_tokens_in_edge_case_rows(spark, word_file, word_ids):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), word_file
    )
    expected = [
        (n, len((text or "").encode()), len(word_ids(text)))
        for n, text in make_edge_case_rows()
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        expected
    )


def test_handles_empty_input_and_rejects_unsupported_tokenizer(
    spark, word_file, byte_file
):
    assert count_tokens(documents(spark, []), word_file).collect() == []
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, []), byte_file)


def test_counts_tokens_in_words_spanning_multiple_chunks(counter, word_ids):
    texts = [
        "a" * 50_001,
        "b" + "ha" * 9000,
        "!" * 3333,
        "😀" * 700,
        "é" * 127,
        "x" * 254,
    ]
    texts.append("".join(filter(str.isalpha, prose(1, 5000))))
    assert counter.count(texts).tolist() == [len(word_ids(text)) for text in texts]


def test_counts_concatenated_vocabulary_tokens(counter, word_file, word_ids):
    tokens = [
        token.removesuffix("</w>")
        for token in Tokenizer.from_file(word_file).get_vocab()
    ]
    tokens.sort(key=lambda token: token[::-1])
    texts = ["".join(tokens[start::10_000]) for start in range(10_000)]
    assert counter.count(texts).tolist() == [len(word_ids(text)) for text in texts]


@settings(deadline=None, max_examples=150)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_token_counts_match_reference_for_arbitrary_text(counter, word_ids, texts):
    assert counter.count(texts).tolist() == [len(word_ids(text)) for text in texts]


@settings(deadline=None, max_examples=150)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_token_ids_match_reference_for_arbitrary_text(encoders, texts):
    assert_same_ids(encoders, texts)


def test_results_match_reference_when_caches_are_full(
    monkeypatch, counter, encoders, word_ids
):
    monkeypatch.setattr(transducer, "MAX_STATES", 50)
    monkeypatch.setattr(tokenizing, "CACHE_IDS", 100)
    monkeypatch.setattr(tokenizing, "WORDS_AT_ONCE", 50)
    for text in [*EDGE_CASE_TEXTS[1:], prose(1, 300), prose(2, 300)]:
        assert counter.count([text]).tolist() == [len(word_ids(text))]
        assert_same_ids(encoders, [text])
