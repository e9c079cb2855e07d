"""Tests for the pipeline stages, both end to end and individually on edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from lexitally.llm import queries
from lexitally.llm.frames import stored
from lexitally.llm.queries import read_table
from tests.llm.samples import (
    sort_rows,
    junk,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    write_tables,
)

pytestmark = pytest.mark.filterwarnings(
    "ignore::lexitally.llm.mixing.UnreachableTargetWarning"
)


@pytest.fixture
def on_odd_rows(spark, tmp_path):
    """Run a stage on unlabelled edge-case rows with null lang/source and conflicting columns."""
    tables = write_tables(
        tmp_path, [(*row, None, None) for row in make_edge_case_rows()], []
    )
    return lambda stage: stage(
        spark, with_conflicting_columns(read_table(spark, tables, "documents")), tables
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    passage = prose("passage", 51)
    texts = {n: prose(n, 200) for n in range(100, 300)} | {
        n: junk(n, 200) for n in range(300, 360)
    }
    texts |= {400: texts[100], 401: texts[101].replace(" ", "  ")}
    texts |= {n: f"{prose(n, 149)}\n{passage}" for n in (500, 501)}
    rows = [
        (n, texts[n], ["en", None][n % 2], ["web", "web", None][n % 3]) for n in texts
    ]
    rows += [(*row, None, None) for row in make_edge_case_rows()]
    tables = write_tables(tmp_path, rows, [(n, 1, 0) for n in range(100, 300, 2)])

    docs_df = with_conflicting_columns(read_table(spark, tables, "documents"))
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, tables))
        assert docs_df.dtypes == input_dtypes
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        synthetic_df = docs_df.filter("doc_id BETWEEN 100 AND 999")
        stage_outputs.append(dict(synthetic_df.select("doc_id", "text").collect()))
    filtered, deduplicated, trimmed, sampled = stage_outputs

    assert set(texts) - set(filtered) == set(range(300, 360))
    assert set(filtered) - set(deduplicated) == {400, 401}
    assert {n for n in deduplicated if trimmed[n] != texts[n]} == {500, 501}
    assert len(passage.encode()) < 400 and trimmed[500] + passage == texts[500]
    assert sampled.items() < trimmed.items() and len(sampled) > len(trimmed) / 3
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables).filter(
        "doc_id BETWEEN 100 AND 999"
    )
    assert {row.doc_id for row in packed_df.collect()} == set(sampled)


def test_classifier_keeps_all_edge_case_rows_without_labels(on_odd_rows):
    filtered_df = on_odd_rows(corpus_pipeline.keep_good_documents)
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        make_edge_case_rows()
    )


def test_deduplicates_blank_texts_and_identical_rows(on_odd_rows):
    expected = set(make_edge_case_rows()) - {*make_edge_case_rows()[1:3], (None, None)}
    deduplicated_df = on_odd_rows(corpus_pipeline.drop_near_duplicates)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_passage_removal_drops_only_duplicate_edge_case_row(on_odd_rows):
    trimmed_df = on_odd_rows(corpus_pipeline.cut_repeated_passages)
    expected = sort_rows(
        (n, text, len(text or "")) for n, text in set(make_edge_case_rows())
    )
    assert collect_sorted_rows(trimmed_df, "doc_id", "text", "n_chars") == expected


def test_proportional_sampling_at_full_budget_keeps_all_edge_case_rows(
    on_odd_rows, monkeypatch
):
    monkeypatch.setattr(queries, "MIX_BUDGET", 1)
    monkeypatch.setattr(queries, "TOPIC_EXPONENT", 1)
    sampled_df = on_odd_rows(corpus_pipeline.mix_sources)
    assert collect_sorted_rows(sampled_df, "doc_id", "text", "n_tokens") == sort_rows(
        (*r, "own") for r in make_edge_case_rows()
    )


def test_packs_every_token_of_edge_case_rows(on_odd_rows, word_ids):
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        expected[doc_id] += len(word_ids(text)) + 1
    packed_df = on_odd_rows(corpus_pipeline.pack_sequences)
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == expected


def test_handles_empty_input(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
