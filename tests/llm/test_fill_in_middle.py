"""Test fill-in-the-middle (FIM) against a string-slicing reference and for lossless round trips."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lexitally.llm import fill_in_middle as module
from lexitally.llm import queries
from lexitally.llm.fill_in_middle import (
    PSM,
    Sentinels,
    fill_in_middle,
    decode_fim,
    restore_text,
    encode_fim,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ADDED_COLUMNS = (
    "n_units",
    "form",
    "prefix_chars",
    "middle_chars",
    "output",
    "restored",
)


def brute_force(
    doc_id, text, seed=42, percent=50, spm_percent=80, marks=("<P>", "<M>", "<S>")
):
    text, (pre, mid, suf) = text or "", marks
    units = UNIT_PATTERN.findall(text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in marks)
        or hashes[2] % 100 >= percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if hashes[3] % 100 < spm_percent else "psm"
    context = (
        suf + suffix + pre + prefix if form == "spm" else pre + prefix + suf + suffix
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        context + mid + middle,
        text,
    )


def test_job_matches_brute_force(spark, sample_tables, sample_texts):
    expected = [
        (*row[:5], *(hashlib.sha256(text.encode()).hexdigest() for text in row[5:]))
        for row in (brute_force(*row) for row in sample_texts.items())
    ]
    assert collect_sorted_rows(
        queries.infilling_examples(spark, sample_tables)
    ) == sort_rows(expected)


def test_handles_edge_cases_and_sentinels_within_or_across_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "PORTION_BYTES", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        "a <P> b",
        "<S>",
        "x<M>",
        "ends <",
        "P> starts",
        "<M",
        ">",
        "< P > <p>",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts * 12, 100))
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = fill_in_middle(docs_df, round_trip=True)
    assert collect_sorted_rows(result_df, "doc_id", *ADDED_COLUMNS) == sort_rows(
        brute_force(*row) for row in rows
    )
    assert set(result_df.columns) == {*docs_df.columns, *ADDED_COLUMNS}
    assert set(collect_sorted_rows(result_df, "transformed")) == {("own",)}


def test_round_trips_through_parquet_with_custom_options(spark, tmp_path):
    tokens = ("«pre»", "<|middle|>", "§")
    rows = list(enumerate(EDGE_CASE_TEXTS * 6))
    sentinels = Sentinels(*tokens)
    options = {"seed": 7, "percent": 100, "spm_percent": 50}
    fill_in_middle(
        documents(spark, rows), sentinels=sentinels, **options
    ).write.parquet(f"{tmp_path}/examples")
    restored = restore_text(col("output"), col("form"), sentinels)
    result_df = spark.read.parquet(f"{tmp_path}/examples").select(
        "doc_id", *ADDED_COLUMNS[:-1], restored
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force(*row, marks=tokens, **options) for row in rows
    )


def test_plan_has_one_arrow_eval_and_no_shuffle(spark, sample_tables):
    result_df = fill_in_middle(
        queries.read_table(spark, sample_tables, "documents"), round_trip=True
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@given(
    st.lists(
        st.tuples(*[st.text("<>PM é", max_size=2)] * 3, st.integers(0, 2)), min_size=1
    )
)
def test_encode_decode_round_trip(rows):
    parts = [[part.encode() for part in row[:3]] for row in rows]
    forms = [row[3] for row in rows]
    texts = list(map(b"".join, parts))
    sizes = np.array([list(map(len, row)) for row in parts])
    encoded = encode_fim(
        np.frombuffer(b"".join(texts), np.uint8), sizes, np.array(forms), Sentinels()
    )
    assert decode_fim(encoded, np.array(forms), Sentinels()).to_pylist() == texts


@pytest.mark.parametrize(
    "damaged", [b"", b"<P><S>", b"<S><P><M>", b"x<P><S><M>", b"<P><S><M><M>"]
)
def test_decode_rejects_malformed_input(damaged):
    with pytest.raises(ValueError, match="transformed text"):
        decode_fim(pa.array([damaged]), np.array([PSM]), Sentinels())


@pytest.mark.parametrize("marks", ["a,a,b", ",a,b", "aa,b,c", "ab,bc,d"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="told apart"):
        Sentinels(*marks.split(","))


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
