"""Test the infilling and resampling jobs against their SQL on sample, edge-case and empty data."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexitally.llm import definitions, queries
from tests.comparing import assert_same_table
from tests.llm.samples import EDGE_CASE_TEXTS, prose

JOBS = {
    "infilling": (queries.infilling_examples, definitions.INFILLING_EXAMPLES_SQL),
    "importance": (queries.importance_ranks, definitions.IMPORTANCE_RANKS_SQL),
}


def write_texts(tables_dir, texts):
    ids = pa.array(range(len(texts)), pa.int64())
    texts = pa.array(texts, pa.string())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tables_dir / "documents.parquet"
    )
    pq.write_table(pa.table({"text": texts[:20]}), tables_dir / "benchmark.parquet")
    return str(tables_dir)


@pytest.fixture
def odd_texts(tmp_path):
    return write_texts(
        tmp_path, [*EDGE_CASE_TEXTS, "a <M> b", prose(1, 30), prose(2, 60)] * 8
    )


@pytest.fixture
def no_texts(tmp_path):
    return write_texts(tmp_path, [])


@pytest.mark.parametrize("tables", ["sample_tables", "odd_texts", "no_texts"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(spark, request, name, tables):
    (job, sql), tables_dir = JOBS[name], request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = pa.table(connection.sql(sql))
    assert_same_table(job(spark, tables_dir), expected)
