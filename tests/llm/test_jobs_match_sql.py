"""Tests that corpus jobs with a SQL equivalent match DuckDB's results on the same table."""

import duckdb
import pyarrow as pa
import pytest

from postlens.llm import jobs
from tests.support.sql import assert_same_rows


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_copies, jobs.EXACT_COPIES_SQL),
        (jobs.repeated_passages, jobs.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact copies", "repeated passages"],
)
def test_job_matches_duckdb_on_sample_documents(spark, sample_dir, job, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = pa.table(conn.sql(statement).arrow())
    assert_same_rows(job(spark, sample_dir).toArrow(), expected)
