"""Test that every job with a SQL equivalent matches DuckDB's output on the same tables."""

from importlib.resources import files

import pytest

from postlens.cli import discover_jobs
from postlens.jobs import sql
from tests.support.sql import assert_same_rows, run_sql

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if (files(sql) / f"{name}.sql").is_file()
}


def assert_job_matches_sql(spark, job_name, data_dir):
    expected = run_sql(sql.load_sql(job_name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[job_name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_job_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_tables_with_hot_keys_split(
    spark, awkward_dir, split_plans, name
):
    assert_job_matches_sql(spark, name, awkward_dir)
