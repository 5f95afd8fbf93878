"""Tests that every job with a reference SQL query returns the same rows as that query."""

import pytest

from linked_facets.cli import discover_jobs
from linked_facets.plans.sql import StatementRegistry
from tests.support import UNSCALABLE_OPERATORS, assert_rows, physical_plan, run_sql

JOBS = discover_jobs()
STATEMENTS = StatementRegistry()
JOBS_WITH_SQL = [name for name in JOBS if name in STATEMENTS]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_typical_release(spark, small_release, name):
    assert_rows(
        JOBS[name](spark, small_release), run_sql(small_release, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_scalable_plans(
    spark, odd_release, as_if_large, written_plans, name
):
    result = JOBS[name](spark, odd_release)
    expected = run_sql(odd_release, STATEMENTS[name])
    assert expected.num_rows
    assert_rows(result, expected)
    plans = "".join([*written_plans, physical_plan(result)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]
