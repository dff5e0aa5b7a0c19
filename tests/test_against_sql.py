"""Jobs compared with their DuckDB statements over the test tables and the odd-rows copy."""

from __future__ import annotations

import pytest

from fixturecast.plans import jobs, oracles

from .compare import assert_same_rows

NAMES = oracles.names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, medium, name):
    df = getattr(jobs, name)(spark, medium)
    assert_same_rows(df, medium, oracles.statement(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, odd, oracles.statement(name))
