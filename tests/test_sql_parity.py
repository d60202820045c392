"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tests.compare import assert_same, duckdb_result
from tests.jobs import ARRIVAL_JOBS, jobs_with_sql

JOBS = jobs_with_sql()
FAST = sorted(n for n in JOBS if n not in ARRIVAL_JOBS)


def test_every_sql_has_a_job():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name", FAST)
def test_small_scale(spark, small_dir, name):
    fn, sql = JOBS[name]
    assert_same(fn(spark, small_dir), duckdb_result(small_dir, sql))


@pytest.mark.parametrize("name", FAST)
def test_odd_rows(spark, odd_dir, name):
    """The odd tables hold NULLs, repeated rows and repeated keys."""
    fn, sql = JOBS[name]
    assert_same(fn(spark, odd_dir), duckdb_result(odd_dir, sql))


@pytest.mark.parametrize("name", sorted(ARRIVAL_JOBS))
def test_arrivals_small_scale(spark, small_dir, name):
    fn, sql = JOBS[name]
    assert_same(fn(spark, small_dir), duckdb_result(small_dir, sql))
