"""Every job that has reference SQL returns the same rows as that SQL over the same tables."""

from __future__ import annotations

import pytest

from pitlake import jobs
from pitlake.reference_sql import reference_sql
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


def _check(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols = df.columns
    assert_same(rows_of_spark(df, cols), rows_of_duck(duck(sf001), SQL[name], cols), name)
