"""Every job with reference SQL returns exactly what the SQL returns."""

import pytest

from audiencekit.plans import jobs, oracles
from tests.compare import assert_matches_sql, duck

NAMES = oracles.names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, f"{name}_job")(spark, sf001)
    assert_matches_sql(df, duck(sf001), oracles.sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, f"{name}_job")(spark, odd)
    assert_matches_sql(df, duck(odd), oracles.sql(name))
