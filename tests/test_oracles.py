"""Every job that has a DuckDB statement beside it returns the same rows as the statement."""

import os

import pytest
from tests.oracle import assert_same
from trackerlake.plans import dashboard, history, runs


@pytest.mark.parametrize("name,stamp", [("daily_summary_full", "etl_timestamp"), ("daily_summary_append", "created_at")])
def test_stamped_jobs_match_without_stamp(spark, sf001, name, stamp):
    df = getattr(runs, name)(spark, sf001)
    sql = getattr(runs, name.upper() + "_UNSTAMPED_SQL")
    assert_same(df.drop(stamp), sf001, sql)
