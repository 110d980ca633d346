"""Approximate queries on the real tables stay within their stated error of the exact answer."""

import math
import os

import pytest

from tests.conftest import data_root
from tests.oracle import duckdb_rows
from trackerlake.plans import ingest, reports
from trackerlake.plans.common import LIVE_CTE


def _tables(folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_authors_within_five_percent(spark, folder):
    tables = _tables(folder)
    got = {(r.repo_owner, r.repo_name, r.month): (r.issues, r.approx_authors)
           for r in reports.approx_distinct_contributors(spark, tables).collect()}
    exact = duckdb_rows(tables, f"""WITH {LIVE_CTE}
        SELECT repo_owner, repo_name, strftime(timezone('UTC', created_at), '%Y-%m'), count(*), count(DISTINCT user_login)
        FROM live WHERE user_login IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(exact)
    for owner, name, month, n, authors in exact:
        issues, approx = got[(owner, name, month)]
        assert issues == n and abs(approx - authors) <= 0.05 * authors


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_daily_active_within_five_percent(spark, folder):
    tables = _tables(folder)
    got = {(r.repo_owner, r.repo_name, r.day): r.approx_issues
           for r in ingest.approx_daily_active_issues(spark, tables).collect()}
    exact = duckdb_rows(tables, ingest.ACCEPTED_CTE + """
        SELECT repo_owner, repo_name, CAST(updated_at AS DATE), count(DISTINCT id) FROM accepted
        WHERE id IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(exact)
    for owner, name, day, n in exact:
        assert abs(got[(owner, name, day)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_close_time_quantiles_within_rank_error(spark, folder):
    tables = _tables(folder)
    got = {(r.repo_owner, r.repo_name): r for r in reports.approx_time_to_close_quantiles(spark, tables).collect()}
    rows = duckdb_rows(tables, f"""WITH {LIVE_CTE}
        SELECT repo_owner, repo_name, list((epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0) FROM live
        WHERE state = 'closed' AND created_at IS NOT NULL AND closed_at IS NOT NULL AND closed_at >= created_at
        GROUP BY ALL""")
    assert len(got) == len(rows)
    for owner, name, hours in rows:
        s, n, r = sorted(hours), len(hours), got[(owner, name)]
        assert r.closed_count == n
        for q, value in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            lo = s[min(n, max(1, math.ceil((q - 0.01) * n))) - 1]
            hi = s[min(n, max(1, math.ceil((q + 0.01) * n))) - 1]
            assert lo - 1e-9 <= value <= hi + 1e-9
