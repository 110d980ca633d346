"""Rollback, rebuilt summaries, histories by update time and digests keep their laws. Small rows are made up."""

import datetime as dt

import pytest

from tests.oracle import canon, duckdb_rows
from trackerlake.operators import cohorts as K
from trackerlake.operators import history as H
from trackerlake.operators import summaries as S
from trackerlake.plans import cohorts, history, runs
from trackerlake.schemas import HISTORY_SCHEMA
from trackerlake.sources.tables import read_table

DAY = dt.datetime(2026, 6, 1)


def version(i, start, end=None, **fields):
    at = lambda d: None if d is None else DAY + dt.timedelta(days=d)
    row = {"id": i, "effective_start_date": at(start), "effective_end_date": at(end), "updated_at": at(fields.pop("updated", start)),
           "created_at": at(fields.pop("created", 0)), "state": "open", "repo_owner": "o", "repo_name": "r"} | fields
    return tuple(row.get(f.name) for f in HISTORY_SCHEMA)


def test_rollback_returns_to_the_earlier_state(spark, sf001):
    stored = read_table(spark, sf001, "issue_versions")
    t = dt.datetime(2026, 6, 15)
    back = history.bad_load_rollback(spark, sf001, t)
    drop = lambda df: canon(df.drop("effective_end_date").collect())
    assert drop(H.live_versions(back)) == drop(H.versions_as_of(stored, t - dt.timedelta(microseconds=1)))
    assert canon(H.roll_back(back, t).collect()) == canon(back.collect())


def test_rebuilt_summaries_follow_overlaps_gaps_and_late_writes(spark):
    rows = [
        version(1, 0, 5, comments=3), version(1, 2, 4, state="closed", comments=9), version(1, 2, 4, state="closed", comments=9),
        version(1, 7, state="closed"), version(2, 1, created=-40), version(2, 1, updated=0, state="closed", created=-40),
        version(None, 0), version(3, 3, 3), version(4, 6, created=5, comments=1),
    ]
    df = spark.createDataFrame(rows, HISTORY_SCHEMA)
    # (summary day, day of writing): some are written long after their date, one before it.
    asked = [(n, n) for n in range(-1, 10)] + [(10, 5), (-30, 8), (11, 45)]
    points = [("o", "r", (DAY + dt.timedelta(days=d)).date(), DAY + dt.timedelta(days=t)) for d, t in asked]
    points = spark.createDataFrame(points, "repo_owner string, repo_name string, summary_date date, t timestamp")
    from trackerlake.operators.reports import daily_summary
    for r in S.summaries_at(points, df).collect():
        one = daily_summary(H.versions_as_of(df, r.created_at), r.summary_date).collect()
        want = one[0].asDict() if one else dict.fromkeys(r.asDict(), 0) | {"avg_comments": None}
        for name in ("total_issues", "open_issues", "closed_issues", "avg_comments", "issues_last_7_days", "issues_last_30_days"):
            assert r[name] == want[name], (r, name)


def test_rebuilding_agrees_with_the_reconciliation(spark, sf001):
    rebuilt = {tuple(r)[:3]: r.total_issues for r in runs.summary_history_rebuild(spark, sf001).collect()}
    assert rebuilt == {tuple(r)[:3]: r.history_issues for r in runs.summary_reconciliation(spark, sf001).collect()}


def test_versions_by_update_time_meet_without_gaps(spark, sf001):
    out = history.update_time_history(spark, sf001)
    assert out.where("effective_end_date is null").count() == out.select("id").distinct().count()
    assert out.where("effective_end_date <= effective_start_date").count() == 0


def test_survival_without_open_issues_ends_at_zero(spark):
    rows = [version(i, 0, state="closed", closed_at=DAY + dt.timedelta(days=d)) for i, d in enumerate([1, 1, 2, 9])]
    found = K.open_issue_survival(spark.createDataFrame(rows, HISTORY_SCHEMA), "2026-07-01").orderBy("age_days").collect()
    assert [(r.age_days, r.at_risk, r.closed, r.share_open) for r in found] == [(1, 4, 2, 0.5), (2, 2, 1, 0.25), (9, 1, 1, 0.0)]
    still = spark.createDataFrame(rows + [version(9, 0, created=28)], HISTORY_SCHEMA)
    assert K.open_issue_survival(still, "2026-07-01").orderBy("age_days").first().at_risk == 5
    assert K.open_issue_survival(still.where("state = 'open'"), "2026-07-01").count() == 0


@pytest.mark.parametrize("start", cohorts.RANGE_STARTS)
def test_digests_answer_ranges_within_their_bounds(spark, sf001, start):
    found = {(r.repo_owner, r.repo_name): r for r in cohorts.range_report_from_digests(spark, sf001, [start]).collect()}
    live = "(SELECT * FROM issue_versions WHERE id IS NOT NULL AND effective_end_date IS NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_start_date DESC, updated_at DESC NULLS LAST) = 1)"
    between = f"BETWEEN DATE '{start}' AND DATE '2026-06-30'"
    exact = duckdb_rows(sf001, f"SELECT repo_owner, repo_name, count(*), count(DISTINCT user_login) FROM {live} WHERE created_at::DATE {between} GROUP BY ALL")
    assert {(o, n): c for o, n, c, _ in exact} == {k: r.created for k, r in found.items() if r.created}
    assert all(abs(found[o, n].approx_contributors - users) <= 0.05 * users for o, n, _, users in exact)
    hours = duckdb_rows(sf001, f"""SELECT repo_owner, repo_name, list_sort(list((epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0))
        FROM {live} WHERE state = 'closed' AND closed_at >= created_at AND closed_at::DATE {between} GROUP BY ALL""")
    assert sum(r.closed for r in found.values()) == sum(len(h) for _, _, h in hours)
    for owner, name, values in hours:
        for q, value in ((0.5, found[owner, name].p50_hours), (0.9, found[owner, name].p90_hours)):
            low, high = (values[min(len(values), max(1, -int(-(q + d) * len(values) // 1))) - 1] for d in (-0.01, 0.01))
            assert low - 1e-6 <= value <= high + 1e-6
