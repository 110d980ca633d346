"""Label spelling variants and removed work-in-progress prefixes, on rows built here (made-up issues)."""

import datetime as dt

from trackerlake.operators import history as H
from trackerlake.operators import reports as R
from trackerlake.schemas import HISTORY_SCHEMA

D = dt.datetime(2026, 6, 1, 6)


def row(i, title="t", labels=(), start=D, end=None, repo="r"):
    return (i, i, title, "open", D, None, D, "u", [], list(labels), 0, None, None, None, start, end, "o", repo)


def test_label_case_variants(spark):
    rows = [row(1, labels=["Bug", "bug"], repo="a"), row(2, labels=["bug ", "docs"], repo="b"),
            row(3, labels=["docs"], repo="b")]
    got = {(r.folded_label, r.spelling): (r.uses, r.repositories, r.spellings)
           for r in R.label_case_variants(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()}
    assert got == {("bug", "Bug"): (1, 1, 3), ("bug", "bug"): (1, 1, 3), ("bug", "bug "): (1, 1, 3)}


def test_prefix_removals(spark):
    later = D + dt.timedelta(days=1)
    rows = [row(1, "[WIP] Fix cache", end=later), row(1, "Fix cache", start=later),
            row(2, "[WIP] Other", end=later), row(2, "Something else", start=later),
            row(3, "[WIP] Same")]
    got = [(r.id, r.previous_title, r.title, r.changed_at)
           for r in H.prefix_removals(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()]
    assert got == [(1, "[WIP] Fix cache", "Fix cache", later)]


def test_publish_dashboard_matches_reports(spark, sf0001):
    import tempfile

    from trackerlake.plans import reports as P

    out = tempfile.mkdtemp(prefix="run-dash-", dir="/tmp")
    paths = P.publish_dashboard(spark, sf0001, out)
    for name in ("summary_metrics", "top_labels", "recent_issues"):
        written = spark.read.parquet(paths[name])
        direct = getattr(P, name)(spark, sf0001)
        assert sorted(map(tuple, written.select(*direct.columns).collect())) == sorted(map(tuple, direct.collect()))


def test_growth_of_one_year_counts_the_months_before(spark):
    rows = [row(i)[:4] + (dt.datetime(year, month, 5), *row(i)[5:]) for i, (year, month) in
            enumerate([(2025, 12), (2025, 12), (2026, 1), (2026, 3)])]
    live = spark.createDataFrame(rows, HISTORY_SCHEMA)
    got = [(r.month, r.created, r.change, r.running_total)
           for r in R.monthly_growth(live, "2026-03-31", year=2026).orderBy("month").collect()]
    assert got == [("2026-01", 1, -1, 3), ("2026-02", 0, -1, 3), ("2026-03", 1, 1, 4)]
