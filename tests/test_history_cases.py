"""Type-2 loads, repair and point-in-time views on small histories built here (made-up issues)."""

import datetime as dt

from pyspark.sql import functions as F

from trackerlake.operators import history as H
from trackerlake.schemas import HISTORY_SCHEMA, ISSUE_COLUMNS

D1 = dt.datetime(2026, 6, 1, 6, 0, 0)
D2 = dt.datetime(2026, 6, 2, 6, 0, 0)
TS = dt.datetime(2026, 7, 1, 12, 0, 0)
U = dt.datetime(2026, 5, 1, 0, 0, 0)


def issue(i, state="open", comments=1, updated=U, title="t", start=D1, end=None, repo=("o", "r")):
    return (i, i, title, state, U, None, updated, "u", [], ["bug"], comments, None, None, "b", start, end, *repo)


def hist(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def batch(spark, rows):
    return hist(spark, rows).select(*ISSUE_COLUMNS, "repo_owner", "repo_name")


def classes(spark, stored, incoming):
    h = hist(spark, stored)
    b = H.latest_per_id(batch(spark, incoming))
    return {r.id: r.change_class for r in H.classify_batch(b, H.live_versions(h)).collect()}


def test_cases_a_to_k(spark):
    stored = [issue(1), issue(2), issue(3), issue(4), issue(5), issue(6, comments=None),
              issue(7, updated=None)]
    incoming = [
        issue(1), issue(2, state="closed"), issue(3, updated=U + dt.timedelta(days=1)),
        issue(4, title="edited"), issue(5, updated=U - dt.timedelta(days=1)), issue(6, comments=None),
        issue(7, updated=U), issue(9),
    ]
    got = classes(spark, stored, incoming)
    assert got == {1: "unchanged", 2: "changed", 3: "changed", 4: "unchanged", 5: "stale", 6: "unchanged",
                   7: "changed", 9: "new"}


def test_duplicate_in_batch_keeps_latest(spark):
    got = H.latest_per_id(batch(spark, [issue(1, updated=U), issue(1, updated=U + dt.timedelta(days=2)),
                                         issue(1, updated=None)])).collect()
    assert len(got) == 1 and got[0].updated_at == U + dt.timedelta(days=2)


def test_load_closes_and_opens_and_replays_to_nothing(spark):
    stored = hist(spark, [issue(1), issue(2), issue(2, start=D2)])
    records = batch(spark, [issue(2, state="closed"), issue(3), issue(1)])
    after, classified = H.load_batch(stored, records, TS)
    rows = after.collect()
    assert len(rows) == 5
    closed = [r for r in rows if r.id == 2 and r.effective_end_date == TS]
    assert len(closed) == 2
    live = {r.id: r for r in H.live_versions(after).collect()}
    assert live[2].state == "closed" and live[2].effective_start_date == TS and live[3].effective_start_date == TS
    again, cls = H.load_batch(after, records, TS + dt.timedelta(days=1))
    assert sorted(r.change_class for r in cls.collect()) == ["unchanged"] * 3
    assert again.count() == 5


def test_live_versions_picks_latest_start_then_update(spark):
    rows = [issue(1, start=D1, updated=U), issue(1, start=D2, updated=None), issue(1, start=D2, updated=U),
            issue(2, start=D1, end=D2), issue(None)]
    live = H.live_versions(hist(spark, rows)).collect()
    assert [(r.id, r.effective_start_date, r.updated_at) for r in live] == [(1, D2, U)]


def test_as_of_law_equals_current_after_everything(spark):
    rows = [issue(1, start=D1, end=D2), issue(1, state="closed", start=D2), issue(2, start=D1),
            issue(3, start=D1, end=D2)]
    h = hist(spark, rows)
    late = H.versions_as_of(h, dt.datetime(2030, 1, 1))
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, H.live_versions(h).collect()))
    mid = {r.id: r.state for r in H.versions_as_of(h, D1 + dt.timedelta(hours=1)).collect()}
    assert mid == {1: "open", 2: "open", 3: "open"}


def test_repair_laws(spark):
    rows = [issue(1, start=D1, end=D1 + dt.timedelta(hours=23)), issue(1, start=D2, comments=1),
            issue(1, start=D2 + dt.timedelta(days=1), comments=2), issue(1, start=D2 + dt.timedelta(days=1),
                                                                          comments=2),
            issue(2, start=D1), issue(2, start=D1, updated=U + dt.timedelta(days=1)), issue(None)]
    fixed = H.repair_history(hist(spark, rows))
    got = sorted(((r.id, r.effective_start_date, r.effective_end_date, r.comments) for r in fixed.collect()))
    assert got == [(1, D1, D2 + dt.timedelta(days=1), 1), (1, D2 + dt.timedelta(days=1), None, 2),
                   (2, D1, None, 1)]
    again = H.repair_history(fixed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fixed.collect()))


def test_integrity_counts(spark):
    rows = [issue(None), issue(1, start=D1, end=D1 + dt.timedelta(hours=1)), issue(1, start=D2),
            issue(1, start=D2), issue(2, start=D1, end=D2), issue(3, start=D1), issue(3, start=D2, comments=5)]
    r = H.integrity_report(hist(spark, rows)).collect()[0]
    assert (r.null_id_rows, r.duplicate_rows, r.repeated_versions, r.broken_links, r.multi_current_ids,
            r.no_current_ids) == (1, 1, 1, 2, 1, 1)


def test_state_changes_and_reopen(spark):
    rows = [issue(1, start=D1), issue(1, state="closed", start=D2),
            issue(1, state="open", start=D2 + dt.timedelta(days=1)), issue(2, state="closed", start=D1)]
    h = hist(spark, rows)
    ch = sorted((r.id, r.from_state, r.to_state) for r in H.state_changes(h).collect())
    assert ch == [(1, "closed", "open"), (1, "open", "closed")]
    rr = H.reopen_rate(h).collect()[0]
    assert (rr.closed_issues, rr.reopened_issues, rr.reopen_rate) == (2, 1, 0.5)


def test_comment_gains(spark):
    rows = [issue(1, comments=None, start=D1), issue(1, comments=4, start=D2), issue(2, comments=3, start=D1)]
    g = {r.id: r.gained for r in H.comment_gains(hist(spark, rows)).collect()}
    assert g == {1: 4, 2: 0}


def test_stored_rows_of_falls_back_to_shuffle(spark):
    h = hist(spark, [issue(1), issue(2)])
    ids = spark.createDataFrame([(1,)], "id bigint")
    assert [r.id for r in H.stored_rows_of(h, ids, broadcast_limit=0).collect()] == [1]
    assert [r.id for r in H.stored_rows_of(h, ids).where(F.col("id") == 1).collect()] == [1]
