"""The versioned history: delta commits read back as the full type-2 result, before and after compaction."""

import datetime as dt
import tempfile

import pytest

from trackerlake.operators import history as H
from trackerlake.plans import store as stores
from trackerlake.plans.store import VersionedHistory
from trackerlake.schemas import HISTORY_SCHEMA, ISSUE_COLUMNS

D1 = dt.datetime(2026, 6, 1, 6)
U = dt.datetime(2026, 5, 1)


def issue(i, state="open", comments=1, updated=U, start=D1, end=None):
    return (i, i, "t", state, U, None, updated, "u", [], [], comments, None, None, None, start, end, "o", "r")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*HISTORY_SCHEMA.fieldNames()).collect())


def test_delta_commits_equal_full_apply(spark):
    base_rows = [issue(1), issue(1, start=D1 + dt.timedelta(hours=1)), issue(2), issue(3, end=D1 + dt.timedelta(1))]
    base_dir = tempfile.mkdtemp(prefix="run-base-", dir="/tmp")
    spark.createDataFrame(base_rows, HISTORY_SCHEMA).write.mode("overwrite").parquet(base_dir)
    store = VersionedHistory(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"), base=base_dir)
    full = spark.read.schema(HISTORY_SCHEMA).parquet(base_dir)
    loads = [
        [issue(1, state="closed", updated=U + dt.timedelta(1)), issue(4)],
        [issue(1, state="open", updated=U + dt.timedelta(2)), issue(2, comments=9), issue(4, comments=3)],
    ]
    for k, recs in enumerate(loads):
        ts = dt.datetime(2026, 7, 1 + k, 12)
        batch = spark.createDataFrame(recs, HISTORY_SCHEMA).select(*ISSUE_COLUMNS, "repo_owner", "repo_name")
        classified = H.classify_batch(H.latest_per_id(batch), H.live_versions(store.read()))
        store.publish_load(classified, ts, f"load {k}")
        full = H.apply_batch(full, classified, ts)
        assert _rows(store.read()) == _rows(full)
    store.compact()
    assert _rows(store.read()) == _rows(full)
    assert [kind for _, kind, _ in store.log()] == ["load", "load", "snapshot"]
    assert _rows(store.read(1)) != _rows(full)


@pytest.mark.parametrize("limit, scans", [(10, 1), (0, 2)])
def test_closures_end_only_open_rows_that_are_older(spark, monkeypatch, limit, scans):
    """Few closures are applied in one scan of the stored rows, many to its open rows only, with the same result."""
    monkeypatch.setattr(stores._close_open_rows, "__defaults__", (limit,))
    end, start = D1 + dt.timedelta(1), D1 + dt.timedelta(2)
    base_dir = tempfile.mkdtemp(prefix="run-base-", dir="/tmp")
    base = [issue(1), issue(1), issue(1, end=end), issue(2), issue(2, end=end), issue(None), issue(None, end=end)]
    spark.createDataFrame(base, HISTORY_SCHEMA).write.mode("overwrite").parquet(base_dir)
    store = VersionedHistory(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"), base=base_dir)
    for k, closing in enumerate((start, start + dt.timedelta(1))):
        record = issue(1, comments=k + 2)
        classified = spark.createDataFrame([record], HISTORY_SCHEMA).selectExpr("*", "'changed' AS change_class")
        store.publish_load(classified, closing, f"load {k}")
    found = store.read()
    last = start + dt.timedelta(1)
    expected = [issue(1, end=start), issue(1, end=start), issue(1, end=end), *base[3:],
                issue(1, comments=2, start=start, end=last), issue(1, comments=3, start=last)]
    assert sorted(map(str, found.select(*HISTORY_SCHEMA.fieldNames()).collect())) == sorted(
        map(str, spark.createDataFrame(expected, HISTORY_SCHEMA).collect()))
    plan = found._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().mkString("\n").count("effective_end_date") == 2 * scans  # the stored and the opened rows
