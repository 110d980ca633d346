"""Flattening and rejection of raw records, on pages built here.

All records below are made up for the test.
"""

import datetime as dt
import json

import pytest

from trackerlake.operators import ingest as I
from trackerlake.schemas import PAGE_SCHEMA
from trackerlake.session import use_utc
from trackerlake.sources.pages import counted_pages

T0 = dt.datetime(2026, 7, 1, 6, 0, 0)


def _pages(spark, payloads, repo=("o", "r")):
    rows = [(i + 1, repo[0], repo[1], T0, i + 1, 200, T0 + dt.timedelta(seconds=i), p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def _one(spark, record):
    pages = _pages(spark, [json.dumps([record])])
    checked = I.checked_records(pages)
    acc = I.accepted_records(checked).collect()
    rej = I.rejected_records(checked).collect()
    return (acc[0] if acc else None), (rej[0].reason if rej else None)


def test_full_record(spark):
    rec = {"id": 88120045317, "number": 7, "title": "  Kettle whistles twice ", "state": "open",
           "created_at": "2025-11-03T21:05:40Z", "updated_at": "2025-11-05T01:15:00+02:00", "closed_at": None,
           "user": {"login": "teapot-owner"}, "assignees": [{"login": "lid-fitter"}],
           "labels": [{"name": "noise"}, {"name": "area: spout"}], "milestone": None,
           "pull_request": None, "body": "text\r\nmore", "node_id": "ignored"}
    row, reason = _one(spark, rec)
    assert reason is None
    assert row.id == 88120045317 and row.number == 7 and row.title == "  Kettle whistles twice "
    assert row.created_at == dt.datetime(2025, 11, 3, 21, 5, 40)
    assert row.updated_at == dt.datetime(2025, 11, 4, 23, 15)
    assert row.labels == ["noise", "area: spout"] and row.assignees == ["lid-fitter"]
    assert row.comments == 0 and row.milestone_title is None and row.pull_request is None
    assert row.user_login == "teapot-owner" and row.body == "text\r\nmore"


@pytest.mark.parametrize("field,value,expected", [
    ("user", None, None), ("user", {}, None), ("milestone", {}, None), ("milestone", {"title": "v1"}, "v1"),
])
def test_nested_parents(spark, field, value, expected):
    row, _ = _one(spark, {"id": 1, field: value})
    got = row.user_login if field == "user" else row.milestone_title
    assert got == expected


def test_label_entries(spark):
    row, reason = _one(spark, {"id": 1, "labels": [None, {}, {"name": ""}, {"name": "a"}, {"name": "a"}]})
    assert reason is None and row.labels == ["a", "a"]
    row, _ = _one(spark, {"id": 1, "labels": None})
    assert row.labels == []
    row, _ = _one(spark, {"id": 1})
    assert row.labels == [] and row.assignees == []


@pytest.mark.parametrize("record,reason", [
    ({"id": 1, "labels": ["a"]}, "bad_labels"),
    ({"id": 1, "labels": "a"}, "bad_labels"),
    ({"id": 1, "assignees": [7]}, "bad_assignees"),
    ({"id": 1, "comments": "x"}, "bad_comments"),
    ({"id": 1, "comments": 1.5}, "bad_comments"),
    ({"id": 1, "created_at": "yesterday"}, "bad_timestamp"),
    ({"id": 1, "closed_at": "2026-13-01T00:00:00Z"}, "bad_timestamp"),
    ({"id": 1, "updated_at": "2026-07-01"}, "bad_timestamp"),
    ({"id": 1, "labels": ["a"], "comments": "x"}, "bad_labels"),
])
def test_rejections(spark, record, reason):
    row, got = _one(spark, record)
    assert row is None and got == reason


def test_comments_absent_null_and_set(spark):
    assert _one(spark, {"id": 1})[0].comments == 0
    assert _one(spark, {"id": 1, "comments": None})[0].comments is None
    assert _one(spark, {"id": 1, "comments": 12})[0].comments == 12


def test_pull_request_forms(spark):
    assert _one(spark, {"id": 1, "pull_request": {}})[0].pull_request is None
    pr = _one(spark, {"id": 1, "pull_request": {"other": 1}})[0].pull_request
    assert pr is not None and tuple(pr) == (None, None, None, None)
    pr = _one(spark, {"id": 1, "pull_request": {"url": "u", "html_url": "h"}})[0].pull_request
    assert pr.url == "u" and pr.html_url == "h" and pr.diff_url is None


def test_fractional_and_offset_times(spark):
    row, _ = _one(spark, {"id": 1, "created_at": "2026-01-01T00:00:00.250-05:00"})
    assert row.created_at == dt.datetime(2026, 1, 1, 5, 0, 0, 250000)


def test_non_objects_and_bad_pages(spark):
    pages = _pages(spark, ['[null, 7, {}, "s", {"id": 5}]', '{"message": "rate limit"}', "[]",
                           '[{"id": 1', "<html>502</html>"])
    checked = I.checked_records(pages)
    acc = I.accepted_records(checked).orderBy("position").collect()
    assert [(r.position, r.id) for r in acc] == [(2, None), (4, 5)]
    reasons = sorted(r.reason for r in I.rejected_records(checked).collect())
    assert reasons == ["not_object", "not_object", "not_object"]


def test_repeated_keys_and_trailing_text(spark):
    use_utc(spark)
    pages = _pages(spark, ['[{"id": 1, "number": 4, "number": 5}, {"id": 2}]', '[{"id": 3}] <html>cut</html>', '[{"id": 4}]\n'])
    rows = I.accepted_records(I.checked_records(pages)).orderBy("id").collect()
    assert [(r.id, r.number) for r in rows] == [(1, 5), (2, None), (4, None)]


def test_relanded_copy_counts_once(spark):
    payload = json.dumps([{"id": 1}])
    rows = [(10, "o", "r", T0, 1, 200, T0, payload), (11, "o", "r", T0, 1, 200, T0 + dt.timedelta(days=1), payload),
            (12, "o", "r", T0, 2, 200, T0, "[]")]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    kept = sorted(r.page_id for r in counted_pages(pages).collect())
    assert kept == [10, 12]
    kept = sorted(r.page_id for r in counted_pages(pages, broadcast_limit=0).collect())
    assert kept == [10, 12]


def test_landing_audit(spark):
    payload = json.dumps([{"id": 1}, {"id": 2}])
    late = T0 + dt.timedelta(hours=30)
    rows = [(1, "o", "r", T0, 1, 200, T0, payload), (2, "o", "r", T0, 1, 200, late, payload),
            (3, "o", "r", T0, 2, 502, T0, "<html>"), (4, "o", "r", T0, 3, 200, T0, "[]")]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    a = I.page_landing_audit(pages, counted_pages(pages)).collect()[0]
    assert (a.pages_landed, a.duplicate_landings, a.late_pages, a.non_array_pages, a.empty_pages,
            a.records, a.last_page_no, a.clean_end) == (4, 1, 1, 1, 1, 2, 3, True)
