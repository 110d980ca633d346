"""Windows to fetch again, pages that are not arrays, and ties between records. All pages are made up for the tests."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from trackerlake.functions.raw_records import parse_page
from trackerlake.operators import history as H
from trackerlake.operators import ingest as I
from trackerlake.schemas import PAGE_SCHEMA
from trackerlake.sources.pages import page_entries

NOW = dt.datetime(2026, 7, 3, 6)


def plain_windows(pages, fetched):
    """Gaps of one delivery by listing every page number; ``pages`` maps good ones to their update times."""
    out, last = [], max(pages)
    number = 1
    while number <= last:
        if pages.get(number) is not None:
            number += 1
            continue
        first = number
        while number <= last and pages.get(number) is None:
            number += 1
        before = [p for p in range(first - 1, 0, -1) if pages.get(p)]
        after = [p for p in range(number, last + 1) if pages.get(p)]
        out.append((first, number - 1, max(pages[after[0]]) if after else None, min(pages[before[0]]) if before else fetched))
    return out


def test_refetch_windows_equal_a_walk_over_every_page(spark):
    rng, rows, want = random.Random(1), [], set()
    for delivery in range(60):
        fetched = NOW + dt.timedelta(hours=delivery)
        numbers = [n for n in range(1, rng.randint(2, 12)) if rng.random() < 0.7] or [1]
        pages = {}
        for n in numbers:
            kind = rng.choice(["good", "good", "good", "bad", "empty"])
            times = [fetched - dt.timedelta(hours=10 * n + k) for k in range(3)] if kind == "good" else []
            payload = json.dumps([{"id": k, "updated_at": t.isoformat() + "Z"} for k, t in enumerate(times)] + [{"id": 1}] * (kind == "good"))
            pages[n] = None if kind == "bad" else times
            rows.append((len(rows), "o", "r", fetched, n, 200, fetched, "<html>" if kind == "bad" else payload))
        want |= {(fetched, *gap) for gap in plain_windows(pages, fetched)}
    entries = I.checked_entries(page_entries(spark.createDataFrame(rows, PAGE_SCHEMA)))
    found = I.refetch_windows(I.update_range_of_pages(entries)).collect()
    assert {(r.fetched_at, r.first_page, r.last_page, r.window_start, r.window_end) for r in found} == want
    assert len(found) == len(want) > 30


def test_text_beside_the_array_makes_a_page_unreadable(spark):
    good = ["[]", ' [1, {"a": [2]}] ', '[{"id":1}]\n']
    bad = ['[{"id":1}],"next":2', "[1]],[[2]", "[1],[2]", "[1] x", "[1],", "{}", "", "[1", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, payload string")
    found = [r.n for r in df.orderBy("i").select(F.size(parse_page("payload")).alias("n"), "i").collect()]
    assert found[:3] == [0, 2, 1] and all(n in (None, -1) for n in found[3:])


def page(page_id, repo, fetched, landed, *records):
    payload = json.dumps([{"id": i, "title": title, "updated_at": "2026-07-01T00:00:00Z"} for i, title in records])
    return (page_id, "o", repo, fetched, 1, 200, landed, payload)


def test_ties_of_a_load_end_with_the_repository(spark):
    rows = [(1, None, NOW, 1, 0, owner, name) for owner, name in (("b", "a"), ("a", "z"), ("a", "b"))]
    df = spark.createDataFrame(rows, "id bigint, updated_at timestamp, fetched_at timestamp, page_no int, position int, repo_owner string, repo_name string")
    assert H.latest_per_id(df.repartition(3)).first()[-2:] == ("a", "b")


