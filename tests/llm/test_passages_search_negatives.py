"""Repeated passages, ranked search and hard negatives against plain versions. All texts and vectors are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trackerlake.llm import hard_negatives, ranked_search, repeated_passages

TEXTS = "doc_id bigint, text string, text_key string, id int"


def words(rng, n, vocabulary=400):
    return [f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n)]


def plain_removal(texts):
    """Words that stay, by comparing every window with all earlier ones."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        parts = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or "")
        gone = set()
        for i in range(len(parts) - 19):
            window = tuple(parts[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out[doc_id] = (len(parts), len(gone), " ".join(w for i, w in enumerate(parts) if i not in gone))
    return out


def test_cover_places_meet_at_every_distance():
    places = set((np.arange(0, 2000, repeated_passages.PERIOD)[:, None] + repeated_passages.COVER).ravel().tolist())
    for a in range(100, 113):
        for b in range(500, 513):
            assert any(a + k in places and b + k in places for k in range(repeated_passages.PERIOD))


def test_repeated_passages_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(1)
    passages = [words(rng, n) for n in (19, 20, 21, 27, 60, 300)]
    texts = {}
    for i in range(60):
        parts = words(rng, rng.choice([0, 5, 30, 200]))
        for _ in range(rng.choice([0, 1, 2, 3])):
            parts += rng.choice(passages) + words(rng, rng.choice([0, 1, 17]))
        texts[i * 7 - 50] = rng.choice([" ", "\n", " \t "]).join(parts)
    texts |= {500: texts[6], 501: texts[6], 502: None, 503: "", 504: " \n", 505: "same " * 45, 506: "é x " * 30}
    df = spark.createDataFrame([(i, text, "extra", 0) for i, text in texts.items()], TEXTS)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.without_repeats(df).collect()}
    assert found == plain_removal(texts)


def test_repeated_passages_of_odd_rows(spark):
    text = " ".join(words(random.Random(2), 40))
    rows = [(1, text), (1, text), (None, text), (None, text), (2, text[:-1] + "x")]
    out = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 9, r.n_removed) for r in out) == [(1, 0), (1, 0), (2, 39), (9, 40), (9, 40)]
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_passages.without_repeats(empty).count() == 0


def test_shared_anchors_stand_under_several_ids():
    columns = {"anchor": [1, 2, 2, 3, 3, 4, 4, 4, 5], "at": range(9), "id": [7, 7, 7, 8, 7, 9, 7, 7, 7], "text_no": [0] * 9}
    places = pa.RecordBatch.from_pydict({name: list(values) for name, values in columns.items()})
    batches = iter([places, places.slice(0, 0), places.slice(1, 2)])
    kept = [batch["at"].to_pylist() for batch in repeated_passages.shared_places(batches)]
    # The anchors at the edges of a batch stay, since other batches may hold more of their places.
    assert kept == [[0, 3, 4, 5, 6, 7, 8], [], [1, 2]]


@pytest.mark.parametrize("at_once", [1, 7])
def test_passages_repeated_everywhere_are_found_in_any_batches(spark, at_once):
    rng = random.Random(4)
    everywhere = words(rng, 24)
    texts = {i: " ".join(words(rng, i % 5) + everywhere + words(rng, i % 3)) for i in range(40)}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", at_once)
    try:
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.without_repeats(df).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == plain_removal(texts)


def plain_search(texts, items, depth):
    terms = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts.items()}
    n = sum(map(bool, terms.values()))
    total = sum(map(len, terms.values()))
    df = Counter(t for ts in terms.values() for t in set(ts))
    out = set()
    for item, text in items.items():
        asked = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        scored = []
        for doc_id, ts in terms.items():
            counts, m, score = Counter(ts), 50 + (50 * len(ts) * n) // total, 0
            for t in asked & counts.keys():
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += w * ((1000000000 * counts[t]) // (1000 * counts[t] + 20 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:depth], 1)}
    return out


@pytest.mark.parametrize("block, at_once", [(64, 5000), (4096, 5)])
def test_search_equals_scoring_every_document(spark, monkeypatch, block, at_once):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(3)
    texts = {i: " ".join(words(rng, rng.choice([0, 3, 20, 150]), 900)) for i in range(700)}
    texts |= {i: "W1 w2-w3_Éa 7" for i in range(700, 780)} | {900: None, 901: "...", -5: "w1 " * 3000}
    items = {i: " ".join(words(rng, rng.choice([1, 8, 40]), 900)) for i in range(11)} | {20: None, 21: "unheard-of", 22: "W1, É éa"}
    documents = spark.createDataFrame([(i, t, "extra", 0) for i, t in texts.items()], TEXTS)
    queries = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = [tuple(r) for r in ranked_search.search(documents.repartition(3), queries, 50).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_search(texts, items, 50)


def test_search_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "one"), (None, "one two")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(None, "two")], "item_id bigint, text string")
    assert [tuple(r)[:3] for r in ranked_search.search(documents, queries).collect()] == [(None, 1, None)]
    assert ranked_search.search(documents, queries.limit(0)).count() == 0
    assert ranked_search.search(documents.limit(0), queries).count() == 0


def plain_negatives(rows):
    out = set()
    order = lambda found: sorted(found, key=lambda x: (-x[0], x[1]))
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = [(sum(a * b for a, b in zip(vector, v)), i, x) for i, x, v in rows if i != anchor]
        for positive, positive_id, _ in order(s for s in scored if s[2] == label)[:5]:
            near = order(s for s in scored if s[2] != label and 80 * positive <= 100 * s[0] <= 100 * positive)[:5]
            out |= {(anchor, positive_id, rank, i, positive, score) for rank, (score, i, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("size", [3, 64, 70])
def test_hard_negatives_equal_a_comparison_of_all_pairs(spark, size):
    rng = np.random.default_rng(size)
    vectors = np.floor(256 * rng.normal(size=(300, size)) / math.sqrt(size)).astype(int)
    vectors[50:60], vectors[70] = vectors[5], 0
    rows = [(i, int(rng.integers(4)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, 1, rows[0][2]), (900, None, rows[0][2]), (910, 1, None), (920, 1, [None] * size), (930, 1, [1]), (940, 1, [])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "id bigint, label int, vector array<bigint>, score string")
    found = [tuple(r) for r in hard_negatives.mine(df.repartition(3), F.col("id") % 10 == 0, scale=1).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows)
    assert hard_negatives.mine(df.limit(0), F.col("id") % 10 == 0).count() == 0


@pytest.mark.parametrize("scale", [1, 2**20])
def test_rows_are_compared_once_for_all_positives_of_an_anchor(monkeypatch, scale):
    rng = np.random.default_rng(2)
    vectors, labels = rng.integers(-99, 99, size=(700, 8)) * scale, rng.integers(3, size=700)
    vectors[300:320] = vectors[0]
    rows = hard_negatives.Batch(np.arange(700), labels, vectors, hard_negatives.encode(vectors.astype(float)))
    anchors = hard_negatives.Batch(*(x[:300] for x in rows[:3]), None)
    positives = hard_negatives.find_positives(iter([rows]), anchors, 5)
    compared, intervals = [], hard_negatives.score_intervals
    monkeypatch.setattr(hard_negatives, "score_intervals", lambda a, codes: compared.append(len(a)) or intervals(a, codes))
    positives = positives[np.argsort(positives[:, 0], kind="stable")][2:]  # the first anchor has fewer than the others
    found = hard_negatives.find_negatives(iter([rows]), anchors, positives[:, :2], 5)
    assert sum(compared) == 300
    expected = set()
    for pair, (a, positive, _) in enumerate(positives.tolist()):
        scores = (vectors @ vectors[a]).tolist()
        near = [(-s, i) for i, s in enumerate(scores) if labels[i] != labels[a] and 80 * positive <= 100 * s <= 100 * positive]
        expected |= {(pair, -s, i) for s, i in sorted(near)[:5]}
    assert len(found) == len(expected) and set(map(tuple, found.tolist())) == expected


def test_intervals_hold_the_true_scores():
    rng = np.random.default_rng(1)
    rows, anchors = (np.floor(256 * rng.normal(size=(n, 64)) / 8) for n in (500, 40))
    low, high = hard_negatives.score_intervals(anchors, hard_negatives.encode(rows))
    true = anchors @ rows.T
    assert (low <= true).all() and (true <= high).all() and np.abs((low + high) / 2 - true).mean() < np.abs(true).mean()
