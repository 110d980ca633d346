"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Components of a vector are first multiplied by ``scale`` and rounded down. A row's
score is the inner product of its vector with the anchor's, in whole numbers. An anchor's positives are the ``positives`` highest-scoring other rows of
its label. For each of them, the negatives are the ``negatives`` highest-scoring
rows of other labels whose score is at least ``LEAST_PERCENT`` of the positive's
and not above it. Ties go to the smaller id.

Every vector is turned by a random rotation and stored as one bit a component
(its sign) together with its length and its alignment, the cosine between the
vector and its code. Counting bits gives the product of a code and an anchor,
which estimates the score. What the code leaves out is a vector at right angles
to it, whose length follows from the alignment, so that the Cauchy-Schwarz
inequality bounds its part in the score. The two give an interval that holds the
true score, and only rows whose interval reaches the best so far are scored.

Rows without a label or vector, with a component that is null or not finite, or
with another number of components than most rows take no part. Rows that repeat an
id are rows of their own, but none is a positive of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.llm.storage import share, store

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
SCALE = 256
ANCHORS_AT_ONCE = 20_000
# Rows and anchors whose intervals a task holds at once.
ROWS, ANCHORS = 2048, 256
PAIRS = 1 << 16
# One pair costs as much by itself as this many in a matrix product.
SPARSE = 16
ANCHOR_BITS = 8


class Codes(NamedTuple):
    """One-bit codes of rotated vectors, packed in 64-bit words."""

    bits: np.ndarray
    length: np.ndarray
    alignment: np.ndarray


@cache
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(13).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray) -> Codes:
    turned = vectors @ rotation(vectors.shape[1]).T
    length = np.linalg.norm(turned, axis=1)
    # A code has length 1: each component is plus or minus one over the root of their number.
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]) / np.maximum(length, 1e-300)
    return Codes(_packed(turned > 0), length, np.minimum(alignment, 1.0))


def _packed(bits: np.ndarray) -> np.ndarray:
    filled = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(filled, axis=1).view(np.uint64)


def score_intervals(anchors: np.ndarray, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest score that each row can have with each anchor (anchors in rows)."""
    size = anchors.shape[1]
    turned = anchors @ rotation(size).T
    # Components of an anchor become whole numbers of ANCHOR_BITS bits, counted bit by bit.
    low, high = turned.min(axis=1, keepdims=True), turned.max(axis=1, keepdims=True)
    unit = np.maximum((high - low) / (2**ANCHOR_BITS - 1), 1e-300)
    steps = np.rint((turned - low) / unit).astype(np.int64)
    ones = np.zeros((len(anchors), len(codes.bits)), dtype=np.int32)
    for bit in range(ANCHOR_BITS):
        plane = _packed(steps >> bit & 1 == 1)
        for word in range(plane.shape[1]):
            ones += np.bitwise_count(plane[:, word, None] & codes.bits[None, :, word]).astype(np.int32) << bit
    positive = np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int64)
    rounded = low + steps * unit
    product = (2 * (ones * unit + positive * low) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(size)
    lost = np.linalg.norm(turned - rounded, axis=1)[:, None]

    squares = (turned**2).sum(axis=1)[:, None]
    aside = np.sqrt(np.maximum(squares - np.maximum(np.abs(product) - lost, 0) ** 2, 0))
    reach = aside * np.sqrt(1 - codes.alignment**2) + lost * codes.alignment
    middle, reach = product * codes.alignment * codes.length, reach * codes.length
    slack = 1e-6 * (1 + np.sqrt(squares) * codes.length)
    return middle - reach - slack, middle + reach + slack


class Ranked:
    """The first ``depth`` rows of each list so far: highest score, then smallest id."""

    def __init__(self, n_lists: int, depth: int):
        self.depth = depth
        self.rows = np.empty((0, 3), dtype=np.int64)  # list, score, id
        self.least = np.full(n_lists, -np.inf)  # a row below this score has no place in the list

    def offer(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(lists):
            return
        rows = np.concatenate([self.rows, np.stack([lists, scores, ids], axis=1)])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[place < self.depth]
        full = rows[place == self.depth - 1]
        self.least[full[:, 0]] = full[:, 1]


class Batch(NamedTuple):
    """Rows of a task with their codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: Codes


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            ids, labels, vectors = batch.slice(at, ROWS).columns
            vectors = vectors.flatten().to_numpy().reshape(len(ids), -1)
            yield Batch(ids.to_numpy(), labels.to_numpy(), vectors, encode(vectors.astype(float)))


def _scores(anchors: np.ndarray, a: np.ndarray, rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """The scores of pairs of places.

    When many pairs of a block are left, one matrix product is cheaper than pairing
    vectors. It is taken if floats hold every sum exactly.
    """
    if len(a) * SPARSE > len(anchors) * len(rows):
        x, y = anchors.astype(float), rows.astype(float)
        if np.abs(x).max() * np.abs(y).max() * x.shape[1] < 2**53:
            return (x @ y.T)[a, r].astype(np.int64)
    parts = range(0, len(a), PAIRS)
    scores = [np.einsum("ij,ij->i", anchors[a[i : i + PAIRS]], rows[r[i : i + PAIRS]]) for i in parts]
    return np.concatenate([np.empty(0, dtype=np.int64), *scores])


def _parts(n: int) -> list[slice]:
    return [slice(at, min(at + ANCHORS, n)) for at in range(0, n, ANCHORS)]


def _joined(best: list[Ranked], starts: list[int]) -> np.ndarray:
    """The rows of all parts, whose lists are numbered from ``starts``."""
    return np.concatenate([np.empty((0, 3), dtype=np.int64), *(b.rows + [start, 0, 0] for b, start in zip(best, starts, strict=True))])


def find_positives(batches: Iterator[Batch], anchors: Batch, depth: int) -> np.ndarray:
    """Rows (place of the anchor, score, id) of the same label."""
    parts = _parts(len(anchors.ids))
    best = [Ranked(part.stop - part.start, depth) for part in parts]
    for rows in batches:
        for part, found in zip(parts, best, strict=True):
            vectors = anchors.vectors[part]
            _, high = score_intervals(vectors.astype(float), rows.codes)
            may = (anchors.labels[part, None] == rows.labels) & (anchors.ids[part, None] != rows.ids)
            a, r = np.nonzero(may & (high >= found.least[:, None]))
            found.offer(a, _scores(vectors, a, rows.vectors, r), rows.ids[r])
    return _joined(best, [part.start for part in parts])


def find_negatives(batches: Iterator[Batch], anchors: Batch, positives: np.ndarray, depth: int) -> np.ndarray:
    """Rows (place in ``positives``, score, id) of other labels.

    ``positives`` holds the anchor's place and the score, in order of the places. A row is
    scored once for an anchor and then offered to each of its positives.
    """
    owners, first, counts = np.unique(positives[:, 0], return_index=True, return_counts=True)
    score, floor = positives[:, 1], -(-LEAST_PERCENT * positives[:, 1] // 100)
    parts, ends = _parts(len(owners)), np.append(first, len(positives))
    lists = [slice(ends[part.start], ends[part.stop]) for part in parts]
    best = [Ranked(pairs.stop - pairs.start, depth) for pairs in lists]
    for rows in batches:
        for part, pairs, found in zip(parts, lists, best, strict=True):
            owner, start, count = owners[part], first[part] - pairs.start, counts[part]
            least = np.minimum.reduceat(np.maximum(found.least, floor[pairs]), start)
            most = np.maximum.reduceat(score[pairs], start)
            vectors = anchors.vectors[owner]
            low, high = score_intervals(vectors.astype(float), rows.codes)
            may = (anchors.labels[owner, None] != rows.labels) & (low <= most[:, None]) & (high >= least[:, None])
            a, r = np.nonzero(may)
            scores = _scores(vectors, a, rows.vectors, r)
            near = (least[a] <= scores) & (scores <= most[a])
            a, r, scores = a[near], r[near], scores[near]
            for k in range(count.max()):
                has = np.flatnonzero(k < count[a])
                pair, reached = start[a[has]] + k, scores[has]
                fits = (floor[pairs][pair] <= reached) & (reached <= score[pairs][pair]) & (found.least[pair] <= reached)
                found.offer(pair[fits], reached[fits], rows.ids[r[has[fits]]])
    return _joined(best, [pairs.start for pairs in lists])


def _first(found: DataFrame, key: str, depth: int) -> DataFrame:
    """Join what the tasks found: the first rows of each key, numbered from 1 by ``rank``."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth)


def _usable(rows: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of the usual number of finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = rows.where("id is not null and label is not null and vector is not null").where(F.forall("vector", finite))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0)).where(F.size("vector") > 0)


def mine(
    vectors: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES
) -> DataFrame:
    """Columns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``id`` (bigint), ``label`` (int) and ``vector`` (numbers); ``is_anchor`` is a condition on them.
    Anchors are sent to the tasks ANCHORS_AT_ONCE at a time.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors.select("id", "label", F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("anchor")))
    whole = F.transform("vector", lambda x: F.floor(scale * x))
    rows = store(rows.withColumn("vector", whole), "vectors")
    dealt = rows.select("id", "label", "vector")
    if dealt.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        dealt = dealt.repartition(spark.sparkContext.defaultParallelism)
    names = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    out = spark.createDataFrame([], names)
    for part in batched(rows.where("anchor").toLocalIterator(), ANCHORS_AT_ONCE):
        anchors = Batch(np.array([r.id for r in part]), np.array([r.label for r in part]), np.array([r.vector for r in part]), None)
        shared = share(spark, anchors)

        def same_label(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            found = find_positives(_batches(batches), shared(), positives)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.T], ["anchor", "score", "id"])

        found = _first(dealt.mapInArrow(same_label, "anchor bigint, score bigint, id bigint"), "anchor", positives)
        found = found.select("anchor", "score", "id").toPandas().to_numpy(dtype=np.int64).reshape(-1, 3)
        found = found[np.argsort(found[:, 0], kind="stable")]
        pairs = share(spark, found[:, :2])

        def other_labels(batches: Iterator[pa.RecordBatch], shared=shared, pairs=pairs) -> Iterator[pa.RecordBatch]:
            found = find_negatives(_batches(batches), shared(), pairs(), negatives)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.T], ["pair", "score", "id"])

        named = spark.createDataFrame(
            [(i, int(anchors.ids[a]), int(id_), int(score)) for i, (a, score, id_) in enumerate(found)],
            "pair bigint, anchor_id bigint, positive_id bigint, positive_score bigint",
        )
        mined = _first(dealt.mapInArrow(other_labels, "pair bigint, score bigint, id bigint"), "pair", negatives)
        mined = mined.join(F.broadcast(named), "pair").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        out = out.unionByName(mined)
    return out
