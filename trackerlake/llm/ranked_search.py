"""Ranked search of many queries over all documents, by a K2-treap on the grid of terms and documents.

A term of a document has an impact: its weight in the corpus times its share in
the document, both whole numbers. A document's score for a query is the sum of
the impacts of the query's terms. Each query gets its ``depth`` best documents.

Documents are taken in blocks. A block is a square grid, a row for each term of
any query and a column for each document. The grid is halved both ways again and
again; cells without an impact are left out, all others hold their largest one.
A query follows the rows of its terms down the grid together: the maxima of its
cells bound the score of every document in their range of columns. Ranges with
the highest bound are followed first, and those whose bound is below the worst
of the best documents so far are dropped. At the bottom the bounds are scores.

Terms are runs of ASCII letters and digits and of non-ASCII characters; only A-Z
are lower-cased. A null text or query has none. Ties go to the smaller id,
documents without an id last. Rows that repeat an id are documents of their own.
Queries that share an id are searched as one, by all their terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from trackerlake.llm.storage import share, store

DEPTH = 50
BLOCK = 1 << 12
QUERIES_AT_ONCE = 5_000
# Ranges of this many documents are followed in waves, the first with so many ranges a query.
RANGE_LEVEL = 6
WAVES = (0, 2, 12, BLOCK)
# Grid cells that a step may follow at once.
MOST_CELLS = 2_000_000
# Reach of the scores' formula: how far a document's length counts, in percent.
LENGTH_PERCENT = 50
LAST_ID = 2**63 - 1

_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
    """What an occurrence count of a term adds to the score of a document of this length."""
    norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n_documents // max(n_terms, 1)
    return weights * (1_000_000_000 * counts // (1000 * counts + 20 * norm))


class Cells(NamedTuple):
    """A level of the grid: the largest impact of each cell, and its four quarters on the level below (-1: empty)."""

    most: np.ndarray
    quarters: np.ndarray


class Treap:
    """The grid of a block of documents. Level 0 has single terms and documents, the last level one cell."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        side = int(max(rows.max(initial=0), columns.max(initial=0), 1))
        codes = np.zeros(len(rows), dtype=np.int64)
        for bit in range(side.bit_length()):
            codes |= ((rows >> bit & 1) << 2 * bit + 1) | ((columns >> bit & 1) << 2 * bit)
        order = np.argsort(codes)
        codes, most = codes[order], values[order].astype(np.float64)
        self.levels = [Cells(most, np.empty((0, 4), dtype=np.int32))]
        for _ in range(side.bit_length()):
            starts = np.flatnonzero(np.append(True, codes[1:] >> 2 != codes[:-1] >> 2)) if len(codes) else codes
            quarters = np.full((len(starts), 4), -1, dtype=np.int32)
            above = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(codes)))
            quarters[above, codes & 3] = np.arange(len(codes))
            most = np.maximum.reduceat(most, starts) if len(codes) else most
            codes = codes[starts] >> 2
            self.levels.append(Cells(most, quarters))


class Best:
    """The highest-scoring documents of each query so far."""

    def __init__(self, n_queries: int, depth: int):
        self.depth = depth
        self.query = np.empty(0, dtype=np.int64)
        self.score = np.empty(0, dtype=np.int64)
        self.id = np.empty(0, dtype=np.int64)
        self.least = np.ones(n_queries)  # a document below this score is none of them

    def offer(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        stays = place < self.depth
        self.query, self.score, self.id = query[stays], score[stays], ids[stays]
        full = place == self.depth - 1
        self.least[query[full]] = score[full]


def search_block(treap: Treap, ids: np.ndarray, queries: list[np.ndarray], best: Best) -> None:
    """Offer each query (the rows of its terms) the documents of a block that may be among its best."""

    def follow(level: int, owner: np.ndarray, start: np.ndarray, pair: np.ndarray, row: np.ndarray, cell: np.ndarray) -> None:
        """A pair is a query (owner) and a range of documents (start); pair, row and cell say where its terms stand."""
        while True:
            bound = np.bincount(pair, weights=treap.levels[level].most[cell], minlength=len(owner))
            may = bound >= best.least[owner]
            if level == 0:
                best.offer(owner[may], bound[may].astype(np.int64), ids[start[may]])
                return
            if level == RANGE_LEVEL:
                order = np.lexsort((-bound, owner))
                place = np.empty(len(owner), dtype=np.int64)
                place[order] = np.arange(len(owner)) - np.searchsorted(owner[order], owner[order])
                for first, last in zip(WAVES, WAVES[1:], strict=False):
                    now = (bound >= best.least[owner]) & (first <= place) & (place < last)
                    below(level, owner, start, pair, row, cell, now)
                return
            if len(cell) > MOST_CELLS and len(owner) > 1:
                half = np.arange(len(owner)) < len(owner) // 2
                below(level, owner, start, pair, row, cell, may & half)
                may = (bound >= best.least[owner]) & ~half
            owner, start, pair, row, cell = step(level, owner, start, pair, row, cell, may)
            level -= 1
            if not len(owner):
                return

    def below(level: int, owner, start, pair, row, cell, chosen: np.ndarray) -> None:
        if chosen.any():
            follow(level - 1, *step(level, owner, start, pair, row, cell, chosen))

    def step(level: int, owner, start, pair, row, cell, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        """Both halves of the chosen ranges, on the level below."""
        number = np.cumsum(chosen) - 1
        held = chosen[pair]
        pair, row, cell = number[pair[held]], row[held], cell[held]
        owner, start = owner[chosen], start[chosen]
        side = 2 * (row >> (level - 1) & 1)
        found = [treap.levels[level].quarters[cell, side + half] for half in (0, 1)]
        pairs = np.concatenate([2 * pair + half for half in (0, 1)])
        cells, rows = np.concatenate(found), np.concatenate([row, row])
        filled = cells >= 0
        pairs, rows, cells = pairs[filled], rows[filled], cells[filled]
        starts = np.repeat(start, 2)
        starts[1::2] += 1 << (level - 1)
        # Ranges without any of the terms go.
        left = np.zeros(2 * len(owner), dtype=bool)
        left[pairs] = True
        return np.repeat(owner, 2)[left], starts[left], (np.cumsum(left) - 1)[pairs], rows, cells

    # Terms without an impact in the block can lie outside its grid.
    queries = [rows[rows < 1 << (len(treap.levels) - 1)] for rows in queries]
    filled = np.array([i for i, rows in enumerate(queries) if len(rows)], dtype=np.int64)
    if len(filled) and len(treap.levels[0].most):
        sizes = [len(queries[i]) for i in filled]
        rows = np.concatenate([queries[i] for i in filled])
        pair = np.repeat(np.arange(len(filled)), sizes)
        zeros = np.zeros(len(rows), dtype=np.int64)
        follow(len(treap.levels) - 1, filled, np.zeros(len(filled), dtype=np.int64), pair, rows, zeros)


def _index(documents: DataFrame, vocabulary: Callable[[], dict[bytes, int]]) -> DataFrame:
    """``id``, number of all terms ``n``, and the known terms with their counts, one row a document."""

    @F.arrow_udf("n bigint, terms array<int>, counts array<int>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = vocabulary().get
        for texts in batches:
            sizes, offsets, terms, counts = [], [0], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
            for text in texts:
                words = terms_of(text.as_py())
                known = np.array([i for i in map(number, words) if i is not None], dtype=np.int32)
                found, times = np.unique(known, return_counts=True)
                sizes.append(len(words))
                offsets.append(offsets[-1] + len(found))
                terms.append(found)
                counts.append(times.astype(np.int32))
            lists = [pa.ListArray.from_arrays(np.array(offsets, np.int32), np.concatenate(x)) for x in (terms, counts)]
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], names=["n", "terms", "counts"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    return documents.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), counted(text).alias("r")).select("id", "r.*")


def _search(documents: DataFrame, queries: Sequence[Row], depth: int) -> DataFrame:
    """(query, id, score) of the best documents of each query, by its place in ``queries``."""
    spark = documents.sparkSession
    numbers: dict[bytes, int] = {}
    asked = [{numbers.setdefault(term, len(numbers)) for text in query.texts for term in terms_of(text)} for query in queries]
    index = store(_index(documents, share(spark, numbers)), "term-counts")
    n_documents, n_terms = index.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = np.zeros(len(numbers), dtype=np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * found + 1))).astype(np.int64)
    # Terms of like weight are neighbours, so that a cell's largest impact is near that of each of its terms.
    by_weight = np.empty(len(numbers), dtype=np.int64)
    by_weight[np.argsort(weights, kind="stable")] = np.arange(len(numbers))
    model = share(spark, (weights, by_weight, [by_weight[list(terms)] for terms in asked]))

    def best_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, rows, queries = model()
        best = Best(len(queries), depth)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                ids, n, terms, counts = batch.slice(at, BLOCK).columns
                sizes = np.diff(terms.offsets.to_numpy())
                terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                lengths = np.repeat(n.to_numpy(), sizes)
                values = impacts(weights[terms], counts, lengths, n_documents, n_terms)
                treap = Treap(rows[terms], np.repeat(np.arange(len(ids)), sizes), values)
                search_block(treap, ids.to_numpy(), queries, best)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.id, best.score)], ["query", "id", "score"])

    return index.mapInArrow(best_of, "query bigint, id bigint, score bigint")


def search(documents: DataFrame, queries: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the best (doc_id, text) for each query (item_id, text).

    Documents with score 0 are left out. Queries are sent to the tasks QUERIES_AT_ONCE at a time.
    """
    grouped = queries.groupBy("item_id").agg(F.collect_list(F.col("text").cast("binary")).alias("texts"))
    spark = documents.sparkSession
    out = None
    for part in batched(grouped.toLocalIterator(), QUERIES_AT_ONCE):
        names = spark.createDataFrame(
            [(i, query.item_id) for i, query in enumerate(part)], f"query bigint, item_id {dict(queries.dtypes)['item_id']}"
        )
        found = _search(documents, part, depth)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth)
        doc_id = F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id")
        found = found.join(F.broadcast(names), "query").select("item_id", "rank", doc_id, "score")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return out
