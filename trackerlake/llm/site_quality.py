"""Document quality by hierarchical empirical Bayes: text evidence and the record of the site.

Labelled documents give two things through grouped aggregation. First, how much
each range of a text measure (capitals, symbols, digits, punctuation, word
length, repeated words and passages) speaks for good or bad writing. Second, the
share of good documents of every host and of every path on it. A share built on few labels is drawn towards
the level above: a path towards its host, a host towards all documents. How far
follows from how much hosts differ in truth. A document's probability of being
good joins its evidence with the share of its path, or of the nearest level known.

A null or empty text is judged like any other text without characters. Documents
without a host share one nameless host. Without labels every document is kept.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackerlake.llm.quality_divergence import WINDOW, class_counts
from trackerlake.llm.storage import store

MEASURES = 7
RANGES = 25
KEEP_FROM = 0.5
# Levels of the hierarchy with no more rows than this are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 200_000
# Bounds of the weight, in documents, of the level above.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1000.0


class QualityModel(NamedTuple):
    evidence: list[list[float]]  # log odds by measure and range
    paths: DataFrame  # host, path, share
    hosts: DataFrame  # host, share
    share: float


def repetition(text: str) -> tuple[float, float]:
    """How few of the words are distinct, and the share of words in passages of WINDOW words that occur again.

    The first is 0 if all words differ and 1 if all are the same. It compares
    logarithms, since the share of distinct words falls with length in any writing.
    """
    numbers: dict[str, int] = {}
    words = np.array([numbers.setdefault(word, len(numbers)) for word in text.lower().split()], dtype=np.uint64)
    if len(words) < 2:
        return 0.0, 0.0
    few = 1 - math.log(len(numbers)) / math.log(len(words))
    passages = np.zeros(max(0, len(words) - WINDOW + 1), dtype=np.uint64)
    for k in range(WINDOW):
        passages = passages * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(passages)]
    ordered = np.sort(passages)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return few, 0.0
    repeated = np.zeros(len(words), dtype=bool)
    starts = np.flatnonzero(np.isin(passages, again))
    for k in range(WINDOW):
        repeated[starts + k] = True
    return few, float(repeated.mean())


# A plain function gets a hundred rows at a time, which keeps few long texts in memory.
@F.udf(T.ArrayType(T.DoubleType()))
def _repetition(text: str) -> list[float]:
    return list(repetition(text))


def _measured(documents: DataFrame, host: Column, path: Column) -> DataFrame:
    """Columns ``row`` (the document), ``host``, ``path`` and ``ranges`` (one number a measure)."""
    df = documents.select(
        F.struct("*").alias("row"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    df = class_counts(df.withColumn("repetition", _repetition("text")))
    letters = F.col("n_lower") + F.col("n_upper") + F.col("n_letter")
    written = F.greatest(F.col("n_chars") - F.col("n_space"), F.lit(1))
    shares = [
        F.col("n_upper") / F.greatest(letters, F.lit(1)),
        F.col("n_symbol") / written,
        F.col("n_digit") / written,
        F.col("n_other") / written,
        written / (F.col("n_space") + 1) / 20,
        F.col("repetition")[0],
        F.col("repetition")[1],
    ]
    # Roots spread the small shares, where most documents lie, over more ranges.
    ranges = [F.least(F.floor(F.sqrt(x) * (RANGES - 1)), F.lit(RANGES - 1)).cast("int") for x in shares]
    return df.select("row", "host", "path", F.array(*ranges).alias("ranges"))


def _weight(groups: DataFrame, share: float) -> float:
    """Documents that the level above counts for: the method of moments for shares of (good, n)."""
    row = groups.where("n > 1").agg(
        F.count("*").alias("k"), F.avg(F.pow(F.col("good") / F.col("n") - share, 2)).alias("spread"), F.avg(1 / F.col("n")).alias("one_of")
    ).first()
    noise = share * (1 - share)
    if not row["k"] or noise == 0:
        return MOST_WEIGHT
    between = row["spread"] - noise * row["one_of"]
    return min(MOST_WEIGHT, max(LEAST_WEIGHT, noise / between - 1)) if between > 0 else MOST_WEIGHT


def learn(documents: DataFrame, labels: DataFrame, host: Column, path: Column) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 1 or 0); repeated labels of a document are averaged."""
    votes = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("good"))
    measured = _measured(documents.select("doc_id", "text", host.alias("host"), path.alias("path")), F.col("host"), F.col("path"))
    labelled = store(measured.select("row.doc_id", "host", "path", "ranges").join(votes, "doc_id"), "labelled")
    good, n = labelled.agg(F.coalesce(F.sum("good"), F.lit(0)), F.count("*")).first()
    counts = labelled.select("good", F.posexplode("ranges").alias("measure", "range")).groupBy("measure", "range")
    evidence = [[0.0] * RANGES for _ in range(MEASURES)]
    if 0 < good < n:
        for row in counts.agg(F.sum("good").alias("good"), F.count("*").alias("n")).collect():
            odds = (row["good"] + 0.5) / (good + 0.5 * RANGES) / ((row["n"] - row["good"] + 0.5) / (n - good + 0.5 * RANGES))
            evidence[row["measure"]][row["range"]] = math.log(odds)
    share = (good + 1) / (n + 1)
    sums = (F.sum("good").alias("good"), F.count("*").alias("n"))
    paths = store(labelled.groupBy("host", "path").agg(*sums), "paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    weight = _weight(hosts, share)
    drawn = lambda above, weight: (F.col("good") + weight * above) / (F.col("n") + weight)
    hosts = store(hosts.select("host", drawn(F.lit(share), weight).alias("host_share")), "hosts")
    weight = _weight(paths, share)
    paths = paths.join(hosts, "host").select("host", "path", drawn(F.col("host_share"), weight).alias("path_share"))
    return QualityModel(evidence, store(paths, "path-shares"), hosts, share)


def _level(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def judge(documents: DataFrame, model: QualityModel, host: Column, path: Column) -> DataFrame:
    """Columns ``row`` (the document as it came), ``site_share``, ``score`` (probability of good) and ``kept``."""
    odds = sum(
        (F.array(*map(F.lit, by_range))[F.col("ranges")[i]] for i, by_range in enumerate(model.evidence)), F.lit(0.0)
    )
    df = _measured(documents, host, path).join(_level(model.paths), ["host", "path"], "left").join(_level(model.hosts), "host", "left")
    share = F.coalesce("path_share", "host_share", F.lit(model.share))
    share = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    return (
        df.select("row", share.alias("site_share"), odds.alias("odds"))
        .withColumn("score", 1 / (1 + F.exp(-(F.col("odds") + F.log(F.col("site_share") / (1 - F.col("site_share")))))))
        .select("row", "site_share", "score", (F.col("score") >= KEEP_FROM).alias("kept"))
    )
