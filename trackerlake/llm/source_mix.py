"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each of one block of words. Slot i takes the point
i * golden ratio (mod 1) and maps it through the cumulative target weights to a
source, so that every stretch of the mix holds the sources close to their weights.
The k-th slot of a source takes the k-th block of the source, whose documents are
shuffled by hash and laid end to end, and read again from the start when they run
out. So a source gives what its slots hold, which is within a few blocks of its
target. A mix has about MOST_SLOTS slots of equal blocks, or more if blocks would
exceed BLOCK words.

Weights 1, 2, 3 repeat over the sources by name (null last). A target never
exceeds MOST_REPEATS times the words of its source; what lies above is shared
among the others by weight. Documents without words, or with a null text, take
part with size 0 and are never taken.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackerlake.llm.storage import share, store

BLOCK = 256
MOST_SLOTS = 1_000_000
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
SLOTS_PER_GROUP = 1 << 16
DOCUMENT = ["source_no", "part", "nth"]
GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio's fraction, in units of 2**-64


def targets(sizes: list[int]) -> list[float]:
    """Words of each source in the mix; ``sizes`` are in the order of the sources."""
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))]
    out = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        above = {i for i in free if unit * weights[i] > MOST_REPEATS * sizes[i]}
        for i in above or free:
            out[i] = float(MOST_REPEATS * sizes[i]) if above else unit * weights[i]
        left -= sum(out[i] for i in above)
        free = free - above if above else set()
    return out


def _size() -> Column:
    """Words of the text: runs of characters other than ASCII white space."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _before(df: DataFrame, key: str, group: Column, order: list[Column], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same key that come earlier.

    Rows are summed in groups of consecutive rows of a key, so no task holds a whole key.
    """
    df = df.withColumn("part", group)
    parts = df.groupBy(key, "part").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(key, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy(key, "part").orderBy(*order)
    sums = F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    df = df.withColumn("within", sums).withColumn("nth", F.row_number().over(within))
    return df.join(parts, [key, "part"]).withColumn("before", F.col("base") + F.col("within")).drop("base", "within")


class Source(NamedTuple):
    name: str | None
    size: int
    target: float


class Slots(NamedTuple):
    """The slots of a mix (``slot``, ``source_no``) and the words that each holds."""

    table: DataFrame
    block: int


def schedule(spark: SparkSession, sources: list[Source]) -> Slots:
    """Deal the slots of a mix to the sources, which are numbered by their place."""
    goals = np.array([source.target for source in sources])
    total = int(round(goals.sum()))
    block = min(BLOCK, max(1, total // MOST_SLOTS))
    bounds = share(spark, np.cumsum(goals) / max(total, 1))

    @F.pandas_udf("int")
    def source_of(slot: pd.Series) -> pd.Series:
        points = (slot.to_numpy().astype(np.uint64) * GOLDEN) / 2.0**64
        edges = bounds()
        return pd.Series(np.minimum(np.searchsorted(edges, points, side="right"), len(edges) - 1))

    return Slots(spark.range(-(-total // block)).select(F.col("id").alias("slot"), source_of("id").alias("source_no")), block)


def _laid_out(documents: DataFrame) -> tuple[DataFrame, Slots]:
    """Each document with its place in its source (``before``), and the slots of the mix.

    One row for each source is held on the driver.
    """
    spark = documents.sparkSession
    sized = store(documents.select("doc_id", "source", _size().alias("size")), "sizes")
    sums = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sums, key=lambda name: (name is None, name or ""))
    sources = [Source(name, sums[name], goal) for name, goal in zip(names, targets([sums[name] for name in names]), strict=True)]
    table = spark.createDataFrame(
        [(no, *source) for no, source in enumerate(sources)], "source_no int, name string, source_size bigint, target double"
    )
    df = sized.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    # A place in the shuffled order: 31 bits of a hash, of which the first ten choose the group.
    df = df.withColumn("place", F.xxhash64("doc_id", "size").bitwiseAND(2**31 - 1))
    df = _before(df, "source_no", F.shiftright("place", 21), [F.col("place"), F.col("doc_id"), F.col("size")], "size")
    return df, schedule(spark, sources)


def _filled(documents: DataFrame) -> DataFrame:
    """The slots filled with words: the k-th slot of a source takes the k-th block of its documents.

    One row for each block that a reading of a document touches, with the ``slot`` that takes the
    block, null if none does, and the ``words`` that it takes there. ``DOCUMENT`` tells rows of
    ``documents`` apart, equal ones too.
    """
    df, slots = _laid_out(documents)
    numbered = _before(slots.table.withColumn("one", F.lit(1)), "source_no", F.floor(F.col("slot") / SLOTS_PER_GROUP), [F.col("slot")], "one")
    numbered = numbered.select("source_no", "slot", F.col("before").alias("block"))
    df = df.withColumn("reading", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
    df = df.withColumn("start", F.col("before") + F.col("reading") * F.col("source_size"))
    df = df.withColumn("end", F.col("start") + F.col("size"))
    block = F.lit(slots.block).cast("long")
    touched = F.sequence(F.floor(F.col("start") / block), F.floor(F.greatest(F.col("start"), F.col("end") - 1) / block))
    df = df.withColumn("block", F.explode(touched)).join(numbered, ["source_no", "block"], "left")
    words = F.least(F.col("end"), (F.col("block") + 1) * block) - F.greatest(F.col("start"), F.col("block") * block)
    return df.withColumn("words", F.when(F.col("slot").isNotNull(), words).otherwise(0))


def mix(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, one row a document."""
    columns = ["doc_id", "size", "source_size", "target"]
    return _filled(documents).groupBy(*DOCUMENT, *columns).agg(F.sum("words").alias("taken")).select(*columns, "taken")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, in the order of the slots that they begin in.

    A document is there each time that the mix takes half of it or more. Rows that repeat an
    id and a size share what the mix takes of them.
    """
    readings = _filled(documents).where("size > 0").groupBy(*DOCUMENT, "doc_id", "size", "reading").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("slot")
    )
    begun = F.when(2 * F.col("taken") >= F.col("size"), F.col("slot"))
    placed = readings.groupBy("doc_id", "size").agg(
        F.array_sort(F.collect_list(begun)).alias("slots"), F.count_if(F.col("reading") == 0).alias("rows")
    )
    own = F.filter("slots", lambda slot, i: i % F.col("rows") == 0)
    plan = placed.select("doc_id", "size", F.explode(own).alias("slot")).alias("p")
    rows = documents.select(F.struct("*").alias("row"), _size().alias("size")).alias("d")
    same = F.col("d.row.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("d.size") == F.col("p.size"))
    return rows.join(plan, same).select("row", "slot").repartitionByRange("slot").sortWithinPartitions("slot").select("row.*")
