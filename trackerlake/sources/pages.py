"""Landed API pages: choosing the counted copy and splitting pages into raw elements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.raw_records import as_record, parse_page

PAGE_KEY = ["repo_owner", "repo_name", "fetched_at", "page_no"]
DELIVERY_KEY = ["repo_owner", "repo_name", "fetched_at"]

# Re-landed copies are few; up to this many are removed with a broadcast
# anti-join (about 8 bytes each), beyond it with a shuffled one.
BROADCAST_DUPLICATES_LIMIT = 2_000_000


def duplicate_landings(pages: DataFrame) -> DataFrame:
    """``page_id`` of every landed copy that is not the counted one.

    The counted copy of a page (equal repository, fetch time and page number)
    is the earliest landed, then the lowest ``page_id``. Only the small key
    columns are shuffled here, never the payloads.
    """
    w = Window.partitionBy(*PAGE_KEY).orderBy("landed_at", "page_id")
    return (
        pages.select("page_id", "landed_at", *PAGE_KEY)
        .withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") > 1)
        .select("page_id")
    )


def counted_pages(pages: DataFrame, broadcast_limit: int = BROADCAST_DUPLICATES_LIMIT) -> DataFrame:
    """Landed pages with later copies of the same page removed.

    The duplicate set is counted first; it is broadcast only when it is within
    ``broadcast_limit`` rows, so the payload side is never shuffled in the
    usual case and a flood of copies still runs as a sort-merge anti-join.
    """
    dupes = duplicate_landings(pages)
    spread = spread_pages(pages)  # before the join, whose partitions are known only once it has run
    n = dupes.count()
    if n == 0:
        return spread
    if n <= broadcast_limit:
        return spread.join(F.broadcast(dupes), "page_id", "left_anti")
    return pages.join(dupes, "page_id", "left_anti")


def spread_pages(pages: DataFrame) -> DataFrame:
    """Spread pages over every core before parsing when the scan yields fewer partitions than cores.

    Parsing is the costly step and a few large Parquet files may come in as
    only a handful of splits. Only then are the pages dealt out round-robin;
    a scan that already has at least one split per core is left alone and
    nothing is shuffled.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def page_entries(pages: DataFrame) -> DataFrame:
    """Every page with its elements from a single parse.

    One row per array element (``position``, ``element``), plus one row with
    NULL ``position`` for a page with no elements. ``is_array`` tells error
    and truncated pages (not a JSON array) from empty arrays, so page status
    and records come from the same parse.
    """
    parsed = pages.select(*PAGE_KEY, "landed_at", "page_id", parse_page("payload").alias("_arr"))
    return parsed.select(
        *PAGE_KEY, "landed_at", "page_id", F.col("_arr").isNotNull().alias("is_array"),
        F.posexplode_outer("_arr").alias("position", "element"),
    )


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per array element of each page: its 0-based ``position`` and the raw ``element``.

    Pages that are not JSON arrays (error objects, HTML, truncated text) give no rows.
    """
    return elements_of(page_entries(pages))


def elements_of(entries: DataFrame) -> DataFrame:
    """The element rows of ``page_entries``."""
    return entries.where(F.col("position").isNotNull()).select(
        *PAGE_KEY, "landed_at", "page_id", "position", "element")


def raw_records(pages: DataFrame) -> DataFrame:
    """Page elements with each element cast to a struct of raw fields (``rec``, NULL for non-objects)."""
    return page_elements(pages).select(
        *PAGE_KEY, "landed_at", "page_id", "position", as_record("element").alias("rec")
    )
