"""Ingest of landed pages: flattening, rejection, profiling and landing audits.

Pages are parsed on the executors; nothing is gathered on the driver. Each
operator takes counted pages (see ``trackerlake.sources.pages.counted_pages``)
or the elements made from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.raw_records import (
    as_record, flatten, is_object, json_type, parse_page, reject_reason, updated_at,
)
from trackerlake.schemas import ISSUE_COLUMNS
from trackerlake.sources.pages import DELIVERY_KEY, PAGE_KEY, page_elements, raw_records

REPO = ["repo_owner", "repo_name"]
ELEMENT_KEY = [*PAGE_KEY, "position"]


def checked_records(pages: DataFrame) -> DataFrame:
    """Every array element of the pages with its reject ``reason`` (NULL when accepted)."""
    recs = raw_records(pages)
    return recs.withColumn("reason", reject_reason(F.col("rec")))


def checked_entries(entries: DataFrame) -> DataFrame:
    """``page_entries`` rows with the raw record and its reject reason; page rows without elements kept."""
    rec = as_record("element")
    return entries.select(*PAGE_KEY, "landed_at", "page_id", "is_array", "position", rec.alias("rec")) \
        .withColumn("reason", F.when(F.col("position").isNotNull(), reject_reason(F.col("rec"))))


def elements_checked(checked: DataFrame) -> DataFrame:
    """The element rows of ``checked_entries``, in the shape of ``checked_records``."""
    return checked.where(F.col("position").isNotNull()).drop("is_array")


def page_status(checked: DataFrame) -> DataFrame:
    """One row per page of ``checked_entries``: whether it is a JSON array and how many elements it has."""
    return checked.groupBy(*PAGE_KEY).agg(
        F.max("is_array").alias("is_array"), F.count("position").alias("elements"))


def accepted_records(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted elements flattened into the issue schema, keyed by page and position.

    A ``{}`` element is accepted with a NULL id; loads reject those later.
    """
    return checked.where(F.col("reason").isNull()).select(*ELEMENT_KEY, *keep, *flatten(F.col("rec")))


def rejected_records(checked: DataFrame) -> DataFrame:
    """The quarantine: rejected elements with their page, position and reason."""
    return checked.where(F.col("reason").isNotNull()).select(*ELEMENT_KEY, "landed_at", "page_id", "reason")


def ingest(pages: DataFrame) -> DataFrame:
    """Accepted records of counted pages in the issue schema with their page and position."""
    return accepted_records(checked_records(pages))


def reject_reasons(checked: DataFrame) -> DataFrame:
    """Per repository and reason, the elements set apart; ``null_id`` counts accepted records without id."""
    null_id = F.col("rec")["id"].isNull() | F.try_variant_get(F.col("rec")["id"], "$", "bigint").isNull()
    reason = F.coalesce(F.col("reason"), F.when(null_id, F.lit("null_id")))
    return checked.select(*REPO, reason.alias("reason")).where(F.col("reason").isNotNull()) \
        .groupBy(*REPO, "reason").agg(F.count("*").alias("rejected"))


def raw_field_profile(pages: DataFrame) -> DataFrame:
    """Top-level keys of raw object records by JSON value type, with records lacking each key.

    One aggregate counts (key, type) pairs plus one marker row per record for
    the total; the single total row is then attached to every key.
    """
    objs = page_elements(pages).where(is_object(F.col("element")))
    fields = objs.select(F.try_variant_get("element", "$", "map<string,variant>").alias("m"))
    pairs = fields.select(F.explode_outer(F.map_entries("m")).alias("kv")).select(
        F.col("kv.key").alias("key_name"), F.col("kv.value").alias("v"))
    keyed = pairs.where(F.col("key_name").isNotNull()).select("key_name", json_type(F.col("v")).alias("value_type"))
    counts = keyed.groupBy("key_name", "value_type").agg(F.count("*").alias("records"))
    total = objs.agg(F.count("*").alias("_total"))
    present = Window.partitionBy("key_name")
    return counts.crossJoin(F.broadcast(total)).select(
        "key_name", "value_type", "records",
        (F.col("_total") - F.sum("records").over(present)).alias("missing_records"),
    )


def page_landing_audit(pages: DataFrame, counted: DataFrame) -> DataFrame:
    """Per delivery: landings, duplicates, late arrivals, error and empty pages, records, clean end."""
    elements = parse_page("payload")
    return landing_audit(pages, counted.select(
        *PAGE_KEY, elements.isNotNull().alias("is_array"), F.size(elements).alias("elements")))


def landing_audit(pages: DataFrame, status: DataFrame) -> DataFrame:
    """The audit of ``page_landing_audit`` from the ``page_status`` of pages that are parsed already."""
    landed = pages.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("pages_landed"),
        (F.count("*") - F.count_distinct("page_no")).alias("duplicate_landings"),
        F.count_if(F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")).alias("late_pages"),
        F.max("page_no").alias("last_page_no"),
    )
    per_page = status.select(*DELIVERY_KEY, "page_no", F.when(F.col("is_array"), F.col("elements")).alias("n"))
    content = per_page.groupBy(*DELIVERY_KEY).agg(
        F.count_if(F.col("n").isNull()).alias("non_array_pages"),
        F.count_if(F.col("n") == 0).alias("empty_pages"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
        F.max_by(F.coalesce(F.col("n") == 0, F.lit(False)), F.col("page_no")).alias("_last_empty"),
    )
    out = landed.join(content, DELIVERY_KEY, "left")
    return out.select(
        *DELIVERY_KEY, "pages_landed", "duplicate_landings", "late_pages",
        "non_array_pages", "empty_pages", "records", "last_page_no",
        F.coalesce("_last_empty", F.lit(False)).alias("clean_end"),
    )


def change_feed(accepted: DataFrame) -> DataFrame:
    """One row per distinct (id, updated_at) from all deliveries, taken from its first fetched copy."""
    rows = accepted.where(F.col("id").isNotNull())
    key = Window.partitionBy("id", "updated_at")
    first = key.orderBy("fetched_at", "page_no", "position")
    out = rows.withColumn("_rn", F.row_number().over(first)).withColumn("copies", F.count("*").over(key)) \
        .where(F.col("_rn") == 1)
    cols = [c for c in ISSUE_COLUMNS if c not in ("id", "updated_at")]
    return out.select("id", "updated_at", *REPO, *cols, F.col("fetched_at").alias("first_fetched_at"), "copies")


def approx_daily_active(accepted: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per repository and UTC day of update, an approximate count of distinct issues.

    A HyperLogLog sketch of 2**log2_size registers is exact for small groups and off by about 1% in large ones.
    """
    rows = accepted.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    return rows.groupBy(*REPO, F.to_date("updated_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", log2_size)).alias("approx_issues"))


def delivery_counts(checked: DataFrame, counted: DataFrame, pages: DataFrame) -> DataFrame:
    """Per delivery: counted pages, elements, accepted, rejected, NULL ids and the last landing."""
    elems = checked.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNull()
                   & F.try_variant_get(F.col("rec")["id"], "$", "bigint").isNull()).alias("null_ids"),
    )
    npages = counted.groupBy(*DELIVERY_KEY).agg(F.count("*").alias("pages"))
    landed = pages.groupBy(*DELIVERY_KEY).agg(F.max("landed_at").alias("last_landed_at"))
    out = npages.join(elems, DELIVERY_KEY, "left").join(landed, DELIVERY_KEY, "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        *DELIVERY_KEY, "pages",
        F.coalesce("records", z).alias("records"),
        F.coalesce("accepted", z).alias("accepted"),
        (F.coalesce("records", z) - F.coalesce("accepted", z)).alias("rejected"),
        F.coalesce("null_ids", z).alias("null_ids"),
        "last_landed_at",
    )


def update_range_of_pages(checked: DataFrame) -> DataFrame:
    """Per page of ``checked_entries``: whether it is a JSON array, and the range of its accepted records' updates."""
    updated = F.when(F.col("position").isNotNull() & F.col("reason").isNull(), updated_at(F.col("rec")))
    return checked.groupBy(*PAGE_KEY).agg(
        F.max("is_array").alias("is_array"), F.min(updated).alias("oldest"), F.max(updated).alias("newest"))


def refetch_windows(pages: DataFrame) -> DataFrame:
    """The update-time windows that failed or missing pages left out of each delivery.

    ``pages`` has one row per page with ``is_array`` and its records' ``oldest`` and
    ``newest`` update. Pages list newest updates first. A gap is an unbroken run of
    page numbers, from 1 to the delivery's last, without a good page. It is found
    between neighbouring good pages, so missing page numbers are never listed. The
    window ends at the oldest update before the gap (the fetch time when there is
    none) and starts at the newest one after it (NULL when there is none: all older
    issues are missing).
    """
    # The places before the first page and after the last one bound the gaps at both ends.
    ends = pages.groupBy(*DELIVERY_KEY).agg(F.max("page_no").alias("_last")).select(
        *DELIVERY_KEY, F.explode(F.array(F.lit(0), F.col("_last") + 1)).alias("page_no"),
        F.lit(None).cast("timestamp").alias("oldest"), F.lit(None).cast("timestamp").alias("newest"))
    good = pages.where("is_array").select(*DELIVERY_KEY, "page_no", "oldest", "newest").unionByName(ends)
    order = Window.partitionBy(*DELIVERY_KEY).orderBy("page_no")
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    return good.select(
        *DELIVERY_KEY,
        (F.col("page_no") + 1).alias("first_page"),
        (F.lead("page_no").over(order) - 1).alias("last_page"),
        F.first("newest", ignorenulls=True).over(after).alias("window_start"),
        F.coalesce(F.last("oldest", ignorenulls=True).over(before), "fetched_at").alias("window_end"),
    ).where("last_page >= first_page")
