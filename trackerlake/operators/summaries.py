"""Operators on the appended daily summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.dates import as_date

REPO = ["repo_owner", "repo_name"]

DEDUP_COLUMNS = [
    "repo_owner", "repo_name", "summary_date", "total_issues", "open_issues", "closed_issues",
    "total_pull_requests", "open_pull_requests", "avg_comments", "issues_last_7_days", "issues_last_30_days",
    "created_at",
]


def latest_summaries(summary: DataFrame) -> DataFrame:
    """One row per repository and day: the last written summary (rows tied on write time are copies)."""
    w = Window.partitionBy(*REPO, "summary_date").orderBy(F.desc("created_at"))
    return summary.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*DEDUP_COLUMNS)


def trend_deltas(latest: DataFrame) -> DataFrame:
    """Totals and open counts with their change since the repository's previous stored day."""
    w = Window.partitionBy(*REPO).orderBy("summary_date")

    def prev(c: str):
        return F.lag(c).over(w)

    return latest.select(
        *REPO, "summary_date", "total_issues", "open_issues",
        (F.col("total_issues") - prev("total_issues")).alias("total_change"),
        (F.col("open_issues") - prev("open_issues")).alias("open_change"),
        F.datediff("summary_date", prev("summary_date")).alias("gap_days"),
    )


def _running_count_at(events: DataFrame, points: DataFrame) -> DataFrame:
    """For each point (repo, t), the sum of event deltas with time <= t.

    Events are aggregated per (repo, time) first, so the running sum per
    repository runs over distinct instants, not over history rows.
    """
    ev = events.groupBy(*REPO, "time").agg(F.sum("delta").alias("delta")).select(
        *REPO, "time", "delta", F.lit(0).alias("_kind"), F.lit(None).cast("date").alias("summary_date"))
    pts = points.select(*REPO, F.col("t").alias("time"), F.lit(0).cast("bigint").alias("delta"),
                        F.lit(1).alias("_kind"), "summary_date")
    w = Window.partitionBy(*REPO).orderBy("time", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return ev.unionByName(pts).withColumn("n", F.sum("delta").over(w)).where(F.col("_kind") == 1) \
        .select(*REPO, "summary_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def valid_issue_events(history: DataFrame) -> DataFrame:
    """+1 / -1 events for the instants where an id starts and stops having a valid version.

    Overlapping versions of one id are merged first, so an id is counted once
    however many of its rows are valid at an instant.
    """
    keys = [*REPO, "id"]
    rows = history.where(F.col("id").isNotNull() & (
        F.col("effective_end_date").isNull() | (F.col("effective_end_date") > F.col("effective_start_date"))))
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    end = F.coalesce("effective_end_date", far)
    w = Window.partitionBy(*keys).orderBy("effective_start_date", F.desc("_end"))
    reach = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    seg = rows.select(*keys, "effective_start_date", end.alias("_end")) \
        .withColumn("_new", F.coalesce(F.col("effective_start_date") > reach, F.lit(True)).cast("int")) \
        .withColumn("_seg", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = seg.groupBy(*keys, "_seg").agg(F.min("effective_start_date").alias("s"), F.max("_end").alias("e"))
    starts = spans.select(*REPO, F.col("s").alias("time"), F.lit(1).cast("bigint").alias("delta"))
    ends = spans.where(F.col("e") < far).select(*REPO, F.col("e").alias("time"), F.lit(-1).cast("bigint").alias("delta"))
    return starts.unionByName(ends)


def reconcile(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Stored summary totals against the issues the history shows valid at each summary's write time."""
    points = latest.select(*REPO, "summary_date", F.col("created_at").alias("t"), "total_issues")
    issues = _running_count_at(valid_issue_events(history), points).withColumnRenamed("n", "history_issues")
    row_events = history.select(*REPO, F.col("effective_start_date").alias("time"), F.lit(1).cast("bigint").alias("delta"))
    rows = _running_count_at(row_events, points).withColumnRenamed("n", "history_rows")
    out = points.join(issues, [*REPO, "summary_date"], "left").join(rows, [*REPO, "summary_date"], "left")
    return out.select(
        *REPO, "summary_date", F.col("total_issues").alias("stored_total"),
        F.coalesce("history_issues", F.lit(0).cast("bigint")).alias("history_issues"),
        F.coalesce("history_rows", F.lit(0).cast("bigint")).alias("history_rows"),
        (F.col("total_issues") - F.coalesce("history_issues", F.lit(0).cast("bigint"))).alias("excess"),
    )


def replace_day(stored: DataFrame, new_rows: DataFrame, day) -> DataFrame:
    """The summary table after writing ``new_rows`` for ``day``: that day's rows of the same repositories go."""
    d = as_date(day)
    replaced = new_rows.select(*REPO).distinct().withColumn("_replaced", F.lit(True))
    kept = stored.join(replaced, REPO, "left").where(
        (F.col("summary_date") != F.lit(d)) | F.col("summary_date").isNull() | F.col("_replaced").isNull()
    ).drop("_replaced")
    return kept.unionByName(new_rows.select(*stored.columns))


# What a summary counts, from a version's fields; each is a sum over the issues valid at an instant.
_MEASURES = {
    "total_issues": "1",
    "open_issues": "int(state <=> 'open')",
    "closed_issues": "int(state <=> 'closed')",
    "total_pull_requests": "int(is_pull)",
    "open_pull_requests": "int(is_pull and state <=> 'open')",
    "_comments": "coalesce(comments, 0)",
    "_commented": "int(comments is not null)",
}


def valid_spans(history: DataFrame) -> DataFrame:
    """Spans of time (``start``, ``end``) in which one version of an issue is the valid one.

    Versions can overlap; the one with the latest start, then the latest
    ``updated_at``, counts. An issue's versions are compared at their own starts and
    ends only, so the work does not depend on how many instants are asked for.
    """
    key = [*REPO, "id"]
    rows = history.where(F.col("id").isNotNull()).dropDuplicates([*key, "effective_start_date", "updated_at"]).select(
        *key, F.col("effective_start_date").alias("_from"), F.col("effective_end_date").alias("_to"), "updated_at",
        F.struct("state", "comments", "created_at", F.col("pull_request").isNotNull().alias("is_pull")).alias("_issue"))
    cuts = rows.select(*key, F.explode(F.array("_from", "_to")).alias("start")).where("start is not null").distinct()
    valid = cuts.join(rows, key).where("_from <= start and (_to is null or _to > start)")
    chosen = valid.groupBy(*key, "start").agg(F.max_by("_issue", F.struct("_from", "updated_at")).alias("_issue"))
    # At a cut without a valid version the issue is gone until the next one.
    all_cuts = cuts.join(chosen, [*key, "start"], "left")
    spans = all_cuts.withColumn("end", F.lead("start").over(Window.partitionBy(*key).orderBy("start")))
    return spans.where("_issue is not null").select(*key, "start", "end", "_issue.*")


def summaries_at(points: DataFrame, history: DataFrame) -> DataFrame:
    """The daily summary of each (repository, ``summary_date``, ``t``) over the issues valid at instant ``t``.

    Each span adds its issue at its start and takes it away at its end, so running
    sums over the instants give all totals in one pass. Recently created issues also
    depend on the summary's date; each is counted on the few dates it is recent on.
    """
    spans = valid_spans(history)
    sums = [F.expr(f"sum(_sign * {value})").alias(name) for name, value in _MEASURES.items()]
    events = spans.select("*", F.explode(F.array(F.struct(F.col("start").alias("time"), F.lit(1).alias("_sign")),
                                                 F.struct(F.col("end").alias("time"), F.lit(-1).alias("_sign")))).alias("_e"))
    events = events.select("*", "_e.*").where("time is not null").groupBy(*REPO, "time").agg(*sums)
    asked = points.select(*REPO, F.col("t").alias("time"), "summary_date",
                          *[F.lit(0).cast("bigint").alias(name) for name in _MEASURES])
    so_far = Window.partitionBy(*REPO).orderBy("time", F.asc_nulls_first("summary_date")).rowsBetween(Window.unboundedPreceding, 0)
    totals = events.withColumn("summary_date", F.lit(None).cast("date")).unionByName(asked).select(
        *REPO, "summary_date", *[F.sum(name).over(so_far).alias(name) for name in _MEASURES]).where("summary_date is not null")

    # Summaries can be written some days after or before their date, which widens the dates a span can matter to.
    early, late = F.datediff(F.to_date("t"), "summary_date"), F.datediff("summary_date", F.to_date("t"))
    lags = points.agg(F.greatest(F.max(early), F.lit(0)).alias("early"), F.greatest(F.max(late), F.lit(0)).alias("late"))
    grouped = spans.where("created_at is not null").groupBy(
        *REPO, "start", "end", F.to_date("created_at").alias("created")).agg(F.count("*").alias("n"))
    first = F.date_sub(F.to_date("start"), F.col("early"))
    last = F.least(F.date_add("created", 30), F.date_add(F.to_date("end"), F.col("late")))
    dated = grouped.crossJoin(F.broadcast(lags)).where(first <= last)
    dated = dated.select("*", F.explode(F.sequence(first, last)).alias("summary_date"))
    recent = points.join(dated, [*REPO, "summary_date"]).where("start <= t and (end is null or end > t)")
    recent = recent.groupBy(*REPO, "summary_date").agg(
        F.sum(F.when(F.col("summary_date") <= F.date_add("created", 7), F.col("n"))).alias("last_7"), F.sum("n").alias("last_30"))
    n = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return points.join(totals, [*REPO, "summary_date"]).join(recent, [*REPO, "summary_date"], "left").select(
        *REPO, "summary_date", *[n(c).alias(c) for c in list(_MEASURES)[:5]],
        F.try_divide("_comments", "_commented").cast("double").alias("avg_comments"),
        n("last_7").alias("issues_last_7_days"), n("last_30").alias("issues_last_30_days"), F.col("t").alias("created_at"))
