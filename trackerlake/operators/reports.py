"""Dashboard and trend reports over issues, grouped per repository.

Every report takes the rows to count (usually the live versions) and groups
per repository. Aggregates run with map-side partial aggregation, so a
repository holding a large share of all issues is pre-reduced before any
shuffle; per-repository rankings use a row limit that Spark applies before
the shuffle as well.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.dates import (
    age_days, as_date, day_text, midnight_days_before, month_text, seconds_between, ts_lit,
)
from trackerlake.functions.text import label_category, normalize_title

REPO = ["repo_owner", "repo_name"]


def _is(col: str, value: str) -> Column:
    return F.coalesce(F.col(col) == value, F.lit(False))


def _kind() -> Column:
    return F.when(F.col("pull_request").isNotNull(), F.lit("pull_request")).otherwise(F.lit("issue"))


def ranked(df: DataFrame, partition: list[str], order: list[Column], limit: int, name: str = "rank") -> DataFrame:
    """Rows numbered 1.. per partition in ``order``, keeping the first ``limit``.

    ``row_number() <= limit`` lets Spark keep only ``limit`` rows per partition
    key on each task before the shuffle, so a hot key ships at most ``limit``
    rows per task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= limit)


# --- headline figures ------------------------------------------------------------------

def daily_summary(live: DataFrame, as_of) -> DataFrame:
    """One summary row per repository for ``as_of``.

    Open and closed count states exactly ``open`` / ``closed``; other states
    count only in the total. "Last N days" starts at midnight N days before
    ``as_of`` and has no upper bound.
    """
    return live.groupBy(*REPO).agg(
        F.lit(as_date(as_of)).alias("summary_date"),
        F.count("*").alias("total_issues"),
        F.count_if(_is("state", "open")).alias("open_issues"),
        F.count_if(_is("state", "closed")).alias("closed_issues"),
        F.count_if(F.col("pull_request").isNotNull()).alias("total_pull_requests"),
        F.count_if(F.col("pull_request").isNotNull() & _is("state", "open")).alias("open_pull_requests"),
        F.avg("comments").cast("double").alias("avg_comments"),
        F.count_if(F.col("created_at") >= midnight_days_before(as_of, 7)).alias("issues_last_7_days"),
        F.count_if(F.col("created_at") >= midnight_days_before(as_of, 30)).alias("issues_last_30_days"),
    )


def summary_metrics(live: DataFrame) -> DataFrame:
    """Dashboard headline figures: totals, rounded average comments, creation range."""
    return live.groupBy(*REPO).agg(
        F.count("*").alias("total_issues"),
        F.count_if(_is("state", "open")).alias("open_issues"),
        F.count_if(_is("state", "closed")).alias("closed_issues"),
        F.count_if(F.col("pull_request").isNotNull()).alias("pull_requests"),
        F.round(F.coalesce(F.avg("comments"), F.lit(0.0)), 2).cast("double").alias("avg_comments"),
        F.min("created_at").alias("min_date"),
        F.max("created_at").alias("max_date"),
    )


def table_status(rows: DataFrame) -> DataFrame:
    """Row count and creation range of every stored row, per repository."""
    return rows.groupBy(*REPO).agg(
        F.count("*").alias("total_records"),
        F.max("created_at").alias("latest_issue"),
        F.min("created_at").alias("earliest_issue"),
    )


def issues_per_day(live: DataFrame) -> DataFrame:
    """Issues created per UTC day (``yyyy-MM-dd`` text); a NULL creation time is its own group."""
    return live.groupBy(*REPO, day_text("created_at").alias("date")).agg(F.count("*").alias("issues_count"))


def state_distribution(live: DataFrame) -> DataFrame:
    """Issue counts by exact state value; NULL is a group of its own."""
    return live.groupBy(*REPO, "state").agg(F.count("*").alias("count"))


def monthly_trends(live: DataFrame) -> DataFrame:
    """Issues by creation month and their stored state now (not closures per month)."""
    return live.groupBy(*REPO, month_text("created_at").alias("month"), "state").agg(F.count("*").alias("count"))


def pr_vs_issues(live: DataFrame) -> DataFrame:
    """Pull requests against plain issues: totals, open, closed, average comments."""
    return live.groupBy(*REPO, _kind().alias("kind")).agg(
        F.count("*").alias("total"),
        F.count_if(_is("state", "open")).alias("open"),
        F.count_if(_is("state", "closed")).alias("closed"),
        F.avg("comments").cast("double").alias("avg_comments"),
    )


def milestone_progress(live: DataFrame) -> DataFrame:
    """Open, closed and total issues per milestone with the share done."""
    return live.where(F.col("milestone_title").isNotNull()).groupBy(*REPO, "milestone_title").agg(
        F.count_if(_is("state", "open")).alias("open"),
        F.count_if(_is("state", "closed")).alias("closed"),
        F.count("*").alias("total"),
    ).withColumn("done_share", F.try_divide(F.col("closed"), F.col("open") + F.col("closed")).cast("double"))


def null_profile(live: DataFrame, columns: list[str]) -> DataFrame:
    """Per repository and column, live rows where the column is NULL, and their share."""
    counts = live.groupBy(*REPO).agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = counts.unpivot([*REPO, "row_count"], columns, "column_name", "null_count")
    return long.select(
        *REPO, "column_name", F.col("null_count").cast("bigint"), "row_count",
        (F.col("null_count") / F.col("row_count")).cast("double").alias("null_fraction"),
    )


# --- rankings -----------------------------------------------------------------------

def top_contributors(live: DataFrame, limit: int = 20) -> DataFrame:
    """The authors with most issues; NULL login is ranked like any other, ties by login."""
    counts = live.groupBy(*REPO, "user_login").agg(F.count("*").alias("count"))
    return ranked(counts, REPO, [F.desc("count"), F.asc_nulls_last("user_login")], limit).select(
        *REPO, "rank", "user_login", "count"
    )


def label_uses(live: DataFrame) -> DataFrame:
    """One row per label element of each issue, repeats kept."""
    return live.select(*REPO, "id", F.explode("labels").alias("label"))


def top_labels(live: DataFrame, limit: int = 15) -> DataFrame:
    """The most used labels, every use counted, ties by label."""
    counts = label_uses(live).groupBy(*REPO, "label").agg(F.count("*").alias("count"))
    return ranked(counts, REPO, [F.desc("count"), F.asc("label")], limit).select(*REPO, "rank", "label", "count")


def recent_issues(live: DataFrame, limit: int = 100) -> DataFrame:
    """The most recently created issues for the dashboard table."""
    order = [F.desc_nulls_last("created_at"), F.desc_nulls_last("number"), F.desc("id")]
    return ranked(live, REPO, order, limit).select(
        *REPO, "rank", "id", "number", "title", "state", "user_login", "created_at", "comments"
    )


def hot_issues_by_comments(live: DataFrame, limit: int = 10) -> DataFrame:
    """The issues or pull requests with the most comments."""
    return ranked(live, REPO, [F.desc_nulls_last("comments"), F.asc("id")], limit).select(
        *REPO, "rank", "id", "number", "title", "state", "comments"
    )


def fetch_window(live: DataFrame, state: str | None = "open", max_pages: int | None = 3, per_page: int = 100) -> DataFrame:
    """The most recently updated issues of one state, capped at ``max_pages`` pages.

    ``state=None`` keeps every state; ``max_pages`` of 0 or None means no cap.
    """
    rows = live if state is None else live.where(F.col("state") == state)
    order = [F.desc_nulls_last("updated_at"), F.desc("id")]
    if max_pages:
        out = ranked(rows, REPO, order, max_pages * min(per_page, 100))
    else:
        out = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*REPO).orderBy(*order)))
    return out.select(*REPO, "rank", "id", "number", "state", "updated_at")


def most_discussed(gains: DataFrame, limit: int = 10) -> DataFrame:
    """The live issues that gained the most comments, ties by smaller id."""
    return ranked(gains, REPO, [F.desc("gained"), F.asc("id")], limit).select(
        *REPO, "rank", "id", "number", "title", "gained", "comments"
    )


def leaderboards(live: DataFrame, users: int = 20, labels: int = 15) -> DataFrame:
    """Contributor and label rankings packed as arrays in rank order, one row per repository."""
    repos = live.select(*REPO).distinct()
    users_arr = top_contributors(live, users).groupBy(*REPO).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "user_login", "count"))),
            lambda s: F.struct(s["user_login"].alias("user_login"), s["count"].alias("issue_count")),
        ).alias("top_contributors")
    )
    labels_arr = top_labels(live, labels).groupBy(*REPO).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "label", "count"))),
            lambda s: F.struct(s["label"].alias("label"), s["count"].alias("count")),
        ).alias("top_labels")
    )
    empty_users = F.array().cast("array<struct<user_login:string,issue_count:bigint>>")
    empty_labels = F.array().cast("array<struct<label:string,count:bigint>>")
    return repos.join(users_arr, REPO, "left").join(labels_arr, REPO, "left").select(
        *REPO,
        F.coalesce("top_contributors", empty_users).alias("top_contributors"),
        F.coalesce("top_labels", empty_labels).alias("top_labels"),
    )


def daily_summary_full(live: DataFrame, as_of, batch_id: str, etl_timestamp) -> DataFrame:
    """The declared daily summary: totals, today's openings and closings, leaderboards, batch stamp."""
    day = as_date(as_of)
    counts = live.groupBy(*REPO).agg(
        F.count("*").alias("total_issues"),
        F.count_if(_is("state", "open")).alias("open_issues"),
        F.count_if(_is("state", "closed")).alias("closed_issues"),
        F.count_if(F.to_date("created_at") == F.lit(day)).alias("new_issues_today"),
        F.count_if(F.to_date("closed_at") == F.lit(day)).alias("closed_issues_today"),
        F.count_if(F.col("pull_request").isNotNull()).alias("total_pull_requests"),
        F.count_if(F.col("pull_request").isNotNull() & _is("state", "open")).alias("open_pull_requests"),
        F.count_if(F.col("pull_request").isNotNull() & _is("state", "closed")).alias("closed_pull_requests"),
    )
    return counts.join(leaderboards(live), REPO, "left").select(
        *REPO,
        F.lit(day).alias("summary_date"),
        "total_issues", "open_issues", "closed_issues", "new_issues_today", "closed_issues_today",
        "total_pull_requests", "open_pull_requests", "closed_pull_requests",
        "top_contributors", "top_labels",
        ts_lit(etl_timestamp).alias("etl_timestamp"),
        F.lit(batch_id).alias("etl_batch_id"),
    )


# --- labels ---------------------------------------------------------------------------

def label_distribution(live: DataFrame) -> DataFrame:
    """Every label with its uses and share of all label uses of the repository."""
    counts = label_uses(live).groupBy(*REPO, "label").agg(F.count("*").alias("uses"))
    w = Window.partitionBy(*REPO)
    return counts.withColumn("share", (F.col("uses") / F.sum("uses").over(w)).cast("double"))


def label_categories(live: DataFrame, sep: str = ":") -> DataFrame:
    """Label uses and distinct labelled issues per category (text before ``sep``, else ``other``)."""
    uses = label_uses(live).withColumn("category", label_category("label", sep))
    return uses.groupBy(*REPO, "category").agg(
        F.count("*").alias("uses"),
        F.count_distinct("id").alias("issues"),
    )


def label_cooccurrence(live: DataFrame) -> DataFrame:
    """Issues carrying each unordered pair of different labels, ``label_a < label_b``.

    Pairs are formed inside each issue's own sorted, distinct label list, so
    the work is per row and no join or group of issues is expanded.
    """
    labels = F.array_sort(F.array_distinct("labels"))
    pairs = F.flatten(
        F.transform(
            labels,
            lambda a, i: F.transform(
                F.slice(labels, i + 2, F.greatest(F.size(labels) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("label_a"), b.alias("label_b")),
            ),
        )
    )
    exploded = live.where(F.size("labels") >= 2).select(*REPO, F.explode(pairs).alias("p"))
    return exploded.groupBy(*REPO, F.col("p.label_a").alias("label_a"), F.col("p.label_b").alias("label_b")).agg(
        F.count("*").alias("issues")
    )


def label_trend_monthly(live: DataFrame) -> DataFrame:
    """Issues created per month carrying each label (each label once per issue)."""
    rows = live.where(F.col("created_at").isNotNull()).select(
        *REPO, month_text("created_at").alias("month"), F.explode(F.array_distinct("labels")).alias("label")
    )
    return rows.groupBy(*REPO, "label", "month").agg(F.count("*").alias("issues"))


# --- people ---------------------------------------------------------------------------

def contributor_activity(live: DataFrame) -> DataFrame:
    """Per author across repositories: issues and pull requests opened, repositories, first and last."""
    return live.where(F.col("user_login").isNotNull()).groupBy("user_login").agg(
        F.count_if(F.col("pull_request").isNull()).alias("issues_opened"),
        F.count_if(F.col("pull_request").isNotNull()).alias("prs_opened"),
        F.count_distinct("repo_owner", "repo_name").alias("repositories"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def approx_distinct_contributors(live: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per creation month, issues and an approximate count of distinct authors.

    A HyperLogLog sketch of 2**log2_size registers is exact for small groups and off by about 1% in large ones.
    """
    rows = live.where(F.col("user_login").isNotNull() & F.col("created_at").isNotNull())
    return rows.groupBy(*REPO, month_text("created_at").alias("month")).agg(
        F.count("*").alias("issues"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_login", log2_size)).alias("approx_authors"),
    )


def assignee_workload(live: DataFrame, as_of) -> DataFrame:
    """Open issues per assignee, with the oldest creation time and mean age in days."""
    rows = live.where(_is("state", "open")).select(
        *REPO, "created_at", F.explode(F.array_distinct("assignees")).alias("assignee")
    )
    return rows.groupBy(*REPO, "assignee").agg(
        F.count("*").alias("open_assigned"),
        F.min("created_at").alias("oldest_created_at"),
        F.avg(age_days("created_at", as_of)).cast("double").alias("mean_age_days"),
    )


def duplicate_titles(live: DataFrame) -> DataFrame:
    """Groups of plain issues whose titles match after normalising case and white space."""
    rows = live.where(F.col("pull_request").isNull() & F.col("title").isNotNull()).select(
        *REPO, "id", normalize_title("title").alias("normalized_title")
    ).where(F.col("normalized_title") != "")
    return rows.groupBy(*REPO, "normalized_title").agg(
        F.count("*").alias("issue_count"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    ).where(F.col("issue_count") >= 2)


# --- ageing and throughput ------------------------------------------------------------

def filter_issues(live: DataFrame, state=None, kind=None, label=None, author=None, since=None, until=None) -> DataFrame:
    """Rows meeting every filter given; a filter left as None is not applied.

    ``kind`` is ``issue`` or ``pull_request``; ``since`` and ``until`` are days,
    both included. Filters are on bare columns so they reach the Parquet scan.
    """
    conds = []
    if state is not None:
        conds.append(F.col("state") == state)
    if kind == "issue":
        conds.append(F.col("pull_request").isNull())
    elif kind == "pull_request":
        conds.append(F.col("pull_request").isNotNull())
    if label is not None:
        conds.append(F.array_contains("labels", label))
    if author is not None:
        conds.append(F.col("user_login") == author)
    if since is not None:
        conds.append(F.col("created_at") >= ts_lit(as_date(since)))
    if until is not None:
        conds.append(F.col("created_at") < ts_lit(as_date(until) + dt.timedelta(days=1)))
    if not conds:
        return live
    return live.where(F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False)))


def stale_open_issues(live: DataFrame, as_of, min_idle_days: int = 180) -> DataFrame:
    """Open issues and pull requests not updated for ``min_idle_days`` days."""
    idle = age_days("updated_at", as_of)
    return live.where(_is("state", "open") & F.col("updated_at").isNotNull()).select(
        "id", *REPO, "number", _kind().alias("kind"), "title", "updated_at", idle.alias("idle_days")
    ).where(F.col("idle_days") >= min_idle_days)


def _open_plain_issues(live: DataFrame, as_of) -> DataFrame:
    return live.where(
        _is("state", "open") & F.col("pull_request").isNull() & F.col("created_at").isNotNull()
    ).withColumn("age", age_days("created_at", as_of))


def long_open_buckets(live: DataFrame, as_of, edges=(30, 90, 180, 365)) -> DataFrame:
    """Open plain issues per half-open age bucket, with mean and maximum age."""
    rows = _open_plain_issues(live, as_of)
    names = [f"{lo}-{hi - 1}" for lo, hi in zip((0, *edges[:-1]), edges)] + [f"{edges[-1]}+"]
    bucket = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names))):
        bucket = F.when(F.col("age") < edge, F.lit(name)).otherwise(bucket)
    return rows.groupBy(*REPO, bucket.alias("bucket")).agg(
        F.count("*").alias("issues"),
        F.avg("age").cast("double").alias("mean_age"),
        F.max("age").cast("int").alias("max_age"),
    )


def long_open_heatmap(live: DataFrame, as_of, min_age: int = 90) -> DataFrame:
    """Open plain issues of age >= ``min_age`` as a creation year by month matrix."""
    rows = _open_plain_issues(live, as_of).where(F.col("age") >= min_age)
    months = [F.count_if(F.month("created_at") == m).alias(f"m{m:02d}") for m in range(1, 13)]
    return rows.groupBy(*REPO, F.year("created_at").alias("year")).agg(*months)


def issue_funnel(live: DataFrame, as_of, min_age: int = 90) -> DataFrame:
    """Rows left after each cumulative filter: all, not a pull request, open, age >= ``min_age``."""
    plain = F.col("pull_request").isNull()
    opened = plain & _is("state", "open")
    aged = opened & F.coalesce(age_days("created_at", as_of) >= min_age, F.lit(False))
    counts = live.groupBy(*REPO).agg(
        F.count("*").alias("s1"), F.count_if(plain).alias("s2"),
        F.count_if(opened).alias("s3"), F.count_if(aged).alias("s4"),
    )
    stages = counts.select(
        *REPO, "s1",
        F.inline(F.array(
            F.struct(F.lit(1).alias("stage_no"), F.lit("all").alias("stage"), F.col("s1").alias("count"), F.col("s1").alias("prev")),
            *[F.struct(F.lit(no).alias("stage_no"), F.lit(name).alias("stage"), F.col(cur).alias("count"),
                       F.col(prev).alias("prev"))
              for no, name, cur, prev in ((2, "not_pull_request", "s2", "s1"), (3, "open", "s3", "s2"),
                                          (4, f"age_ge_{min_age}", "s4", "s3"))],
        )),
    )
    return stages.select(
        *REPO, "stage_no", "stage", "count",
        F.try_divide(F.col("count"), F.col("s1")).cast("double").alias("share_of_first"),
        F.when(F.col("stage_no") == 1, F.lit(1.0))
        .otherwise(F.try_divide(F.col("count"), F.col("prev")).cast("double")).alias("share_of_previous"),
    )


def creation_cohort_close_rate(live: DataFrame) -> DataFrame:
    """Per creation month, plain issues and the share closed within 30 and 90 days."""
    rows = live.where(F.col("pull_request").isNull() & F.col("created_at").isNotNull())
    took = F.when(_is("state", "closed") & F.col("closed_at").isNotNull(), seconds_between("created_at", "closed_at"))
    out = rows.groupBy(*REPO, month_text("created_at").alias("cohort")).agg(
        F.count("*").alias("created"),
        F.count_if(took <= 30 * 86400).alias("closed_30d"),
        F.count_if(took <= 90 * 86400).alias("closed_90d"),
    )
    return out.withColumn("share_30d", (F.col("closed_30d") / F.col("created")).cast("double")) \
        .withColumn("share_90d", (F.col("closed_90d") / F.col("created")).cast("double"))


def _calendar(repos: DataFrame, start: dt.date, end: dt.date, step_days: int, name: str) -> DataFrame:
    """Every repository crossed with the days ``start`` to ``end`` in steps (a small, fixed list)."""
    days = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step_days} DAYS"))
    return repos.select(*REPO, F.explode(days).alias(name))


def backlog_over_time(live: DataFrame, as_of, start="2026-01-01") -> DataFrame:
    """Per day from ``start`` to ``as_of``: opened, closed and open backlog at the end of the day.

    An issue is open at the end of each day from its creation day up to the
    day before it closes (never, when it closes on or before its creation day). The backlog is a running sum of +1 at creation and -1
    at closing, with everything before ``start`` folded into the first day, so
    only per-day counts are shuffled.
    """
    first, last = as_date(start), as_date(as_of)
    rows = live.where(F.col("created_at").isNotNull()).select(
        *REPO, F.to_date("created_at").alias("cd"), F.to_date("closed_at").alias("xd")
    )
    opened = rows.groupBy(*REPO, F.col("cd").alias("day")).agg(F.count("*").alias("opened"))
    closed = live.where(F.col("created_at").isNotNull() & F.col("closed_at").isNotNull()) \
        .groupBy(*REPO, F.to_date("closed_at").alias("day")).agg(F.count("*").alias("closed"))
    spans = rows.where(F.col("xd").isNull() | (F.col("xd") > F.col("cd")))
    plus = spans.select(*REPO, F.greatest("cd", F.lit(first)).alias("day"), F.lit(1).alias("d"))
    minus = spans.where(F.col("xd").isNotNull()).select(
        *REPO, F.greatest("xd", F.lit(first)).alias("day"), F.lit(-1).alias("d"))
    deltas = plus.unionByName(minus).where(F.col("day") <= F.lit(last)) \
        .groupBy(*REPO, "day").agg(F.sum("d").alias("delta"))
    cal = _calendar(live.select(*REPO).distinct(), first, last, 1, "day")
    w = Window.partitionBy(*REPO).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = cal.join(opened, [*REPO, "day"], "left").join(closed, [*REPO, "day"], "left") \
        .join(deltas, [*REPO, "day"], "left")
    return out.select(
        *REPO, "day",
        F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
        F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("open_at_end"),
    )


def weekly_open_close(live: DataFrame, as_of, start="2026-01-05") -> DataFrame:
    """Per Monday-to-Monday week from ``start`` to the week of ``as_of``: opened, closed, net."""
    first = as_date(start)
    last_monday = as_date(as_of) - dt.timedelta(days=as_date(as_of).weekday())
    def week(c: str) -> Column:
        return F.to_date(F.date_trunc("week", c))

    opened = live.where(F.col("created_at").isNotNull()).groupBy(*REPO, week("created_at").alias("week_start")) \
        .agg(F.count("*").alias("opened"))
    closed = live.where(F.col("closed_at").isNotNull()).groupBy(*REPO, week("closed_at").alias("week_start")) \
        .agg(F.count("*").alias("closed"))
    cal = _calendar(live.select(*REPO).distinct(), first, last_monday, 7, "week_start")
    out = cal.join(opened, [*REPO, "week_start"], "left").join(closed, [*REPO, "week_start"], "left")
    o, c = F.coalesce("opened", F.lit(0)).cast("bigint"), F.coalesce("closed", F.lit(0)).cast("bigint")
    return out.select(*REPO, "week_start", o.alias("opened"), c.alias("closed"), (o - c).alias("net"))


def monthly_growth(live: DataFrame, as_of, year: int | None = None) -> DataFrame:
    """Issues created per month from the first month to ``as_of``'s, gaps as 0, with change and running total.

    ``year`` picks that year's months; their changes and totals still count the months before.
    """
    end_month = as_date(as_of).replace(day=1)
    next_month = (end_month + dt.timedelta(days=32)).replace(day=1)
    rows = live.where(F.col("created_at").isNotNull() & (F.col("created_at") < ts_lit(next_month)))
    counts = rows.groupBy(*REPO, F.to_date(F.date_trunc("month", "created_at")).alias("m")).agg(
        F.count("*").alias("created"))
    spans = counts.groupBy(*REPO).agg(F.min("m").alias("m0"))
    cal = spans.select(*REPO, F.explode(F.sequence("m0", F.lit(end_month), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    filled = cal.join(counts, [*REPO, "m"], "left").withColumn("created", F.coalesce("created", F.lit(0)).cast("bigint"))
    w = Window.partitionBy(*REPO).orderBy("m")
    prev = F.lag("created").over(w)
    out = filled.select(
        *REPO, F.date_format("m", "yyyy-MM").alias("month"), "created",
        (F.col("created") - prev).cast("bigint").alias("change"),
        F.try_divide(F.col("created") - prev, prev).cast("double").alias("growth_rate"),
        F.sum("created").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_total"),
    )
    return out if year is None else out.where(F.col("month").startswith(f"{year:04d}-"))


# --- time to close --------------------------------------------------------------------

def close_durations(live: DataFrame, *columns: str) -> DataFrame:
    """Closed live issues with both times set and closing not before creation, with ``hours`` and ``columns``."""
    rows = live.where(
        _is("state", "closed") & F.col("created_at").isNotNull() & F.col("closed_at").isNotNull()
        & (F.col("closed_at") >= F.col("created_at"))
    )
    return rows.select(*REPO, *columns, _kind().alias("kind"),
                       (F.unix_micros("closed_at") - F.unix_micros("created_at")).alias("micros"),
                       (seconds_between("created_at", "closed_at") / 3600.0).alias("hours"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float],
                    widths: tuple[int, ...] = (86_400_000_000, 1_000_000)) -> DataFrame:
    """Exact nearest-rank quantiles of an integer column per group, without gathering a group.

    The q-quantile is the value at rank ceil(q * n). The rank is narrowed
    down through bins of the given ``widths`` (coarsest first), then through
    the distinct values of the last bin: each round counts rows per bin with
    map-side combining, finds the bin holding each sought rank by a running
    sum over the bins of one parent bin only, and keeps only the rows of the
    chosen bins. No task ever holds all values of a group, however large.
    """
    n = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    sought = n.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), F.greatest(F.ceil(F.lit(q) * F.col("_n")), F.lit(1)).alias("r"))
        for name, q in qs.items()])).alias("_t")).select(*keys, "_t.q", "_t.r", F.lit(0).cast("bigint").alias("_p"))
    rows = df.select(*keys, F.col(value).alias("_v"), F.lit(0).cast("bigint").alias("_p"))
    for width in (*widths, None):
        unit = F.col("_v") if width is None else F.floor(F.col("_v") / width)
        counts = rows.groupBy(*keys, "_p", unit.alias("_b")).agg(F.count("*").alias("_c"))
        w = Window.partitionBy(*keys, "_p").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        cum = counts.withColumn("_hi", F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c"))
        hit = sought.join(cum, [*keys, "_p"]).where((F.col("r") > F.col("_lo")) & (F.col("r") <= F.col("_hi")))
        sought = hit.select(*keys, "q", (F.col("r") - F.col("_lo")).alias("r"), F.col("_b").alias("_p"))
        if width is not None:
            chosen = sought.select(*keys, F.col("_p").alias("_b")).distinct()
            rows = rows.withColumn("_b", unit).join(chosen, [*keys, "_b"], "left_semi") \
                .withColumn("_p", F.col("_b")).drop("_b")
    return sought.groupBy(*keys).pivot("q", list(qs)).agg(F.first("_p"))


def time_to_close(live: DataFrame) -> DataFrame:
    """Exact statistics of hours from creation to closing, per repository and kind."""
    d = close_durations(live)
    keys = [*REPO, "kind"]
    stats = d.groupBy(*keys).agg(
        F.count("*").alias("closed_count"),
        F.avg("hours").cast("double").alias("mean_hours"),
        F.max("hours").cast("double").alias("max_hours"),
    )
    q = exact_quantiles(d, keys, "micros", {"median": 0.5, "p90": 0.9})
    def hours(c: str) -> Column:
        return (F.col(c) / F.lit(3_600_000_000.0)).cast("double")

    return stats.join(q, keys).select(
        *keys, "closed_count", "mean_hours",
        hours("median").alias("median_hours"), hours("p90").alias("p90_hours"), "max_hours",
    )


def approx_time_to_close_quantiles(live: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 hours to close per repository; rank error about 1/accuracy."""
    d = close_durations(live)
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy(*REPO).agg(F.count("*").alias("closed_count"), q.alias("_q")).select(
        *REPO, "closed_count",
        F.col("_q")[0].cast("double").alias("p50_hours"),
        F.col("_q")[1].cast("double").alias("p90_hours"),
        F.col("_q")[2].cast("double").alias("p99_hours"),
    )


def label_case_variants(live: DataFrame) -> DataFrame:
    """Labels spelled differently across issues: per label folded to lower case and trimmed, each spelling.

    Only folded labels with two or more spellings are kept; ``uses`` counts
    every element and ``repositories`` the repositories using the spelling.
    Useful to plan a label clean-up across repositories.
    """
    uses = label_uses(live).withColumn("folded_label", F.lower(F.trim("label")))
    per_spelling = uses.groupBy("folded_label", F.col("label").alias("spelling")).agg(
        F.count("*").alias("uses"),
        F.count_distinct("repo_owner", "repo_name").alias("repositories"),
    )
    w = Window.partitionBy("folded_label")
    return per_spelling.withColumn("spellings", F.count("*").over(w)).where(F.col("spellings") >= 2)
