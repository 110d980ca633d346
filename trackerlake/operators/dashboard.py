"""Figures for an interactive dashboard, counted together in one pass over the live issues."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.dates import day_text, month_text
from trackerlake.operators.reports import _is, _kind, ranked, recent_issues

REPO = ["repo_owner", "repo_name"]


def _by_label(live: DataFrame, labels: Column, *columns: Column) -> DataFrame:
    """One row per issue and label, or one for an issue without labels; ``_first`` marks one row of each issue."""
    rows = live.select(*REPO, *columns, F.posexplode_outer(labels).alias("_place", "label"))
    return rows.withColumn("_first", F.coalesce(F.col("_place") == 0, F.lit(True)))


def _level(*columns: str, of: list[str]) -> Column:
    """Whether a row of a grouping belongs to the set that groups by exactly these columns besides the repository."""
    return reduce(lambda a, b: a & b, [F.col(f"_{c}") == (0 if c in columns else 1) for c in of])


def dashboard_counts(live: DataFrame) -> DataFrame:
    """All counts of the dashboard from one grouping; ``_level`` names the chart a row belongs to."""
    rows = _by_label(
        live, F.col("labels"), "state", "user_login", "comments", "pull_request",
        day_text("created_at").alias("day"), month_text("created_at").alias("month"))
    keys = ["day", "month", "state", "user_login", "label"]
    sets = {"total": [], "day": ["day"], "state": ["state"], "month": ["month", "state"], "user": ["user_login"], "label": ["label"]}
    first = F.col("_first")
    counted = rows.groupingSets([[*map(F.col, REPO), *map(F.col, s)] for s in sets.values()], *map(F.col, [*REPO, *keys])).agg(
        *[F.grouping(k).alias(f"_{k}") for k in keys],
        F.count_if("_first").alias("issues"),
        F.count("label").alias("uses"),
        F.count_if(first & _is("state", "open")).alias("open_issues"),
        F.count_if(first & _is("state", "closed")).alias("closed_issues"),
        F.count_if(first & F.col("pull_request").isNotNull()).alias("pull_requests"),
        F.round(F.coalesce(F.avg(F.when(first, F.col("comments"))), F.lit(0.0)), 2).cast("double").alias("avg_comments"),
    )
    level = reduce(lambda c, kv: c.when(_level(*kv[1], of=keys), F.lit(kv[0])), sets.items(), F.when(F.lit(False), ""))
    return counted.withColumn("_level", level).drop(*[f"_{k}" for k in keys])


def dashboard(counts: DataFrame, live: DataFrame, users: int = 20, labels: int = 15, recent: int = 100) -> DataFrame:
    """One row per repository: headline figures, the five charts' rows and the recent issues, each list in its order."""
    def of(name: str) -> DataFrame:
        return counts.where(F.col("_level") == name)

    def listed(rows: DataFrame, order: list, fields: list, name: str) -> DataFrame:
        """The rows of each repository as one list of ``fields``, sorted by ``order``."""
        pairs = F.array_sort(F.collect_list(F.struct(F.struct(*order).alias("o"), F.struct(*fields).alias("f"))))
        return rows.groupBy(*REPO).agg(F.transform(pairs, lambda x: x["f"]).alias(name))

    count = F.col("issues").alias("count")
    top_users = ranked(of("user"), REPO, [F.desc("issues"), F.asc_nulls_last("user_login")], users)
    top_labels = ranked(of("label").where("label is not null"), REPO, [F.desc("uses"), F.asc("label")], labels)
    latest = recent_issues(live, recent)
    lists = [
        listed(of("day"), ["day"], [F.col("day").alias("date"), F.col("issues").alias("issues_count")], "issues_over_time"),
        listed(of("state"), ["issues", "state"], ["state", count], "state_distribution"),
        listed(top_users, ["rank"], ["user_login", count], "top_contributors"),
        listed(top_labels, ["rank"], ["label", F.col("uses").alias("count")], "top_labels"),
        listed(of("month"), ["month", "state"], ["month", "state", count], "monthly_trends"),
        listed(latest, ["rank"], ["number", "title", "state", "user_login", "created_at", "comments"], "recent_issues"),
    ]
    totals = of("total").select(
        *REPO, F.col("issues").alias("total_issues"), "open_issues", "closed_issues", "pull_requests", "avg_comments")
    out = reduce(lambda a, b: a.join(b, REPO, "left"), lists, totals)
    none = F.array().cast("array<struct<label:string,count:bigint>>")
    return out.withColumn("top_labels", F.coalesce("top_labels", none))


def filter_counts(live: DataFrame) -> DataFrame:
    """Issues and average comments for every combination of the filters state, kind, label and creation year.

    A filter is set to one value or, where its column is NULL, not applied. An issue
    without a value never meets a filter on it.
    """
    names = F.array_distinct(F.filter("labels", lambda x: x.isNotNull()))
    rows = _by_label(live, names, "state", _kind().alias("kind"), "comments", F.year("created_at").alias("year"))
    filters = ["state", "kind", "label", "year"]
    # An issue has a row for each label, so without a label filter only its first row counts.
    sets = [[*REPO, *(f for i, f in enumerate(filters) if bits >> i & 1)] for bits in range(1 << len(filters))]
    found = rows.groupingSets([list(map(F.col, s)) for s in sets], *map(F.col, [*REPO, *filters])).agg(
        *[F.grouping(f).alias(f"_{f}") for f in filters],
        F.count("*").alias("_rows"), F.count_if("_first").alias("_issues"),
        F.avg("comments").cast("double").alias("_row_comments"),
        F.avg(F.when(F.col("_first"), F.col("comments"))).cast("double").alias("_issue_comments"),
    )
    met = reduce(lambda a, b: a & b, [(F.col(f"_{f}") == 1) | F.col(f).isNotNull() for f in filters])
    pick = lambda with_label, without: F.when(F.col("_label") == 0, F.col(with_label)).otherwise(F.col(without))
    return found.where(met).select(
        *REPO, *filters, pick("_rows", "_issues").alias("issues"), pick("_row_comments", "_issue_comments").alias("avg_comments"))
