"""Reports that follow authors and issues over time: retention, survival and first answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.dates import ts_lit
from trackerlake.operators.history import live_versions
from trackerlake.operators.reports import _is, close_durations, exact_quantiles, monthly_growth

REPO = ["repo_owner", "repo_name"]
DAY_MICROS = 86_400_000_000


def contributor_retention(live: DataFrame) -> DataFrame:
    """Per repository and cohort month, how many of its authors open an issue in each later month.

    An author's cohort is the month of their first issue in the repository. Each
    author's months are gathered once as a short list, so authors are never joined
    with themselves.
    """
    month = (F.year("created_at") * 12 + F.month("created_at") - 1).alias("month")
    rows = live.where("user_login is not null and created_at is not null")
    authors = rows.groupBy(*REPO, "user_login").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months")
    active = authors.select(*REPO, first.alias("first"), F.explode(F.transform("months", lambda m: m - first)).alias("months_since"))
    counts = active.groupBy(*REPO, "first", "months_since").agg(F.count("*").alias("active_authors"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_authors"))).over(Window.partitionBy(*REPO, "first"))
    cohort = F.date_format(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)), "yyyy-MM")
    return counts.withColumn("cohort_size", size).select(
        *REPO, cohort.alias("cohort"), "months_since", "cohort_size", "active_authors",
        (F.col("active_authors") / F.col("cohort_size")).alias("retention"))


def open_issue_survival(live: DataFrame, as_of) -> DataFrame:
    """The share of plain issues still open at each age at which one was closed: the Kaplan-Meier estimate.

    Open issues count as at risk up to their age at ``as_of``, so slow issues are not
    left out as they are from closing times. Ages are whole days.
    """
    now = ts_lit(as_of)
    issues = live.where("pull_request is null and created_at is not null")
    closed = _is("state", "closed") & (F.col("closed_at") >= F.col("created_at"))
    still_open = _is("state", "open") & (F.col("created_at") <= now)
    end = F.when(closed, F.col("closed_at")).when(still_open, now)
    age = F.floor((F.unix_micros(end) - F.unix_micros("created_at")) / DAY_MICROS).cast("bigint")
    ages = issues.select(*REPO, age.alias("age_days"), closed.alias("_closed")).where("age_days is not null").groupBy(
        *REPO, "age_days").agg(F.count("*").alias("n"), F.count_if("_closed").alias("closed"))
    by_age = Window.partitionBy(*REPO).orderBy("age_days")
    older = F.sum("n").over(by_age.rowsBetween(0, Window.unboundedFollowing))
    rows = ages.withColumn("at_risk", older).where("closed > 0")
    stays = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select(*REPO, "age_days", "at_risk", "closed", stays.alias("share_open"))


def time_to_first_comment(history: DataFrame, since) -> DataFrame:
    """Per repository, how long plain issues created from ``since`` on wait until the history first shows a comment."""
    seen = history.where("id is not null and comments >= 1").groupBy("id").agg(F.min("effective_start_date").alias("first_seen"))
    issues = live_versions(history).where(F.col("pull_request").isNull() & (F.col("created_at") >= ts_lit(since)))
    waits = issues.select("id", *REPO, "created_at").join(seen, "id", "left").withColumn(
        "micros", F.unix_micros("first_seen") - F.unix_micros("created_at"))
    counts = waits.groupBy(*REPO).agg(
        F.count("*").alias("issues"), F.count("first_seen").alias("commented"),
        F.count_if(F.col("first_seen").isNull()).alias("uncommented"))
    q = exact_quantiles(waits.where("micros is not null"), REPO, "micros", {"median": 0.5, "p90": 0.9})
    hours = lambda c: (F.col(c) / F.lit(3_600_000_000.0)).cast("double").alias(f"{c}_hours")
    return counts.join(q, REPO, "left").select(*REPO, "issues", "commented", "uncommented", hours("median"), hours("p90"))


def yearly_trend(live: DataFrame, as_of, year: int) -> DataFrame:
    """One year's months: issues created and closed, growth on the month before and the same month a year earlier."""
    growth = monthly_growth(live, as_of)
    closed = live.where("closed_at is not null").groupBy(*REPO, F.date_format("closed_at", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("closed"))
    # Months follow each other without gaps, so the same month a year earlier is twelve rows before.
    before = F.lag("created", 12).over(Window.partitionBy(*REPO).orderBy("month")).alias("created_year_before")
    rows = growth.select("*", before).where(F.col("month").startswith(f"{year:04d}-"))
    return rows.join(closed, [*REPO, "month"], "left").select(
        *REPO, "month", "created", F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"), "change", "growth_rate",
        "running_total", "created_year_before")


# --- digests by day ----------------------------------------------------------------------

def daily_digests(live: DataFrame) -> DataFrame:
    """A small digest per repository and day: issues created and closed, and sketches of authors and closing times.

    Sketches of several days can be merged, so any range of days is answered from
    their digests. A theta sketch of 2**14 hashes is exact up to that many authors and
    off by about 1% beyond; a KLL sketch with k = 800 has a rank error of about 0.4%.
    """
    created = live.where("created_at is not null").groupBy(*REPO, F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("created"), F.theta_sketch_agg("user_login", 14).alias("authors"))
    durations = close_durations(live, "closed_at")
    closed = durations.groupBy(*REPO, F.to_date("closed_at").alias("day")).agg(
        F.count("*").alias("closed"), F.kll_sketch_agg_double("hours", 800).alias("close_hours"))
    return created.join(closed, [*REPO, "day"], "full")


def range_report(digests: DataFrame, starts: list, end) -> DataFrame:
    """Issues created and closed, authors and closing times of several ranges of days, from the digests alone."""
    ranges = F.array(*[F.lit(s).cast("date") for s in starts])
    rows = digests.where(F.col("day") <= F.lit(end).cast("date")).select(
        "*", F.explode(F.filter(ranges, lambda s: s <= F.col("day"))).alias("range_start"))
    merged = rows.groupBy(*REPO, "range_start").agg(
        F.coalesce(F.sum("created"), F.lit(0)).alias("created"),
        F.theta_union_agg("authors", 14).alias("authors"),
        F.coalesce(F.sum("closed"), F.lit(0)).alias("closed"),
        F.kll_merge_agg_double("close_hours", 800).alias("close_hours"))
    quantile = lambda q: F.when(F.col("closed") > 0, F.kll_sketch_get_quantile_double("close_hours", F.lit(q)))
    return merged.select(
        *REPO, "range_start", "created", F.coalesce(F.theta_sketch_estimate("authors"), F.lit(0)).cast("bigint").alias("approx_contributors"),
        "closed", quantile(0.5).alias("p50_hours"), quantile(0.9).alias("p90_hours"))
