"""Report jobs over the live issues of the stored history.

Each job has a DuckDB statement beside it (``*_SQL``) that states the same
result over the same tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackerlake.operators import history as H
from trackerlake.operators import reports as R
from trackerlake.plans import common as C
from trackerlake.plans.defaults import BACKLOG_START, REPORT_DATE, WEEKS_START
from trackerlake.plans.common import LIVE_CTE, utc
from trackerlake.session import ensure_checkpoint_dir

NULL_PROFILE_COLUMNS = [
    "number", "title", "state", "created_at", "closed_at", "updated_at", "user_login", "assignees",
    "labels", "comments", "milestone_title", "pull_request", "body",
]


def current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live version of every issue, one row per id, all stored columns."""
    return C.live(spark, tables_dir)


CURRENT_VERSIONS_SQL = f"""
WITH {LIVE_CTE}
SELECT id, number, title, state, {utc('created_at')} AS created_at, {utc('closed_at')} AS closed_at,
       {utc('updated_at')} AS updated_at, user_login, assignees, labels, comments, milestone_title,
       pull_request, body, {utc('effective_start_date')} AS effective_start_date,
       {utc('effective_end_date')} AS effective_end_date, repo_owner, repo_name
FROM live"""


def daily_summary(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """One summary row per repository of its live issues as of ``as_of``."""
    return R.daily_summary(C.live(spark, tables_dir), as_of).select(
        "repo_owner", "repo_name", "summary_date", "total_issues", "open_issues", "closed_issues",
        "total_pull_requests", "open_pull_requests", "avg_comments", "issues_last_7_days", "issues_last_30_days")


DAILY_SUMMARY_SQL = f"""
WITH {LIVE_CTE}
SELECT repo_owner, repo_name, DATE '2026-06-30' AS summary_date,
  count(*) AS total_issues,
  count(*) FILTER (WHERE state = 'open') AS open_issues,
  count(*) FILTER (WHERE state = 'closed') AS closed_issues,
  count(*) FILTER (WHERE pull_request IS NOT NULL) AS total_pull_requests,
  count(*) FILTER (WHERE pull_request IS NOT NULL AND state = 'open') AS open_pull_requests,
  avg(comments)::DOUBLE AS avg_comments,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-23 00:00:00+00') AS issues_last_7_days,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-05-31 00:00:00+00') AS issues_last_30_days
FROM live GROUP BY repo_owner, repo_name"""


def summary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline figures per repository."""
    return R.summary_metrics(C.live(spark, tables_dir))


SUMMARY_METRICS_SQL = f"""
WITH {LIVE_CTE}
SELECT repo_owner, repo_name, count(*) AS total_issues,
  count(*) FILTER (WHERE state = 'open') AS open_issues,
  count(*) FILTER (WHERE state = 'closed') AS closed_issues,
  count(*) FILTER (WHERE pull_request IS NOT NULL) AS pull_requests,
  round(coalesce(avg(comments), 0), 2)::DOUBLE AS avg_comments,
  {utc('min(created_at)')} AS min_date, {utc('max(created_at)')} AS max_date
FROM live GROUP BY repo_owner, repo_name"""


def table_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and creation range over every stored row, per repository."""
    return R.table_status(C.history(spark, tables_dir))


TABLE_STATUS_SQL = f"""
SELECT repo_owner, repo_name, count(*) AS total_records,
  {utc('max(created_at)')} AS latest_issue, {utc('min(created_at)')} AS earliest_issue
FROM issue_versions GROUP BY repo_owner, repo_name"""


def issues_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live issues created per UTC day, per repository."""
    return R.issues_per_day(C.live(spark, tables_dir))


ISSUES_PER_DAY_SQL = f"""
WITH {LIVE_CTE}
SELECT repo_owner, repo_name, strftime({utc('created_at')}, '%Y-%m-%d') AS date, count(*) AS issues_count
FROM live GROUP BY ALL"""


def state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live issue counts by state value."""
    return R.state_distribution(C.live(spark, tables_dir))


STATE_DISTRIBUTION_SQL = f"""
WITH {LIVE_CTE}
SELECT repo_owner, repo_name, state, count(*) AS count FROM live GROUP BY ALL"""


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live issues by creation month and stored state."""
    return R.monthly_trends(C.live(spark, tables_dir))


MONTHLY_TRENDS_SQL = f"""
WITH {LIVE_CTE}
SELECT repo_owner, repo_name, strftime({utc('created_at')}, '%Y-%m') AS month, state, count(*) AS count
FROM live GROUP BY ALL"""


def top_contributors(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The twenty authors with most live issues per repository."""
    return R.top_contributors(C.live(spark, tables_dir), limit)


TOP_CONTRIBUTORS_SQL = f"""
WITH {LIVE_CTE}, c AS (SELECT repo_owner, repo_name, user_login, count(*) AS count FROM live GROUP BY ALL)
SELECT repo_owner, repo_name, rank::INT AS rank, user_login, count FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_owner, repo_name
    ORDER BY count DESC, user_login ASC NULLS LAST) AS rank FROM c) WHERE rank <= 20"""


def top_labels(spark: SparkSession, tables_dir: str, limit: int = 15) -> DataFrame:
    """The fifteen most used labels on live issues per repository."""
    return R.top_labels(C.live(spark, tables_dir), limit)


TOP_LABELS_SQL = f"""
WITH {LIVE_CTE}, c AS (SELECT repo_owner, repo_name, l AS label, count(*) AS count
  FROM live, unnest(labels) AS t(l) GROUP BY ALL)
SELECT repo_owner, repo_name, rank::INT AS rank, label, count FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_owner, repo_name
    ORDER BY count DESC, label ASC) AS rank FROM c) WHERE rank <= 15"""


def recent_issues(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The hundred most recently created live issues per repository."""
    return R.recent_issues(C.live(spark, tables_dir), limit)


RECENT_ISSUES_SQL = f"""
WITH {LIVE_CTE}
SELECT repo_owner, repo_name, rank::INT AS rank, id, number, title, state, user_login,
  {utc('created_at')} AS created_at, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_owner, repo_name
    ORDER BY created_at DESC NULLS LAST, number DESC NULLS LAST, id DESC) AS rank FROM live)
WHERE rank <= 100"""


def hot_issues_by_comments(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The ten live issues or pull requests with the most comments per repository."""
    return R.hot_issues_by_comments(C.live(spark, tables_dir), limit)


HOT_ISSUES_BY_COMMENTS_SQL = f"""
WITH {LIVE_CTE}
SELECT repo_owner, repo_name, rank::INT AS rank, id, number, title, state, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_owner, repo_name
    ORDER BY comments DESC NULLS LAST, id ASC) AS rank FROM live) WHERE rank <= 10"""


def fetch_window(spark: SparkSession, tables_dir: str, state: str = "open", max_pages: int = 3,
                 per_page: int = 100) -> DataFrame:
    """The most recently updated live issues of one state, capped at ``max_pages`` pages."""
    return R.fetch_window(C.live(spark, tables_dir), state, max_pages, per_page)


FETCH_WINDOW_SQL = f"""
WITH {LIVE_CTE}
SELECT repo_owner, repo_name, rank::INT AS rank, id, number, state, {utc('updated_at')} AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_owner, repo_name
    ORDER BY updated_at DESC NULLS LAST, id DESC) AS rank FROM live WHERE state = 'open') WHERE rank <= 300"""


def pr_vs_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull requests against plain issues per repository."""
    return R.pr_vs_issues(C.live(spark, tables_dir))


PR_VS_ISSUES_SQL = f"""
WITH {LIVE_CTE}
SELECT repo_owner, repo_name, CASE WHEN pull_request IS NOT NULL THEN 'pull_request' ELSE 'issue' END AS kind,
  count(*) AS total, count(*) FILTER (WHERE state = 'open') AS open,
  count(*) FILTER (WHERE state = 'closed') AS closed, avg(comments)::DOUBLE AS avg_comments
FROM live GROUP BY ALL"""


def issue_funnel(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, min_age: int = 90) -> DataFrame:
    """Live rows left after each cumulative filter, per repository."""
    return R.issue_funnel(C.live(spark, tables_dir), as_of, min_age)


ISSUE_FUNNEL_SQL = f"""
WITH {LIVE_CTE}, c AS (
  SELECT repo_owner, repo_name, count(*) AS s1,
    count(*) FILTER (WHERE pull_request IS NULL) AS s2,
    count(*) FILTER (WHERE pull_request IS NULL AND state = 'open') AS s3,
    count(*) FILTER (WHERE pull_request IS NULL AND state = 'open'
      AND DATE '2026-06-30' - CAST({utc('created_at')} AS DATE) >= 90) AS s4
  FROM live GROUP BY ALL),
s AS (
  SELECT repo_owner, repo_name, 1 AS stage_no, 'all' AS stage, s1 AS count, s1, s1 AS prev FROM c
  UNION ALL SELECT repo_owner, repo_name, 2, 'not_pull_request', s2, s1, s1 FROM c
  UNION ALL SELECT repo_owner, repo_name, 3, 'open', s3, s1, s2 FROM c
  UNION ALL SELECT repo_owner, repo_name, 4, 'age_ge_90', s4, s1, s3 FROM c)
SELECT repo_owner, repo_name, stage_no::INT AS stage_no, stage, count,
  CASE WHEN s1 = 0 THEN NULL ELSE count / s1 END::DOUBLE AS share_of_first,
  CASE WHEN stage_no = 1 THEN 1.0 WHEN prev = 0 THEN NULL ELSE count / prev END::DOUBLE AS share_of_previous
FROM s"""


def monthly_growth(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, year: int | None = None) -> DataFrame:
    """Live issues per month, of one year if given, with gaps as zero, change, growth rate and running total."""
    return R.monthly_growth(C.live(spark, tables_dir), as_of, year)


MONTHLY_GROWTH_SQL = f"""
WITH {LIVE_CTE},
c AS (SELECT repo_owner, repo_name, date_trunc('month', {utc('created_at')})::DATE AS m, count(*) AS created
      FROM live WHERE created_at IS NOT NULL AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL),
s AS (SELECT repo_owner, repo_name, min(m) AS m0 FROM c GROUP BY ALL),
cal AS (SELECT repo_owner, repo_name, unnest(generate_series(m0, DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS m
        FROM s),
f AS (SELECT cal.repo_owner, cal.repo_name, cal.m, coalesce(c.created, 0) AS created FROM cal
      LEFT JOIN c USING (repo_owner, repo_name, m))
SELECT repo_owner, repo_name, strftime(m, '%Y-%m') AS month, created,
  created - lag(created) OVER w AS change,
  CASE WHEN lag(created) OVER w = 0 THEN NULL ELSE (created - lag(created) OVER w) / lag(created) OVER w END::DOUBLE
    AS growth_rate,
  sum(created) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
FROM f WINDOW w AS (PARTITION BY repo_owner, repo_name ORDER BY m)"""


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label on live issues with its uses and share, per repository."""
    return R.label_distribution(C.live(spark, tables_dir))


LABEL_DISTRIBUTION_SQL = f"""
WITH {LIVE_CTE}, c AS (SELECT repo_owner, repo_name, l AS label, count(*) AS uses
  FROM live, unnest(labels) AS t(l) GROUP BY ALL)
SELECT repo_owner, repo_name, label, uses,
  (uses / sum(uses) OVER (PARTITION BY repo_owner, repo_name))::DOUBLE AS share FROM c"""


def label_categories(spark: SparkSession, tables_dir: str, sep: str = ":") -> DataFrame:
    """Label uses and labelled issues per label category, per repository."""
    return R.label_categories(C.live(spark, tables_dir), sep)


LABEL_CATEGORIES_SQL = f"""
WITH {LIVE_CTE}
SELECT repo_owner, repo_name,
  CASE WHEN strpos(l, ':') > 0 THEN split_part(l, ':', 1) ELSE 'other' END AS category,
  count(*) AS uses, count(DISTINCT id) AS issues
FROM live, unnest(labels) AS t(l) GROUP BY ALL"""


def label_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live issues carrying each pair of different labels, per repository."""
    return R.label_cooccurrence(C.live(spark, tables_dir))


LABEL_COOCCURRENCE_SQL = f"""
WITH {LIVE_CTE}, l AS (SELECT DISTINCT repo_owner, repo_name, id, x AS label FROM live, unnest(labels) AS t(x))
SELECT a.repo_owner, a.repo_name, a.label AS label_a, b.label AS label_b, count(*) AS issues
FROM l a JOIN l b ON a.id = b.id AND a.repo_owner = b.repo_owner AND a.repo_name = b.repo_name
  AND a.label < b.label
GROUP BY ALL"""


def label_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live issues per label and creation month, per repository."""
    return R.label_trend_monthly(C.live(spark, tables_dir))


LABEL_TREND_MONTHLY_SQL = f"""
WITH {LIVE_CTE}, l AS (SELECT DISTINCT repo_owner, repo_name, id, strftime({utc('created_at')}, '%Y-%m') AS month,
  x AS label FROM live, unnest(labels) AS t(x) WHERE created_at IS NOT NULL)
SELECT repo_owner, repo_name, label, month, count(*) AS issues FROM l GROUP BY ALL"""


def long_open_buckets(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, edges=(30, 90, 180, 365)) -> DataFrame:
    """Open plain issues per age bucket, per repository."""
    return R.long_open_buckets(C.live(spark, tables_dir), as_of, tuple(edges))


LONG_OPEN_BUCKETS_SQL = f"""
WITH {LIVE_CTE}, a AS (
  SELECT repo_owner, repo_name, DATE '2026-06-30' - CAST({utc('created_at')} AS DATE) AS age FROM live
  WHERE state = 'open' AND pull_request IS NULL AND created_at IS NOT NULL)
SELECT repo_owner, repo_name,
  CASE WHEN age < 30 THEN '0-29' WHEN age < 90 THEN '30-89' WHEN age < 180 THEN '90-179'
       WHEN age < 365 THEN '180-364' ELSE '365+' END AS bucket,
  count(*) AS issues, avg(age)::DOUBLE AS mean_age, max(age)::INT AS max_age
FROM a GROUP BY ALL"""


def long_open_heatmap(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, min_age: int = 90) -> DataFrame:
    """Open plain issues older than ``min_age`` days as a creation year by month matrix."""
    return R.long_open_heatmap(C.live(spark, tables_dir), as_of, min_age)


LONG_OPEN_HEATMAP_SQL = f"""
WITH {LIVE_CTE}, a AS (
  SELECT repo_owner, repo_name, {utc('created_at')} AS c FROM live
  WHERE state = 'open' AND pull_request IS NULL AND created_at IS NOT NULL
    AND DATE '2026-06-30' - CAST({utc('created_at')} AS DATE) >= 90)
SELECT repo_owner, repo_name, year(c)::INT AS year,
""" + ",\n".join(f"  count(*) FILTER (WHERE month(c) = {m}) AS m{m:02d}" for m in range(1, 13)) + """
FROM a GROUP BY ALL"""


def filter_issues(spark: SparkSession, tables_dir: str, state="open", kind="issue", label="bug", author=None,
                  since="2026-01-01", until=REPORT_DATE) -> DataFrame:
    """Live issues meeting every given filter."""
    out = R.filter_issues(C.live(spark, tables_dir), state, kind, label, author, since, until)
    return out.select("id", "repo_owner", "repo_name", "number", "title", "state", "user_login", "labels",
                      "created_at")


FILTER_ISSUES_SQL = f"""
WITH {LIVE_CTE}
SELECT id, repo_owner, repo_name, number, title, state, user_login, labels, {utc('created_at')} AS created_at
FROM live WHERE state = 'open' AND pull_request IS NULL AND list_contains(labels, 'bug')
  AND created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'"""


def stale_open_issues(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, min_idle_days: int = 180) -> DataFrame:
    """Open live issues and pull requests idle for at least ``min_idle_days`` days."""
    return R.stale_open_issues(C.live(spark, tables_dir), as_of, min_idle_days)


STALE_OPEN_ISSUES_SQL = f"""
WITH {LIVE_CTE}
SELECT * FROM (
  SELECT id, repo_owner, repo_name, number,
    CASE WHEN pull_request IS NOT NULL THEN 'pull_request' ELSE 'issue' END AS kind, title,
    {utc('updated_at')} AS updated_at, (DATE '2026-06-30' - CAST({utc('updated_at')} AS DATE))::INT AS idle_days
  FROM live WHERE state = 'open' AND updated_at IS NOT NULL) WHERE idle_days >= 180"""


def creation_cohort_close_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation month, the share of plain issues closed within 30 and 90 days."""
    return R.creation_cohort_close_rate(C.live(spark, tables_dir))


CREATION_COHORT_CLOSE_RATE_SQL = f"""
WITH {LIVE_CTE}, a AS (
  SELECT repo_owner, repo_name, strftime({utc('created_at')}, '%Y-%m') AS cohort,
    CASE WHEN state = 'closed' AND closed_at IS NOT NULL THEN epoch_us(closed_at) - epoch_us(created_at) END AS us
  FROM live WHERE pull_request IS NULL AND created_at IS NOT NULL)
SELECT repo_owner, repo_name, cohort, count(*) AS created,
  count(*) FILTER (WHERE us <= 30 * 86400 * 1000000::BIGINT) AS closed_30d,
  count(*) FILTER (WHERE us <= 90 * 86400 * 1000000::BIGINT) AS closed_90d,
  (count(*) FILTER (WHERE us <= 30 * 86400 * 1000000::BIGINT) / count(*))::DOUBLE AS share_30d,
  (count(*) FILTER (WHERE us <= 90 * 86400 * 1000000::BIGINT) / count(*))::DOUBLE AS share_90d
FROM a GROUP BY ALL"""


def contributor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author across repositories, live issues and pull requests opened and their span."""
    return R.contributor_activity(C.live(spark, tables_dir))


CONTRIBUTOR_ACTIVITY_SQL = f"""
WITH {LIVE_CTE}
SELECT user_login, count(*) FILTER (WHERE pull_request IS NULL) AS issues_opened,
  count(*) FILTER (WHERE pull_request IS NOT NULL) AS prs_opened,
  count(DISTINCT (repo_owner, repo_name)) AS repositories,
  {utc('min(created_at)')} AS first_created, {utc('max(created_at)')} AS last_created
FROM live WHERE user_login IS NOT NULL GROUP BY user_login"""


def approx_distinct_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and creation month, live issues and approximately how many distinct authors."""
    return R.approx_distinct_contributors(C.live(spark, tables_dir))


def assignee_workload(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Open live issues per assignee with the oldest creation time and mean age."""
    return R.assignee_workload(C.live(spark, tables_dir), as_of)


ASSIGNEE_WORKLOAD_SQL = f"""
WITH {LIVE_CTE}, a AS (SELECT DISTINCT repo_owner, repo_name, id, created_at, x AS assignee
  FROM live, unnest(assignees) AS t(x) WHERE state = 'open')
SELECT repo_owner, repo_name, assignee, count(*) AS open_assigned, {utc('min(created_at)')} AS oldest_created_at,
  avg(DATE '2026-06-30' - CAST({utc('created_at')} AS DATE))::DOUBLE AS mean_age_days
FROM a GROUP BY ALL"""


def milestone_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and closed live issues per milestone with the share done."""
    return R.milestone_progress(C.live(spark, tables_dir))


MILESTONE_PROGRESS_SQL = f"""
WITH {LIVE_CTE}
SELECT repo_owner, repo_name, milestone_title,
  count(*) FILTER (WHERE state = 'open') AS open, count(*) FILTER (WHERE state = 'closed') AS closed,
  count(*) AS total,
  CASE WHEN count(*) FILTER (WHERE state IN ('open', 'closed')) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE state = 'closed') / count(*) FILTER (WHERE state IN ('open', 'closed'))
  END::DOUBLE AS done_share
FROM live WHERE milestone_title IS NOT NULL GROUP BY ALL"""


def weekly_open_close(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, start=WEEKS_START) -> DataFrame:
    """Per repository and week, live issues opened and closed."""
    return R.weekly_open_close(C.live(spark, tables_dir), as_of, start)


WEEKLY_OPEN_CLOSE_SQL = f"""
WITH {LIVE_CTE},
r AS (SELECT DISTINCT repo_owner, repo_name FROM live),
cal AS (SELECT repo_owner, repo_name, unnest(generate_series(DATE '2026-01-05', DATE '2026-06-29', INTERVAL 7 DAY))::DATE
        AS week_start FROM r),
o AS (SELECT repo_owner, repo_name, date_trunc('week', {utc('created_at')})::DATE AS week_start, count(*) AS opened
      FROM live WHERE created_at IS NOT NULL GROUP BY ALL),
c AS (SELECT repo_owner, repo_name, date_trunc('week', {utc('closed_at')})::DATE AS week_start, count(*) AS closed
      FROM live WHERE closed_at IS NOT NULL GROUP BY ALL)
SELECT cal.repo_owner, cal.repo_name, cal.week_start, coalesce(opened, 0) AS opened, coalesce(closed, 0) AS closed,
  coalesce(opened, 0) - coalesce(closed, 0) AS net
FROM cal LEFT JOIN o USING (repo_owner, repo_name, week_start) LEFT JOIN c USING (repo_owner, repo_name, week_start)"""


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of live plain issues with the same normalised title."""
    return R.duplicate_titles(C.live(spark, tables_dir))


DUPLICATE_TITLES_SQL = f"""
WITH {LIVE_CTE}, t AS (
  SELECT repo_owner, repo_name, id,
    lower(regexp_replace(regexp_replace(title, '[ \\t\\r\\n]+', ' ', 'g'), '^ | $', '', 'g')) AS normalized_title
  FROM live WHERE pull_request IS NULL AND title IS NOT NULL)
SELECT repo_owner, repo_name, normalized_title, count(*) AS issue_count, list_sort(list(id)) AS ids
FROM t WHERE normalized_title <> '' GROUP BY ALL HAVING count(*) >= 2"""


def time_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact statistics of hours to close per repository and kind."""
    return R.time_to_close(C.live(spark, tables_dir))


TIME_TO_CLOSE_SQL = f"""
WITH {LIVE_CTE}, d AS (
  SELECT repo_owner, repo_name, CASE WHEN pull_request IS NOT NULL THEN 'pull_request' ELSE 'issue' END AS kind,
    (epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0 AS hours
  FROM live WHERE state = 'closed' AND created_at IS NOT NULL AND closed_at IS NOT NULL AND closed_at >= created_at)
SELECT repo_owner, repo_name, kind, count(*) AS closed_count, avg(hours)::DOUBLE AS mean_hours,
  quantile_disc(hours, 0.5)::DOUBLE AS median_hours, quantile_disc(hours, 0.9)::DOUBLE AS p90_hours,
  max(hours)::DOUBLE AS max_hours
FROM d GROUP BY ALL"""


def approx_time_to_close_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 hours to close per repository."""
    return R.approx_time_to_close_quantiles(C.live(spark, tables_dir))


def backlog_over_time(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, start=BACKLOG_START) -> DataFrame:
    """Per repository and day: opened, closed and the open backlog at the end of the day."""
    return R.backlog_over_time(C.live(spark, tables_dir), as_of, start)


BACKLOG_OVER_TIME_SQL = f"""
WITH {LIVE_CTE},
l AS (SELECT repo_owner, repo_name, {utc('created_at')} AS c, {utc('closed_at')} AS x FROM live
      WHERE created_at IS NOT NULL),
r AS (SELECT DISTINCT repo_owner, repo_name FROM live),
cal AS (SELECT repo_owner, repo_name, unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE
        AS day FROM r)
SELECT cal.repo_owner, cal.repo_name, cal.day,
  (SELECT count(*) FROM l WHERE l.repo_owner = cal.repo_owner AND l.repo_name = cal.repo_name
     AND CAST(l.c AS DATE) = cal.day) AS opened,
  (SELECT count(*) FROM l WHERE l.repo_owner = cal.repo_owner AND l.repo_name = cal.repo_name
     AND CAST(l.x AS DATE) = cal.day) AS closed,
  (SELECT count(*) FROM l WHERE l.repo_owner = cal.repo_owner AND l.repo_name = cal.repo_name
     AND l.c < cal.day + INTERVAL 1 DAY AND (l.x IS NULL OR l.x >= cal.day + INTERVAL 1 DAY)) AS open_at_end
FROM cal"""


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and issue column, live issues lacking a value."""
    return R.null_profile(C.live(spark, tables_dir), NULL_PROFILE_COLUMNS)


NULL_PROFILE_SQL = f"""
WITH {LIVE_CTE}, c AS (
  SELECT repo_owner, repo_name, count(*) AS row_count,
""" + ",\n".join(f"    count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in NULL_PROFILE_COLUMNS) + """
  FROM live GROUP BY ALL)
SELECT repo_owner, repo_name, column_name, null_count, row_count, (null_count / row_count)::DOUBLE AS null_fraction
FROM c UNPIVOT (null_count FOR column_name IN (""" + ", ".join(NULL_PROFILE_COLUMNS) + "))"


def summary_leaderboards(spark: SparkSession, tables_dir: str, users: int = 20, labels: int = 15) -> DataFrame:
    """Per repository, the contributor and label rankings packed as arrays in rank order."""
    return R.leaderboards(C.live(spark, tables_dir), users, labels)


def most_discussed_in_window(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Per repository, the live issues that gained the most comments over the stored history."""
    return R.most_discussed(H.comment_gains(C.history(spark, tables_dir)), limit)


MOST_DISCUSSED_IN_WINDOW_SQL = f"""
WITH {LIVE_CTE},
f AS (SELECT id, coalesce(comments, 0) AS c0 FROM issue_versions WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_start_date ASC, updated_at ASC NULLS FIRST) = 1),
g AS (SELECT live.*, (coalesce(live.comments, 0) - f.c0)::BIGINT AS gained FROM live JOIN f USING (id))
SELECT repo_owner, repo_name, rank::INT AS rank, id, number, title, gained, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_owner, repo_name ORDER BY gained DESC, id ASC) AS rank FROM g)
WHERE rank <= 10"""



SUMMARY_LEADERBOARDS_SQL = f"""
WITH {LIVE_CTE},
r AS (SELECT DISTINCT repo_owner, repo_name FROM live),
cu AS (SELECT repo_owner, repo_name, user_login, count(*) AS count FROM live GROUP BY ALL),
u AS (SELECT *, row_number() OVER (PARTITION BY repo_owner, repo_name
        ORDER BY count DESC, user_login ASC NULLS LAST) AS rank FROM cu QUALIFY rank <= 20),
cl AS (SELECT repo_owner, repo_name, x AS label, count(*) AS count FROM live, unnest(labels) AS t(x) GROUP BY ALL),
l AS (SELECT *, row_number() OVER (PARTITION BY repo_owner, repo_name ORDER BY count DESC, label ASC) AS rank
      FROM cl QUALIFY rank <= 15)
SELECT r.repo_owner, r.repo_name,
  coalesce((SELECT list(struct_pack(user_login := u.user_login, issue_count := u.count) ORDER BY u.rank) FROM u
            WHERE u.repo_owner = r.repo_owner AND u.repo_name = r.repo_name), []) AS top_contributors,
  coalesce((SELECT list(struct_pack(label := l.label, count := l.count) ORDER BY l.rank) FROM l
            WHERE l.repo_owner = r.repo_owner AND l.repo_name = r.repo_name), []) AS top_labels
FROM r"""


def label_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels on live issues that differ only in case or outer white space, with each spelling's use."""
    return R.label_case_variants(C.live(spark, tables_dir))


LABEL_CASE_VARIANTS_SQL = f"""
WITH {LIVE_CTE},
u AS (SELECT repo_owner, repo_name, x AS spelling, lower(trim(x)) AS folded_label FROM live, unnest(labels) AS t(x)),
s AS (SELECT folded_label, spelling, count(*) AS uses, count(DISTINCT (repo_owner, repo_name)) AS repositories
      FROM u GROUP BY ALL)
SELECT folded_label, spelling, uses, repositories, count(*) OVER (PARTITION BY folded_label) AS spellings
FROM s QUALIFY count(*) OVER (PARTITION BY folded_label) >= 2"""


def publish_dashboard(spark: SparkSession, tables_dir: str, out_dir: str, as_of=REPORT_DATE) -> dict[str, str]:
    """Write every dashboard report to ``out_dir/<report>``; returns the paths written.

    The live versions are computed once and checkpointed, so the history is
    scanned and shuffled by id a single time however many reports read it.
    """
    ensure_checkpoint_dir(spark)
    live = C.live(spark, tables_dir).checkpoint()
    reports_to_write = {
        "summary_metrics": R.summary_metrics(live),
        "daily_summary": R.daily_summary(live, as_of),
        "issues_per_day": R.issues_per_day(live),
        "state_distribution": R.state_distribution(live),
        "monthly_trends": R.monthly_trends(live),
        "top_contributors": R.top_contributors(live),
        "top_labels": R.top_labels(live),
        "recent_issues": R.recent_issues(live),
        "pr_vs_issues": R.pr_vs_issues(live),
        "issue_funnel": R.issue_funnel(live, as_of),
        "long_open_buckets": R.long_open_buckets(live, as_of),
    }
    written = {}
    for name, df in reports_to_write.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written
