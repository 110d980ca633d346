"""Jobs over the load run log and the appended daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.functions.dates import as_date
from trackerlake.operators import reports as R
from trackerlake.operators import runs as L
from trackerlake.operators import summaries as S
from trackerlake.plans import common as C
from trackerlake.plans.common import utc
from trackerlake.plans.defaults import MANUAL_BATCH_ID, REPORT_DATE
from trackerlake.plans.store import read_summaries, write_summary_day
from trackerlake.schemas import SUMMARY_COLUMNS
from trackerlake.session import ensure_checkpoint_dir, new_run_dir
from trackerlake.sources.tables import ISSUE_DAILY_SUMMARY


def etl_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository, load run reliability from the run log."""
    return L.run_health(C.runs(spark, tables_dir))


ETL_RUN_HEALTH_SQL = f"""
WITH r AS (SELECT repo_owner, repo_name, count(*) AS attempts,
    count(*) FILTER (WHERE status = 'success') AS succeeded, count(*) FILTER (WHERE status = 'failed') AS failed,
    count(*) FILTER (WHERE status = 'running') AS running,
    avg(CASE WHEN status = 'success' AND end_time IS NOT NULL
        THEN (epoch_us(end_time) - epoch_us(start_time)) / 1000000.0 END)::DOUBLE AS mean_success_seconds,
    coalesce(sum(CASE WHEN status = 'success' THEN coalesce(issues_fetched, 0) END), 0)::BIGINT AS fetched_total,
    {utc("max(CASE WHEN status = 'success' THEN start_time END)")} AS last_success_start
  FROM etl_runs GROUP BY ALL),
d AS (SELECT repo_owner, repo_name, count(*) FILTER (WHERE n > 1) AS days_with_retry FROM (
  SELECT repo_owner, repo_name, run_date, count(*) AS n FROM etl_runs GROUP BY ALL) GROUP BY ALL)
SELECT r.repo_owner, r.repo_name, attempts, succeeded, failed, running, (succeeded / attempts)::DOUBLE AS success_rate,
  mean_success_seconds, fetched_total, last_success_start, coalesce(days_with_retry, 0) AS days_with_retry
FROM r LEFT JOIN d USING (repo_owner, repo_name)"""


def load_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, repositories attempted, loaded and missed."""
    return L.load_coverage(C.runs(spark, tables_dir))


LOAD_COVERAGE_BY_DAY_SQL = """
SELECT run_date, count(DISTINCT (repo_owner, repo_name)) AS repositories_attempted,
  count(DISTINCT CASE WHEN status = 'success' THEN (repo_owner, repo_name) END) AS repositories_loaded,
  count(DISTINCT (repo_owner, repo_name))
    - count(DISTINCT CASE WHEN status = 'success' THEN (repo_owner, repo_name) END) AS repositories_missed,
  count(*) FILTER (WHERE status = 'failed') AS failed_attempts,
  coalesce(sum(api_calls_made), 0)::BIGINT AS api_calls, min(api_rate_limit_remaining)::INT AS min_rate_limit_remaining
FROM etl_runs GROUP BY run_date"""


def summary_history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended summaries reduced to the last written row per repository and day."""
    return S.latest_summaries(C.summaries(spark, tables_dir))


SUMMARY_HISTORY_DEDUP_SQL = f"""
SELECT repo_owner, repo_name, summary_date, total_issues, open_issues, closed_issues, total_pull_requests,
  open_pull_requests, avg_comments, issues_last_7_days, issues_last_30_days, {utc('created_at')} AS created_at
FROM issue_daily_summary
QUALIFY row_number() OVER (PARTITION BY repo_owner, repo_name, summary_date ORDER BY created_at DESC) = 1"""


def summary_trend_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals and open counts per day with their change since the previous stored day."""
    return S.trend_deltas(summary_history_dedup(spark, tables_dir))


SUMMARY_TREND_DELTAS_SQL = f"""
WITH d AS ({SUMMARY_HISTORY_DEDUP_SQL})
SELECT repo_owner, repo_name, summary_date, total_issues, open_issues,
  total_issues - lag(total_issues) OVER w AS total_change, open_issues - lag(open_issues) OVER w AS open_change,
  (summary_date - lag(summary_date) OVER w)::INT AS gap_days
FROM d WINDOW w AS (PARTITION BY repo_owner, repo_name ORDER BY summary_date)"""


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summary totals against the issues the history shows valid at each write time."""
    return S.reconcile(summary_history_dedup(spark, tables_dir), C.history(spark, tables_dir))


SUMMARY_RECONCILIATION_SQL = f"""
WITH d AS ({SUMMARY_HISTORY_DEDUP_SQL})
SELECT d.repo_owner, d.repo_name, d.summary_date, d.total_issues AS stored_total,
  (SELECT count(DISTINCT v.id) FROM issue_versions v WHERE v.repo_owner = d.repo_owner AND v.repo_name = d.repo_name
     AND v.id IS NOT NULL AND {utc('v.effective_start_date')} <= d.created_at
     AND (v.effective_end_date IS NULL OR {utc('v.effective_end_date')} > d.created_at)) AS history_issues,
  (SELECT count(*) FROM issue_versions v WHERE v.repo_owner = d.repo_owner AND v.repo_name = d.repo_name
     AND {utc('v.effective_start_date')} <= d.created_at) AS history_rows,
  d.total_issues - (SELECT count(DISTINCT v.id) FROM issue_versions v WHERE v.repo_owner = d.repo_owner
     AND v.repo_name = d.repo_name AND v.id IS NOT NULL AND {utc('v.effective_start_date')} <= d.created_at
     AND (v.effective_end_date IS NULL OR {utc('v.effective_end_date')} > d.created_at)) AS excess
FROM d"""


def summary_history_rebuild(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every stored summary counted again from the history as it stood when the summary was written.

    The new table is written to ``target``, by default a new folder, and read back from
    there. The stored summaries stay as they are; readers move to the new table once
    it is complete.
    """
    target = target or f"{new_run_dir(spark, 'summary_history_rebuild')}/{ISSUE_DAILY_SUMMARY}"
    stored = S.latest_summaries(C.summaries(spark, tables_dir))
    points = stored.select("repo_owner", "repo_name", "summary_date", F.col("created_at").alias("t"))
    rebuilt = S.summaries_at(points, C.history(spark, tables_dir))
    rebuilt.select(*SUMMARY_COLUMNS).write.partitionBy("summary_date").parquet(target)
    return read_summaries(spark, target).select(*S.DEDUP_COLUMNS)


SUMMARY_HISTORY_REBUILD_SQL = f"""
WITH d AS (SELECT repo_owner, repo_name, summary_date, max(created_at) AS t FROM issue_daily_summary GROUP BY ALL),
v AS (
  SELECT d.repo_owner, d.repo_name, d.summary_date, v.id, v.state, v.comments, v.created_at, v.pull_request
  FROM d JOIN issue_versions v ON v.repo_owner = d.repo_owner AND v.repo_name = d.repo_name AND v.id IS NOT NULL
    AND {utc('v.effective_start_date')} <= {utc('t')}
    AND (v.effective_end_date IS NULL OR {utc('v.effective_end_date')} > {utc('t')})
  QUALIFY row_number() OVER (PARTITION BY d.repo_owner, d.repo_name, d.summary_date, v.id
    ORDER BY v.effective_start_date DESC, v.updated_at DESC NULLS LAST) = 1)
SELECT d.repo_owner, d.repo_name, d.summary_date, count(id) AS total_issues,
  count(id) FILTER (WHERE state = 'open') AS open_issues, count(id) FILTER (WHERE state = 'closed') AS closed_issues,
  count(id) FILTER (WHERE pull_request IS NOT NULL) AS total_pull_requests,
  count(id) FILTER (WHERE pull_request IS NOT NULL AND state = 'open') AS open_pull_requests,
  avg(comments)::DOUBLE AS avg_comments,
  count(id) FILTER (WHERE {utc('v.created_at')} >= d.summary_date - INTERVAL 7 DAY) AS issues_last_7_days,
  count(id) FILTER (WHERE {utc('v.created_at')} >= d.summary_date - INTERVAL 30 DAY) AS issues_last_30_days,
  {utc('t')} AS created_at
FROM d LEFT JOIN v USING (repo_owner, repo_name, summary_date) GROUP BY d.repo_owner, d.repo_name, d.summary_date, t"""


def run_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the run log says was loaded each day against the versions that the history gained."""
    return L.reconcile_with_history(C.runs(spark, tables_dir), C.history(spark, tables_dir))


RUN_LOG_RECONCILIATION_SQL = f"""
WITH l AS (SELECT repo_owner, repo_name, run_date, count(*) FILTER (WHERE status = 'success') AS successful_runs,
    coalesce(sum(issues_new) FILTER (WHERE status = 'success'), 0)::BIGINT AS logged_new,
    coalesce(sum(issues_updated) FILTER (WHERE status = 'success'), 0)::BIGINT AS logged_updated
  FROM etl_runs GROUP BY ALL),
s AS (SELECT DISTINCT repo_owner, repo_name, id, {utc('effective_start_date')}::DATE AS run_date
      FROM issue_versions WHERE id IS NOT NULL),
f AS (SELECT repo_owner, repo_name, id, min(run_date) AS first FROM s GROUP BY ALL),
h AS (SELECT repo_owner, repo_name, run_date, count(*) FILTER (WHERE run_date = first) AS history_new,
    count(*) FILTER (WHERE run_date > first) AS history_updated
  FROM s JOIN f USING (repo_owner, repo_name, id) GROUP BY ALL)
SELECT repo_owner, repo_name, run_date, coalesce(successful_runs, 0) AS successful_runs,
  coalesce(logged_new, 0) AS logged_new, coalesce(history_new, 0) AS history_new,
  coalesce(logged_updated, 0) AS logged_updated, coalesce(history_updated, 0) AS history_updated,
  coalesce(logged_new, 0) = coalesce(history_new, 0) AND coalesce(logged_updated, 0) = coalesce(history_updated, 0)
    AS matches
FROM l FULL JOIN h USING (repo_owner, repo_name, run_date)"""


def summary_table(spark: SparkSession, target: str, stored: DataFrame) -> DataFrame:
    """The summary table at ``target``, laid out by ``summary_date``; created from ``stored`` when missing."""
    existing = read_summaries(spark, target)
    if existing.isEmpty():
        write_summary_day(spark, target, stored.select(*SUMMARY_COLUMNS))
        existing = read_summaries(spark, target)
    return existing


def publish_summaries(spark: SparkSession, target: str, stored: DataFrame, new_rows: DataFrame, day) -> DataFrame:
    """Write the day's new summary rows into a table laid out by ``summary_date``; returns the table.

    When the table is missing it is first created from ``stored``. The day's
    partition becomes its other repositories' rows plus the new rows; it is
    staged with a checkpoint so that the partition being replaced is never
    read while it is written. Other days are not touched.
    """
    ensure_checkpoint_dir(spark)
    existing = summary_table(spark, target, stored)
    d = as_date(day)
    day_rows = S.replace_day(existing.where(F.col("summary_date") == F.lit(d)), new_rows, d).checkpoint()
    write_summary_day(spark, target, day_rows)
    return read_summaries(spark, target)


def daily_summary_append(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE,
                         target: str | None = None) -> DataFrame:
    """Write the day's per-repository summaries so that a rerun replaces the day; returns the table."""
    if target is None:
        target = f"{new_run_dir(spark, 'daily_summary_append')}/{ISSUE_DAILY_SUMMARY}"
    new = R.daily_summary(C.live(spark, tables_dir), as_of).withColumn(
        "created_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
    return publish_summaries(spark, target, C.summaries(spark, tables_dir), new.select(*SUMMARY_COLUMNS), as_of)


def daily_summary_full(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE,
                       batch_id: str | None = None) -> DataFrame:
    """The declared daily summary per repository, stamped with the batch id and run time."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return R.daily_summary_full(C.live(spark, tables_dir), as_of, batch_id or MANUAL_BATCH_ID, now)


# DuckDB statements of the two stamped jobs, without the stamp (the run time differs on every run).
DAILY_SUMMARY_FULL_UNSTAMPED_SQL = """
WITH live AS (
  SELECT * FROM issue_versions WHERE id IS NOT NULL AND effective_end_date IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_start_date DESC, updated_at DESC NULLS LAST) = 1),
cu AS (SELECT repo_owner, repo_name, user_login, count(*) AS count FROM live GROUP BY ALL),
u AS (SELECT *, row_number() OVER (PARTITION BY repo_owner, repo_name ORDER BY count DESC, user_login ASC NULLS LAST)
        AS rank FROM cu QUALIFY rank <= 20),
cl AS (SELECT repo_owner, repo_name, x AS label, count(*) AS count FROM live, unnest(labels) AS t(x) GROUP BY ALL),
l AS (SELECT *, row_number() OVER (PARTITION BY repo_owner, repo_name ORDER BY count DESC, label ASC) AS rank
      FROM cl QUALIFY rank <= 15)
SELECT repo_owner, repo_name, DATE '2026-06-30' AS summary_date, count(*) AS total_issues,
  count(*) FILTER (WHERE state = 'open') AS open_issues, count(*) FILTER (WHERE state = 'closed') AS closed_issues,
  count(*) FILTER (WHERE CAST(timezone('UTC', created_at) AS DATE) = DATE '2026-06-30') AS new_issues_today,
  count(*) FILTER (WHERE CAST(timezone('UTC', closed_at) AS DATE) = DATE '2026-06-30') AS closed_issues_today,
  count(*) FILTER (WHERE pull_request IS NOT NULL) AS total_pull_requests,
  count(*) FILTER (WHERE pull_request IS NOT NULL AND state = 'open') AS open_pull_requests,
  count(*) FILTER (WHERE pull_request IS NOT NULL AND state = 'closed') AS closed_pull_requests,
  coalesce((SELECT list(struct_pack(user_login := u.user_login, issue_count := u.count) ORDER BY u.rank) FROM u
            WHERE u.repo_owner = live.repo_owner AND u.repo_name = live.repo_name), []) AS top_contributors,
  coalesce((SELECT list(struct_pack(label := l.label, count := l.count) ORDER BY l.rank) FROM l
            WHERE l.repo_owner = live.repo_owner AND l.repo_name = live.repo_name), []) AS top_labels,
  'manual-20260630' AS etl_batch_id
FROM live GROUP BY repo_owner, repo_name"""

DAILY_SUMMARY_APPEND_UNSTAMPED_SQL = """
WITH live AS (
  SELECT * FROM issue_versions WHERE id IS NOT NULL AND effective_end_date IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_start_date DESC, updated_at DESC NULLS LAST) = 1),
n AS (SELECT DATE '2026-06-30' AS summary_date, count(*) AS total_issues,
        count(*) FILTER (WHERE state = 'open') AS open_issues, count(*) FILTER (WHERE state = 'closed') AS closed_issues,
        count(*) FILTER (WHERE pull_request IS NOT NULL) AS total_pull_requests,
        count(*) FILTER (WHERE pull_request IS NOT NULL AND state = 'open') AS open_pull_requests,
        avg(comments)::DOUBLE AS avg_comments,
        count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-23 00:00:00+00') AS issues_last_7_days,
        count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-05-31 00:00:00+00') AS issues_last_30_days,
        repo_owner, repo_name
      FROM live GROUP BY repo_owner, repo_name)
SELECT summary_date, total_issues, open_issues, closed_issues, total_pull_requests, open_pull_requests, avg_comments,
  issues_last_7_days, issues_last_30_days, repo_owner, repo_name
FROM issue_daily_summary s
WHERE s.summary_date <> DATE '2026-06-30' OR (s.repo_owner, s.repo_name) NOT IN (SELECT (repo_owner, repo_name) FROM n)
UNION ALL SELECT * FROM n"""
