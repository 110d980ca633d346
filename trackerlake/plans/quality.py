"""Quality check jobs over the stored issue table (every stored row, versions and junk included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.operators import quality as Q
from trackerlake.operators import reports as R
from trackerlake.operators import runs as L
from trackerlake.operators.history import live_versions
from trackerlake.plans import common as C
from trackerlake.plans.common import utc
from trackerlake.plans.defaults import REPORT_DATE
from trackerlake.sources.tables import ISSUE_VERSIONS, stored_schema


def quality_metrics(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per repository: rows, NULL ids and titles with their fractions, recent rows."""
    return Q.quality_metrics(C.history(spark, tables_dir), as_of)


QUALITY_METRICS_SQL = """
SELECT repo_owner, repo_name, count(*) AS total_records,
  count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE title IS NULL) AS null_titles,
  (count(*) FILTER (WHERE id IS NULL) / count(*))::DOUBLE AS id_null_percentage,
  (count(*) FILTER (WHERE title IS NULL) / count(*))::DOUBLE AS title_null_percentage,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-23 00:00:00+00') AS recent_records
FROM issue_versions GROUP BY ALL"""


def quality_verdict(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, min_records: int = 100,
                    max_null_percentage: float = 0.05) -> DataFrame:
    """Each basic quality check as a row, plus the overall verdict, per repository."""
    return Q.quality_verdict(quality_metrics(spark, tables_dir, as_of), min_records, max_null_percentage)


QUALITY_VERDICT_SQL = f"""
WITH m AS ({QUALITY_METRICS_SQL})
SELECT repo_owner, repo_name, 'min_records' AS check_name, 'error' AS severity, total_records::DOUBLE AS observed,
  100.0 AS threshold, total_records >= 100 AS passed FROM m
UNION ALL SELECT repo_owner, repo_name, 'id_nulls', 'error', id_null_percentage, 0.05, id_null_percentage <= 0.05 FROM m
UNION ALL SELECT repo_owner, repo_name, 'title_nulls', 'error', title_null_percentage, 0.05,
  title_null_percentage <= 0.05 FROM m
UNION ALL SELECT repo_owner, repo_name, 'recent_records', 'warning', recent_records::DOUBLE, 10.0,
  recent_records >= 10 FROM m
UNION ALL SELECT repo_owner, repo_name, 'overall', 'error', NULL, NULL,
  total_records >= 100 AND id_null_percentage <= 0.05 AND title_null_percentage <= 0.05 FROM m"""


def key_field_gate(spark: SparkSession, tables_dir: str, min_records: int = 100,
                   max_null_percentage: float = 5.0, raise_on_failure: bool = False) -> DataFrame:
    """The load gate per repository; with ``raise_on_failure`` the job stops at the first failing repository."""
    gate = Q.key_field_gate(C.history(spark, tables_dir), min_records, max_null_percentage)
    if raise_on_failure:
        Q.raise_on_failed_gate(gate)
    return gate


KEY_FIELD_GATE_SQL = f"""
WITH a AS (
  SELECT repo_owner, repo_name, count(*) AS record_count,
    100.0 * count(*) FILTER (WHERE id IS NULL) / count(*) AS null_pct_id,
    100.0 * count(*) FILTER (WHERE title IS NULL) / count(*) AS null_pct_title,
    100.0 * count(*) FILTER (WHERE state IS NULL) / count(*) AS null_pct_state,
    100.0 * count(*) FILTER (WHERE created_at IS NULL) / count(*) AS null_pct_created_at,
    {utc('max(created_at)')} AS latest_created_at
  FROM issue_versions GROUP BY ALL)
SELECT *, CASE WHEN record_count < 100 THEN 'record_count' WHEN null_pct_id > 5 THEN 'id'
  WHEN null_pct_title > 5 THEN 'title' WHEN null_pct_state > 5 THEN 'state'
  WHEN null_pct_created_at > 5 THEN 'created_at' END AS failed_check,
  NOT (record_count < 100 OR null_pct_id > 5 OR null_pct_title > 5 OR null_pct_state > 5
       OR null_pct_created_at > 5) AS passed
FROM a"""


def schema_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored issue table's columns against the issue schema contract; reads no rows."""
    return Q.schema_compliance(spark, stored_schema(spark, tables_dir, ISSUE_VERSIONS))


def freshness_check(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, days_threshold: int = 7) -> DataFrame:
    """Per repository, whether recently created rows exist, with the latest creation time."""
    return Q.freshness(C.history(spark, tables_dir), as_of, days_threshold)


FRESHNESS_CHECK_SQL = f"""
SELECT repo_owner, repo_name,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-23 00:00:00+00') AS recent_records,
  {utc('max(created_at)')} AS latest_date, 7 AS days_threshold,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-23 00:00:00+00') >= 1 AS is_fresh
FROM issue_versions GROUP BY ALL"""


def quality_suite(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, min_records: int = 100,
                  max_null_percentage: float = 0.05, days_threshold: int = 7) -> DataFrame:
    """Basic, freshness and schema checks per repository with the overall verdict."""
    rows = C.history(spark, tables_dir)
    schema_ok = Q.schema_passed(stored_schema(spark, tables_dir, ISSUE_VERSIONS))
    return Q.quality_suite(rows, as_of, schema_ok, min_records, max_null_percentage,
                           days_threshold)


def repo_overview(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """One row per repository: headline counts, freshness, gate verdict, top label, last load."""
    rows = C.history(spark, tables_dir)
    live = live_versions(rows)
    keys = ["repo_owner", "repo_name"]
    summ = R.daily_summary(live, as_of).select(*keys, "total_issues", "open_issues", "total_pull_requests")
    checks = Q.freshness_and_gate(rows, as_of)
    label = R.top_labels(live, 1).select(*keys, F.col("label").alias("top_label"))
    last = L.last_run(C.runs(spark, tables_dir))
    out = checks.join(summ, keys, "left").join(label, keys, "left").join(last, keys, "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        *keys,
        F.coalesce("total_issues", z).alias("live_issues"),
        F.coalesce("open_issues", z).alias("open_issues"),
        F.coalesce("total_pull_requests", z).alias("pull_requests"),
        "is_fresh", "gate_passed", "top_label", "last_run_status", "last_success_date",
    )


QUALITY_SUITE_SQL = f"""
WITH m AS ({QUALITY_METRICS_SQL}),
s AS (SELECT (SELECT count(*) FROM (DESCRIBE issue_versions) d WHERE (d.column_name, lower(d.column_type)) IN (
        ('id', 'bigint'), ('number', 'integer'), ('title', 'varchar'), ('state', 'varchar'),
        ('created_at', 'timestamp with time zone'), ('closed_at', 'timestamp with time zone'),
        ('updated_at', 'timestamp with time zone'), ('user_login', 'varchar'), ('assignees', 'varchar[]'),
        ('labels', 'varchar[]'), ('comments', 'integer'), ('milestone_title', 'varchar'),
        ('pull_request', 'struct(url varchar, html_url varchar, diff_url varchar, patch_url varchar)'),
        ('body', 'varchar'))) = 14 AS schema_passed),
v AS (SELECT repo_owner, repo_name,
        total_records >= 100 AND id_null_percentage <= 0.05 AND title_null_percentage <= 0.05 AS basic_passed,
        recent_records >= 1 AS freshness_passed, schema_passed FROM m, s)
SELECT repo_owner, repo_name, 3 AS total_checks,
  (basic_passed::INT + freshness_passed::INT + schema_passed::INT)::INT AS passed_checks,
  (3 - basic_passed::INT - freshness_passed::INT - schema_passed::INT)::INT AS failed_checks,
  basic_passed, freshness_passed, schema_passed, basic_passed AND freshness_passed AND schema_passed AS overall_passed
FROM v"""

SCHEMA_COMPLIANCE_SQL = """
WITH contract(column_name, expected_type) AS (VALUES
  ('id', 'bigint'), ('number', 'int'), ('title', 'string'), ('state', 'string'), ('created_at', 'timestamp'),
  ('closed_at', 'timestamp'), ('updated_at', 'timestamp'), ('user_login', 'string'),
  ('assignees', 'array<string>'), ('labels', 'array<string>'), ('comments', 'int'), ('milestone_title', 'string'),
  ('pull_request', 'struct<url:string,html_url:string,diff_url:string,patch_url:string>'), ('body', 'string')),
actual AS (SELECT column_name, CASE lower(column_type)
    WHEN 'bigint' THEN 'bigint' WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string'
    WHEN 'timestamp with time zone' THEN 'timestamp' WHEN 'varchar[]' THEN 'array<string>'
    WHEN 'struct(url varchar, html_url varchar, diff_url varchar, patch_url varchar)'
      THEN 'struct<url:string,html_url:string,diff_url:string,patch_url:string>'
    ELSE lower(column_type) END AS actual_type FROM (DESCRIBE issue_versions))
SELECT coalesce(c.column_name, a.column_name) AS column_name, c.expected_type, a.actual_type,
  CASE WHEN c.column_name IS NULL THEN 'extra' WHEN a.column_name IS NULL THEN 'missing'
       WHEN a.actual_type = c.expected_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM contract c FULL JOIN actual a ON c.column_name = a.column_name"""

REPO_OVERVIEW_SQL = """
WITH live AS (
  SELECT * FROM issue_versions WHERE id IS NOT NULL AND effective_end_date IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_start_date DESC, updated_at DESC NULLS LAST) = 1),
r AS (SELECT DISTINCT repo_owner, repo_name FROM issue_versions),
s AS (SELECT repo_owner, repo_name, count(*) AS live_issues, count(*) FILTER (WHERE state = 'open') AS open_issues,
        count(*) FILTER (WHERE pull_request IS NOT NULL) AS pull_requests FROM live GROUP BY ALL),
f AS (SELECT repo_owner, repo_name,
        count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-23 00:00:00+00') >= 1 AS is_fresh,
        NOT (count(*) < 100 OR 100.0 * count(*) FILTER (WHERE id IS NULL) / count(*) > 5
             OR 100.0 * count(*) FILTER (WHERE title IS NULL) / count(*) > 5
             OR 100.0 * count(*) FILTER (WHERE state IS NULL) / count(*) > 5
             OR 100.0 * count(*) FILTER (WHERE created_at IS NULL) / count(*) > 5) AS gate_passed
      FROM issue_versions GROUP BY ALL),
lc AS (SELECT repo_owner, repo_name, x AS top_label, count(*) AS uses FROM live, unnest(labels) AS t(x)
       GROUP BY repo_owner, repo_name, x),
l AS (SELECT repo_owner, repo_name, top_label FROM lc
      QUALIFY row_number() OVER (PARTITION BY repo_owner, repo_name ORDER BY uses DESC, top_label ASC) = 1),
lr AS (SELECT repo_owner, repo_name, status AS last_run_status FROM etl_runs
       QUALIFY row_number() OVER (PARTITION BY repo_owner, repo_name ORDER BY start_time DESC NULLS LAST,
         etl_timestamp DESC NULLS LAST, batch_id DESC NULLS LAST) = 1),
ls AS (SELECT repo_owner, repo_name, max(run_date) FILTER (WHERE status = 'success') AS last_success_date
       FROM etl_runs GROUP BY ALL)
SELECT r.repo_owner, r.repo_name, coalesce(live_issues, 0) AS live_issues, coalesce(open_issues, 0) AS open_issues,
  coalesce(pull_requests, 0) AS pull_requests, is_fresh, gate_passed, top_label, last_run_status, last_success_date
FROM r LEFT JOIN s USING (repo_owner, repo_name) LEFT JOIN f USING (repo_owner, repo_name)
  LEFT JOIN l USING (repo_owner, repo_name) LEFT JOIN lr USING (repo_owner, repo_name)
  LEFT JOIN ls USING (repo_owner, repo_name)"""
