"""Ingest jobs over the landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.functions.raw_records import flatten
from trackerlake.operators import ingest as I
from trackerlake.plans import common as C
from trackerlake.schemas import ISSUE_COLUMNS
from trackerlake.session import new_run_dir
from trackerlake.sources.pages import PAGE_KEY, counted_pages, page_entries


def issue_page_ingest(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted records of the counted landed pages in the issue schema, with page and position.

    The rejected elements (page, position, reason) and the per-delivery page audit,
    which counts pages that are not arrays, are written to ``quarantine_dir``, by
    default a new folder under the checkpoint folder. Pages are parsed once: all three
    come from a table of the flattened elements.
    """
    quarantine_dir = quarantine_dir or new_run_dir(spark, "quarantine")
    landed = C.pages(spark, tables_dir)
    entries = I.checked_entries(page_entries(counted_pages(landed)))
    flat = entries.select(*PAGE_KEY, "landed_at", "page_id", "is_array", "position", "reason", *flatten(F.col("rec")))
    path = f"{new_run_dir(spark, 'ingest')}/elements"
    flat.write.parquet(path)
    parsed = spark.read.schema(flat.schema).parquet(path)
    I.rejected_records(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/rejected")
    I.landing_audit(landed, I.page_status(parsed)).write.mode("overwrite").parquet(f"{quarantine_dir}/deliveries")
    accepted = parsed.where(F.col("position").isNotNull() & F.col("reason").isNull())
    return accepted.select(*PAGE_KEY, "position", *ISSUE_COLUMNS)


def reject_reasons_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and reason, the raw elements the ingest set apart."""
    return I.reject_reasons(I.checked_records(counted_pages(C.pages(spark, tables_dir))))


def raw_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level raw fields by JSON value type, to catch source drift before flattening."""
    return I.raw_field_profile(counted_pages(C.pages(spark, tables_dir)))


def page_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, the audit of landed pages."""
    landed = C.pages(spark, tables_dir)
    return I.page_landing_audit(landed, counted_pages(landed))


def issue_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct issue update across all deliveries."""
    accepted = I.accepted_records(I.checked_records(counted_pages(C.pages(spark, tables_dir))))
    return I.change_feed(accepted)


def approx_daily_active_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and day of update, approximately how many distinct issues were updated."""
    accepted = I.accepted_records(I.checked_records(counted_pages(C.pages(spark, tables_dir))))
    return I.approx_daily_active(accepted)


def refetch_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windows of update time to fetch again, because pages of a delivery failed or never landed."""
    entries = I.checked_entries(page_entries(counted_pages(C.pages(spark, tables_dir))))
    return I.refetch_windows(I.update_range_of_pages(entries))


# DuckDB statement of the ingest: counted pages, array elements, reject reason and flattened fields.
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
_TS_CHECK = "(json_type(e, '$.KEY') IS NOT NULL AND json_type(e, '$.KEY') <> 'NULL' AND (VALUE) IS NULL)"
_TS_VALUE = ("CASE WHEN regexp_matches(json_extract_string(e, '$.KEY'), '" + _ISO + "') "
             "THEN timezone('UTC', TRY_CAST(json_extract_string(e, '$.KEY') AS TIMESTAMPTZ)) END")


def _ts(k: str) -> str:
    return _TS_VALUE.replace("KEY", k)


def _ts_bad(k: str) -> str:
    return _TS_CHECK.replace("VALUE", _ts(k)).replace("KEY", k)


def _bad_list(k: str) -> str:
    return (f"(json_type(e, '$.{k}') IS NOT NULL AND json_type(e, '$.{k}') <> 'NULL' AND "
            f"(json_type(e, '$.{k}') <> 'ARRAY' OR list_bool_or([json_type(x) NOT IN ('OBJECT', 'NULL') "
            f"FOR x IN json_extract(e, '$.{k}[*]')])))")


def _names(k: str, field: str) -> str:
    return (f"coalesce(list_filter([json_extract_string(x, '$.{field}') FOR x IN json_extract(e, '$.{k}[*]') "
            f"IF json_type(x) = 'OBJECT'], lambda n: n IS NOT NULL AND n <> ''), []::VARCHAR[])")


INGEST_ELEMENTS_SQL = f"""
WITH counted AS (
  SELECT * FROM issue_pages
  QUALIFY row_number() OVER (PARTITION BY repo_owner, repo_name, fetched_at, page_no ORDER BY landed_at, page_id) = 1),
arrays AS (
  SELECT repo_owner, repo_name, fetched_at, page_no, json_extract(payload, '$[*]') AS arr FROM counted
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'),
elements AS (
  SELECT repo_owner, repo_name, fetched_at, page_no, unnest(range(len(arr)))::INT AS position, unnest(arr) AS e
  FROM arrays),
checked AS (
  SELECT *, CASE
    WHEN json_type(e) <> 'OBJECT' THEN 'not_object'
    WHEN {_bad_list('labels')} THEN 'bad_labels'
    WHEN {_bad_list('assignees')} THEN 'bad_assignees'
    WHEN json_type(e, '$.comments') IS NOT NULL AND json_type(e, '$.comments') <> 'NULL'
      AND (json_type(e, '$.comments') NOT IN ('BIGINT', 'UBIGINT')
           OR TRY_CAST(json_extract_string(e, '$.comments') AS INTEGER) IS NULL) THEN 'bad_comments'
    WHEN {_ts_bad('created_at')} OR {_ts_bad('updated_at')}
      OR {_ts_bad('closed_at')} THEN 'bad_timestamp'
  END AS reason
  FROM elements)"""

# The accepted records as a CTE named ``accepted``, with page key, position, landing time and page id.
ACCEPTED_CTE = INGEST_ELEMENTS_SQL.replace(
    "SELECT repo_owner, repo_name, fetched_at, page_no, json_extract(payload, '$[*]') AS arr FROM counted",
    "SELECT repo_owner, repo_name, fetched_at, page_no, landed_at, page_id, json_extract(payload, '$[*]') AS arr "
    "FROM counted").replace(
    "SELECT repo_owner, repo_name, fetched_at, page_no, unnest(range(len(arr)))::INT AS position",
    "SELECT repo_owner, repo_name, fetched_at, page_no, landed_at, page_id, unnest(range(len(arr)))::INT AS position",
) + f""",
accepted AS (
SELECT repo_owner, repo_name, timezone('UTC', fetched_at) AS fetched_at, page_no, position,
  timezone('UTC', landed_at) AS landed_at, page_id,
  TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
  TRY_CAST(json_extract_string(e, '$.number') AS INTEGER) AS number,
  json_extract_string(e, '$.title') AS title, json_extract_string(e, '$.state') AS state,
  {_ts('created_at')} AS created_at, {_ts('closed_at')} AS closed_at, {_ts('updated_at')} AS updated_at,
  json_extract_string(e, '$.user.login') AS user_login,
  {_names('assignees', 'login')} AS assignees, {_names('labels', 'name')} AS labels,
  CASE WHEN json_type(e, '$.comments') IS NULL THEN 0
       ELSE TRY_CAST(json_extract_string(e, '$.comments') AS INTEGER) END AS comments,
  json_extract_string(e, '$.milestone.title') AS milestone_title,
  CASE WHEN json_type(e, '$.pull_request') IS NULL OR json_type(e, '$.pull_request') = 'NULL'
         OR (json_type(e, '$.pull_request') = 'OBJECT' AND len(json_keys(e, '$.pull_request')) = 0) THEN NULL
       ELSE struct_pack(url := json_extract_string(e, '$.pull_request.url'),
                        html_url := json_extract_string(e, '$.pull_request.html_url'),
                        diff_url := json_extract_string(e, '$.pull_request.diff_url'),
                        patch_url := json_extract_string(e, '$.pull_request.patch_url')) END AS pull_request,
  json_extract_string(e, '$.body') AS body
FROM checked WHERE reason IS NULL)"""

ISSUE_PAGE_INGEST_SQL = ACCEPTED_CTE + """
SELECT repo_owner, repo_name, fetched_at, page_no, position, id, number, title, state, created_at, closed_at,
  updated_at, user_login, assignees, labels, comments, milestone_title, pull_request, body
FROM accepted"""

ISSUE_CHANGE_FEED_SQL = ACCEPTED_CTE + """
SELECT id, updated_at, repo_owner, repo_name, number, title, state, created_at, closed_at, user_login, assignees,
  labels, comments, milestone_title, pull_request, body, fetched_at AS first_fetched_at,
  count(*) OVER (PARTITION BY id, updated_at) AS copies
FROM accepted WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY fetched_at, page_no, position) = 1"""

RAW_FIELD_PROFILE_SQL = INGEST_ELEMENTS_SQL + """,
objs AS (SELECT e FROM elements WHERE json_type(e) = 'OBJECT'),
kv AS (SELECT k, CASE json_type(json_extract(e, '$."' || k || '"'))
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type
       FROM (SELECT e, unnest(json_keys(e)) AS k FROM objs)),
c AS (SELECT k AS key_name, value_type, count(*) AS records FROM kv GROUP BY ALL)
SELECT key_name, value_type, records,
  (SELECT count(*) FROM objs) - sum(records) OVER (PARTITION BY key_name) AS missing_records
FROM c"""

REJECT_REASONS_REPORT_SQL = INGEST_ELEMENTS_SQL + """
SELECT repo_owner, repo_name, coalesce(reason, 'null_id') AS reason, count(*) AS rejected FROM checked
WHERE reason IS NOT NULL OR TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) IS NULL
GROUP BY ALL"""

PAGE_LANDING_AUDIT_SQL = """
WITH counted AS (
  SELECT * FROM issue_pages
  QUALIFY row_number() OVER (PARTITION BY repo_owner, repo_name, fetched_at, page_no ORDER BY landed_at, page_id) = 1),
c AS (SELECT repo_owner, repo_name, fetched_at, page_no,
        CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN json_array_length(payload) END AS n
      FROM counted),
l AS (SELECT repo_owner, repo_name, fetched_at, count(*) AS pages_landed,
        count(*) - count(DISTINCT page_no) AS duplicate_landings,
        count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 24 HOUR) AS late_pages,
        max(page_no) AS last_page_no
      FROM issue_pages GROUP BY ALL),
k AS (SELECT repo_owner, repo_name, fetched_at, count(*) FILTER (WHERE n IS NULL) AS non_array_pages,
        count(*) FILTER (WHERE n = 0) AS empty_pages, coalesce(sum(n), 0)::BIGINT AS records,
        coalesce(arg_max(n = 0, page_no), false) AS clean_end
      FROM c GROUP BY ALL)
SELECT repo_owner, repo_name, timezone('UTC', fetched_at) AS fetched_at, pages_landed, duplicate_landings, late_pages,
  non_array_pages, empty_pages, records, last_page_no, clean_end
FROM l JOIN k USING (repo_owner, repo_name, fetched_at)"""

# Every page number of a delivery is listed, and runs without a good page are numbered by the good pages before them.
REFETCH_WINDOWS_SQL = ACCEPTED_CTE + """,
g AS (SELECT repo_owner, repo_name, timezone('UTC', fetched_at) AS fetched_at, page_no,
        CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END AS good FROM counted),
n AS (SELECT repo_owner, repo_name, fetched_at, unnest(range(1, max(page_no) + 1))::INT AS page_no
      FROM g GROUP BY repo_owner, repo_name, fetched_at),
u AS (SELECT repo_owner, repo_name, fetched_at, page_no, min(updated_at) AS oldest, max(updated_at) AS newest
      FROM accepted GROUP BY ALL),
r AS (SELECT repo_owner, repo_name, fetched_at, page_no, coalesce(good, false) AS good,
        count(*) FILTER (WHERE good) OVER (PARTITION BY repo_owner, repo_name, fetched_at ORDER BY page_no) AS run
      FROM n LEFT JOIN g USING (repo_owner, repo_name, fetched_at, page_no)),
gaps AS (SELECT repo_owner, repo_name, fetched_at, run, min(page_no) AS first_page, max(page_no) AS last_page
         FROM r WHERE NOT good GROUP BY ALL)
SELECT repo_owner, repo_name, fetched_at, first_page, last_page,
  (SELECT arg_min(newest, page_no) FROM u WHERE u.repo_owner = gaps.repo_owner AND u.repo_name = gaps.repo_name
     AND u.fetched_at = gaps.fetched_at AND u.page_no > last_page AND newest IS NOT NULL) AS window_start,
  coalesce((SELECT arg_max(oldest, page_no) FROM u WHERE u.repo_owner = gaps.repo_owner
     AND u.repo_name = gaps.repo_name AND u.fetched_at = gaps.fetched_at AND u.page_no < first_page
     AND oldest IS NOT NULL), fetched_at) AS window_end
FROM gaps"""
