"""Schemas of the issue, history, run-log and summary tables."""

from __future__ import annotations

from pyspark.sql import types as T

PULL_REQUEST_TYPE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("html_url", T.StringType()),
        T.StructField("diff_url", T.StringType()),
        T.StructField("patch_url", T.StringType()),
    ]
)

# The fourteen columns of a flattened issue, in table order.
ISSUE_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("assignees", T.ArrayType(T.StringType())),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("comments", T.IntegerType()),
    T.StructField("milestone_title", T.StringType()),
    T.StructField("pull_request", PULL_REQUEST_TYPE),
    T.StructField("body", T.StringType()),
]
ISSUE_SCHEMA = T.StructType(ISSUE_FIELDS)
ISSUE_COLUMNS = [f.name for f in ISSUE_FIELDS]

REPO_COLUMNS = ["repo_owner", "repo_name"]
VALIDITY_COLUMNS = ["effective_start_date", "effective_end_date"]

# A stored issue version: the issue, its validity interval and its repository.
HISTORY_SCHEMA = T.StructType(
    ISSUE_FIELDS
    + [
        T.StructField("effective_start_date", T.TimestampType()),
        T.StructField("effective_end_date", T.TimestampType()),
        T.StructField("repo_owner", T.StringType()),
        T.StructField("repo_name", T.StringType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# The columns that open a new version when they change.
TRACKED_COLUMNS = ("state", "comments", "updated_at")

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("repo_owner", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("repo_owner", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("issues_fetched", T.IntegerType()),
        T.StructField("issues_processed", T.IntegerType()),
        T.StructField("issues_new", T.IntegerType()),
        T.StructField("issues_updated", T.IntegerType()),
        T.StructField("issues_errors", T.IntegerType()),
        T.StructField("api_calls_made", T.IntegerType()),
        T.StructField("api_rate_limit_remaining", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("etl_timestamp", T.TimestampType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("summary_date", T.DateType()),
        T.StructField("total_issues", T.LongType()),
        T.StructField("open_issues", T.LongType()),
        T.StructField("closed_issues", T.LongType()),
        T.StructField("total_pull_requests", T.LongType()),
        T.StructField("open_pull_requests", T.LongType()),
        T.StructField("avg_comments", T.DoubleType()),
        T.StructField("issues_last_7_days", T.LongType()),
        T.StructField("issues_last_30_days", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("repo_owner", T.StringType()),
        T.StructField("repo_name", T.StringType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

# The declared daily summary with its leaderboards.
FULL_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("repo_owner", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("summary_date", T.DateType()),
        *(T.StructField(name, T.LongType()) for name in (
            "total_issues", "open_issues", "closed_issues", "new_issues_today", "closed_issues_today",
            "total_pull_requests", "open_pull_requests", "closed_pull_requests")),
        T.StructField("top_contributors", T.ArrayType(
            T.StructType().add("user_login", "string").add("issue_count", "long"))),
        T.StructField("top_labels", T.ArrayType(T.StructType().add("label", "string").add("count", "long"))),
        T.StructField("etl_timestamp", T.TimestampType()),
        T.StructField("etl_batch_id", T.StringType()),
    ]
)

# The issue schema contract that schema checks compare a table with, written
# as lower-case type names.
ISSUE_CONTRACT = [(f.name, f.dataType.simpleString()) for f in ISSUE_FIELDS]
