"""Jobs that prepare an interactive dashboard, each with its DuckDB statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackerlake.operators import dashboard as D
from trackerlake.plans import common as C
from trackerlake.plans import reports
from trackerlake.plans.common import LIVE_CTE, utc
from trackerlake.session import ensure_checkpoint_dir


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole dashboard of every repository in one row.

    The history is scanned once: the live issues are checkpointed without their long
    texts. All counts then come from one grouping with one shuffle, which is
    checkpointed too, since every chart reads a part of it.
    """
    ensure_checkpoint_dir(spark)
    live = C.live(spark, tables_dir).select(
        "repo_owner", "repo_name", "id", "number", "title", "state", "user_login", "created_at", "comments", "labels",
        "pull_request").checkpoint()
    return D.dashboard(D.dashboard_counts(live).checkpoint(), live)


def _listed(name: str, statement: str, fields: str, order: str) -> str:
    """A CTE with the rows of another statement as one list per repository."""
    return (f"{name}_rows AS ({statement}),\n{name} AS (SELECT repo_owner, repo_name, list(struct_pack({fields}) "
            f"ORDER BY {order}) AS {name} FROM {name}_rows GROUP BY ALL)")


DASHBOARD_REFRESH_SQL = "WITH " + ",\n".join([
    f"totals AS ({reports.SUMMARY_METRICS_SQL})",
    _listed("issues_over_time", reports.ISSUES_PER_DAY_SQL, "date := date, issues_count := issues_count", "date NULLS FIRST"),
    _listed("state_distribution", reports.STATE_DISTRIBUTION_SQL, "state := state, count := count", "count, state NULLS FIRST"),
    _listed("top_contributors", reports.TOP_CONTRIBUTORS_SQL, "user_login := user_login, count := count", "rank"),
    _listed("top_labels", reports.TOP_LABELS_SQL, "label := label, count := count", "rank"),
    _listed("monthly_trends", reports.MONTHLY_TRENDS_SQL, "month := month, state := state, count := count",
            "month NULLS FIRST, state NULLS FIRST"),
    _listed("recent_issues", reports.RECENT_ISSUES_SQL, "number := number, title := title, state := state, "
            "user_login := user_login, created_at := created_at, comments := comments", "rank"),
]) + """
SELECT repo_owner, repo_name, total_issues, open_issues, closed_issues, pull_requests, avg_comments, issues_over_time,
  state_distribution, top_contributors, coalesce(top_labels, []) AS top_labels, monthly_trends, recent_issues
FROM totals LEFT JOIN issues_over_time USING (repo_owner, repo_name)
  LEFT JOIN state_distribution USING (repo_owner, repo_name) LEFT JOIN top_contributors USING (repo_owner, repo_name)
  LEFT JOIN top_labels USING (repo_owner, repo_name) LEFT JOIN monthly_trends USING (repo_owner, repo_name)
  LEFT JOIN recent_issues USING (repo_owner, repo_name)"""


def dashboard_filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue counts for every choice of the dashboard's filters, so that it answers each at once."""
    return D.filter_counts(C.live(spark, tables_dir))


DASHBOARD_FILTER_COUNTS_SQL = f"""
WITH {LIVE_CTE},
i AS (SELECT repo_owner, repo_name, id, comments, [NULL, state] AS states,
        [NULL, CASE WHEN pull_request IS NULL THEN 'issue' ELSE 'pull_request' END] AS kinds,
        [NULL, year({utc('created_at')})] AS years,
        list_concat([NULL], list_distinct(list_filter(labels, lambda x: x IS NOT NULL))) AS names
      FROM live),
s AS (SELECT * EXCLUDE states, unnest(states) AS state, unnest(range(2)) AS set_state FROM i),
k AS (SELECT * EXCLUDE kinds, unnest(kinds) AS kind FROM s WHERE set_state = 0 OR state IS NOT NULL),
y AS (SELECT * EXCLUDE years, unnest(years) AS year, unnest(range(2)) AS set_year FROM k),
l AS (SELECT * EXCLUDE names, unnest(names) AS label FROM y WHERE set_year = 0 OR year IS NOT NULL)
SELECT repo_owner, repo_name, state, kind, label, year::INT AS year, count(*) AS issues, avg(comments)::DOUBLE AS avg_comments
FROM l GROUP BY ALL"""
