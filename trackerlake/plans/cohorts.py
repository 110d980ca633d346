"""Jobs that follow authors and issues over time, with DuckDB statements beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackerlake.operators import cohorts as K
from trackerlake.plans import common as C
from trackerlake.plans.common import LIVE_CTE, utc
from trackerlake.plans.defaults import LOAD_DAY, REPORT_DATE
from trackerlake.plans.reports import MONTHLY_GROWTH_SQL
from trackerlake.session import new_run_dir

# The day after the first stored load: the start of later issues is in the history.
HISTORY_START = "2026-04-02"
TREND_YEAR = 2024
RANGE_STARTS = ("2026-06-01", "2026-04-01", "2025-07-01", "2018-01-01")


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many authors of each monthly cohort open more issues in later months."""
    return K.contributor_retention(C.live(spark, tables_dir))


CONTRIBUTOR_RETENTION_SQL = f"""
WITH {LIVE_CTE},
m AS (SELECT DISTINCT repo_owner, repo_name, user_login, date_trunc('month', {utc('created_at')})::DATE AS month
      FROM live WHERE user_login IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT repo_owner, repo_name, user_login, min(month) AS first FROM m GROUP BY ALL),
n AS (SELECT repo_owner, repo_name, first, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT repo_owner, repo_name, strftime(first, '%Y-%m') AS cohort, date_diff('month', first, month)::INT AS months_since,
  cohort_size, count(*) AS active_authors, (count(*) / cohort_size)::DOUBLE AS retention
FROM m JOIN c USING (repo_owner, repo_name, user_login) JOIN n USING (repo_owner, repo_name, first)
GROUP BY repo_owner, repo_name, first, month, cohort_size"""


def open_issue_survival(spark: SparkSession, tables_dir: str, as_of=LOAD_DAY) -> DataFrame:
    """The share of issues still open at each age, with issues not yet closed counted in."""
    return K.open_issue_survival(C.live(spark, tables_dir), as_of)


OPEN_ISSUE_SURVIVAL_SQL = f"""
WITH {LIVE_CTE},
a AS (SELECT repo_owner, repo_name, coalesce(state = 'closed', false) AS is_closed,
        floor((epoch_us(CASE WHEN state = 'closed' THEN closed_at ELSE TIMESTAMPTZ '2026-07-01 00:00:00+00' END)
          - epoch_us(created_at)) / 86400000000)::BIGINT AS age_days
      FROM live WHERE pull_request IS NULL AND created_at IS NOT NULL AND (
        (state = 'closed' AND closed_at >= created_at)
        OR (state = 'open' AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'))),
c AS (SELECT repo_owner, repo_name, age_days, count(*) AS closed FROM a WHERE is_closed GROUP BY ALL),
r AS (SELECT *, (SELECT count(*) FROM a WHERE a.repo_owner = c.repo_owner AND a.repo_name = c.repo_name
                   AND a.age_days >= c.age_days) AS at_risk FROM c)
SELECT repo_owner, repo_name, age_days, at_risk, closed, product(1 - closed / at_risk) OVER (
  PARTITION BY repo_owner, repo_name ORDER BY age_days) AS share_open
FROM r"""


def time_to_first_comment(spark: SparkSession, tables_dir: str, since=HISTORY_START) -> DataFrame:
    """How long new issues wait for their first comment."""
    return K.time_to_first_comment(C.history(spark, tables_dir), since)


TIME_TO_FIRST_COMMENT_SQL = f"""
WITH {LIVE_CTE},
f AS (SELECT id, min(effective_start_date) AS first_seen FROM issue_versions WHERE comments >= 1 GROUP BY id),
w AS (SELECT repo_owner, repo_name, (epoch_us(first_seen) - epoch_us(created_at)) / 3600000000.0 AS hours
      FROM live LEFT JOIN f USING (id)
      WHERE pull_request IS NULL AND created_at >= TIMESTAMPTZ '2026-04-02 00:00:00+00')
SELECT repo_owner, repo_name, count(*) AS issues, count(hours) AS commented, count(*) - count(hours) AS uncommented,
  quantile_disc(hours, 0.5)::DOUBLE AS median_hours, quantile_disc(hours, 0.9)::DOUBLE AS p90_hours
FROM w GROUP BY ALL"""


def yearly_trend_report(spark: SparkSession, tables_dir: str, year: int = TREND_YEAR, as_of=REPORT_DATE) -> DataFrame:
    """One year's monthly trend of every repository, with the same months of the year before."""
    return K.yearly_trend(C.live(spark, tables_dir), as_of, year)


YEARLY_TREND_REPORT_SQL = f"""
WITH {LIVE_CTE},
g AS ({MONTHLY_GROWTH_SQL}),
x AS (SELECT repo_owner, repo_name, strftime({utc('closed_at')}, '%Y-%m') AS month, count(*) AS closed
      FROM live WHERE closed_at IS NOT NULL GROUP BY ALL)
SELECT g.repo_owner, g.repo_name, g.month, g.created, coalesce(closed, 0) AS closed, g.change, g.growth_rate,
  g.running_total, b.created AS created_year_before
FROM g LEFT JOIN x USING (repo_owner, repo_name, month)
  LEFT JOIN g b ON b.repo_owner = g.repo_owner AND b.repo_name = g.repo_name AND b.month = '2023-' || g.month[6:7]
WHERE g.month LIKE '2024-%'"""


def range_report_from_digests(spark: SparkSession, tables_dir: str, starts=RANGE_STARTS, end=REPORT_DATE,
                              digests_dir: str | None = None) -> DataFrame:
    """Contributors and closing times of several ranges of days, from digests by day.

    The digests are written to ``digests_dir``, by default a new folder, and only they are
    read for the ranges; ``trackerlake.operators.cohorts.range_report`` answers others later.
    """
    path = digests_dir or new_run_dir(spark, "daily_digests")
    K.daily_digests(C.live(spark, tables_dir)).write.parquet(path)
    return K.range_report(spark.read.parquet(path), list(starts), end)
