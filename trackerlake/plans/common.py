"""Reading the tables a job needs, in a UTC session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackerlake.operators.history import live_versions
from trackerlake.session import use_utc
from trackerlake.sources.tables import ETL_RUNS, ISSUE_DAILY_SUMMARY, ISSUE_PAGES, ISSUE_VERSIONS, read_table


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, ISSUE_VERSIONS)


def live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_versions(history(spark, tables_dir))


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, ISSUE_PAGES)


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, ETL_RUNS)


def summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, ISSUE_DAILY_SUMMARY)


# DuckDB statement of the live versions, shared by the statements of the reports.
LIVE_CTE = """
live AS (
  SELECT * FROM issue_versions
  WHERE id IS NOT NULL AND effective_end_date IS NULL
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY effective_start_date DESC, updated_at DESC NULLS LAST) = 1
)"""


def utc(col: str) -> str:
    """DuckDB: a stored instant as a UTC wall-clock timestamp."""
    return f"timezone('UTC', {col})"
