"""First-time setup and loads into catalog tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.operators import history as H
from trackerlake.operators import ingest as I
from trackerlake.operators import reports as R
from trackerlake.plans import common as C
from trackerlake.plans.history import DayBatch, audit_rows, batch_ts_of, run_log_rows
from trackerlake.schemas import FULL_SUMMARY_SCHEMA, HISTORY_SCHEMA, ISSUE_COLUMNS, ISSUE_FIELDS, RUN_LOG_SCHEMA
from trackerlake.session import ensure_checkpoint_dir, new_run_dir, use_utc
from trackerlake.sources import catalog
from trackerlake.sources.page_files import read_page_files
from trackerlake.sources.pages import PAGE_KEY, counted_pages, page_entries

SETUP_DAY = "2026-07-10"
DATABASE = "issue_tracker"


def first_time_setup(spark: SparkSession, tables_dir: str, as_of=SETUP_DAY, database: str = DATABASE,
                     root: str | None = None) -> DataFrame:
    """Create the issue history, run-log and summary tables, fill them from all landed pages, and list them.

    The tables ``issues``, ``etl_run_log`` and ``daily_summary`` of ``database`` are created
    under ``root``, by default a new folder, and replace those of an earlier setup. Every
    issue gets one live version, its newest record. Rejected records go to
    ``<root>/rejected`` with their reason.
    """
    ensure_checkpoint_dir(spark)
    root = root or new_run_dir(spark, "first_time_setup")
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    issues, runs, summary = (f"{database}.{name}" for name in ("issues", "etl_run_log", "daily_summary"))
    catalog.create_table(spark, issues, HISTORY_SCHEMA, f"{root}/issues", "Versions of every issue; the end of a live one is NULL")
    catalog.create_table(spark, runs, RUN_LOG_SCHEMA, f"{root}/etl_run_log", "One row for each load of a repository", ("run_date",))
    catalog.create_table(spark, summary, FULL_SUMMARY_SCHEMA, f"{root}/daily_summary",
                         "Daily figures of each repository with its leaderboards", ("summary_date",))

    entries = I.checked_entries(page_entries(counted_pages(C.pages(spark, tables_dir)))).checkpoint()
    batch = DayBatch(None, as_of, entries=entries)
    I.rejected_records(batch.checked).write.parquet(f"{root}/rejected")
    versions = H.latest_per_id(batch.records()).select(
        *ISSUE_COLUMNS, F.lit(batch_ts_of(as_of)).alias("effective_start_date"),
        F.lit(None).cast("timestamp").alias("effective_end_date"), "repo_owner", "repo_name")
    catalog.insert(versions, issues)
    loaded = spark.table(issues)
    counts = run_log_rows(batch, loaded.withColumn("change_class", F.lit("new")), as_of)
    batch_id = f"{started:%Y%m%d_%H%M%S}_setup"
    catalog.insert(audit_rows(counts, batch_id, started), runs)
    catalog.insert(R.daily_summary_full(loaded, as_of, batch_id, started), summary)
    return catalog.list_tables(spark, database).where(F.col("table_name").isin("issues", "etl_run_log", "daily_summary"))


def load_page_files(spark: SparkSession, folder: str, table: str = f"{DATABASE}.fetched_issues", root: str | None = None) -> DataFrame:
    """Load API responses kept as plain files into a catalog table with the newest record of every issue.

    Files that are not JSON arrays are listed under ``<root>/unreadable`` and rejected
    records under ``<root>/rejected``. Returns the table, read back by name.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    root = root or new_run_dir(spark, "page_files")
    pages = read_page_files(spark, folder)
    entries = I.checked_entries(page_entries(pages)).checkpoint()
    I.page_status(entries).where("not is_array").select(*PAGE_KEY).write.parquet(f"{root}/unreadable")
    checked = I.elements_checked(entries)
    I.rejected_records(checked).select(*PAGE_KEY, "position", "reason").write.parquet(f"{root}/rejected")
    columns = ISSUE_FIELDS + [f for f in pages.schema.fields if f.name in PAGE_KEY]
    schema = type(HISTORY_SCHEMA)(columns)
    catalog.create_table(spark, table, schema, f"{root}/issues", "The newest fetched record of every issue")
    catalog.insert(H.latest_per_id(I.accepted_records(checked)).select(*schema.fieldNames()), table)
    return spark.table(table)
