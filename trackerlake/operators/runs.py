"""Reports over the load run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.dates import seconds_between

REPO = ["repo_owner", "repo_name"]


def _status(value: str):
    return F.coalesce(F.col("status") == value, F.lit(False))


def run_health(runs: DataFrame) -> DataFrame:
    """Per repository: attempts, outcomes, success rate, mean success duration, last success, retry days."""
    ok = _status("success")
    per_repo = runs.groupBy(*REPO).agg(
        F.count("*").alias("attempts"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(_status("failed")).alias("failed"),
        F.count_if(_status("running")).alias("running"),
        F.avg(F.when(ok & F.col("end_time").isNotNull(), seconds_between("start_time", "end_time"))).alias(
            "mean_success_seconds"),
        F.sum(F.when(ok, F.coalesce("issues_fetched", F.lit(0)))).cast("bigint").alias("fetched_total"),
        F.max(F.when(ok, F.col("start_time"))).alias("last_success_start"),
    )
    retries = runs.groupBy(*REPO, "run_date").agg(F.count("*").alias("n")).groupBy(*REPO).agg(
        F.count_if(F.col("n") > 1).alias("days_with_retry"))
    return per_repo.join(retries, REPO, "left").select(
        *REPO, "attempts", "succeeded", "failed", "running",
        (F.col("succeeded") / F.col("attempts")).cast("double").alias("success_rate"),
        F.col("mean_success_seconds").cast("double"),
        F.coalesce("fetched_total", F.lit(0).cast("bigint")).alias("fetched_total"),
        "last_success_start",
        F.coalesce("days_with_retry", F.lit(0).cast("bigint")).alias("days_with_retry"),
    )


def load_coverage(runs: DataFrame) -> DataFrame:
    """Per run date: repositories attempted, loaded, missed; failed attempts; API use."""
    repo = F.struct(*REPO)
    out = runs.groupBy("run_date").agg(
        F.count_distinct(repo).alias("repositories_attempted"),
        F.count_distinct(F.when(_status("success"), repo)).alias("repositories_loaded"),
        F.count_if(_status("failed")).alias("failed_attempts"),
        F.coalesce(F.sum("api_calls_made"), F.lit(0)).cast("bigint").alias("api_calls"),
        F.min("api_rate_limit_remaining").cast("int").alias("min_rate_limit_remaining"),
    )
    return out.select(
        "run_date", "repositories_attempted", "repositories_loaded",
        (F.col("repositories_attempted") - F.col("repositories_loaded")).alias("repositories_missed"),
        "failed_attempts", "api_calls", "min_rate_limit_remaining",
    )


def last_run(runs: DataFrame) -> DataFrame:
    """Per repository, the status of its latest run and the latest successful run date, in one pass."""
    order = Window.partitionBy(*REPO).orderBy(F.desc_nulls_last("start_time"), F.desc_nulls_last("etl_timestamp"),
                                              F.desc_nulls_last("batch_id"))
    whole = Window.partitionBy(*REPO)
    return runs.select(
        *REPO, F.col("status").alias("last_run_status"),
        F.row_number().over(order).alias("_rn"),
        F.max(F.when(_status("success"), F.col("run_date"))).over(whole).alias("last_success_date"),
    ).where("_rn = 1").drop("_rn")


def reconcile_with_history(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Per repository and day, the new and updated issues that successful runs logged and that the history gained.

    A row counts on the day its version starts. An issue is new on the day of its
    earliest version in the repository and updated on every later day with one.
    Days known to one side only appear with zeros for the other.
    """
    ok = _status("success")
    logged = lambda c: F.coalesce(F.sum(F.when(ok, F.coalesce(c, F.lit(0)))), F.lit(0)).cast("bigint")
    log = runs.groupBy(*REPO, "run_date").agg(
        F.count_if(ok).alias("successful_runs"), logged("issues_new").alias("logged_new"),
        logged("issues_updated").alias("logged_updated"))
    days = history.where(F.col("id").isNotNull()).select(
        *REPO, "id", F.to_date("effective_start_date").alias("run_date")).distinct()
    first = F.min("run_date").over(Window.partitionBy(*REPO, "id"))
    gained = days.withColumn("_new", F.col("run_date") == first).groupBy(*REPO, "run_date").agg(
        F.count_if("_new").alias("history_new"), F.count_if(~F.col("_new")).alias("history_updated"))
    n = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    both = log.join(gained, [*REPO, "run_date"], "full").select(
        *REPO, "run_date", *map(n, ("successful_runs", "logged_new", "history_new", "logged_updated", "history_updated")))
    return both.withColumn("matches", F.expr("logged_new = history_new and logged_updated = history_updated"))
