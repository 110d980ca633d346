"""Data-quality checks on the stored issue table.

Each check is one aggregate over the table (one scan), returned as data:
failed checks are rows with ``passed = false``, not exceptions. Only
``raise_on_failed_gate`` turns a failed gate into an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackerlake.functions.dates import midnight_days_before
from trackerlake.schemas import ISSUE_CONTRACT

REPO = ["repo_owner", "repo_name"]



def quality_metrics(rows: DataFrame, as_of, recent_days: int = 7) -> DataFrame:
    """Row count, NULL ids and titles with their fractions, and recently created rows."""
    m = rows.groupBy(*REPO).agg(
        F.count("*").alias("total_records"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
        F.count_if(F.col("created_at") >= midnight_days_before(as_of, recent_days)).alias("recent_records"),
    )
    def frac(c: str):
        return F.coalesce(F.try_divide(F.col(c), F.col("total_records")), F.lit(0.0)).cast("double")
    return m.select(
        *REPO, "total_records", "null_ids", "null_titles",
        frac("null_ids").alias("id_null_percentage"),
        frac("null_titles").alias("title_null_percentage"),
        "recent_records",
    )


def quality_verdict(metrics: DataFrame, min_records: int = 100, max_null_percentage: float = 0.05,
                    min_recent: int = 10) -> DataFrame:
    """Each basic check as a row (observed, threshold, severity, passed) plus an ``overall`` row.

    Too few rows or a NULL fraction above the limit are errors; too few recent
    rows is only a warning and never fails the overall verdict.
    """
    def d(c: str):
        return F.col(c).cast("double")
    ok_rows = F.col("total_records") >= min_records
    ok_ids = F.col("id_null_percentage") <= max_null_percentage
    ok_titles = F.col("title_null_percentage") <= max_null_percentage
    none = F.lit(None).cast("double")
    specs = [
        ("min_records", "error", d("total_records"), F.lit(float(min_records)), ok_rows),
        ("id_nulls", "error", d("id_null_percentage"), F.lit(float(max_null_percentage)), ok_ids),
        ("title_nulls", "error", d("title_null_percentage"), F.lit(float(max_null_percentage)), ok_titles),
        ("recent_records", "warning", d("recent_records"), F.lit(float(min_recent)),
         F.col("recent_records") >= min_recent),
        ("overall", "error", none, none, ok_rows & ok_ids & ok_titles),
    ]
    checks = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"), obs.alias("observed"),
                 thr.alias("threshold"), ok.alias("passed"))
        for name, sev, obs, thr, ok in specs
    ])
    return metrics.select(*REPO, F.inline(checks))


GATE_FIELDS = ("id", "title", "state", "created_at")


def key_field_gate(rows: DataFrame, min_records: int = 100, max_null_percentage: float = 5.0,
                   fields=GATE_FIELDS) -> DataFrame:
    """The load gate: row count, NULL percentages (0-100) of key fields and the first breached check."""
    agg = rows.groupBy(*REPO).agg(
        F.count("*").alias("record_count"),
        *[F.count_if(F.col(f).isNull()).alias(f"_n_{f}") for f in fields],
        F.max("created_at").alias("latest_created_at"),
    )
    pct = {f: (F.lit(100.0) * F.col(f"_n_{f}") / F.col("record_count")).cast("double") for f in fields}
    failed = F.when(F.col("record_count") < min_records, F.lit("record_count"))
    for f in fields:
        failed = failed.when(pct[f] > max_null_percentage, F.lit(f))
    return agg.select(
        *REPO, "record_count", *[pct[f].alias(f"null_pct_{f}") for f in fields],
        "latest_created_at", failed.alias("failed_check"),
    ).withColumn("passed", F.col("failed_check").isNull())


class GateFailed(RuntimeError):
    """A repository failed the load gate."""


def raise_on_failed_gate(gate: DataFrame) -> None:
    """Stop with an error naming the first failing repository and check, if any."""
    bad = gate.where(~F.col("passed")).orderBy(*REPO).select(*REPO, "failed_check").limit(1).collect()
    if bad:
        owner, name, check = bad[0]
        raise GateFailed(f"quality gate failed for {owner}/{name}: {check}")


def schema_compliance(spark: SparkSession, schema: T.StructType, contract=ISSUE_CONTRACT) -> DataFrame:
    """Compare a table schema with a column contract; reads no rows.

    ``ok`` when the column exists with the same type, ``type_mismatch`` when the
    type differs, ``missing`` when absent, ``extra`` for columns outside the
    contract. Names compare case-sensitively; order and nullability are ignored.
    """
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    expected = dict(contract)
    rows = []
    for name, typ in contract:
        got = actual.get(name)
        rows.append((name, typ, got, "missing" if got is None else ("ok" if got == typ else "type_mismatch")))
    for name, got in actual.items():
        if name not in expected:
            rows.append((name, None, got, "extra"))
    return spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string, status string")


def schema_passed(schema: T.StructType, contract=ISSUE_CONTRACT) -> bool:
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    return all(actual.get(name) == typ for name, typ in contract)


def freshness(rows: DataFrame, as_of, days_threshold: int = 7) -> DataFrame:
    """Recently created rows (at or after midnight ``days_threshold`` days before ``as_of``) and the latest."""
    return rows.groupBy(*REPO).agg(
        F.count_if(F.col("created_at") >= midnight_days_before(as_of, days_threshold)).alias("recent_records"),
        F.max("created_at").alias("latest_date"),
    ).select(*REPO, "recent_records", "latest_date", F.lit(days_threshold).alias("days_threshold"),
             (F.col("recent_records") >= 1).alias("is_fresh"))


def quality_suite(rows: DataFrame, as_of, schema_ok: bool, min_records: int = 100,
                  max_null_percentage: float = 0.05, days_threshold: int = 7) -> DataFrame:
    """Basic, freshness and schema checks together, with counts and the overall verdict.

    The basic and freshness checks share one aggregate over the table; the
    schema check is one table-wide result given by the caller.
    """
    recent = F.col("created_at") >= midnight_days_before(as_of, days_threshold)
    m = rows.groupBy(*REPO).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("id").isNull()).alias("ni"),
        F.count_if(F.col("title").isNull()).alias("nt"),
        F.count_if(recent).alias("fresh"),
    )
    def frac(c: str):
        return F.coalesce(F.try_divide(F.col(c), F.col("n")), F.lit(0.0))
    basic = (F.col("n") >= min_records) & (frac("ni") <= max_null_percentage) & (frac("nt") <= max_null_percentage)
    out = m.select(*REPO, basic.alias("basic_passed"), (F.col("fresh") >= 1).alias("freshness_passed"),
                   F.lit(bool(schema_ok)).alias("schema_passed"))
    passed = sum(F.col(c).cast("int") for c in ("basic_passed", "freshness_passed", "schema_passed"))
    return out.select(
        *REPO, F.lit(3).alias("total_checks"), passed.cast("int").alias("passed_checks"),
        (F.lit(3) - passed).cast("int").alias("failed_checks"),
        "basic_passed", "freshness_passed", "schema_passed",
        (passed == 3).alias("overall_passed"),
    )


def freshness_and_gate(rows: DataFrame, as_of, days_threshold: int = 7, min_records: int = 100,
                       max_null_percentage: float = 5.0, fields=GATE_FIELDS) -> DataFrame:
    """``is_fresh`` and the gate's ``passed`` per repository from one aggregate over the table."""
    agg = rows.groupBy(*REPO).agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("created_at") >= midnight_days_before(as_of, days_threshold)).alias("_recent"),
        *[F.count_if(F.col(f).isNull()).alias(f"_n_{f}") for f in fields],
    )
    breached = F.col("_n") < min_records
    for f in fields:
        breached = breached | (F.lit(100.0) * F.col(f"_n_{f}") / F.col("_n") > max_null_percentage)
    return agg.select(*REPO, (F.col("_recent") >= 1).alias("is_fresh"), (~breached).alias("gate_passed"))

