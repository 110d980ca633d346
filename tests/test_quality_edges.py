"""Boundary cases of the quality checks, on tables built here."""

import datetime as dt

import pytest

from trackerlake.operators import quality as Q
from trackerlake.schemas import HISTORY_SCHEMA

AS_OF = "2026-06-30"
OLD = dt.datetime(2026, 1, 1)


def rows(spark, n, null_titles=0, null_states=0, recent=0, created=None):
    out = []
    for i in range(n):
        c = created or (dt.datetime(2026, 6, 25) if i < recent else OLD)
        out.append((i, i, None if i < null_titles else "t", None if i < null_states else "open", c, None, c,
                    "u", [], [], 0, None, None, None, c, None, "o", "r"))
    return spark.createDataFrame(out, HISTORY_SCHEMA)


def verdict(df, **kw):
    return {r.check_name: r.passed for r in Q.quality_verdict(Q.quality_metrics(df, AS_OF), **kw).collect()}


@pytest.mark.parametrize("n,ok", [(99, False), (100, True)])
def test_min_records(spark, n, ok):
    assert verdict(rows(spark, n))["overall"] is ok


@pytest.mark.parametrize("nulls,ok", [(5, True), (6, False)])
def test_null_titles(spark, nulls, ok):
    assert verdict(rows(spark, 100, null_titles=nulls))["title_nulls"] is ok


def test_null_states_fail_gate_only(spark):
    df = rows(spark, 100, null_states=6)
    assert verdict(df)["overall"] is True
    gate = Q.key_field_gate(df).collect()[0]
    assert gate.failed_check == "state" and gate.passed is False
    with pytest.raises(Q.GateFailed, match="o/r: state"):
        Q.raise_on_failed_gate(Q.key_field_gate(df))


@pytest.mark.parametrize("recent,warn_ok", [(9, False), (10, True)])
def test_recent_is_warning(spark, recent, warn_ok):
    v = verdict(rows(spark, 100, recent=recent))
    assert v["recent_records"] is warn_ok and v["overall"] is True


def test_recent_window_starts_at_midnight(spark):
    at_midnight = rows(spark, 1, created=dt.datetime(2026, 6, 23))
    second_before = rows(spark, 1, created=dt.datetime(2026, 6, 22, 23, 59, 59))
    assert Q.freshness(at_midnight, AS_OF, 7).collect()[0].is_fresh is True
    assert Q.freshness(second_before, AS_OF, 7).collect()[0].is_fresh is False


def test_schema_compliance(spark):
    from pyspark.sql import types as T

    schema = T.StructType([f for f in HISTORY_SCHEMA.fields if f.name != "body"])
    schema = T.StructType([T.StructField("number", T.LongType()) if f.name == "number" else f
                           for f in schema.fields])
    got = {r.column_name: r.status for r in Q.schema_compliance(spark, schema).collect()}
    assert got["body"] == "missing" and got["number"] == "type_mismatch" and got["id"] == "ok"
    assert got["repo_owner"] == "extra"
    assert Q.schema_passed(HISTORY_SCHEMA) is True and Q.schema_passed(schema) is False


def test_suite_counts(spark):
    s = Q.quality_suite(rows(spark, 100, recent=1), AS_OF, schema_ok=False).collect()[0]
    assert (s.total_checks, s.passed_checks, s.failed_checks, s.overall_passed) == (3, 2, 1, False)
