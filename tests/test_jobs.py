"""Load, publish and backfill jobs on the smallest tables: laws, reruns and resumes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trackerlake.operators import history as H
from trackerlake.operators.ingest import checked_records
from trackerlake.plans import common as C
from trackerlake.plans import history as J
from trackerlake.plans import quality as Q
from trackerlake.plans import runs as S
from trackerlake.plans.defaults import LOAD_DAY
from trackerlake.plans.store import VersionedHistory, read_run_log
from trackerlake.sources.pages import counted_pages
from trackerlake.sources.tables import ISSUE_VERSIONS, table_path


def _root():
    return tempfile.mkdtemp(prefix="run-jobs-", dir="/tmp")


def test_history_load_laws(spark, sf0001):
    root = _root()
    after = J.issue_history_load(spark, sf0001, store_root=root)
    before = C.history(spark, sf0001)
    assert after.where(F.col("effective_end_date") < F.col("effective_start_date")).count() == 0
    classified = J.scd2_change_detection(spark, sf0001)
    changed = classified.where(F.col("change_class").isin("new", "changed")).count()
    assert after.count() == before.count() + changed
    live_after = after.where(F.col("id").isNotNull() & F.col("effective_end_date").isNull())
    touched = classified.where(F.col("change_class").isin("new", "changed")).select("id")
    per_id = live_after.join(touched, "id", "left_semi").groupBy("id").count()
    assert per_id.where("count <> 1").count() == 0
    # the same day again adds and changes nothing
    store = VersionedHistory(spark, f"{root}/history", base=table_path(sf0001, ISSUE_VERSIONS))
    commits = store.commits()
    v, counts = J.load_day(spark, store, C.pages(spark, sf0001), LOAD_DAY, root)
    assert store.commits() == commits
    assert store.read(v).count() == after.count()
    assert counts.agg(F.sum("issues_new"), F.sum("issues_updated")).collect()[0] == (0, 0)


def test_run_log_balances(spark, sf0001):
    rows = J.run_log_entry(spark, sf0001, store_root=_root()).collect()
    assert rows and all(r.issues_fetched == r.issues_processed + r.issues_errors for r in rows)


def test_backfill_resumes(spark, sf0001):
    full = J.daily_history_backfill(spark, sf0001, store_root=_root())
    root = _root()
    store = VersionedHistory(spark, f"{root}/history", base=table_path(sf0001, ISSUE_VERSIONS))
    pages = C.pages(spark, sf0001)
    days = J.delivery_days(pages)
    for day in days[:2]:
        J.load_day(spark, store, pages, day, root)
    resumed = J.daily_history_backfill(spark, sf0001, store_root=root)
    assert len(store.commits()) == len(days)
    key = ["id", "effective_start_date", "updated_at", "state", "comments"]
    assert full.count() == resumed.count()
    assert full.select(*key).exceptAll(resumed.select(*key)).count() == 0
    live = H.live_versions(resumed).groupBy("id").count()
    assert live.where("count > 1").count() == 0


def test_stopped_load_is_logged_once(spark, sf0001, monkeypatch):
    root = _root()

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(VersionedHistory, "_commit", stop)
        with pytest.raises(InterruptedError):
            J.daily_history_backfill(spark, sf0001, store_root=root)
    J.daily_history_backfill(spark, sf0001, store_root=root)
    log = read_run_log(spark, f"{root}/etl_runs")
    delivered = C.pages(spark, sf0001).select("repo_owner", "repo_name", F.to_date("fetched_at").alias("run_date")).distinct()
    assert sorted(log.select(*delivered.columns).collect()) == sorted(delivered.collect())


def test_load_keeps_class_counts_and_rejected_records(spark, sf0001):
    root = _root()
    J.issue_history_load(spark, sf0001, store_root=root)
    classes = J.scd2_change_detection(spark, sf0001).groupBy("change_class").count()
    counted = spark.read.parquet(f"{root}/change_counts").groupBy("change_class").agg(F.sum("ids"))
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, classes.collect()))
    checked = checked_records(counted_pages(J.day_pages(C.pages(spark, sf0001), LOAD_DAY)))
    rejected = spark.read.parquet(f"{root}/rejected")
    assert rejected.count() == checked.where("reason is not null").count()
    assert spark.read.parquet(f"{root}/issue_daily_summary").count() == C.summaries(spark, sf0001).count()


def test_gated_publish_rerun_replaces(spark, sf0001):
    root = _root()
    first = J.gated_daily_publish(spark, sf0001, store_root=root).collect()
    second = J.gated_daily_publish(spark, sf0001, store_root=root).collect()
    assert len(first) == len(second)
    table = spark.read.parquet(f"{root}/issue_daily_summary").where(F.col("summary_date") == LOAD_DAY)
    assert table.count() == len(second)
    gate = spark.read.parquet(os.path.join(root, "gate", f"day={LOAD_DAY}"))
    assert {(r.repo_owner, r.repo_name) for r in gate.where("passed").collect()} == \
        {(r.repo_owner, r.repo_name) for r in second}


def test_gated_publish_keeps_other_rows(spark, sf0001):
    root = _root()
    first = J.gated_daily_publish(spark, sf0001, store_root=root).collect()
    stored = C.summaries(spark, sf0001).count()
    assert first and spark.read.parquet(f"{root}/issue_daily_summary").count() == stored + len(first)
    assert J.gated_daily_publish(spark, sf0001, min_records=10**9, store_root=root).collect() == []
    assert spark.read.parquet(f"{root}/issue_daily_summary").count() == stored + len(first)


def test_run_log_entry_returns_its_own_rows(spark, sf0001):
    root = _root()
    first = J.run_log_entry(spark, sf0001, store_root=root).count()
    assert J.run_log_entry(spark, sf0001, store_root=root).count() == first


def test_schema_jobs_read_the_stored_schema(spark, sf0001):
    folder = _root()
    rows = C.history(spark, sf0001)
    rows = rows.drop("body").withColumn("labels", F.lit("text")).withColumn("added", F.lit(1))
    rows.write.parquet(os.path.join(folder, "issue_versions.parquet"))
    status = {r.column_name: r.status for r in Q.schema_compliance(spark, folder).collect()}
    assert (status["body"], status["labels"], status["added"]) == ("missing", "type_mismatch", "extra")
    assert Q.quality_suite(spark, folder).where("schema_passed or overall_passed").isEmpty()


def test_summary_append_rerun(spark, sf0001):
    target = os.path.join(_root(), "summary")
    once = S.daily_summary_append(spark, sf0001, target=target)
    cols = [c for c in once.columns if c != "created_at"]
    first = sorted(tuple(r) for r in once.select(*cols).collect())
    twice = S.daily_summary_append(spark, sf0001, target=target)
    assert sorted(tuple(r) for r in twice.select(*cols).collect()) == first
    stored = C.summaries(spark, sf0001)
    assert len(first) == stored.where(F.col("summary_date") != "2026-06-30").count() + \
        C.live(spark, sf0001).select("repo_owner", "repo_name").distinct().count() + \
        stored.where(F.col("summary_date") == "2026-06-30").join(
            C.live(spark, sf0001).select("repo_owner", "repo_name").distinct(),
            ["repo_owner", "repo_name"], "left_anti").count()


def test_repair_output_is_clean(spark, sf0001):
    fixed = J.history_repair(spark, sf0001, store_root=_root())
    assert fixed.where(F.col("id").isNull()).count() == 0
    assert fixed.where(F.col("effective_end_date").isNull()).groupBy("id").count().where("count <> 1").count() == 0
    report = H.integrity_report(fixed).collect()
    assert all(r.repeated_versions == 0 and r.broken_links == 0 and r.duplicate_rows == 0 for r in report)


def test_backfill_equals_day_by_day_full_apply(spark, sf0001):
    """The store-based backfill equals applying each day to the whole history, in date order."""
    from trackerlake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    out = J.daily_history_backfill(spark, sf0001, store_root=_root())
    pages = C.pages(spark, sf0001)
    full = C.history(spark, sf0001)
    for day in J.delivery_days(pages):
        batch = J.DayBatch(pages, day)
        full, _ = H.load_batch(full, batch.records(), J.batch_ts_of(day))
        full = full.checkpoint()
    cols = [c for c in out.columns if c not in ("assignees", "labels", "pull_request")]
    assert out.count() == full.count()
    assert out.select(*cols).exceptAll(full.select(*cols)).count() == 0


def test_backfill_with_compaction_is_unchanged(spark, sf0001):
    plain = J.daily_history_backfill(spark, sf0001, store_root=_root())
    root = _root()
    compacted = J.daily_history_backfill(spark, sf0001, store_root=root, compact_every=4)
    store = VersionedHistory(spark, f"{root}/history", base=table_path(sf0001, ISSUE_VERSIONS))
    assert sum(1 for _, kind, _ in store.log() if kind == "snapshot") >= 2
    cols = [c for c in plain.columns if c not in ("assignees", "labels", "pull_request")]
    assert plain.count() == compacted.count()
    assert plain.select(*cols).exceptAll(compacted.select(*cols)).count() == 0
