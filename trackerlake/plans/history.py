"""History jobs: loads of delivery days, point-in-time views, repair and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.functions.dates import as_date, as_instant, ts_lit
from trackerlake.operators import history as H
from trackerlake.operators import ingest as I
from trackerlake.operators import quality as Q
from trackerlake.operators import reports as R
from trackerlake.plans import common as C
from trackerlake.plans.defaults import LOAD_DAY, LOAD_TIME_OF_DAY, POINT_IN_TIME, ROLLBACK_TO
from trackerlake.plans.ingest import ACCEPTED_CTE
from trackerlake.plans.runs import publish_summaries, summary_table
from trackerlake.plans.store import VersionedHistory, write_for_version
from trackerlake.schemas import HISTORY_COLUMNS, ISSUE_COLUMNS, SUMMARY_COLUMNS
from trackerlake.session import ensure_checkpoint_dir, new_run_dir
from trackerlake.sources.pages import counted_pages, page_entries
from trackerlake.sources.tables import ISSUE_DAILY_SUMMARY, ISSUE_VERSIONS, table_path

REPO = ["repo_owner", "repo_name"]


def history_as_of(spark: SparkSession, tables_dir: str, at=POINT_IN_TIME) -> DataFrame:
    """The version of each issue valid at instant ``at``."""
    return H.versions_as_of(C.history(spark, tables_dir), at)


def issue_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of state between consecutive stored versions."""
    return H.state_changes(C.history(spark, tables_dir))


def reopen_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository, issues seen closed and those reopened later."""
    return H.reopen_rate(C.history(spark, tables_dir))


def history_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository, the defects of the stored history."""
    return H.integrity_report(C.history(spark, tables_dir))


def history_repair(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The stored history rewritten in clean type-2 form, published as a new version.

    The stored table is only read; the repaired one is committed as a new
    version of the store, so the old one stays whole until the write succeeds.
    """
    root = store_root or new_run_dir(spark, "history_repair")
    store = VersionedHistory(spark, root, base=table_path(tables_dir, ISSUE_VERSIONS))
    v = store.publish(H.repair_history(store.read()), "repair")
    return store.read(v)


# --- daily loads ----------------------------------------------------------------------

def day_pages(pages: DataFrame, day) -> DataFrame:
    """Landed pages fetched on UTC ``day``; a bare range on ``fetched_at`` so it reaches the scan."""
    d = as_date(day)
    return pages.where((F.col("fetched_at") >= ts_lit(d)) & (F.col("fetched_at") < ts_lit(d + dt.timedelta(days=1))))


def batch_ts_of(day) -> dt.datetime:
    return as_instant(f"{as_date(day).isoformat()} {LOAD_TIME_OF_DAY}")


class DayBatch:
    """The parsed deliveries of one day, shared by the load, its counts and its run-log row.

    Pages are parsed once; with ``materialize`` the parsed entries are
    checkpointed so classification, the load and the run-log counts all read
    the same result without parsing again.
    """

    def __init__(self, pages: DataFrame | None, day, materialize: bool = False, entries: DataFrame | None = None):
        if entries is None:
            entries = I.checked_entries(page_entries(counted_pages(day_pages(pages, day))))
            if materialize:
                entries = entries.checkpoint()
        self.entries = entries
        self.checked = I.elements_checked(entries)
        self.accepted = I.accepted_records(self.checked, keep=("landed_at", "page_id"))

    def records(self) -> DataFrame:
        return self.accepted.where(F.col("id").isNotNull())


def classify_day(history: DataFrame, batch: DayBatch) -> DataFrame:
    latest = H.latest_per_id(batch.records()).select(*ISSUE_COLUMNS, *REPO)
    return H.classify_batch(latest, H.live_versions(H.stored_rows_of(history, latest)))


def scd2_change_detection(spark: SparkSession, tables_dir: str, day=LOAD_DAY) -> DataFrame:
    """Class every id of a day's deliveries as new, changed, unchanged or stale."""
    batch = DayBatch(C.pages(spark, tables_dir), day)
    return classify_day(C.history(spark, tables_dir), batch).select("id", *REPO, "change_class")


def run_log_rows(batch: DayBatch, classified: DataFrame, day) -> DataFrame:
    """One audit row per repository with a page on ``day``: fetched, processed, errors, new, updated, pages."""
    pages = I.page_status(batch.entries).groupBy(*REPO).agg(
        F.count("*").alias("api_calls_made"),
        F.count_if(~F.col("is_array")).alias("_bad_pages"),
    )
    elems = batch.checked.groupBy(*REPO).agg(
        F.count("*").alias("issues_fetched"),
        F.count_if(F.col("reason").isNull()
                   & F.try_variant_get(F.col("rec")["id"], "$", "bigint").isNotNull()).alias("issues_processed"),
    )
    classes = classified.groupBy(*REPO).agg(
        F.count_if(F.col("change_class") == "new").alias("issues_new"),
        F.count_if(F.col("change_class") == "changed").alias("issues_updated"),
    )
    out = pages.join(elems, REPO, "left").join(classes, REPO, "left")

    def n(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("int")

    return out.select(
        *REPO, F.lit(as_date(day)).alias("run_date"),
        n("issues_fetched").alias("issues_fetched"), n("issues_processed").alias("issues_processed"),
        n("issues_new").alias("issues_new"), n("issues_updated").alias("issues_updated"),
        (n("issues_fetched") - n("issues_processed")).alias("issues_errors"),
        n("api_calls_made").alias("api_calls_made"),
        F.when(F.col("_bad_pages") > 0, F.lit("partial")).otherwise(F.lit("success")).alias("status"),
    )


def audit_rows(counts: DataFrame, batch_id: str, started: dt.datetime) -> DataFrame:
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return counts.select(
        F.lit(batch_id).alias("batch_id"), "run_date", F.lit(started).alias("start_time"),
        F.lit(ended).alias("end_time"), *REPO,
        "issues_fetched", "issues_processed", "issues_new", "issues_updated", "issues_errors", "api_calls_made",
        F.lit(None).cast("int").alias("api_rate_limit_remaining"), "status",
        F.lit(None).cast("string").alias("error_message"), F.lit(ended).alias("etl_timestamp"),
    )


def commit_load(store: VersionedHistory, batch: DayBatch, classified: DataFrame, counts: DataFrame, ts: dt.datetime,
                label: str, root: str, started: dt.datetime) -> int:
    """Commit a classified batch together with its run-log rows, class counts and rejected records.

    These go under ``root`` as ``etl_runs``, ``change_counts`` (ids per
    repository and class) and ``rejected``. They are written first, so a stop at
    any moment leaves no committed load without them.
    """
    v = store.next_version()
    write_for_version(classified.groupBy(*REPO, "change_class").agg(F.count("*").alias("ids")), f"{root}/change_counts", v)
    write_for_version(I.rejected_records(batch.checked), f"{root}/rejected", v)
    write_for_version(audit_rows(counts, f"{started:%Y%m%d_%H%M%S}_{label}", started), f"{root}/etl_runs", v)
    return store.publish_load(classified, ts, label)


def load_day(spark: SparkSession, store: VersionedHistory, pages: DataFrame | None, day, root: str,
             batch_ts=None, entries: DataFrame | None = None) -> tuple[int, DataFrame]:
    """Apply one delivery day to the latest history version and commit the result.

    The parsed batch is checkpointed once and shared by classification,
    the load and the run-log counts. Returns the committed version and the
    run-log rows. A rerun that finds nothing new or changed writes nothing and
    returns the latest version.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    batch = DayBatch(pages, day, materialize=True, entries=entries)
    classified = classify_day(store.read(), batch).checkpoint()
    counts = run_log_rows(batch, classified, day)
    label = f"day={as_date(day).isoformat()}"
    loaded_before = label in {known for _, known in store.commits()}
    if loaded_before and classified.where(F.col("change_class").isin("new", "changed")).isEmpty():
        return store.latest_version(), counts
    return commit_load(store, batch, classified, counts, batch_ts or batch_ts_of(day), label, root, started), counts


def _store(spark: SparkSession, tables_dir: str, name: str, store_root: str | None) -> tuple[VersionedHistory, str]:
    root = store_root or new_run_dir(spark, name)
    ensure_checkpoint_dir(spark)
    return VersionedHistory(spark, f"{root}/history", base=table_path(tables_dir, ISSUE_VERSIONS)), root


def issue_history_load(spark: SparkSession, tables_dir: str, day=LOAD_DAY, store_root: str | None = None) -> DataFrame:
    """Apply one day's deliveries to the stored history as a type-2 load; returns the new history."""
    store, root = _store(spark, tables_dir, "issue_history_load", store_root)
    summary_table(spark, f"{root}/{ISSUE_DAILY_SUMMARY}", C.summaries(spark, tables_dir))
    v, _ = load_day(spark, store, C.pages(spark, tables_dir), day, root)
    return store.read(v).select(*HISTORY_COLUMNS)


def run_log_entry(spark: SparkSession, tables_dir: str, day=LOAD_DAY, store_root: str | None = None) -> DataFrame:
    """The run-log rows of a day's load, one per repository (the load itself is committed too)."""
    store, root = _store(spark, tables_dir, "run_log_entry", store_root)
    _, counts = load_day(spark, store, C.pages(spark, tables_dir), day, root)
    return counts.select(
        *REPO, "run_date", "issues_fetched", "issues_processed", "issues_new", "issues_updated", "issues_errors",
        "api_calls_made", "status")


def delivery_days(pages: DataFrame) -> list[dt.date]:
    """The UTC days that have landed pages, ascending; one row per day reaches the driver."""
    return [r[0] for r in pages.select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d").collect()]


def daily_history_backfill(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                           compact_every: int = 30) -> DataFrame:
    """Apply every landed delivery day in date order, one committed load per day; returns the final history.

    A day is done once its version is committed, so a stopped backfill given
    the same ``store_root`` resumes at the first day not yet committed. After
    every ``compact_every`` loads the deltas are folded into a snapshot, so a
    long backfill keeps each read short.
    """
    store, root = _store(spark, tables_dir, "daily_history_backfill", store_root)
    pages = C.pages(spark, tables_dir)
    done = {label for _, label in store.commits()}
    todo = [d for d in delivery_days(pages) if f"day={d.isoformat()}" not in done]
    if todo:
        # Parse every page to load once, laid out by day; each load then reads only its day's files.
        first = ts_lit(todo[0])
        entries = I.checked_entries(page_entries(counted_pages(pages.where(F.col("fetched_at") >= first))))
        parsed = f"{new_run_dir(spark, 'backfill-entries')}/entries"
        entries.withColumn("_day", F.to_date("fetched_at")).write.partitionBy("_day").parquet(parsed)
        entries = spark.read.parquet(parsed)
        for day in todo:
            day_entries = entries.where(F.col("_day") == F.lit(day)).drop("_day")
            load_day(spark, store, None, day, root, entries=day_entries)
            if store.loads_since_snapshot() >= compact_every:
                store.compact(f"compaction after day={day.isoformat()}")
    return store.read().select(*HISTORY_COLUMNS)


def gated_daily_publish(spark: SparkSession, tables_dir: str, day=LOAD_DAY, min_records: int = 100,
                        max_null_percentage: float = 5.0, store_root: str | None = None) -> DataFrame:
    """Load the day, gate each repository's history, publish summaries only for those that pass.

    The load stays committed whatever the gate says. Gate verdicts are
    written per repository with the failed check. The summary table starts from
    the stored summaries; the passing repositories' rows of the day are replaced,
    all others stay. Returns the rows this run published.
    """
    store, root = _store(spark, tables_dir, "gated_daily_publish", store_root)
    v, _ = load_day(spark, store, C.pages(spark, tables_dir), day, root)
    loaded = store.read(v)
    gate = Q.key_field_gate(loaded, min_records, max_null_percentage)
    gate.write.mode("overwrite").parquet(f"{root}/gate/day={as_date(day).isoformat()}")
    passing = spark.read.parquet(f"{root}/gate/day={as_date(day).isoformat()}").where("passed").select(*REPO)
    summary = R.daily_summary(H.live_versions(loaded), day).join(passing, REPO, "left_semi")
    stamped = summary.withColumn("created_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
    target = f"{root}/{ISSUE_DAILY_SUMMARY}"
    table = publish_summaries(spark, target, C.summaries(spark, tables_dir), stamped.select(*SUMMARY_COLUMNS), day)
    out = table.where(F.col("summary_date") == F.lit(as_date(day))).join(passing, REPO, "left_semi")
    return out.select(*REPO, "summary_date", "total_issues", "open_issues", "closed_issues", "total_pull_requests",
                      "open_pull_requests", "avg_comments", "issues_last_7_days", "issues_last_30_days")


# --- corrections -----------------------------------------------------------------------------

def bad_load_rollback(spark: SparkSession, tables_dir: str, to=ROLLBACK_TO, store_root: str | None = None) -> DataFrame:
    """Undo every load since ``to``: the history and the daily summaries as they were before.

    The history is committed as a new version of the store and the summaries are written
    beside it; both stored tables stay whole.
    """
    store, root = _store(spark, tables_dir, "bad_load_rollback", store_root)
    kept = C.summaries(spark, tables_dir).where(F.col("created_at") < ts_lit(to))
    kept.select(*SUMMARY_COLUMNS).write.mode("overwrite").partitionBy("summary_date").parquet(f"{root}/{ISSUE_DAILY_SUMMARY}")
    v = store.publish(H.roll_back(store.read(), to), f"rollback to {to}")
    return store.read(v).select(*HISTORY_COLUMNS)


def update_time_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The issue history dated by when issues changed, from stored versions and all landed records.

    It is written to ``target``, by default a new folder; the stored history stays.
    """
    records = I.accepted_records(I.checked_records(counted_pages(C.pages(spark, tables_dir))))
    target = target or new_run_dir(spark, "update_time_history")
    H.history_by_update_time(C.history(spark, tables_dir), records).write.parquet(target)
    return spark.read.parquet(target)


def missed_edits(spark: SparkSession, tables_dir: str, day=LOAD_DAY) -> DataFrame:
    """Issues that a day's load calls unchanged although untracked fields differ from the source."""
    ensure_checkpoint_dir(spark)
    history = C.history(spark, tables_dir)
    unchanged = classify_day(history, DayBatch(C.pages(spark, tables_dir), day)).where("change_class = 'unchanged'").checkpoint()
    return H.missed_edits(unchanged, H.live_versions(H.stored_rows_of(history, unchanged)))


# --- DuckDB statements of the history jobs ---------------------------------------------------

_ALL_COLUMNS_UTC = """id, number, title, state, timezone('UTC', created_at) AS created_at,
  timezone('UTC', closed_at) AS closed_at, timezone('UTC', updated_at) AS updated_at, user_login, assignees, labels,
  comments, milestone_title, pull_request, body, timezone('UTC', effective_start_date) AS effective_start_date,
  timezone('UTC', effective_end_date) AS effective_end_date, repo_owner, repo_name"""

HISTORY_AS_OF_SQL = f"""
SELECT {_ALL_COLUMNS_UTC} FROM issue_versions
WHERE id IS NOT NULL AND effective_start_date <= TIMESTAMPTZ '2026-05-15 12:00:00+00'
  AND (effective_end_date IS NULL OR effective_end_date > TIMESTAMPTZ '2026-05-15 12:00:00+00')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_start_date DESC, updated_at DESC NULLS LAST) = 1"""

_DISTINCT_VERSIONS = """
d AS (SELECT * FROM issue_versions WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, effective_start_date, updated_at) = 1)"""

ISSUE_STATE_CHANGES_SQL = f"""
WITH {_DISTINCT_VERSIONS},
s AS (SELECT *, lag(state) OVER (PARTITION BY id ORDER BY effective_start_date, updated_at NULLS FIRST) AS from_state
      FROM d)
SELECT id, timezone('UTC', effective_start_date) AS changed_at, repo_owner, repo_name, from_state, state AS to_state,
  timezone('UTC', updated_at) AS updated_at
FROM s WHERE from_state IS NOT NULL AND state IS NOT NULL AND from_state <> state"""

REOPEN_RATE_SQL = f"""
WITH {_DISTINCT_VERSIONS},
s AS (SELECT *, coalesce(bool_or(state = 'closed') OVER (PARTITION BY id ORDER BY effective_start_date,
        updated_at NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS seen_closed FROM d),
i AS (SELECT repo_owner, repo_name, id, bool_or(coalesce(state = 'closed', false)) AS closed,
        bool_or(coalesce(state = 'open', false) AND seen_closed) AS reopened FROM s GROUP BY ALL)
SELECT repo_owner, repo_name, count(*) FILTER (WHERE closed) AS closed_issues,
  count(*) FILTER (WHERE reopened) AS reopened_issues,
  CASE WHEN count(*) FILTER (WHERE closed) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE reopened) / count(*) FILTER (WHERE closed) END::DOUBLE AS reopen_rate
FROM i GROUP BY ALL"""

_SAME_ISSUE = " AND ".join(
    f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in ISSUE_COLUMNS)

HISTORY_INTEGRITY_REPORT_SQL = f"""
WITH r AS (SELECT repo_owner, repo_name, count(*) FILTER (WHERE id IS NULL) AS null_id_rows,
             count(*) - count(DISTINCT (id, number, title, state, created_at, closed_at, updated_at, user_login,
               assignees, labels, comments, milestone_title, pull_request, body, effective_start_date,
               effective_end_date)) AS duplicate_rows
           FROM issue_versions GROUP BY ALL),
{_DISTINCT_VERSIONS},
f AS (SELECT repo_owner, repo_name, id,
        (lag(id) OVER w IS NOT NULL AND {_SAME_ISSUE}) AS rep,
        coalesce(updated_at < lag(updated_at) OVER w, false) AS stale,
        (lag(id) OVER w IS NOT NULL AND NOT coalesce(effective_start_date = lag(effective_end_date) OVER w, false))
          AS broken,
        effective_end_date IS NULL AS cur
      FROM d WINDOW w AS (PARTITION BY id ORDER BY effective_start_date, updated_at NULLS FIRST)),
i AS (SELECT repo_owner, repo_name, id, count(*) FILTER (WHERE rep) AS rep, count(*) FILTER (WHERE stale) AS stale,
        count(*) FILTER (WHERE broken) AS broken, count(*) FILTER (WHERE cur) AS cur FROM f GROUP BY ALL),
p AS (SELECT repo_owner, repo_name, sum(rep)::BIGINT AS repeated_versions, sum(stale)::BIGINT AS stale_versions,
        sum(broken)::BIGINT AS broken_links, count(*) FILTER (WHERE cur >= 2) AS multi_current_ids,
        count(*) FILTER (WHERE cur = 0) AS no_current_ids FROM i GROUP BY ALL)
SELECT r.repo_owner, r.repo_name, null_id_rows, duplicate_rows, coalesce(repeated_versions, 0) AS repeated_versions,
  coalesce(stale_versions, 0) AS stale_versions, coalesce(broken_links, 0) AS broken_links,
  coalesce(multi_current_ids, 0) AS multi_current_ids, coalesce(no_current_ids, 0) AS no_current_ids
FROM r LEFT JOIN p USING (repo_owner, repo_name)"""

HISTORY_REPAIR_SQL = f"""
WITH a AS (SELECT * FROM issue_versions WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id, effective_start_date ORDER BY updated_at DESC NULLS LAST) = 1),
b AS (SELECT *, (lag(id) OVER w IS NOT NULL AND {_SAME_ISSUE}) AS rep FROM a
      WINDOW w AS (PARTITION BY id ORDER BY effective_start_date)),
c AS (SELECT * EXCLUDE (rep, effective_end_date),
        lead(effective_start_date) OVER (PARTITION BY id ORDER BY effective_start_date) AS effective_end_date
      FROM b WHERE NOT rep)
SELECT {_ALL_COLUMNS_UTC} FROM c"""

_DAY_BATCH = """,
b AS (SELECT * FROM accepted WHERE id IS NOT NULL AND fetched_at >= TIMESTAMP '2026-07-01'
        AND fetched_at < TIMESTAMP '2026-07-02'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, fetched_at, page_no, position,
        repo_owner, repo_name) = 1),
lv AS (SELECT id, state, comments, timezone('UTC', updated_at) AS updated_at FROM issue_versions
       WHERE id IS NOT NULL AND effective_end_date IS NULL
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_start_date DESC, updated_at DESC NULLS LAST) = 1),
cls AS (SELECT b.*, CASE WHEN lv.id IS NULL THEN 'new' WHEN b.updated_at < lv.updated_at THEN 'stale'
          WHEN b.state IS DISTINCT FROM lv.state OR b.comments IS DISTINCT FROM lv.comments
            OR b.updated_at IS DISTINCT FROM lv.updated_at THEN 'changed' ELSE 'unchanged' END AS change_class
        FROM b LEFT JOIN lv USING (id))"""


SCD2_CHANGE_DETECTION_SQL = ACCEPTED_CTE + _DAY_BATCH + """
SELECT id, repo_owner, repo_name, change_class FROM cls"""

ISSUE_HISTORY_LOAD_SQL = ACCEPTED_CTE + _DAY_BATCH + f"""
SELECT v.id, v.number, v.title, v.state, timezone('UTC', v.created_at) AS created_at,
  timezone('UTC', v.closed_at) AS closed_at, timezone('UTC', v.updated_at) AS updated_at, v.user_login, v.assignees,
  v.labels, v.comments, v.milestone_title, v.pull_request, v.body,
  timezone('UTC', v.effective_start_date) AS effective_start_date,
  CASE WHEN v.effective_end_date IS NULL AND v.id IN (SELECT id FROM cls WHERE change_class = 'changed')
       THEN TIMESTAMP '2026-07-01 12:00:00' ELSE timezone('UTC', v.effective_end_date) END AS effective_end_date,
  v.repo_owner, v.repo_name
FROM issue_versions v
UNION ALL
SELECT id, number, title, state, created_at, closed_at, updated_at, user_login, assignees, labels, comments,
  milestone_title, pull_request, body, TIMESTAMP '2026-07-01 12:00:00', NULL, repo_owner, repo_name
FROM cls WHERE change_class IN ('new', 'changed')"""

RUN_LOG_ENTRY_SQL = ACCEPTED_CTE + _DAY_BATCH + """,
dp AS (SELECT * FROM counted WHERE fetched_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
         AND fetched_at < TIMESTAMPTZ '2026-07-02 00:00:00+00'),
p AS (SELECT repo_owner, repo_name, count(*) AS pages,
        count(*) FILTER (WHERE NOT (json_valid(payload) AND json_type(payload) = 'ARRAY')) AS bad
      FROM dp GROUP BY ALL),
el AS (SELECT repo_owner, repo_name, count(*) AS fetched,
         count(*) FILTER (WHERE reason IS NULL AND TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL)
           AS processed
       FROM checked WHERE fetched_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
         AND fetched_at < TIMESTAMPTZ '2026-07-02 00:00:00+00' GROUP BY ALL),
c AS (SELECT repo_owner, repo_name, count(*) FILTER (WHERE change_class = 'new') AS n,
        count(*) FILTER (WHERE change_class = 'changed') AS u FROM cls GROUP BY ALL)
SELECT p.repo_owner, p.repo_name, DATE '2026-07-01' AS run_date, coalesce(fetched, 0)::INT AS issues_fetched,
  coalesce(processed, 0)::INT AS issues_processed, coalesce(n, 0)::INT AS issues_new,
  coalesce(u, 0)::INT AS issues_updated, (coalesce(fetched, 0) - coalesce(processed, 0))::INT AS issues_errors,
  pages::INT AS api_calls_made, CASE WHEN bad > 0 THEN 'partial' ELSE 'success' END AS status
FROM p LEFT JOIN el USING (repo_owner, repo_name) LEFT JOIN c USING (repo_owner, repo_name)"""

GATED_DAILY_PUBLISH_SQL = ACCEPTED_CTE + _DAY_BATCH + """,
h AS (SELECT v.id, v.title, v.state, v.created_at, v.comments, v.pull_request, v.updated_at, v.effective_start_date,
        CASE WHEN v.effective_end_date IS NULL AND v.id IN (SELECT id FROM cls WHERE change_class = 'changed')
             THEN TIMESTAMPTZ '2026-07-01 12:00:00+00' ELSE v.effective_end_date END AS effective_end_date,
        v.repo_owner, v.repo_name
      FROM issue_versions v
      UNION ALL
      SELECT id, title, state, created_at::TIMESTAMPTZ, comments, pull_request, updated_at::TIMESTAMPTZ,
        TIMESTAMPTZ '2026-07-01 12:00:00+00', NULL, repo_owner, repo_name
      FROM cls WHERE change_class IN ('new', 'changed')),
g AS (SELECT repo_owner, repo_name FROM h GROUP BY ALL
      HAVING NOT (count(*) < 100 OR 100.0 * count(*) FILTER (WHERE id IS NULL) / count(*) > 5
        OR 100.0 * count(*) FILTER (WHERE title IS NULL) / count(*) > 5
        OR 100.0 * count(*) FILTER (WHERE state IS NULL) / count(*) > 5
        OR 100.0 * count(*) FILTER (WHERE created_at IS NULL) / count(*) > 5)),
lh AS (SELECT * FROM h WHERE id IS NOT NULL AND effective_end_date IS NULL
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_start_date DESC, updated_at DESC NULLS LAST) = 1)
SELECT repo_owner, repo_name, DATE '2026-07-01' AS summary_date, count(*) AS total_issues,
  count(*) FILTER (WHERE state = 'open') AS open_issues, count(*) FILTER (WHERE state = 'closed') AS closed_issues,
  count(*) FILTER (WHERE pull_request IS NOT NULL) AS total_pull_requests,
  count(*) FILTER (WHERE pull_request IS NOT NULL AND state = 'open') AS open_pull_requests,
  avg(comments)::DOUBLE AS avg_comments,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-24 00:00:00+00') AS issues_last_7_days,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00') AS issues_last_30_days
FROM lh WHERE (repo_owner, repo_name) IN (SELECT (repo_owner, repo_name) FROM g) GROUP BY ALL"""


def wip_prefix_removals(spark: SparkSession, tables_dir: str, prefix: str = "[WIP] ") -> DataFrame:
    """Stored versions whose title dropped the work-in-progress prefix of the version before."""
    return H.prefix_removals(C.history(spark, tables_dir), prefix)


WIP_PREFIX_REMOVALS_SQL = f"""
WITH {_DISTINCT_VERSIONS},
s AS (SELECT *, lag(title) OVER (PARTITION BY id ORDER BY effective_start_date, updated_at NULLS FIRST)
        AS previous_title FROM d)
SELECT id, repo_owner, repo_name, previous_title, title, timezone('UTC', effective_start_date) AS changed_at
FROM s WHERE starts_with(previous_title, '[WIP] ') AND substr(previous_title, 7) = title"""

BAD_LOAD_ROLLBACK_SQL = f"""
SELECT * REPLACE (CASE WHEN effective_end_date < TIMESTAMP '2026-06-15' THEN effective_end_date END AS effective_end_date)
FROM (SELECT {_ALL_COLUMNS_UTC} FROM issue_versions) WHERE effective_start_date < TIMESTAMP '2026-06-15'"""

UPDATE_TIME_HISTORY_SQL = ACCEPTED_CTE + f""",
c AS (
  SELECT {_ALL_COLUMNS_UTC}, 0 AS src, NULL::TIMESTAMP AS fetched_at, NULL::INT AS page_no, NULL::INT AS position
  FROM issue_versions
  UNION ALL
  SELECT id, number, title, state, created_at, closed_at, updated_at, user_login, assignees, labels, comments,
    milestone_title, pull_request, body, NULL, NULL, repo_owner, repo_name, 1, fetched_at, page_no, position FROM accepted),
o AS (SELECT * FROM c WHERE id IS NOT NULL AND updated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY src, effective_start_date DESC, fetched_at, page_no,
        position, repo_owner, repo_name) = 1)
SELECT id, number, title, state, created_at, closed_at, updated_at, user_login, assignees, labels, comments,
  milestone_title, pull_request, body, updated_at AS effective_start_date,
  lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS effective_end_date, repo_owner, repo_name
FROM o"""

_UNTRACKED = [c for c in ISSUE_COLUMNS if c not in ("id", "state", "comments", "updated_at")]
MISSED_EDITS_SQL = ACCEPTED_CTE + _DAY_BATCH + f""",
s AS (SELECT {_ALL_COLUMNS_UTC} FROM issue_versions WHERE id IS NOT NULL AND effective_end_date IS NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_start_date DESC, updated_at DESC NULLS LAST) = 1),
m AS (SELECT s.id, s.repo_owner, s.repo_name, list_filter([
        {", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM cls.{c} THEN '{c}' END" for c in _UNTRACKED)}],
        lambda x: x IS NOT NULL) AS fields
      FROM s JOIN cls ON s.id = cls.id AND change_class = 'unchanged')
SELECT * FROM m WHERE len(fields) > 0"""
