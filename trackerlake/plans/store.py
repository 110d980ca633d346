"""Job outputs under a root folder: versioned history, run log, summaries, quarantine.

Parquet has no row-level updates, so a history table is a folder of complete
snapshot versions plus a small append-only commit log. A version counts once
its log row is written, so a crashed write is never read and the previous
version stays whole until the next one commits. Everything goes through the
DataFrame reader and writer, so it works on any Hadoop filesystem.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.schemas import HISTORY_SCHEMA, RUN_LOG_SCHEMA, SUMMARY_SCHEMA

LOG_SCHEMA = "version int, kind string, label string, committed_at timestamp"
CLOSED_SCHEMA = "id bigint, closed_at timestamp"

# Closures of up to this many ids are broadcast when a version is read.
BROADCAST_CLOSURES_LIMIT = 2_000_000


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the path now
        return df
    except AnalysisException:
        return None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class VersionedHistory:
    """An issue history under ``root``: committed snapshots plus committed loads since the last one.

    A load commits only its delta: the versions it opens (``opened/version=N``)
    and the ids it closes with the closing time (``closed/version=N``), so a
    daily load writes in proportion to the day's changes, not to the history.
    A read rebuilds a version from the latest snapshot at or before it and
    the loads after it: a row left open is closed by the first later closure
    of its id. ``publish`` writes a full snapshot (used by repair and for
    compaction). Each commit is one row appended to ``_commits`` after its
    data is written, so a crashed write is never read. ``base`` is the stored
    history that precedes every commit; it is read, never written.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base
        self._known: list[tuple[int, str, str]] | None = None

    def _log(self) -> DataFrame | None:
        return _read_or_none(self.spark, f"{self.root}/_commits", LOG_SCHEMA)

    def _commit(self, version: int, kind: str, label: str) -> None:
        row = [(version, kind, label, _now())]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        self._known = None

    def log(self) -> list[tuple[int, str, str]]:
        """(version, kind, label) of every commit, oldest first; one small row per commit.

        Read once and kept until this object commits again: the store has a
        single writer, as a daily load does.
        """
        if self._known is None:
            log = self._log()
            self._known = [] if log is None else [
                (r.version, r.kind, r.label) for r in log.orderBy("version").collect()]
        return list(self._known)

    def commits(self) -> list[tuple[int, str]]:
        return [(v, label) for v, _, label in self.log()]

    def latest_version(self) -> int | None:
        done = self.log()
        return done[-1][0] if done else None

    def next_version(self) -> int:
        """The number of the next commit; a load stopped before its commit gets the same number again."""
        return (self.latest_version() or 0) + 1

    def _snapshot(self, version: int | None) -> DataFrame:
        if version is None:
            if self.base is None:
                return self.spark.createDataFrame([], HISTORY_SCHEMA)
            return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.base)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.root}/snapshot/version={version}")

    def _deltas(self, name: str, first: int, last: int, schema) -> DataFrame | None:
        df = _read_or_none(self.spark, f"{self.root}/{name}")
        if df is None:
            return None
        return df.where((F.col("version") > first) & (F.col("version") <= last)).select(
            *[F.col(c).cast(t) for c, t in schema], F.col("version").alias("_v"))

    def read(self, version: int | None = None) -> DataFrame:
        """The history as of a committed version (the latest by default)."""
        log = self.log()
        if version is not None:
            log = [c for c in log if c[0] <= version]
        if not log:
            return self._snapshot(None)
        last = log[-1][0]
        snaps = [v for v, kind, _ in log if kind == "snapshot"]
        start = snaps[-1] if snaps else None
        rows = self._snapshot(start).withColumn("_v", F.lit(start or 0))
        history_types = [(f.name, f.dataType) for f in HISTORY_SCHEMA.fields]
        opened = self._deltas("opened", start or 0, last, history_types)
        if opened is not None:
            rows = rows.unionByName(opened)
        closed = self._deltas("closed", start or 0, last, [("id", "bigint"), ("closed_at", "timestamp")])
        if closed is None:
            return rows.drop("_v")
        return _close_open_rows(rows, closed).select(*HISTORY_SCHEMA.fieldNames())

    def publish(self, history: DataFrame, label: str) -> int:
        """Write ``history`` as a full snapshot version and commit it; returns the version number."""
        v = self.next_version()
        history.select(*HISTORY_SCHEMA.fieldNames()).write.mode("overwrite") \
            .parquet(f"{self.root}/snapshot/version={v}")
        self._commit(v, "snapshot", label)
        return v

    def publish_load(self, classified: DataFrame, batch_ts: dt.datetime, label: str) -> int:
        """Commit a type-2 load of a classified batch as a delta; returns the version number.

        ``new`` and ``changed`` records open versions starting at ``batch_ts``;
        ``changed`` ids close their open rows at ``batch_ts``. Reading the
        version gives the same rows as applying the batch to the full history.
        """
        v = self.next_version()
        ts = F.lit(batch_ts).cast("timestamp")
        opened = classified.where(F.col("change_class").isin("new", "changed")) \
            .withColumn("effective_start_date", ts) \
            .withColumn("effective_end_date", F.lit(None).cast("timestamp"))
        opened.select(*HISTORY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/opened/version={v}")
        classified.where(F.col("change_class") == "changed").select("id", ts.alias("closed_at")) \
            .write.mode("overwrite").parquet(f"{self.root}/closed/version={v}")
        self._commit(v, "load", label)
        return v

    def loads_since_snapshot(self) -> int:
        """Committed loads after the latest snapshot: the deltas a read has to fold in."""
        n = 0
        for _, kind, _ in reversed(self.log()):
            if kind == "snapshot":
                break
            n += 1
        return n

    def compact(self, label: str = "compaction") -> int:
        """Fold the loads since the last snapshot into a new snapshot, so reads stay short."""
        return self.publish(self.read(), label)


def _close_open_rows(rows: DataFrame, closed: DataFrame, limit: int = BROADCAST_CLOSURES_LIMIT) -> DataFrame:
    """Set the end of each open row to its id's first closure committed after the row's own version.

    The closures are grouped per id (one short, ordered list each). Up to
    ``limit`` of these are broadcast, and one scan of the rows is enough. More
    need a shuffle, which the rows that already have an end are kept out of.
    """
    per_id = closed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("_v", "closed_at"))).alias("_closes"))
    later = F.filter("_closes", lambda c: c["_v"] > F.col("_v"))
    end = F.coalesce("effective_end_date", F.try_element_at(later, F.lit(1))["closed_at"])
    if per_id.count() <= limit:
        return rows.join(F.broadcast(per_id), "id", "left").withColumn("effective_end_date", end).drop("_closes")
    ended = rows.where(F.col("effective_end_date").isNotNull())
    open_rows = rows.where(F.col("effective_end_date").isNull())
    return ended.unionByName(open_rows.join(per_id, "id", "left").withColumn("effective_end_date", end).drop("_closes"))


def write_for_version(rows: DataFrame, path: str, version: int) -> None:
    """Write what a load says about itself, before the load commits ``version``.

    A load that stops before its commit runs again under the same number and
    replaces these rows, so every committed load has them exactly once.
    """
    rows.write.mode("overwrite").parquet(f"{path}/version={version}")


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The run log: one row per repository and load."""
    df = _read_or_none(spark, path, RUN_LOG_SCHEMA)
    return spark.createDataFrame([], RUN_LOG_SCHEMA) if df is None else df.select(*RUN_LOG_SCHEMA.fieldNames())


def write_summary_day(spark: SparkSession, path: str, day_rows: DataFrame) -> None:
    """Replace the ``summary_date`` partitions present in ``day_rows``, leaving other days untouched.

    The table is laid out by ``summary_date`` and written with dynamic
    partition overwrite, so a rerun replaces its day instead of adding to it.
    """
    writer = day_rows.select(*SUMMARY_SCHEMA.fieldNames()).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("summary_date").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    df = _read_or_none(spark, path)
    if df is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_SCHEMA.fields])
