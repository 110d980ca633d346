"""Type-2 issue history: live versions, point-in-time views, loads and repairs.

A stored version is an issue row with a validity interval
``[effective_start_date, effective_end_date)``; a NULL end marks the live
version. Every operator here partitions by ``id`` only, so consecutive windows
and joins on ``id`` share one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.dates import ts_lit
from trackerlake.schemas import HISTORY_COLUMNS, ISSUE_COLUMNS, TRACKED_COLUMNS


def _newest_first() -> list[Column]:
    """Live-version order: latest start, then latest update with NULL last."""
    return [F.desc("effective_start_date"), F.desc_nulls_last("updated_at")]


def _oldest_first() -> list[Column]:
    """Chronological order of an id's versions: start, then update with NULL first."""
    return [F.asc("effective_start_date"), F.asc_nulls_first("updated_at")]


# Batch ids up to this many are broadcast when selecting their stored rows.
BROADCAST_IDS_LIMIT = 5_000_000


def _newest(df: DataFrame, order: list[Column]) -> DataFrame:
    w = Window.partitionBy("id").orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def live_versions(history: DataFrame) -> DataFrame:
    """The live version of every issue: one row per non-NULL id with a NULL end.

    Among an id's rows with NULL ``effective_end_date`` the one with the latest
    start, then the latest ``updated_at`` (NULL last), wins. Ids whose rows are
    all closed, and rows with NULL id, are left out. Columns are unchanged.
    """
    live = history.where(F.col("id").isNotNull() & F.col("effective_end_date").isNull())
    return _newest(live, _newest_first())


def versions_as_of(history: DataFrame, at) -> DataFrame:
    """The version of each issue valid at instant ``at``: start <= at < end (NULL end is open)."""
    t = ts_lit(at)
    valid = history.where(
        F.col("id").isNotNull()
        & (F.col("effective_start_date") <= t)
        & (F.col("effective_end_date").isNull() | (F.col("effective_end_date") > t))
    )
    return _newest(valid, _newest_first())


def distinct_versions(history: DataFrame) -> DataFrame:
    """Rows with non-NULL id, stored copies removed.

    Stored rows equal in id, start and ``updated_at`` are copies of each other,
    so one of them stands for all without comparing the other columns.
    """
    return history.where(F.col("id").isNotNull()).dropDuplicates(["id", "effective_start_date", "updated_at"])


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _issue_equal_to_previous(w: Window, columns=ISSUE_COLUMNS) -> Column:
    """All issue columns equal to those of the previous row in ``w`` (NULL equals NULL)."""
    checks = [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in columns]
    return F.lag(F.lit(True)).over(w).isNotNull() & reduce(lambda x, y: x & y, checks)


# --- loads -----------------------------------------------------------------

# Which of an id's records with the same update time counts: the first fetched, or the first landed.
FETCH_ORDER = ("fetched_at", "page_no", "position", "repo_owner", "repo_name")
LANDING_ORDER = ("landed_at", "page_id", "position")


def latest_per_id(records: DataFrame, ties: tuple[str, ...] = FETCH_ORDER) -> DataFrame:
    """One record per id: the latest ``updated_at`` (NULL last), of ties the first by the columns ``ties``."""
    order = [F.desc_nulls_last("updated_at"), *(F.asc(c) for c in ties if c in records.columns)]
    return _newest(records.where(F.col("id").isNotNull()), order)


def stored_rows_of(history: DataFrame, ids: DataFrame, broadcast_limit: int = BROADCAST_IDS_LIMIT) -> DataFrame:
    """The stored rows of the given ids.

    A daily batch touches a small share of all issues, so its id list is
    broadcast (after a size check) and the history is filtered before any
    shuffle; a larger list falls back to a shuffled semi-join on ``id``.
    """
    ids = ids.select("id").distinct()
    if ids.count() <= broadcast_limit:
        ids = F.broadcast(ids)
    return history.join(ids, "id", "left_semi")


def classify_batch(batch: DataFrame, live: DataFrame, tracked=TRACKED_COLUMNS) -> DataFrame:
    """Class each batch record against the live version of its id.

    ``batch`` holds one record per id. ``change_class`` is ``new`` (no live
    version), ``stale`` (both ``updated_at`` set and the record's earlier: it is
    ignored), ``changed`` (a tracked column differs, NULL equal only to NULL) or
    ``unchanged``. Returns the batch columns plus ``change_class``.
    """
    cur = live.select("id", *[F.col(c).alias(f"_live_{c}") for c in tracked], F.lit(True).alias("_has_live"))
    joined = batch.join(cur, "id", "left")
    differs = reduce(lambda a, b: a | b, [~_same(c, f"_live_{c}") for c in tracked])
    cls = (
        F.when(F.col("_has_live").isNull(), F.lit("new"))
        .when(F.col("updated_at") < F.col("_live_updated_at"), F.lit("stale"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.withColumn("change_class", cls).drop("_has_live", *[f"_live_{c}" for c in tracked])


def classify_newer(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Class each record as ``new``, ``changed`` (strictly newer ``updated_at``) or ``stale``.

    Used where records arrive in any order and the newest update must win
    whatever the order: a record replaces the live version only when its
    ``updated_at`` is later (a set time beats NULL); on a tie the live version
    stays. The result does not depend on how records are split into batches.
    """
    cur = live.select("id", F.col("updated_at").alias("_live_updated_at"), F.lit(True).alias("_has_live"))
    newer = F.col("updated_at").isNotNull() & (
        F.col("_live_updated_at").isNull() | (F.col("updated_at") > F.col("_live_updated_at")))
    cls = (
        F.when(F.col("_has_live").isNull(), F.lit("new"))
        .when(newer, F.lit("changed"))
        .otherwise(F.lit("stale"))
    )
    return batch.join(cur, "id", "left").withColumn("change_class", cls).drop("_has_live", "_live_updated_at")


def apply_batch(history: DataFrame, classified: DataFrame, batch_ts) -> DataFrame:
    """The history after a type-2 load of a classified batch at ``batch_ts``.

    Every stored row is kept; rows with NULL end of a ``changed`` id are closed
    at ``batch_ts``; each ``new`` or ``changed`` record opens a version starting
    at ``batch_ts`` with its delivery's repository. Loading the same batch again
    changes nothing, since every record then matches its live version.
    """
    ts = ts_lit(batch_ts)
    changed = classified.where(F.col("change_class") == "changed").select("id", F.lit(True).alias("_close"))
    kept = (
        history.join(changed, "id", "left")
        .withColumn(
            "effective_end_date",
            F.when(F.col("_close") & F.col("effective_end_date").isNull(), ts).otherwise(F.col("effective_end_date")),
        )
        .select(*HISTORY_COLUMNS)
    )
    opened = (
        classified.where(F.col("change_class").isin("new", "changed"))
        .withColumn("effective_start_date", ts)
        .withColumn("effective_end_date", F.lit(None).cast("timestamp"))
        .select(*HISTORY_COLUMNS)
    )
    return kept.unionByName(opened)


def load_batch(history: DataFrame, records: DataFrame, batch_ts) -> tuple[DataFrame, DataFrame]:
    """Classify a day's accepted records against the history and apply them.

    Returns ``(new_history, classified)``, where ``classified`` has one row per
    batch id with its ``change_class``. Records with NULL id must be removed
    beforehand; they cannot be matched to a version.
    """
    batch = latest_per_id(records).select(*ISSUE_COLUMNS, "repo_owner", "repo_name")
    touched = stored_rows_of(history, batch)
    classified = classify_batch(batch, live_versions(touched))
    return apply_batch(history, classified, batch_ts), classified


# --- repair and audit --------------------------------------------------------

def repair_history(history: DataFrame) -> DataFrame:
    """Rewrite the history into clean type-2 form.

    Drops rows with NULL id; of rows equal in id and start keeps the latest
    ``updated_at`` (NULL last); drops each version equal in all issue columns to
    the kept version before it; then chains the intervals, each end becoming
    the next start and the last end NULL. Repairing the result changes nothing.
    """
    rows = history.where(F.col("id").isNotNull())
    by_start = Window.partitionBy("id").orderBy(F.asc("effective_start_date"), F.desc_nulls_last("updated_at"))
    one_per_start = rows.withColumn(
        "_first", F.lag("effective_start_date").over(by_start).isNull()
        | (F.lag("effective_start_date").over(by_start) != F.col("effective_start_date"))
    ).where("_first").drop("_first")
    chrono = Window.partitionBy("id").orderBy("effective_start_date")
    changes = one_per_start.withColumn("_repeat", _issue_equal_to_previous(chrono)).where(~F.col("_repeat"))
    return changes.withColumn("effective_end_date", F.lead("effective_start_date").over(chrono)).select(
        *HISTORY_COLUMNS
    )


def integrity_report(history: DataFrame) -> DataFrame:
    """Per repository, the defects of a stored history.

    ``null_id_rows``; ``duplicate_rows`` (rows minus distinct rows); over an
    id's distinct versions in chronological order, ``repeated_versions`` (equal
    in the issue columns to the previous), ``stale_versions`` (``updated_at``
    before the previous one's) and ``broken_links`` (start differs from the
    previous end); ``multi_current_ids`` and ``no_current_ids``.
    """
    repo = ["repo_owner", "repo_name"]
    rows = history.groupBy(*repo).agg(
        F.count_if(F.col("id").isNull()).alias("null_id_rows"),
        F.count("*").alias("_rows"),
    )
    distinct_all = history.select(*repo, "id", "effective_start_date", "updated_at").distinct() \
        .groupBy(*repo).agg(F.count("*").alias("_distinct"))
    w = Window.partitionBy("id").orderBy(*_oldest_first())
    versions = distinct_versions(history)
    flagged = versions.select(
        *repo, "id",
        _issue_equal_to_previous(w).alias("_repeat"),
        (F.col("updated_at") < F.lag("updated_at").over(w)).alias("_stale"),
        (F.lag(F.lit(1)).over(w).isNotNull()
         & ~F.coalesce(F.col("effective_start_date") == F.lag("effective_end_date").over(w), F.lit(False))
         ).alias("_broken"),
        F.col("effective_end_date").isNull().alias("_current"),
    )
    per_id = flagged.groupBy(*repo, "id").agg(
        F.count_if("_repeat").alias("_repeat"),
        F.count_if(F.coalesce("_stale", F.lit(False))).alias("_stale"),
        F.count_if("_broken").alias("_broken"),
        F.count_if("_current").alias("_current"),
    )
    per_repo = per_id.groupBy(*repo).agg(
        F.sum("_repeat").alias("repeated_versions"),
        F.sum("_stale").alias("stale_versions"),
        F.sum("_broken").alias("broken_links"),
        F.count_if(F.col("_current") >= 2).alias("multi_current_ids"),
        F.count_if(F.col("_current") == 0).alias("no_current_ids"),
    )
    out = rows.join(distinct_all, repo, "left").join(per_repo, repo, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *repo,
        F.col("null_id_rows").cast("bigint"),
        (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ("repeated_versions", "stale_versions", "broken_links", "multi_current_ids", "no_current_ids")],
    )


def state_changes(history: DataFrame) -> DataFrame:
    """Every change of state between consecutive distinct versions of an issue."""
    w = Window.partitionBy("id").orderBy(*_oldest_first())
    v = distinct_versions(history).withColumn("from_state", F.lag("state").over(w))
    return v.where(
        F.col("from_state").isNotNull() & F.col("state").isNotNull() & (F.col("from_state") != F.col("state"))
    ).select(
        "id",
        F.col("effective_start_date").alias("changed_at"),
        "repo_owner", "repo_name", "from_state",
        F.col("state").alias("to_state"),
        "updated_at",
    )


def reopen_rate(history: DataFrame) -> DataFrame:
    """Per repository: ids ever closed, ids reopened after a close, and their ratio."""
    repo = ["repo_owner", "repo_name"]
    w = Window.partitionBy("id").orderBy(*_oldest_first()).rowsBetween(Window.unboundedPreceding, -1)
    v = distinct_versions(history).select(
        *repo, "id",
        (F.col("state") == "closed").alias("_closed"),
        ((F.col("state") == "open")
         & F.coalesce(F.max(F.col("state") == "closed").over(w), F.lit(False))).alias("_reopened"),
    )
    per_id = v.groupBy(*repo, "id").agg(
        F.max(F.coalesce("_closed", F.lit(False))).alias("_closed"),
        F.max(F.coalesce("_reopened", F.lit(False))).alias("_reopened"),
    )
    return per_id.groupBy(*repo).agg(
        F.count_if("_closed").alias("closed_issues"),
        F.count_if("_reopened").alias("reopened_issues"),
    ).withColumn("reopen_rate", F.try_divide(F.col("reopened_issues"), F.col("closed_issues")).cast("double"))


def comment_gains(history: DataFrame) -> DataFrame:
    """Per live issue, comments gained from its first stored version to its live one.

    NULL comments count as 0; gains can be negative.
    """
    rows = history.where(F.col("id").isNotNull())
    first = rows.groupBy("id").agg(
        F.min_by(F.coalesce("comments", F.lit(0)),
                 F.struct("effective_start_date", "updated_at")).alias("_first_comments")
    )
    live = live_versions(history)
    return live.join(first, "id").withColumn(
        "gained", (F.coalesce("comments", F.lit(0)) - F.col("_first_comments")).cast("bigint")
    ).drop("_first_comments")


def prefix_removals(history: DataFrame, prefix: str = "[WIP] ") -> DataFrame:
    """Versions whose title dropped ``prefix`` relative to the version before it.

    Over an id's distinct versions in chronological order, a row where the
    previous title is ``prefix`` followed by exactly this title. Title edits
    open no version of their own, so this recovers them from the versions
    that other changes opened.
    """
    w = Window.partitionBy("id").orderBy(*_oldest_first())
    v = distinct_versions(history).withColumn("previous_title", F.lag("title").over(w))
    return v.where(F.col("previous_title") == F.concat(F.lit(prefix), "title")).select("id", "repo_owner", "repo_name", "previous_title", "title",
             F.col("effective_start_date").alias("changed_at"))


# --- corrections ---------------------------------------------------------------------

def roll_back(history: DataFrame, to) -> DataFrame:
    """The history as it was before every load since instant ``to``.

    Versions opened since then go, and versions closed since then are open again.
    Nothing else changes, so rolling back to the same instant again has no effect.
    """
    t = ts_lit(to)
    end = F.when(F.col("effective_end_date") < t, F.col("effective_end_date"))
    return history.where(F.col("effective_start_date") < t).withColumn("effective_end_date", end).select(*HISTORY_COLUMNS)


def history_by_update_time(history: DataFrame, records: DataFrame) -> DataFrame:
    """A history dated by when issues changed: one version per id and ``updated_at``, each ending where the next starts.

    A stored version stands before a landed record of the same update; of several, the
    latest loaded version or the first fetched record counts. When a page landed
    does not matter.
    """
    columns = [*ISSUE_COLUMNS, "repo_owner", "repo_name"]
    stored = history.select(*columns, F.lit(0).alias("_source"), (-F.unix_micros("effective_start_date")).alias("_loaded"))
    landed = records.select(*columns, F.lit(1).alias("_source"), "fetched_at", "page_no", "position")
    both = stored.unionByName(landed, allowMissingColumns=True).where("id is not null and updated_at is not null")
    update = Window.partitionBy("id", "updated_at").orderBy("_source", "_loaded", *FETCH_ORDER)
    one = both.withColumn("_rn", F.row_number().over(update)).where("_rn = 1")
    following = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    return one.withColumn("effective_start_date", F.col("updated_at")).withColumn("effective_end_date", following).select(
        *HISTORY_COLUMNS)


def missed_edits(classified: DataFrame, live: DataFrame, tracked=TRACKED_COLUMNS) -> DataFrame:
    """Unchanged ids of a classified batch whose record differs from the live version in an untracked field.

    ``fields`` names the differing ones in table order. NULL equals only NULL.
    """
    fields = [c for c in ISSUE_COLUMNS if c not in ("id", *tracked)]
    records = classified.where("change_class = 'unchanged'").select("id", F.struct(*fields).alias("_record"))
    both = live.join(records, "id")
    differing = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_record")[c]), F.lit(c)) for c in fields]), lambda x: x.isNotNull())
    return both.select("id", "repo_owner", "repo_name", differing.alias("fields")).where(F.size("fields") > 0)
