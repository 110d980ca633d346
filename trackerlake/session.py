"""Session settings the library relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Make every date and time expression of the session read in UTC.

    All stored times are UTC instants and every report speaks of UTC days, so
    jobs pin the session time zone before they build plans. A raw record that
    repeats a key keeps its last value instead of making its page unreadable.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (set by the cluster), else from the
    context's checkpoint folder. A session in local mode with neither gets a
    fresh folder of its own, since all its tasks share one machine; on a
    cluster the setting is required, so a job never writes to a machine-local
    folder there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    if sc.applicationId not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="trackerlake-")
    return _LOCAL_ROOTS[sc.applicationId]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint folder when the context has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{checkpoint_root(spark)}/rdd"
    spark.sparkContext.setCheckpointDir(folder)
    return folder
