"""What the stages of an operator share: tables in the common folder, and small models in tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from trackerlake.session import new_run_dir

Model = TypeVar("Model")

# Rows that Parquet readers and Python functions take at once; Spark's own settings fit short rows.
TEXTS_AT_ONCE = {"spark.sql.parquet.columnarReaderBatchSize": 512, "spark.sql.execution.arrow.maxRecordsPerBatch": 1000}

# Whether shuffle files go when the query that wrote them ends, not when the driver next collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size; tasks call the result to get it, and unpack it once."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    unpacked: list[Model] = []

    def get() -> Model:
        if not unpacked:
            unpacked.append(pickle.loads(packed.value))
        return unpacked[0]

    return get


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The copy cuts the lineage, so later stages neither repeat the work nor
    depend on an executor that may be lost. Rows and columns stay the same.
    What the write shuffled leaves the executors' disks as soon as it ends.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def hold_few_texts(spark: SparkSession) -> None:
    """Set the session to read whole texts, and hand them to Python, in batches that fit long rows.

    A task holds each batch in memory as a whole. Smaller settings stay as they are.
    """
    for setting, most in TEXTS_AT_ONCE.items():
        if not 0 < int(spark.conf.get(setting)) <= most:
            spark.conf.set(setting, most)
