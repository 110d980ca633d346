"""API responses kept as plain files, one response a file, in folders that name the page.

A file lies at ``repo_owner=<owner>/repo_name=<name>/fetched_at=<time>/page_no=<number>/<any name>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _named(folder: str) -> Column:
    """The value in a folder's name. Writers put signs that paths cannot hold as %XX."""
    value = F.regexp_extract("path", f"/{folder}=([^/]*)/", 1)
    return F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """The responses below ``folder`` in the shape of landed pages. Spark leaves out files of length 0."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    fetched = F.to_timestamp(F.regexp_replace(_named("fetched_at"), r"(\d\d)-(\d\d)-(\d\d(\.\d+)?)$", "$1:$2:$3"))
    return files.select(
        F.xxhash64("path").alias("page_id"), _named("repo_owner").alias("repo_owner"), _named("repo_name").alias("repo_name"),
        fetched.alias("fetched_at"), _named("page_no").cast("int").alias("page_no"),
        F.col("modificationTime").alias("landed_at"), F.col("content").cast("string").alias("payload"))
