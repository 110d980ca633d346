"""Tables kept as Parquet in a folder, ``<folder>/<name>.parquet``, or in a database of the session catalog."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trackerlake.schemas import HISTORY_SCHEMA, PAGE_SCHEMA, RUN_LOG_SCHEMA, SUMMARY_SCHEMA

ISSUE_PAGES = "issue_pages"
ISSUE_VERSIONS = "issue_versions"
ETL_RUNS = "etl_runs"
ISSUE_DAILY_SUMMARY = "issue_daily_summary"

# Tables a load creates when they are missing, with their schemas.
MANAGED_TABLES: dict[str, T.StructType] = {
    ISSUE_VERSIONS: HISTORY_SCHEMA,
    ETL_RUNS: RUN_LOG_SCHEMA,
    ISSUE_DAILY_SUMMARY: SUMMARY_SCHEMA,
}
KNOWN_SCHEMAS = dict(MANAGED_TABLES, **{ISSUE_PAGES: PAGE_SCHEMA})


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The path for reading a stored table as a stream, be it one file or a folder of files.

    Spark takes a plain path of a file stream for a folder; this pattern fits the table either way.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


# In place of a folder, ``catalog:<database>`` names a database whose tables are read by name.
CATALOG = "catalog:"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table by name. Known tables are read with their fixed schema, never inferred."""
    if tables_dir.startswith(CATALOG):
        return spark.table(f"{tables_dir.removeprefix(CATALOG)}.{name}")
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stored_schema(spark: SparkSession, tables_dir: str, name: str) -> T.StructType:
    """The schema a table was written with, whatever its readers expect."""
    return spark.read.parquet(table_path(tables_dir, name)).schema


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Whether the table's path exists; resolving the reader raises when it does not."""
    try:
        reader = spark.read.schema(KNOWN_SCHEMAS[name]) if name in KNOWN_SCHEMAS else spark.read
        reader.parquet(table_path(tables_dir, name)).schema
        return True
    except AnalysisException:
        return False


def create_tables(spark: SparkSession, tables_dir: str, replace: bool = False) -> list[str]:
    """Create the history, run-log and summary tables that are missing; returns those created.

    With ``replace`` the tables are written empty again, dropping their rows.
    """
    created = []
    for name, schema in MANAGED_TABLES.items():
        if replace or not table_exists(spark, tables_dir, name):
            writer = spark.createDataFrame([], schema).write.mode("overwrite")
            if name == ISSUE_DAILY_SUMMARY:
                writer = writer.partitionBy("summary_date")
            writer.parquet(table_path(tables_dir, name))
            created.append(name)
    return created


def list_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The managed and landed tables of a folder, with whether each exists."""
    names = sorted(KNOWN_SCHEMAS)
    rows = [(n, table_exists(spark, tables_dir, n)) for n in names]
    return spark.createDataFrame(rows, "table_name string, exists boolean")
