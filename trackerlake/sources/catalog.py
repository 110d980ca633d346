"""Tables in Spark's session catalog: created with declared types and comments, listed and read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str, comment: str,
                 partitioned_by: tuple[str, ...] = ()) -> None:
    """Create an empty Parquet table ``database.table`` at ``location``, in place of an external one of that name.

    An external table's files stay where they are when it is replaced. A managed table
    would lose them, so one of the same name is an error.
    """
    database = name.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; drop it first if its rows may go")
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} COMMENT '{comment}' LOCATION '{location}'")


def insert(rows: DataFrame, name: str) -> None:
    """Append rows to a catalog table, matching columns by name."""
    rows.select(*rows.sparkSession.table(name).columns).write.insertInto(name)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Every table of a database with its columns by name and its number of rows."""
    found = []
    for table in spark.catalog.listTables(database):
        if not table.isTemporary:
            rows = spark.table(f"{database}.{table.name}")
            found.append((table.name, sorted(rows.columns), rows.count()))
    return spark.createDataFrame(found, "table_name string, column_names array<string>, row_count bigint")
