"""Creating and listing the managed tables in an empty folder."""

import tempfile

from trackerlake.schemas import HISTORY_SCHEMA, RUN_LOG_SCHEMA
from trackerlake.sources import tables as T


def test_create_and_list(spark):
    folder = tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")
    assert not T.table_exists(spark, folder, T.ISSUE_VERSIONS)
    assert sorted(T.create_tables(spark, folder)) == sorted(T.MANAGED_TABLES)
    assert T.create_tables(spark, folder) == []
    listed = {r.table_name: r.exists for r in T.list_tables(spark, folder).collect()}
    assert listed == {"etl_runs": True, "issue_daily_summary": True, "issue_pages": False, "issue_versions": True}
    assert T.read_table(spark, folder, T.ISSUE_VERSIONS).schema == HISTORY_SCHEMA
    assert T.read_table(spark, folder, T.ETL_RUNS).count() == 0
    assert T.read_table(spark, folder, T.ETL_RUNS).schema == RUN_LOG_SCHEMA
