"""Tables in the session catalog: created, replaced, loaded, listed and read by name."""

import json

import pytest

from trackerlake.plans import reports, setup
from trackerlake.schemas import HISTORY_SCHEMA
from trackerlake.sources import catalog
from trackerlake.sources.tables import read_table


def test_setup_creates_loads_and_lists_tables_and_can_be_repeated(spark, sf0001):
    first = setup.first_time_setup(spark, sf0001, database="setup_test").collect()
    again = setup.first_time_setup(spark, sf0001, database="setup_test").collect()
    assert sorted(first) == sorted(again) and all(r.row_count > 0 for r in first)
    assert {r.tableName for r in spark.sql("SHOW TABLES IN setup_test").collect()} == {"issues", "etl_run_log", "daily_summary"}
    details = {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED setup_test.daily_summary").collect()}
    assert details["Comment"].startswith("Daily figures") and details["summary_date"] == "date"
    issues = spark.table("setup_test.issues")
    assert issues.count() == issues.select("id").distinct().count() == {r.table_name: r.row_count for r in first}["issues"]
    assert [f.dataType for f in issues.schema] == [f.dataType for f in HISTORY_SCHEMA]


def test_reports_read_catalog_tables_by_name(spark, sf0001, tmp_path):
    stored = read_table(spark, sf0001, "issue_versions")
    catalog.create_table(spark, "report_test.issue_versions", HISTORY_SCHEMA, str(tmp_path / "t"), "Stored versions")
    catalog.insert(stored, "report_test.issue_versions")
    by_name = reports.summary_metrics(spark, "catalog:report_test").collect()
    assert sorted(by_name) == sorted(reports.summary_metrics(spark, sf0001).collect())


def test_managed_tables_are_not_replaced(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS managed_test")
    spark.range(1).write.mode("overwrite").saveAsTable("managed_test.t")
    with pytest.raises(ValueError, match="managed"):
        catalog.create_table(spark, "managed_test.t", HISTORY_SCHEMA, str(tmp_path / "t"), "x")
    assert spark.table("managed_test.t").count() == 1


def test_page_files_are_loaded_into_a_table(spark, tmp_path):
    # Made-up responses; one is an error page and one is cut off.
    def write(name, fetched, number, payload):
        folder = tmp_path / f"repo_owner=1/repo_name={name}/fetched_at={fetched}/page_no={number}"
        folder.mkdir(parents=True)
        (folder / "response.json").write_text(payload)

    record = lambda i, title, day: {"id": i, "title": title, "updated_at": f"2026-07-0{day}T00:00:00Z"}
    write("007", "2026-07-03 06:00:00", 1, json.dumps([record(1, "old", 1), record(2, "line\nbreak", 1), {"id": 3, "comments": "x"}]))
    write("007", "2026-07-04 06:00:00", 1, json.dumps([record(1, "new", 2), {"title": "no id"}], indent=1))
    write("007", "2026-07-04 06:00:00", 2, "<html>")
    write("b", "2026-07-04 06:00:00", 1, "[{")
    write("b", "2026-07-04 06:00:00", 2, "\n")
    write("b", "2026-07-04 06:00:00", 3, "")
    table = setup.load_page_files(spark, str(tmp_path), "file_test.issues", str(tmp_path.parent / "out-of-files"))
    assert {(r.id, r.title, r.repo_owner, r.repo_name, str(r.fetched_at), r.page_no) for r in table.collect()} == {
        (1, "new", "1", "007", "2026-07-04 06:00:00", 1), (2, "line\nbreak", "1", "007", "2026-07-03 06:00:00", 1)}
    assert spark.read.parquet(str(tmp_path.parent / "out-of-files/unreadable")).count() == 3
    assert [r.reason for r in spark.read.parquet(str(tmp_path.parent / "out-of-files/rejected")).collect()] == ["bad_comments"]
