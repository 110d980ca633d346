"""Physical plans: no Python evaluation anywhere, one scan for single-aggregate reports and checks."""

import contextlib
import io
import re

import pytest

from trackerlake.plans import history, ingest, quality, reports, runs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = [
    (m, n) for m, names in [
        (reports, ["current_versions", "daily_summary", "summary_metrics", "table_status", "issues_per_day",
                   "state_distribution", "monthly_trends", "top_contributors", "top_labels", "recent_issues",
                   "hot_issues_by_comments", "fetch_window", "pr_vs_issues", "issue_funnel", "monthly_growth",
                   "label_distribution", "label_categories", "label_cooccurrence", "label_trend_monthly",
                   "long_open_buckets", "long_open_heatmap", "filter_issues", "stale_open_issues",
                   "creation_cohort_close_rate", "contributor_activity", "approx_distinct_contributors",
                   "assignee_workload", "milestone_progress", "weekly_open_close", "duplicate_titles",
                   "time_to_close", "approx_time_to_close_quantiles", "backlog_over_time", "null_profile",
                   "summary_leaderboards", "most_discussed_in_window", "label_case_variants"]),
        (quality, ["quality_metrics", "quality_verdict", "key_field_gate", "freshness_check", "quality_suite",
                   "repo_overview"]),
        (runs, ["etl_run_health", "load_coverage_by_day", "summary_history_dedup", "summary_trend_deltas",
                "summary_reconciliation", "daily_summary_full"]),
        (ingest, ["issue_page_ingest", "reject_reasons_report", "raw_field_profile", "page_landing_audit",
                  "issue_change_feed", "approx_daily_active_issues"]),
        (history, ["history_as_of", "issue_state_changes", "reopen_rate", "history_integrity_report",
                   "scd2_change_detection", "wip_prefix_removals"]),
    ] for n in names
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", LAZY_JOBS, ids=[n for _, n in LAZY_JOBS])
def test_no_python_evaluation(spark, sf0001, module, name):
    text = plan(getattr(module, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("module,name", [(reports, "summary_metrics"), (reports, "daily_summary"),
                                         (quality, "quality_metrics"), (quality, "key_field_gate"),
                                         (quality, "quality_suite"), (quality, "freshness_check")])
def test_single_scan(spark, sf0001, module, name):
    scans = re.findall(r"^\(\d+\) Scan parquet", plan(getattr(module, name)(spark, sf0001)), re.MULTILINE)
    assert len(scans) == 1


def test_filters_reach_the_scan(spark, sf0001):
    text = plan(history.day_pages(history.C.pages(spark, sf0001), "2026-07-01"))
    assert "PushedFilters: [IsNotNull(fetched_at), GreaterThanOrEqual(fetched_at" in text


def test_overview_scans(spark, sf0001):
    text = plan(quality.repo_overview(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.MULTILINE)) <= 4
