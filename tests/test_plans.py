"""Plan properties: native expressions only, pruned scans, no single-partition window over unbounded rows."""

import re

import pytest

from payout_analytics import jobs

NATIVE_JOBS = [
    "top_handles", "contest_results", "leaderboard_snapshot", "payout_cells", "payout_table",
    "participation_span", "monthly_participants", "top_handles_in_month", "saved_view_top_handles",
    "population_counts", "facet_values", "contest_standings",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_in_plan(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text, f"{name} plans {node}"


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.top_handles(spark, small_dir))
    assert "ReadSchema: struct<contest:string,handle:string,award_usd:string>" in text


def test_unbounded_shares_use_no_global_window(spark, small_dir):
    for name in ("payout_table", "participation_span", "monthly_participants", "contest_standings"):
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        windows = [line for line in text.splitlines() if "Window [" in line]
        assert all(not re.search(r"\], \[\], \[", line) for line in windows), f"{name} plans an unpartitioned window"


def test_explicit_filters(spark, small_dir):
    from payout_analytics.operators.populations import Populations

    pops = Populations.from_tables(spark, small_dir)
    sponsor = pops.dated.filter("contest_sponsor is not null").select("contest_sponsor").first()[0]
    rows = pops.explore_with("2022-01-01", "2023-12-31", sponsors=[sponsor])
    assert rows.filter(f"contest_sponsor <> '{sponsor}'").count() == 0
    assert rows.filter("contest_start < timestamp_ntz'2022-01-01 00:00:00'").count() == 0


@pytest.mark.parametrize("name", ["contest_results", "payout_cells", "contest_standings", "explore_kpis", "time_coverage", "approx_contest_participants"])
def test_findings_are_summed_up_before_they_meet_by_contest(spark, small_dir, name):
    """Without broadcasts, rows of the findings reach their first exchange only through a partial aggregate."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan_text(getattr(jobs, name)(spark, small_dir)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    scans = [n for n, line in enumerate(lines) if "finding_rows.parquet" in line]
    assert scans
    for scan in scans:
        above = lines[: scan + 1]
        exchange = max(n for n, line in enumerate(above) if "Exchange hashpartitioning" in line)
        assert any("HashAggregate" in line and "partial_" in line or "HashAggregate(keys" in line for line in above[exchange + 1 :]), name


def test_income_follows_from_stored_monthly_sums(spark, small_dir):
    files = jobs.income_export(spark, small_dir).inputFiles()
    assert files and all("monthly-income" in path for path in files)  # findings aren't summed up again
