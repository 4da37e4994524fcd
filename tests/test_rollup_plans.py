"""Stored results are summed up once and joined to their contests once."""

import os
import re

import pytest

from payout_analytics import jobs
from tests.conftest import data_root

JOINS = {
    "results_by_recency": 1,
    "contest_results": 1,
    "leaderboard_reconciliation": 3,
    "handle_totals": 1,
}


@pytest.mark.parametrize("name", sorted(JOINS))
def test_findings_are_joined_once_after_their_sums(spark, capsys, name):
    getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"(?:SortMerge|BroadcastHash|ShuffledHash)Join", plan)) == JOINS[name]


def test_standings_sum_findings_up_before_they_join_contests(spark, capsys):
    jobs.contest_standings(spark, os.path.join(data_root(), "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan[re.search(r"\w+Join", plan).end():]
    assert "HashAggregate" not in plan[: re.search(r"\w+Join", plan).start()]  # no second sum in the join's tasks


@pytest.fixture
def no_broadcasts(spark):
    """Contests are too many to broadcast."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("name", ["sponsor_trend", "handle_first_contest", "leaderboard_snapshot"])
def test_totals_look_their_contests_up_without_being_sorted(spark, no_broadcasts, capsys, name):
    getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
