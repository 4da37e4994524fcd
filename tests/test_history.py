"""Leagues, first contests and pool coverage over a few rows with expected values written out; all rows are made up."""

import datetime

import pytest

from payout_analytics import jobs
from payout_analytics.operators.history import contest_pool_coverage, handle_first_contest, league_breakdown
from payout_analytics.operators.populations import Populations
from payout_analytics.sources.tables import CONTEST_ROWS_SCHEMA, FINDING_ROWS_SCHEMA


@pytest.fixture(scope="module")
def populations(spark):
    contest = lambda id_, sponsor, start, amount, league: (id_, f"T{id_}", sponsor, "", start, "", amount, "r", "", "", league)
    contests = [
        contest("1", "Acme", "2022-01-10", "$1,000", "EVM"), contest("2", "Acme", "2022-03-01", "$500", "SVM"), contest("3", "", "2022-02-01", "$100", ""),
        contest("4", "Acme", "TBD", "$900", "EVM"), contest("2", "Acme", "2022-03-01", "$500", "EVM"),
    ]
    finding = lambda contest_, handle, usd: (contest_, handle, "H-01", "3", "", "", "", "", "", "USDC", usd)
    findings = [
        finding("1", "Ann", "0"), finding("2", "ann", "250.50"), finding("2", "ann", "250.50"), finding("1", "Bob", "700"), finding("3", "Bob", "40"),
        finding("4", "Cy", "5"), finding("9", "Ann", "99"), finding("3", "Dee", ""),
    ]
    return Populations(spark.createDataFrame(findings, FINDING_ROWS_SCHEMA), spark.createDataFrame(contests, CONTEST_ROWS_SCHEMA))


def test_league_breakdown(populations):
    rows = {tuple(r) for r in league_breakdown(populations.findings, populations.contests).collect()}
    assert rows == {("EVM", 705.0, 3, 3), ("SVM", 501.0, 2, 1), ("Unknown", 40.0, 2, 2)}


def test_handle_first_contest(populations):
    day = lambda month, day_: datetime.datetime(2022, month, day_)
    rows = {tuple(r) for r in handle_first_contest(populations.dated).collect()}
    assert rows == {
        ("ann", "1", day(1, 10), "2", day(3, 1), 2), ("bob", "1", day(1, 10), "1", day(1, 10), 0), ("dee", "3", day(2, 1), None, None, None),
    }


def test_contest_pool_coverage(populations):
    rows = {r.contestid: (r.sponsor, r.paid_usd, round(r.paid_pct, 2), r.sponsor_pool_usd, r.sponsor_paid_usd) for r in contest_pool_coverage(populations.findings, populations.dimension).collect()}
    assert rows == {"1": ("Acme", 700.0, 70.0, 1000.0, 700.0), "2": ("Acme", 501.0, 100.2, 1500.0, 1201.0), "3": ("Unknown", 40.0, 40.0, 100.0, 40.0)}


def test_stored_tables_answer_by_name(spark, small_dir):
    found = {r.handle_norm: round(r.total_usd, 2) for r in jobs.snapshot_sql(spark, small_dir).collect()}
    assert found == {r.handle_norm: round(r.total_usd, 2) for r in jobs.handle_totals(spark, small_dir).collect()}
    joined = "SELECT count(*) AS n FROM findings f JOIN contests c ON f.contest = c.contestid CROSS JOIN import_meta CROSS JOIN (SELECT 1 FROM leaderboard_snapshots LIMIT 1)"
    assert jobs.snapshot_sql(spark, small_dir, joined).first().n > 0
