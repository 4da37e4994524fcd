"""A hand-made export with known answers that separates every population.

The contests and findings below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from payout_analytics.operators import explore, populations, rollups, trends
from payout_analytics.sources.tables import CONTEST_FIELDS, FINDING_FIELDS

CONTESTS = [
    # contestid, title, sponsor, start_time, amount, repo
    ("1", "Alpha", "Acme", "2021-01-03T00:00:00.000", "$50,000 USDC", "https://github.com/example-org/alpha#readme"),
    ("2", "Beta", "Acme", "2021-01-31T23:30:00-05:00", "30 ETH", "https://example.org/x/beta/"),
    ("10", "Gamma", "", "2022-06-15T20:00:00.000Z", "$1,234.50 + $99", "https://github.com/example-org/gamma"),
    ("4", "Delta", "Bolt", "TBD", "", "https://github.com/example-org/delta"),
    ("5", "Epsilon", "Bolt", "2019-12-30", "$500", "https://github.com/example-org/epsilon"),
    ("6", "Zeta", "Bolt", "2022-07-01T20:00:00.000Z", "", "https://github.com/example-org/zeta"),
    ("7", "Eta", "Core", "2022-01-01", "", "https://github.com/example-org/eta"),
    ("", "No id", "Core", "2022-01-01", "", ""),
]
FINDINGS = [
    # contest, handle, finding, award_coin, award_usd
    ("1", "Ann", "H-01", "USDC", "1,000.50"),
    ("1", "Ann", "m-02", "", "499.50"),
    ("1", "ann", "G-01", "USDC", "100"),
    ("2", "ann", "L-01", "ETH", "3400"),
    ("2", "bob", "", "ETH", "2500"),
    ("10", "bob", "H-01", "USDC", "20000"),
    ("4", "bob", "Q-01", "USDC", "700"),
    ("5", "cy", "M-01", "USDC", "n/a"),
    ("6", "cy", "H-02", "USDC", "6000"),
    ("99", "dee", "H-01", "USDC", "800"),
    ("1", "", "H-03", "USDC", "50"),
    ("", "eve", "H-04", "USDC", "60"),
]


@pytest.fixture(scope="module")
def pops(spark):
    contest_cols = ["contestid", "title", "sponsor", "start_time", "amount", "repo"]
    contests = spark.createDataFrame(
        [tuple(dict(zip(contest_cols, row)).get(c) for c in CONTEST_FIELDS) for row in CONTESTS],
        ", ".join(f"{c} string" for c in CONTEST_FIELDS),
    )
    finding_cols = ["contest", "handle", "finding", "award_coin", "award_usd"]
    findings = spark.createDataFrame(
        [tuple(dict(zip(finding_cols, row)).get(c) for c in FINDING_FIELDS) for row in FINDINGS],
        ", ".join(f"{c} string" for c in FINDING_FIELDS),
    )
    return populations.Populations(findings, contests, org="example-org")


def count_usd(df, col="usd"):
    row = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(col), F.lit(0))).collect()[0]
    return row[0], float(row[1])


def test_populations(pops):
    assert count_usd(pops.findings, "award_usd") == (10, 35000.0)
    assert count_usd(pops.joined) == (9, 34200.0)
    assert count_usd(pops.dated) == (8, 33500.0)
    assert count_usd(pops.eligible) == (7, 33500.0)
    assert count_usd(pops.explore) == (6, 7500.0)
    assert explore.payout_cells(pops.explore).count() == 5


def test_population_counts(pops):
    row = populations.population_counts(pops.raw_findings, pops.dimension).collect()[0].asDict()
    assert row == {
        "raw_rows": 12, "all_rows": 10, "joined_rows": 9, "dated_rows": 8, "eligible_rows": 7,
        "explore_rows": 6, "orphan_rows": 1, "cells": 5,
    }


def test_leaderboard_snapshot(pops):
    rows = rollups.leaderboard_snapshot(pops.eligible).collect()
    got = {(r["handle"], r["prize_money_usd"], r["total_reports"]) for r in rows}
    assert got == {("Ann", 1500.0, 2), ("ann", 3500.0, 2), ("bob", 22500.0, 2), ("cy", 6000.0, 1)}


def test_cell_without_finding_ids(pops):
    cells = explore.payout_cells(pops.explore)
    row = cells.filter((F.col("contest") == "2") & (F.col("handle") == "bob")).collect()[0]
    assert row["total_reports"] == 0 and row["coins"] == ["ETH"]
    ann = cells.filter((F.col("contest") == "1") & (F.col("handle") == "Ann")).collect()[0]
    assert ann["coins"] == ["USD", "USDC"]


def test_weekly_participants(pops):
    rows = [tuple(r)[:2] for r in trends.period_participants(pops.explore, "week").collect()]
    assert rows == [("2021-W04", 2), ("2020-W53", 1), ("2020-W01", 1)]


def test_orphans_and_repo_slug(pops):
    assert [tuple(r) for r in rollups.orphan_contests(pops.findings, pops.dimension).collect()] == [("99", 1, 1, 800.0)]
    slugs = {r["contestid"]: r["repo_slug"] for r in pops.dimension.collect()}
    assert slugs["1"] == "alpha" and slugs["2"] == "beta"
