"""Issues, retention, segments and quantiles over a few made-up rows with expected values written out."""

import os
from collections import Counter

import pytest

from payout_analytics import jobs
from payout_analytics.operators import community, history, trends, unparsed
from payout_analytics.operators.cleaning import clean_findings
from payout_analytics.operators.populations import Populations
from payout_analytics.sources.tables import CONTEST_ROWS_SCHEMA, FINDING_ROWS_SCHEMA
from tests.conftest import data_root


def findings_of(spark, rows):
    """Raw findings from (contest, handle, finding, slice, award_usd)."""
    return spark.createDataFrame([(c, h, f, "3", "", "", "", s, "", "USDC", usd) for c, h, f, s, usd in rows], FINDING_ROWS_SCHEMA)


def contests_of(spark, starts):
    return spark.createDataFrame([(c, f"T{c}", "Acme", "", start, "", "$1", "r", "", "", "") for c, start in starts.items()], CONTEST_ROWS_SCHEMA)


@pytest.fixture(scope="module")
def populations(spark):
    starts = {"1": "2022-01-10", "2": "2022-01-20", "3": "2022-03-01", "4": "2023-02-10", "5": "TBD", "6": "2022-04-10"}
    rows = [
        ("1", "Ann", "H-01", "", "10"), ("1", "Ann", "H-01", "", "10"), ("2", "ANN", "M-01", "", "5"), ("3", "ann", "G-01", "", "0"), ("4", "Ann", "H-02", "", "1"),
        ("2", "Bob", "H-01", "", "30"), ("6", "Bob", "H-01", "", "-1"), ("3", "Cy", "L-01", "", "2"), ("5", "Dee", "L-01", "", "9"), ("7", "Ann", "H-01", "", "9"),
    ]
    return Populations(findings_of(spark, rows), contests_of(spark, starts))


def test_retention(populations):
    rows = {tuple(r) for r in community.participant_retention(populations.dated).collect()}
    assert rows == {
        ("2022-01", 0, 2, 2, 100.0), ("2022-01", 2, 1, 2, 50.0), ("2022-01", 3, 1, 2, 50.0), ("2022-01", 13, 1, 2, 50.0), ("2022-03", 0, 1, 1, 100.0),
    }


def test_retention_laws(spark, small_dir):
    rows = jobs.participant_retention(spark, small_dir).collect()
    assert all(r.retention_pct == 100 for r in rows if r.months_since == 0)
    dated = jobs.dated_findings(spark, small_dir)
    assert sum(r.cohort_size for r in rows if r.months_since == 0) == dated.select("handle_norm").distinct().count()
    per_month = Counter()
    for r in rows:
        year, month = divmod(int(r.cohort_month[:4]) * 12 + int(r.cohort_month[5:]) - 1 + r.months_since, 12)
        per_month[f"{year:04}-{month + 1:02}"] += r.participants
    assert per_month == {r.month: r.unique_handles for r in jobs.monthly_trend(spark, small_dir).collect()}


def test_active_participants(populations):
    rows = {str(r.day): r.participants for r in community.active_participants(populations.explore).collect()}
    # Bob's start on 2022-01-20 is the 81st day before 2022-04-10; Ann's in January has ended by 2023.
    assert rows == {"2022-01-10": 1, "2022-01-20": 2, "2022-03-01": 3, "2022-04-10": 3, "2023-02-10": 1}
    assert {str(r.day): r.participants for r in community.active_participants(populations.explore, days=1).collect()} == {
        "2022-01-10": 1, "2022-01-20": 2, "2022-03-01": 2, "2022-04-10": 1, "2023-02-10": 1,
    }


def test_leaderboard_history(populations):
    rows = sorted(tuple(r) for r in history.leaderboard_history(populations.dated, n=2).collect())
    assert rows == [
        ("2022-01", 1, "bob", 30.0, None), ("2022-01", 2, "ann", 25.0, None), ("2022-03", 1, "bob", 30.0, 1), ("2022-03", 2, "ann", 25.0, 2),
        ("2022-04", 1, "bob", 29.0, 1), ("2022-04", 2, "ann", 25.0, 2), ("2023-02", 1, "bob", 29.0, 1), ("2023-02", 2, "ann", 26.0, 2),
    ]


def test_same_period_trend(populations):
    rows = {tuple(r) for r in history.same_period_trend(populations.dated).collect()}
    assert rows == {("2022", "02-10", 55.0, 4, 2, None), ("2023", "02-10", 1.0, 1, 1, (1 - 55) / 55 * 100)}


def test_quantiles_are_incomes_within_the_stated_rank_error(spark, mid_dir):
    incomes = {}
    for r in jobs.monthly_income(spark, mid_dir).collect():
        for period in (r.month, r.month[:4], "all"):
            incomes.setdefault(period, []).append(r.award_usd)
    found = jobs.payout_quantiles(spark, mid_dir).collect()
    assert {r.period: r.incomes for r in found} == {period: len(own) for period, own in incomes.items()}
    for r in found:
        own = incomes[r.period]
        for name, share in trends.QUANTILES.items():
            assert r[name] in own
            assert sum(x < r[name] for x in own) <= (share + 0.01) * len(own) and sum(x <= r[name] for x in own) >= (share - 0.01) * len(own)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_are_settled(spark, folder):
    folder = os.path.join(data_root(), folder)
    rows = jobs.talent_segments(spark, folder).collect()
    spans = {r.handle_norm: (r.span_months, r.active_months) for r in jobs.participation_span(spark, folder).collect()}
    assert {r.handle_norm: (r.span_months, r.active_months) for r in rows} == spans
    points = community.segment_points(jobs.participation_span(spark, folder))
    grouped = points.join(spark.createDataFrame([(r.handle_norm, r.segment) for r in rows], "handle_norm string, segment int"), "handle_norm")
    centres = community.group_centres(grouped)
    assert sorted(centres) == [1, 2, 3, 4, 5]
    assert [centres[n][2] for n in range(1, 6)] == sorted(centre[2] for centre in centres.values())
    assert community.unsettled_share(grouped, centres) <= community.UNSETTLED_SHARE


@pytest.mark.parametrize("rows, segments", [([], {}), ([("a", 1, 1, 5.0)], {"a": 1}), ([("a", 1, 1, 5.0), ("b", 1, 1, 5.0), ("c", 3, 2, -4.0), ("d", 3, 2, 900.0)], {"a": 2, "b": 2, "c": 1, "d": 3})])
def test_few_different_participants_are_a_segment_each(spark, rows, segments):
    spans = spark.createDataFrame(rows, "handle_norm string, span_months int, active_months long, total_payout_usd double")
    assert {r.handle_norm: r.segment for r in community.talent_segments(spans).collect()} == segments


def test_unparsed_values(spark):
    findings = findings_of(spark, [("1", "Ann", "H-01", "x", " $12.00 "), ("1", "Bob", "", "1.5", "$12.00"), ("1", "", "", "x", "n/a"), ("1", "Cy", "", "", "1,000")])
    contests = contests_of(spark, {"1": "TBD", "2": "2022-01-01", " ": "round 3"})
    assert {tuple(r) for r in unparsed.unparsed_values(findings, contests).collect()} == {
        ("finding_rows", "award_usd", "$12.00", 2), ("finding_rows", "slice", "x", 1), ("contest_rows", "start_time", "TBD", 1),
    }
