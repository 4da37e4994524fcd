"""Sketch estimates stay within 5 % of the exact distinct counts."""

from pyspark.sql import functions as F

from payout_analytics import jobs


def test_estimates_within_bound(spark, mid_dir):
    exact = jobs.dataset_overview(spark, mid_dir).collect()[0]["unique_handles"]
    estimate = jobs.approx_unique_handles(spark, mid_dir).collect()[0][0]
    assert abs(estimate - exact) <= 0.05 * exact

    months = {r["month"]: r["participants"] for r in jobs.monthly_participants(spark, mid_dir).collect()}
    estimates = {r["month"]: r["participants_est"] for r in jobs.approx_monthly_participants(spark, mid_dir).collect()}
    assert set(estimates) == set(months)
    assert all(abs(estimates[m] - months[m]) <= 0.05 * months[m] for m in months)

    joined = jobs.enriched_findings(spark, mid_dir)
    per_contest = {r[0]: r[1] for r in joined.groupBy("contest").agg(F.countDistinct("handle_norm")).collect()}
    estimates = {r[0]: r[1] for r in jobs.approx_contest_participants(spark, mid_dir).collect()}
    assert set(estimates) == set(per_contest)
    assert all(abs(estimates[c] - per_contest[c]) <= 0.05 * per_contest[c] for c in per_contest)
