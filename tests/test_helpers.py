"""Dashboard helpers: date ranges, membership filters, display columns, ordering flags."""

import datetime

from pyspark.sql import functions as F

from payout_analytics.operators import rollups, trends
from payout_analytics.operators.populations import filter_date_range, filter_members


def starts(spark):
    dt = datetime.datetime
    rows = [
        ("1", "Acme", "ann", "USDC", dt(2022, 3, 1, 0, 0)),
        ("2", "Acme", "bob", "ETH", dt(2022, 3, 31, 0, 0)),
        ("3", "Bolt", "cy", "USD", dt(2022, 3, 31, 20, 0)),
        ("4", "Bolt", "ann", "USDC", dt(2022, 4, 1, 0, 0)),
    ]
    return spark.createDataFrame(rows, "contest string, contest_sponsor string, handle_norm string, coin string, contest_start timestamp_ntz")


def contests(df):
    return sorted(r["contest"] for r in df.collect())


def test_filter_date_range(spark):
    df = starts(spark)
    assert contests(filter_date_range(df, "2022-03-01", "2022-03-31")) == ["1", "2"]
    assert contests(filter_date_range(df, "2022-03-01", "2022-03-31", whole_end_day=True)) == ["1", "2", "3"]
    assert contests(filter_date_range(df, None, "2022-03-31")) == ["1", "2", "3", "4"]


def test_filter_members(spark):
    df = starts(spark)
    assert contests(filter_members(df, sponsors=["Bolt"])) == ["3", "4"]
    assert contests(filter_members(df, sponsors=["Bolt"], handles=["ann", "ann"])) == ["4"]
    assert contests(filter_members(df, coins=["USD", "ETH"])) == ["2", "3"]
    assert contests(filter_members(df, sponsors=[], handles=[], coins=[])) == ["1", "2", "3", "4"]


def test_period_order_flag(spark):
    rows = spark.createDataFrame(
        [("2022-01", "a", 1.0), ("2022-02", "b", 2.0), ("2022-02", "a", 3.0)], "month string, handle_norm string, usd double"
    )
    down = [r["month"] for r in trends.period_total(rows, "month").collect()]
    up = [r["month"] for r in trends.period_total(rows, "month", ascending=True).collect()]
    assert down == ["2022-02", "2022-01"] and up == ["2022-01", "2022-02"]
    shares = {r["month"]: r["share_pct"] for r in trends.period_participants(rows, "month").collect()}
    assert shares == {"2022-02": 100.0, "2022-01": 50.0}


def test_handle_totals_exact_in_cents(spark):
    results = spark.createDataFrame(
        [("a", 0.1), ("a", 0.2), ("b", 0.3)], "handle_norm string, prize_money_usd double"
    )
    rows = [tuple(r) for r in rollups.handle_totals(results).collect()]
    assert rows == [("a", 0.3), ("b", 0.3)]
    assert rollups.handle_totals(results).filter(F.col("total_usd") == 0.3).count() == 2
