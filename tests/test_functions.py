"""Edge values of the column functions."""

import datetime

import pytest
from pyspark.sql import functions as F

from payout_analytics.functions import (
    extract_pool_usd,
    iso_week_label,
    normalize_text,
    parse_decimal,
    parse_double,
    parse_wall_clock,
    repo_slug,
    round_half_even_thousand,
    severity_flags,
    span_months,
)
from payout_analytics.operators.ranking import with_share_of_max


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def apply(spark, values, fn, type_="string"):
    df = one_column(spark, values, type_)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_text_trims_unicode_space(spark):
    assert apply(spark, ["\ta\n", "   ", "  x y ", " b", None, "　c "], normalize_text) == [
        "a", None, "x y", "b", None, "c",
    ]


def test_parse_decimal(spark):
    values = ["1,250.50", "1e3", ".5", "$5", "1d", "", "n/a", "NaN", "1_000", "-2.5", "0.0000005", "1."]
    out = apply(spark, values, lambda c: parse_decimal(c, 18, 6))
    expected = [1250.5, 1000, 0.5, None, None, None, None, None, None, -2.5, 0.000001, 1.0]
    assert [None if v is None else float(v) for v in out] == expected


def test_parse_double_rejects_non_finite(spark):
    assert apply(spark, ["1e400", "Infinity", "2.4782e+02", " 3"], parse_double) == [None, None, 247.82, None]


def test_extract_pool_usd(spark):
    values = ["$1,234.50 + $99", "$50k", "30 ETH", "$ 5", "$50,000 in USDC ($5,000 bot race)", None]
    assert apply(spark, values, extract_pool_usd) == [1234.5, 50.0, None, None, 50000.0, None]


def test_repo_slug(spark):
    values = [
        "https://GitHub.com/AUDITREALM/a/tree/main",
        "https://example.org/x/b/",
        "/",
        "https://github.com/auditrealm/c?tab=readme-ov-file",
        "https://github.com/auditrealm/d#readme",
        "https://github.com/other-auditrealm/e",
        None,
    ]
    assert apply(spark, values, repo_slug) == ["a", "b", None, "c", "d", "e", None]


def test_parse_wall_clock(spark):
    values = [
        "2023-01-31T23:30:00-05:00",
        "2021-01-26T20:00:00.000Z",
        "2021-05-01 20:30",
        "2021-05-01",
        "03/04/2022",
        "13/04/2022",
        "starts 2022-03-05 sharp",
        "2022-02-30",
        "TBD",
        "march 5, 2023",
        "Mar 5, 2023",
        "February 27, 2021",
        "13/13/2022",
        None,
    ]
    dt = datetime.datetime
    expected = [
        dt(2023, 1, 31, 23, 30),
        dt(2021, 1, 26, 20, 0),
        dt(2021, 5, 1, 20, 30),
        dt(2021, 5, 1),
        dt(2022, 3, 4),
        dt(2022, 4, 13),
        dt(2022, 3, 5),
        None,
        None,
        dt(2023, 3, 5),
        dt(2023, 3, 5),
        dt(2021, 2, 27),
        None,
        None,
    ]
    assert apply(spark, values, parse_wall_clock) == expected


def test_parse_wall_clock_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert apply(spark, ["2023-01-31T23:30:00+09:00"], parse_wall_clock) == [datetime.datetime(2023, 1, 31, 23, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_severity_flags(spark):
    df = one_column(spark, ["h-1", "L-1", "M-2", "G-1", "H1", "Q-1", None])
    flags = severity_flags(F.col("v"))
    rows = df.select(flags["high"], flags["med_low"], flags["gas"]).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_iso_week_label(spark):
    df = spark.createDataFrame([(datetime.datetime(2021, 1, 3),), (datetime.datetime(2024, 12, 30),)], "v timestamp_ntz")
    assert [r[0] for r in df.select(iso_week_label(F.col("v"))).collect()] == ["2020-W53", "2025-W01"]


def test_span_months(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2021, 1, 31), datetime.datetime(2021, 2, 1)), (datetime.datetime(2021, 1, 5),) * 2],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(span_months(F.col("a"), F.col("b"))).collect()] == [2, 1]


def test_round_half_even_thousand(spark):
    assert apply(spark, [2500.0, 3500.0, 499.0], round_half_even_thousand, "double") == [2000.0, 4000.0, 0.0]


@pytest.mark.parametrize(
    "values,expected", [([50.0, 200.0, -10.0], [25.0, 100.0, 0.0]), ([0.0, 0.0], [0.0, 0.0])]
)
def test_share_of_max(spark, values, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    rows = with_share_of_max(df, "v").orderBy("i").collect()
    assert [r["share_pct"] for r in rows] == expected


def test_unknown_month_words_give_no_date(spark):
    texts = ["Sept 5, 2023", "Round 3, 2023", "sep 5, 2023", "March 31, 2023", "February 30, 2023", "13/12/2023", "2/3/2023"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_wall_clock(F.col("t")).cast("string").alias("ts")).collect()
    assert [r.ts for r in rows] == [None, None, "2023-09-05 00:00:00", "2023-03-31 00:00:00", None, "2023-12-13 00:00:00", "2023-02-03 00:00:00"]
