"""Income and calendar views: per-handle income by month and year, totals and participants per period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_analytics.operators import sql_fragments as sql
from payout_analytics.operators.ranking import top_n, with_share_of_max

LATEST_MONTH_TOP_N = 15
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
# A quantile's rank is off by at most one part in this many.
QUANTILE_ACCURACY = 1000


def _income(dated: DataFrame, period: str) -> DataFrame:
    return dated.groupBy("handle_norm", period).agg(F.sum("usd").alias("usd_exact"))


def monthly_sums(dated: DataFrame) -> DataFrame:
    """DATED findings or totals summed up per participant and month (with its year), from which all incomes follow."""
    return dated.groupBy("handle_norm", "month", "year").agg(F.sum("usd").alias("usd"))


def monthly_income(dated: DataFrame) -> DataFrame:
    """Unrounded USD per (handle_norm, month); month, then USD descending."""
    return (
        _income(dated, "month")
        .select("handle_norm", "month", F.col("usd_exact").cast("double").alias("award_usd"))
        .orderBy(F.col("month").desc(), F.col("award_usd").desc(), F.col("handle_norm"))
    )


def yearly_income(dated: DataFrame) -> DataFrame:
    """Unrounded USD per (handle_norm, year); year, then USD descending."""
    return (
        _income(dated, "year")
        .select("handle_norm", "year", F.col("usd_exact").cast("double").alias("award_usd"))
        .orderBy(F.col("year").desc(), F.col("award_usd").desc(), F.col("handle_norm"))
    )


def latest_month_top(dated: DataFrame, n: int = LATEST_MONTH_TOP_N) -> DataFrame:
    """Top n earners of the greatest month that has dated findings."""
    latest = dated.agg(F.max("month").alias("month"))
    in_latest = _income(dated.join(F.broadcast(latest), "month", "left_semi"), "month").select(
        "handle_norm", "month", F.col("usd_exact").cast("double").alias("award_usd")
    )
    ranked = top_n(in_latest, [F.col("award_usd").desc(), F.col("handle_norm")], n)
    return ranked.select("rank", "handle_norm", "month", "award_usd")


def income_summary(dated: DataFrame) -> DataFrame:
    """Row counts of the two income exports and the latest month; 0, null, 0 when empty.

    Yearly rows are derived from the monthly groups, so the findings are
    aggregated once.
    """
    monthly = dated.select("handle_norm", "month").distinct()
    monthly_stats = monthly.agg(F.count(F.lit(1)).alias("monthly_rows"), F.max("month").alias("latest_month"))
    yearly = monthly.select("handle_norm", F.substring("month", 1, 4).alias("year")).distinct()
    yearly_stats = yearly.agg(F.count(F.lit(1)).alias("yearly_rows"))
    return monthly_stats.crossJoin(yearly_stats).select("monthly_rows", "latest_month", "yearly_rows")


def period_total(explore: DataFrame, period: str, ascending: bool = False, keys: list[str] | None = None) -> DataFrame:
    """Unrounded USD per period; newest first unless ``ascending`` (for charts)."""
    keys = list(keys or [])
    totals = explore.groupBy(*keys, period).agg(F.sum("usd").cast("double").alias("total_usd"))
    order = F.col(period).asc() if ascending else F.col(period).desc()
    return totals.orderBy(*keys, order)


def period_participants(
    explore: DataFrame, period: str, ascending: bool = False, keys: list[str] | None = None
) -> DataFrame:
    """Distinct participants per period with the share of the busiest period."""
    return participant_shares(participant_counts(explore, period, keys), period, ascending, keys)


def participant_counts(explore: DataFrame, period: str, keys: list[str] | None = None) -> DataFrame:
    """Distinct participants per period."""
    return explore.groupBy(*keys or [], period).agg(F.countDistinct("handle_norm").alias("participants"))


def participant_shares(
    counts: DataFrame, period: str, ascending: bool = False, keys: list[str] | None = None
) -> DataFrame:
    """:func:`participant_counts` with the share of the busiest period; newest first unless ``ascending``."""
    keys = list(keys or [])
    shared = with_share_of_max(counts, "participants", keys=keys or None)
    order = F.col(period).asc() if ascending else F.col(period).desc()
    return shared.select(*keys, period, "participants", "share_pct").orderBy(*keys, order)


def payout_quantiles(dated: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles of participants' monthly incomes per month, per year and over all.

    Each task sums incomes up in sketches of bounded size, one per period, which are then merged.  Every value is an income that
    occurs, and its rank is off by at most 1 / ``accuracy`` of the period's incomes.
    """
    incomes = _income(dated, "month").select(
        F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all"))).alias("period"), F.col("usd_exact").cast("double").alias("usd")
    )
    found = incomes.groupBy("period").agg(F.count("*").alias("incomes"), F.percentile_approx("usd", [*QUANTILES.values()], accuracy).alias("found"))
    return found.select("period", "incomes", *(F.col("found")[at].alias(name) for at, name in enumerate(QUANTILES)))


def available_periods(explore: DataFrame) -> DataFrame:
    """Months and years the income views offer, newest first within each grain.

    Years are derived from the distinct months, so the rows are scanned once.
    """
    months = explore.select("month").distinct()
    years = months.select(F.substring("month", 1, 4).alias("period")).distinct()
    both = months.select(F.lit("month").alias("grain"), F.col("month").alias("period")).unionByName(
        years.select(F.lit("year").alias("grain"), "period")
    )
    return both.orderBy("grain", F.col("period").desc())


# Expected results stated in DuckDB SQL over the raw export tables ------------

MONTHLY_INCOME_SQL = sql.with_populations("""
SELECT handle_norm, month, cast(sum(usd) AS double) AS award_usd FROM dated GROUP BY handle_norm, month
ORDER BY month DESC, award_usd DESC, handle_norm
""")

YEARLY_INCOME_SQL = sql.with_populations("""
SELECT handle_norm, year, cast(sum(usd) AS double) AS award_usd FROM dated GROUP BY handle_norm, year
ORDER BY year DESC, award_usd DESC, handle_norm
""")

LATEST_MONTH_TOP_SQL = sql.with_populations(f"""
SELECT cast(row_number() OVER (ORDER BY award_usd DESC, handle_norm) AS integer) AS rank, handle_norm, month, award_usd
FROM (SELECT handle_norm, month, cast(sum(usd) AS double) AS award_usd FROM dated
      WHERE month = (SELECT max(month) FROM dated) GROUP BY handle_norm, month) t
ORDER BY award_usd DESC, handle_norm LIMIT {LATEST_MONTH_TOP_N}
""")

INCOME_SUMMARY_SQL = sql.with_populations("""
SELECT (SELECT count(*) FROM (SELECT DISTINCT handle_norm, month FROM dated) t) AS monthly_rows,
       (SELECT max(month) FROM dated) AS latest_month,
       (SELECT count(*) FROM (SELECT DISTINCT handle_norm, year FROM dated) t) AS yearly_rows
""")


def _total_sql(period: str) -> str:
    return sql.with_populations(
        f"SELECT {period}, cast(sum(usd) AS double) AS total_usd FROM explore GROUP BY {period} ORDER BY {period} DESC"
    )


def _participants_sql(period: str) -> str:
    return sql.with_populations(f"""
, counts AS (SELECT {period}, count(DISTINCT handle_norm) AS participants FROM explore GROUP BY {period})
SELECT {period}, participants, {sql.share('participants', '(SELECT max(participants) FROM counts)')} AS share_pct
FROM counts ORDER BY {period} DESC
""")


MONTHLY_TOTAL_SQL = _total_sql("month")
YEARLY_TOTAL_SQL = _total_sql("year")
MONTHLY_PARTICIPANTS_SQL = _participants_sql("month")
YEARLY_PARTICIPANTS_SQL = _participants_sql("year")
WEEKLY_PARTICIPANTS_SQL = _participants_sql("week")

AVAILABLE_PERIODS_SQL = sql.with_populations("""
SELECT grain, period FROM (
  SELECT DISTINCT 'month' AS grain, month AS period FROM explore
  UNION ALL SELECT DISTINCT 'year', year FROM explore
) t ORDER BY grain, period DESC
""")
