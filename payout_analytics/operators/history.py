"""How participants start and lead, and how sponsors, chain families (leagues) and years compare, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payout_analytics.functions import normalize_handle, round_cents
from payout_analytics.operators import sql_fragments as sql
from payout_analytics.operators.populations import contest_dimension, unique_contests, usd_or_zero
from payout_analytics.operators.ranking import top_n_per_group
from payout_analytics.operators.rollups import contest_pool_payout

UNKNOWN = "Unknown"
HISTORY_TOP_N = 25


def league_breakdown(findings: DataFrame, contests: DataFrame) -> DataFrame:
    """Payout, findings and participants per league of the contest; findings of unknown contests drop.

    Findings are summed up per contest and participant before contests are joined, so a
    contest with very many findings doesn't meet in one task.
    """
    leagues = unique_contests(contest_dimension(contests, extra=("league",)))
    league = F.coalesce("league", F.lit(UNKNOWN)).alias("league")
    per_contest = findings.groupBy("contest", normalize_handle(F.col("handle")).alias("handle_norm")).agg(
        F.sum(usd_or_zero()).alias("usd"), F.count(F.lit(1)).alias("rows")
    )
    joined = per_contest.join(leagues.select(F.col("contestid").alias("contest"), league), "contest")
    per_handle = joined.groupBy("league", "handle_norm").agg(F.sum("usd").alias("usd"), F.sum("rows").alias("rows"))
    return per_handle.groupBy("league").agg(
        round_cents(F.sum("usd")).alias("payout_usd"),
        F.sum("rows").cast("bigint").alias("findings_count"),
        F.count(F.lit(1)).alias("unique_handles"),
    )


def handle_first_contest(dated: DataFrame) -> DataFrame:
    """Per participant: the first contest, the first one that paid, and the calendar months between them.

    Findings are summed up per contest and participant first; totals may be so already.
    """
    per_contest = dated
    if "finding" in dated.columns:
        per_contest = dated.groupBy("handle_norm", "contest", "contest_start").agg(F.sum("usd").alias("usd"))
    place = F.struct("contest_start", "contest")
    firsts = per_contest.groupBy("handle_norm").agg(
        F.min(place).alias("first"), F.min(F.when(F.col("usd") > 0, place)).alias("paid")
    )
    months = lambda column: F.year(column) * 12 + F.month(column)
    return firsts.select(
        "handle_norm",
        F.col("first.contest").alias("first_contest"),
        F.col("first.contest_start").alias("first_start"),
        F.col("paid.contest").alias("first_paid_contest"),
        F.col("paid.contest_start").alias("first_paid_start"),
        (months("paid.contest_start") - months("first.contest_start")).cast("int").alias("months_to_payout"),
    )


def contest_pool_coverage(findings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per contest with a pool and a start: pool and payout, and the sponsor's running totals of both."""
    started = dimension.filter(F.col("start_ts").isNotNull()).select(
        "contestid", F.coalesce("sponsor", F.lit(UNKNOWN)).alias("sponsor"), F.col("start_ts").alias("contest_start")
    )
    pools = contest_pool_payout(findings, dimension).filter(F.col("pool_usd") > 0).join(started, "contestid")
    so_far = Window.partitionBy("sponsor").orderBy("contest_start", "contestid").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda column: F.sum(F.col(column).try_cast("decimal(38,6)")).over(so_far).cast("double")
    totals = pools.withColumns({"sponsor_pool_usd": running("pool_usd"), "sponsor_paid_usd": running("paid_usd")})
    return totals.select(
        "sponsor", "contestid", "contest_start", F.col("pool_usd").cast("double").alias("pool_usd"), "paid_usd", "findings", "paid_pct",
        "sponsor_pool_usd", "sponsor_paid_usd", (F.col("sponsor_paid_usd") / F.col("sponsor_pool_usd") * 100.0).alias("sponsor_paid_pct"),
    )


def sponsor_trend(dated: DataFrame) -> DataFrame:
    """Per sponsor and year: contests, participants, findings, payout and the share of high findings."""
    sponsor = F.coalesce("contest_sponsor", F.lit(UNKNOWN)).alias("sponsor")
    totals = dated.groupBy(sponsor, "year").agg(
        F.countDistinct("contest").alias("contests"),
        F.countDistinct("handle_norm").alias("unique_handles"),
        F.sum("rows").cast("bigint").alias("findings_count"),
        round_cents(F.sum("usd")).alias("payout_usd"),
        F.sum("high").cast("bigint").alias("high_count"),
    )
    return totals.withColumn("high_ratio_pct", F.col("high_count") / F.col("findings_count") * 100.0).withColumn(
        "usd_per_high", F.col("payout_usd") / F.nullif("high_count", F.lit(0).cast("bigint"))
    )


def same_period_trend(dated: DataFrame) -> DataFrame:
    """Every year up to the calendar day of the latest contest start, with the growth over the year before."""
    latest = dated.agg(F.date_format(F.max("contest_start"), "MM-dd").alias("through"))
    counted = dated.crossJoin(F.broadcast(latest)).filter(F.date_format("contest_start", "MM-dd") <= F.col("through"))
    per_year = counted.groupBy("year", "through").agg(
        round_cents(F.sum("usd")).alias("payout_usd"), F.sum("rows").cast("bigint").alias("findings_count"), F.countDistinct("handle_norm").alias("unique_handles")
    )
    before = per_year.select((F.col("year").cast("int") + 1).alias("next"), F.col("payout_usd").alias("before"))
    growth = F.when(F.col("before") > 0, (F.col("payout_usd") - F.col("before")) / F.col("before") * 100.0)
    return per_year.join(before, F.col("year").cast("int") == F.col("next"), "left").select(*per_year.columns, growth.alias("payout_growth_pct"))


def leaderboard_history(dated: DataFrame, n: int = HISTORY_TOP_N) -> DataFrame:
    """The all-time leaderboard's first ``n`` as they stood after each month, with their rank the month before.

    A total holds from the month that changed it to the participant's next one.  It is repeated for the months
    between inside a task, which keeps only each month's first ``n`` before anything is shuffled.
    """
    monthly = dated.groupBy("handle_norm", "month").agg(F.sum("usd").alias("usd"))
    months = dated.select("month").distinct().agg(F.array_sort(F.collect_list("month")).alias("months"))  # one entry per calendar month
    own = Window.partitionBy("handle_norm").orderBy("month")
    totals = monthly.select("handle_norm", "month", round_cents(F.sum("usd").over(own)).alias("payout_usd"), F.lead("month").over(own).alias("next")).crossJoin(F.broadcast(months))
    at = lambda month: F.array_position("months", month).cast("int")
    last = F.when(F.col("next").isNull(), F.size("months")).otherwise(at(F.col("next")) - 1)
    standing = totals.select("handle_norm", "payout_usd", "months", F.explode(F.sequence(at(F.col("month")), last)).alias("at"))
    first = top_n_per_group(standing.select("at", "handle_norm", "payout_usd"), ["at"], [F.desc("payout_usd"), F.col("handle_norm")], n)
    before = first.select((F.col("at") + 1).alias("at"), "handle_norm", F.col("rank").alias("previous_rank"))
    named = first.join(before, ["at", "handle_norm"], "left").crossJoin(F.broadcast(months))
    return named.select(F.element_at("months", F.col("at")).alias("month"), "rank", "handle_norm", "payout_usd", "previous_rank")


# Expected results stated in DuckDB SQL over the raw export tables ------------

SPONSOR_TREND_SQL = sql.with_populations(f"""
SELECT coalesce(contest_sponsor, '{UNKNOWN}') AS sponsor, year, count(DISTINCT contest) AS contests, count(DISTINCT handle_norm) AS unique_handles,
       count(*) AS findings_count, {sql.cents('sum(usd)')} AS payout_usd, sum(high) AS high_count, sum(high) / count(*) * 100 AS high_ratio_pct,
       {sql.cents('sum(usd)')} / nullif(sum(high), 0) AS usd_per_high
FROM dated GROUP BY 1, 2
""")

SAME_PERIOD_TREND_SQL = sql.with_populations(f"""
, latest AS (SELECT strftime(max(contest_start), '%m-%d') AS through FROM dated)
, years AS (
  SELECT year, through, {sql.cents('sum(usd)')} AS payout_usd, count(*) AS findings_count, count(DISTINCT handle_norm) AS unique_handles
  FROM dated, latest WHERE strftime(contest_start, '%m-%d') <= through GROUP BY year, through)
SELECT y.*, CASE WHEN b.payout_usd > 0 THEN (y.payout_usd - b.payout_usd) / b.payout_usd * 100 END AS payout_growth_pct
FROM years y LEFT JOIN years b ON cast(b.year AS integer) + 1 = cast(y.year AS integer)
""")

LEADERBOARD_HISTORY_SQL = sql.with_populations(f"""
, months AS (SELECT month, row_number() OVER (ORDER BY month) AS at FROM (SELECT DISTINCT month FROM dated) t)
, standings AS (
  SELECT m.month, m.at, handle_norm, {sql.cents('sum(usd)')} AS payout_usd FROM months m JOIN dated d ON d.month <= m.month GROUP BY 1, 2, 3)
, ranked AS (
  SELECT *, cast(row_number() OVER (PARTITION BY month ORDER BY payout_usd DESC, handle_norm) AS integer) AS rank FROM standings
  QUALIFY rank <= {HISTORY_TOP_N})
SELECT r.month, r.rank, r.handle_norm, r.payout_usd, b.rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.at + 1 = r.at AND b.handle_norm = r.handle_norm
""")
