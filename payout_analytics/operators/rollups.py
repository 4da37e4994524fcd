"""Stored rollups over ELIGIBLE findings and the checks and lookups built on them.

Aggregation runs before the dimension is joined back (the join then touches
one row per group, not per finding), and money stays an exact decimal until
the output boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payout_analytics.functions import normalize_handle, round_cents
from payout_analytics.operators import sql_fragments as sql
from payout_analytics.operators.populations import usd_or_zero

OFFICIAL_TIMEFRAME = "all_time_official"
DEFAULT_LOOKUP_HANDLE = "SentryBot-9"
LOOKUP_LIMIT = 50

CONTEST_RESULTS_COLUMNS = [
    "contest", "contest_report_repo", "contest_sponsor", "contest_desc", "start_date", "end_date",
    "prize_pool_usd", "handle", "handle_norm", "prize_money_usd", "total_reports", "high_all",
    "high_solo", "med_all", "med_solo", "gas_all",
]
LEADERBOARD_COLUMNS = [
    "handle", "handle_norm", "timeframe", "period_start", "period_end", "prize_money_usd",
    "total_reports", "high_all", "high_solo", "med_all", "med_solo", "gas_all",
]


def _report_measures() -> list[F.Column]:
    return [
        F.round(F.sum("usd"), 2).alias("prize_exact"),
        F.sum("rows").alias("total_reports"),
        F.sum("high").alias("high_all"),
        F.sum("med_low").alias("med_all"),
        F.sum("gas").alias("gas_all"),
    ]


def attach_contest_meta(per_cell: DataFrame, dimension: DataFrame) -> DataFrame:
    """Decorate (contest, handle) totals with contest metadata; keeps ``prize_exact``.

    ``per_cell`` has contest, handle, prize_exact (decimal, cents),
    total_reports, high_all, med_all and gas_all.  The lookup runs after
    aggregation, so the join sees one row per cell.
    """
    meta = dimension.select(
        F.col("contestid").alias("contest"),
        F.col("repo_slug").alias("contest_report_repo"),
        F.col("sponsor").alias("contest_sponsor"),
        F.col("title").alias("contest_desc"),
        "start_date",
        "end_date",
        F.col("pool_usd").alias("prize_pool_usd"),
    )
    return per_cell.join(meta, "contest", "inner").select(
        "contest",
        "contest_report_repo",
        "contest_sponsor",
        "contest_desc",
        "start_date",
        "end_date",
        "prize_pool_usd",
        "handle",
        normalize_handle(F.col("handle")).alias("handle_norm"),
        F.col("prize_exact").cast("double").alias("prize_money_usd"),
        "total_reports",
        "high_all",
        F.lit(0).cast("bigint").alias("high_solo"),
        "med_all",
        F.lit(0).cast("bigint").alias("med_solo"),
        "gas_all",
        "prize_exact",
    )


def contest_results_exact(eligible: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per (contest, exact handle) over ELIGIBLE, decorated with contest metadata.

    Findings of other contests may be among ``eligible`` if ``dimension`` holds eligible contests only: they drop
    when it is joined.  Findings are then summed up once and joined once, after the sums, so no task has to hold
    sums and sorted rows of several steps at a time.
    Keeps ``prize_exact`` (the decimal rounded to cents) beside the output
    columns so that re-aggregations stay exact.
    """
    return attach_contest_meta(eligible.groupBy("contest", "handle").agg(*_report_measures()), dimension)


def contest_results(eligible: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per (contest, exact handle): prize rounded to cents, reports and severity counts."""
    return contest_results_exact(eligible, dimension).select(*CONTEST_RESULTS_COLUMNS)


def leaderboard_snapshot_exact(eligible: DataFrame) -> DataFrame:
    """Per exact handle over ELIGIBLE, rounded once from the exact total; keeps ``prize_exact``."""
    return eligible.groupBy("handle").agg(*_report_measures()).select(
        "handle",
        normalize_handle(F.col("handle")).alias("handle_norm"),
        F.lit(OFFICIAL_TIMEFRAME).alias("timeframe"),
        F.lit(None).cast("string").alias("period_start"),
        F.lit(None).cast("string").alias("period_end"),
        F.col("prize_exact").cast("double").alias("prize_money_usd"),
        "total_reports",
        "high_all",
        F.lit(0).cast("bigint").alias("high_solo"),
        "med_all",
        F.lit(0).cast("bigint").alias("med_solo"),
        "gas_all",
        "prize_exact",
    )


def leaderboard_snapshot(eligible: DataFrame) -> DataFrame:
    """The all-time leaderboard per exact handle, stamped with the official timeframe."""
    return leaderboard_snapshot_exact(eligible).select(*LEADERBOARD_COLUMNS)


def _cents_exact(df: DataFrame) -> F.Column:
    if "prize_exact" in df.columns:
        return F.col("prize_exact")
    return F.col("prize_money_usd").cast("decimal(18,2)")


def handle_totals(results: DataFrame) -> DataFrame:
    """All-time earnings per lower-cased handle, re-summed from per-contest results (exact in cents)."""
    return (
        results.groupBy("handle_norm")
        .agg(F.sum(_cents_exact(results)).cast("double").alias("total_usd"))
        .orderBy(F.col("total_usd").desc(), "handle_norm")
    )


def results_by_recency(results: DataFrame) -> DataFrame:
    """Stored results, newest contests first, then largest prizes first."""
    return results.orderBy(
        F.col("start_date").desc_nulls_last(),
        F.col("prize_money_usd").desc(),
        F.col("contest_sponsor"),
        F.col("handle"),
    ).select("contest_sponsor", "handle", "prize_money_usd")


def leaderboard_reconciliation(leaderboard: DataFrame, results: DataFrame) -> DataFrame:
    """Per handle_norm: leaderboard sum, contest-results sum and their gap (rounding only)."""
    board = leaderboard.groupBy("handle_norm").agg(F.sum(_cents_exact(leaderboard)).alias("board"))
    per_contest = results.groupBy("handle_norm").agg(F.sum(_cents_exact(results)).alias("summed"))
    zero = F.lit(0).cast("decimal(28,2)")
    both = board.join(per_contest, "handle_norm", "full_outer")
    board_usd = F.coalesce("board", zero)
    results_usd = F.coalesce("summed", zero)
    return both.select(
        "handle_norm",
        board_usd.cast("double").alias("leaderboard_usd"),
        results_usd.cast("double").alias("results_usd"),
        (board_usd - results_usd).cast("double").alias("diff_usd"),
    )


def contest_standings(measured: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every participant of every contest, ranked by payout within the contest.

    Findings are summed up per (contest, handle_norm) first, so the join and the per-contest window see one row
    per participant, never one row per finding, and contests are looked up by hash, which needs no sorted rows.
    """
    per_participant = measured.groupBy("contest", normalize_handle(F.col("handle")).alias("handle_norm")).agg(
        F.sum("usd").alias("usd_exact"),
        F.sum("rows").alias("findings"),
        F.sum("high").alias("high"),
        F.sum("med_low").alias("med_low"),
        F.sum("gas").alias("gas"),
    )
    contests = dimension.select(
        F.col("contestid").alias("contest"), F.col("title").alias("contest_title"), F.col("sponsor").alias("contest_sponsor")
    )
    per_cell = per_participant.join(contests.hint("shuffle_hash"), "contest")
    window = Window.partitionBy("contest").orderBy(F.col("usd_exact").desc(), F.col("handle_norm"))
    return per_cell.select(
        "contest",
        "contest_title",
        "contest_sponsor",
        "handle_norm",
        round_cents(F.col("usd_exact")).alias("usd"),
        "findings",
        "high",
        "med_low",
        "gas",
        F.row_number().over(window).alias("standing"),
    )


def _per_contest_totals(findings: DataFrame) -> DataFrame:
    per_handle = findings.groupBy("contest", normalize_handle(F.col("handle")).alias("handle_norm")).agg(
        F.sum(usd_or_zero()).alias("usd"), F.count(F.lit(1)).alias("rows")
    )
    return per_handle.groupBy("contest").agg(
        F.sum("usd").alias("usd_exact"), F.sum("rows").alias("findings"), F.count(F.lit(1)).alias("handles")
    )


def contest_pool_payout(findings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per contest: advertised pool beside the USD awarded, findings and participants.

    Findings are aggregated per contest before the join, so the join sees one
    row per contest; contests without findings get zeros.
    """
    totals = _per_contest_totals(findings).withColumnRenamed("contest", "contestid")
    paid = F.coalesce(round_cents(F.col("usd_exact")), F.lit(0.0))
    return dimension.select("contestid", "pool_usd").join(totals, "contestid", "left").select(
        "contestid",
        "pool_usd",
        paid.alias("paid_usd"),
        F.coalesce("findings", F.lit(0).cast("bigint")).alias("findings"),
        F.coalesce("handles", F.lit(0).cast("bigint")).alias("handles"),
        F.when((F.col("pool_usd").isNotNull()) & (F.col("pool_usd") != 0), paid / F.col("pool_usd") * 100.0).alias(
            "paid_pct"
        ),
    )


def orphan_contests(findings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Contest ids that findings name but the contests export lacks, with rows, handles and payout."""
    totals = _per_contest_totals(findings)
    known = dimension.select(F.col("contestid").alias("contest"))
    return totals.join(known, "contest", "left_anti").select(
        "contest", "findings", "handles", round_cents(F.col("usd_exact")).alias("usd")
    )


def handle_findings(findings: DataFrame, dimension: DataFrame, handle: str = DEFAULT_LOOKUP_HANDLE,
                    limit: int = LOOKUP_LIMIT) -> DataFrame:
    """One handle's findings (exact match) with contest title and sponsor, orphans included.

    Ordered by every output column (nulls first) and cut to ``limit`` rows;
    the filter is pushed into the scan and the cut is a per-partition top-k.
    """
    contests = dimension.select(F.col("contestid").alias("contest"), "title", "sponsor")
    rows = findings.filter(F.col("handle") == handle).join(contests, "contest", "left")
    columns = [
        "contest", "handle", "finding", "risk", "score", "pie", "split", "slice", "award", "award_coin",
        "award_usd", "title", "sponsor",
    ]
    return rows.select(*columns).orderBy(*[F.col(c).asc_nulls_first() for c in columns]).limit(limit)


def handle_spellings(findings: DataFrame) -> DataFrame:
    """Lower-cased handles seen under more than one exact spelling.

    ``collect_set`` keeps only distinct spellings in each partial aggregate,
    so even a handle with a large share of all rows carries a tiny buffer.
    """
    per_name = findings.groupBy(normalize_handle(F.col("handle")).alias("handle_norm")).agg(
        F.array_sort(F.collect_set("handle")).alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("contest", "handle")).alias("first_cell"),
    )
    return per_name.filter(F.size("spellings") > 1).select(
        "handle_norm",
        "spellings",
        F.size("spellings").cast("bigint").alias("n_spellings"),
        "rows",
        F.col("first_cell.handle").alias("display_handle"),
    )


# Expected results stated in DuckDB SQL over the raw export tables ------------

CONTEST_RESULTS_SQL = sql.with_populations("""
SELECT contest, contest_report_repo, contest_sponsor, contest_desc, start_date, end_date, prize_pool_usd,
       handle, handle_norm, cast(prize_exact AS double) AS prize_money_usd, total_reports,
       cast(high_all AS bigint) AS high_all, cast(0 AS bigint) AS high_solo, cast(med_all AS bigint) AS med_all,
       cast(0 AS bigint) AS med_solo, cast(gas_all AS bigint) AS gas_all
FROM contest_results
""")

LEADERBOARD_SNAPSHOT_SQL = sql.with_populations(f"""
SELECT handle, handle_norm, '{OFFICIAL_TIMEFRAME}' AS timeframe, cast(NULL AS varchar) AS period_start,
       cast(NULL AS varchar) AS period_end, cast(prize_exact AS double) AS prize_money_usd, total_reports,
       cast(high_all AS bigint) AS high_all, cast(0 AS bigint) AS high_solo, cast(med_all AS bigint) AS med_all,
       cast(0 AS bigint) AS med_solo, cast(gas_all AS bigint) AS gas_all
FROM leaderboard
""")

HANDLE_TOTALS_SQL = sql.with_populations("""
SELECT handle_norm, cast(sum(prize_exact) AS double) AS total_usd
FROM contest_results GROUP BY handle_norm ORDER BY total_usd DESC, handle_norm
""")

RESULTS_BY_RECENCY_SQL = sql.with_populations("""
SELECT contest_sponsor, handle, cast(prize_exact AS double) AS prize_money_usd
FROM contest_results ORDER BY start_date DESC NULLS LAST, prize_exact DESC, contest_sponsor NULLS FIRST, handle
""")

LEADERBOARD_RECONCILIATION_SQL = sql.with_populations("""
, b AS (SELECT handle_norm, sum(prize_exact) AS s FROM leaderboard GROUP BY handle_norm),
r AS (SELECT handle_norm, sum(prize_exact) AS s FROM contest_results GROUP BY handle_norm)
SELECT coalesce(b.handle_norm, r.handle_norm) AS handle_norm, cast(coalesce(b.s, 0) AS double) AS leaderboard_usd,
       cast(coalesce(r.s, 0) AS double) AS results_usd, cast(coalesce(b.s, 0) - coalesce(r.s, 0) AS double) AS diff_usd
FROM b FULL OUTER JOIN r ON b.handle_norm = r.handle_norm
""")

CONTEST_STANDINGS_SQL = sql.with_populations(f"""
SELECT contest, contest_title, contest_sponsor, handle_norm, {sql.cents('u')} AS usd, findings,
       high, med_low, gas,
       cast(row_number() OVER (PARTITION BY contest ORDER BY u DESC, handle_norm) AS integer) AS standing
FROM (
  SELECT contest, any_value(contest_title) AS contest_title, any_value(contest_sponsor) AS contest_sponsor,
         handle_norm, sum(usd) AS u, count(*) AS findings, cast(sum(high) AS bigint) AS high,
         cast(sum(med_low) AS bigint) AS med_low, cast(sum(gas) AS bigint) AS gas
  FROM joined GROUP BY contest, handle_norm
) t
""")

_PER_CONTEST = f"""
, per_contest AS (
  SELECT contest, sum(coalesce(award_usd, 0)) AS u, count(*) AS findings,
         count(DISTINCT {sql.lower_unicode('handle')}) AS handles
  FROM all_findings GROUP BY contest
)
"""

CONTEST_POOL_PAYOUT_SQL = sql.with_populations(_PER_CONTEST + f"""
SELECT d.contestid, d.pool_usd, coalesce({sql.cents('p.u')}, 0.0) AS paid_usd,
       coalesce(p.findings, 0) AS findings, coalesce(p.handles, 0) AS handles,
       CASE WHEN d.pool_usd IS NOT NULL AND d.pool_usd <> 0
            THEN coalesce({sql.cents('p.u')}, 0.0) / d.pool_usd * 100.0 END AS paid_pct
FROM dim d LEFT JOIN per_contest p ON d.contestid = p.contest
""")

ORPHAN_CONTESTS_SQL = sql.with_populations(_PER_CONTEST + f"""
SELECT contest, findings, handles, {sql.cents('u')} AS usd
FROM per_contest WHERE contest NOT IN (SELECT contestid FROM dim)
""")

HANDLE_FINDINGS_SQL = sql.with_populations(f"""
SELECT a.contest, a.handle, a.finding, a.risk, a.score, a.pie, a.split, a.slice, a.award, a.award_coin,
       a.award_usd, d.title, d.sponsor
FROM all_findings a LEFT JOIN dim d ON a.contest = d.contestid
WHERE a.handle = '{DEFAULT_LOOKUP_HANDLE}'
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST, 6 NULLS FIRST,
         7 NULLS FIRST, 8 NULLS FIRST, 9 NULLS FIRST, 10 NULLS FIRST, 11 NULLS FIRST, 12 NULLS FIRST,
         13 NULLS FIRST
LIMIT {LOOKUP_LIMIT}
""")

HANDLE_SPELLINGS_SQL = sql.with_populations(f"""
SELECT handle_norm, list_sort(list(DISTINCT handle)) AS spellings, count(DISTINCT handle) AS n_spellings,
       count(*) AS rows, arg_min(handle, contest || chr(0) || handle) AS display_handle
FROM (SELECT {sql.lower_unicode('handle')} AS handle_norm, handle, contest FROM all_findings) t
GROUP BY handle_norm HAVING count(DISTINCT handle) > 1
""")
