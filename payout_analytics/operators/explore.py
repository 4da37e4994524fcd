"""Dashboard views over CELLS: one cell per contest and exact handle.

Every view takes an optional ``keys`` list.  With no keys it answers the
dashboard under its default filters; with ``keys=["request_id"]`` the same
code answers many saved selections at once, each group being one request.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payout_analytics.functions import clip_share, iso_week_label, month_label, share_denominator, year_label
from payout_analytics.operators import sql_fragments as sql
from payout_analytics.operators.populations import MEASURES
from payout_analytics.operators.ranking import top_n, top_n_per_group, with_shares_of_max

DEFAULT_TOP_N = 20
CONTEST_KEYS = ["contest", "contest_title", "contest_sponsor", "repo", "contest_start"]
CELL_COLUMNS = [
    "contest", "contest_title", "contest_sponsor", "contest_report_repo", "contest_start", "handle",
    "handle_norm", "native_amount", "usd_amount", "total_reports", "high_all", "med_all", "gas_all", "coins",
]


def _cell_measures() -> list[Column]:
    return [
        F.sum("native").alias("native_exact"),
        F.sum("usd").alias("usd_exact"),
        F.sum("reports").alias("total_reports"),
        F.sum("high").alias("high_all"),
        F.sum("med_low").alias("med_all"),
        F.sum("gas").alias("gas_all"),
    ]


def payout_cells_exact(rows: DataFrame, keys: list[str] | None = None, with_coins: bool = True) -> DataFrame:
    """Aggregate EXPLORE findings or totals to cells, keeping exact decimal sums (``usd_exact``, ``native_exact``).

    The contest attributes depend on the contest alone and ride along as
    grouping keys.  ``coins`` (every finding's coin, duplicates kept, sorted) is
    built from per-coin counts: only the handful of distinct coins of a cell
    are collected, then expanded with ``array_repeat``.  Totals have one row
    per coin already; findings are summed up to that first.
    """
    keys = list(keys or [])
    cell = keys + CONTEST_KEYS + ["handle"]
    if with_coins:
        per_coin = rows
        if "finding" in rows.columns:
            per_coin = rows.groupBy(*cell, "coin").agg(*[F.sum(m).alias(m) for m in MEASURES])
        grouped = per_coin.groupBy(*cell).agg(
            *_cell_measures(),
            F.array_sort(F.collect_list(F.struct("coin", F.col("rows").cast("int").alias("n")))).alias("coin_counts"),
        )
        grouped = grouped.withColumn(
            "coins", F.flatten(F.transform("coin_counts", lambda x: F.array_repeat(x["coin"], x["n"])))
        ).drop("coin_counts")
    else:
        grouped = rows.groupBy(*cell).agg(*_cell_measures())
    return grouped.withColumnRenamed("repo", "contest_report_repo").withColumns(
        {
            "handle_norm": F.lower("handle"),
            "month": month_label(F.col("contest_start")),
            "year": year_label(F.col("contest_start")),
            "week": iso_week_label(F.col("contest_start")),
        }
    )


def payout_cells(rows: DataFrame) -> DataFrame:
    """CELLS as published: one row per (contest, exact handle) with exact sums shown as doubles."""
    return published_cells(payout_cells_exact(rows))


def published_cells(cells: DataFrame) -> DataFrame:
    exact = {"native_amount": "native_exact", "usd_amount": "usd_exact"}
    return cells.select(*[F.col(exact[c]).cast("double").alias(c) if c in exact else c for c in CELL_COLUMNS])


def explore_kpis(cells: DataFrame) -> DataFrame:
    """Cells, distinct participants, distinct contests and total USD; zeros when empty."""
    return cells.agg(
        F.count(F.lit(1)).alias("cells"),
        F.countDistinct("handle_norm").alias("unique_handles"),
        F.countDistinct("contest").alias("contests"),
        F.coalesce(F.sum("usd_exact").cast("double"), F.lit(0.0)).alias("total_usd"),
    )


def count_maxima(cells: DataFrame) -> DataFrame:
    """Largest per-cell report and severity counts, with 0 (or no cells) read as 1."""

    def biggest(col: str) -> Column:
        return F.greatest(F.coalesce(F.max(col), F.lit(0)), F.lit(1)).cast("bigint")

    return cells.agg(
        biggest("total_reports").alias("max_reports"),
        biggest("high_all").alias("max_high"),
        biggest("med_all").alias("max_med"),
        biggest("gas_all").alias("max_gas"),
    )


def _share_within(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Share of the group maximum; used on top-n outputs, whose groups are at most n rows."""
    maximum = F.max(value).over(Window.partitionBy(*keys)) if keys else F.max(value).over(Window.partitionBy())
    return df.withColumn("share_pct", clip_share(F.col(value), share_denominator(maximum)))


def _ranked(df: DataFrame, keys: list[str], order: list[Column], n: int | Column) -> DataFrame:
    if keys or not isinstance(n, int):
        return top_n_per_group(df, keys, order, n)
    return top_n(df, order, n)


def explore_top_handles(cells: DataFrame, n: int | Column = DEFAULT_TOP_N, keys: list[str] | None = None) -> DataFrame:
    """Top n lower-cased handles by USD with the share of the leader."""
    keys = list(keys or [])
    per_handle = cells.groupBy(*keys, "handle_norm").agg(F.sum("usd_exact").cast("double").alias("usd_amount"))
    ranked = _ranked(per_handle, keys, [F.col("usd_amount").desc(), F.col("handle_norm")], n)
    return _share_within(ranked, "usd_amount", keys).select(*keys, "rank", "handle_norm", "usd_amount", "share_pct")


def contest_totals(cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact USD and distinct participants per contest."""
    return cells.groupBy(*keys or [], "contest", "contest_title", "contest_sponsor").agg(
        F.sum("usd_exact").alias("usd"), F.countDistinct("handle_norm").alias("unique_handles")
    )


def rank_contests(totals: DataFrame, n: int | Column = DEFAULT_TOP_N, keys: list[str] | None = None) -> DataFrame:
    """Top n of :func:`contest_totals` by USD, with the share of the top contest."""
    keys = list(keys or [])
    shown = totals.withColumn("total_payout_usd", F.col("usd").cast("double"))
    ranked = _ranked(shown, keys, [F.col("total_payout_usd").desc(), F.col("contest")], n)
    return _share_within(ranked, "total_payout_usd", keys).select(
        *keys, "rank", "contest", "contest_title", "contest_sponsor", "total_payout_usd", "unique_handles", "share_pct"
    )


def top_contests(cells: DataFrame, n: int | Column = DEFAULT_TOP_N, keys: list[str] | None = None) -> DataFrame:
    """Top n contests by USD with distinct participants and the share of the top contest."""
    return rank_contests(contest_totals(cells, keys), n, keys)


def top_handles_in_period(
    cells: DataFrame, period: str, n: int | Column = DEFAULT_TOP_N, keys: list[str] | None = None
) -> DataFrame:
    """For every period at once: its top n handles by USD, with the share of that period's leader."""
    keys = list(keys or [])
    per_handle = cells.groupBy(*keys, period, "handle_norm").agg(F.sum("usd_exact").cast("double").alias("usd_amount"))
    ranked = top_n_per_group(per_handle, keys + [period], [F.col("usd_amount").desc(), F.col("handle_norm")], n)
    return _share_within(ranked, "usd_amount", keys + [period]).select(
        *keys, period, "rank", "handle_norm", "usd_amount", "share_pct"
    )


def payout_details(
    cells: DataFrame, keys: list[str] | None = None, keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Every cell's detail row with the share of the largest cell payout, in no order.

    ``keep`` is that of :func:`with_shares_of_max`.
    """
    detail = cells.select(
        *keys or [], "contest", "contest_title", "contest_sponsor", "contest_start", "handle",
        F.col("usd_exact").cast("double").alias("usd_amount"), "total_reports", "high_all", "med_all", "gas_all",
    )
    return with_shares_of_max(detail, {"usd_amount": "share_pct"}, keys or None, keep)


def payout_table(cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every cell's detail row with the share of the largest cell payout; newest contests first."""
    return payout_details(cells, keys).orderBy(
        *keys or [], F.col("contest_start").desc(), F.col("usd_amount").desc(), F.col("contest"), F.col("handle")
    )


def facet_values(in_range: DataFrame) -> DataFrame:
    """Distinct non-empty sponsors, handles and coins offered as filters, sorted within each facet.

    One scan: each row is exploded into its three (facet, value) pairs and a
    single distinct aggregation (partial on the map side) removes repeats.
    """
    pairs = F.explode(
        F.array(
            F.struct(F.lit("sponsor").alias("facet"), F.col("contest_sponsor").alias("value")),
            F.struct(F.lit("handle").alias("facet"), F.col("handle_norm").alias("value")),
            F.struct(F.lit("coin").alias("facet"), F.col("coin").alias("value")),
        )
    ).alias("pair")
    exploded = in_range.select(pairs).select("pair.facet", "pair.value")
    return (
        exploded.filter(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
        .orderBy("facet", "value")
    )


# Expected results stated in DuckDB SQL over the raw export tables ------------

PAYOUT_CELLS_SQL = sql.with_populations("""
SELECT contest, contest_title, contest_sponsor, contest_report_repo, contest_start, handle, handle_norm,
       cast(native_amount AS double) AS native_amount, cast(usd_amount AS double) AS usd_amount,
       total_reports, cast(high_all AS bigint) AS high_all, cast(med_all AS bigint) AS med_all,
       cast(gas_all AS bigint) AS gas_all, coins
FROM cells
""")

EXPLORE_KPIS_SQL = sql.with_populations("""
SELECT count(*) AS cells, count(DISTINCT handle_norm) AS unique_handles, count(DISTINCT contest) AS contests,
       coalesce(cast(sum(usd_amount) AS double), 0.0) AS total_usd
FROM cells
""")

COUNT_MAXIMA_SQL = sql.with_populations("""
SELECT cast(greatest(coalesce(max(total_reports), 0), 1) AS bigint) AS max_reports,
       cast(greatest(coalesce(max(high_all), 0), 1) AS bigint) AS max_high,
       cast(greatest(coalesce(max(med_all), 0), 1) AS bigint) AS max_med,
       cast(greatest(coalesce(max(gas_all), 0), 1) AS bigint) AS max_gas
FROM cells
""")

EXPLORE_TOP_HANDLES_SQL = sql.with_populations(f"""
, per_handle AS (SELECT handle_norm, cast(sum(usd_amount) AS double) AS usd_amount FROM cells GROUP BY handle_norm),
kept AS (SELECT * FROM per_handle ORDER BY usd_amount DESC, handle_norm LIMIT {DEFAULT_TOP_N})
SELECT cast(row_number() OVER (ORDER BY usd_amount DESC, handle_norm) AS integer) AS rank, handle_norm, usd_amount,
       {sql.share('usd_amount', '(SELECT max(usd_amount) FROM kept)')} AS share_pct
FROM kept ORDER BY rank
""")

TOP_CONTESTS_SQL = sql.with_populations(f"""
, per_contest AS (
  SELECT contest, contest_title, contest_sponsor, cast(sum(usd_amount) AS double) AS total_payout_usd,
         count(DISTINCT handle_norm) AS unique_handles
  FROM cells GROUP BY contest, contest_title, contest_sponsor),
kept AS (SELECT * FROM per_contest ORDER BY total_payout_usd DESC, contest LIMIT {DEFAULT_TOP_N})
SELECT cast(row_number() OVER (ORDER BY total_payout_usd DESC, contest) AS integer) AS rank, contest, contest_title,
       contest_sponsor, total_payout_usd, unique_handles,
       {sql.share('total_payout_usd', '(SELECT max(total_payout_usd) FROM kept)')} AS share_pct
FROM kept ORDER BY rank
""")


def _period_top_sql(period: str, fmt: str) -> str:
    return sql.with_populations(f"""
, per_handle AS (
  SELECT strftime(contest_start, '{fmt}') AS {period}, handle_norm, cast(sum(usd_amount) AS double) AS usd_amount
  FROM cells GROUP BY 1, 2),
ranked AS (
  SELECT *, cast(row_number() OVER (PARTITION BY {period} ORDER BY usd_amount DESC, handle_norm) AS integer) AS rank
  FROM per_handle)
SELECT {period}, rank, handle_norm, usd_amount,
       {sql.share('usd_amount', f'max(usd_amount) OVER (PARTITION BY {period})')} AS share_pct
FROM ranked WHERE rank <= {DEFAULT_TOP_N}
""")


TOP_HANDLES_IN_MONTH_SQL = _period_top_sql("month", "%Y-%m")
TOP_HANDLES_IN_YEAR_SQL = _period_top_sql("year", "%Y")

PAYOUT_TABLE_SQL = sql.with_populations(f"""
SELECT contest, contest_title, contest_sponsor, contest_start, handle, cast(usd_amount AS double) AS usd_amount,
       total_reports, cast(high_all AS bigint) AS high_all, cast(med_all AS bigint) AS med_all,
       cast(gas_all AS bigint) AS gas_all,
       {sql.share('usd_amount', '(SELECT max(usd_amount) FROM cells)')} AS share_pct
FROM cells ORDER BY contest_start DESC, usd_amount DESC, contest, handle
""")

FACET_VALUES_SQL = sql.with_populations("""
SELECT DISTINCT facet, value FROM (
  SELECT 'sponsor' AS facet, contest_sponsor AS value FROM in_range
  UNION ALL SELECT 'handle', handle_norm FROM in_range
  UNION ALL SELECT 'coin', coin FROM in_range
) t WHERE value IS NOT NULL AND value <> '' ORDER BY facet, value
""")
