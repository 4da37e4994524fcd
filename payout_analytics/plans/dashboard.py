"""The whole dashboard for one selection of contests, participants and coins, written view by view."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame

from payout_analytics.operators import explore, participation, trends
from payout_analytics.operators import sql_fragments as sql
from payout_analytics.operators.populations import Populations
from payout_analytics.operators.saved_views import DEFAULT_N, MAX_N, MIN_N


@dataclass(frozen=True)
class Selection:
    """Filters of the dashboard.  Dates apply only if both are given, and an empty list filters nothing.

    ``handles`` are lower-case; the coin ``USD`` stands for none.  ``n`` is the length of top lists, from 5 to 100.
    """

    date_start: datetime.date | None = None
    date_end: datetime.date | None = None
    sponsors: tuple[str, ...] = ()
    handles: tuple[str, ...] = ()
    coins: tuple[str, ...] = ()
    n: int = DEFAULT_N


#: What was paid in stablecoins in 2023 and 2024.
STABLECOINS_2023_2024 = Selection(datetime.date(2023, 1, 1), datetime.date(2024, 12, 31), coins=("USDC", "DAI"))


def dashboard_views(totals: DataFrame, cells: DataFrame, n: int) -> dict[str, DataFrame]:
    """Every view of the page from a selection's totals (per contest, handle and coin) and cells."""
    spans = participation.handle_spans(cells)
    return {
        "explore_kpis": explore.explore_kpis(cells),
        "explore_top_handles": explore.explore_top_handles(cells, n),
        "top_contests": explore.top_contests(cells, n),
        "payout_table": explore.payout_table(cells),
        "count_maxima": explore.count_maxima(cells),
        "top_handles_in_month": explore.top_handles_in_period(cells, "month", n),
        "top_handles_in_year": explore.top_handles_in_period(cells, "year", n),
        "monthly_total": trends.period_total(totals, "month"),
        "yearly_total": trends.period_total(totals, "year"),
        "monthly_participants": trends.period_participants(totals, "month"),
        "yearly_participants": trends.period_participants(totals, "year"),
        "weekly_participants": trends.period_participants(totals, "week"),
        "participation_span": participation.participation_span(cells),
        "span_payout_histogram": participation.span_payout_histogram(spans),
        "span_payout_grid": participation.span_payout_grid(spans),
        "top_span_payout_combos": participation.top_span_payout_combos(spans),
    }


def write_dashboard(populations: Populations, selection: Selection, out_dir: str) -> dict[str, str]:
    """Write the selection's cells and every view of them under ``out_dir``; returns their paths.

    Findings are read once: the selection is stored as totals, and all views follow from these.  A
    selection that matches nothing gives empty views.
    """
    spark = populations.raw_findings.sparkSession
    totals_path, exact_path = f"{out_dir}/selection_totals", f"{out_dir}/selection_cells"
    totals = populations.explore_with(selection.date_start, selection.date_end, selection.sponsors, selection.handles, selection.coins)
    totals.write.mode("overwrite").parquet(totals_path)
    totals = spark.read.parquet(totals_path)
    explore.payout_cells_exact(totals).write.mode("overwrite").parquet(exact_path)
    cells = spark.read.parquet(exact_path)
    views = {"payout_cells": explore.published_cells(cells), **dashboard_views(totals, cells, min(max(selection.n, MIN_N), MAX_N))}
    paths = {name: f"{out_dir}/{name}" for name in views}
    for name, view in views.items():
        view.write.mode("overwrite").parquet(paths[name])
    return paths


# Expected cells of the 2023 and 2024 selection in DuckDB SQL over the raw export tables

SELECTION_DASHBOARD_SQL = sql.with_populations("""
SELECT contest, any_value(contest_title) AS contest_title, any_value(contest_sponsor) AS contest_sponsor, any_value(repo) AS contest_report_repo,
       any_value(contest_start) AS contest_start, handle, any_value(handle_norm) AS handle_norm, cast(sum(native) AS double) AS native_amount,
       cast(sum(usd) AS double) AS usd_amount, count(finding) AS total_reports, sum(high) AS high_all, sum(med_low) AS med_all, sum(gas) AS gas_all,
       list_sort(list(coin)) AS coins
FROM dated
WHERE contest_start BETWEEN '2023-01-01' AND '2024-12-31' AND coin IN ('USDC', 'DAI')
  AND contest_title IS NOT NULL AND contest_sponsor IS NOT NULL AND repo IS NOT NULL
GROUP BY contest, handle
""")
