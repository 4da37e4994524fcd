"""Ready-to-run jobs over a folder of export tables.

Each function takes a session and the folder holding ``contest_rows``,
``finding_rows``, ``export_files`` and ``view_requests`` (one Parquet dataset
each) and returns the job's result as a lazy DataFrame; jobs with side
outputs write them first, under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_analytics.operators import (
    approx,
    cleaning,
    community,
    explore,
    history,
    issues,
    participation,
    populations,
    report,
    rollups,
    saved_views,
    trends,
    unparsed,
)
from payout_analytics.operators.populations import (
    DATED_COLUMNS,
    DIMENSION_COLUMNS,
    ELIGIBLE_COLUMNS,
    ENRICHED_COLUMNS,
    EXPLORE_COLUMNS,
    Populations,
)
from payout_analytics.plans import changes, dashboard, income, sync
from payout_analytics.plans import report as report_plan
from payout_analytics.session import job_dir, run_dir, shared_dir, stored_rows
from payout_analytics.sources import csv_export, snapshot, tables
from payout_analytics.streaming import common as stream_common
from payout_analytics.streaming import contest_board as stream_board
from payout_analytics.streaming import incremental_results as stream_results
from payout_analytics.streaming import leaderboard as stream_leaderboard
from payout_analytics.streaming import monthly_payout as stream_monthly


def _measured(spark: SparkSession, folder: str) -> DataFrame:
    return populations.finding_measures(cleaning.clean_findings(tables.finding_rows(spark, folder)))


def _pops(spark: SparkSession, folder: str, **kwargs) -> Populations:
    return Populations.from_tables(spark, folder, **kwargs)


# Cleaning and populations -------------------------------------------------


def clean_findings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_findings(tables.finding_rows(spark, folder))


def clean_contests(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_contests(tables.contest_rows(spark, folder))


def duplicate_contest_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_contest_ids(tables.contest_rows(spark, folder))


def contest_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _pops(spark, folder).parsed_contests.select(*DIMENSION_COLUMNS)


def enriched_findings(spark: SparkSession, folder: str) -> DataFrame:
    return _pops(spark, folder).joined.select(*ENRICHED_COLUMNS)


def dated_findings(spark: SparkSession, folder: str) -> DataFrame:
    return _pops(spark, folder).dated.select(*DATED_COLUMNS)


def eligible_findings(spark: SparkSession, folder: str) -> DataFrame:
    return _pops(spark, folder).eligible.select(*ELIGIBLE_COLUMNS)


def explore_population(spark: SparkSession, folder: str) -> DataFrame:
    return _pops(spark, folder).explore.select(*EXPLORE_COLUMNS)


# Report sections ------------------------------------------------------------


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    p = _pops(spark, folder)
    return report.dataset_overview(_measured(spark, folder), p.contests)


def time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    p = _pops(spark, folder)
    return report.time_coverage(p.findings, p.dimension)


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return report.yearly_trend(_pops(spark, folder).dated_participants)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return report.monthly_trend(_pops(spark, folder).dated_participants)


def top_handles(spark: SparkSession, folder: str) -> DataFrame:
    return report.top_handles(_measured(spark, folder))


def top_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    return report.top_sponsors(_pops(spark, folder).joined_totals)


def top_spans(spark: SparkSession, folder: str) -> DataFrame:
    return report.top_spans(_pops(spark, folder).dated_participants)


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return report.severity_distribution(_measured(spark, folder))


def payout_concentration(spark: SparkSession, folder: str) -> DataFrame:
    measured = _measured(spark, folder)
    leaders = report.top_handles(measured, max(report.CONCENTRATION_KS))
    return report.payout_concentration(leaders, report.total_payout(measured))


def top_handles_display(spark: SparkSession, folder: str) -> DataFrame:
    return report.top_handles_display(report.top_handles(_measured(spark, folder)))


def report_display(spark: SparkSession, folder: str) -> DataFrame:
    """The report's tables as text; findings are summed up and stored once for all of them."""
    p = _pops(spark, folder)
    shared_dir(spark)
    totals = p.totals.checkpoint()
    return report.report_display(totals, populations.with_contests(totals, p.dimension))


def rejected_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows without contest or handle apart from the cleaned rows; return the quarantine."""
    from payout_analytics.plans.quarantine import quarantine_findings

    paths = quarantine_findings(tables.finding_rows(spark, folder), run_dir(spark, "quarantine"))
    return spark.read.parquet(paths["rejected"])


def population_counts(spark: SparkSession, folder: str) -> DataFrame:
    p = _pops(spark, folder)
    return populations.population_counts(p.raw_findings, p.dimension, p.min_year)


# Rollups and lookups --------------------------------------------------------


def contest_results(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.contest_results(_measured(spark, folder), _pops(spark, folder).eligible_contests)


def leaderboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.leaderboard_snapshot(_pops(spark, folder).eligible_totals)


def handle_totals(spark: SparkSession, folder: str) -> DataFrame:
    eligible_contests = _pops(spark, folder).eligible_contests
    return rollups.handle_totals(rollups.contest_results_exact(_measured(spark, folder), eligible_contests))


def results_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.results_by_recency(contest_results(spark, folder))


def leaderboard_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    p = _pops(spark, folder)
    return rollups.leaderboard_reconciliation(
        rollups.leaderboard_snapshot_exact(p.eligible_totals),
        rollups.contest_results_exact(_measured(spark, folder), p.eligible_contests),
    )


def contest_standings(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.contest_standings(_measured(spark, folder), _pops(spark, folder).dimension)


def contest_pool_payout(spark: SparkSession, folder: str) -> DataFrame:
    p = _pops(spark, folder)
    return rollups.contest_pool_payout(p.findings, p.dimension)


def orphan_contests(spark: SparkSession, folder: str) -> DataFrame:
    p = _pops(spark, folder)
    return rollups.orphan_contests(p.findings, p.dimension)


def handle_findings(spark: SparkSession, folder: str) -> DataFrame:
    p = _pops(spark, folder)
    return rollups.handle_findings(p.findings, p.dimension)


def handle_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.handle_spellings(cleaning.clean_findings(tables.finding_rows(spark, folder)))


# Dashboard views under default filters -------------------------------------


def _cells(spark: SparkSession, folder: str, with_coins: bool = False) -> DataFrame:
    return explore.payout_cells_exact(_pops(spark, folder).explore_totals, with_coins=with_coins)


def payout_cells(spark: SparkSession, folder: str) -> DataFrame:
    return explore.payout_cells(_pops(spark, folder).explore_totals)


def explore_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return explore.explore_kpis(_cells(spark, folder))


def count_maxima(spark: SparkSession, folder: str) -> DataFrame:
    return explore.count_maxima(_cells(spark, folder))


def explore_top_handles(spark: SparkSession, folder: str) -> DataFrame:
    return explore.explore_top_handles(_cells(spark, folder))


def top_contests(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_contests(_cells(spark, folder))


def top_handles_in_month(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_handles_in_period(_cells(spark, folder), "month")


def top_handles_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_handles_in_period(_cells(spark, folder), "year")


def payout_table(spark: SparkSession, folder: str) -> DataFrame:
    return explore.payout_table(_cells(spark, folder))


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    return explore.facet_values(_pops(spark, folder).in_range_totals)


def monthly_income(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_income(_pops(spark, folder).dated_participants)


def yearly_income(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yearly_income(_pops(spark, folder).dated_participants)


def latest_month_top(spark: SparkSession, folder: str) -> DataFrame:
    return trends.latest_month_top(_pops(spark, folder).dated_participants)


def income_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trends.income_summary(_pops(spark, folder).dated_participants)


def monthly_total(spark: SparkSession, folder: str) -> DataFrame:
    return trends.period_total(_pops(spark, folder).explore_totals, "month")


def yearly_total(spark: SparkSession, folder: str) -> DataFrame:
    return trends.period_total(_pops(spark, folder).explore_totals, "year")


def monthly_participants(spark: SparkSession, folder: str) -> DataFrame:
    return trends.period_participants(_pops(spark, folder).explore_totals, "month")


def yearly_participants(spark: SparkSession, folder: str) -> DataFrame:
    return trends.period_participants(_pops(spark, folder).explore_totals, "year")


def weekly_participants(spark: SparkSession, folder: str) -> DataFrame:
    return trends.period_participants(_pops(spark, folder).explore_totals, "week")


def available_periods(spark: SparkSession, folder: str) -> DataFrame:
    return trends.available_periods(_pops(spark, folder).explore_totals)


def participation_span(spark: SparkSession, folder: str) -> DataFrame:
    return participation.participation_span(_cells(spark, folder))


def span_payout_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return participation.span_payout_histogram(participation.handle_spans(_cells(spark, folder)))


def span_payout_grid(spark: SparkSession, folder: str) -> DataFrame:
    return participation.span_payout_grid(participation.handle_spans(_cells(spark, folder)))


def top_span_payout_combos(spark: SparkSession, folder: str) -> DataFrame:
    return participation.top_span_payout_combos(participation.handle_spans(_cells(spark, folder)))


# Approximate distinct counts ------------------------------------------------


def approx_unique_handles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_handles(cleaning.clean_findings(tables.finding_rows(spark, folder)))


def approx_monthly_participants(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_participants(_pops(spark, folder).explore_totals, "month")


def approx_contest_participants(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_participants(_pops(spark, folder).joined_totals, "contest")


# Over time ------------------------------------------------------------------


def league_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    p = _pops(spark, folder)
    return history.league_breakdown(p.findings, p.contests)


def handle_first_contest(spark: SparkSession, folder: str) -> DataFrame:
    return history.handle_first_contest(_pops(spark, folder).dated_participants)


def contest_pool_coverage(spark: SparkSession, folder: str) -> DataFrame:
    p = _pops(spark, folder)
    return history.contest_pool_coverage(p.findings, p.dimension)


def sponsor_trend(spark: SparkSession, folder: str) -> DataFrame:
    return history.sponsor_trend(_pops(spark, folder).dated_participants)


def same_period_trend(spark: SparkSession, folder: str) -> DataFrame:
    return history.same_period_trend(_pops(spark, folder).dated_participants)


def leaderboard_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.leaderboard_history(_pops(spark, folder).dated_participants)


def payout_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return trends.payout_quantiles(_pops(spark, folder).dated_participants)


# Issues and participants ----------------------------------------------------


def solo_findings(spark: SparkSession, folder: str) -> DataFrame:
    return issues.solo_findings(cleaning.clean_findings(tables.finding_rows(spark, folder)))


def shared_issue_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return issues.shared_issue_pairs(cleaning.clean_findings(tables.finding_rows(spark, folder)))


def award_reproduction(spark: SparkSession, folder: str) -> DataFrame:
    return issues.award_reproduction(cleaning.clean_findings(tables.finding_rows(spark, folder)))


def participant_retention(spark: SparkSession, folder: str) -> DataFrame:
    return community.participant_retention(_pops(spark, folder).dated_participants)


def active_participants_90d(spark: SparkSession, folder: str) -> DataFrame:
    return community.active_participants(_pops(spark, folder).explore_totals)


def talent_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Participants grouped by tenure, activity and income; the points are stored under the checkpoint folder."""
    shared_dir(spark)
    return community.talent_segments(participation.handle_spans(_cells(spark, folder)))


def unparsed_values(spark: SparkSession, folder: str) -> DataFrame:
    return unparsed.unparsed_values(tables.finding_rows(spark, folder), tables.contest_rows(spark, folder))


# Landed CSV files -----------------------------------------------------------


def ingest_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return csv_export.export_file_fields(csv_export.parse_export_files(tables.export_files(spark, folder)))


def findings_from_files(spark: SparkSession, folder: str) -> DataFrame:
    files = tables.export_files(spark, folder).filter("kind = 'findings'")
    return csv_export.findings_from_files(csv_export.parse_export_files(files))


def contests_from_files(spark: SparkSession, folder: str) -> DataFrame:
    files = tables.export_files(spark, folder).filter("kind = 'contests'")
    return csv_export.contests_from_files(csv_export.parse_export_files(files))


# Multi-output jobs ----------------------------------------------------------


def sync_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the folder's snapshot from the two export tables and return its stored contest results.

    Another run over the same folder replaces the snapshot.
    """
    root = job_dir(spark, "snapshots", folder)
    sources = {
        "findings": tables.table_path(folder, "finding_rows"),
        "contests": tables.table_path(folder, "contest_rows"),
    }
    sync.sync_snapshot(
        spark, tables.finding_rows(spark, folder), tables.contest_rows(spark, folder), root, sources=sources
    )
    return snapshot.read_version(spark, root)["contest_results"]


ALL_TIME_INCOME_SQL = """
SELECT handle_norm, sum(prize_money_usd) AS total_usd FROM contest_results GROUP BY handle_norm ORDER BY total_usd DESC
"""


def snapshot_sql(spark: SparkSession, folder: str, text: str = ALL_TIME_INCOME_SQL) -> DataFrame:
    """Refresh the folder's snapshot and answer an SQL query over its stored tables.

    They are contests, findings, contest_results, leaderboard_snapshots and import_meta.
    """
    sync_snapshot(spark, folder)
    return snapshot.query(spark, job_dir(spark, "snapshots", folder), text, {"leaderboard_snapshot": "leaderboard_snapshots"})


def sync_from_files(spark: SparkSession, folder: str, min_year: int = populations.DEFAULT_MIN_YEAR) -> DataFrame:
    """Refresh the snapshot of the folder's landed export files and return its stored contest results."""
    root = job_dir(spark, "file-snapshots", folder)
    version = sync.sync_from_files(spark, tables.export_files(spark, folder), root, min_year)
    return snapshot.read_version(spark, root, version)["contest_results"]


#: The last two weeks of downloads are compared with all before them.
CHANGES_SINCE = datetime.datetime(2026, 5, 16)


def snapshot_changes(spark: SparkSession, folder: str, since: datetime.datetime = CHANGES_SINCE) -> DataFrame:
    """Store the snapshot without and with the files downloaded ``since`` then; return what changed in the contest results.

    The differences in the other tables are written beside them, and both snapshots stay readable.
    """
    root, files = job_dir(spark, "compared-snapshots", folder), tables.export_files(spark, folder)
    old = sync.sync_from_files(spark, files.filter(F.col("fetched_at") < F.lit(since).cast("timestamp_ntz")), root)
    new = sync.sync_from_files(spark, files, root)
    paths = changes.write_snapshot_changes(spark, root, old, new, run_dir(spark, "snapshot-changes"))
    return changes.result_changes(spark.read.parquet(paths["contest_results"]))


def selection_dashboard(spark: SparkSession, folder: str, selection: dashboard.Selection = dashboard.STABLECOINS_2023_2024) -> DataFrame:
    """Write every dashboard view of a selection; return its cells."""
    paths = dashboard.write_dashboard(_pops(spark, folder), selection, run_dir(spark, "dashboard"))
    return spark.read.parquet(paths["payout_cells"])


def _stored_cleaned(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Store cleaned findings and contests as one snapshot version and read them back."""
    root = run_dir(spark, "cleaned")
    snapshot.write_version(
        spark,
        root,
        {
            "findings": cleaning.clean_findings(tables.finding_rows(spark, folder)),
            "contests": cleaning.clean_contests(tables.contest_rows(spark, folder)),
        },
    )
    return snapshot.read_version(spark, root)


def report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write every report section from one stored snapshot; return the overview row."""
    stored = _stored_cleaned(spark, folder)
    paths = report_plan.write_report(stored["findings"], stored["contests"], run_dir(spark, "report"))
    return spark.read.parquet(paths["dataset_overview"])


def income_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly and yearly income CSV exports; return the monthly rows.

    Monthly sums are stored first: both exports and the result follow from them.
    """
    stored = _stored_cleaned(spark, folder)
    totals = populations.participant_totals(stored["findings"])
    dated = populations.dated_findings(
        populations.with_contests(totals, populations.joinable_dimension(stored["contests"]))
    )
    monthly = stored_rows(trends.monthly_sums(dated), "monthly-income")
    income.write_income_exports(monthly, job_dir(spark, "income", folder))
    return trends.monthly_income(monthly)


# Saved dashboard selections -------------------------------------------------


def _saved(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Saved selections, joined totals and contests; the totals are stored, so that findings are read once."""
    p = _pops(spark, folder)
    return tables.view_requests(spark, folder), stored_rows(p.joined_totals, "joined-totals"), p.dimension


def saved_view_top_handles(spark: SparkSession, folder: str) -> DataFrame:
    return saved_views.saved_view_top_handles(*_saved(spark, folder))


def saved_view_month_top(spark: SparkSession, folder: str) -> DataFrame:
    return saved_views.saved_view_month_top(*_saved(spark, folder))


def saved_view_year_top(spark: SparkSession, folder: str) -> DataFrame:
    return saved_views.saved_view_year_top(*_saved(spark, folder))


def saved_view_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return saved_views.saved_view_kpis(*_saved(spark, folder))


def saved_view_facets(spark: SparkSession, folder: str) -> DataFrame:
    requests, joined, _ = _saved(spark, folder)
    return saved_views.saved_view_facets(requests, joined)


def answer_view_requests(spark: SparkSession, folder: str) -> DataFrame:
    return saved_views.answer_view_requests(*_saved(spark, folder))


# Streaming ------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, purpose: str, folder: str) -> tuple[str, str]:
    """Store and checkpoint of a job over a folder; the next run of the job resumes from them."""
    base = job_dir(spark, purpose, folder)
    return f"{base}/store", f"{base}/checkpoint"


def streaming_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the findings export through the leaderboard job until all rows arrived; read the result."""
    store, checkpoint = _stream_dirs(spark, "streaming_leaderboard", folder)
    stream = stream_common.table_stream(spark, tables.table_path(folder, "finding_rows"))
    stream_leaderboard.start_streaming_leaderboard(stream, store, checkpoint).awaitTermination()
    return stream_leaderboard.read_streaming_leaderboard(spark, store)


def _streamed_pairs(spark: SparkSession, purpose: str, folder: str) -> str:
    """Stream the findings export into totals per contest and handle until all rows arrived; the store's folder."""
    store, checkpoint = _stream_dirs(spark, purpose, folder)
    stream = stream_common.table_stream(spark, tables.table_path(folder, "finding_rows"))
    stream_results.start_pair_totals(stream, store, checkpoint).awaitTermination()
    return store


def streaming_monthly_payout(spark: SparkSession, folder: str) -> DataFrame:
    store = _streamed_pairs(spark, "streaming_monthly_totals", folder)
    return stream_monthly.read_streaming_monthly_payout(spark, store, _pops(spark, folder).dimension)


def incremental_contest_results(spark: SparkSession, folder: str) -> DataFrame:
    store = _streamed_pairs(spark, "incremental_contest_totals", folder)
    return stream_results.read_incremental_results(spark, store, _pops(spark, folder).dimension)


def live_contest_board(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed export files into the contest board until all arrived; read the board."""
    store, checkpoint = _stream_dirs(spark, "live_contest_board", folder)
    stream = stream_common.table_stream(spark, tables.table_path(folder, "export_files"), tables.EXPORT_FILES_SCHEMA)
    stream_board.start_contest_board(stream, store, checkpoint).awaitTermination()
    return stream_board.read_contest_board(spark, store)
