"""The snapshot refresh: clean both exports, check contest ids, build both rollups, store five tables."""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from payout_analytics.operators.cleaning import clean_contests, clean_findings, duplicate_contest_ids
from payout_analytics.operators.populations import (
    DEFAULT_MIN_YEAR,
    finding_totals,
    joinable_dimension,
    of_eligible_contests,
)
from payout_analytics.operators.rollups import contest_results, leaderboard_snapshot
from payout_analytics.session import run_dir
from payout_analytics.sources import csv_export, snapshot

SNAPSHOT_TABLES = ["contests", "findings", "contest_results", "leaderboard_snapshot", "import_meta"]


class DuplicateContestIds(ValueError):
    """A trimmed contest id occurs in more than one row of the contests export."""


def import_meta(
    spark: SparkSession, min_year: int, sources: dict[str, str], now: datetime.datetime
) -> DataFrame:
    """Five provenance rows: generation time (UTC, seconds), ``min_year``, both export sources, source label."""
    rows = [
        ("generated_at_utc", now.astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")),
        ("min_year", str(min_year)),
        ("official_findings_url", sources.get("findings", "")),
        ("official_contests_url", sources.get("contests", "")),
        ("source", sources.get("source", "export tables")),
    ]
    return spark.createDataFrame(rows, "key string, value string")


def sync_snapshot(
    spark: SparkSession,
    raw_findings: DataFrame,
    raw_contests: DataFrame,
    root: str,
    min_year: int = DEFAULT_MIN_YEAR,
    sources: dict[str, str] | None = None,
    now: datetime.datetime | None = None,
) -> str:
    """Refresh the stored snapshot from the two raw exports; returns the committed version.

    Fails with :class:`DuplicateContestIds` before writing anything when a
    trimmed contest id repeats.  The cleaned tables are written first and the
    rollups are computed from them as written, so the raw text is parsed
    once and each rollup starts from a short lineage.  ``min_year`` affects
    only the two rollups.
    """
    duplicates = duplicate_contest_ids(raw_contests)
    if duplicates.limit(1).count() > 0:
        sample = [r["contestid"] for r in duplicates.limit(5).collect()]
        raise DuplicateContestIds(f"contest ids occur more than once: {sample}")
    return store_snapshot(spark, clean_findings(raw_findings), clean_contests(raw_contests), root, min_year, sources, now)


def store_snapshot(
    spark: SparkSession,
    findings: DataFrame,
    contests: DataFrame,
    root: str,
    min_year: int = DEFAULT_MIN_YEAR,
    sources: dict[str, str] | None = None,
    now: datetime.datetime | None = None,
) -> str:
    """Store cleaned findings and contests with both rollups as one new version; returns it."""
    now = now or datetime.datetime.now(datetime.timezone.utc)
    version = snapshot.new_version(now)
    contests_path = snapshot.table_dir(root, version, "contests")
    findings_path = snapshot.table_dir(root, version, "findings")
    contests.write.mode("errorifexists").parquet(contests_path)
    findings.write.mode("errorifexists").parquet(findings_path)
    contests = spark.read.parquet(contests_path)
    findings = spark.read.parquet(findings_path)
    dimension = joinable_dimension(contests)
    eligible = of_eligible_contests(finding_totals(findings, ("contest", "handle")), dimension, min_year).persist(StorageLevel.MEMORY_AND_DISK)
    rest = {
        "contest_results": contest_results(eligible, dimension),
        "leaderboard_snapshot": leaderboard_snapshot(eligible),
        "import_meta": import_meta(spark, min_year, sources or {}, now),
    }
    try:
        for name, df in rest.items():
            df.write.mode("errorifexists").parquet(snapshot.table_dir(root, version, name))
    finally:
        eligible.unpersist()
    snapshot.commit(spark, root, version, SNAPSHOT_TABLES)
    return version


def rejected_dir(root: str, version: str) -> str:
    """Where the findings records that a refresh from files left out are kept."""
    return f"{root}/rejected/{version}"


def sync_from_files(spark: SparkSession, files: DataFrame, root: str, min_year: int = DEFAULT_MIN_YEAR, now: datetime.datetime | None = None) -> str:
    """Refresh the stored snapshot from landed export files; returns the committed version.

    Downloads may repeat each other: of a contest's records the one downloaded last counts, while every findings record
    counts.  Findings records without contest or handle are kept in :func:`rejected_dir`.  Each file is parsed once, and the
    order of the files doesn't matter.
    """
    records_path = run_dir(spark, "export-records")
    csv_export.parse_export_files(files).write.parquet(records_path)
    records = spark.read.parquet(records_path)
    contests = csv_export.latest_contests(records)
    version = store_snapshot(spark, csv_export.findings_from_files(records), contests, root, min_year, {"source": "landed export files"}, now)
    csv_export.rejected_from_files(records).write.parquet(rejected_dir(root, version))
    return version
