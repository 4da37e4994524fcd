"""Readers for the raw export tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Every field of ``contest_rows`` and ``finding_rows`` is still a string, exactly
as a CSV reader yields it.
"""

from pyspark.sql import DataFrame, SparkSession

CONTEST_FIELDS = [
    "contestid", "title", "sponsor", "details", "start_time", "end_time",
    "amount", "repo", "findings_repo", "hide", "league",
]
FINDING_FIELDS = [
    "contest", "handle", "finding", "risk", "score", "pie", "split", "slice",
    "award", "award_coin", "award_usd",
]

CONTEST_ROWS_SCHEMA = ", ".join(f"{name} string" for name in CONTEST_FIELDS)
FINDING_ROWS_SCHEMA = ", ".join(f"{name} string" for name in FINDING_FIELDS)

EXPORT_FILES_SCHEMA = "file_id bigint, kind string, file_name string, fetched_at timestamp_ntz, content string"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def contest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw contests export, one row per CSV record."""
    return read_table(spark, folder, "contest_rows")


def finding_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw findings export, one row per CSV record (the largest table)."""
    return read_table(spark, folder, "finding_rows")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files, one row per file with its whole text."""
    return read_table(spark, folder, "export_files")


def view_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Saved dashboard selections."""
    return read_table(spark, folder, "view_requests")
