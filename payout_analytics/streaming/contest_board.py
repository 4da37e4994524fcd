"""A board of all contests kept current while export files land, in whatever order.

One streaming aggregation keeps, for every contest, the record of the latest download, and for every contest
and participant the totals of their findings.  Both are put together when the
board is read, so findings wait for their contest, and a later download corrects what
was there before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payout_analytics.functions import normalize_handle, parse_wall_clock, round_cents
from payout_analytics.operators.cleaning import USD_TYPE
from payout_analytics.operators.populations import usd_or_zero
from payout_analytics.sources.csv_export import contests_from_files, findings_from_files, parse_export_files
from payout_analytics.streaming.common import compact_update_log, latest_per_key, start_update_log, use_rocksdb_state

KEYS = ["contest", "handle_norm"]
VALUES = ["usd", "rows", "record"]


def board_state(files: DataFrame) -> DataFrame:
    """Per (contest, participant) exact USD and rows; in rows without participant, the contest's latest record.

    The latest is that of the file downloaded last, then of the greatest file id and record number.
    """
    records = lambda kind: parse_export_files(files.filter(F.col("kind") == kind))
    contests = contests_from_files(records("contests"), keep=("fetched_at",))
    record = F.struct("fetched_at", "file_id", "record_no", "title", "sponsor", parse_wall_clock(F.col("start_time")).alias("start"))
    known = contests.select(
        F.col("contestid").alias("contest"), F.lit(None).cast("string").alias("handle_norm"), F.lit(0).cast(USD_TYPE).alias("usd"), F.lit(0).alias("rows"), record.alias("record")
    )
    findings = findings_from_files(records("findings")).select("contest", normalize_handle("handle").alias("handle_norm"), usd_or_zero().alias("usd"), F.lit(1).alias("rows"))
    both = known.unionByName(findings, allowMissingColumns=True)
    return both.groupBy(*KEYS).agg(F.sum("usd").alias("usd"), F.sum("rows").alias("rows"), F.max("record").alias("record"))


def start_contest_board(files: DataFrame, store_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the board current from a stream of export files."""
    use_rocksdb_state(files.sparkSession)
    return start_update_log(board_state(files), store_dir, checkpoint_dir, available_now)


def compact_contest_board(spark: SparkSession, store_dir: str) -> int | None:
    """Fold the stored batches into a base with one row per key; returns the batch id it covers."""
    return compact_update_log(spark, store_dir, KEYS, VALUES)


def read_contest_board(spark: SparkSession, store_dir: str) -> DataFrame:
    """The board: every contest that a file names, whether it is known, and its findings, participants and payout."""
    board = latest_per_key(spark, store_dir, KEYS, VALUES).groupBy("contest").agg(
        F.max("record").alias("record"), F.sum("rows").alias("findings"), F.count("handle_norm").alias("participants"), round_cents(F.sum("usd")).alias("payout_usd")
    )
    return board.select(
        "contest", F.col("record").isNotNull().alias("known"), F.col("record.title").alias("contest_title"), F.col("record.sponsor").alias("contest_sponsor"),
        F.col("record.start").alias("contest_start"), "findings", "participants", "payout_usd",
    )
