"""The flagship leaderboard kept current while findings rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payout_analytics.functions import normalize_handle, round_cents
from payout_analytics.operators import sql_fragments as _sql
from payout_analytics.operators.cleaning import clean_findings
from payout_analytics.operators.populations import usd_or_zero
from payout_analytics.streaming.common import compact_update_log, latest_per_key, start_update_log, use_rocksdb_state

KEYS = ["handle", "contest"]


def leaderboard_state(raw_findings: DataFrame) -> DataFrame:
    """Per (lower-cased handle, contest): exact USD and row count; works on a stream or a table.

    The (handle, contest) grain lets the distinct contest count be derived
    exactly when reading, which a streaming aggregation cannot do itself.
    """
    return (
        clean_findings(raw_findings)
        .groupBy(normalize_handle(F.col("handle")).alias("handle"), "contest")
        .agg(F.sum(usd_or_zero()).alias("usd"), F.count(F.lit(1)).alias("rows"))
    )


def start_streaming_leaderboard(
    raw_stream: DataFrame, store_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming leaderboard; every arriving row is counted, repeats included."""
    use_rocksdb_state(raw_stream.sparkSession)
    return start_update_log(leaderboard_state(raw_stream), store_dir, checkpoint_dir, available_now)


def compact_streaming_leaderboard(spark: SparkSession, store_dir: str) -> int | None:
    """Fold the leaderboard's update log into a base; returns the batch id it covers."""
    return compact_update_log(spark, store_dir, KEYS, ["usd", "rows"])


def read_streaming_leaderboard(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current leaderboard: per handle, rounded payout, findings and distinct contests (no limit)."""
    state = latest_per_key(spark, store_dir, KEYS, ["usd", "rows"])
    return state.groupBy("handle").agg(
        round_cents(F.sum("usd")).alias("payout_usd"),
        F.sum("rows").cast("bigint").alias("findings_count"),
        F.count(F.lit(1)).alias("contests_count"),
    )


# Expected result (after every row has arrived) in DuckDB SQL -----------------


STREAMING_LEADERBOARD_SQL = _sql.with_populations(f"""
SELECT {_sql.lower_unicode('handle')} AS handle, {_sql.cents('sum(coalesce(award_usd, 0))')} AS payout_usd,
       count(*) AS findings_count, count(DISTINCT contest) AS contests_count
FROM all_findings GROUP BY 1
""")
