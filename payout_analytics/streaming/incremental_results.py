"""Per-contest results kept current by upserting only the (contest, handle) rows a batch touches.

A streaming aggregation holds the exact totals of every (contest, handle) pair in its state
store and emits, for each batch, the touched pairs with their full current totals.  These are
stored under the batch's id; other pairs stay as they were.

Contests are joined when results are read, never before totals are kept.  So findings that
arrive before their contest count as soon as it is known, and a corrected start, title
or pool applies to everything received so far.  Every stored row carries full totals, so a batch replayed
after a failure leaves no double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payout_analytics.operators.cleaning import clean_findings
from payout_analytics.operators.populations import DEFAULT_MIN_YEAR, finding_measures, of_eligible_contests
from payout_analytics.operators.rollups import CONTEST_RESULTS_SQL, contest_results
from payout_analytics.streaming.common import compact_update_log, latest_per_key, start_update_log, use_rocksdb_state

KEYS = ["contest", "handle"]
TOTALS = ["usd", "rows", "high", "med_low", "gas"]


def pair_totals(raw_findings: DataFrame) -> DataFrame:
    """Per (contest, exact handle) over all cleaned findings: exact USD, rows and severity counts."""
    return finding_measures(clean_findings(raw_findings)).groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in TOTALS))


def start_pair_totals(raw_stream: DataFrame, store_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the totals of all pairs current."""
    use_rocksdb_state(raw_stream.sparkSession)
    return start_update_log(pair_totals(raw_stream), store_dir, checkpoint_dir, available_now)


def read_pair_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """The totals of every pair after the last applied batch."""
    return latest_per_key(spark, store_dir, KEYS, TOTALS)


def compact_pair_totals(spark: SparkSession, store_dir: str) -> int | None:
    """Fold the stored batches into a base with one row per pair; returns the batch id it covers."""
    return compact_update_log(spark, store_dir, KEYS, TOTALS)


def read_incremental_results(spark: SparkSession, store_dir: str, dimension: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Per-contest results over all findings received so far and the contests as they are known now."""
    return contest_results(of_eligible_contests(read_pair_totals(spark, store_dir), dimension, min_year), dimension)


# Expected result (after every row has arrived) in DuckDB SQL -----------------

INCREMENTAL_CONTEST_RESULTS_SQL = CONTEST_RESULTS_SQL
