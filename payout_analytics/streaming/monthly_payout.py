"""Monthly payout, findings and participants kept current as findings stream in against the contests.

The stream keeps totals per contest and handle.  Months come from the contests as they
are known when the trend is read, so late and corrected contests count in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payout_analytics.operators.populations import dated_findings, with_contests
from payout_analytics.operators.report import MONTHLY_TREND_SQL, monthly_trend
from payout_analytics.streaming.incremental_results import read_pair_totals


def read_streaming_monthly_payout(spark: SparkSession, store_dir: str, dimension: DataFrame) -> DataFrame:
    """The current monthly trend from the totals that ``start_pair_totals`` keeps; findings of unknown contests don't count yet."""
    return monthly_trend(dated_findings(with_contests(read_pair_totals(spark, store_dir), dimension)))


# Expected result (after every row has arrived) in DuckDB SQL -----------------

STREAMING_MONTHLY_PAYOUT_SQL = MONTHLY_TREND_SQL
