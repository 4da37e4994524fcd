"""Approximate distinct counts with HyperLogLog sketches.

``hll_sketch_agg`` (Apache DataSketches HLL) keeps a bounded sketch per group
that is merged across partitions, so the cost does not grow with the number
of distinct values and no per-value shuffle is needed.  With
``lgConfigK = 14`` the relative standard error is about 0.8 %, so every
estimate stays well inside a 5 % bound.  Small groups are held in the
sketch's list and set modes (26-bit coupons), which count them essentially
exactly; plain ``approx_count_distinct`` falls back to linear counting there
and a single register collision in a 13-member group is already a 7.7 %
error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_analytics.functions import normalize_handle

LG_CONFIG_K = 14


def distinct_estimate(col: F.Column, lg_config_k: int = LG_CONFIG_K) -> F.Column:
    """Aggregate: estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")


def approx_unique_handles(findings: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated number of distinct lower-cased handles over ALL."""
    return findings.agg(distinct_estimate(normalize_handle(F.col("handle")), lg_config_k).alias("unique_handles_est"))


def approx_participants(rows: DataFrame, key: str, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated distinct ``handle_norm`` per value of ``key``."""
    return rows.groupBy(key).agg(distinct_estimate(F.col("handle_norm"), lg_config_k).alias("participants_est"))
