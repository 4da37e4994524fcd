"""Income exports: per-handle USD per month and per year as sorted, headered CSV output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payout_analytics.operators.trends import monthly_income, yearly_income


def plain_amount(column: str) -> Column:
    """An amount as digits without an exponent or trailing zeros, such as ``12345678.5``."""
    return F.regexp_replace(F.col(column).cast("decimal(38,6)").cast("string"), r"\.?0+$", "")


def write_income_exports(dated: DataFrame, out_dir: str) -> dict[str, str]:
    """Write monthly and yearly income as CSV folders with a header; returns their paths.

    Each output is globally sorted (a range-partitioned sort), so its part
    files, read in name order, hold the rows in export order; every part
    file starts with the header line.  Amounts are unrounded.  A rerun
    replaces the previous output at the same paths.
    """
    paths = {"monthly": f"{out_dir}/monthly_income", "yearly": f"{out_dir}/yearly_income"}
    for key, df in (("monthly", monthly_income(dated)), ("yearly", yearly_income(dated))):
        df.withColumn("award_usd", plain_amount("award_usd")).write.mode("overwrite").option("header", True).option("escape", '"').csv(paths[key])
    return paths
