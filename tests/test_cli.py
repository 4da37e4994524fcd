"""The command line: CSV exports to snapshot, report and income exports."""

import os
import tempfile

from pyspark.sql import functions as F

from payout_analytics import cli
from payout_analytics.operators.cleaning import clean_findings
from payout_analytics.sources import tables

HEADER_NAMES = {"findings_repo": "findingsRepo", "award_coin": "awardCoin", "award_usd": "awardUSD"}


def write_csv(df, path):
    renamed = df.select(*[F.col(c).alias(HEADER_NAMES.get(c, c)) for c in df.columns])
    renamed.coalesce(1).write.option("header", True).option("escape", '"').csv(path)


def test_dashboard_with_filters(spark, small_dir, capsys):
    out = tempfile.mkdtemp(prefix="cli-")
    handle = tables.finding_rows(spark, small_dir).groupBy("handle").count().orderBy(F.desc("count")).first().handle.strip()
    assert cli.main(["dashboard", "--tables", small_dir, "--out", out, "--handle", handle, "--coin", "USDC", "--coin", "ETH", "--from", "2021-01-01", "--to", "2025-12-31"]) == 0
    cells = spark.read.parquet(f"{out}/payout_cells").collect()
    assert {c.handle_norm for c in cells} == {handle.lower()} and set().union(*(c.coins for c in cells)) <= {"USDC", "ETH"}
    assert "participation_span" in capsys.readouterr().out
