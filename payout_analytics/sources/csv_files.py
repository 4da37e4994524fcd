"""Read CSV export files from storage as all-string raw tables.

The export's quoting rules (fields in double quotes may hold commas, line
ends and doubled quotes) need ``multiLine`` parsing, which cannot split a
file across tasks; large files can turn it off when they hold no quoted line
ends.  Header names are mapped to this library's column names; a column the
header lacks reads as null and unknown columns are ignored.  All files of a
folder must have the same header; reading fails where one differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_analytics.sources.tables import CONTEST_FIELDS, FINDING_FIELDS

# Export header names that differ from the column names used here.
EXPORT_HEADER_NAMES = {"findingsRepo": "findings_repo", "awardCoin": "award_coin", "awardUSD": "award_usd"}


def read_export(spark: SparkSession, path: str, kind: str, multi_line: bool = True) -> DataFrame:
    """Raw rows of a contests or findings CSV export (every field a string)."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .csv(path)
    )
    renamed = {c: EXPORT_HEADER_NAMES.get(c.lstrip("\ufeff"), c.lstrip("\ufeff")) for c in raw.columns}
    fields = CONTEST_FIELDS if kind == "contests" else FINDING_FIELDS
    present = {new: old for old, new in renamed.items()}
    return raw.select(
        *[(F.col(f"`{present[f]}`") if f in present else F.lit(None).cast("string")).alias(f) for f in fields]
    )
