"""What a refresh changed: two stored snapshots compared table by table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_analytics.sources import snapshot

# Tables with one row per key; findings may repeat.
TABLE_KEYS = {"contest_results": ["contest", "handle"], "contests": ["contestid"], "leaderboard_snapshot": ["handle"]}
# Where a row was read says nothing about what it holds.
PLACE_COLUMNS = ["file_id", "record_no"]


def keyed_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys found in only one of two tables, or with unequal values: change, both rows' values, and the unequal columns' names.

    Null equals null.  Keys are unique and not null.
    """
    values = [c for c in new.columns if c not in [*keys, *PLACE_COLUMNS]]
    side = lambda rows, name: rows.select(*keys, F.struct(*values).alias(name))
    both = side(old, "old").join(side(new, "new"), keys, "full_outer")
    unequal = F.array_compact(F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), c) for c in values)))
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.when(in_both, unequal).otherwise(F.array().cast("array<string>"))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("changed_columns") > 0, "changed")
    return both.withColumn("changed_columns", changed).withColumn("change", kind).filter("change is not null").select(*keys, "change", "old", "new", "changed_columns")


def repeated_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs, with the copies gained (or lost, below zero)."""
    columns = [c for c in new.columns if c not in PLACE_COLUMNS]
    counted = old.select(*columns, F.lit(-1).alias("copies")).unionByName(new.select(*columns, F.lit(1).alias("copies")))
    return counted.groupBy(*columns).agg(F.sum("copies").alias("copies")).filter("copies <> 0")


def write_snapshot_changes(spark: SparkSession, root: str, old: str, new: str, out_dir: str) -> dict[str, str]:
    """Write the differences between two committed versions, one table each; returns their paths."""
    before, after = snapshot.read_version(spark, root, old), snapshot.read_version(spark, root, new)
    changes = {name: keyed_changes(before[name], after[name], keys) for name, keys in TABLE_KEYS.items()}
    changes["findings"] = repeated_changes(before["findings"], after["findings"])
    paths = {name: f"{out_dir}/{name}" for name in changes}
    for name, rows in changes.items():
        rows.write.mode("overwrite").parquet(paths[name])
    return paths


def result_changes(changes: DataFrame) -> DataFrame:
    """Changed contest results with the amounts and reports before and after."""
    amounts = [F.col(f"{side}.{column}").alias(f"{side}_{name}") for name, column in (("usd", "prize_money_usd"), ("reports", "total_reports")) for side in ("old", "new")]
    return changes.select("contest", "handle", "change", *amounts, "changed_columns")
