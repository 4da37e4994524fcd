"""Split a raw findings export into cleaned rows and quarantined (rejected) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payout_analytics.operators.cleaning import clean_findings, rejected_findings


def quarantine_findings(raw_findings: DataFrame, out_dir: str) -> dict[str, str]:
    """Write cleaned findings and rejected rows to two separate Parquet folders.

    Rejected rows (blank contest or handle) keep all raw fields and a reason;
    together the two outputs account for every input row.  Returns the two
    paths.
    """
    paths = {"clean": f"{out_dir}/clean_findings", "rejected": f"{out_dir}/rejected_findings"}
    clean_findings(raw_findings).write.mode("overwrite").parquet(paths["clean"])
    rejected_findings(raw_findings).write.mode("overwrite").parquet(paths["rejected"])
    return paths
