"""Spark session settings and the shared working folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library relies on.  AQE re-plans joins from
# runtime sizes (a side below the broadcast threshold is broadcast, anything
# larger stays a sort-merge join) and splits skewed shuffle partitions, which
# covers hot contests and hot handles in the joins.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "payout-analytics", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a distributed file system folder.  Only a
    local session may leave it unset and then gets a fresh local folder, which
    is registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored_rows(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    What follows starts from the files, so ``df`` is computed once.  They hold columns packed and are read column by
    column, which takes a fraction of the disk that checkpointed rows need.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def job_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder that every run of a job over the same source uses.

    It lies directly in the folder of ``spark.checkpoint.dir``, which, unlike the
    session's own checkpoint folder, is the same for later sessions.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{shared.rstrip('/')}/{purpose}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:20]}"
