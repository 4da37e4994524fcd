"""Shared pieces of the streaming jobs: the findings source and the update log sink.

Streaming aggregations run in ``update`` mode: each micro-batch emits, for
every key it touched, the key's full current aggregate from the state store.
``foreachBatch`` writes those rows to ``<store>/updates/batch_id=<n>``,
replacing that batch's folder if the batch is replayed after a failure, so
replays never double count.  The checkpoint (offsets, commits and state)
makes the query resume where it stopped.  Readers take, for every key, the
row of its latest batch.

The log grows with every batch; :func:`compact_update_log` folds it into a
base (one row per key as of a batch id) so that readers combine the latest
base with only the batches written after it.  Compaction writes a new base
folder and removes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from payout_analytics.sources.tables import FINDING_ROWS_SCHEMA

# The state of these aggregations grows with the number of keys; RocksDB keeps
# it off the JVM heap.  Applies to queries started after it is set.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def findings_stream(
    spark: SparkSession,
    source_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: str = FINDING_ROWS_SCHEMA,
) -> DataFrame:
    """Rows appended as Parquet files to ``source_dir`` (files matching ``file_pattern``), by default raw findings."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def table_stream(spark: SparkSession, path: str, schema: str = FINDING_ROWS_SCHEMA) -> DataFrame:
    """A table, by default of findings, as a stream of its files, whether it is a folder of Parquet files or a single one."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return findings_stream(spark, path, schema=schema)
    return findings_stream(spark, str(location.getParent()), location.getName(), schema=schema)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is no data yet; any other failure must stop the job."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def use_rocksdb_state(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def update_log_writer(store_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch's updated keys under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store_dir}/updates/batch_id={batch_id}")

    return write


def start_update_log(
    aggregated: DataFrame, store_dir: str, checkpoint_dir: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Start an update-mode query that appends every batch's updated keys to the store's log."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(update_log_writer(store_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest_base(spark: SparkSession, store_dir: str) -> int | None:
    try:
        bases = spark.read.parquet(f"{store_dir}/base")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    return bases.agg(F.max("upto")).collect()[0][0]


def _log_since_base(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest base (as batch ``upto``) and every update batch written after it."""
    updates = spark.read.parquet(f"{store_dir}/updates")
    upto = _latest_base(spark, store_dir)
    if upto is None:
        return updates
    base = (
        spark.read.parquet(f"{store_dir}/base")
        .filter(F.col("upto") == upto)
        .withColumnRenamed("upto", "batch_id")
    )
    return base.unionByName(updates.filter(F.col("batch_id") > upto))


def latest_per_key(spark: SparkSession, store_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """For every key, the values written by its latest batch (or carried in the latest base)."""
    log = _log_since_base(spark, store_dir)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values])


def compact_update_log(spark: SparkSession, store_dir: str, keys: list[str], values: list[str]) -> int | None:
    """Fold the update log into a new base holding one row per key; returns its batch id.

    Safe to run beside the stream: the base covers batches up to the
    greatest batch id present when it starts, and readers keep reading later
    batches from the log.
    """
    updates = spark.read.parquet(f"{store_dir}/updates")
    upto = updates.agg(F.max("batch_id")).collect()[0][0]
    if upto is None:
        return None
    log = _log_since_base(spark, store_dir).filter(F.col("batch_id") <= upto)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    latest.select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values]).write.mode("overwrite").parquet(
        f"{store_dir}/base/upto={upto}"
    )
    return upto
