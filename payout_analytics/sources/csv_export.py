"""Landed CSV export files: records read as their header names them.

``export_files`` holds one row per downloaded file with its whole text.  Each
file is tokenised inside ``mapInPandas`` with Python's standard CSV reader,
which follows the export's quoting rules (fields in double quotes may hold
commas, line ends and doubled quotes); Spark spreads the files over tasks
and everything after tokenising (field selection by header name, cleaning,
typing) is native column expressions.  A file is a single row of the input,
so it is necessarily read by one task; records stream out in bounded Arrow
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_analytics.operators.cleaning import _typed_finding_columns, clean_contests, rejected_findings
from payout_analytics.sources.tables import CONTEST_FIELDS, FINDING_FIELDS

RECORD_SCHEMA = "file_id bigint, kind string, fetched_at timestamp_ntz, record_no bigint, header array<string>, fields array<string>"
BATCH_RECORDS = 4096
BYTE_ORDER_MARK = "\ufeff"

# Header names of the export whose cleaned column is named differently.
HEADER_NAMES = {"findings_repo": "findingsRepo", "award_coin": "awardCoin", "award_usd": "awardUSD"}


def _record_parser(batch_records: int = BATCH_RECORDS, mark: str = BYTE_ORDER_MARK):
    """The ``mapInPandas`` function, self-contained so that Python workers need not import this package."""

    def parse(batches):
        import csv as csv_module
        import io as io_module
        import re as re_module
        import sys as sys_module

        import pandas as pandas_module

        csv_module.field_size_limit(sys_module.maxsize)
        lone_return = re_module.compile(r"\r(?!\n)")
        columns = ("file_id", "kind", "fetched_at", "record_no", "header", "fields")
        out = {key: [] for key in columns}

        def flush():
            frame = pandas_module.DataFrame(out)
            for key in columns:
                out[key] = []
            return frame

        for batch in batches:
            for file_id, kind, fetched_at, content in zip(batch["file_id"], batch["kind"], batch["fetched_at"], batch["content"]):
                text = content or ""
                if text.startswith(mark):
                    text = text[len(mark):]
                # A carriage return without a line feed is text, but the CSV reader would end the
                # record there; a private-use character that the file lacks stands in for it.
                stand_in = None
                if lone_return.search(text):
                    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
                    text = lone_return.sub(stand_in, text)
                header = None
                record_no = 0
                for record in csv_module.reader(io_module.StringIO(text, newline="")):
                    if not record:
                        continue
                    if stand_in:
                        record = [field.replace(stand_in, "\r") for field in record]
                    if header is None:
                        header = record
                        continue
                    record_no += 1
                    out["file_id"].append(file_id)
                    out["kind"].append(kind)
                    out["fetched_at"].append(fetched_at)
                    out["record_no"].append(record_no)
                    out["header"].append(header)
                    out["fields"].append(record)
                    if len(out["file_id"]) >= batch_records:
                        yield flush()
        if out["file_id"]:
            yield flush()

    return parse


def parse_export_files(files: DataFrame) -> DataFrame:
    """One row per data record: its file's id, kind and download time (if given), 1-based record number, header and raw fields."""
    fetched_at = F.col("fetched_at") if "fetched_at" in files.columns else F.lit(None).cast("timestamp_ntz").alias("fetched_at")
    return files.select("file_id", "kind", fetched_at, "content").mapInPandas(_record_parser(), RECORD_SCHEMA)


def export_file_fields(records: DataFrame) -> DataFrame:
    """Long form: one row per (file, record, header column) with the field text, unchanged.

    A record shorter than the header gives null for the missing columns;
    fields beyond the header are ignored.
    """
    return records.select(
        "file_id", "kind", "record_no", F.posexplode("header").alias("position", "column_name"), "fields"
    ).select(
        "file_id",
        "kind",
        "record_no",
        "column_name",
        F.try_element_at("fields", (F.col("position") + 1).cast("int")).alias("value"),
    )


def field_by_header(name: str) -> F.Column:
    """The record's field under header ``name`` (first match), or null if absent or short."""
    position = F.array_position("header", name).cast("int")
    return F.when(position > 0, F.try_element_at("fields", position))


def _by_header(records: DataFrame, kind: str, fields: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    return records.filter(F.col("kind") == kind).select(
        "file_id", "record_no", *keep, *[field_by_header(HEADER_NAMES.get(f, f)).alias(f) for f in fields]
    )


def findings_from_files(records: DataFrame) -> DataFrame:
    """Cleaned, typed finding rows from findings files, fields matched by header name."""
    raw = _by_header(records, "findings", FINDING_FIELDS)
    return raw.select("file_id", "record_no", *_typed_finding_columns(raw)).filter(
        F.col("contest").isNotNull() & F.col("handle").isNotNull()
    )


def rejected_from_files(records: DataFrame) -> DataFrame:
    """Findings records without contest or handle, unchanged, with their place in the files and the reason."""
    return rejected_findings(_by_header(records, "findings", FINDING_FIELDS), keep=["file_id", "record_no"])


def contests_from_files(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned contest rows from contests files, fields matched by header name.

    ``keep`` names further columns of the records to carry along.
    """
    return clean_contests(_by_header(records, "contests", CONTEST_FIELDS, keep), keep=["file_id", "record_no", *keep])


def latest_contests(records: DataFrame) -> DataFrame:
    """One row per contest id of several downloads: that of the latest file, then of the greatest file id and record number.

    The row wins whole; its blanks aren't filled from older ones.
    """
    contests = contests_from_files(records, keep=("fetched_at",))
    place = F.struct("fetched_at", "file_id", "record_no")
    latest = contests.groupBy("contestid").agg(F.max_by(F.struct(*contests.columns), place).alias("latest"))
    return latest.select("latest.*").drop("fetched_at")
