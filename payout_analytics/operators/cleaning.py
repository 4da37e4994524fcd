"""Cleaning of the raw exports into typed rows (the ALL population) and key checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_analytics.functions import normalize_text, parse_decimal, parse_double
from payout_analytics.operators import sql_fragments as _sql
from payout_analytics.sources.tables import CONTEST_FIELDS, FINDING_FIELDS

USD_TYPE = "decimal(18,6)"
NATIVE_TYPE = "decimal(28,6)"
MEASURE_FIELDS = ["score", "pie", "split", "slice"]


def _field(raw: DataFrame, name: str) -> F.Column:
    """A raw field, or null when the export lacks the column."""
    return F.col(name) if name in raw.columns else F.lit(None).cast("string")


def clean_contests(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Trim every field; blanks become null except ``hide``, which becomes ''.

    Rows whose id is blank after trimming are dropped.  Nothing is parsed:
    times, amounts and URLs stay text and case is kept.  A repeated id is
    kept (``duplicate_contest_ids`` reports it).  ``keep`` names columns
    passed through unchanged in front.
    """
    columns = []
    for name in CONTEST_FIELDS:
        value = normalize_text(_field(raw, name))
        if name == "hide":
            value = F.coalesce(value, F.lit(""))
        columns.append(value.alias(name))
    return raw.select(*(keep or []), *columns).filter(F.col("contestid").isNotNull())


def _typed_finding_columns(raw: DataFrame) -> list[F.Column]:
    text = {name: normalize_text(_field(raw, name)) for name in FINDING_FIELDS}
    columns = []
    for name in FINDING_FIELDS:
        if name in MEASURE_FIELDS:
            value = parse_double(text[name])
        elif name == "award":
            value = parse_decimal(text[name], 28, 6)
        elif name == "award_usd":
            value = parse_decimal(text[name], 18, 6)
        else:
            value = text[name]
        columns.append(value.alias(name))
    return columns


def clean_findings(raw: DataFrame) -> DataFrame:
    """The ALL population: typed findings with a non-blank contest and handle.

    Text is trimmed of Unicode white space and blanks become null; numbers are
    parsed after removing commas (``1,250.50`` is 1250.5; ``n/a``, ``NaN``,
    ``1_000``, ``$5`` and ``1d`` are null).  Repeated rows stay repeated.
    """
    return raw.select(*_typed_finding_columns(raw)).filter(
        F.col("contest").isNotNull() & F.col("handle").isNotNull()
    )


def rejected_findings(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw findings rows that cleaning drops, unchanged, with the reason.

    ``keep`` names columns passed through in front.
    ``blank_contest`` when the contest is blank or null (even if the handle is
    too), else ``blank_handle``.  With ``clean_findings`` this accounts for
    every input row.
    """
    contest_blank = normalize_text(_field(raw, "contest")).isNull()
    handle_blank = normalize_text(_field(raw, "handle")).isNull()
    reason = F.when(contest_blank, "blank_contest").otherwise("blank_handle")
    return raw.select(*(keep or []), *[_field(raw, n).alias(n) for n in FINDING_FIELDS], reason.alias("reason")).filter(
        contest_blank | handle_blank
    )


def duplicate_contest_ids(raw_contests: DataFrame) -> DataFrame:
    """Trimmed, non-blank contest ids that occur in more than one row, with their count."""
    return (
        raw_contests.select(normalize_text(F.col("contestid")).alias("contestid"))
        .filter(F.col("contestid").isNotNull())
        .groupBy("contestid")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


# Expected results stated in DuckDB SQL over the raw export tables ------------


CLEAN_FINDINGS_SQL = _sql.with_populations("SELECT * FROM all_findings")

CLEAN_CONTESTS_SQL = _sql.with_populations("SELECT * FROM clean_contests")

DUPLICATE_CONTEST_IDS_SQL = f"""
SELECT contestid, count(*) AS n FROM (SELECT {_sql.text('contestid')} AS contestid FROM contest_rows) t
WHERE contestid IS NOT NULL GROUP BY contestid HAVING count(*) > 1
"""

REJECTED_FINDINGS_SQL = f"""
SELECT contest, handle, finding, risk, score, pie, split, slice, award, award_coin, award_usd,
       CASE WHEN {_sql.text('contest')} IS NULL THEN 'blank_contest' ELSE 'blank_handle' END AS reason
FROM finding_rows WHERE {_sql.text('contest')} IS NULL OR {_sql.text('handle')} IS NULL
"""
