"""What cleaning silently loses: values that are filled in but can't be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_analytics.functions import normalize_text
from payout_analytics.operators import sql_fragments as sql
from payout_analytics.operators.cleaning import MEASURE_FIELDS, _field, _typed_finding_columns, clean_contests
from payout_analytics.operators.populations import contest_dimension

NUMBER_FIELDS = [*MEASURE_FIELDS, "award", "award_usd"]
# Contest fields and what they are read as.
CONTEST_READINGS = {"start_time": "start_date", "end_time": "end_date", "amount": "pool_usd"}


def _lost(rows: DataFrame, source: str, readings: dict[str, tuple[str, str]]) -> DataFrame:
    """Count texts whose reading is null; ``readings`` has a text column and a parsed column for each field."""
    lost = [F.when(F.col(text).isNotNull() & F.col(parsed).isNull(), F.struct(F.lit(field).alias("field"), F.col(text).alias("value"))) for field, (text, parsed) in readings.items()]
    found = rows.select(F.explode(F.array_compact(F.array(*lost))).alias("lost"))
    return found.groupBy(F.lit(source).alias("source"), "lost.field", "lost.value").agg(F.count("*").alias("rows"))


def unparsed_values(raw_findings: DataFrame, raw_contests: DataFrame) -> DataFrame:
    """Each unreadable date, amount or number of the rows that cleaning keeps, with its number of rows.

    All fields of a table are looked at in one pass over it.
    """
    texts = {name: f"{name}_text" for name in NUMBER_FIELDS}
    findings = raw_findings.select(*_typed_finding_columns(raw_findings), *(normalize_text(_field(raw_findings, name)).alias(text) for name, text in texts.items()))
    kept = findings.filter(F.col("contest").isNotNull() & F.col("handle").isNotNull())
    contests = contest_dimension(clean_contests(raw_contests), extra=tuple(CONTEST_READINGS))
    return _lost(kept, "finding_rows", {name: (text, name) for name, text in texts.items()}).unionByName(
        _lost(contests, "contest_rows", {name: (name, parsed) for name, parsed in CONTEST_READINGS.items()})
    )


# Expected result stated in DuckDB SQL over the raw export tables --------------

_READ = {name: sql.double_number(sql.text(name)) for name in MEASURE_FIELDS} | {"award": sql.decimal_number(sql.text("award"), 28), "award_usd": sql.decimal_number(sql.text("award_usd"), 18)}
_KEPT = f"{sql.text('contest')} IS NOT NULL AND {sql.text('handle')} IS NOT NULL"
_READ_CONTESTS = {"start_time": sql.wall_clock(sql.text("start_time")), "end_time": sql.wall_clock(sql.text("end_time")), "amount": sql.pool_usd(sql.text("amount"))}

UNPARSED_VALUES_SQL = "SELECT source, field, value, count(*) AS rows FROM (" + " UNION ALL ".join(
    [f"SELECT 'finding_rows' AS source, '{name}' AS field, {sql.text(name)} AS value FROM finding_rows WHERE {_KEPT} AND {read} IS NULL" for name, read in _READ.items()]
    + [f"SELECT 'contest_rows', '{name}', {sql.text(name)} FROM contest_rows WHERE {sql.text('contestid')} IS NOT NULL AND {read} IS NULL" for name, read in _READ_CONTESTS.items()]
) + ") t WHERE value IS NOT NULL GROUP BY ALL"
