"""Numeric parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.  Checked before casting because Spark's
# double cast also accepts 'NaN', 'Infinity' and suffixes such as '1d'.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

INFINITY = float("inf")


def _numeric_text(col: Column) -> Column:
    return F.replace(col, F.lit(","), F.lit(""))


def parse_decimal(col: Column, precision: int, scale: int = 6) -> Column:
    """Text with commas removed, as ``decimal(precision, scale)`` rounded half up.

    Invalid or overflowing values become null (``try_cast`` never throws
    under ANSI mode).
    """
    text = _numeric_text(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def parse_double(col: Column) -> Column:
    """Text with commas removed, as a finite double; otherwise null."""
    text = _numeric_text(col)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(INFINITY)), value)


def round_cents(col: Column) -> Column:
    """Round an exact decimal sum half up to cents and return it as a double."""
    return F.round(col, 2).cast("double")


def round_half_even_thousand(col: Column) -> Column:
    """Round to the nearest 1,000, ties to even (2,500 -> 2,000; 3,500 -> 4,000)."""
    return (F.bround(col / F.lit(1000), 0) * F.lit(1000)).cast("double")
