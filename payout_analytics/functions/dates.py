"""Mixed-format contest times as wall-clock ``timestamp_ntz`` values, and period labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by T or a space and HH:mm[:ss[.fraction]],
# optionally followed by Z or a +hh:mm / -hh:mm offset (dropped, not applied).
ISO_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?))?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?$"
)
EMBEDDED_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
MONTH_NAME_PATTERN = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
SLASH_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

# English month names, full and three-letter, in calendar order.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTH_ABBREVIATIONS = [
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
]


def _month_numbers() -> Column:
    pairs = {}
    for number, (name, abbreviation) in enumerate(zip(MONTH_NAMES, MONTH_ABBREVIATIONS), start=1):
        pairs[name] = number
        pairs[abbreviation] = number
    items = []
    for key, value in pairs.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def _date_from_parts(year: Column, month: Column, day: Column) -> Column:
    # Null when any part is, as for an unknown month name.
    text = F.concat(year, F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"), F.lpad(day.cast("string"), 2, "0"))
    return text.try_cast("date")


def parse_wall_clock(col: Column) -> Column:
    """Parse trimmed contest time text into a wall-clock ``timestamp_ntz``.

    Accepted, first match wins: ISO ``yyyy-MM-dd[ T]HH:mm[:ss[.f]]`` with an
    optional ``Z`` or ``±hh:mm`` offset that is dropped; the first
    ``yyyy-MM-dd`` anywhere in the text; ``MMMM d, yyyy`` or ``MMM d, yyyy``
    (any case); ``M/d/yyyy``; then ``d/M/yyyy``.  Impossible dates and
    anything else give null.  Every step is a guarded cast, so bad text never
    raises under ANSI mode.
    """
    iso_date = F.regexp_extract(col, ISO_PATTERN, 1)
    iso_time = F.regexp_extract(col, ISO_PATTERN, 2)
    iso = F.when(
        col.rlike(ISO_PATTERN),
        F.when(iso_time == "", iso_date.try_cast("date").cast("timestamp_ntz")).otherwise(
            F.concat_ws(" ", iso_date, iso_time).try_cast("timestamp_ntz")
        ),
    )
    embedded = F.when(
        col.rlike(EMBEDDED_DATE_PATTERN),
        F.regexp_extract(col, EMBEDDED_DATE_PATTERN, 1).try_cast("date").cast("timestamp_ntz"),
    )
    month_number = F.try_element_at(_month_numbers(), F.lower(F.regexp_extract(col, MONTH_NAME_PATTERN, 1)))
    named = F.when(
        col.rlike(MONTH_NAME_PATTERN),
        _date_from_parts(
            F.regexp_extract(col, MONTH_NAME_PATTERN, 3),
            month_number,
            F.regexp_extract(col, MONTH_NAME_PATTERN, 2),
        ),
    )
    first = F.regexp_extract(col, SLASH_PATTERN, 1)
    second = F.regexp_extract(col, SLASH_PATTERN, 2)
    year = F.regexp_extract(col, SLASH_PATTERN, 3)
    slashed = F.when(
        col.rlike(SLASH_PATTERN),
        F.coalesce(_date_from_parts(year, first, second), _date_from_parts(year, second, first)),
    )
    return F.coalesce(iso, embedded, named.cast("timestamp_ntz"), slashed.cast("timestamp_ntz"))


def year_label(ts: Column) -> Column:
    """Calendar year as ``yyyy``."""
    return F.date_format(ts, "yyyy")


def month_label(ts: Column) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(ts, "yyyy-MM")


def iso_week_label(ts: Column) -> Column:
    """ISO week-numbering year, ``-W`` and the two-digit ISO week (2021-01-03 is ``2020-W53``)."""
    return F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), ts), F.weekofyear(ts))


def span_months(first: Column, last: Column) -> Column:
    """Inclusive calendar months between two times: Δyear × 12 + Δmonth + 1."""
    return (
        (F.year(last) - F.year(first)) * 12 + (F.month(last) - F.month(first)) + 1
    ).cast("int")
