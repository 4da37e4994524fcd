"""Column builders: each takes and returns a ``pyspark.sql.Column``."""

from payout_analytics.functions.text import WHITESPACE, normalize_handle, normalize_text
from payout_analytics.functions.numbers import (
    NUMBER_PATTERN,
    parse_decimal,
    parse_double,
    round_cents,
    round_half_even_thousand,
)
from payout_analytics.functions.dates import (
    iso_week_label,
    month_label,
    parse_wall_clock,
    span_months,
    year_label,
)
from payout_analytics.functions.contest_fields import extract_pool_usd, repo_slug
from payout_analytics.functions.severity import severity_flags
from payout_analytics.functions.shares import clip_share, share_denominator

__all__ = [
    "WHITESPACE",
    "normalize_text",
    "normalize_handle",
    "NUMBER_PATTERN",
    "parse_decimal",
    "parse_double",
    "round_cents",
    "round_half_even_thousand",
    "parse_wall_clock",
    "year_label",
    "month_label",
    "iso_week_label",
    "span_months",
    "extract_pool_usd",
    "repo_slug",
    "severity_flags",
    "clip_share",
    "share_denominator",
]
