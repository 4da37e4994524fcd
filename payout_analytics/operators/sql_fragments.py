"""DuckDB SQL spellings of the column functions, used to state expected results.

Each operator module defines, beside its code, a DuckDB query (a ``*_SQL``
constant) that says what the operator returns over the raw export tables
``finding_rows`` and ``contest_rows``.  The test suite runs both and compares
them.  This module holds the shared expression builders and the common
``WITH`` clause of populations.
"""

from __future__ import annotations

from payout_analytics.functions.contest_fields import DEFAULT_REPO_ORG, POOL_PATTERN
from payout_analytics.functions.dates import (
    EMBEDDED_DATE_PATTERN,
    ISO_PATTERN,
    MONTH_ABBREVIATIONS,
    MONTH_NAME_PATTERN,
    MONTH_NAMES,
    SLASH_PATTERN,
)
from payout_analytics.functions.numbers import NUMBER_PATTERN
from payout_analytics.functions.text import WHITESPACE


def text(x: str) -> str:
    """Trimmed text, blank as null."""
    return f"nullif(trim({x}, '{WHITESPACE}'), '')"


def lower_unicode(x: str) -> str:
    """Full Unicode lower case; DuckDB maps U+0130 to a bare 'i', the JVM and Python to 'i' + U+0307."""
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


def decimal_number(x: str, precision: int, scale: int = 6) -> str:
    t = f"replace({x}, ',', '')"
    return f"(case when regexp_matches({t}, '{NUMBER_PATTERN}') then try_cast({t} as decimal({precision},{scale})) end)"


def double_number(x: str) -> str:
    t = f"replace({x}, ',', '')"
    return (
        f"(case when regexp_matches({t}, '{NUMBER_PATTERN}') and isfinite(try_cast({t} as double)) "
        f"then try_cast({t} as double) end)"
    )


def _month_number(name: str) -> str:
    cases = " ".join(
        f"when '{full}' then {i} when '{short}' then {i}"
        for i, (full, short) in enumerate(zip(MONTH_NAMES, MONTH_ABBREVIATIONS), start=1)
    )
    return f"(case lower({name}) {cases} end)"


def _date_of(y: str, m: str, d: str) -> str:
    return f"try_cast({y} || '-' || lpad(cast({m} as varchar), 2, '0') || '-' || lpad(cast({d} as varchar), 2, '0') as date)"


def wall_clock(x: str) -> str:
    iso_time = f"regexp_extract({x}, '{ISO_PATTERN}', 2)"
    iso_date = f"regexp_extract({x}, '{ISO_PATTERN}', 1)"
    time6 = (
        f"(case when length({iso_time}) = 5 then {iso_time} || ':00' "
        f"else substr({iso_time}, 1, 15) end)"
    )
    iso = (
        f"(case when regexp_matches({x}, '{ISO_PATTERN}') then "
        f"(case when {iso_time} = '' then cast(try_cast({iso_date} as date) as timestamp) "
        f"else try_cast({iso_date} || ' ' || {time6} as timestamp) end) end)"
    )
    embedded = (
        f"(case when regexp_matches({x}, '{EMBEDDED_DATE_PATTERN}') then "
        f"cast(try_cast(regexp_extract({x}, '{EMBEDDED_DATE_PATTERN}', 1) as date) as timestamp) end)"
    )
    mname = f"regexp_extract({x}, '{MONTH_NAME_PATTERN}', 1)"
    named = (
        f"(case when regexp_matches({x}, '{MONTH_NAME_PATTERN}') then cast("
        + _date_of(
            f"regexp_extract({x}, '{MONTH_NAME_PATTERN}', 3)",
            _month_number(mname),
            f"regexp_extract({x}, '{MONTH_NAME_PATTERN}', 2)",
        )
        + " as timestamp) end)"
    )
    a = f"regexp_extract({x}, '{SLASH_PATTERN}', 1)"
    b = f"regexp_extract({x}, '{SLASH_PATTERN}', 2)"
    y = f"regexp_extract({x}, '{SLASH_PATTERN}', 3)"
    slashed = (
        f"(case when regexp_matches({x}, '{SLASH_PATTERN}') then cast(coalesce("
        + _date_of(y, a, b)
        + ", "
        + _date_of(y, b, a)
        + ") as timestamp) end)"
    )
    return f"coalesce({iso}, {embedded}, {named}, {slashed})"


def pool_usd(x: str) -> str:
    digits = f"regexp_extract({x}, '{POOL_PATTERN}', 1)"
    return f"(case when {digits} <> '' then try_cast(replace({digits}, ',', '') as double) end)"


def repo_slug(x: str, org: str = DEFAULT_REPO_ORG) -> str:
    in_org = f"regexp_extract({x}, '(?i)github\\.com/{org}/([^/#?]+)', 1)"
    last = f"regexp_extract(regexp_replace({x}, '/+$', ''), '([^/]*)$', 1)"
    return f"coalesce(nullif({in_org}, ''), nullif({last}, ''))"


def flag(x: str, *prefixes: str) -> str:
    cond = " or ".join(f"starts_with(upper({x}), '{p}')" for p in prefixes)
    return f"(case when {cond} then 1 else 0 end)"


def iso_week(ts: str) -> str:
    return f"(cast(isoyear({ts}) as varchar) || '-W' || lpad(cast(week({ts}) as varchar), 2, '0'))"


def cents(x: str) -> str:
    return f"cast(round({x}, 2) as double)"


def share(value: str, maximum: str) -> str:
    denom = f"(case when {maximum} > 0 then cast({maximum} as double) else 1.0 end)"
    return f"greatest(0.0, least(100.0, cast({value} as double) / {denom} * 100.0))"


def span(first: str, last: str) -> str:
    return f"cast((year({last}) - year({first})) * 12 + (month({last}) - month({first})) + 1 as integer)"


def populations_sql(min_year: int = 2020) -> str:
    """The ``WITH`` clause defining every population over the raw tables."""
    f = {n: text(n) for n in ["contest", "handle", "finding", "risk", "award_coin"]}
    return f"""
WITH all_findings AS (
  SELECT * FROM (
    SELECT {f['contest']} AS contest, {f['handle']} AS handle, {f['finding']} AS finding, {f['risk']} AS risk,
           {double_number(text('score'))} AS score, {double_number(text('pie'))} AS pie,
           {double_number(text('split'))} AS split, {double_number(text('slice'))} AS slice,
           {decimal_number(text('award'), 28)} AS award, {f['award_coin']} AS award_coin,
           {decimal_number(text('award_usd'), 18)} AS award_usd
    FROM finding_rows) t
  WHERE contest IS NOT NULL AND handle IS NOT NULL
),
clean_contests AS (
  SELECT * FROM (
    SELECT {text('contestid')} AS contestid, {text('title')} AS title, {text('sponsor')} AS sponsor,
           {text('details')} AS details, {text('start_time')} AS start_time, {text('end_time')} AS end_time,
           {text('amount')} AS amount, {text('repo')} AS repo, {text('findings_repo')} AS findings_repo,
           coalesce({text('hide')}, '') AS hide, {text('league')} AS league
    FROM contest_rows) t
  WHERE contestid IS NOT NULL
),
parsed_contests AS (
  SELECT contestid, title, sponsor, repo, {wall_clock('start_time')} AS start_ts,
         cast({wall_clock('start_time')} AS date) AS start_date,
         cast({wall_clock('end_time')} AS date) AS end_date,
         {pool_usd('amount')} AS pool_usd, {repo_slug('repo')} AS repo_slug
  FROM clean_contests
),
dim AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY contestid
      ORDER BY title DESC NULLS LAST, sponsor DESC NULLS LAST, repo DESC NULLS LAST, start_ts DESC NULLS LAST,
               start_date DESC NULLS LAST, end_date DESC NULLS LAST, pool_usd DESC NULLS LAST,
               repo_slug DESC NULLS LAST) AS rk
    FROM parsed_contests) t
  WHERE rk = 1
),
joined AS (
  SELECT a.contest, a.handle, {lower_unicode('a.handle')} AS handle_norm, a.finding,
         coalesce(a.award_usd, 0)::decimal(18,6) AS usd, coalesce(a.award, 0)::decimal(28,6) AS native,
         coalesce(a.award_coin, 'USD') AS coin, d.title AS contest_title, d.sponsor AS contest_sponsor,
         d.repo, d.start_ts AS contest_start,
         {flag('a.finding', 'H-')} AS high, {flag('a.finding', 'M-', 'L-')} AS med_low, {flag('a.finding', 'G-')} AS gas
  FROM all_findings a JOIN dim d ON a.contest = d.contestid
),
dated AS (
  SELECT *, strftime(contest_start, '%Y') AS year, strftime(contest_start, '%Y-%m') AS month,
         {iso_week('contest_start')} AS week
  FROM joined WHERE contest_start IS NOT NULL
),
eligible AS (
  SELECT a.contest, a.handle, a.finding, coalesce(a.award_usd, 0)::decimal(18,6) AS usd
  FROM all_findings a
  WHERE a.contest IN (SELECT contestid FROM dim WHERE year(start_date) >= {min_year})
),
date_range AS (
  SELECT cast(cast(min(contest_start) AS date) AS timestamp) AS range_start,
         cast(cast(max(contest_start) AS date) AS timestamp) AS range_end
  FROM dated
),
in_range AS (
  SELECT d.* FROM dated d, date_range r WHERE d.contest_start BETWEEN r.range_start AND r.range_end
),
explore AS (
  SELECT * FROM in_range
  WHERE contest_title IS NOT NULL AND contest_sponsor IS NOT NULL AND repo IS NOT NULL
),
cells AS (
  SELECT contest, any_value(contest_title) AS contest_title, any_value(contest_sponsor) AS contest_sponsor,
         any_value(repo) AS contest_report_repo, any_value(contest_start) AS contest_start,
         handle, any_value(handle_norm) AS handle_norm,
         sum(native) AS native_amount, sum(usd) AS usd_amount, count(finding) AS total_reports,
         sum(high) AS high_all, sum(med_low) AS med_all, sum(gas) AS gas_all,
         list_sort(list(coin)) AS coins
  FROM explore GROUP BY contest, handle
),
contest_results AS (
  SELECT e.contest, d.repo_slug AS contest_report_repo, d.sponsor AS contest_sponsor, d.title AS contest_desc,
         d.start_date, d.end_date, d.pool_usd AS prize_pool_usd, e.handle, {lower_unicode('e.handle')} AS handle_norm,
         round(sum(e.usd), 2) AS prize_exact, count(*) AS total_reports,
         sum({flag('e.finding', 'H-')}) AS high_all, sum({flag('e.finding', 'M-', 'L-')}) AS med_all,
         sum({flag('e.finding', 'G-')}) AS gas_all
  FROM eligible e JOIN dim d ON e.contest = d.contestid
  GROUP BY e.contest, e.handle, d.repo_slug, d.sponsor, d.title, d.start_date, d.end_date, d.pool_usd
),
leaderboard AS (
  SELECT handle, {lower_unicode('handle')} AS handle_norm, round(sum(usd), 2) AS prize_exact,
         count(*) AS total_reports, sum({flag('finding', 'H-')}) AS high_all,
         sum({flag('finding', 'M-', 'L-')}) AS med_all, sum({flag('finding', 'G-')}) AS gas_all
  FROM eligible GROUP BY handle
)
"""


def with_populations(select_sql: str, min_year: int = 2020) -> str:
    """A complete DuckDB query: the population ``WITH`` clause followed by ``select_sql``."""
    return populations_sql(min_year) + select_sql
