"""The row populations every analysis starts from.

``ALL`` (cleaned findings) -> ``JOINED`` (contest exists) -> ``DATED`` (contest
start parsed) -> ``EXPLORE`` (default dashboard range, complete contest
fields); ``ELIGIBLE`` (start year >= ``min_year``) feeds the stored rollups.

Contest fields are parsed once per contest in :func:`contest_dimension` and
joined afterwards, for aggregations to findings that are already summed up
(:func:`finding_totals`).  The dimension is a small fraction of the
findings (about one contest per hundred findings); the join is left to AQE,
which broadcasts it while its measured size is under the broadcast threshold
and falls back to a sort-merge join (with skew splitting) beyond it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payout_analytics.functions import (
    extract_pool_usd,
    iso_week_label,
    month_label,
    normalize_handle,
    parse_wall_clock,
    repo_slug,
    severity_flags,
    year_label,
)
from payout_analytics.functions.contest_fields import DEFAULT_REPO_ORG
from payout_analytics.operators import sql_fragments as _sql
from payout_analytics.operators.cleaning import NATIVE_TYPE, USD_TYPE

DEFAULT_MIN_YEAR = 2020
DIMENSION_COLUMNS = [
    "contestid", "title", "sponsor", "repo", "start_ts", "start_date", "end_date", "pool_usd", "repo_slug",
]
ENRICHED_COLUMNS = [
    "contest", "handle", "handle_norm", "finding", "usd", "native", "coin", "contest_title",
    "contest_sponsor", "repo", "contest_start", "high", "med_low", "gas",
]
DATED_COLUMNS = [
    "contest", "handle", "handle_norm", "finding", "usd", "coin", "contest_title", "contest_sponsor",
    "repo", "contest_start", "year", "month", "week",
]
EXPLORE_COLUMNS = [
    "contest", "handle", "handle_norm", "finding", "usd", "native", "coin", "contest_title",
    "contest_sponsor", "repo", "contest_start", "year", "month", "week",
]
ELIGIBLE_COLUMNS = ["contest", "handle", "finding", "usd"]
MEASURES = ["usd", "native", "high", "med_low", "gas", "reports", "rows"]


def usd_or_zero(col: str = "award_usd") -> F.Column:
    return F.coalesce(F.col(col), F.lit(0).cast(USD_TYPE))


def contest_dimension(contests: DataFrame, org: str = DEFAULT_REPO_ORG, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parse each cleaned contest once: start, dates, USD pool and repository slug.

    ``extra`` names further cleaned columns to carry along unparsed.
    """
    start_ts = parse_wall_clock(F.col("start_time"))
    return contests.select(
        "contestid",
        "title",
        "sponsor",
        "repo",
        start_ts.alias("start_ts"),
        F.to_date(start_ts).alias("start_date"),
        F.to_date(parse_wall_clock(F.col("end_time"))).alias("end_date"),
        extract_pool_usd(F.col("amount")).alias("pool_usd"),
        repo_slug(F.col("repo"), org).alias("repo_slug"),
        *extra,
    )


def unique_contests(dimension: DataFrame) -> DataFrame:
    """One dimension row per contest id, so that joins never multiply findings.

    The export does not promise unique ids.  Exact repeats collapse; among
    conflicting rows the one whose parsed fields compare greatest (title,
    sponsor, repo, start, dates, pool, slug; nulls lowest) is kept, which
    prefers complete rows and does not depend on row order.
    """
    further = [c for c in dimension.columns if c not in DIMENSION_COLUMNS]
    order = [F.col(c).desc_nulls_last() for c in [*DIMENSION_COLUMNS[1:], *further]]
    window = Window.partitionBy("contestid").orderBy(*order)
    return dimension.withColumn("__rank", F.row_number().over(window)).filter(F.col("__rank") == 1).drop("__rank")


def joinable_dimension(contests: DataFrame, org: str = DEFAULT_REPO_ORG) -> DataFrame:
    """Parsed contests with one row per id: the side every findings join uses."""
    return unique_contests(contest_dimension(contests, org))


def finding_measures(findings: DataFrame) -> DataFrame:
    """Cleaned findings with what analyses sum up (``MEASURES``).

    ``usd`` and ``native`` read null as 0 and ``coin`` reads null as ``USD``;
    ``high``, ``med_low`` and ``gas`` are severity flags, ``reports`` is 1 for
    a finding with an id and ``rows`` is always 1.
    """
    flags = severity_flags(F.col("finding"))
    return findings.select(
        "contest",
        "handle",
        "finding",
        F.coalesce(F.col("award_coin"), F.lit("USD")).alias("coin"),
        usd_or_zero().alias("usd"),
        F.coalesce(F.col("award"), F.lit(0).cast(NATIVE_TYPE)).alias("native"),
        *[flag.alias(name) for name, flag in flags.items()],
        F.when(F.col("finding").isNotNull(), 1).otherwise(0).alias("reports"),
        F.lit(1).alias("rows"),
    )


def finding_totals(findings: DataFrame, keys: tuple[str, ...] = ("contest", "handle", "coin")) -> DataFrame:
    """The measures of cleaned findings summed up per contest, exact handle and coin, or by fewer ``keys``.

    Analyses join contests to these totals, not to findings: the sums are
    partial before the shuffle, so a contest or handle with a large share of
    all findings has few rows left by the time rows meet by contest.
    """
    return finding_measures(findings).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])


def participant_totals(findings: DataFrame) -> DataFrame:
    """The measures of cleaned findings summed up per contest and participant (lower-cased handle).

    For analyses that need neither spellings nor coins: contests are joined to one row per participant, which
    needs no further sum in the join's tasks.
    """
    participant = normalize_handle(F.col("handle")).alias("handle_norm")
    return finding_measures(findings).groupBy("contest", participant).agg(*[F.sum(m).alias(m) for m in MEASURES])


def looked_up(contests: DataFrame, measured: DataFrame) -> DataFrame:
    """Contests as the side that a join with ``measured`` looks up by hash if those are totals.

    A part of the totals has few contests, while sorting it for a merge would take several times its size in memory.
    """
    return contests if "finding" in measured.columns else contests.hint("shuffle_hash")


def with_contests(measured: DataFrame, dimension: DataFrame) -> DataFrame:
    """Findings or totals whose contest exists, with contest fields, period labels and ``handle_norm``.

    The labels are made once per contest.
    """
    contests = dimension.select(
        F.col("contestid").alias("contest"),
        F.col("title").alias("contest_title"),
        F.col("sponsor").alias("contest_sponsor"),
        "repo",
        F.col("start_ts").alias("contest_start"),
    )
    joined = measured.join(looked_up(with_period_labels(contests), measured), "contest", "inner")
    return joined if "handle_norm" in measured.columns else joined.withColumn("handle_norm", normalize_handle(F.col("handle")))


def enriched_findings(findings: DataFrame, dimension: DataFrame) -> DataFrame:
    """The JOINED population: findings whose contest exists, with measures and contest fields.

    Orphan findings drop; repeated rows stay.
    """
    return with_contests(finding_measures(findings), dimension)


def with_period_labels(df: DataFrame, ts: str = "contest_start") -> DataFrame:
    """Add ``year`` (yyyy), ``month`` (yyyy-MM) and ``week`` (ISO) labels of a time."""
    return df.withColumns(
        {
            "year": year_label(F.col(ts)),
            "month": month_label(F.col(ts)),
            "week": iso_week_label(F.col(ts)),
        }
    )


def dated_findings(joined: DataFrame) -> DataFrame:
    """The DATED population: joined findings (or totals) whose contest start parsed."""
    return joined.filter(F.col("contest_start").isNotNull())


def of_eligible_contests(measured: DataFrame, dimension: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Findings or totals of existing contests that started in or after ``min_year``."""
    allowed = dimension.filter(F.year("start_date") >= min_year).select(F.col("contestid").alias("contest"))
    return measured.join(looked_up(allowed, measured), "contest", "left_semi")


def eligible_findings(findings: DataFrame, dimension: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """The ELIGIBLE population: findings, with measures, of contests that started in or after ``min_year``."""
    return of_eligible_contests(finding_measures(findings), dimension, min_year)


def contests_with_findings(findings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Dimension rows of contests that at least one finding names."""
    named = findings.select(F.col("contest").alias("contestid")).distinct()
    return dimension.join(named, "contestid", "left_semi")


def default_date_range(findings: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row: midnight of the first and of the last contest start among DATED rows.

    Computed at contest grain (the dimension semi-joined to the contest ids
    that findings name), which reads only the ``contest`` column of the
    findings instead of the whole DATED population.
    """
    dated_contests = contests_with_findings(findings, dimension).filter(F.col("start_ts").isNotNull())
    return dated_contests.agg(
        F.to_date(F.min("start_ts")).cast("timestamp_ntz").alias("range_start"),
        F.to_date(F.max("start_ts")).cast("timestamp_ntz").alias("range_end"),
    )


def within_default_range(dimension: DataFrame, date_range: DataFrame) -> DataFrame:
    """Contests that started between the default range's two midnights, inclusive.

    The range is a one-row table, broadcast to every task.
    """
    return (
        dimension.crossJoin(F.broadcast(date_range))
        .filter(F.col("start_ts").between(F.col("range_start"), F.col("range_end")))
        .drop("range_start", "range_end")
    )


def complete_contest_fields(df: DataFrame) -> DataFrame:
    """Keep rows whose contest has a title, sponsor, repository and start."""
    return df.filter(
        F.col("contest_title").isNotNull()
        & F.col("contest_sponsor").isNotNull()
        & F.col("repo").isNotNull()
        & F.col("contest_start").isNotNull()
    )


def filter_date_range(df, start, end, whole_end_day: bool = False) -> DataFrame:
    """Keep rows whose contest start lies from ``start`` 00:00 to ``end`` 00:00, inclusive.

    Applied only when both bounds are given.  The end bound is midnight, so
    contests starting later on the end date drop, as the dashboard does;
    ``whole_end_day=True`` keeps the whole end date instead.
    """
    if start is None or end is None:
        return df
    low = F.lit(start).cast("date").cast("timestamp_ntz")
    high = F.lit(end).cast("date").cast("timestamp_ntz")
    if whole_end_day:
        return df.filter((F.col("contest_start") >= low) & (F.col("contest_start") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")))
    return df.filter(F.col("contest_start").between(low, high))


def filter_members(df: DataFrame, sponsors=None, handles=None, coins=None) -> DataFrame:
    """Three ANDed membership filters on sponsor, lower-cased handle and coin; an empty list filters nothing.

    Applied per contest, handle and coin, before any further grouping.  Matching is exact.
    """
    for column, values in (("contest_sponsor", sponsors), ("handle_norm", handles), ("coin", coins)):
        if values:
            df = df.filter(F.col(column).isin(sorted(set(values))))
    return df


def explore_population(measured: DataFrame, dimension: DataFrame, date_range: DataFrame) -> DataFrame:
    """The EXPLORE population: findings or totals of contests in the default range with complete fields."""
    return complete_contest_fields(with_contests(measured, within_default_range(dimension, date_range)))


class Populations:
    """The populations of one input snapshot, built lazily from the raw exports.

    Every attribute is a lazy DataFrame; nothing is computed until an action.
    Those named ``*_totals`` hold the same population summed up per contest,
    exact handle and coin, which is what aggregations should start from.
    Jobs that produce several outputs from one snapshot share these plans.
    """

    def __init__(
        self,
        raw_findings: DataFrame,
        raw_contests: DataFrame,
        min_year: int = DEFAULT_MIN_YEAR,
        org: str = DEFAULT_REPO_ORG,
    ):
        self.raw_findings = raw_findings
        self.raw_contests = raw_contests
        self.min_year = min_year
        self.org = org

    @cached_property
    def findings(self) -> DataFrame:
        from payout_analytics.operators.cleaning import clean_findings

        return clean_findings(self.raw_findings)

    @cached_property
    def contests(self) -> DataFrame:
        from payout_analytics.operators.cleaning import clean_contests

        return clean_contests(self.raw_contests)

    @cached_property
    def parsed_contests(self) -> DataFrame:
        return contest_dimension(self.contests, self.org)

    @cached_property
    def dimension(self) -> DataFrame:
        return unique_contests(self.parsed_contests)

    @classmethod
    def from_tables(cls, spark, folder: str, **kwargs) -> "Populations":
        from payout_analytics.sources.tables import contest_rows, finding_rows

        return cls(finding_rows(spark, folder), contest_rows(spark, folder), **kwargs)

    @cached_property
    def totals(self) -> DataFrame:
        return finding_totals(self.findings)

    @property
    def eligible_contests(self) -> DataFrame:
        """Dimension rows of contests that started in or after ``min_year``: joining them keeps ELIGIBLE findings."""
        return self.dimension.filter(F.year("start_date") >= self.min_year)

    @property
    def joined(self) -> DataFrame:
        return enriched_findings(self.findings, self.dimension)

    @property
    def joined_totals(self) -> DataFrame:
        return with_contests(self.totals, self.dimension)

    @property
    def dated(self) -> DataFrame:
        return dated_findings(self.joined)

    @property
    def dated_totals(self) -> DataFrame:
        return dated_findings(self.joined_totals)

    @property
    def dated_participants(self) -> DataFrame:
        """DATED summed up per contest and participant."""
        return dated_findings(with_contests(participant_totals(self.findings), self.dimension))

    @property
    def eligible(self) -> DataFrame:
        return eligible_findings(self.findings, self.dimension, self.min_year)

    @property
    def eligible_totals(self) -> DataFrame:
        """ELIGIBLE summed up per contest and exact handle: the stored rollups don't tell coins apart."""
        return of_eligible_contests(finding_totals(self.findings, ("contest", "handle")), self.dimension, self.min_year)

    @property
    def date_range(self) -> DataFrame:
        return default_date_range(self.findings, self.dimension)

    @property
    def in_range_totals(self) -> DataFrame:
        return with_contests(self.totals, within_default_range(self.dimension, self.date_range))

    @property
    def explore(self) -> DataFrame:
        return explore_population(finding_measures(self.findings), self.dimension, self.date_range)

    @property
    def explore_totals(self) -> DataFrame:
        return explore_population(self.totals, self.dimension, self.date_range)

    def explore_with(
        self,
        start=None,
        end=None,
        sponsors=None,
        handles=None,
        coins=None,
        whole_end_day: bool = False,
    ) -> DataFrame:
        """EXPLORE totals under explicit dashboard filters instead of the defaults.

        ``start``/``end`` (dates) apply only when both are given; the lists
        are exact membership filters, an empty list filtering nothing.
        """
        rows = filter_date_range(self.dated_totals, start, end, whole_end_day)
        return complete_contest_fields(filter_members(rows, sponsors, handles, coins))


# Expected results stated in DuckDB SQL over the raw export tables ------------

CONTEST_DIMENSION_SQL = _sql.with_populations("SELECT * FROM parsed_contests")

ENRICHED_FINDINGS_SQL = _sql.with_populations("SELECT * FROM joined")

DATED_FINDINGS_SQL = _sql.with_populations(f"SELECT {', '.join(DATED_COLUMNS)} FROM dated")

ELIGIBLE_FINDINGS_SQL = _sql.with_populations("SELECT * FROM eligible")

EXPLORE_POPULATION_SQL = _sql.with_populations(f"SELECT {', '.join(EXPLORE_COLUMNS)} FROM explore")


def population_counts(raw_findings: DataFrame, dimension: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Row accounting across the populations in a single pass over the raw findings.

    Each raw row is tagged with the populations it belongs to (one left join
    to a per-contest flag table and the one-row default range), and one
    aggregate sums the tags.  ``cells`` counts distinct (contest, exact
    handle) pairs of EXPLORE rows.
    """
    from payout_analytics.functions import normalize_text

    rows = raw_findings.select(
        normalize_text(F.col("contest")).alias("contest"), normalize_text(F.col("handle")).alias("handle")
    )
    date_range = default_date_range(rows.filter(F.col("contest").isNotNull() & F.col("handle").isNotNull()), dimension)
    flags = dimension.select(
        F.col("contestid").alias("contest"),
        F.lit(True).alias("known"),
        F.col("start_ts"),
        (F.year("start_date") >= min_year).alias("eligible_contest"),
        (F.col("title").isNotNull() & F.col("sponsor").isNotNull() & F.col("repo").isNotNull()).alias("complete"),
    )
    tagged = rows.join(flags, "contest", "left").crossJoin(F.broadcast(date_range))
    is_all = F.col("contest").isNotNull() & F.col("handle").isNotNull()
    joined = is_all & F.coalesce(F.col("known"), F.lit(False))
    dated = joined & F.col("start_ts").isNotNull()
    eligible = joined & F.coalesce(F.col("eligible_contest"), F.lit(False))
    explore = dated & F.col("complete") & F.col("start_ts").between(F.col("range_start"), F.col("range_end"))

    def count_if(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = tagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_if(is_all).alias("all_rows"),
        count_if(joined).alias("joined_rows"),
        count_if(dated).alias("dated_rows"),
        count_if(eligible).alias("eligible_rows"),
        count_if(explore).alias("explore_rows"),
        F.countDistinct(F.when(explore, F.struct("contest", "handle"))).alias("cells"),
    )
    zero = F.lit(0).cast("bigint")
    return counts.select(
        "raw_rows",
        *[F.coalesce(c, zero).alias(c) for c in ["all_rows", "joined_rows", "dated_rows", "eligible_rows", "explore_rows"]],
        (F.coalesce("all_rows", zero) - F.coalesce("joined_rows", zero)).alias("orphan_rows"),
        "cells",
    )


POPULATION_COUNTS_SQL = _sql.with_populations("""
SELECT (SELECT count(*) FROM finding_rows) AS raw_rows, (SELECT count(*) FROM all_findings) AS all_rows,
       (SELECT count(*) FROM joined) AS joined_rows, (SELECT count(*) FROM dated) AS dated_rows,
       (SELECT count(*) FROM eligible) AS eligible_rows, (SELECT count(*) FROM explore) AS explore_rows,
       (SELECT count(*) FROM all_findings) - (SELECT count(*) FROM joined) AS orphan_rows,
       (SELECT count(*) FROM (SELECT DISTINCT contest, handle FROM explore) t) AS cells
""")
