"""Answer every saved dashboard selection in one batch job.

A saved selection (a ``view_requests`` row) filters findings by a contest
start range and by lists of sponsors, handles and coins.  Rather than running
one query per request, all requests are matched to the data with a single
equi-join:

* findings are first aggregated to a *selection grain* (contest, exact
  handle, coin), which every filter can still be applied to;
* each request is expanded to the calendar months its date range covers
  (clamped to the months present in the data) and to the values of its most
  selective non-empty list (handles, else sponsors, else coins);
* each grain row is keyed by its start month and by its handle, sponsor and
  coin, and the join on (month, kind, value) yields only candidate pairs;
  the exact range and list conditions are applied after the join.

This is the bucketed range join pattern: no request is ever paired with the
whole table unless its own filters select the whole table.  The request side
is small and bounded (selections × months × list values), and AQE splits a
hot month on the data side if one occurs.

Requests are first reduced to their distinct *selections* (date range and
the three lists, lists sorted and deduplicated): many saved requests share a
selection (for example all requests without any filter), and each selection
is matched and aggregated once.  The per-selection answers reuse the
dashboard view functions with ``keys=["selection", ...]``, keep the largest
possible list length (100) and are then joined back to every request, which
keeps its own first ``n`` rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payout_analytics.functions import iso_week_label, month_label, year_label
from payout_analytics.operators import explore, participation, trends
from payout_analytics.operators import sql_fragments as sql
from payout_analytics.operators.explore import _share_within
from payout_analytics.operators.populations import MEASURES, complete_contest_fields
from payout_analytics.operators.ranking import top_n_per_group, with_shares_of_max
from payout_analytics.operators.selection_choices import offered_values, participant_spans
from payout_analytics.operators.selection_slices import instant, listed_kpis
from payout_analytics.session import run_dir, shared_dir, stored_rows

DEFAULT_N = 20
MIN_N = 5
MAX_N = 100
# Handles per period that are matched first to learn what a selection's leaders earn at least.
LIKELY_LEADERS = 5 * MAX_N
# Month bucket of rows whose contest has no parsed start (they only match
# requests without a date range).
NO_START = "0001-01-01"
# Filter lists in order of selectivity: (request column, key kind, data column).
LIST_FILTERS = [("handles", "h", "handle_norm"), ("sponsors", "s", "contest_sponsor"), ("coins", "c", "coin")]
FILTER_COLUMNS = ["range_start", "range_end", "sponsors", "handles", "coins"]
SELECTION_COLUMNS = ["selection", *FILTER_COLUMNS]
PERIOD_LABELS = {"month": month_label, "year": year_label, "week": iso_week_label}


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``n`` clamped to [5, 100] (null as 20), a range only when both dates are set,
    sorted distinct lists, and ``selection``: a key equal for requests with the same filters."""
    both = F.col("date_start").isNotNull() & F.col("date_end").isNotNull()
    empty = F.array().cast("array<string>")
    normalized = requests.select(
        "request_id",
        "view_name",
        F.least(F.greatest(F.coalesce(F.col("top_n"), F.lit(DEFAULT_N)), F.lit(MIN_N)), F.lit(MAX_N)).alias("n"),
        F.when(both, F.col("date_start").cast("timestamp_ntz")).alias("range_start"),
        F.when(both, F.col("date_end").cast("timestamp_ntz")).alias("range_end"),
        *[F.array_sort(F.array_distinct(F.coalesce(F.col(c), empty))).alias(c) for c in ("sponsors", "handles", "coins")],
        "period_label",
    )
    return normalized.withColumn("filters_key", F.sha2(F.to_json(F.struct(*FILTER_COLUMNS)), 256))


def with_selection_ids(normalized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the distinct selections; returns (requests with ``selection``, selections).

    The selections table (one row per distinct filter set, with a compact
    ``long`` id that later aggregations group by) is checkpointed to the
    shared checkpoint folder, so its ids stay fixed wherever it is reused.
    It has at most one row per saved request.
    """
    shared_dir(normalized.sparkSession)
    selections = (
        normalized.select("filters_key", *FILTER_COLUMNS)
        .dropDuplicates(["filters_key"])
        .withColumn("selection", F.monotonically_increasing_id())
        .checkpoint()
    )
    requests = normalized.join(selections.select("filters_key", "selection"), "filters_key").drop("filters_key")
    return requests, selections.drop("filters_key")


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.coalesce(F.trunc("contest_start", "month"), F.lit(NO_START).cast("date")))


def selection_grain(joined: DataFrame) -> DataFrame:
    """JOINED findings or totals of complete contests summed up per (contest, exact handle, coin), with period labels.

    Totals are summed up to that already.
    """
    keys = [*explore.CONTEST_KEYS, "month", "year", "week", "handle", "handle_norm", "coin"]
    rows = complete_contest_fields(joined)
    if "finding" in rows.columns:
        rows = rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return _with_bucket(rows.select(*keys, *MEASURES))


def month_span(dimension: DataFrame) -> DataFrame:
    """One row: the first and last contest-start month of the contest dimension.

    Request ranges are clamped to it, so an open or very wide range expands
    to at most the months that can hold data.
    """
    return dimension.agg(
        F.trunc(F.min("start_ts"), "month").alias("data_first"),
        F.trunc(F.max("start_ts"), "month").alias("data_last"),
    )


def match_requests(
    selections: DataFrame,
    grain: DataFrame,
    span: DataFrame,
    lists: tuple[str, ...] = ("sponsors", "handles", "coins"),
    floors: str | None = None,
    write_keys: bool = False,
    kept: tuple[str, ...] = (),
) -> DataFrame:
    """Pairs of (selection, grain row) where the row passes the selection's filters.

    ``selections`` has the columns of :func:`with_selection_ids`; ``span``
    is :func:`month_span` of the contests; ``lists`` names the list filters
    that apply (all three by default).  ``floors`` names a period column: rows
    then also need an ``at_most`` of their selection's floor for that period
    (see :func:`_match_leaders`).  With ``write_keys`` or floors, what selections look for is written first, so that
    the planner knows its size and need not shuffle the grain to learn it.  ``kept`` names filters to keep as columns.
    """
    columns = [*SELECTION_COLUMNS, "floors"] if floors else SELECTION_COLUMNS
    filters = [f for f in LIST_FILTERS if f[0] in lists]
    first = F.when(F.col("range_start").isNull(), F.col("data_first")).otherwise(
        F.greatest(F.trunc("range_start", "month"), F.col("data_first"))
    )
    last = F.when(F.col("range_end").isNull(), F.col("data_last")).otherwise(
        F.least(F.trunc("range_end", "month"), F.col("data_last"))
    )
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    months = F.when(
        F.col("range_start").isNull(), F.concat(months, F.array(F.lit(NO_START).cast("date")))
    ).otherwise(months)
    kind: Column = F.lit("*")
    values: Column = F.array(F.lit(""))
    for column, key, _ in reversed(filters):
        kind = F.when(F.size(column) > 0, F.lit(key)).otherwise(kind)
        values = F.when(F.size(column) > 0, F.col(column)).otherwise(values)
    selection_keys = (
        selections.select(*columns)
        .crossJoin(F.broadcast(span))
        .select(*columns, F.explode(months).alias("bucket"), kind.alias("kind"), values.alias("key_values"))
        .select(*columns, "bucket", "kind", F.explode("key_values").alias("key_value"))
    )
    if floors or write_keys:
        spark = selections.sparkSession
        path = run_dir(spark, "selection-keys")
        selection_keys.write.parquet(path)
        selection_keys = spark.read.parquet(path)
    grain_keys = grain.withColumn(
        "key",
        F.explode(
            F.array(
                F.struct(F.lit("*").alias("kind"), F.lit("").alias("key_value")),
                *[F.struct(F.lit(key).alias("kind"), F.col(data).alias("key_value")) for _, key, data in filters],
            )
        ),
    ).select("*", "key.kind", "key.key_value").drop("key")
    matched = grain_keys.join(selection_keys, ["bucket", "kind", "key_value"], "inner")
    condition = F.col("range_start").isNull() | F.col("contest_start").between(
        F.col("range_start"), F.col("range_end")
    )
    for column, _, data in filters:
        condition = condition & ((F.size(column) == 0) | F.array_contains(column, F.col(data)))
    if floors:
        floor = F.try_element_at("floors", F.col(floors))
        condition = condition & (floor.isNull() | (F.col("at_most") >= floor))
    return matched.filter(condition).drop("bucket", "kind", "key_value", "floors", *[c for c in FILTER_COLUMNS if c not in kept])


def _requests_of(requests: DataFrame, view: str) -> DataFrame:
    return normalize_requests(requests).filter(F.col("view_name") == view)


def _per_request(answers: DataFrame, normalized: DataFrame, ranked: bool = False) -> DataFrame:
    """Join per-selection answers back to every request; ranked answers keep each request's first n."""
    joined = normalized.select("request_id", "n", "selection").join(answers, "selection")
    if ranked:
        joined = joined.filter(F.col("rank") <= F.col("n"))
    return joined.drop("selection", "n")


def _top_handles(per_handle: DataFrame) -> DataFrame:
    """Top 100 handles of every selection from (selection, handle_norm, usd) totals, with shares."""
    ranked = top_n_per_group(
        per_handle.select("selection", "handle_norm", F.col("usd").cast("double").alias("usd_amount")),
        ["selection"],
        [F.col("usd_amount").desc(), F.col("handle_norm")],
        MAX_N,
    )
    return _share_within(ranked, "usd_amount", ["selection"])


def _handle_totals_by_match(matched: DataFrame) -> DataFrame:
    return matched.groupBy("selection", "handle_norm").agg(F.sum("usd").alias("usd"))


def _handle_prefix(per_contest: DataFrame, span: DataFrame) -> DataFrame:
    """Running USD and row totals per handle through every month from its first month to the data's last.

    One row per (handle, month) of the handle's active life; the running
    sums are windows partitioned by handle (at most one row per month).
    """
    monthly = per_contest.groupBy("handle_norm", "month_start").agg(
        F.sum("usd").alias("usd"), F.sum("rows").alias("rows")
    )
    first = monthly.groupBy("handle_norm").agg(F.min("month_start").alias("first_month"))
    dense = first.crossJoin(F.broadcast(span)).select(
        "handle_norm",
        F.explode(F.sequence("first_month", "data_last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )
    running = Window.partitionBy("handle_norm").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = dense.join(monthly, ["handle_norm", "month_start"], "left")
    return filled.select(
        "handle_norm",
        "month_start",
        F.sum(F.coalesce("usd", F.lit(0))).over(running).alias("usd_to"),
        F.sum(F.coalesce("rows", F.lit(0))).over(running).alias("rows_to"),
    )


def _open_selection_handle_totals(selections: DataFrame, per_contest: DataFrame, span: DataFrame) -> DataFrame:
    """Per (selection, handle_norm) USD of selections without list filters, from running totals.

    The whole months inside a selection's range are the difference of two
    running totals per handle; only the boundary months (the month of the
    range end, and the month of the range start unless the range starts on
    its first day) are read contest by contest.  Each selection touches
    about two rows per handle instead of every row in its range.
    ``per_contest`` holds (handle_norm, contest_start, month_start, usd, rows).
    """
    prefix = _handle_prefix(per_contest, span)
    lo_month = F.trunc("range_start", "month")
    hi_month = F.trunc("range_end", "month")
    lo_is_month_start = F.col("range_start") == lo_month.cast("timestamp_ntz")
    bounds = selections.crossJoin(F.broadcast(span)).select(
        "selection",
        "range_start",
        "range_end",
        F.when(F.col("range_start").isNull(), F.col("data_first"))
        .otherwise(
            F.greatest(F.when(lo_is_month_start, lo_month).otherwise(F.add_months(lo_month, 1)), F.col("data_first"))
        )
        .alias("first_whole"),
        F.when(F.col("range_start").isNull(), F.col("data_last"))
        .otherwise(F.least(F.add_months(hi_month, -1), F.col("data_last")))
        .alias("last_whole"),
        F.when(
            F.col("range_start").isNotNull(),
            F.array_distinct(F.when(lo_is_month_start, F.array(hi_month)).otherwise(F.array(lo_month, hi_month))),
        )
        .otherwise(F.array().cast("array<date>"))
        .alias("edge_months"),
    )
    whole = bounds.filter(F.col("first_whole") <= F.col("last_whole"))
    upper = whole.join(prefix, F.col("month_start") == F.col("last_whole")).select(
        "selection",
        "handle_norm",
        F.add_months("first_whole", -1).alias("before_month"),
        F.col("usd_to").alias("usd_hi"),
        F.col("rows_to").alias("rows_hi"),
    )
    lower = prefix.select(
        "handle_norm",
        F.col("month_start").alias("before_month"),
        F.col("usd_to").alias("usd_lo"),
        F.col("rows_to").alias("rows_lo"),
    )
    interior = upper.join(lower, ["handle_norm", "before_month"], "left").select(
        "selection",
        "handle_norm",
        (F.col("usd_hi") - F.coalesce("usd_lo", F.lit(0))).alias("usd"),
        (F.col("rows_hi") - F.coalesce("rows_lo", F.lit(0))).alias("rows"),
    )
    edges = (
        bounds.select("selection", "range_start", "range_end", F.explode("edge_months").alias("month_start"))
        .join(per_contest, "month_start")
        .filter(F.col("contest_start").between(F.col("range_start"), F.col("range_end")))
        .select("selection", "handle_norm", "usd", "rows")
    )
    totals = interior.unionByName(edges).groupBy("selection", "handle_norm").agg(
        F.sum("usd").alias("usd"), F.sum("rows").alias("rows")
    )
    return totals.filter(F.col("rows") > 0).select("selection", "handle_norm", "usd")


def _handle_totals(selections: DataFrame, joined: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per (selection, handle_norm) USD of every selection.

    Selections with list filters are matched row by row (their lists make
    the match selective).  Selections without lists each select a whole
    range of months and are answered from running per-handle totals, built from a (handle, contest start) table
    that is checkpointed once, so every selection costs about two rows per
    handle rather than every row in its range.
    """
    span = month_span(dimension)
    no_lists = (F.size("sponsors") == 0) & (F.size("handles") == 0) & (F.size("coins") == 0)
    open_selections = selections.filter(no_lists)
    listed = _handle_totals_by_match(match_requests(selections.filter(~no_lists), selection_grain(joined), span))
    per_contest = (
        complete_contest_fields(joined)
        .groupBy("handle_norm", "contest_start")
        .agg(F.sum("usd").alias("usd"), F.sum("rows").alias("rows"))
        .withColumn("month_start", F.trunc("contest_start", "month"))
    )
    per_contest = stored_rows(per_contest, "handle-totals")
    return listed.unionByName(_open_selection_handle_totals(open_selections, per_contest, span))


def saved_view_top_handles(requests: DataFrame, joined: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every 'top_handles' request: its top n lower-cased handles by USD under its own filters.

    Selections without list filters are answered from running per-handle
    totals (see :func:`_open_selection_handle_totals`); the others by row
    matching.
    """
    normalized, selections = with_selection_ids(_requests_of(requests, "top_handles"))
    answers = _top_handles(_handle_totals(selections, joined, dimension))
    return _per_request(answers, normalized, ranked=True).select(
        "request_id", "rank", "handle_norm", "usd_amount", "share_pct"
    )


def _period_top(matched: DataFrame, normalized: DataFrame, period: str) -> DataFrame:
    """Per request: the top n handles of its chosen period (its label, else the latest with rows)."""
    per_handle = matched.groupBy("selection", period, "handle_norm").agg(
        F.sum("usd").cast("double").alias("usd_amount")
    )
    ranked = top_n_per_group(
        per_handle, ["selection", period], [F.col("usd_amount").desc(), F.col("handle_norm")], MAX_N
    )
    shared = _share_within(ranked, "usd_amount", ["selection", period])
    latest = per_handle.groupBy("selection").agg(F.max(period).alias("latest"))
    chosen = (
        normalized.select("request_id", "n", "selection", "period_label")
        .join(latest, "selection")
        .select("request_id", "n", "selection", F.coalesce("period_label", "latest").alias(period))
    )
    return (
        chosen.join(shared, ["selection", period])
        .filter(F.col("rank") <= F.col("n"))
        .select("request_id", period, "rank", "handle_norm", "usd_amount", "share_pct")
    )


def narrow_to_period(normalized: DataFrame, period: str) -> DataFrame:
    """Shrink the range of requests that name a period label to that period.

    Such a request only reads rows of its period, so matching the rest of
    its range is wasted work.  A label that names no valid period gives an
    empty range.  Requests without a label keep their range: with lists, their
    period is the latest one with matching rows, which needs the whole range.
    """
    pattern = r"^[0-9]{4}-[0-9]{2}$" if period == "month" else r"^[0-9]{4}$"
    first_day = F.concat(F.col("period_label"), F.lit("-01" if period == "month" else "-01-01"))
    start = F.when(F.col("period_label").rlike(pattern), first_day.try_cast("date").cast("timestamp_ntz"))
    months = 1 if period == "month" else 12
    last_instant = F.add_months(start.cast("date"), months).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")
    labelled = F.col("period_label").isNotNull()
    valid = start.isNotNull()
    low = F.greatest(F.coalesce("range_start", start), start)
    high = F.least(F.coalesce("range_end", last_instant), last_instant)
    empty_low = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    empty_high = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    return normalized.withColumns(
        {
            "range_start": F.when(labelled, F.when(valid, low).otherwise(empty_low)).otherwise(F.col("range_start")),
            "range_end": F.when(labelled, F.when(valid, high).otherwise(empty_high)).otherwise(F.col("range_end")),
        }
    ).withColumn("filters_key", F.sha2(F.to_json(F.struct(*FILTER_COLUMNS)), 256))


def with_latest_period(normalized: DataFrame, grain: DataFrame, period: str) -> DataFrame:
    """Requests without lists and without a label get the label of the latest period that has rows in their range.

    They then read one period instead of their whole range, and those that cover it in full share one selection.
    A range ends at a midnight, so of the contest starts that a midnight is the first to include only the latest
    can be a range's last one: one start a calendar day at most, kept in a single row.
    """
    day = F.to_date("contest_start")
    included_from = F.when(F.col("contest_start") == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))
    starts = (
        grain.groupBy(included_from)
        .agg(F.max(F.struct("contest_start", F.col(period).alias("label"))).alias("last"))
        .agg(F.collect_list("last").alias("starts"))
    )
    in_range = F.filter(
        "starts",
        lambda start: F.col("range_start").isNull()
        | start["contest_start"].between(F.col("range_start"), F.col("range_end")),
    )
    no_lists = (F.size("sponsors") == 0) & (F.size("handles") == 0) & (F.size("coins") == 0)
    return (
        normalized.crossJoin(F.broadcast(starts))
        .withColumn("period_label", F.coalesce("period_label", F.when(no_lists, F.array_max(in_range)["label"])))
        .drop("starts")
    )


def _match_leaders(selections: DataFrame, grain: DataFrame, span: DataFrame, period: str) -> DataFrame:
    """Matched rows of all handles that can be among the first ``MAX_N`` of a selection's period.

    Whatever a selection filters, a handle earns no more in it than the sum of its positive amounts in the period
    (``at_most``).  The handles for which that is greatest are matched first.  What the last of the first ``MAX_N``
    among them earns is the selection's floor: handles that can't reach it are left out, so that a selection
    does not cost a row for every participant of its period.  Without ``MAX_N`` such handles there is no floor.
    """
    rows = grain.select("bucket", "contest_start", "contest_sponsor", "coin", "handle_norm", period, "usd")
    earned = F.sum(F.greatest(F.col("usd"), F.lit(0))).cast("double")
    limits = rows.groupBy(period, "handle_norm").agg(earned.alias("at_most"))
    order = [F.col("at_most").desc(), F.col("handle_norm")]
    likely = top_n_per_group(limits, [period], order, LIKELY_LEADERS).select(period, "handle_norm", "at_most")
    no_floors = selections.withColumn("floors", F.lit(None).cast("map<string,double>"))
    first = match_requests(no_floors, rows.join(F.broadcast(likely), [period, "handle_norm"]), span, floors=period)
    totals = first.groupBy("selection", period, "handle_norm").agg(F.sum("usd").cast("double").alias("usd_amount"))
    last = top_n_per_group(totals, ["selection", period], [F.col("usd_amount").desc(), F.col("handle_norm")], MAX_N)
    floors = last.filter(F.col("rank") == MAX_N).groupBy("selection").agg(
        F.map_from_entries(F.collect_list(F.struct(period, "usd_amount"))).alias("floors")
    )
    return match_requests(
        selections.join(floors, "selection", "left"), rows.join(limits, [period, "handle_norm"]), span, floors=period
    )


def _income_top(requests: DataFrame, joined: DataFrame, dimension: DataFrame, view: str, period: str) -> DataFrame:
    grain = selection_grain(joined)
    requested = with_latest_period(_requests_of(requests, view), grain, period)
    normalized, selections = with_selection_ids(narrow_to_period(requested, period))
    matched = _match_leaders(selections, grain, month_span(dimension), period)
    totals = matched.groupBy("selection", period, "handle_norm").agg(F.sum("usd").alias("usd"))
    return _period_top(stored_rows(totals, "selection-totals"), normalized, period)


def saved_view_month_top(requests: DataFrame, joined: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every 'monthly_income' request: top n handles of its chosen (or latest) month."""
    return _income_top(requests, joined, dimension, "monthly_income", "month")


def saved_view_year_top(requests: DataFrame, joined: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every 'yearly_income' request: top n handles of its chosen (or latest) year."""
    return _income_top(requests, joined, dimension, "yearly_income", "year")


def _contest_totals(rows: DataFrame) -> DataFrame:
    """Per contest start: cells (distinct contests and exact handles), contests and USD."""
    per_cell = rows.groupBy("contest", "contest_start", "handle").agg(F.sum("usd").alias("usd"))
    per_contest = per_cell.groupBy("contest", "contest_start").agg(F.count(F.lit(1)).alias("cells"), F.sum("usd").alias("usd"))
    return _with_bucket(
        per_contest.groupBy("contest_start").agg(
            F.sum("cells").alias("cells"), F.count(F.lit(1)).alias("contests"), F.sum("usd").alias("usd")
        )
    )


def _handle_starts(rows: DataFrame) -> DataFrame:
    """Distinct (handle_norm, contest start) points with the handle's previous start and both months.

    A handle is active in a range [lo, hi] exactly once through its first
    start inside the range, i.e. the one point with lo <= start <= hi and
    previous start < lo.  The per-handle window sorts distinct starts, which
    are bounded by the number of contests even for the busiest handle.
    """
    points = rows.select("handle_norm", "contest_start").distinct()
    previous = F.lag("contest_start").over(Window.partitionBy("handle_norm").orderBy("contest_start"))
    return points.withColumn("prev_start", previous).withColumns(
        {
            "start_month": F.trunc("contest_start", "month"),
            "prev_month": F.coalesce(F.trunc("prev_start", "month"), F.lit(NO_START).cast("date")),
        }
    )


def _starts_by_day(points: DataFrame) -> DataFrame:
    """The number of points of :func:`_handle_starts` per day of both starts.

    Ranges begin and end at midnights, so all starts between two midnights pass the same ranges: they count as noon.
    """

    def noon(time: str) -> Column:
        day = F.to_date(time).cast("timestamp_ntz")
        return F.when(F.col(time) > day, day + F.expr("INTERVAL 12 HOURS")).otherwise(day).alias(time)

    return (
        points.select("start_month", "prev_month", noon("contest_start"), noon("prev_start"))
        .groupBy("start_month", "prev_month", "contest_start", "prev_start")
        .agg(F.count(F.lit(1)).alias("points"))
    )


def _open_selection_kpis(selections: DataFrame, rows: DataFrame, span: DataFrame) -> DataFrame:
    """KPIs of selections without any list filter, without pairing them with every row.

    Cells, contests and USD add up over contests, so they come from one row
    per contest start matched by month buckets.  Distinct participants in [lo, hi]
    are counted as points (start, previous start) with lo <= start <= hi and
    previous < lo, which is A - B with A = #(start <= hi, previous < lo) and
    B = #(start < lo).  Whole months are read from a (start month, previous
    month) histogram of at most months² rows; only the boundary months (the
    month of hi for A, the month of lo for the previous start in A and for B)
    are matched, with the points counted per day.  An open range counts every handle once.
    """
    contests = match_requests(selections, _contest_totals(rows), span, lists=()).groupBy("selection").agg(
        F.sum("cells").alias("cells"), F.sum("contests").alias("contests"), F.sum("usd").alias("usd")
    )
    points = stored_rows(_starts_by_day(_handle_starts(rows)), "handle-starts")
    histogram = points.groupBy("start_month", "prev_month").agg(F.sum("points").alias("points"))
    ranged = selections.filter(F.col("range_start").isNotNull()).select(
        "selection",
        F.col("range_start").alias("lo"),
        F.col("range_end").alias("hi"),
        F.trunc("range_start", "month").alias("lo_month"),
        F.trunc("range_end", "month").alias("hi_month"),
    )
    months = ranged.crossJoin(F.broadcast(span)).select(
        "*",
        F.explode(
            F.when(
                F.col("data_first") <= F.col("data_last"),
                F.sequence("data_first", "data_last", F.expr("INTERVAL 1 MONTH")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("start_month"),
    )
    a_whole = (
        months.filter(F.col("start_month") < F.col("hi_month"))
        .join(histogram, "start_month")
        .filter(F.col("prev_month") < F.col("lo_month"))
        .select("selection", F.col("points").alias("count"))
    )
    b_whole = (
        months.filter(F.col("start_month") < F.col("lo_month"))
        .join(histogram, "start_month")
        .select("selection", (-F.col("points")).alias("count"))
    )
    before_lo = F.col("prev_start").isNull() | (F.col("prev_start") < F.col("lo"))
    a_last_month = (
        ranged.join(points, F.col("start_month") == F.col("hi_month"))
        .filter((F.col("contest_start") <= F.col("hi")) & before_lo)
        .select("selection", F.col("points").alias("count"))
    )
    a_previous_in_lo = (
        ranged.join(points, F.col("prev_month") == F.col("lo_month"))
        .filter((F.col("start_month") < F.col("hi_month")) & (F.col("prev_start") < F.col("lo")))
        .select("selection", F.col("points").alias("count"))
    )
    b_first_month = (
        ranged.join(points, F.col("start_month") == F.col("lo_month"))
        .filter(F.col("contest_start") < F.col("lo"))
        .select("selection", (-F.col("points")).alias("count"))
    )
    signed = a_whole.unionByName(b_whole).unionByName(a_last_month).unionByName(a_previous_in_lo).unionByName(
        b_first_month
    )
    in_range = (
        signed.groupBy("selection")
        .agg(F.sum("count").alias("unique_handles"))
        .join(ranged.select("selection", "lo", "hi"), "selection")
        .select("selection", F.when(F.col("hi") >= F.col("lo"), F.col("unique_handles")).otherwise(0).alias("unique_handles"))
    )
    everyone = points.filter(F.col("prev_start").isNull()).agg(F.coalesce(F.sum("points"), F.lit(0)).alias("unique_handles"))
    unranged = selections.filter(F.col("range_start").isNull()).select("selection").crossJoin(F.broadcast(everyone))
    handles = in_range.unionByName(unranged)
    return contests.join(handles, "selection", "full_outer").select(
        "selection", "cells", "unique_handles", "contests", F.col("usd").cast("double").alias("total_usd")
    )


def saved_view_kpis(requests: DataFrame, joined: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cells, participants, contests and USD for every request; zeros when nothing matches.

    Selections with a list filter are counted slice by slice (:func:`listed_kpis`), without a row per match;
    selections with only a date range, or none, take the additive and histogram path of
    :func:`_open_selection_kpis`.
    """
    normalized, selections = with_selection_ids(normalize_requests(requests))
    columns = ["contest", "contest_start", "contest_sponsor", "handle", "handle_norm", "coin", "usd"]
    rows = selection_grain(joined).select(*columns)
    span = month_span(dimension)
    no_lists = (F.size("sponsors") == 0) & (F.size("handles") == 0) & (F.size("coins") == 0)
    listed = listed_kpis(rows, selections.filter(~no_lists))
    per_selection = listed.unionByName(_open_selection_kpis(selections.filter(no_lists), rows, span))
    zero = F.lit(0).cast("bigint")
    return normalized.select("request_id", "selection").join(per_selection, "selection", "left").select(
        "request_id",
        F.coalesce("cells", zero).cast("bigint").alias("cells"),
        F.coalesce("unique_handles", zero).cast("bigint").alias("unique_handles"),
        F.coalesce("contests", zero).cast("bigint").alias("contests"),
        F.coalesce("total_usd", F.lit(0.0)).alias("total_usd"),
    )


def saved_view_facets(requests: DataFrame, joined: DataFrame) -> DataFrame:
    """Cascading filter choices per request: sponsors (date filter), handles (+ sponsors), coins (+ handles).

    All JOINED rows count, of complete contests or not.  Each facet is looked up in the distinct values of the columns
    that it and its filters read (see :func:`offered_values`).  Coins of requests that list handles read
    only the rows of listed handles.  Within a request's facet, values ascend.
    """
    asked = normalize_requests(requests)
    rows = joined.withColumn("instant", F.coalesce(instant("contest_start"), F.lit(0)))

    def filled(value: str, *columns: str) -> DataFrame:
        kept = rows.filter(F.col(value).isNotNull() & (F.col(value) != ""))
        return stored_rows(kept.select("instant", value, *columns).distinct(), "facets")

    lists_handles = F.size("handles") > 0
    listed = asked.select(F.explode("handles").alias("handle_norm")).distinct()
    coins = filled("coin", "contest_sponsor", "handle_norm").join(listed, "handle_norm", "left_semi")
    facets = [
        ("coin", offered_values(filled("coin", "contest_sponsor"), "coin", asked.filter(~lists_handles), ("sponsors",))),
        (
            "coin",
            offered_values(coins, "coin", asked.filter(lists_handles), ("sponsors", "handles"), by="handle_norm")
            .distinct()
            .orderBy("request_id", "value"),
        ),
        ("handle", offered_values(filled("handle_norm", "contest_sponsor"), "handle_norm", asked, ("sponsors",))),
        ("sponsor", offered_values(filled("contest_sponsor"), "contest_sponsor", asked)),
    ]
    return reduce(
        DataFrame.unionByName, [found.select("request_id", F.lit(facet).alias("facet"), "value") for facet, found in facets]
    )


def _range_participants(selections: DataFrame, grain: DataFrame, span: DataFrame, period: str) -> DataFrame:
    """Distinct participants per (selection, period) of selections without lists, from few rows per period.

    Where a range covers a period's beginning, its participants are those whose first start in the period is in
    range; where it covers only the end, those whose last one is.  So counts per first and per last start answer
    both.  Only a range that begins and ends inside one period is matched with the rows of its own days.
    """
    per_handle = grain.groupBy(period, "handle_norm").agg(
        F.min("contest_start").alias("first"), F.max("contest_start").alias("last")
    )
    bounds = grain.groupBy(period).agg(
        F.min("contest_start").alias("period_first"), F.max("contest_start").alias("period_last")
    )
    ranges = selections.select("selection", "range_start", "range_end")

    def matched(chosen: DataFrame, rows: DataFrame) -> DataFrame:
        found = match_requests(chosen, _with_bucket(rows), span, lists=())
        return found.join(ranges, "selection").join(bounds, period)

    def by_start(which: str) -> DataFrame:
        counts = per_handle.groupBy(period, F.col(which).alias("contest_start")).agg(
            F.count(F.lit(1)).alias("participants")
        )
        return matched(selections, counts)

    has_beginning = F.col("range_start").isNull() | (F.col("range_start") <= F.col("period_first"))
    has_end = F.col("range_end").isNull() | (F.col("range_end") >= F.col("period_last"))
    counted = (
        by_start("first").filter(has_beginning)
        .unionByName(by_start("last").filter(~has_beginning & has_end))
        .groupBy("selection", period)
        .agg(F.sum("participants").alias("participants"))
    )
    label = PERIOD_LABELS[period]
    inside = selections.filter(label(F.col("range_start")) == label(F.col("range_end")))
    starts = grain.select(period, "handle_norm", "contest_start").distinct()
    partly = matched(inside, starts).filter(~has_beginning & ~has_end)
    return counted.unionByName(trends.participant_counts(partly, period, ["selection"]))


def _requested_cells(grain: DataFrame, requests: DataFrame, span: DataFrame) -> DataFrame:
    """Per request the cells that it matches, with their sums over its coins.

    A cell keeps its coins as an array, so the pairs of requests and cells need no further grouping: they are made
    where they are used, and neither shuffled nor stored.
    """
    measures = {"usd": "usd_exact", "reports": "total_reports", "high": "high_all", "med_low": "med_all", "gas": "gas_all"}
    cells = grain.groupBy("bucket", *explore.CONTEST_KEYS, "handle", "handle_norm").agg(
        *[F.sum(measure).alias(name) for measure, name in measures.items()],
        F.collect_list(F.struct("coin", *measures)).alias("per_coin"),
    )
    cells = stored_rows(cells, "cells")
    asked = requests.withColumn("selection", F.col("request_id"))
    matched = match_requests(asked, cells, span, lists=("sponsors", "handles"), write_keys=True, kept=("coins",))
    of_coins = F.filter("per_coin", lambda part: F.array_contains("coins", part["coin"]))
    all_coins = F.size("coins") == 0

    def total(measure: str, name: str) -> Column:
        kind = cells.schema[name].dataType
        listed = F.aggregate(of_coins, F.lit(0).cast(kind), lambda found, part: (found + part[measure]).cast(kind))
        return F.when(all_coins, F.col(name)).otherwise(listed).alias(name)

    return matched.filter(all_coins | F.exists("per_coin", lambda part: F.array_contains("coins", part["coin"]))).select(
        F.col("selection").alias("request_id"), *explore.CONTEST_KEYS, "handle", *[total(*pair) for pair in measures.items()]
    )


def answer_view_requests(requests: DataFrame, joined: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every saved selection answered with its own view's rows, as JSON payloads.

    One row per answer row: ``request_id``, ``view_name`` and ``payload`` (the
    view's columns as a JSON object).

    A selection is matched with single rows only where its view needs them:
    for its lists, for the payout table, whose result has a row per cell, and
    for participation spans.  Otherwise it reads sums: top contests and totals
    come from one row per contest unless handles or coins are filtered, top
    handles from running totals, participants from their first and last starts
    per period.  Income requests are matched only within their period if they
    name one or have no lists.

    Matches are never stored, as they grow with selections times rows.  Where they are summed up per participant or
    contest, the rows are dealt by that first, so that each task sums up its own matches.  Views with few rows
    per selection are written one after another, so no plan holds more than one of them.  Payout tables and
    participation spans are as large as their matches: they are made as the result is read.
    """
    shared_dir(requests.sparkSession)
    grain = selection_grain(joined)
    span = month_span(dimension)
    requested = normalize_requests(requests)
    view = F.col("view_name")

    def income(name: str, period: str) -> DataFrame:
        return narrow_to_period(with_latest_period(requested.filter(view == name), grain, period), period)

    requested = (
        requested.filter(~view.isin("monthly_income", "yearly_income"))
        .unionByName(income("monthly_income", "month"))
        .unionByName(income("yearly_income", "year"))
    )
    normalized, selections = with_selection_ids(requested)
    whole_contests = (F.size("handles") == 0) & (F.size("coins") == 0)
    from_sums = F.when(view.isin("top_contests", "monthly_total", "yearly_total"), whole_contests).when(
        view.isin("top_handles", "monthly_participants", "yearly_participants", "weekly_participants"),
        whole_contests & (F.size("sponsors") == 0),
    )
    normalized = normalized.withColumn("from_sums", F.coalesce(from_sums, F.lit(False))).checkpoint()
    keys = ["selection"]

    def used(condition: Column) -> DataFrame:
        return selections.join(normalized.filter(condition).select("selection").distinct(), "selection", "left_semi")

    contests = grain.groupBy("bucket", "contest", "contest_title", "contest_sponsor", "contest_start", "month", "year").agg(
        F.sum("usd").alias("usd"), F.countDistinct("handle_norm").alias("unique_handles")
    )
    contests = stored_rows(contests, "contest-totals")
    per_contest = grain.groupBy("handle_norm", "contest_start", F.col("bucket").alias("month_start")).agg(
        F.sum("usd").alias("usd"), F.sum("rows").alias("rows")
    )

    def by_rows(name: str, dealt_by: str) -> DataFrame:
        asked = used((view == name) & ~F.col("from_sums"))
        return match_requests(asked, grain.repartition(dealt_by), span, write_keys=True)

    def by_sums(name: str) -> DataFrame:
        return used((view == name) & F.col("from_sums"))

    def by_contest(name: str) -> DataFrame:
        return match_requests(by_sums(name), contests, span, lists=("sponsors",), write_keys=True)

    def back(name: str, answers: DataFrame, ranked: bool = False) -> DataFrame:
        return _per_request(answers, normalized.filter(view == name), ranked)

    def top_handles() -> DataFrame:
        listed = _handle_totals_by_match(by_rows("top_handles", "handle_norm"))
        return _top_handles(
            listed.unionByName(_open_selection_handle_totals(by_sums("top_handles"), per_contest, span))
        )

    def top_contests() -> DataFrame:
        listed = explore.contest_totals(by_rows("top_contests", "contest").withColumnRenamed("usd", "usd_exact"), keys)
        return explore.rank_contests(
            listed.unionByName(by_contest("top_contests").select(*listed.columns)), n=MAX_N, keys=keys
        )

    def total(name: str, period: str) -> DataFrame:
        columns = ["selection", period, "usd"]
        rows = by_rows(name, "contest").select(*columns).unionByName(by_contest(name).select(*columns))
        return back(name, trends.period_total(rows, period, keys=keys))

    def participants(name: str, period: str) -> DataFrame:
        listed = trends.participant_counts(by_rows(name, "handle_norm"), period, keys)
        counts = listed.unionByName(_range_participants(by_sums(name), grain, span, period))
        return back(name, trends.participant_shares(counts, period, keys=keys))

    def income_top(name: str, period: str) -> DataFrame:
        return _period_top(by_rows(name, "handle_norm"), normalized.filter(view == name), period)

    def answered(name: str, df: DataFrame) -> DataFrame:
        payload = F.to_json(F.struct(*[c for c in df.columns if c != "request_id"]))
        return df.select("request_id", F.lit(name).alias("view_name"), payload.alias("payload"))

    def maxima(df: DataFrame) -> DataFrame:
        return stored_rows(df, "maxima")

    answers = {
        "top_handles": back("top_handles", top_handles(), ranked=True),
        "top_contests": back("top_contests", top_contests(), ranked=True),
        "monthly_income": income_top("monthly_income", "month"),
        "yearly_income": income_top("yearly_income", "year"),
        "monthly_total": total("monthly_total", "month"),
        "yearly_total": total("yearly_total", "year"),
        "monthly_participants": participants("monthly_participants", "month"),
        "yearly_participants": participants("yearly_participants", "year"),
        "weekly_participants": participants("weekly_participants", "week"),
    }
    path = run_dir(requests.sparkSession, "view-answers")
    for name, df in answers.items():
        answered(name, df).write.mode("append").parquet(path)
    cells = _requested_cells(grain, normalized.filter(view == "payout_table"), span)
    spans = participation.described_spans(
        participant_spans(grain, normalized.filter(view == "participation_span")), ["request_id"]
    )
    return (
        requests.sparkSession.read.parquet(path)
        .unionByName(answered("payout_table", explore.payout_details(cells, ["request_id"], maxima)))
        .unionByName(
            answered("participation_span", with_shares_of_max(spans, participation.SPAN_SHARES, ["request_id"], maxima))
        )
    )


# Expected results stated in DuckDB SQL (a brute-force pairing of every request
# with every row, which is only practical on small test tables) ---------------


_REQUESTS = f"""
, req AS (
  SELECT request_id, view_name, least(greatest(coalesce(top_n, {DEFAULT_N}), {MIN_N}), {MAX_N}) AS n,
         CASE WHEN date_start IS NOT NULL AND date_end IS NOT NULL THEN cast(date_start AS timestamp) END AS rs,
         CASE WHEN date_start IS NOT NULL AND date_end IS NOT NULL THEN cast(date_end AS timestamp) END AS re,
         sponsors, handles, coins, period_label
  FROM view_requests),
sel AS (
  SELECT r.request_id, r.view_name, r.n, r.period_label, j.*,
         strftime(j.contest_start, '%Y-%m') AS month, strftime(j.contest_start, '%Y') AS year
  FROM req r JOIN joined j
    ON (r.rs IS NULL OR j.contest_start BETWEEN r.rs AND r.re)
   AND (len(r.sponsors) = 0 OR list_contains(r.sponsors, j.contest_sponsor))
   AND (len(r.handles) = 0 OR list_contains(r.handles, j.handle_norm))
   AND (len(r.coins) = 0 OR list_contains(r.coins, j.coin))
  WHERE j.contest_title IS NOT NULL AND j.contest_sponsor IS NOT NULL AND j.repo IS NOT NULL
    AND j.contest_start IS NOT NULL)
"""

SAVED_VIEW_TOP_HANDLES_SQL = sql.with_populations(_REQUESTS + f"""
, per AS (SELECT request_id, n, handle_norm, cast(sum(usd) AS double) AS usd_amount
          FROM sel WHERE view_name = 'top_handles' GROUP BY request_id, n, handle_norm),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY usd_amount DESC, handle_norm) AS rank FROM per)
SELECT request_id, cast(rank AS integer) AS rank, handle_norm, usd_amount,
       {sql.share('usd_amount', 'max(usd_amount) OVER (PARTITION BY request_id)')} AS share_pct
FROM ranked WHERE rank <= n
""")


def _period_top_sql(view: str, period: str) -> str:
    return sql.with_populations(_REQUESTS + f"""
, per AS (SELECT request_id, n, period_label, {period}, handle_norm, cast(sum(usd) AS double) AS usd_amount
          FROM sel WHERE view_name = '{view}' GROUP BY request_id, n, period_label, {period}, handle_norm),
chosen AS (SELECT * FROM per p
           WHERE {period} = coalesce(period_label, (SELECT max({period}) FROM per q WHERE q.request_id = p.request_id))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY usd_amount DESC, handle_norm) AS rank FROM chosen)
SELECT request_id, {period}, cast(rank AS integer) AS rank, handle_norm, usd_amount,
       {sql.share('usd_amount', 'max(usd_amount) OVER (PARTITION BY request_id)')} AS share_pct
FROM ranked WHERE rank <= n
""")


SAVED_VIEW_MONTH_TOP_SQL = _period_top_sql("monthly_income", "month")
SAVED_VIEW_YEAR_TOP_SQL = _period_top_sql("yearly_income", "year")

SAVED_VIEW_KPIS_SQL = sql.with_populations(_REQUESTS + """
, agg AS (SELECT request_id, count(DISTINCT (contest, handle)) AS cells, count(DISTINCT handle_norm) AS unique_handles,
                 count(DISTINCT contest) AS contests, cast(sum(usd) AS double) AS total_usd
          FROM sel GROUP BY request_id)
SELECT r.request_id, coalesce(a.cells, 0) AS cells, coalesce(a.unique_handles, 0) AS unique_handles,
       coalesce(a.contests, 0) AS contests, coalesce(a.total_usd, 0.0) AS total_usd
FROM view_requests r LEFT JOIN agg a ON r.request_id = a.request_id
""")

SAVED_VIEW_FACETS_SQL = sql.with_populations(_REQUESTS + """
, fsel AS (SELECT r.request_id, r.sponsors, r.handles, j.contest_sponsor, j.handle_norm, j.coin
           FROM req r JOIN joined j ON (r.rs IS NULL OR j.contest_start BETWEEN r.rs AND r.re))
SELECT * FROM (
  SELECT DISTINCT request_id, 'sponsor' AS facet, contest_sponsor AS value FROM fsel
  UNION SELECT DISTINCT request_id, 'handle', handle_norm FROM fsel
   WHERE len(sponsors) = 0 OR list_contains(sponsors, contest_sponsor)
  UNION SELECT DISTINCT request_id, 'coin', coin FROM fsel
   WHERE (len(sponsors) = 0 OR list_contains(sponsors, contest_sponsor))
     AND (len(handles) = 0 OR list_contains(handles, handle_norm))
) t WHERE value IS NOT NULL AND value <> ''
ORDER BY request_id, facet, value
""")
