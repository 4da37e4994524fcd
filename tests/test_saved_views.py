"""Saved selections agree with the brute-force statements, on edge ranges too.

The saved requests built below are made up for the test.
"""

import datetime
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payout_analytics import jobs
from payout_analytics.operators import explore, saved_views
from payout_analytics.operators.populations import Populations, complete_contest_fields
from payout_analytics.session import stored_rows
from payout_analytics.sources import tables
from tests.conftest import data_root
from tests.oracle import assert_same


VIEWS = ("top_handles", "monthly_income", "yearly_income", "payout_table")
SUMMED_VIEWS = (
    "top_contests", "monthly_total", "yearly_total", "monthly_participants", "yearly_participants", "weekly_participants",
)


def edge_requests(folder: str, views: tuple[str, ...] = VIEWS, sponsors: tuple[str, ...] = ()) -> str:
    """A table folder sharing the export tables, with crafted saved requests; two of the ranges filter ``sponsors``."""
    out = tempfile.mkdtemp(prefix="requests-")
    for name in ("contest_rows", "finding_rows"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    d = datetime.date
    ranges = [
        (None, None), (d(2022, 3, 1), d(2022, 3, 31)), (d(2022, 3, 1), d(2023, 4, 1)), (d(2022, 3, 15), d(2022, 3, 20)),
        (d(2023, 5, 10), d(2022, 1, 1)), (d(1990, 1, 1), d(1991, 1, 1)), (d(2021, 1, 1), d(2030, 1, 1)),
        (d(2024, 2, 29), d(2025, 2, 1)), (d(2022, 6, 1), None), (None, d(2022, 6, 1)),
        (d(2021, 4, 1), d(2021, 11, 1)), (d(2021, 5, 20), d(2021, 5, 22)),
    ]
    labels = {
        ("monthly_income", 1): "2022-03", ("monthly_income", 2): "2022-13", ("monthly_income", 3): "1999-01",
        ("monthly_income", 0): "2023-07", ("yearly_income", 0): "2022", ("yearly_income", 2): "2023",
        ("yearly_income", 4): "20x2", ("yearly_income", 6): "2024",
    }
    rows = []
    for i, (start, end) in enumerate(ranges):
        for view in views:
            rows.append(
                {
                    "request_id": 1000 + len(rows), "requested_at": datetime.datetime(2026, 1, 1), "view_name": view,
                    "top_n": [None, 3, 7, 200][i % 4], "date_start": start, "date_end": end,
                    "sponsors": list(sponsors) if i in (2, 6) else [], "handles": [], "coins": ["USD"] if i == 3 else [],
                    "period_label": labels.get((view, i)),
                }
            )
    schema = pa.schema(
        [("request_id", pa.int64()), ("requested_at", pa.timestamp("us")), ("view_name", pa.string()),
         ("top_n", pa.int32()), ("date_start", pa.date32()), ("date_end", pa.date32()),
         ("sponsors", pa.list_(pa.string())), ("handles", pa.list_(pa.string())), ("coins", pa.list_(pa.string())),
         ("period_label", pa.string())]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(out, "view_requests.parquet"))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd", "edges"])
def folder(request):
    if request.param == "edges":
        return edge_requests(os.path.join(data_root(), "sf0.001"))
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("name", ["saved_view_top_handles", "saved_view_kpis", "saved_view_facets"])
def test_equals_plain_statements(spark, folder, name):
    assert_same(getattr(jobs, name)(spark, folder), getattr(saved_views, name.upper() + "_SQL"), folder)


@pytest.mark.parametrize("name", ["saved_view_kpis", "saved_view_month_top", "saved_view_year_top", "saved_view_facets"])
def test_edge_ranges(spark, name):
    folder = edge_requests(os.path.join(data_root(), "sf0.001"))
    assert_same(getattr(jobs, name)(spark, folder), getattr(saved_views, name.upper() + "_SQL"), folder)


@pytest.mark.parametrize("where", ["sf0.001", "edges"])
def test_answers_agree_with_dedicated_views(spark, where):
    folder = os.path.join(data_root(), "sf0.001")
    if where == "edges":
        folder = edge_requests(folder)
    answers = jobs.answer_view_requests(spark, folder).collect()
    top = {
        (r["request_id"], json.loads(r["payload"])["handle_norm"]): json.loads(r["payload"])["usd_amount"]
        for r in answers
        if r["view_name"] == "top_handles"
    }
    expected = {(r["request_id"], r["handle_norm"]): r["usd_amount"] for r in jobs.saved_view_top_handles(spark, folder).collect()}
    assert top.keys() == expected.keys()
    assert all(abs(top[k] - expected[k]) < 1e-6 for k in top)
    months = {(r["request_id"], json.loads(r["payload"])["handle_norm"]) for r in answers if r["view_name"] == "monthly_income"}
    expected_months = {(r["request_id"], r["handle_norm"]) for r in jobs.saved_view_month_top(spark, folder).collect()}
    assert months == expected_months
    years = {(r["request_id"], json.loads(r["payload"])["handle_norm"]) for r in answers if r["view_name"] == "yearly_income"}
    expected_years = {(r["request_id"], r["handle_norm"]) for r in jobs.saved_view_year_top(spark, folder).collect()}
    assert years == expected_years


def plain_answer(rows, request):
    """The rows of a request's view, by filtering all findings: {key: values}."""
    if request.date_start is not None and request.date_end is not None:
        start, end = (datetime.datetime.combine(day, datetime.time()) for day in (request.date_start, request.date_end))
        rows = rows[(rows.contest_start >= start) & (rows.contest_start <= end)]
    for column, accepted in (("contest_sponsor", request.sponsors), ("coin", request.coins)):
        if accepted:
            rows = rows[rows[column].isin(accepted)]
    if request.view_name == "top_contests":
        totals = rows.groupby("contest").agg(usd=("usd", "sum"), handles=("handle_norm", "nunique")).reset_index()
        n = min(max(20 if request.top_n is None else request.top_n, 5), 100)
        first = sorted(totals.itertuples(), key=lambda row: (-row.usd, row.contest))[:n]
        return {row.contest: (float(row.usd), row.handles) for row in first}
    unit, measure = request.view_name.split("_")
    groups = rows.groupby({"monthly": "month", "yearly": "year", "weekly": "week"}[unit])
    found = groups["usd"].sum() if measure == "total" else groups["handle_norm"].nunique()
    return {period: (float(value),) for period, value in found.items()}


def test_views_from_sums_equal_plain_filters(spark):
    folder = os.path.join(data_root(), "sf0.001")
    population = Populations(tables.finding_rows(spark, folder), tables.contest_rows(spark, folder)).joined_totals
    rows = complete_contest_fields(population).select(
        "contest", "contest_sponsor", "contest_start", "month", "year", "week", "handle_norm", "coin", "usd"
    ).toPandas()
    folder = edge_requests(folder, SUMMED_VIEWS, tuple(rows.contest_sponsor.value_counts().index[:2]))
    columns = {"top_contests": ("contest", "total_payout_usd", "unique_handles")}
    found = {}
    for answer in jobs.answer_view_requests(spark, folder).collect():
        payload = json.loads(answer.payload)
        unit, measure = answer.view_name.split("_")
        period = {"monthly": "month", "yearly": "year", "weekly": "week"}.get(unit)
        key, *values = columns.get(answer.view_name, (period, "total_usd" if measure == "total" else measure))
        found.setdefault(answer.request_id, {})[payload[key]] = tuple(float(payload[value]) for value in values)
    requests = tables.view_requests(spark, folder).collect()
    assert len(requests) == 72
    for request in requests:
        answer, expected = found.get(request.request_id, {}), plain_answer(rows, request)
        assert answer.keys() == expected.keys(), request
        assert all(answer[key] == pytest.approx(expected[key]) for key in expected), request


@pytest.mark.parametrize("period, labels, also", [("year", ("2022", "2022"), ["h0001"]), ("month", ("2022-05", "2022-07"), [])])
def test_income_selections_match_only_handles_that_can_lead(spark, period, labels, also):
    day = datetime.datetime(2022, 5, 10)
    rows = [(labels[0], datetime.date(2022, 5, 1), day, "Acme", "USD", f"h{n:04}", float(n)) for n in range(1000)]
    rows += [(labels[1], datetime.date(2022, 7, 1), datetime.datetime(2022, 7, 1), "Acme", "USD", "h0001", 5000.0)]  # can lead the year, but not in May
    columns = f"{period} string, bucket date, contest_start timestamp_ntz, contest_sponsor string, coin string, handle_norm string, usd double"
    grain = spark.createDataFrame(rows, columns).withColumn("usd", F.col("usd").cast("decimal(18,6)"))
    ranges = [(1, datetime.datetime(2022, 5, 1), datetime.datetime(2022, 5, 31)), (2, datetime.datetime(2022, 7, 1), datetime.datetime(2022, 7, 2))]
    filters = "selection long, range_start timestamp_ntz, range_end timestamp_ntz, sponsors array<string>, handles array<string>, coins array<string>"
    selections = spark.createDataFrame([(*r, [], [], []) for r in ranges], filters)
    span = grain.agg(F.min("bucket").alias("data_first"), F.max("bucket").alias("data_last"))
    matched = saved_views._match_leaders(selections, grain, span, period).collect()
    may = sorted(r.handle_norm for r in matched if r.selection == 1)
    assert may == [*also, *[f"h{n:04}" for n in range(900, 1000)]]  # not all 1,000
    assert [(r.handle_norm, r.usd) for r in matched if r.selection == 2] == [("h0001", 5000)]


def test_rows_are_stored_packed(spark):
    stored = stored_rows(spark.range(100).withColumn("sponsor", F.lit("Acme")), "packed")
    assert stored.inputFiles() and all(path.endswith(".parquet") for path in stored.inputFiles())
    totals = jobs._saved(spark, os.path.join(data_root(), "sf0.001"))[1]
    assert totals.inputFiles() and all(".parquet" in path and "joined-totals" in path for path in totals.inputFiles())
