"""Streaming jobs: several batches, a stop and a restart, replayed batches and repeated rows."""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payout_analytics import jobs
from payout_analytics.operators import rollups
from payout_analytics.operators.cleaning import clean_findings
from payout_analytics.operators.populations import Populations, finding_measures
from payout_analytics.sources import tables
from payout_analytics.streaming import common, contest_board, incremental_results, leaderboard, monthly_payout
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def parts(spark, small_dir):
    """The findings export split into four Parquet files, the last one repeating rows of the first."""
    raw = tables.finding_rows(spark, small_dir).withColumn("part", (F.abs(F.hash("contest", "handle", "finding", "award_usd")) % 3))
    out = tempfile.mkdtemp(prefix="stream-parts-")
    paths = []
    for i in range(3):
        path = os.path.join(out, f"part{i}")
        raw.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        paths.append(path)
    repeat = os.path.join(out, "part3")
    raw.filter(F.col("part") == 0).drop("part").limit(200).coalesce(1).write.parquet(repeat)
    paths.append(repeat)
    files = []
    for path in paths:
        name = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        files.append(os.path.join(path, name))
    return files


def arrive(source_dir, files):
    """Make files appear in the stream's source folder, as an upstream export would."""
    for f in files:
        target = os.path.join(source_dir, os.path.basename(os.path.dirname(f)) + ".parquet")
        if not os.path.exists(target):
            os.link(f, target)


def all_rows(spark, files):
    return spark.read.parquet(*files)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_and_corrected_contests_count_in_full(spark):
    """Contest 1 moves from January to March and contest 2 becomes known between two runs; all rows are made up."""
    source, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    contest = lambda id_, start: (id_, f"T{id_}", "Acme", "", start, "", "$1", "r", "", "", "")
    first = spark.createDataFrame([contest("1", "2022-01-10")], tables.CONTEST_ROWS_SCHEMA)
    second = spark.createDataFrame([contest("1", "2022-03-10"), contest("2", "2022-02-01")], tables.CONTEST_ROWS_SCHEMA)
    batches = [[("1", "Ann", "5"), ("2", "Bob", "7")], [("1", "Ann", "1.5"), ("2", "Cy", "2")]]
    received = []
    for contests, batch in zip((first, second), batches, strict=True):
        received += [(c, h, "H-01", "", "", "", "", "", "", "", usd) for c, h, usd in batch]
        spark.createDataFrame(received[-2:], tables.FINDING_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        incremental_results.start_pair_totals(common.findings_stream(spark, source), f"{work}/s", f"{work}/c").awaitTermination()
        pops = Populations(spark.createDataFrame(received, tables.FINDING_ROWS_SCHEMA), contests)
        results = incremental_results.read_incremental_results(spark, f"{work}/s", pops.dimension)
        assert same_rows(results, rollups.contest_results(pops.eligible, pops.dimension))
        months = {r.month: r.payout_usd for r in monthly_payout.read_streaming_monthly_payout(spark, f"{work}/s", pops.dimension).collect()}
    assert {(r.contest, r.handle): (r.start_date.month, r.prize_money_usd) for r in results.collect()} == {("1", "Ann"): (3, 6.5), ("2", "Bob"): (2, 7.0), ("2", "Cy"): (2, 2.0)}
    assert results.count() == 3 and months == {"2022-03": 6.5, "2022-02": 9.0}


CONTEST_HEADER, FINDING_HEADER = "contestid,title,sponsor,start_time\n", "contest,handle,finding,awardUSD\n"
# Made-up downloads: findings of contest 2 before it is known, and a title that an older file, read later, must not bring back.
DOWNLOADS = [
    (1, "findings", 1, FINDING_HEADER + "1,Ann,H-01,5\n2,Bob,H-01,7\n2,BOB,M-01,\n2,,M-01,9\n"),
    (2, "contests", 20, CONTEST_HEADER + "1,New,Acme,2022-01-10\n3,Idle,,TBD\n"),
    (3, "contests", 10, CONTEST_HEADER + "1,Old,Acme,2022-01-01\n2,Late,Bolt,2022-02-01\n2,Later,,2022-02-02\n"),
    (4, "findings", 30, FINDING_HEADER + "2,Cy,H-01,1\n1,Ann,H-01,5\n"),
]


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0]])
def test_contest_board_in_any_order_of_arrival(spark, order):
    source, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    boards = []
    for at in order:
        file_id, kind, day, content = DOWNLOADS[at]
        row = spark.createDataFrame([(file_id, kind, f"{file_id}.csv", datetime.datetime(2026, 4, day), content)], tables.EXPORT_FILES_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(source)
        contest_board.start_contest_board(common.findings_stream(spark, source, schema=tables.EXPORT_FILES_SCHEMA), f"{work}/s", f"{work}/c").awaitTermination()
        boards.append({tuple(r) for r in contest_board.read_contest_board(spark, f"{work}/s").collect()})
        if len(boards) == 2:
            assert contest_board.compact_contest_board(spark, f"{work}/s") == 1
    day = lambda month, day_: datetime.datetime(2022, month, day_)
    if order[0] == 0:
        assert boards[0] == {("1", False, None, None, None, 1, 1, 5.0), ("2", False, None, None, None, 2, 1, 7.0)}
    assert boards[-1] == {("1", True, "New", "Acme", day(1, 10), 2, 1, 10.0), ("2", True, "Later", None, day(2, 2), 3, 2, 8.0), ("3", True, "Idle", None, None, 0, 0, 0.0)}


def test_contest_board_covers_all_files(spark, mid_dir):
    board = jobs.live_contest_board(spark, mid_dir).collect()
    assert sum(r.findings for r in board) == jobs.findings_from_files(spark, mid_dir).count()
    assert {r.contest for r in board if r.known} == {r.contestid for r in jobs.contests_from_files(spark, mid_dir).collect()}
    assert len(jobs.live_contest_board(spark, mid_dir).collect()) == len(board)


@pytest.mark.parametrize("files", [1, 3])
def test_jobs_resume_over_a_growing_folder(spark, small_dir, files):
    folder = tempfile.mkdtemp(prefix="tables-")
    os.symlink(os.path.join(small_dir, "contest_rows.parquet"), os.path.join(folder, "contest_rows.parquet"))
    findings = spark.read.parquet(os.path.join(small_dir, "finding_rows.parquet"))
    path = os.path.join(folder, "finding_rows.parquet")
    findings.repartition(files).write.parquet(path)
    first = jobs.streaming_leaderboard(spark, folder).agg({"findings_count": "sum"}).first()[0]
    findings.limit(500).write.mode("append").parquet(path)
    assert jobs.streaming_leaderboard(spark, folder).agg({"findings_count": "sum"}).first()[0] > first
    assert_same(jobs.streaming_leaderboard(spark, folder), leaderboard.STREAMING_LEADERBOARD_SQL, path_as_files(folder))


def path_as_files(folder):
    """The same tables with the findings in one file, as the comparison reads them."""
    out = tempfile.mkdtemp(prefix="tables-")
    os.symlink(os.path.join(folder, "contest_rows.parquet"), os.path.join(out, "contest_rows.parquet"))
    pq.write_table(pq.read_table(os.path.join(folder, "finding_rows.parquet")), os.path.join(out, "finding_rows.parquet"))
    return out


def test_an_unreadable_base_stops_readers(spark):
    store = tempfile.mkdtemp(prefix="damaged-")
    assert common._latest_base(spark, store) is None
    os.mkdir(os.path.join(store, "base"))
    with open(os.path.join(store, "base", "part-0.parquet"), "w", encoding="utf-8") as file:
        file.write("these bytes are no Parquet file, made up for the test")
    with pytest.raises(Exception, match="part-0"):
        common._latest_base(spark, store)
