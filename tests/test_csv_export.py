"""Landed CSV files read as their header names them.

The file contents below are made up for the test, including the damaged bytes.
"""

import decimal

import pytest

from payout_analytics.sources import csv_export

FINDINGS_FILE = (
    "\ufeffcontest,handle,finding,risk,score,pie,split,slice,award,awardCoin,awardUSD,extra\r\n"
    "1,Ann,H-01,3,1,1,2,0.5,10,USDC,\"2,155.07\",x\r\n"
    "\r\n"
    "2,\"bob, the \"\"builder\"\"\",M-01,2,1,1,2,0.5,5,ETH,5.5\r\n"
    "3,\"multi\nline\",G-01\r\n"
    "4,  ,G-02,G,1,1,2,0.5,1,USDC,1\r\n"
    "5,cy\ufffd,Q-01,Q,1,1,2,0.5,1,USDC,n/a,too,many,fields"
)
CONTESTS_FILE = (
    "contestid,title,sponsor,start_time,findingsRepo,hide\n"
    " 7 ,Alpha,Acme,2021-01-03,https://example.org/f,\n"
    ",No id,Core,,,\n"
    "8,\"Beta\nPart 2\",Bolt"
)


@pytest.fixture(scope="module")
def records(spark):
    files = spark.createDataFrame(
        [(1, "findings", "f.csv", FINDINGS_FILE), (2, "contests", "c.csv", CONTESTS_FILE)],
        "file_id bigint, kind string, file_name string, content string",
    )
    return csv_export.parse_export_files(files)


def test_every_record_read(records):
    rows = {(r["file_id"], r["record_no"]): r for r in records.collect()}
    assert sorted(k for k in rows if k[0] == 1) == [(1, n) for n in range(1, 6)]
    assert rows[(1, 2)]["fields"][1] == 'bob, the "builder"'
    assert rows[(1, 3)]["fields"][1] == "multi\nline"
    assert rows[(1, 1)]["header"][0] == "contest"


def test_long_form(records):
    fields = csv_export.export_file_fields(records)
    got = {(r["record_no"], r["column_name"]): r["value"] for r in fields.filter("file_id = 1").collect()}
    assert got[(3, "risk")] is None
    assert got[(4, "handle")] == "  "
    assert got[(1, "extra")] == "x"
    assert (5, "too") not in got
    assert fields.filter("file_id = 1").count() == 5 * 12


def test_findings_from_files(records):
    rows = {r["record_no"]: r for r in csv_export.findings_from_files(records).collect()}
    assert sorted(rows) == [1, 2, 3, 5]
    assert rows[1]["award_usd"] == decimal.Decimal("2155.070000")
    assert rows[3]["award_usd"] is None and rows[3]["finding"] == "G-01"
    assert rows[5]["handle"] == "cy\ufffd" and rows[5]["award_usd"] is None
    assert rows[2]["award_coin"] == "ETH"


def test_contests_from_files(records):
    rows = {r["record_no"]: r for r in csv_export.contests_from_files(records).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1]["contestid"] == "7" and rows[1]["findings_repo"] == "https://example.org/f"
    assert rows[1]["hide"] == "" and rows[1]["amount"] is None
    assert rows[3]["title"] == "Beta\nPart 2" and rows[3]["hide"] == ""


def test_lone_carriage_returns_and_long_fields_are_text(spark):
    content = "contest,handle,finding\r\n1,a\rb,H-01\r\n2," + "x" * 200_000 + ',"M\r-02"\n'
    files = spark.createDataFrame([(1, "findings", content)], "file_id bigint, kind string, content string")
    rows = csv_export.parse_export_files(files).orderBy("record_no").collect()
    assert [r["fields"] for r in rows] == [["1", "a\rb", "H-01"], ["2", "x" * 200_000, "M\r-02"]]
