"""CSV export files read from storage.

The file content is made up for the test.
"""

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from payout_analytics.operators.cleaning import clean_findings
from payout_analytics.plans.income import write_income_exports
from payout_analytics.sources.csv_files import read_export

CONTENT = (
    "\ufeffcontest,handle,finding,awardCoin,awardUSD,unknown\r\n"
    '1,Ann,H-01,USDC,"1,000.50",x\r\n'
    '2,"bob ""b"", jr",M-01,ETH,"5"\r\n'
    '3,"two\nlines",G-01\r\n'
)


def test_read_export(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    path = os.path.join(folder, "findings.csv")
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(CONTENT)
    raw = read_export(spark, path, "findings")
    rows = raw.orderBy("contest").collect()
    assert [r["handle"] for r in rows] == ["Ann", 'bob "b", jr', "two\nlines"]
    assert rows[0]["award_usd"] == "1,000.50" and rows[0]["award_coin"] == "USDC"
    assert rows[2]["award_usd"] is None and rows[0]["risk"] is None
    assert [float(r["award_usd"]) for r in clean_findings(raw).orderBy("contest").collect()[:2]] == [1000.5, 5.0]


def test_files_with_other_headers_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    for name, content in (("a.csv", "contest,handle\n1,Ann\n"), ("b.csv", "handle,contest\nBob,2\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(content)
    with pytest.raises(Exception, match="header"):
        read_export(spark, folder, "findings").collect()


def test_income_files_read_back_as_written(spark):
    names = ['bob "b", jr', "ann"]
    rows = [(names[0], "2023-01", "2023", 12345678.5), (names[1], "2023-01", "2023", 100.0), (names[1], "2022-12", "2022", 0.25)]
    dated = spark.createDataFrame(rows, "handle_norm string, month string, year string, usd double").withColumn("usd", F.col("usd").cast("decimal(18,6)"))
    paths = write_income_exports(dated, tempfile.mkdtemp(prefix="income-"))
    lines = []
    for name in sorted(os.listdir(paths["monthly"])):
        if name.endswith(".csv"):
            with open(os.path.join(paths["monthly"], name), encoding="utf-8", newline="") as file:
                lines += list(csv.reader(file))[1:]
    assert lines == [[names[0], "2023-01", "12345678.5"], ["ann", "2023-01", "100"], ["ann", "2022-12", "0.25"]]
