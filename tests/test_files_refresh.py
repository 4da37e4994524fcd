"""The refresh from landed files and the comparison of two snapshots; all files are made up."""

import datetime
import tempfile
from payout_analytics.operators.populations import joinable_dimension
from payout_analytics.operators.rollups import contest_results
from payout_analytics.plans import changes, sync
from payout_analytics.sources.tables import EXPORT_FILES_SCHEMA

CONTESTS, FINDINGS = "contestid,title,sponsor,start_time,amount\n", "contest,handle,finding,awardUSD\n"
FILES = [
    (1, "contests", 5, CONTESTS + "1,Old,Acme,2022-01-01,$5\n2,Two,Bolt,2022-02-01,$6\n"),
    (2, "findings", 5, FINDINGS + "1,Ann,H-01,5\n1,Ann,H-01,5\n2,Bob,M-01,1\n,Cy,H-01,3\n1,,H-02,4\n"),
    (4, "contests", 9, CONTESTS + "1,Same day,Acme,2022-01-03,$5\n1,Last,,2022-01-04,\n"),
    (3, "contests", 9, CONTESTS + "1,Lower file id,Acme,2022-01-02,$5\n3,Three,Bolt,2019-02-01,$6\n"),
    (5, "findings", 9, FINDINGS + "1,Ann,H-01,5\n3,Dee,G-01,2\n2,Bob,M-01,1\n"),
]


def files(spark, rows):
    made = [(id_, kind, f"{id_}.csv", datetime.datetime(2026, 4, day), content) for id_, kind, day, content in rows]
    return spark.createDataFrame(made, EXPORT_FILES_SCHEMA)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changes_between_two_snapshots(spark):
    root, out = tempfile.mkdtemp(prefix="snapshot-"), tempfile.mkdtemp(prefix="changes-")
    old = sync.sync_from_files(spark, files(spark, FILES[:2]), root)
    new = sync.sync_from_files(spark, files(spark, FILES), root, min_year=2019)
    read = lambda paths, name: spark.read.parquet(paths[name])
    forth = changes.write_snapshot_changes(spark, root, old, new, f"{out}/forth")
    found = {tuple(r)[:7]: r.changed_columns for r in changes.result_changes(read(forth, "contest_results")).collect()}
    assert found == {
        ("1", "Ann", "changed", 10.0, 15.0, 2, 3): ["contest_sponsor", "contest_desc", "start_date", "prize_pool_usd", "prize_money_usd", "total_reports", "high_all"],
        ("2", "Bob", "changed", 1.0, 2.0, 1, 2): ["prize_money_usd", "total_reports", "med_all"],
        ("3", "Dee", "added", None, 2.0, None, 1): [],
    }
    assert {(r.contestid, r.change) for r in read(forth, "contests").collect()} == {("1", "changed"), ("3", "added")}
    assert {(r.handle, r.change) for r in read(forth, "leaderboard_snapshot").collect()} == {("Ann", "changed"), ("Bob", "changed"), ("Dee", "added")}
    assert {(r.contest, r.handle, r.copies) for r in read(forth, "findings").collect()} == {("1", "Ann", 1), ("2", "Bob", 1), ("3", "Dee", 1)}

    back = changes.write_snapshot_changes(spark, root, new, old, f"{out}/back")
    assert {(r.handle, r.change) for r in read(back, "contest_results").collect()} == {("Ann", "changed"), ("Bob", "changed"), ("Dee", "removed")}
    none = changes.write_snapshot_changes(spark, root, new, new, f"{out}/none")
    assert all(read(none, name).count() == 0 for name in none)
