"""The dashboard of one selection: every view written, and equal to the views of the same rows."""

import datetime
import tempfile

from payout_analytics import jobs
from payout_analytics.operators.populations import Populations
from payout_analytics.plans.dashboard import Selection, write_dashboard


def test_views_of_the_whole_range_equal_the_default_ones(spark, small_dir):
    populations = Populations.from_tables(spark, small_dir)
    first, last = (value.date() for value in populations.date_range.first())
    paths = write_dashboard(populations, Selection(first, last), tempfile.mkdtemp(prefix="dashboard-"))
    assert len(paths) == 17
    for name, path in paths.items():
        written, expected = spark.read.parquet(path), getattr(jobs, name)(spark, small_dir)
        assert written.columns == expected.columns, name
        assert written.exceptAll(expected).count() == expected.exceptAll(written).count() == 0, name


def test_filters_act_on_single_findings(spark, small_dir):
    populations = Populations.from_tables(spark, small_dir)
    row = populations.dated.filter("coin = 'USDC' and contest_title is not null and contest_sponsor is not null and repo is not null").first()
    selection = Selection(sponsors=(row.contest_sponsor, "nobody"), handles=(row.handle_norm,), coins=("USDC",), n=1)
    paths = write_dashboard(populations, selection, tempfile.mkdtemp(prefix="dashboard-"))
    cells = spark.read.parquet(paths["payout_cells"]).collect()
    assert cells and all((c.contest_sponsor, c.handle_norm, set(c.coins)) == (row.contest_sponsor, row.handle_norm, {"USDC"}) for c in cells)
    assert spark.read.parquet(paths["explore_top_handles"]).count() == 1


def test_a_selection_without_rows_gives_empty_views(spark, small_dir):
    selection = Selection(datetime.date(1999, 1, 1), datetime.date(1999, 2, 1))
    paths = write_dashboard(Populations.from_tables(spark, small_dir), selection, tempfile.mkdtemp(prefix="dashboard-"))
    sizes = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    assert {name for name, size in sizes.items() if size} == {"explore_kpis", "count_maxima"}
    assert tuple(spark.read.parquet(paths["explore_kpis"]).first()) == (0, 0, 0, 0.0)
