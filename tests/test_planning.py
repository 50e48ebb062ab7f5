"""Forecasts, classes and retained summaries on small made-up rows and samples."""

import datetime as dt
import os

from pyspark.sql import functions as F

from outletflow import jobs
from outletflow.plans import planning
from outletflow.schemas import OUTLET_SALES, SCHEMAS
from outletflow.sources.snapshot import SUMMARIES, SummarySnapshot
from tests import fixtures
from tests.conftest import as_multiset, folder

T0 = dt.datetime(2024, 5, 1)


def test_forecast_beats_last_year_and_ignores_later_lines(spark):
    sales = spark.read.parquet(folder("sf0.01") + "/outlet_sales.parquet")
    rows = planning.outlet_sales_forecast(sales, 2025, "January").collect()
    missed = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert missed <= 0.9 * sum(abs(r.last_year_units - r.actual_units) for r in rows)
    assert len(rows) == 12 * len({r.partner_id for r in rows})
    earlier = planning.outlet_sales_forecast(sales.where("year < 2025"), 2025, "January").collect()
    key = lambda r: (r.partner_id, r.year, r.month, round(r.forecast_units, 6))
    assert sorted(map(key, rows)) == sorted(map(key, earlier))


def test_forecast_of_outlets_without_units(spark):
    lines = [(1, "A", None, 2024, "May", "-5", None, T0), (2, "A", None, 2001, "May", "x", None, T0),
             (None, "A", None, 2024, "May", "5", None, T0), (3, "A", None, 2025, "May", "7", None, T0)]
    rows = planning.outlet_sales_forecast(spark.createDataFrame(lines, SCHEMAS[OUTLET_SALES]), 2025, "January").collect()
    assert {r.partner_id for r in rows} == {1, 2} and len(rows) == 24
    assert all(r.forecast_units == 0 for r in rows)
    assert sum(r.last_year_units for r in rows) == -5


def test_classes_of_an_empty_table(spark):
    assert planning.product_abc_classes(spark.createDataFrame([], SCHEMAS[OUTLET_SALES])).collect() == []


def test_saved_month_holds_the_rows_of_every_summary(spark):
    rows = jobs.saved_month_drill_down(spark, folder("odd")).collect()
    for name in SUMMARIES:
        fresh = getattr(jobs, name)(spark, folder("odd")).where((F.col("year") == 2025) & (F.col("month") == "March"))
        want = as_multiset(tuple(str(v) if c == "id" and v is not None else v for c, v in zip(fresh.columns, r))
                           for r in fresh.collect())
        assert as_multiset(tuple(r[c] for c in fresh.columns) for r in rows if r["summary"] == name) == want


def test_retention_keeps_the_latest_versions_whole(spark, tmp_path):
    sales, outlets, catalog, _ = fixtures.tables(spark)
    loads = [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2, 3, 4)]
    # One more load of the first line each month, of an older year each time.
    lines = [(1, "A", "A", 2024 - k, "January", "2", "200", t) for k, t in enumerate(loads)]
    sales = spark.createDataFrame(lines, SCHEMAS[OUTLET_SALES])
    saved = SummarySnapshot(spark, str(tmp_path / "summary versions"))
    for cut in loads:
        saved.refresh(sales, outlets, catalog, cut)
    before = {(c.version, name): as_multiset(saved.read(name, c).collect())
              for c in saved.versions()[:2] for name in SUMMARIES}
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")}
    all_files = files()
    kept = saved.keep_latest(2)
    assert [c.version for c in kept] == [4, 3] == [c.version for c in saved.versions()]
    assert not any("new_lines" in f for f in files()) and files() < all_files
    again = files()
    saved.keep_latest(2)
    assert files() == again and saved.outdated(2) == []
    assert before == {(c.version, name): as_multiset(saved.read(name, c).collect()) for c in kept for name in SUMMARIES}


def test_retention_lists_what_earlier_programs_left(spark, tmp_path):
    sales, outlets, catalog, _ = fixtures.tables(spark)
    root = str(tmp_path / "versions")
    first = SummarySnapshot(spark, root).build(sales, outlets, catalog)
    later = SummarySnapshot(spark, root)
    later.build(sales, outlets, catalog)
    assert [c.version for c in later.keep_latest(1)] == [2]
    assert later.read("rollup_tag_month", first).count() > 0  # not this object's to delete
    left = later.outdated(1)
    assert left and all(f"run={first.months['2024-1']}/" in path for path in left)
