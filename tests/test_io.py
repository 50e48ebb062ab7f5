"""CSV folders, outlet report exports and summary snapshots."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from outletflow import jobs
from outletflow.plans import reports, summaries
from outletflow.schemas import OUTLET_SALES, SCHEMAS, Tables
from outletflow.sources import snapshot
from tests import fixtures
from tests.conftest import folder


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _single_reports(t, partner_id):
    return {
        "outlet_monthly_sales": reports.outlet_monthly_sales(t.sales, t.outlets, partner_id),
        "outlet_hierarchy_sales": reports.outlet_hierarchy_sales(t.sales, t.outlets, t.catalog, partner_id),
        "outlet_monthly_hierarchy_sales": reports.outlet_monthly_hierarchy_sales(t.sales, t.outlets, t.catalog, partner_id),
    }


def _expected(t, cut):
    lines = t.sales.where(F.col("loaded_at") <= F.lit(cut))
    clean = summaries.clean_partner_tags(reports.division_summary(lines, t.outlets, t.catalog))
    return {
        snapshot.CLEAN: clean,
        snapshot.FILLED: summaries.fill_missing(reports.sku_summary(lines, t.outlets, t.catalog)),
        snapshot.OUTLET_MONTH: summaries.rollup_outlet_month(clean),
        snapshot.TAG_MONTH: summaries.rollup_tag_month(clean),
        snapshot.TAG_MONTH_DIVISION: summaries.rollup_tag_month_division(clean),
    }


def _assert_snapshot(snap, t, cut):
    for name, want in _expected(t, cut).items():
        got = snap.read(name).select(*want.columns)
        assert multiset(got) == multiset(want), name


def test_snapshot_refresh_survives_a_stop(spark, tmp_path):
    t = Tables(spark, folder("odd"))
    snap = snapshot.SummarySnapshot(spark, str(tmp_path / "snap"))
    cuts = [dt.datetime(2023, 1, 1), dt.datetime(2025, 1, 1), dt.datetime(2026, 7, 1)]
    assert snap.latest() is None
    snap.refresh(t.sales, t.outlets, t.catalog, cuts[0])
    _assert_snapshot(snap, t, cuts[0])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    original = snap._write_summaries
    snap._write_summaries = stop
    with pytest.raises(RuntimeError):
        snap.refresh(t.sales, t.outlets, t.catalog, cuts[1])
    snap._write_summaries = original
    assert snap.latest().cut == snapshot.utc_micros(cuts[0])
    _assert_snapshot(snap, t, cuts[0])

    snap.refresh(t.sales, t.outlets, t.catalog, cuts[1])
    _assert_snapshot(snap, t, cuts[1])
    snap.refresh(t.sales, t.outlets, t.catalog, cuts[1])  # same cut: nothing to do
    assert snap.latest().version == 2
    before = snap.latest()
    snap.refresh(t.sales, t.outlets, t.catalog, cuts[2])
    _assert_snapshot(snap, t, cuts[2])
    # Only months that lines were loaded for since the last cut are written anew.
    loaded = t.sales.where((F.col("loaded_at") > F.lit(cuts[1])) & (F.col("loaded_at") <= F.lit(cuts[2])))
    changed = {m for m, run in snap.latest().months.items() if before.months.get(m) != run}
    assert changed == {r[0] for r in loaded.select(snapshot.month_key()).distinct().collect()} < before.months.keys() | changed


def test_a_late_line_rewrites_its_month_only(spark, tmp_path):
    sales, outlets, catalog, _ = fixtures.tables(spark)
    snap = snapshot.SummarySnapshot(spark, str(tmp_path / "snap"))
    first = snap.build(sales, outlets, catalog)
    late = (1, "A", "A", 2024, "January", "2", "200", dt.datetime(2026, 1, 1))
    more = sales.unionByName(spark.createDataFrame([late], sales.schema))
    second = snap.refresh(more, outlets, catalog, dt.datetime(2026, 2, 1))
    assert {m for m in second.months if second.months[m] != first.months.get(m)} == {"2024-1"}
    want = summaries.clean_partner_tags(reports.division_summary(more, outlets, catalog))
    assert multiset(snap.read(snapshot.CLEAN)) == multiset(want)


def test_a_refresh_leaves_row_groups_of_earlier_loads_unread(spark, tmp_path, monkeypatch):
    sales, outlets, catalog, _ = fixtures.tables(spark)
    cut = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    # Made up: loads at the cut itself and a microsecond on either side of it.
    times = [cut + dt.timedelta(microseconds=k) for k in (-1, 0, 1)]
    for k, time in enumerate(times):
        sales.limit(2).withColumn("loaded_at", F.lit(time)).coalesce(1).write.parquet(str(tmp_path / f"sales/load={k}"))
    stored = spark.read.parquet(str(tmp_path / "sales"))
    snap, taken = snapshot.SummarySnapshot(spark, str(tmp_path / "snap")), []
    save = snap._save
    monkeypatch.setattr(snap, "_save", lambda base, lines, *rest: taken.append(lines) or save(base, lines, *rest))
    for until in (cut, cut + dt.timedelta(days=1)):
        snap.refresh(stored, outlets, catalog, until)
    assert [sorted(r["load"] for r in lines.collect()) for lines in taken] == [[0, 0, 1, 1], [2, 2]]
    plans = [lines._jdf.queryExecution().executedPlan().toString() for lines in taken]
    assert all("LessThanOrEqual(loaded_at," in plan for plan in plans) and "GreaterThan(loaded_at," in plans[1]
    want = summaries.clean_partner_tags(reports.division_summary(stored, outlets, catalog))
    assert multiset(snap.read(snapshot.CLEAN)) == multiset(want)


def test_a_selection_is_served_without_reading_sales_lines(spark, tmp_path):
    path = folder("odd")
    t, root = Tables(spark, path), str(tmp_path / "snap")
    snapshot.SummarySnapshot(spark, root).build(t.sales, t.outlets, t.catalog)
    for job in (jobs.drill_down_selection, jobs.slice_outlet_skus, jobs.revenue_by_tag, jobs.sorted_page):
        served = job(spark, path, snapshot=root)
        assert served.inputFiles() and not any("outlet_sales" in f for f in served.inputFiles())
        assert multiset(served) == multiset(job(spark, path))


def test_snapshot_rebuilds_when_the_catalog_changes(spark, tmp_path):
    t = Tables(spark, folder("odd"))
    snap = snapshot.SummarySnapshot(spark, str(tmp_path / "snap"))
    snap.refresh(t.sales, t.outlets, t.catalog, dt.datetime(2024, 1, 1))
    changed = t.catalog.withColumn("division", F.upper("division"))
    commit = snap.refresh(t.sales, t.outlets, changed, dt.datetime(2025, 1, 1))
    assert commit.version == 2 and len(set(commit.months.values())) == 1
    lines = t.sales.where(F.col("loaded_at") <= F.lit(dt.datetime(2025, 1, 1)))
    want = summaries.clean_partner_tags(reports.division_summary(lines, t.outlets, changed))
    assert multiset(snap.read(snapshot.CLEAN).select(*want.columns)) == multiset(want)


def test_snapshot_checks_input_columns(spark, tmp_path):
    t = Tables(spark, folder("odd"))
    snap = snapshot.SummarySnapshot(spark, str(tmp_path / "snap"))
    with pytest.raises(ValueError, match="missing column loaded_at"):
        snap.build(t.sales.drop("loaded_at"), t.outlets, t.catalog)
    assert SCHEMAS[OUTLET_SALES]["loaded_at"]
