"""The sales mart, transfers, restated figures and suggested hierarchies, by hand-worked rows."""

import datetime as dt

import pytest

from outletflow import jobs
from outletflow.plans import curation, hierarchy, mart, restated, transfers
from outletflow.schemas import DISPATCH_LINES, OUTLET_SALES, OUTLETS, PRODUCT_CATALOG, SCHEMAS
from tests import fixtures
from tests.conftest import folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def sold(outlet, code, units, year=2025, loaded=dt.datetime(2025, 5, 1)):
    return outlet, code, None, year, "January", str(units), "10", loaded


def test_transfers_go_from_first_giver_to_first_receiver(spark):
    sent = [(1, "A", None, "10", "1/1/2025", "N"), (2, "A", None, "4", "1/1/2025", "N"), (9, "A", None, "50", "1/1/2025", "N")]
    # Outlet 1 can spare 10 - 3 - 3 = 4 and outlet 2 all 4; 3 lacks 5, 4 lacks 2. Outlets 8 and 9 have no single tag.
    sales = [sold(1, "A", 3), sold(3, "A", 5), sold(4, "A", 2), sold(5, "B", 7), sold(8, "A", 6), sold(None, "A", 6)]
    outlets = [(k, "x", "y", " T\t") for k in range(1, 6)] + [(2, "z", None, "T"), (8, "x", "y", "T"), (8, "x", "y", "U"), (9, "x", "y", None)]
    plan = transfers.stock_transfer_plan(
        spark.createDataFrame(sent, SCHEMAS[DISPATCH_LINES]), spark.createDataFrame(sales, SCHEMAS[OUTLET_SALES]),
        spark.createDataFrame(outlets, SCHEMAS[OUTLETS]), 2025)
    assert rows(plan) == [("T", "A", 1, 3, 4), ("T", "A", 2, 3, 1), ("T", "A", 2, 4, 2)]


def test_mart_counts_each_sale_once(spark, tmp_path):
    sales, outlets, catalog, _ = fixtures.tables(spark)
    outlets = outlets.unionByName(spark.createDataFrame([(1, "Alpha North", "Moved", "Alpha ")], SCHEMAS[OUTLETS]))
    catalog = catalog.unionByName(spark.createDataFrame([("A", "Chains", "Gold")], SCHEMAS[PRODUCT_CATALOG]))
    found = mart.build_sales_mart(curation.curated_sales(sales), outlets, catalog, str(tmp_path))
    january = {tuple(r)[:7]: r.total_quantity for r in found.where("partner_id = 1").collect()}
    assert january == {(1, "Alpha North", None, "Alpha", "A", None, "Gold"): 3}
    assert found.count() == 6
    assert spark.read.parquet(f"{tmp_path}/outlet_conflicts").count() == 2
    assert spark.read.parquet(f"{tmp_path}/product_conflicts").count() == 2


def test_mart_is_not_published_if_totals_differ(spark, tmp_path, monkeypatch):
    sales, outlets, catalog, _ = fixtures.tables(spark)
    monkeypatch.setattr(mart, "one_row_per_key", lambda rows, key, names: rows.selectExpr(
        key, *[f"{c} AS {name}" for c, name in names.items()]))
    with pytest.raises(ValueError, match="curated sales"):
        mart.build_sales_mart(curation.curated_sales(sales), outlets.union(outlets), catalog, str(tmp_path))
    assert not (tmp_path / "sales_mart").exists()


def test_only_changed_figures_are_restated(spark):
    _, outlets, catalog, _ = fixtures.tables(spark)
    early, late, later = (dt.datetime(2025, m, 1) for m in (1, 8, 12))
    sales = [sold(1, "A", 2, loaded=early), sold(1, "B", 1, loaded=early), sold(1, "A", 3, loaded=late),
             sold(6, "A", 4, 2024, late), sold(6, "B", 4, loaded=later)]
    a, b = (dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (7, 9))
    found = restated.restated_sales_figures(spark.createDataFrame(sales, SCHEMAS[OUTLET_SALES]), outlets, catalog, a, b)
    assert rows(found) == [("Alpha", 2025, "January", "Rings", 1, 1, 2, 5, 10, 20),
                           ("Mall", 2024, "January", "Rings", None, 1, None, 4, None, 10)]


def test_suggestions_come_from_other_products(spark):
    def suggest(own):
        listed = [("RG-G-1", own, None), ("RG-S-2", "Rings", "Silver"), ("RG-G-3", "Rings", "Gold"),
                  ("CH-G-4", "Chains", "Gold"), ("CH-G-5", None, "Gold"), ("CH-S-6", "Chains", "Silver"), (None, "Pins", None)]
        found = hierarchy.missing_product_hierarchy(spark.createDataFrame(listed + listed[:2], SCHEMAS[PRODUCT_CATALOG]))
        return {r.sku: tuple(r)[1:] for r in found.collect()}
    found = suggest("Chains")
    assert found["CH-G-5"] == (None, "Gold", "Chains", "Gold") and len(found) == 6
    assert found["RG-G-1"] == ("Chains", None, "Rings", "Gold")
    assert suggest(None)["RG-G-1"][2:] == suggest("Rings")["RG-G-1"][2:] == ("Rings", "Gold")
    alone = spark.createDataFrame([("X", "Rings", None)], SCHEMAS[PRODUCT_CATALOG])
    assert rows(hierarchy.missing_product_hierarchy(alone)) == [("X", "Rings", None, None, None)]


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1"])
def test_nine_in_ten_suggestions_are_right(spark, sample):
    found = jobs.missing_product_hierarchy(spark, folder(sample)).selectExpr(
        "avg(int(division <=> suggested_division)) FILTER (WHERE division IS NOT NULL)",
        "avg(int(sub_division <=> suggested_sub_division)) FILTER (WHERE sub_division IS NOT NULL)").first()
    assert min(found) >= 0.9
