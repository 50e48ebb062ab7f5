"""How often plans move sales lines between tasks, and how many a task gets."""

from pyspark.sql import functions as F

from outletflow.operators import aggregates
from outletflow.operators.joins import each_division, match_either_code_division, with_divisions
from outletflow.plans import curation, mart, reconcile, reports, summaries
from outletflow.sources import snapshot
from outletflow.sources.snapshot import SummarySnapshot, _by_month
from tests import fixtures
from tests.conftest import as_multiset


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _moves_by_month(df) -> int:
    """Shuffles of sales lines; the outlet master has no months."""
    return sum("Exchange hashpartitioning(" in line and "month" in line for line in _plan(df).splitlines())


def test_saved_summaries_move_lines_once_at_most(spark):
    sales, outlets, catalog, _ = fixtures.tables(spark)
    cube = each_division(with_divisions(aggregates.code_cube(sales), catalog)).localCheckpoint()
    skus = reports.sku_totals(cube, outlets)
    assert _moves_by_month(skus) == 0
    assert as_multiset(skus.collect()) == as_multiset(reports.sku_summary(sales, outlets, catalog).collect())
    divisions = reports.division_totals(_by_month(cube, 2), outlets, presummed=True, placed_by=["month_key", "part"])
    assert _moves_by_month(divisions) == 1
    assert as_multiset(divisions.collect()) == as_multiset(reports.division_summary(sales, outlets, catalog).collect())


def test_saved_lines_are_added_up_before_they_are_matched(spark, tmp_path, monkeypatch):
    sales, outlets, catalog, _ = fixtures.tables(spark)
    matched = []
    monkeypatch.setattr(snapshot, "with_divisions", lambda rows, codes: matched.append(rows.count()) or with_divisions(rows, codes))
    saved = SummarySnapshot(spark, str(tmp_path / "saved"))
    saved.apply_batch(sales.union(sales), "lines", 0, outlets, catalog)
    saved.apply_batch(sales, "lines", 1, outlets, catalog)
    assert matched == [aggregates.code_cube(sales).count()] * 2
    want = reports.division_summary(sales.union(sales).union(sales), outlets, catalog)
    assert as_multiset(saved.read("division_summary").collect()) == as_multiset(want.collect())


def test_saved_summaries_store_lines_once(spark, tmp_path):
    sales, outlets, catalog, _ = fixtures.tables(spark)
    outlets = outlets.unionByName(outlets.withColumn("partner_name_location", F.lit("Renamed")))
    saved = SummarySnapshot(spark, str(tmp_path / "saved"))
    for batch in (0, 1):
        saved.apply_batch(sales, "lines", batch, outlets, catalog)
    assert {path.name for path in (tmp_path / "saved").iterdir()} == {"versions", *snapshot.COLUMNS}
    assert [table for table, columns in snapshot.COLUMNS.items() if " sku string" in columns] == ["code_rows"]
    lines = sales.unionByName(sales)
    assert as_multiset(saved.read("code_cube").collect()) == as_multiset(aggregates.code_cube(lines).collect())
    want = summaries.fill_missing(reports.sku_summary(lines, outlets, catalog))
    assert as_multiset(saved.read("sku_summary_filled").collect()) == as_multiset(want.collect())


def test_saving_summaries_counts_a_master_once_for_each_join(spark, tmp_path, monkeypatch):
    sales, outlets, catalog, _ = fixtures.tables(spark)
    counted, limit = [], type(sales).limit
    monkeypatch.setattr(type(sales), "limit", lambda df, rows: counted.append(df) or limit(df, rows))
    SummarySnapshot(spark, str(tmp_path / "saved")).apply_batch(sales, "lines", 0, outlets, catalog)
    assert [sum(df is master for df in counted) for master in (outlets, catalog)] == [2, 1]


def test_a_catalog_of_half_a_million_codes_moves_no_sales_line(spark):
    sales, _, _, _ = fixtures.tables(spark)
    catalog = spark.range(500_001).selectExpr("concat('C', id) AS sku", "'Rings' AS division", "'Gold' AS sub_division")
    assert "SortMergeJoin" not in _plan(with_divisions(sales, catalog))
    assert "SortMergeJoin" not in _plan(match_either_code_division(sales, catalog))
    assert "SortMergeJoin" not in _plan(mart.sales_facts(curation.curated_sales(sales), catalog))


def test_a_changed_catalog_gives_saved_lines_their_new_divisions(spark, tmp_path):
    sales, outlets, catalog, _ = fixtures.tables(spark)
    saved = SummarySnapshot(spark, str(tmp_path / "saved"))
    saved.apply_batch(sales, "lines", 0, outlets, catalog)
    catalog = catalog.withColumn("division", F.when(F.col("sku") != "A", F.lit("Pins")))
    saved.apply_batch(sales.limit(1), "lines", 1, outlets, catalog)
    want = reports.division_summary(sales.unionByName(sales.limit(1)), outlets, catalog)
    assert as_multiset(saved.read("division_summary").collect()) == as_multiset(want.collect())


def test_distinct_products_of_tags_give_each_task_few_lines(spark, monkeypatch):
    sales, outlets, _, _ = fixtures.tables(spark)
    want = as_multiset(reconcile.distinct_skus_by_tag_month(sales, outlets).collect())
    monkeypatch.setattr(aggregates, "LINES_A_TASK", 2)
    found = reconcile.distinct_skus_by_tag_month(sales, outlets)
    assert ", 4), REPARTITION_BY_NUM" in _plan(found)  # of 8 lines
    assert as_multiset(found.collect()) == want
