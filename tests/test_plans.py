"""Physical plans: no nested-loop or cartesian joins, no Python evaluation,
filters and column pruning reaching the Parquet scans, and a shuffle join
when a dimension is too large to broadcast."""

import pytest

from outletflow import jobs
from outletflow.operators.joins import match_either_code
from outletflow.schemas import Tables
from tests.conftest import folder


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["division_summary", "sku_summary", "either_code_matches",
                                  "sales_line_validation", "distinct_skus_by_tag_month",
                                  "uncatalogued_sales", "sell_through_by_outlet_product"])
def test_no_nested_loop_or_python(spark, name):
    plan = physical(getattr(jobs, name)(spark, folder("sf0.001")))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_outlet_filter_reaches_the_scan(spark):
    df = jobs.outlet_monthly_sales(spark, folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(partner_id), EqualTo(partner_id,101)]" in plan


def test_scans_read_only_needed_columns(spark):
    plan = physical(jobs.division_summary(spark, folder("sf0.001")))
    assert "loaded_at" not in plan


def test_large_catalog_is_joined_by_shuffle(spark):
    # Spark's own size estimate would still broadcast the small sample
    # catalog; switch it off to see the plan a large catalog gets.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        t = Tables(spark, folder("sf0.001"))
        plan = physical(match_either_code(t.sales, t.catalog, max_rows=0))
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert "BroadcastHashJoin" not in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_validation_with_a_large_master_does_not_shuffle_the_lines(spark, monkeypatch):
    from outletflow.plans import quality

    t = Tables(spark, folder("odd"))
    small = quality.sales_line_validation(t.sales, t.outlets)
    outlets = t.outlets
    real = quality.fits_in_rows

    def pretend_master_is_large(df, max_rows):
        return False if df is outlets else real(df, max_rows)

    monkeypatch.setattr(quality, "fits_in_rows", pretend_master_is_large)
    large = quality.sales_line_validation(t.sales, outlets)
    assert sorted(map(tuple, large.collect()), key=repr) == sorted(map(tuple, small.collect()), key=repr)
    plan = physical(large)
    # The only shuffles read the outlet ids, never the full sales lines.
    assert "RoundRobinPartitioning" not in plan
    assert plan.count("Exchange hashpartitioning(partner_id") == 0


def test_sorted_page_is_a_top_k(spark):
    plan = physical(jobs.sorted_page(spark, folder("sf0.001")))
    assert "TakeOrderedAndProject" in plan
