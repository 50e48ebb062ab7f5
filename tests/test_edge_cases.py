"""Results on the hand-sized tables, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from outletflow.functions.measures import counted_int
from outletflow.plans import drilldown, reports, summaries
from outletflow.schemas import PRODUCT_CATALOG, SCHEMAS
from tests.fixtures import tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def _order(row):
    return tuple((v is not None, str(v)) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_dispatch_totals(t):
    sales, outlets, catalog, dispatches = t
    got = rows(reports.dispatch_totals(dispatches, outlets), "id", "sku_unique_count", "total_quantity")
    assert got == [(1, 1, 7), (6, 3, 17)]


def test_recent_dispatch_totals_cutoff_is_strict(t):
    sales, outlets, catalog, dispatches = t
    got = rows(reports.recent_dispatch_totals(dispatches, outlets, dt.date(2024, 6, 30)),
               "id", "sku_unique_count", "total_quantity")
    assert got == [(6, 3, 17)]


def test_uncatalogued_dispatch_skus_reports_raw_sku(t):
    sales, outlets, catalog, dispatches = t
    got = rows(reports.uncatalogued_dispatch_skus(dispatches, catalog, 6), "missing_skus")
    assert got == [(None,), ("Z",)]


def test_uncatalogued_sales_three_valued(spark, t):
    sales, outlets, catalog, dispatches = t
    got = rows(reports.uncatalogued_sales(sales, catalog), "partner_sku")
    assert got == [("X",), ("Z",)]
    with_null = catalog.unionByName(spark.createDataFrame([(None, "Rings", None)], SCHEMAS[PRODUCT_CATALOG]))
    assert reports.uncatalogued_sales(sales, with_null).count() == 0
    empty = spark.createDataFrame([], SCHEMAS[PRODUCT_CATALOG])
    assert reports.uncatalogued_sales(sales, empty).count() == 8


def test_sales_by_location(t):
    sales, outlets, catalog, dispatches = t
    got = rows(reports.sales_by_location(sales, outlets), "location", "sku_unique_count",
               "total_quantity", "total_value")
    assert got == [(None, 1, 5, 500), ("North", 3, 8, 16777537), ("South", 1, 4, 310)]


def test_hierarchy_by_partner_code_differs_from_own_code(t):
    sales, outlets, catalog, dispatches = t
    by_partner = rows(reports.sales_by_outlet_hierarchy(sales, outlets, catalog),
                      "id", "division", "sub_division", "sku_unique_count", "total_quantity",
                      "total_value")
    assert by_partner == [
        (1, "Chains", None, 1, 1, 50),
        (1, "Rings", "Gold", 1, 2, 200),
        (2, "Rings", "Gold", 1, 3, 300),
        (2, "Rings", "Silver", 1, 1, 10),
    ]
    by_own = rows(reports.outlet_hierarchy_sales(sales, outlets, catalog, 6),
                  "division", "sub_division", "sku_unique_count", "total_quantity", "total_value")
    assert by_own == [("Chains", None, 1, 4, 16777217)]


def test_outlet_monthly_sales_keeps_unmeasured_month(t):
    sales, outlets, catalog, dispatches = t
    got = rows(reports.outlet_monthly_sales(sales, outlets, 6), "year", "month",
               "sku_unique_count", "total_quantity", "total_value")
    assert got == [(2023, "December", 0, None, None), (2024, "April", 1, 4, 16777217),
                   (2024, "January", 1, 1, 70)]


def test_either_code_join_fans_out(t):
    sales, outlets, catalog, dispatches = t
    assert reports.either_code_matches(sales, catalog).count() == 10


def test_division_summary_counts_two_products_of_one_division_twice(t):
    sales, outlets, catalog, dispatches = t
    df = reports.division_summary(sales, outlets, catalog)
    assert df.count() == 7
    got = rows(df.where((F.col("id") == 2) & (F.col("division") == "Rings")),
               "sku_unique_count", "total_quantity", "total_value")
    assert got == [(1, 5, 320)]


def test_sku_summary_counts_zero_or_one(t):
    sales, outlets, catalog, dispatches = t
    df = reports.sku_summary(sales, outlets, catalog)
    assert df.count() == 9
    counts = rows(df, "sku", "partner_sku", "sku_unique_count")
    assert (None, None, 0) in counts
    assert all(c == 1 for s, p, c in counts if (s, p) != (None, None))


def test_rollups_follow_dashboard_conventions(t):
    sales, outlets, catalog, dispatches = t
    clean = summaries.clean_partner_tags(reports.division_summary(sales, outlets, catalog))
    assert summaries.rollup_outlet_month(clean).count() == 5
    tag_month = rows(summaries.rollup_tag_month(clean), "partner_tag", "year", "month",
                     "sku_unique_count", "total_quantity", "total_value")
    assert tag_month == [
        ("Alpha", 2024, "January", 3, 9, 620),
        ("Mall", 2023, "December", 0, 0, 0),
        ("Mall", 2024, "April", 1, 4, 16777217),
        ("Mall", 2024, "January", 1, 1, 70),
    ]
    divisions = rows(summaries.rollup_tag_month_division(clean), "partner_tag", "month",
                     "division", "sku_unique_count", "total_quantity", "total_value")
    assert divisions == [
        ("Alpha", "January", "Chains", 1, 1, 50),
        ("Alpha", "January", "Rings", 2, 8, 570),
        ("Mall", "April", "Chains", 1, 4, 16777217),
    ]


def test_clean_tags_keep_null_and_inner_spaces(spark):
    df = spark.createDataFrame([("\t Mall  North  ",), (None,), (" ",)], "partner_tag string")
    got = [r[0] for r in summaries.clean_partner_tags(df).collect()]
    assert got == ["Mall  North", None, ""]


def test_fill_missing_shows_not_found(t):
    sales, outlets, catalog, dispatches = t
    filled = summaries.fill_missing(reports.sku_summary(sales, outlets, catalog))
    row = filled.where(F.col("year") == 2023).first()
    assert (row["id"], row["partner_sku"], row["sku"], row["division"]) == (
        "6", "Not Found", "Not Found", "Not Found")
    assert (row["total_quantity"], row["total_value"]) == (0, 0)


def test_narrow_floats_loses_precision_past_float32(t):
    sales, outlets, catalog, dispatches = t
    filled = summaries.fill_missing(reports.sku_summary(sales, outlets, catalog))
    narrow = drilldown.narrow_floats(
        drilldown.as_display_frame(drilldown.slice_outlet_skus(filled, 2024, "April", "Mall "))
    )
    assert dict(narrow.dtypes)["total_value"] == "float"
    assert narrow.first()["total_value"] == 16777216.0


def test_selection_needs_exact_padding(t):
    sales, outlets, catalog, dispatches = t
    clean = summaries.clean_partner_tags(reports.division_summary(sales, outlets, catalog))
    assert drilldown.slice_outlet_divisions(clean, 2024, "April", "Mall").count() == 0
    assert drilldown.slice_outlet_divisions(clean, 2024, "April", "Mall ").count() == 1
    assert drilldown.slice_outlet_divisions(clean, 2024, "April", None).count() == 0


def test_opening_period_in_january_keeps_the_year():
    assert drilldown.opening_period(dt.date(2024, 1, 10)) == (2024, "December")
    assert drilldown.opening_period(dt.date(2024, 1, 10), roll_year=True) == (2023, "December")
    assert drilldown.opening_period(dt.date(2025, 4, 15)) == (2025, "March")


def test_measure_text_counts_only_32_bit_integers(spark):
    cases = [(" 12 ", 12), ("\t7", 7), ("+5", 5), ("-3", -3), ("0012", 12), ("12.5", None),
             ("", None), ("1,250", None), ("N/A", None), ("4 pcs", None), ("2147483648", None),
             ("-2147483648", -2147483648), ("2147483647", 2147483647), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "m string")
    got = [r[0] for r in df.select(counted_int("m")).collect()]
    assert got == [want for _, want in cases]


def test_numeric_measures_round_like_a_database(spark):
    half = [(2.5, Decimal("2.5")), (3.5, Decimal("3.5")), (-2.5, Decimal("-2.5"))]
    df = spark.createDataFrame(half, "d double, m decimal(5,1)")
    got = df.select(counted_int("d", df.schema["d"].dataType).alias("d"),
                    counted_int("m", df.schema["m"].dataType).alias("m")).collect()
    assert [(r["d"], r["m"]) for r in got] == [(2, 3), (4, 4), (-2, -3)]


def test_selector_values_include_null(t):
    sales, outlets, catalog, dispatches = t
    clean = summaries.clean_partner_tags(reports.division_summary(sales, outlets, catalog))
    got = set(rows(drilldown.selector_values(clean), "selector", "value"))
    assert ("partner_tag", None) in got and ("name", "Mall ") in got and ("year", "2023") in got


def test_sorted_pages_concatenate_to_the_sorted_whole(t):
    sales, outlets, catalog, dispatches = t
    clean = summaries.clean_partner_tags(reports.division_summary(sales, outlets, catalog))
    tag_month = summaries.rollup_tag_month(clean)
    pages = []
    for p in range(3):
        pages += [tuple(r) for r in drilldown.sorted_page(tag_month, "total_value", True, p, size=3).collect()]
    assert len(pages) == tag_month.count()
    values = [r[5] for r in pages]
    assert values == sorted(values, reverse=True)


def test_report_order_puts_nulls_like_the_database(t):
    sales, outlets, catalog, dispatches = t
    monthly = reports.in_report_order(reports.outlet_monthly_sales(sales, outlets, 6),
                                      "outlet_monthly_sales")
    assert [(r["year"], r["month"]) for r in monthly.collect()] == [
        (2023, "December"), (2024, "April"), (2024, "January")]
    by_location = reports.in_report_order(reports.sales_by_location(sales, outlets),
                                          "sales_by_location")
    assert [r["location"] for r in by_location.collect()] == ["North", None, "South"]


def test_drill_down_parts_equal_the_slices(t):
    sales, outlets, catalog, dispatches = t
    clean = summaries.clean_partner_tags(reports.division_summary(sales, outlets, catalog))
    filled = summaries.fill_missing(reports.sku_summary(sales, outlets, catalog))
    outlet_month = summaries.rollup_outlet_month(clean)
    tag_month = summaries.rollup_tag_month(clean)
    tag_month_division = summaries.rollup_tag_month_division(clean)
    selection = drilldown.Selection(2024, "January", "Alpha North", "Alpha")
    result = drilldown.drill_down(filled, clean, outlet_month, tag_month, tag_month_division, selection)
    expected = {
        "outlet_divisions": drilldown.slice_outlet_divisions(clean, 2024, "January", "Alpha North"),
        "outlet_totals": drilldown.slice_outlet_totals(outlet_month, 2024, "January", "Alpha North"),
        "tag_totals": drilldown.slice_tag_totals(tag_month, 2024, "January", "Alpha"),
        "tag_revenue": drilldown.revenue_by_tag(drilldown.slice_all_tags(tag_month, 2024, "January")),
        "tag_division_revenue": drilldown.tag_revenue_by_division(
            drilldown.slice_tag_divisions(tag_month_division, 2024, "January", "Alpha")),
    }
    for name, want in expected.items():
        assert sorted(map(tuple, getattr(result, name).collect()), key=_order) == \
            sorted(map(tuple, want.collect()), key=_order), name
    assert result.outlet_divisions.count() == 2
    assert rows(result.outlet_division_revenue, "division", "total_value") == [
        ("Chains", 50), ("Rings", 250)]
    union = result.as_labelled_union()
    assert union.count() == sum(getattr(result, n).count() for n in (
        "outlet_divisions", "outlet_totals", "tag_totals", "outlet_skus", "tag_revenue",
        "tag_division_revenue", "outlet_division_revenue"))


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_location_outlet_and_month_reports_share_totals(spark, sample):
    from tests.conftest import folder
    from outletflow.schemas import Tables

    tables = Tables(spark, folder(sample))
    totals = []
    for df in (reports.sales_by_location(tables.sales, tables.outlets),
               reports.sales_by_outlet(tables.sales, tables.outlets),
               reports.sales_by_outlet_month(tables.sales, tables.outlets)):
        row = df.agg(F.sum("total_quantity"), F.sum("total_value")).first()
        totals.append((row[0], row[1]))
    assert totals[0] == totals[1] == totals[2]


def test_recent_cutoff_clamps_to_month_end(spark):
    from outletflow.schemas import DISPATCH_LINES, OUTLETS, SCHEMAS

    lines = spark.createDataFrame(
        [(1, "A", None, "1", "28/02/2025", "N1"), (1, "B", None, "2", "1/3/2025", "N2"),
         (1, "C", None, "4", "29/02/2025", "N3"), (1, "D", None, "8", None, "N4")],
        SCHEMAS[DISPATCH_LINES],
    )
    outlets = spark.createDataFrame([(1, "One", "Town", "Tag")], SCHEMAS[OUTLETS])
    got = rows(reports.recent_dispatch_totals(lines, outlets, dt.date(2025, 8, 31)),
               "id", "sku_unique_count", "total_quantity")
    # The cutoff is 2025-02-28 and is excluded; 29/02/2025 is not a date.
    assert got == [(1, 1, 2)]


def test_late_lines_cross_the_year_end(spark):
    from outletflow.plans import quality
    from outletflow.schemas import OUTLET_SALES, SCHEMAS

    lines = spark.createDataFrame(
        [(1, "A", "A", 2024, "December", "1", "1", dt.datetime(2025, 2, 1, 0, 0)),
         (1, "A", "A", 2024, "December", "1", "1", dt.datetime(2025, 2, 2, 0, 0)),
         (1, "A", "A", 2024, "Dec", "1", "1", dt.datetime(2026, 1, 1)),
         (1, "A", "A", None, "May", "1", "1", dt.datetime(2026, 1, 1))],
        SCHEMAS[OUTLET_SALES],
    )
    got = rows(quality.late_sales_lines(lines, 31), "month", "days_late")
    # December 2024 closes at 2025-01-01T00:00Z: 31 days to 1 February is not
    # late, 32 days to 2 February is; an abbreviated month or a missing year
    # is not considered.
    assert got == [("December", 32)]
