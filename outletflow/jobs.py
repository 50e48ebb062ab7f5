"""Every job as a function of ``(spark, folder)``: read the input tables from
``folder`` (one Parquet file per table) and return the result DataFrame.

These are the entry points a scheduler or notebook calls; each builds one
lazy plan over the whole tables. Jobs that take a ``snapshot`` folder answer from
the summaries saved there and read no sales line. Parameterised jobs take their arguments as
keywords, defaulting to outletflow.plans.params.
"""

from __future__ import annotations

import uuid

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletflow.plans import (
    assortment,
    code_groups,
    curation,
    drilldown,
    hierarchy,
    level_shifts,
    mart,
    misspelt,
    params,
    planning,
    prices,
    quality,
    reconcile,
    reporting,
    reports,
    restated,
    stock,
    summaries,
    totals,
    transfers,
    trends,
)
from outletflow.schemas import Tables
from outletflow.session import checkpoint_folder
from outletflow.sources import jdbc
from outletflow.sources.snapshot import SUMMARIES, SummarySnapshot


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own in the shared checkpoint folder."""
    return f"{checkpoint_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _saved_summaries(spark: SparkSession, folder: str, snapshot: str | None) -> SummarySnapshot:
    """The summaries saved in the folder ``snapshot``. If it holds none, or none is
    named, they are computed and saved first."""
    saved = SummarySnapshot(spark, snapshot or _new_folder(spark, "summaries"))
    if saved.latest() is None:
        t = Tables(spark, folder)
        saved.build(t.sales, t.outlets, t.catalog)
    return saved


def either_code_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales line paired with every catalog row either of its codes names."""
    t = Tables(spark, folder)
    return reports.either_code_matches(t.sales, t.catalog)


def division_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Products, units and value per outlet listing, tag, sales month and division."""
    t = Tables(spark, folder)
    return reports.division_summary(t.sales, t.outlets, t.catalog)


def sku_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Units and value per outlet listing, sales month, both product codes and division."""
    t = Tables(spark, folder)
    return reports.sku_summary(t.sales, t.outlets, t.catalog)


def dispatch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products and units sent to each outlet listing."""
    t = Tables(spark, folder)
    return reports.dispatch_totals(t.dispatches, t.outlets)


def recent_dispatch_totals(spark: SparkSession, folder: str,
                           as_of: dt.date = params.DISPATCH_AS_OF) -> DataFrame:
    """Dispatch totals of notes issued in the six months before ``as_of``."""
    t = Tables(spark, folder)
    return reports.recent_dispatch_totals(t.dispatches, t.outlets, as_of)


def uncatalogued_dispatch_skus(spark: SparkSession, folder: str,
                               partner_id: int = params.OUTLET_ID) -> DataFrame:
    """Seller codes on one outlet's delivery lines whose product is not catalogued."""
    t = Tables(spark, folder)
    return reports.uncatalogued_dispatch_skus(t.dispatches, t.catalog, partner_id)


def uncatalogued_codes_by_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """Uncatalogued seller codes on delivery lines, for every outlet."""
    t = Tables(spark, folder)
    return reports.uncatalogued_codes_by_outlet(t.dispatches, t.catalog)


def uncatalogued_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines whose outlet code is NOT IN the catalog (three-valued)."""
    t = Tables(spark, folder)
    return reports.uncatalogued_sales(t.sales, t.catalog)


def sales_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products, units and value per outlet town."""
    t = Tables(spark, folder)
    return reports.sales_by_location(t.sales, t.outlets)


def sales_by_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products, units and value per outlet listing."""
    t = Tables(spark, folder)
    return reports.sales_by_outlet(t.sales, t.outlets)


def sales_by_outlet_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products, units and value per outlet listing and sales month."""
    t = Tables(spark, folder)
    return reports.sales_by_outlet_month(t.sales, t.outlets)


def sales_by_outlet_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per outlet listing and division, matched on the outlet's code."""
    t = Tables(spark, folder)
    return reports.sales_by_outlet_hierarchy(t.sales, t.outlets, t.catalog)


def outlet_monthly_sales(spark: SparkSession, folder: str,
                         partner_id: int = params.OUTLET_ID) -> DataFrame:
    """One outlet's distinct products, units and value per sales month."""
    t = Tables(spark, folder)
    return reports.outlet_monthly_sales(t.sales, t.outlets, partner_id)


def outlet_hierarchy_sales(spark: SparkSession, folder: str,
                           partner_id: int = params.OUTLET_ID) -> DataFrame:
    """One outlet's sales per division, matched on the seller's code."""
    t = Tables(spark, folder)
    return reports.outlet_hierarchy_sales(t.sales, t.outlets, t.catalog, partner_id)


def outlet_monthly_hierarchy_sales(spark: SparkSession, folder: str,
                                   partner_id: int = params.OUTLET_ID) -> DataFrame:
    """One outlet's sales per month and division, matched on the seller's code."""
    t = Tables(spark, folder)
    return reports.outlet_monthly_hierarchy_sales(t.sales, t.outlets, t.catalog, partner_id)


def sales_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line, unchanged."""
    return reports.sales_extract(Tables(spark, folder).sales)


def sku_summary_filled(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """The product-code summary with missing values shown as Not Found or 0."""
    if snapshot:
        return SummarySnapshot(spark, snapshot).read("sku_summary_filled")
    return summaries.fill_missing(sku_summary(spark, folder))


def division_summary_clean_tags(spark: SparkSession, folder: str,
                                snapshot: str | None = None) -> DataFrame:
    """The division summary with partner tags stripped of white space."""
    if snapshot:
        return SummarySnapshot(spark, snapshot).read("division_summary_clean_tags")
    return summaries.clean_partner_tags(division_summary(spark, folder))


def rollup_outlet_month(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Totals per outlet name and sales month."""
    if snapshot:
        return SummarySnapshot(spark, snapshot).read("rollup_outlet_month")
    return summaries.rollup_outlet_month(division_summary_clean_tags(spark, folder))


def rollup_tag_month(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Totals per partner tag and sales month."""
    if snapshot:
        return SummarySnapshot(spark, snapshot).read("rollup_tag_month")
    return summaries.rollup_tag_month(division_summary_clean_tags(spark, folder))


def rollup_tag_month_division(spark: SparkSession, folder: str,
                              snapshot: str | None = None) -> DataFrame:
    """Totals per partner tag, sales month and division."""
    if snapshot:
        return SummarySnapshot(spark, snapshot).read("rollup_tag_month_division")
    return summaries.rollup_tag_month_division(division_summary_clean_tags(spark, folder))


def selector_values(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """The choices of the four drill-down selectors."""
    return drilldown.selector_values(division_summary_clean_tags(spark, folder, snapshot))


def default_period_summary(spark: SparkSession, folder: str,
                           as_of: dt.date = params.OPENING_AS_OF,
                           snapshot: str | None = None) -> DataFrame:
    """Cleaned division summary rows of the opening period for ``as_of``."""
    return drilldown.default_period_summary(division_summary_clean_tags(spark, folder, snapshot), as_of)


def slice_outlet_divisions(spark: SparkSession, folder: str, year: int = params.YEAR,
                           month: str = params.MONTH, name: str = params.OUTLET_NAME,
                           snapshot: str | None = None) -> DataFrame:
    """One outlet name's division rows in a sales month."""
    return drilldown.slice_outlet_divisions(
        division_summary_clean_tags(spark, folder, snapshot), year, month, name
    )


def slice_all_tags(spark: SparkSession, folder: str, year: int = params.YEAR,
                   month: str = params.MONTH, snapshot: str | None = None) -> DataFrame:
    """Every partner tag's totals in a sales month."""
    return drilldown.slice_all_tags(rollup_tag_month(spark, folder, snapshot), year, month)


def slice_outlet_totals(spark: SparkSession, folder: str, year: int = params.YEAR,
                        month: str = params.MONTH, name: str = params.OUTLET_NAME,
                        snapshot: str | None = None) -> DataFrame:
    """One outlet name's totals in a sales month."""
    return drilldown.slice_outlet_totals(rollup_outlet_month(spark, folder, snapshot), year, month, name)


def slice_tag_totals(spark: SparkSession, folder: str, year: int = params.YEAR,
                     month: str = params.MONTH,
                     partner_tag: str = params.PARTNER_TAG,
                     snapshot: str | None = None) -> DataFrame:
    """One partner tag's totals in a sales month."""
    return drilldown.slice_tag_totals(rollup_tag_month(spark, folder, snapshot), year, month, partner_tag)


def slice_outlet_skus(spark: SparkSession, folder: str, year: int = params.YEAR,
                      month: str = params.MONTH, name: str = params.OUTLET_NAME,
                      snapshot: str | None = None) -> DataFrame:
    """One outlet name's product-code rows in a sales month."""
    return drilldown.slice_outlet_skus(sku_summary_filled(spark, folder, snapshot), year, month, name)


def slice_tag_divisions(spark: SparkSession, folder: str, year: int = params.YEAR,
                        month: str = params.MONTH,
                        partner_tag: str = params.PARTNER_TAG,
                        snapshot: str | None = None) -> DataFrame:
    """One partner tag's division totals in a sales month."""
    return drilldown.slice_tag_divisions(
        rollup_tag_month_division(spark, folder, snapshot), year, month, partner_tag
    )


def revenue_by_tag(spark: SparkSession, folder: str, year: int = params.YEAR,
                   month: str = params.MONTH, snapshot: str | None = None) -> DataFrame:
    """Chart series: value per partner tag in a sales month."""
    return drilldown.revenue_by_tag(slice_all_tags(spark, folder, year, month, snapshot))


def tag_revenue_by_division(spark: SparkSession, folder: str, year: int = params.YEAR,
                            month: str = params.MONTH,
                            partner_tag: str = params.PARTNER_TAG,
                            snapshot: str | None = None) -> DataFrame:
    """Chart series: value per division of one tag in a sales month."""
    return drilldown.tag_revenue_by_division(
        slice_tag_divisions(spark, folder, year, month, partner_tag, snapshot)
    )


def outlet_revenue_by_division(spark: SparkSession, folder: str, year: int = params.YEAR,
                               month: str = params.MONTH,
                               name: str = params.OUTLET_NAME,
                               snapshot: str | None = None) -> DataFrame:
    """Chart series: value per division of one outlet name in a sales month."""
    return drilldown.outlet_revenue_by_division(
        slice_outlet_divisions(spark, folder, year, month, name, snapshot)
    )


def sorted_page(spark: SparkSession, folder: str, by: str = params.PAGE_COLUMN,
                descending: bool = params.PAGE_DESCENDING, page: int = params.PAGE,
                snapshot: str | None = None) -> DataFrame:
    """One 20-row page of the tag-month rollup sorted on one column."""
    return drilldown.sorted_page(rollup_tag_month(spark, folder, snapshot), by, descending, page)


def narrow_floats(spark: SparkSession, folder: str, year: int = params.YEAR,
                  month: str = params.MONTH, name: str = params.OUTLET_NAME,
                  snapshot: str | None = None) -> DataFrame:
    """One outlet's product-code rows with units and value as 32-bit floats."""
    return drilldown.narrow_floats(
        drilldown.as_display_frame(slice_outlet_skus(spark, folder, year, month, name, snapshot))
    )


def drill_down_selection(spark: SparkSession, folder: str, year: int = params.YEAR,
                         month: str = params.MONTH, name: str = params.OUTLET_NAME,
                         partner_tag: str = params.PARTNER_TAG,
                         snapshot: str | None = None) -> DataFrame:
    """All seven drill-down results of one selection, as one labelled table, from
    that month's saved summaries."""
    clean, filled, *rollups = _saved_summaries(spark, folder, snapshot).read_month(year, month)
    result = drilldown.drill_down(filled, clean, *rollups, drilldown.Selection(year, month, name, partner_tag))
    return result.as_labelled_union()


def sales_line_validation(spark: SparkSession, folder: str,
                          quarantine: str | None = None) -> DataFrame:
    """Sales lines failing a basic check, once per failed check."""
    t = Tables(spark, folder)
    return quality.store_rejected(quality.sales_line_validation(t.sales, t.outlets),
                                  quarantine or _new_folder(spark, "sales-quarantine"))


def dispatch_line_validation(spark: SparkSession, folder: str,
                             quarantine: str | None = None) -> DataFrame:
    """Delivery lines failing a basic check, once per failed check."""
    t = Tables(spark, folder)
    return quality.store_rejected(quality.dispatch_line_validation(t.dispatches, t.outlets),
                                  quarantine or _new_folder(spark, "dispatch-quarantine"))


def curated_sales_table(spark: SparkSession, folder: str, table: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Usable sales lines, each once, written to ``table``; the others to ``quarantine``."""
    sales = Tables(spark, folder).sales
    quality.store_rejected(curation.unusable_sales(sales), quarantine or _new_folder(spark, "unusable-sales"))
    path = table or _new_folder(spark, "curated-sales")
    curated = curation.curated_sales(sales)
    curated.write.mode("errorifexists").parquet(path)
    return spark.read.schema(curated.schema).parquet(path)


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines stored more than once, with their number of copies."""
    return quality.duplicate_sales_lines(Tables(spark, folder).sales)


def resent_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales line contents loaded at more than one time."""
    return quality.resent_sales_lines(Tables(spark, folder).sales)


def late_sales_lines(spark: SparkSession, folder: str, days: int = params.LATE_DAYS) -> DataFrame:
    """Sales lines loaded more than ``days`` days after their month closed."""
    return quality.late_sales_lines(Tables(spark, folder).sales, days)


def unknown_outlet_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and totals of outlet ids missing from the outlet master."""
    t = Tables(spark, folder)
    return quality.unknown_outlet_sales(t.sales, t.outlets)


def outlet_master_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet ids listed with more than one set of attributes."""
    return quality.outlet_master_conflicts(Tables(spark, folder).outlets)


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog codes listed with more than one product hierarchy."""
    return quality.catalog_conflicts(Tables(spark, folder).catalog)


def sell_through_by_outlet_product(spark: SparkSession, folder: str) -> DataFrame:
    """Units sent against units sold per outlet id and product code."""
    t = Tables(spark, folder)
    return reconcile.sell_through_by_outlet_product(t.dispatches, t.sales)


def dispatch_to_sale_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Months from the first delivery to the first sale per outlet and code."""
    t = Tables(spark, folder)
    return reconcile.dispatch_to_sale_lag(t.dispatches, t.sales)


def stock_on_hand_by_outlet_month(spark: SparkSession, folder: str) -> DataFrame:
    """Running units delivered minus sold per outlet, code and month."""
    t = Tables(spark, folder)
    return reconcile.stock_on_hand_by_outlet_month(t.dispatches, t.sales)


def distinct_skus_by_tag_month(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct products per partner tag and sales month."""
    t = Tables(spark, folder)
    return reconcile.distinct_skus_by_tag_month(t.sales, t.outlets)


def approx_sku_count_by_outlet_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct products per outlet id and sales month."""
    return reconcile.approx_sku_count_by_outlet_month(Tables(spark, folder).sales)


def approx_distinct_skus_by_tag_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct products per partner tag and sales month."""
    t = Tables(spark, folder)
    return reconcile.approx_distinct_skus_by_tag_month(t.sales, t.outlets)


def product_code_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of product codes linked by appearing together on a line."""
    checkpoint_folder(spark)
    t = Tables(spark, folder)
    return code_groups.product_code_groups(t.sales, t.dispatches, t.catalog)


def saved_month_drill_down(spark: SparkSession, folder: str, year: int = params.YEAR,
                           month: str = params.MONTH, snapshot: str | None = None) -> DataFrame:
    """One sales month's rows of all saved summaries. With a ``snapshot`` folder
    that holds them, no sales line is read; otherwise they are saved first."""
    return _saved_summaries(spark, folder, snapshot).month_rows(year, month).select(
        "summary", "id", "partner_tag", "name", "year", "month", "partner_sku", "sku", "division",
        "sku_unique_count", "total_quantity", "total_value")


def snapshot_retention(spark: SparkSession, folder: str,
                       cuts: tuple[dt.datetime, ...] = params.SNAPSHOT_CUTS,
                       keep: int = params.SNAPSHOTS_KEPT) -> DataFrame:
    """Saves the summaries at rising load-time cuts, keeps the latest versions
    only, and returns what those hold."""
    t = Tables(spark, folder)
    saved = SummarySnapshot(spark, _new_folder(spark, "versions"))
    for cut in cuts:
        saved.refresh(t.sales, t.outlets, t.catalog, cut)
    totals = None
    for version in saved.keep_latest(keep):
        for table in SUMMARIES:
            total = saved.read(table, version).agg(
                F.timestamp_micros(F.lit(version.cut)).alias("cut"),
                F.lit(table).alias("summary"),
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum("total_value"), F.lit(0)).cast("bigint").alias("total_value"))
            totals = total if totals is None else totals.unionByName(total)
    return totals


def sales_reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each sales month was reported after each month of waiting."""
    return reporting.sales_reporting_completeness(Tables(spark, folder).sales)


def outlet_reporting_gaps(spark: SparkSession, folder: str, year: int = params.DUE_YEAR,
                          month: str = params.DUE_MONTH) -> DataFrame:
    """Runs of months that outlets didn't report, up to the month now due."""
    return reporting.outlet_reporting_gaps(Tables(spark, folder).sales, year, month)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes ranked by value and classed by the share they carry."""
    checkpoint_folder(spark)
    return planning.product_abc_classes(Tables(spark, folder).sales)


def assortment_suggestions(spark: SparkSession, folder: str, top: int = params.SUGGESTIONS) -> DataFrame:
    """Products that sell well across an outlet's tag but that it never had."""
    t = Tables(spark, folder)
    return planning.assortment_suggestions(t.sales, t.dispatches, t.outlets, t.catalog, top)


def partner_code_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Uncatalogued sales lines with the catalog product they likely mean."""
    t = Tables(spark, folder)
    return planning.partner_code_resolution(t.sales, t.catalog)


def outlet_sales_forecast(spark: SparkSession, folder: str, year: int = params.FORECAST_YEAR,
                          month: str = params.FORECAST_MONTH) -> DataFrame:
    """Each outlet's monthly units for a year ahead, beside the real ones."""
    return planning.outlet_sales_forecast(Tables(spark, folder).sales, year, month)


def sales_trend_by_tag_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's monthly totals beside the previous calendar month's."""
    return trends.sales_trend_by_tag_month(rollup_tag_month(spark, folder))


def top_products_by_tag_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling product codes per tag and sales month."""
    t = Tables(spark, folder)
    return trends.top_products_by_tag_month(t.sales, t.outlets)


def stock_age_by_outlet(spark: SparkSession, folder: str,
                        as_of: dt.date = params.STOCK_AS_OF) -> DataFrame:
    """What is left of each delivery at its outlet, and how old it is."""
    t = Tables(spark, folder)
    return stock.stock_age_by_outlet(t.dispatches, t.sales, as_of)


def misspelt_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sold codes that the catalog lacks, with the catalog codes a typing error away."""
    t = Tables(spark, folder)
    return misspelt.misspelt_product_codes(t.sales, t.catalog)


def unit_price_outliers(spark: SparkSession, folder: str,
                        factor: float = params.PRICE_FACTOR) -> DataFrame:
    """Sales lines priced far from what their product usually sells for."""
    checkpoint_folder(spark)
    return prices.unit_price_outliers(Tables(spark, folder).sales, factor)


def assortment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated overlap of the ranges of outlets in one town with one tag."""
    t = Tables(spark, folder)
    return assortment.assortment_overlap(t.sales, t.outlets)


def products_sold_together(spark: SparkSession, folder: str,
                           share: float = params.BASKET_SHARE) -> DataFrame:
    """Pairs of products that outlets often sell in the same month."""
    return assortment.products_sold_together(Tables(spark, folder).sales, share)


def outlet_level_shifts(spark: SparkSession, folder: str,
                        first: tuple[int, int] = params.FIRST_MONTH,
                        last: tuple[int, int] = params.LAST_MONTH) -> DataFrame:
    """Months in which an outlet's units moved to another level for good."""
    return level_shifts.outlet_level_shifts(Tables(spark, folder).sales, first, last)


def sales_totals_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Sales totals from the grand total down to each outlet's months."""
    t = Tables(spark, folder)
    return totals.sales_totals_all_levels(t.sales, t.outlets)


def partner_sales_mart(spark: SparkSession, folder: str, mart_folder: str | None = None) -> DataFrame:
    """Curated sales per outlet, product and month with the masters' attributes,
    written with its masters and review tables to ``mart_folder``."""
    t = Tables(spark, folder)
    return mart.build_sales_mart(curated_sales_table(spark, folder), t.outlets, t.catalog,
                                 mart_folder or _new_folder(spark, "sales-mart"))


def stock_transfer_plan(spark: SparkSession, folder: str, year: int = params.YEAR) -> DataFrame:
    """Unsold goods to move between outlets of one tag, by need in ``year``."""
    t = Tables(spark, folder)
    return transfers.stock_transfer_plan(t.dispatches, t.sales, t.outlets, year)


def missing_product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Division and sub-division of each catalog code, stated and suggested."""
    return hierarchy.missing_product_hierarchy(Tables(spark, folder).catalog)


def restated_sales_figures(spark: SparkSession, folder: str, before: dt.datetime = params.RESTATED_BEFORE,
                           after: dt.datetime = params.RESTATED_AFTER) -> DataFrame:
    """Figures per tag, month and division that loads between two times changed."""
    t = Tables(spark, folder)
    return restated.restated_sales_figures(t.sales, t.outlets, t.catalog, before, after)


# A SQL report over the tables as registered views: lines, units and value
# per outlet listing and sales month. Any query over these views can be run
# the same way with outletflow.sources.jdbc.run_sql.
MONTHLY_OUTLET_LINES_SQL = """
SELECT s.partner_id,
       o.partner_name_location AS name,
       s.year,
       s.month,
       count(*) AS lines,
       sum(try_cast(s.quantity_sold AS INT)) AS total_quantity,
       sum(try_cast(s.total_value AS INT)) AS total_value
FROM outlet_sales s
LEFT JOIN outlets o ON s.partner_id = o.partner_id
GROUP BY s.partner_id, o.partner_name_location, s.year, s.month
"""


def database_query_import(spark: SparkSession, folder: str,
                          query: str = MONTHLY_OUTLET_LINES_SQL) -> DataFrame:
    """Run a SQL query over the four tables, each registered as a view under
    its name, and return the result as a DataFrame."""
    t = Tables(spark, folder)
    return jdbc.run_sql(spark, query, {
        "outlet_sales": t.sales, "outlets": t.outlets,
        "product_catalog": t.catalog, "dispatch_lines": t.dispatches,
    })
