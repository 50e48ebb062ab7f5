"""Sales and dispatch reports over the raw tables.

Every report follows one shape: aggregate the fact lines per outlet id (and
the report's other keys), then attach outlet attributes, so the expensive work
happens before the only join that can fan out. Product hierarchy comes from
the catalog, matched on the code each report names:

* either code (``division_summary``, ``sku_summary``): a line naming two
  catalog products counts in full for each;
* the outlet's code only (``sales_by_outlet_hierarchy``);
* the seller's code only (the single-outlet hierarchy reports).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.functions.measures import product_code
from outletflow.functions.text import parse_day_month_year
from outletflow.operators.aggregates import (
    CUBE_MEASURES,
    DISPATCH_MEASURES,
    MEASURE_COLUMNS,
    SALES_MEASURES,
    measure_sums,
    per_outlet_measures,
)
from outletflow.operators.joins import (
    attach_outlets,
    match_classified,
    match_either_code,
    match_either_code_division,
    not_in_catalog,
    with_outlet_names,
    without_catalog_code,
)

OUTLET_COLUMNS = {"name": "partner_name_location", "location": "location", "partner": "partner"}
SALES_SUMS = list(SALES_MEASURES)


def dispatch_totals(dispatches: DataFrame, outlets: DataFrame) -> DataFrame:
    """Distinct products and units sent to each outlet listing."""
    per_outlet = per_outlet_measures(dispatches, [], DISPATCH_MEASURES)
    return attach_outlets(per_outlet, outlets, OUTLET_COLUMNS, ["total_quantity"]).select(
        "id", "name", "location", "partner", "sku_unique_count", "total_quantity"
    )


def recent_dispatch_totals(dispatches: DataFrame, outlets: DataFrame,
                           as_of: dt.date | str, months: int = 6) -> DataFrame:
    """dispatch_totals over notes issued strictly after ``as_of`` minus
    ``months`` calendar months (day clamped to the month's end); notes with
    a missing or impossible issue date are left out."""
    cutoff = F.add_months(F.lit(str(as_of)).cast("date"), -months)
    recent = dispatches.where(parse_day_month_year("issue_date") > cutoff)
    return dispatch_totals(recent, outlets)


def uncatalogued_dispatch_skus(dispatches: DataFrame, catalog: DataFrame,
                               partner_id: int) -> DataFrame:
    """Raw seller codes of one outlet's delivery lines whose product code
    (sku, else partner_sku) is not in the catalog. Lines known only by the
    outlet's code report a NULL sku, so they collapse into one NULL row."""
    lines = dispatches.where(F.col("partner_id") == F.lit(partner_id))
    return without_catalog_code(lines, catalog).select(
        F.col("sku").alias("missing_skus")
    ).distinct()


def uncatalogued_codes_by_outlet(dispatches: DataFrame, catalog: DataFrame) -> DataFrame:
    """uncatalogued_dispatch_skus for every outlet at once."""
    return without_catalog_code(dispatches, catalog).select(
        "partner_id", F.col("sku").alias("missing_skus")
    ).distinct()


def uncatalogued_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Whole sales lines whose partner code is NOT IN the catalog's codes."""
    return not_in_catalog(sales, catalog, "partner_sku")


def sales_by_location(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Distinct products, units and value per outlet town (NULL for unknown
    outlets). A product sold in two outlets of one town counts once, so lines
    are first reduced to one row per outlet and code."""
    per_code = sales.groupBy("partner_id", product_code().alias("code")).agg(
        *measure_sums(sales, SALES_MEASURES)
    )
    located = attach_outlets(per_code, outlets, {"location": "location"}, SALES_SUMS)
    return located.groupBy("location").agg(
        F.count_distinct("code").alias("sku_unique_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_value").alias("total_value"),
    )


def sales_by_outlet(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Distinct products, units and value per outlet listing."""
    per_outlet = per_outlet_measures(sales, [], SALES_MEASURES)
    return attach_outlets(per_outlet, outlets, OUTLET_COLUMNS, SALES_SUMS).select(
        "id", "name", "location", "partner", *MEASURE_COLUMNS
    )


def _measures(presummed: bool) -> dict[str, str]:
    return CUBE_MEASURES if presummed else SALES_MEASURES


def sales_by_outlet_month(sales: DataFrame, outlets: DataFrame, presummed: bool = False) -> DataFrame:
    """Distinct products, units and value per outlet listing and sales month
    (year and month as reported, so month spellings stay apart). Accepts a code
    cube with ``presummed``, as division_summary does."""
    per_outlet = per_outlet_measures(sales, ["year", "month"], _measures(presummed), presummed=presummed)
    return attach_outlets(per_outlet, outlets, OUTLET_COLUMNS, SALES_SUMS).select(
        "id", "name", "location", "partner", "year", "month", *MEASURE_COLUMNS
    )


def sales_by_outlet_hierarchy(sales: DataFrame, outlets: DataFrame,
                              catalog: DataFrame) -> DataFrame:
    """Sales per outlet and product division, matching the outlet's code only
    and keeping products placed in the hierarchy."""
    matched = match_classified(sales, catalog, "partner_sku")
    per_outlet = per_outlet_measures(matched, ["sub_division", "division"], SALES_MEASURES,
                                     weight="copies")
    outlet_columns = {"name": "partner_name_location", "location": "location"}
    return attach_outlets(per_outlet, outlets, outlet_columns, SALES_SUMS).select(
        "id", "name", "location", "sub_division", "division", *MEASURE_COLUMNS
    )


def _one_outlet(sales: DataFrame, partner_id: int) -> DataFrame:
    return sales.where(F.col("partner_id") == F.lit(partner_id))


def outlet_monthly_sales(sales: DataFrame, outlets: DataFrame, partner_id: int) -> DataFrame:
    """sales_by_outlet_month for one outlet id."""
    return sales_by_outlet_month(_one_outlet(sales, partner_id), outlets)


def hierarchy_sales_by_own_code(sales: DataFrame, outlets: DataFrame,
                                catalog: DataFrame, presummed: bool = False) -> DataFrame:
    """Sales per outlet listing and product division, matching the seller's
    code and keeping products placed in the hierarchy. Accepts a code cube."""
    matched = match_classified(sales, catalog, "sku")
    per_outlet = per_outlet_measures(matched, ["sub_division", "division"], _measures(presummed),
                                     presummed=presummed, weight="copies")
    outlet_columns = {"name": "partner_name_location", "location": "location"}
    return attach_outlets(per_outlet, outlets, outlet_columns, SALES_SUMS).select(
        "id", "name", "location", "sub_division", "division", *MEASURE_COLUMNS
    )


def monthly_hierarchy_sales_by_own_code(sales: DataFrame, outlets: DataFrame,
                                        catalog: DataFrame, presummed: bool = False) -> DataFrame:
    """Sales per outlet listing, sales month and product division, matching the
    seller's code and keeping products placed in the hierarchy. Accepts a code cube."""
    matched = match_classified(sales, catalog, "sku")
    per_outlet = per_outlet_measures(
        matched, ["year", "month", "sub_division", "division"], _measures(presummed),
        presummed=presummed, weight="copies",
    )
    return attach_outlets(
        per_outlet, outlets, {"name": "partner_name_location"}, SALES_SUMS
    ).select("id", "name", "year", "month", "sub_division", "division", *MEASURE_COLUMNS)


def outlet_hierarchy_sales(sales: DataFrame, outlets: DataFrame, catalog: DataFrame,
                           partner_id: int) -> DataFrame:
    """One outlet's sales per product division, matching the seller's code."""
    return hierarchy_sales_by_own_code(_one_outlet(sales, partner_id), outlets, catalog)


def outlet_monthly_hierarchy_sales(sales: DataFrame, outlets: DataFrame, catalog: DataFrame,
                                   partner_id: int) -> DataFrame:
    """One outlet's sales per sales month and product division, matching the
    seller's code."""
    return monthly_hierarchy_sales_by_own_code(_one_outlet(sales, partner_id), outlets, catalog)


def sales_extract(sales: DataFrame) -> DataFrame:
    """Every sales line, every column, unchanged."""
    return sales


def either_code_matches(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each sales line paired with every catalog row that either of its codes
    names, or once with NULL catalog columns when neither does."""
    return match_either_code(sales, catalog)


def division_summary(sales: DataFrame, outlets: DataFrame, catalog: DataFrame,
                     presummed: bool = False) -> DataFrame:
    """Per outlet listing, partner tag, sales month and division: distinct
    products, units and value, matching products on either code.

    ``sales`` holds raw lines, or with ``presummed`` a code cube
    (operators.aggregates.code_cube) whose measures are already summed."""
    return division_totals(match_either_code_division(sales, catalog), outlets, presummed)


def division_totals(matched: DataFrame, outlets: DataFrame, presummed: bool = False,
                    placed_by: Sequence[str] = ()) -> DataFrame:
    """division_summary of lines that have their divisions. ``placed_by`` names columns
    that follow from outlet and month and by which the lines are partitioned already."""
    per_outlet = per_outlet_measures(matched, [*placed_by, "year", "month", "division"], _measures(presummed),
                                     presummed=presummed, weight="copies")
    outlet_columns = {"partner_tag": "partner", "name": "partner_name_location"}
    return attach_outlets(per_outlet, outlets, outlet_columns, SALES_SUMS).select(
        "id", "partner_tag", "name", "year", "month", "division", *MEASURE_COLUMNS
    )


def sku_summary(sales: DataFrame, outlets: DataFrame, catalog: DataFrame,
                presummed: bool = False) -> DataFrame:
    """Per outlet listing, sales month and both product codes: division,
    units and value, matching products on either code. The product code is
    fixed by the two codes in the key, so the distinct count is 1 when a code
    is present and 0 otherwise; no distinct aggregation is needed. Accepts a
    code cube with ``presummed`` as division_summary does."""
    measures = _measures(presummed)
    matched = match_either_code_division(sales, catalog)
    per_outlet = per_outlet_measures(
        matched, ["year", "month", "partner_sku", "sku", "division"], measures,
        count_codes=False, presummed=presummed, weight="copies",
    ).withColumn(
        "sku_unique_count", product_code().isNotNull().cast("bigint")
    )
    return attach_outlets(
        per_outlet, outlets, {"name": "partner_name_location"}, SALES_SUMS
    ).select("id", "name", "year", "month", "partner_sku", "sku", "division", *MEASURE_COLUMNS)


def sku_totals(matched: DataFrame, outlets: DataFrame) -> DataFrame:
    """sku_summary of a code cube in which each row has its divisions, each of them
    once. Its rows are totals already, so they aren't grouped again."""
    return sku_rows(with_outlet_names(matched, outlets))


def sku_rows(named: DataFrame) -> DataFrame:
    """sku_totals of rows that have their outlet names (operators.joins.with_outlet_names)."""
    return named.select(
        F.col("partner_id").alias("id"), "name", "year", "month", "partner_sku", "sku", "division",
        product_code().isNotNull().cast("bigint").alias("sku_unique_count"),
        *[(F.col(m) * F.col("copies") * F.col("listings")).alias(m) for m in SALES_SUMS])


# Presentation order of each report: (column, descending) pairs, as the
# dashboard lists them. NULLs sort last ascending and first descending, as in
# PostgreSQL. Ties are broken by the remaining columns, ascending.
_BY_VALUE = [("total_value", True), ("total_quantity", True), ("sku_unique_count", True)]
REPORT_ORDER: dict[str, list[tuple[str, bool]]] = {
    "dispatch_totals": [("total_quantity", True), ("sku_unique_count", True), ("id", False)],
    "recent_dispatch_totals": [("total_quantity", True), ("sku_unique_count", True), ("id", False)],
    "sales_by_location": _BY_VALUE,
    "sales_by_outlet": [*_BY_VALUE, ("id", False)],
    "sales_by_outlet_month": [("year", False), ("month", False), *_BY_VALUE, ("id", False)],
    "outlet_monthly_sales": [("year", False), ("month", False), *_BY_VALUE, ("id", False)],
    "sales_by_outlet_hierarchy": [*_BY_VALUE, ("id", False)],
    "outlet_hierarchy_sales": [*_BY_VALUE, ("id", False)],
    "outlet_monthly_hierarchy_sales": [("year", False), ("month", False)],
    "division_summary": [("year", False), ("month", False)],
    "sku_summary": [("total_quantity", True), ("total_value", True)],
    "rollup_outlet_month": [("name", False), ("year", False), ("month", False)],
    "rollup_tag_month": [("partner_tag", False), ("year", False), ("month", False)],
    "rollup_tag_month_division": [("partner_tag", False), ("year", False), ("month", False), ("division", False)],
}


def in_report_order(df: DataFrame, report: str) -> DataFrame:
    """``df`` sorted for display as ``report`` is listed (month names sort
    as text, April first). A global sort is a full shuffle, so apply it only
    to results that are shown, not to tables that are stored."""
    spec = REPORT_ORDER[report]
    named = {c for c, _ in spec}
    order = [F.col(c).desc_nulls_first() if desc else F.col(c).asc_nulls_last() for c, desc in spec]
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in named]
    return df.orderBy(*order)
