"""Reconciliations across the two fact tables and distinct-product counts per
partner tag, exact and sketched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from outletflow.functions.measures import counted, product_code
from outletflow.functions.text import (
    MONTH_NAMES,
    month_number,
    parse_day_month_year,
    strip_white_space,
)
from outletflow.operators.aggregates import dealt_out
from outletflow.operators.joins import attach_outlets
from outletflow.operators.sketches import distinct_sketch, estimate, merged_sketch


def sell_through_by_outlet_product(dispatches: DataFrame, sales: DataFrame) -> DataFrame:
    """Units sent against units reported sold, per outlet id and product code.

    Both fact tables are reduced to (outlet, code, units) and stacked, so one
    aggregation lines them up without a full outer join; NULL ids and codes
    form their own groups. A side with no counted units gives NULL."""
    sent = dispatches.select(
        "partner_id",
        product_code().alias("product_code"),
        counted(dispatches, "total_quantity").alias("units_dispatched"),
        F.lit(None).cast("bigint").alias("units_sold"),
    )
    sold = sales.select(
        "partner_id",
        product_code().alias("product_code"),
        F.lit(None).cast("bigint").alias("units_dispatched"),
        counted(sales, "quantity_sold").alias("units_sold"),
    )
    return (
        sent.unionByName(sold)
        .groupBy("partner_id", "product_code")
        .agg(F.sum("units_dispatched").alias("units_dispatched"),
             F.sum("units_sold").alias("units_sold"))
    )


def _tagged(per_outlet: DataFrame, outlets: DataFrame, sums: list[str]) -> DataFrame:
    return attach_outlets(
        per_outlet, outlets, {"partner_tag": strip_white_space("partner")}, sums
    )


def distinct_skus_by_tag_month(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Exact number of different products each partner tag (stripped) sold
    per sales month across all its outlets, and the joined line count.

    Lines are dealt out by month and code, so that each tag's lines of a code are added up
    where they are, and a tag's products are then counted without listing them."""
    lines = dealt_out(sales.select("partner_id", "year", "month", product_code().alias("code"),
                                   F.lit(1).cast("bigint").alias("lines")), "year", "month", "code")
    return (
        _tagged(lines, outlets, ["lines"])
        .groupBy("partner_tag", "year", "month", "code").agg(F.sum("lines").alias("lines"))
        .groupBy("partner_tag", "year", "month")
        .agg(F.count("code").alias("distinct_skus"), F.sum("lines").alias("lines"))
    )


def approx_sku_count_by_outlet_month(sales: DataFrame) -> DataFrame:
    """Estimated distinct products per outlet id and sales month, with the
    exact line count; one aggregation with map-side partial sketches."""
    return sales.groupBy("partner_id", "year", "month").agg(
        estimate(distinct_sketch(product_code())).alias("approx_sku_count"),
        F.count(F.lit(1)).alias("lines"),
    )


def outlet_month_sketches(sales: DataFrame) -> DataFrame:
    """Storable per (outlet id, year, month) sketches of product codes, with
    line counts; the input of the sketched tag rollup."""
    return sales.groupBy("partner_id", "year", "month").agg(
        distinct_sketch(product_code()).alias("sku_sketch"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_distinct_skus_by_tag_month(sales: DataFrame, outlets: DataFrame,
                                      sketches: DataFrame | None = None) -> DataFrame:
    """Estimated distinct_skus_by_tag_month: outlet-month sketches merged per
    tag and month. Pass saved ``sketches`` to skip the scan of the lines."""
    per_outlet = outlet_month_sketches(sales) if sketches is None else sketches
    return (
        _tagged(per_outlet, outlets, ["lines"])
        .groupBy("partner_tag", "year", "month")
        .agg(estimate(merged_sketch("sku_sketch")).alias("approx_distinct_skus"),
             F.sum("lines").alias("lines"))
    )


def dispatch_to_sale_lag(dispatches: DataFrame, sales: DataFrame) -> DataFrame:
    """Per outlet id and product code: the first delivery date, the first
    sales month and the whole months between the two (negative when sales
    were reported before the first recorded delivery). Deliveries without a
    real day/month/year date and sales without a year or an exact month name
    are left out; a side with no such line gives NULL. Both tables are
    stacked and reduced in one aggregation, with no join."""
    sent = dispatches.select(
        "partner_id",
        product_code().alias("product_code"),
        parse_day_month_year("issue_date").alias("first_dispatch_date"),
        F.lit(None).cast("date").alias("first_sale_month"),
    )
    sold = sales.select(
        "partner_id",
        product_code().alias("product_code"),
        F.lit(None).cast("date").alias("first_dispatch_date"),
        F.try_make_timestamp_ntz(
            F.col("year"), month_number("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
        ).cast("date").alias("first_sale_month"),
    )
    firsts = (
        sent.unionByName(sold)
        .groupBy("partner_id", "product_code")
        .agg(F.min("first_dispatch_date").alias("first_dispatch_date"),
             F.min("first_sale_month").alias("first_sale_month"))
        .where(F.col("first_dispatch_date").isNotNull() | F.col("first_sale_month").isNotNull())
    )
    months = (
        (F.year("first_sale_month") - F.year("first_dispatch_date")) * 12
        + F.month("first_sale_month") - F.month("first_dispatch_date")
    )
    return firsts.withColumn("months_to_first_sale", months.cast("int"))


def stock_on_hand_by_outlet_month(dispatches: DataFrame, sales: DataFrame) -> DataFrame:
    """Per outlet id, product code and month with any delivery or sale: units
    delivered (by issue date), units reported sold (by sales month), and
    ``on_hand``, the running total of deliveries minus sales up to that
    month. Deliveries without a real date and sales without a year or an
    exact month name are left out; measures count as elsewhere.

    Both tables are stacked and reduced to one row per (outlet, code,
    month) before the running total, so each window partition holds at most
    one row per month, however many lines an outlet reports."""
    issued = parse_day_month_year("issue_date")
    sent = dispatches.select(
        "partner_id",
        product_code().alias("product_code"),
        (F.year(issued) * 12 + F.month(issued) - 1).alias("period"),
        counted(dispatches, "total_quantity").alias("units_delivered"),
        F.lit(None).cast("bigint").alias("units_sold"),
    )
    sold = sales.select(
        "partner_id",
        product_code().alias("product_code"),
        (F.col("year") * 12 + month_number("month") - 1).alias("period"),
        F.lit(None).cast("bigint").alias("units_delivered"),
        counted(sales, "quantity_sold").alias("units_sold"),
    )
    monthly = (
        sent.unionByName(sold)
        .where(F.col("period").isNotNull())
        .groupBy("partner_id", "product_code", "period")
        .agg(F.sum("units_delivered").alias("units_delivered"),
             F.sum("units_sold").alias("units_sold"))
    )
    so_far = (
        Window.partitionBy("partner_id", "product_code")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    change = F.coalesce("units_delivered", F.lit(0)) - F.coalesce("units_sold", F.lit(0))
    month_names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return monthly.select(
        "partner_id",
        "product_code",
        F.floor(F.col("period") / 12).cast("int").alias("year"),
        F.element_at(month_names, (F.col("period") % 12 + 1).cast("int")).alias("month"),
        "units_delivered",
        "units_sold",
        F.sum(change).over(so_far).alias("on_hand"),
    )
