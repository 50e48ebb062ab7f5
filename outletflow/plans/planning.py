"""Range and delivery planning: product classes, suggestions per outlet, likely
products behind unknown codes, and a sales forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from outletflow.functions.measures import counted, product_code
from outletflow.functions.text import (
    MONTH_NAMES,
    index_month_name,
    index_year,
    month_index,
    month_number,
    strip_white_space,
)
from outletflow.operators.joins import broadcast_if_bounded
from outletflow.operators.lineage import cut_lineage


def product_abc_classes(sales: DataFrame) -> DataFrame:
    """Every product code ranked by sales value and classed by the share of all
    positive value that the codes before it carry: A under 80%, B under 95%, else C.

    The codes are dealt to tasks in ranges of the ranking. Each range adds the
    totals of the ranges before it to its own running totals, so no task sees
    all codes. The dealt rows are checkpointed, as a second sampling of the
    ranges might cut them elsewhere."""
    order = [F.col("total_value").desc(), F.col("product_code")]
    codes = (
        sales.select(product_code().alias("product_code"), counted(sales, "total_value").alias("value"))
        .where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.coalesce(F.sum("value"), F.lit(0)).alias("total_value"))
    )
    dealt = cut_lineage(
        codes.repartitionByRange(*order)
        .withColumn("range", F.spark_partition_id())
        .withColumn("positive", F.greatest("total_value", F.lit(0)).cast("decimal(38,0)"))
    )
    # One row for each range.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        dealt.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("positive").alias("p"))
        .select(
            "range",
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("codes_before"),
            F.coalesce(F.sum("p").over(before), F.lit(0)).alias("value_before"),
            F.sum("p").over(Window.partitionBy()).alias("all_value"),
        )
    )
    within = Window.partitionBy("range").orderBy(*order)
    earlier = F.coalesce(F.sum("positive").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = F.col("value_before") + earlier
    return dealt.join(F.broadcast(ranges), "range").select(
        "product_code",
        "total_value",
        (F.col("codes_before") + F.row_number().over(within)).alias("value_rank"),
        F.when(share * 100 < F.col("all_value") * 80, "A")
        .when(share * 100 < F.col("all_value") * 95, "B").otherwise("C").alias("value_class"),
    )


def assortment_suggestions(sales: DataFrame, dispatches: DataFrame, outlets: DataFrame,
                           catalog: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` catalog products that sell best across an outlet's partner tag
    and that the outlet has neither received nor sold, per outlet and tag.

    An outlet that holds h of its tag's products finds its suggestions among the
    first h + top of them, so only so many ranks are looked up for it, never all
    products for all outlets."""
    tags = (
        outlets.where(F.col("partner_id").isNotNull())
        .select("partner_id", strip_white_space("partner").alias("partner_tag"))
        .where(F.col("partner_tag") != "")
        .distinct()
    )
    products = catalog.where(F.col("sku").isNotNull()).select("sku").distinct()
    values = sales.select("partner_id", product_code().alias("sku"), counted(sales, "total_value").alias("value"))
    ranking = (
        values.groupBy("partner_id", "sku").agg(F.sum("value").alias("value"))
        .join(tags, "partner_id")
        .groupBy("partner_tag", "sku").agg(F.sum("value").alias("tag_value"))
        .where(F.col("tag_value") > 0)
        .join(products, "sku", "left_semi")
        .withColumn("tag_rank", F.row_number().over(
            Window.partitionBy("partner_tag").orderBy(F.col("tag_value").desc(), "sku")))
    )
    lines = sales.select("partner_id", "sku", "partner_sku").unionByName(
        dispatches.select("partner_id", "sku", "partner_sku"))
    held = (
        lines.distinct()
        .select("partner_id", F.explode(F.array("sku", "partner_sku")).alias("sku"))
        .distinct()
        .join(tags, "partner_id")
        .join(ranking, ["partner_tag", "sku"])
        .select("partner_id", "partner_tag", "tag_rank")
    )
    counts = held.groupBy("partner_id", "partner_tag").agg(F.count(F.lit(1)).alias("held"))
    looked_up = tags.join(counts, ["partner_id", "partner_tag"], "left").select(
        "partner_id", "partner_tag",
        F.explode(F.sequence(F.lit(1), (F.coalesce("held", F.lit(0)) + top).cast("int"))).alias("tag_rank"),
    )
    place = F.row_number().over(Window.partitionBy("partner_id", "partner_tag").orderBy("tag_rank"))
    return (
        looked_up.join(held, ["partner_id", "partner_tag", "tag_rank"], "left_anti")
        .join(ranking, ["partner_tag", "tag_rank"])
        .withColumn("suggestion_rank", place)
        .where(F.col("suggestion_rank") <= top)
        .select("partner_id", "partner_tag", "suggestion_rank", "sku", "tag_value")
    )


def partner_code_resolution(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales lines that the catalog can't match, with the product they likely mean.

    Where an outlet's own code stands beside a catalog code, that line is
    evidence for the pair. An uncatalogued line gets the catalog code most often
    seen beside its ``partner_sku`` (the smallest of equals) and the number of
    such lines; both are NULL without evidence. Every copy of a line is kept."""
    codes = catalog.where(F.col("sku").isNotNull()).select(F.col("sku").alias("_code")).distinct()
    codes = broadcast_if_bounded(codes, catalog)
    unknown_partner_code = sales.join(codes, F.col("partner_sku") == F.col("_code"), "left_anti")
    own_code = F.col("sku") == F.col("_code")
    likely = (
        unknown_partner_code.where(F.col("partner_sku").isNotNull())
        .join(codes, own_code, "left_semi")
        .groupBy(F.col("partner_sku").alias("_partner_code"), "sku")
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("_partner_code")
        .agg(F.min(F.struct((-F.col("lines")).alias("less"), "sku")).alias("best"))
    )
    return (
        unknown_partner_code.join(codes, own_code, "left_anti")
        .join(likely, F.col("partner_sku") == F.col("_partner_code"), "left")
        .select(*sales.columns, F.col("best.sku").alias("likely_sku"), (-F.col("best.less")).alias("evidence_lines"))
    )


def outlet_sales_forecast(sales: DataFrame, year: int, month: str) -> DataFrame:
    """Units of each outlet in the twelve months from ``month`` of ``year``, as
    forecast from earlier months, beside those sold and those of a year before.

    The forecast is the outlet's monthly mean over the last twelve months, times
    the month's weight in the year and the yearly growth, both taken over all
    outlets: single outlets sell too few units a month to show their own.
    Lines need an outlet, a year and an exact month name."""
    first = year * 12 + MONTH_NAMES.index(month)
    units = (
        sales.where(F.col("partner_id").isNotNull())
        .select("partner_id", month_index("year", month_number("month")).alias("period"),
                counted(sales, "quantity_sold").alias("units"))
        .where(F.col("period") < first + 12)
        .groupBy("partner_id", "period")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    )
    past = units.where(F.col("period") < first)
    last_year = F.col("period") >= first - 12
    outlets = past.groupBy("partner_id").agg(
        F.coalesce(F.sum(F.when(last_year, F.col("units"))), F.lit(0)).alias("year_units"))

    # Twelve rows: the calendar months over the last two years.
    two_years = past.where(F.col("period") >= first - 24).groupBy((F.col("period") % 12).alias("season")).agg(
        F.sum("units").alias("both"),
        F.coalesce(F.sum(F.when(last_year, F.col("units"))), F.lit(0)).alias("last"))
    whole = Window.partitionBy()
    both, last = F.sum("both").over(whole), F.sum("last").over(whole)
    growth = F.when((last > 0) & (both > last), F.least(F.greatest(last / (both - last), F.lit(0.5)), F.lit(2.0)))
    seasons = two_years.select(
        "season",
        (F.when(both > 0, F.greatest("both", F.lit(0)) / both).otherwise(1 / 12)
         * F.coalesce(growth, F.lit(1.0))).alias("weight"))

    months = outlets.select("partner_id", "year_units",
                            F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(first + 11).cast("bigint"))).alias("period"))
    known = units.where(last_year)
    return (
        months.withColumn("season", F.col("period") % 12)
        .join(F.broadcast(seasons), "season", "left")
        .join(known.select("partner_id", "period", F.col("units").alias("actual")), ["partner_id", "period"], "left")
        .join(known.select("partner_id", (F.col("period") + 12).alias("period"), F.col("units").alias("before")),
              ["partner_id", "period"], "left")
        .select(
            "partner_id",
            index_year("period").alias("year"),
            index_month_name("period").alias("month"),
            (F.greatest("year_units", F.lit(0)) * F.coalesce("weight", F.lit(0.0))).alias("forecast_units"),
            F.coalesce("before", F.lit(0)).alias("last_year_units"),
            F.coalesce("actual", F.lit(0)).alias("actual_units"),
        )
    )
