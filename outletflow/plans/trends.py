"""Trend and ranking views per partner tag and sales month.

Both start from data already reduced per tag and month, so their windows and
joins see at most one row per tag, month and product, however many lines the
tag's outlets report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from outletflow.functions.measures import counted, product_code
from outletflow.functions.text import month_number, strip_white_space
from outletflow.operators.joins import attach_outlets

TOP_PRODUCTS = 10


def sales_trend_by_tag_month(tag_month: DataFrame) -> DataFrame:
    """Each partner tag's monthly units and value next to the previous
    calendar month's (NULL when that month has no row), with the change in
    value as a percentage of the previous value.

    ``tag_month`` is the tag-month rollup. Rows whose month is not an exact
    month name have no calendar position and get no previous month. The
    previous month is found by a join on the month index, not by the
    previous row, so a month without sales is not skipped over."""
    indexed = tag_month.withColumn("_period", F.col("year") * 12 + month_number("month") - 1)
    previous = indexed.select(
        F.col("partner_tag").alias("_tag"),
        (F.col("_period") + 1).alias("_next_period"),
        F.col("total_quantity").alias("previous_quantity"),
        F.col("total_value").alias("previous_value"),
    )
    joined = indexed.join(
        previous,
        (F.col("partner_tag") == F.col("_tag")) & (F.col("_period") == F.col("_next_period")),
        "left",
    )
    change = F.when(
        F.col("previous_value") != 0,
        F.round((F.col("total_value") - F.col("previous_value")) * 100.0 / F.col("previous_value"), 2),
    )
    return joined.select(
        "partner_tag", "year", "month", "total_quantity", "total_value",
        "previous_quantity", "previous_value", change.alias("value_change_pct"),
    )


def top_products_by_tag_month(sales: DataFrame, outlets: DataFrame,
                              top: int = TOP_PRODUCTS) -> DataFrame:
    """The ``top`` product codes of each partner tag (stripped) and sales
    month by counted value, with units and rank; ties on value go to the
    smaller code. Lines join every listing of their outlet, as in the other
    reports; lines without a product code are not ranked.

    Lines are first reduced to one row per (outlet, month, code), then per
    (tag, month, code); the ranking window then holds one row per product
    of a tag and month, a group bounded by the catalog."""
    coded = sales.where(product_code().isNotNull())
    per_code = coded.groupBy("partner_id", "year", "month", product_code().alias("code")).agg(
        F.sum(counted(coded, "quantity_sold")).alias("total_quantity"),
        F.sum(counted(coded, "total_value")).alias("total_value"),
    )
    tagged = attach_outlets(
        per_code, outlets, {"partner_tag": strip_white_space("partner")},
        ["total_quantity", "total_value"],
    )
    per_tag = tagged.groupBy("partner_tag", "year", "month", "code").agg(
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_value").alias("total_value"),
    )
    ranking = Window.partitionBy("partner_tag", "year", "month").orderBy(
        F.col("total_value").desc_nulls_last(), F.col("code").asc()
    )
    return (
        per_tag.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= top)
        .select("partner_tag", "year", "month", "rank", "code", "total_quantity", "total_value")
    )
