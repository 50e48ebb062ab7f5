"""Which unsold goods to move between outlets of one partner tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from outletflow.functions.measures import counted, product_code
from outletflow.functions.text import strip_white_space


def stock_transfer_plan(dispatches: DataFrame, sales: DataFrame, outlets: DataFrame, year: int) -> DataFrame:
    """Units to move of each product, one row per giving and receiving outlet.

    An outlet can spare what it has in stock beyond its sales of ``year``, or lacks
    what those exceed its stock by. The spare and the lacking units of a tag are each
    laid end to end by outlet id; where one outlet's run of either kind ends, a
    transfer ends. So a window over these ends gives the plan, and givers and
    receivers are never paired up with each other. Outlets without a single tag
    and lines without outlet or code are left out."""
    keys = ["partner_id", "product_code"]
    zero = F.lit(0)
    sent = dispatches.select("partner_id", product_code().alias("product_code"),
                             F.coalesce(counted(dispatches, "total_quantity"), zero).alias("left"), zero.alias("sold"))
    units = F.coalesce(counted(sales, "quantity_sold"), zero)
    gone = sales.select("partner_id", product_code().alias("product_code"), (-units).alias("left"),
                        F.when(F.col("year") == year, units).otherwise(zero).alias("sold"))
    over = (F.greatest(F.sum("left"), zero) - F.greatest(F.sum("sold"), zero)).alias("over")
    stock = sent.unionByName(gone).where("partner_id IS NOT NULL AND product_code IS NOT NULL").groupBy(*keys).agg(
        over).where("over <> 0")

    tag = strip_white_space("partner")
    tags = outlets.where(tag != "").groupBy("partner_id").agg(
        F.min(tag).alias("partner_tag"), F.max(tag).alias("last_tag")).where("partner_tag = last_tag").drop("last_tag")

    goods = ["partner_tag", "product_code"]
    so_far = F.sum(F.abs("over")).over(Window.partitionBy(*goods, F.col("over") > 0).orderBy("partner_id"))
    ends = stock.join(tags, "partner_id").withColumn("upto", so_far).groupBy(*goods, "upto").agg(
        F.max(F.when(F.col("over") > 0, F.col("partner_id"))).alias("giver"),
        F.max(F.when(F.col("over") < 0, F.col("partner_id"))).alias("receiver"))
    in_order = Window.partitionBy(*goods).orderBy("upto")
    onwards = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return ends.select(
        *goods,
        F.first("giver", ignorenulls=True).over(onwards).alias("from_partner_id"),
        F.first("receiver", ignorenulls=True).over(onwards).alias("to_partner_id"),
        (F.col("upto") - F.lag("upto", 1, 0).over(in_order)).alias("units_moved"),
    ).where("from_partner_id IS NOT NULL AND to_partner_id IS NOT NULL")
