"""Prices per unit that are far from what a product usually sells for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.functions.measures import counted, product_code
from outletflow.operators.joins import broadcast_if_bounded
from outletflow.operators.lineage import cut_lineage

#: Size of a quantile sketch. The rank of the median it gives is off by under
#: half a percent of the lines; up to this many lines it is exact.
SKETCH_SIZE = 800


def _priced(sales: DataFrame) -> DataFrame:
    """Lines with a code and two positive measures, with their price per unit."""
    units, value = counted(sales, "quantity_sold"), counted(sales, "total_value")
    return sales.where(product_code().isNotNull() & (units > 0) & (value > 0)).withColumn("unit_price", value / units)


def price_sketches(sales: DataFrame, *keys: str) -> DataFrame:
    """A quantile sketch of the unit prices of each product code (and other
    ``keys``). Sketches can be stored and merged with ``kll_merge_agg_double``, so
    a longer period or more outlets need no second look at the lines."""
    return _priced(sales).groupBy(product_code().alias("product_code"), *keys).agg(
        F.kll_sketch_agg_double("unit_price", SKETCH_SIZE).alias("prices"))


def unit_price_outliers(sales: DataFrame, factor: float) -> DataFrame:
    """Sales lines whose price per unit is over ``factor`` times the product's
    usual price or under that part of it. The usual price is the median over all
    lines of the code, from a sketch."""
    usual = price_sketches(sales).select(
        "product_code", F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("usual_price"))
    # A sketch drops values by chance: written down, all lines see the same price.
    usual = broadcast_if_bounded(cut_lineage(usual))
    far = (F.col("unit_price") > factor * F.col("usual_price")) | (F.col("unit_price") < F.col("usual_price") / factor)
    return _priced(sales).join(usual, product_code() == F.col("product_code")).where(far).drop("product_code")
