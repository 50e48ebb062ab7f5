"""The cleaned sales table that analyses start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletflow.functions.measures import counted, well_formed
from outletflow.functions.text import readable_month

CONTENT = ["partner_id", "sku", "partner_sku", "year", "month", "quantity_sold", "total_value"]


def _usable(sales: DataFrame) -> Column:
    return (
        F.col("year").isNotNull()
        & readable_month("month").isNotNull()
        & F.coalesce(well_formed(sales, "quantity_sold"), F.lit(True))
        & F.coalesce(well_formed(sales, "total_value"), F.lit(True))
    )


def curated_sales(sales: DataFrame) -> DataFrame:
    """Each reported line once, with full month names and integer measures.

    ``copies`` counts the stored lines behind a row; ``first_loaded_at`` and
    ``last_loaded_at`` span their loads. Lines without a year, a readable month
    or well-formed measures are left to ``unusable_sales``."""
    return (
        sales.where(_usable(sales))
        .select(
            "partner_id", "sku", "partner_sku", "year",
            readable_month("month").alias("month"),
            counted(sales, "quantity_sold").cast("int").alias("quantity_sold"),
            counted(sales, "total_value").cast("int").alias("total_value"),
            "loaded_at",
        )
        .groupBy(*CONTENT)
        .agg(F.count(F.lit(1)).alias("copies"),
             F.min("loaded_at").alias("first_loaded_at"),
             F.max("loaded_at").alias("last_loaded_at"))
    )


def unusable_sales(sales: DataFrame) -> DataFrame:
    """The lines that ``curated_sales`` leaves out, unchanged, every copy."""
    return sales.where(~_usable(sales))
