"""Codes on sales lines that are likely misspelt catalog codes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.functions.text import strip_white_space
from outletflow.operators.typing_errors import one_edit_apart


def misspelt_product_codes(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every code of the sales lines that the catalog lacks, with each catalog
    code it equals or is one typing error away from, beside white space around it
    and the case of ASCII letters. ``lines`` counts the sales lines that hold the
    code in either column.

    Lines are counted by code before anything is compared. Codes longer than any
    catalog code by more than a character can't be near one and aren't taken apart."""
    held = F.array_distinct(F.array_compact(F.array("sku", "partner_sku")))
    codes = (
        sales.groupBy("sku", "partner_sku").agg(F.count(F.lit(1)).alias("lines"))
        .select(F.explode(held).alias("product_code"), "lines")
        .groupBy("product_code").agg(F.sum("lines").alias("lines"))
    )
    listed = catalog.where(F.col("sku").isNotNull()).select(F.col("sku").alias("likely_sku")).distinct()

    def plain(code: str):
        return F.translate(strip_white_space(code), ascii_uppercase, ascii_lowercase)

    listed = listed.withColumn("listed_text", plain("likely_sku"))
    longest = listed.agg(F.max(F.length("listed_text"))).first()[0] or 0
    unlisted = (
        codes.join(listed, F.col("product_code") == F.col("likely_sku"), "left_anti")
        .withColumn("code_text", plain("product_code")).where(F.length("code_text") <= longest + 1)
    )
    return one_edit_apart(unlisted, "code_text", listed, "listed_text").select(
        "product_code", "likely_sku", "edits", "lines")
