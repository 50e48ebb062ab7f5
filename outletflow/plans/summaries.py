"""The dashboard's reusable summaries, derived from the two either-code
reports: a filled product-code summary, the division summary with clean
partner tags, and three rollups that add those rows up again.

The rollups follow the dashboard's conventions rather than SQL's: a row with
a NULL key is dropped, NULL measures add as zero, and distinct-product counts
are summed (a product sold in two divisions or outlets counts twice)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.functions.text import strip_white_space
from outletflow.operators.aggregates import MEASURE_COLUMNS, rollup_sum

NOT_FOUND = "Not Found"


def fill_missing(sku_rows: DataFrame) -> DataFrame:
    """sku_summary rows for display: ``id`` as text, missing ids, names,
    codes and divisions shown as ``Not Found`` and missing measures as 0.
    Rows are not regrouped, so two rows may now look alike."""
    return sku_rows.select(
        F.coalesce(F.col("id").cast("string"), F.lit(NOT_FOUND)).alias("id"),
        F.coalesce("name", F.lit(NOT_FOUND)).alias("name"),
        "year",
        "month",
        F.coalesce("partner_sku", F.lit(NOT_FOUND)).alias("partner_sku"),
        F.coalesce("sku", F.lit(NOT_FOUND)).alias("sku"),
        F.coalesce("division", F.lit(NOT_FOUND)).alias("division"),
        *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in MEASURE_COLUMNS],
    )


def clean_partner_tags(division_rows: DataFrame) -> DataFrame:
    """division_summary rows with the partner tag stripped of surrounding
    white space. Only the tag changes; rows are not regrouped."""
    return division_rows.withColumn("partner_tag", strip_white_space("partner_tag"))


def rollup_outlet_month(clean: DataFrame) -> DataFrame:
    """Totals per outlet name and sales month; outlets sharing a name merge."""
    return rollup_sum(clean, ["name", "year", "month"])


def rollup_tag_month(clean: DataFrame) -> DataFrame:
    """Totals per partner tag and sales month."""
    return rollup_sum(clean, ["partner_tag", "year", "month"])


def rollup_tag_month_division(clean: DataFrame) -> DataFrame:
    """Totals per partner tag, sales month and division; lines with no
    catalog division drop out here."""
    return rollup_sum(clean, ["partner_tag", "year", "month", "division"])
