"""When outlets report: how complete a sales month is, and which are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from outletflow.functions.measures import counted
from outletflow.functions.text import (
    MONTH_NAMES,
    index_month_name,
    index_year,
    month_index,
    month_number,
    readable_month,
)

MICROS_PER_DAY = 86_400_000_000


def sales_reporting_completeness(sales: DataFrame) -> DataFrame:
    """Lines and value of each sales month reported within each delay.

    The delay is the number of calendar months (UTC) from the sales month to the
    load, 0 for earlier loads. ``value_share`` compares the value with all that
    has been reported of the month so far; NULL when that is 0. Lines are summed
    per month and delay first, so the running totals see few rows."""
    sold = month_index("year", month_number("month"))
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(F.unix_micros("loaded_at") / MICROS_PER_DAY).cast("int"))
    delay = F.greatest(month_index(F.year(day), F.month(day)) - sold, F.lit(0))
    per_delay = (
        sales.where(sold.isNotNull())
        .groupBy("year", "month", delay.alias("delay_months"))
        .agg(F.count(F.lit(1)).alias("lines"),
             F.coalesce(F.sum(counted(sales, "total_value")), F.lit(0)).alias("value"))
    )
    month = Window.partitionBy("year", "month")
    so_far = month.orderBy("delay_months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value, total = F.sum("value").over(so_far), F.sum("value").over(month)
    return per_delay.select(
        "year", "month", "delay_months",
        F.sum("lines").over(so_far).alias("reported_lines"),
        value.alias("reported_value"),
        F.when(total != 0, value.cast("double") / total).alias("value_share"),
    )


def outlet_reporting_gaps(sales: DataFrame, year: int, month: str) -> DataFrame:
    """Runs of months that an outlet didn't report, from its first reported
    month to the due month ``month`` of ``year``. Lines without an outlet, a year
    or a readable month report nothing. The window sees one row per outlet and
    month, however many lines the outlet sent."""
    due = year * 12 + MONTH_NAMES.index(month)
    reported = (
        sales.where(F.col("partner_id").isNotNull())
        .select("partner_id", month_index("year", month_number(readable_month("month"))).alias("period"))
        .where(F.col("period") <= due)
        .distinct()
    )
    following = F.lead("period", 1, due + 1).over(Window.partitionBy("partner_id").orderBy("period"))
    return (
        reported.withColumn("following", following)
        .where(F.col("following") - F.col("period") > 1)
        .select(
            "partner_id",
            index_year(F.col("period") + 1).alias("from_year"),
            index_month_name(F.col("period") + 1).alias("from_month"),
            index_year(F.col("following") - 1).alias("to_year"),
            index_month_name(F.col("following") - 1).alias("to_month"),
            (F.col("following") - F.col("period") - 1).alias("months_missing"),
            (F.col("following") == due + 1).alias("still_missing"),
        )
    )
