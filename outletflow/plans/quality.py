"""Data-quality checks on the raw tables.

The validations return one row per (line, failed check) with the line's
columns unchanged plus ``reason``, ready to be appended to a quarantine
table. The other checks find repeated, re-sent and late sales lines, sales of
outlets missing from the master, and conflicting master or catalog rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletflow.functions.measures import well_formed
from outletflow.functions.text import is_month_name, month_end_utc, parse_day_month_year
from outletflow.operators.aggregates import SALES_MEASURES, measure_sums
from outletflow.operators.joins import (
    DEFAULT_MAX_BROADCAST_ROWS,
    broadcast_if_bounded,
    fits_in_rows,
)

MICROS_PER_DAY = 86_400_000_000


def known_outlet_ids(outlets: DataFrame, bounded: bool | None = None) -> DataFrame:
    """Distinct outlet ids of the master as ``(_known_id)``, broadcast when
    the master is small enough (``bounded``, checked here when None)."""
    ids = outlets.where(F.col("partner_id").isNotNull()).select(
        F.col("partner_id").alias("_known_id")
    ).distinct()
    if bounded is None:
        return broadcast_if_bounded(ids, outlets)
    return F.broadcast(ids) if bounded else ids


def unknown_outlet_ids(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Distinct non-NULL outlet ids of ``lines`` missing from the master, as
    ``(_unknown_id)``. Only the id column of the lines is read and it is
    reduced to distinct ids before any shuffle."""
    ids = lines.where(F.col("partner_id").isNotNull()).select(
        F.col("partner_id").alias("_unknown_id")
    ).distinct()
    return ids.join(known_outlet_ids(outlets, bounded=False),
                    F.col("_unknown_id") == F.col("_known_id"), "left_anti")


def _unknown_outlet_flag(lines: DataFrame, outlets: DataFrame) -> tuple[DataFrame, Column]:
    """``lines`` with a column telling whether the line's outlet id is
    missing from the master.

    A small master is broadcast and joined to the lines directly. Otherwise
    the unknown ids are found from the lines' distinct ids and, when few
    enough, broadcast back, so the fact table itself is never shuffled; a
    stream (whose ids are not known in advance) always joins the master."""
    bounded = fits_in_rows(outlets, DEFAULT_MAX_BROADCAST_ROWS)
    if lines.isStreaming or bounded:
        known = known_outlet_ids(outlets, bounded)
        flagged = lines.join(known, F.col("partner_id") == F.col("_known_id"), "left")
        return flagged, F.col("partner_id").isNotNull() & F.col("_known_id").isNull()
    unknown = unknown_outlet_ids(lines, outlets)
    unknown = F.broadcast(unknown) if fits_in_rows(unknown, DEFAULT_MAX_BROADCAST_ROWS) else unknown
    flagged = lines.join(unknown, F.col("partner_id") == F.col("_unknown_id"), "left")
    return flagged, F.col("_unknown_id").isNotNull()


def _with_reasons(lines: DataFrame, outlets: DataFrame,
                  checks: list[tuple[str, Column]]) -> DataFrame:
    flagged, unknown = _unknown_outlet_flag(lines, outlets)
    all_checks = [
        ("no_outlet", F.col("partner_id").isNull()),
        ("unknown_outlet", unknown),
        *checks,
    ]
    reasons = F.array_compact(
        F.array(*[F.when(failed, F.lit(reason)) for reason, failed in all_checks])
    )
    return flagged.select(*lines.columns, F.explode(reasons).alias("reason"))


def sales_line_validation(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Sales lines failing a basic check, once per failed check.

    Reasons: no_outlet, unknown_outlet, no_year, bad_month (not exactly an
    English month name in title case), no_code (no product code at all),
    bad_quantity and bad_value (present but not a 32-bit integer)."""
    return _with_reasons(
        sales,
        outlets,
        [
            ("no_year", F.col("year").isNull()),
            ("bad_month", ~is_month_name("month")),
            ("no_code", F.col("sku").isNull() & F.col("partner_sku").isNull()),
            ("bad_quantity", ~well_formed(sales, "quantity_sold")),
            ("bad_value", ~well_formed(sales, "total_value")),
        ],
    )


def dispatch_line_validation(dispatches: DataFrame, outlets: DataFrame) -> DataFrame:
    """Delivery note lines failing a basic check, once per failed check.

    Reasons: no_outlet, unknown_outlet, no_code, bad_quantity and bad_date
    (missing, or not a real day/month/year date)."""
    return _with_reasons(
        dispatches,
        outlets,
        [
            ("no_code", F.col("sku").isNull() & F.col("partner_sku").isNull()),
            ("bad_quantity", ~well_formed(dispatches, "total_quantity")),
            ("bad_date", parse_day_month_year("issue_date").isNull()),
        ],
    )


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Lines stored more than once, identical in every column, with the
    number of copies. NULLs compare equal."""
    return (
        sales.groupBy(*sales.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def resent_sales_lines(sales: DataFrame) -> DataFrame:
    """Lines whose content was loaded more than once at different times."""
    content = [c for c in sales.columns if c != "loaded_at"]
    return (
        sales.groupBy(*content)
        .agg(
            F.count_distinct("loaded_at").alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("loads") > 1)
    )


def late_sales_lines(sales: DataFrame, days: int = 31) -> DataFrame:
    """Lines loaded more than ``days`` whole days after their sales month
    closed (the first instant, UTC, of the next month). Lines without a year
    or an exact month name are not considered."""
    end = month_end_utc("year", "month")
    days_late = F.floor(
        (F.unix_micros("loaded_at") - F.unix_micros(end)) / F.lit(MICROS_PER_DAY)
    ).cast("bigint")
    return sales.select("*", days_late.alias("days_late")).where(F.col("days_late") > days)


def unknown_outlet_sales(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Line counts and totals for outlet ids missing from the master, plus
    one row for lines without an outlet id. Aggregates per id first, so the
    anti join sees one row per id."""
    per_id = sales.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("lines"), *measure_sums(sales, SALES_MEASURES)
    )
    known = known_outlet_ids(outlets)
    return per_id.join(known, F.col("partner_id") == F.col("_known_id"), "left_anti")


def outlet_master_conflicts(outlets: DataFrame) -> DataFrame:
    """Outlet ids listed with more than one distinct (name, town, tag)."""
    return (
        outlets.where(F.col("partner_id").isNotNull())
        .select("partner_id", "partner_name_location", "location", "partner")
        .distinct()
        .groupBy("partner_id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalog codes listed with more than one distinct (division,
    sub-division)."""
    return (
        catalog.where(F.col("sku").isNotNull())
        .select("sku", "division", "sub_division")
        .distinct()
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def store_rejected(rejected: DataFrame, path: str) -> DataFrame:
    """Writes rejected lines to a quarantine table, a new folder ``path``, and
    returns what is stored there."""
    rejected.write.mode("errorifexists").parquet(path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path)
