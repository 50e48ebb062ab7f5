"""Grouping helpers: per-outlet measures and dashboard-style rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletflow.functions.measures import counted, product_code

# Output measure name -> input column, for each fact table.
SALES_MEASURES = {"total_quantity": "quantity_sold", "total_value": "total_value"}
# The same measures in a code cube, where they are already summed.
CUBE_MEASURES = {"total_quantity": "total_quantity", "total_value": "total_value"}
DISPATCH_MEASURES = {"total_quantity": "total_quantity"}
LINES_A_TASK = 250_000
CUBE_KEYS = ["partner_id", "year", "month", "sku", "partner_sku"]
MEASURE_COLUMNS = ["sku_unique_count", "total_quantity", "total_value"]


def measure_sums(lines: DataFrame, measures: dict[str, str], presummed: bool = False,
                 weight: str | None = None) -> list[Column]:
    """One ``sum`` per measure over the counted per-line integers. A sum is
    NULL when no line of the group has a counted value. With ``presummed``
    the inputs are already partial sums (for example a stored cube) and are
    added as they are. ``weight`` names a column each value is multiplied
    by first (the number of identical rows a line stands for)."""
    values = {
        out: (F.col(src) if presummed else counted(lines, src)) for out, src in measures.items()
    }
    if weight is not None:
        values = {out: v * F.col(weight) for out, v in values.items()}
    return [F.sum(v).alias(out) for out, v in values.items()]


def dealt_out(lines: DataFrame, *keys: str) -> DataFrame:
    """``lines`` partitioned by ``keys``, with so many partitions that a task's share of them
    doesn't grow with the table. Groups that ``keys`` are part of can then be added up
    without moving lines again. It pays where few lines are alike, as adding them up
    before they are moved would then only fill the memory."""
    return lines.repartition(-(-lines.count() // LINES_A_TASK) or 1, *keys)


def per_outlet_measures(lines: DataFrame, keys: list[str], measures: dict[str, str],
                        count_codes: bool = True, presummed: bool = False,
                        weight: str | None = None) -> DataFrame:
    """Group lines by ``partner_id`` and ``keys``.

    ``sku_unique_count`` is the number of distinct non-NULL product codes and
    each measure the sum of its counted values. Grouping by outlet id first
    lets partial aggregation run before any shuffle, so an outlet holding a
    large share of the lines costs no more than any other.
    """
    aggs = measure_sums(lines, measures, presummed, weight)
    if count_codes:
        aggs = [F.count_distinct(product_code()).alias("sku_unique_count"), *aggs]
    return lines.groupBy("partner_id", *keys).agg(*aggs)


def rollup_sum(summary: DataFrame, keys: list[str],
               measures: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Second-level totals in the dashboard's convention: rows with a NULL in
    any key are dropped and a measure's NULLs count as zero, so totals are
    never NULL. Counts of distinct products are added up, not recomputed."""
    return (
        summary.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures])
    )


def code_cube(sales: DataFrame) -> DataFrame:
    """Sales lines reduced to one row per (outlet id, year, month, sku,
    partner_sku) with line count and partial sums of the counted measures.

    Every either-code report is a function of this cube, and cubes of
    disjoint sets of lines merge by adding, so it is the state an
    incremental refresh keeps."""
    return sales.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), *measure_sums(sales, SALES_MEASURES)
    )


def cube_rows(sales: DataFrame) -> DataFrame:
    """Each sales line as a code cube of its own, for add_up_cubes."""
    return sales.select(*CUBE_KEYS, F.lit(1).cast("bigint").alias("lines"),
                        *[counted(sales, column).alias(name) for name, column in SALES_MEASURES.items()])


def add_up_cubes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of code cubes of disjoint sets of lines added together. ``keys`` are
    further columns that follow from the cube's keys."""
    return rows.groupBy(*keys, *CUBE_KEYS).agg(*[F.sum(c).alias(c) for c in ("lines", *SALES_MEASURES)])
