"""Which published figures later loads changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.plans.reports import division_summary
from outletflow.plans.summaries import clean_partner_tags, rollup_tag_month_division

KEYS = ["partner_tag", "year", "month", "division"]
#: Figures of the rollup, by the names they have in the comparison.
FIGURES = {"skus": "sku_unique_count", "quantity": "total_quantity", "value": "total_value"}


def restated_sales_figures(sales: DataFrame, outlets: DataFrame, catalog: DataFrame,
                           before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Totals per tag, sales month and division that differ between the lines loaded
    by ``before`` and those loaded by ``after`` (both included), with both figures. New
    rows have no figures before.

    Only lines loaded in between can change a figure, so the rollups are computed
    for the sales months of those lines alone."""
    loaded = F.col("loaded_at")
    months = sales.where((loaded > F.lit(before)) & (loaded <= F.lit(after))).select("year", "month").distinct()
    touched = sales.join(months, ["year", "month"], "left_semi").select(sales.columns)

    def figures(until: dt.datetime, name: str) -> DataFrame:
        lines = touched.where(loaded <= F.lit(until))
        rollup = rollup_tag_month_division(clean_partner_tags(division_summary(lines, outlets, catalog)))
        return rollup.select(*KEYS, *[F.col(c).alias(f"{figure}_{name}") for figure, c in FIGURES.items()])

    both = [(f"{figure}_before", f"{figure}_after") for figure in FIGURES]
    differs = F.lit(False)
    for old, new in both:
        differs = differs | ~F.col(old).eqNullSafe(F.col(new))
    return figures(after, "after").join(figures(before, "before"), KEYS, "left").where(differs).select(
        *KEYS, *[c for pair in both for c in pair])
