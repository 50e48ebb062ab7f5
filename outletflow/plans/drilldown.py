"""Drill-down over the saved summaries: the selector choices, the opening
period, the six filtered tables and three chart series behind one selection,
paging and display narrowing.

Selections compare exactly (case and padding matter) and a NULL selection
matches nothing, as in the dashboard. Every slice is a filter on one summary,
so against a snapshot partitioned by year it reads one partition."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outletflow.functions.text import MONTH_NAMES

PAGE_SIZE = 20


def _equals(column: str, value) -> Column:
    # A missing selection matches nothing (NULL = x is never true).
    return F.col(column) == F.lit(value)


def _select(df: DataFrame, **selection) -> DataFrame:
    condition = F.lit(True)
    for column, value in selection.items():
        condition = condition & _equals(column, value)
    return df.where(condition)


def selector_values(clean: DataFrame) -> DataFrame:
    """Distinct choices of the four selectors as ``(selector, value)`` text
    pairs, NULL values included; one pass over the summary."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("selector"), F.col(name).cast("string").alias("value"))
            for name in ("year", "month", "partner_tag", "name")
        ]
    )
    return clean.select(F.inline(pairs)).distinct()


def opening_period(as_of: dt.date, roll_year: bool = False) -> tuple[int, str]:
    """The year and month name the dashboard opens on: the month before
    ``as_of`` in ``as_of``'s year. In January that gives December of the same
    year, as the dashboard does, unless ``roll_year`` steps the year back."""
    month = 12 if as_of.month == 1 else as_of.month - 1
    year = as_of.year - 1 if (roll_year and as_of.month == 1) else as_of.year
    return year, MONTH_NAMES[month - 1]


def default_period_summary(clean: DataFrame, as_of: dt.date | str,
                           roll_year: bool = False) -> DataFrame:
    """Cleaned division summary rows of the opening period."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    year, month = opening_period(as_of, roll_year)
    return _select(clean, year=year, month=month)


def slice_outlet_divisions(clean: DataFrame, year: int, month: str, name: str) -> DataFrame:
    """One outlet name's division rows in a sales month."""
    return _select(clean, year=year, month=month, name=name)


def slice_all_tags(tag_month: DataFrame, year: int, month: str) -> DataFrame:
    """Every partner tag's totals in a sales month."""
    return _select(tag_month, year=year, month=month)


def slice_outlet_totals(outlet_month: DataFrame, year: int, month: str, name: str) -> DataFrame:
    """One outlet name's totals in a sales month."""
    return _select(outlet_month, year=year, month=month, name=name)


def slice_tag_totals(tag_month: DataFrame, year: int, month: str, partner_tag: str) -> DataFrame:
    """One partner tag's totals in a sales month."""
    return _select(tag_month, year=year, month=month, partner_tag=partner_tag)


def slice_outlet_skus(filled: DataFrame, year: int, month: str, name: str) -> DataFrame:
    """One outlet name's product-code rows in a sales month."""
    return _select(filled, year=year, month=month, name=name)


def slice_tag_divisions(tag_month_division: DataFrame, year: int, month: str,
                        partner_tag: str) -> DataFrame:
    """One partner tag's division totals in a sales month."""
    return _select(tag_month_division, year=year, month=month, partner_tag=partner_tag)


def revenue_by_tag(all_tags: DataFrame) -> DataFrame:
    """Chart series: value per partner tag."""
    return all_tags.select("partner_tag", "total_value")


def tag_revenue_by_division(tag_divisions: DataFrame) -> DataFrame:
    """Chart series: value per division of one tag."""
    return tag_divisions.select("division", "total_value")


def outlet_revenue_by_division(outlet_divisions: DataFrame) -> DataFrame:
    """Chart series: value per division of one outlet name. Rows of one
    division (from different tags or ids) stack into one bar; the NULL
    division keeps its own bar."""
    return outlet_divisions.groupBy("division").agg(F.sum("total_value").alias("total_value"))


def sorted_page(df: DataFrame, by: str, descending: bool = False, page: int = 0,
                size: int = PAGE_SIZE) -> DataFrame:
    """Rows ``size * page`` to ``size * page + size - 1`` of ``df`` sorted on
    ``by`` (NULLs last ascending, first descending), ties broken by the other
    columns in order, ascending with NULLs last. Pages concatenate to the
    whole sorted table. Spark plans this as a top-k, so only
    ``size * (page + 1)`` rows per partition are kept."""
    first = F.col(by).desc_nulls_first() if descending else F.col(by).asc_nulls_last()
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c != by]
    return df.orderBy(first, *rest).offset(size * page).limit(size)


def narrow_floats(df: DataFrame) -> DataFrame:
    """Every double column becomes a 32-bit float (nearest value); other
    columns are unchanged."""
    return df.select(
        *[
            F.col(f.name).cast("float").alias(f.name)
            if isinstance(f.dataType, T.DoubleType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def as_display_frame(filled_slice: DataFrame) -> DataFrame:
    """The product-code slice as the display holds it before narrowing:
    units and value as doubles."""
    return filled_slice.withColumn(
        "total_quantity", F.col("total_quantity").cast("double")
    ).withColumn("total_value", F.col("total_value").cast("double"))


@dataclass(frozen=True)
class Selection:
    """One state of the four selectors."""

    year: int
    month: str
    name: str
    partner_tag: str


@dataclass
class DrillDown:
    """The seven results behind one selection, in display order."""

    outlet_divisions: DataFrame
    outlet_totals: DataFrame
    tag_totals: DataFrame
    outlet_skus: DataFrame
    tag_revenue: DataFrame
    tag_division_revenue: DataFrame
    outlet_division_revenue: DataFrame

    def as_labelled_union(self) -> DataFrame:
        """All seven as one frame with a ``result`` label column, ``id`` as
        text and missing columns NULL, for callers that want one table."""
        parts = [
            ("outlet_divisions", self.outlet_divisions),
            ("outlet_totals", self.outlet_totals),
            ("tag_totals", self.tag_totals),
            ("outlet_skus", self.outlet_skus),
            ("tag_revenue", self.tag_revenue),
            ("tag_division_revenue", self.tag_division_revenue),
            ("outlet_division_revenue", self.outlet_division_revenue),
        ]
        out = None
        for label, df in parts:
            if "id" in df.columns:
                df = df.withColumn("id", F.col("id").cast("string"))
            for m in ("total_quantity", "total_value"):
                if m in df.columns:
                    df = df.withColumn(m, F.col(m).cast("double"))
            df = df.select(F.lit(label).alias("result"), *df.columns)
            out = df if out is None else out.unionByName(df, allowMissingColumns=True)
        return out


def drill_down(filled: DataFrame, clean: DataFrame, outlet_month: DataFrame,
               tag_month: DataFrame, tag_month_division: DataFrame,
               selection: Selection) -> DrillDown:
    """Every table and chart series of one selection, as lazy filters over the
    summaries (persist or snapshot them first when serving many selections).
    Outlet and tag are chosen independently."""
    s = selection
    outlet_divisions = slice_outlet_divisions(clean, s.year, s.month, s.name)
    tag_divisions = slice_tag_divisions(tag_month_division, s.year, s.month, s.partner_tag)
    return DrillDown(
        outlet_divisions=outlet_divisions,
        outlet_totals=slice_outlet_totals(outlet_month, s.year, s.month, s.name),
        tag_totals=slice_tag_totals(tag_month, s.year, s.month, s.partner_tag),
        outlet_skus=narrow_floats(as_display_frame(slice_outlet_skus(filled, s.year, s.month, s.name))),
        tag_revenue=revenue_by_tag(slice_all_tags(tag_month, s.year, s.month)),
        tag_division_revenue=tag_revenue_by_division(tag_divisions),
        outlet_division_revenue=outlet_revenue_by_division(outlet_divisions),
    )
