"""Trend and top-product views against pandas versions of the same rules."""

import pandas as pd
import pytest

from outletflow import jobs
from outletflow.functions.text import MONTH_NAMES
from outletflow.schemas import Tables
from tests.conftest import folder


def _counted(text):
    if text is None:
        return None
    try:
        value = int(text.strip(" \t\n\r\f\v"))
    except ValueError:
        return None
    return value if -(2**31) <= value < 2**31 else None


def test_sales_trend_matches_calendar_previous_month(spark):
    tag_month = jobs.rollup_tag_month(spark, folder("odd")).toPandas()
    got = jobs.sales_trend_by_tag_month(spark, folder("odd")).toPandas()
    assert len(got) == len(tag_month)
    totals = {(r.partner_tag, r.year, r.month): (r.total_quantity, r.total_value)
              for r in tag_month.itertuples()}
    for r in got.itertuples():
        prev = None
        if r.month in MONTH_NAMES:
            m = MONTH_NAMES.index(r.month)
            key = (r.partner_tag, r.year - 1, "December") if m == 0 else (r.partner_tag, r.year, MONTH_NAMES[m - 1])
            prev = totals.get(key)
        if prev is None:
            assert pd.isna(r.previous_value) and pd.isna(r.previous_quantity)
        else:
            assert (r.previous_quantity, r.previous_value) == prev
            if prev[1] != 0:
                assert r.value_change_pct == pytest.approx(round((r.total_value - prev[1]) * 100.0 / prev[1], 2))


def test_top_products_match_pandas(spark):
    t = Tables(spark, folder("odd"))
    sales = t.sales.toPandas()
    outlets = t.outlets.toPandas()
    sales["code"] = sales["sku"].where(sales["sku"].notna(), sales["partner_sku"])
    sales = sales[sales["code"].notna()].copy()
    sales["q"] = sales["quantity_sold"].map(_counted)
    sales["v"] = sales["total_value"].map(_counted)
    outlets = outlets[outlets["partner_id"].notna()].copy()
    outlets["partner_tag"] = outlets["partner"].map(
        lambda p: None if p is None else p.strip(" \t\n\r\f\v\x1c\x1d\x1e\x1f"))
    joined = sales.merge(outlets[["partner_id", "partner_tag"]], on="partner_id", how="left")
    grouped = joined.groupby(["partner_tag", "year", "month", "code"], dropna=False).agg(
        total_value=("v", lambda s: s.sum(min_count=1)))
    want = {}
    for (tag, year, month), g in grouped.reset_index().groupby(
            ["partner_tag", "year", "month"], dropna=False):
        g = g.assign(nv=g["total_value"].isna()).sort_values(["nv", "total_value", "code"],
                                                            ascending=[True, False, True])
        key = (None if pd.isna(tag) else tag, None if pd.isna(year) else int(year),
               None if pd.isna(month) else month)
        want[key] = list(g["code"].head(10))
    got = {}
    for r in jobs.top_products_by_tag_month(spark, folder("odd")).orderBy("rank").collect():
        got.setdefault((r["partner_tag"], r["year"], r["month"]), []).append(r["code"])
    assert got == want
