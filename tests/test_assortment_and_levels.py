"""Neighbouring ranges, level shifts, prices, stock ages and misspelt codes on made-up rows."""

import datetime as dt
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outletflow import jobs
from outletflow.operators.typing_errors import one_edit_apart
from outletflow.plans import assortment, level_shifts, misspelt, prices, stock
from outletflow.schemas import DISPATCH_LINES, OUTLET_SALES, OUTLETS, PRODUCT_CATALOG, SCHEMAS
from tests.conftest import duckdb_over, folder

T = dt.datetime(2024, 1, 1)


def sales_table(spark, rows):
    return spark.createDataFrame([(o, s, p, y, m, q, v, T) for o, s, p, y, m, q, v in rows], SCHEMAS[OUTLET_SALES])


def cost(units, cuts):
    bounds = [0, *cuts, len(units)]
    steps = Fraction(sum((b - a) ** 2 for a, b in zip(units, units[1:])), len(units) - 1)
    uneven = 0
    for a, b in zip(bounds, bounds[1:]):
        mean = Fraction(sum(units[a:b]), b - a)
        uneven += sum((u - mean) ** 2 for u in units[a:b])
    return uneven + 10 * steps * len(cuts)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 5, 5, 60, 61]), min_size=2, max_size=9))
def test_shifts_have_the_least_cost_of_all(units):
    ways = [cuts for k in range(len(units)) for cuts in combinations(range(1, len(units)), k)
            if all(b - a >= 2 for a, b in zip([0, *cuts], [*cuts, len(units)]))]
    expected = min(ways, key=lambda cuts: (cost(units, cuts), len(cuts), cuts)) if ways else ()
    assert tuple(level_shifts.best_shifts(units, 2)) == expected


def test_a_planted_shift_is_found_and_a_flat_series_has_none(spark):
    months = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
              "November", "December"]
    rows = [(1, "A", None, 2023, m, "10", "1") for m in months] + [(1, "A", None, 2024, m, "50", "1") for m in months[:9]]
    rows += [(2, "A", None, y, m, "7", "1") for y in (2023, 2024) for m in months]
    rows += [(3, "A", None, 2024, "March", "x", "1"), (4, "A", None, 2024, "march", "5", "1"), (None, "A", None, 2024, "May", "5", "1")]
    found = level_shifts.outlet_level_shifts(sales_table(spark, rows), (2023, 1), (2024, 9))
    assert [tuple(r) for r in found.collect()] == [(1, 2024, "January", 10.0, 50.0)]


def test_overlap_is_near_the_exact_one(spark):
    path = folder("sf0.01")
    ranges = {r[0]: set(r[1]) for r in duckdb_over(path).sql(
        "SELECT partner_id, list(DISTINCT coalesce(sku, partner_sku)) FROM outlet_sales WHERE partner_id IS NOT NULL "
        "AND coalesce(sku, partner_sku) IS NOT NULL GROUP BY 1").fetchall()}
    pairs = {tuple(r) for r in assortment.neighbours(spark.read.parquet(f"{path}/outlets.parquet")).collect()}
    rows = jobs.assortment_overlap(spark, path).collect()
    assert {(r.partner_id, r.other_partner_id) for r in rows} == {(a, b) for a, b in pairs if a in ranges and b in ranges}
    for r in rows:
        a, b = ranges[r.partner_id], ranges[r.other_partner_id]
        assert abs(r.approx_common_skus - len(a & b)) <= 0.03 * len(a | b)
        assert abs(r.approx_overlap - len(a & b) / len(a | b)) <= 0.03


def test_large_ranges_overlap_within_the_stated_error(spark):
    rows = spark.range(0, 60_000).select(
        F.explode(F.array(F.struct(F.lit(1).alias("o"), F.col("id").alias("c")),
                          F.struct(F.lit(2).alias("o"), (F.col("id") + 40_000).alias("c")))).alias("x"))
    sales = rows.select(F.col("x.o").cast("long").alias("partner_id"), F.col("x.c").cast("string").alias("sku"),
                        F.lit(None).cast("string").alias("partner_sku"))
    listings = [(1, "one", "Town", "Tag\t"), (2, "two", " Town", "Tag"), (2, "two", "Town", "Tag"), (3, "x", "Town", "Tag"),
                (4, "y", "", "Tag"), (1, "z", None, None)]
    found = assortment.assortment_overlap(sales, spark.createDataFrame(listings, SCHEMAS[OUTLETS])).collect()
    assert [(r.partner_id, r.other_partner_id) for r in found] == [(1, 2)]
    assert abs(found[0].approx_common_skus - 20_000) <= 0.03 * 100_000 and abs(found[0].approx_overlap - 0.2) <= 0.03


def test_a_usual_price_has_the_stated_rank(spark):
    lines = spark.range(0, 50_000).select(
        F.lit(1).cast("long").alias("partner_id"), F.lit("A").alias("sku"), F.lit(None).cast("string").alias("partner_sku"),
        F.lit("1").alias("quantity_sold"), (F.col("id") * 7919 % 50_000 + 1).cast("string").alias("total_value"))
    median = prices.price_sketches(lines).select(F.kll_sketch_get_quantile_double("prices", F.lit(0.5))).first()[0]
    assert abs(median - 25_000) <= 0.01 * 50_000


def test_the_oldest_deliveries_are_sold_first(spark):
    sent = [(1, "A", None, "5", "1/1/2024", "n"), (1, "A", None, "5", "01/01/2024", "n"), (1, None, "A", "10", "1/2/2024", "n"),
            (1, "A", None, "-3", "1/3/2024", "n"), (1, "A", None, "4", "31/2/2024", "n"), (1, "A", None, "6", "1/1/2025", "n"),
            (2, "B", None, "3", "1/1/2024", "n"), (None, "A", None, "3", "1/1/2024", "n"), (1, None, None, "3", "1/1/2024", "n")]
    sold = [(1, "A", "X", 2024, "May", "13", "1"), (1, None, "A", None, None, "2", "1"), (1, "A", None, 2024, "May", "-1", "1"),
            (2, "B", None, 2024, "May", "-9", "1")]
    found = stock.stock_age_by_outlet(
        spark.createDataFrame(sent, SCHEMAS[DISPATCH_LINES]), sales_table(spark, sold), dt.date(2024, 2, 2))
    assert {tuple(r) for r in found.collect()} == {
        (1, "A", dt.date(2024, 1, 1), 10, 0, 32), (1, "A", dt.date(2024, 2, 1), 10, 6, 1),
        (1, "A", dt.date(2025, 1, 1), 6, 6, -334), (2, "B", dt.date(2024, 1, 1), 3, 3, 32)}


@pytest.mark.parametrize("words", [["", "a", "aa", "ab", "ba", "aab", "abb", "baa", "é", "éa", "aaa", "b", "abab", "baba"]])
def test_pairs_one_edit_apart_equal_brute_force(spark, words):
    def edits(a, b):
        if a == b:
            return 0
        if len(a) == len(b):
            return 1 if sum(x != y for x, y in zip(a, b)) == 1 else 2
        a, b = sorted((a, b), key=len)
        return 1 if a in [b[:k] + b[k + 1:] for k in range(len(b))] else 2

    left = spark.createDataFrame([(w,) for w in words], "a string")
    found = sorted(tuple(r) for r in one_edit_apart(left, "a", left.withColumnRenamed("a", "b"), "b").select("a", "b", "edits").collect())
    assert found == sorted((a, b, edits(a, b)) for a in words for b in words if edits(a, b) < 2)


def test_misspelt_codes_count_each_line_once(spark):
    catalog = spark.createDataFrame([("RG-10 ", None, None), ("RG-11", "x", None), ("RG-11", "y", None), (None, None, None)],
                                    SCHEMAS[PRODUCT_CATALOG])
    sold = [(1, "rg-10", "rg-10", 2024, "May", "1", "1"), (1, "rg-10", None, 2024, "May", "1", "1"),
            (1, "RG-11", "RG-1", 2024, "May", "1", "1"), (1, "RG-99", None, 2024, "May", "1", "1"), (1, None, None, 2024, "May", "1", "1")]
    found = {tuple(r) for r in misspelt.misspelt_product_codes(sales_table(spark, sold), catalog).collect()}
    assert found == {("rg-10", "RG-10 ", 0, 2), ("rg-10", "RG-11", 1, 2), ("RG-1", "RG-10 ", 1, 1), ("RG-1", "RG-11", 1, 1)}
    assert misspelt.misspelt_product_codes(sales_table(spark, sold), catalog.limit(0)).count() == 0


def test_every_pair_of_a_large_place_is_compared_once(spark):
    # Made up: 70 outlets of one town, more than meet at once; each sells its own code and a common one.
    ids = spark.range(70).select(F.col("id").alias("partner_id"))
    outlets = ids.select("partner_id", F.lit("T").alias("location"), F.explode(F.array(F.lit("P"), F.lit(" P "))).alias("partner"))
    sales = ids.select("partner_id", F.explode(F.array(F.lit("all"), F.col("partner_id").cast("string"))).alias("sku"),
                       F.lit(None).cast("string").alias("partner_sku"))
    found = assortment.assortment_overlap(sales, outlets).collect()
    assert sorted((r[0], r[1]) for r in found) == [(a, b) for a in range(70) for b in range(a + 1, 70)]
    assert {(r[2], round(r[3], 3)) for r in found} == {(1.0, 0.333)}
