"""Connected code groups against union-find, sketched distinct counts
against exact counts."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from outletflow import jobs
from outletflow.schemas import Tables
from tests.conftest import folder


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_product_code_groups_match_union_find(spark, sample):
    t = Tables(spark, folder(sample))
    pairs = [
        (r[0], r[1])
        for df in (t.sales, t.dispatches)
        for r in df.select("sku", "partner_sku").distinct().collect()
    ]
    catalog = {r[0] for r in t.catalog.select("sku").collect() if r[0] is not None}
    nodes = {c for p in pairs for c in p if c is not None} | catalog
    edges = [(a, b) for a, b in pairs if a is not None and b is not None]
    root = _union_find(nodes, edges)
    members = defaultdict(list)
    for n, r in root.items():
        members[r].append(n)
    want = {
        n: (min(members[r], key=lambda s: s.encode()), len(members[r]),
            sum(1 for m in members[r] if m in catalog))
        for n, r in root.items()
    }
    got = {r["code"]: (r["group_code"], r["group_size"], r["in_catalog"])
           for r in jobs.product_code_groups(spark, folder(sample)).collect()}
    assert got == want


def test_product_code_groups_on_a_long_chain(spark):
    from outletflow.plans.code_groups import product_code_groups
    from outletflow.schemas import DISPATCH_LINES, OUTLET_SALES, PRODUCT_CATALOG, SCHEMAS

    # A chain of 40 codes linked pairwise, numbered so that the smallest code
    # sits in the middle of the chain.
    codes = [f"C{(i * 7) % 40:03d}" for i in range(40)]
    sales = spark.createDataFrame(
        [(1, a, b, 2024, "May", "1", "1", None) for a, b in zip(codes, codes[1:])],
        SCHEMAS[OUTLET_SALES],
    )
    empty_dispatch = spark.createDataFrame([], SCHEMAS[DISPATCH_LINES])
    catalog = spark.createDataFrame([("C013", "Rings", None)], SCHEMAS[PRODUCT_CATALOG])
    got = product_code_groups(sales, empty_dispatch, catalog).collect()
    assert len(got) == 40
    assert {(r["group_code"], r["group_size"], r["in_catalog"]) for r in got} == {("C000", 40, 1)}


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_sketched_counts_within_error(spark, sample):
    exact = jobs.distinct_skus_by_tag_month(spark, folder(sample))
    approx = jobs.approx_distinct_skus_by_tag_month(spark, folder(sample))
    keys = ["partner_tag", "year", "month"]
    joined = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys], "full").collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        assert r["lines"] is not None
        e, a = r["distinct_skus"], r["approx_distinct_skus"]
        if e < 100:
            assert a == e
        else:
            assert abs(a - e) <= 0.25 * e


def test_outlet_month_sketch_counts(spark):
    t = Tables(spark, folder("odd"))
    exact = t.sales.groupBy("partner_id", "year", "month").agg(
        F.count_distinct(F.coalesce("sku", "partner_sku")).alias("e"), F.count(F.lit(1)).alias("n")
    )
    approx = jobs.approx_sku_count_by_outlet_month(spark, folder("odd"))
    keys = ["partner_id", "year", "month"]
    rows = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys]).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r["n"] == r["lines"]
        assert r["approx_sku_count"] == r["e"] if r["e"] < 100 else abs(r["approx_sku_count"] - r["e"]) <= 0.25 * r["e"]
