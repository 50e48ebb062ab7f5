"""Generated tables checked against brute-force Python versions of the
same definitions."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from outletflow.operators.joins import match_either_code, not_in_catalog
from outletflow.schemas import OUTLET_SALES, PRODUCT_CATALOG, SCHEMAS

CODES = st.sampled_from(["A", "B", "C", "a", "A ", None])
DIVISIONS = st.sampled_from(["Rings", "Chains", None])
CATALOG = st.lists(st.tuples(CODES, DIVISIONS, DIVISIONS), max_size=6)
SALES = st.lists(st.tuples(st.sampled_from([1, 2, None]), CODES, CODES), min_size=1, max_size=8)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sales_df(spark, sales):
    rows = [(p, s, ps, 2024, "May", "1", "2", None) for p, s, ps in sales]
    return spark.createDataFrame(rows, SCHEMAS[OUTLET_SALES])


@SETTINGS
@given(catalog=CATALOG, sales=SALES)
def test_either_code_match_equals_or_join(spark, catalog, sales):
    got = Counter(
        (r["partner_id"], r["sku"], r["partner_sku"], r["catalog_sku"], r["division"], r["sub_division"])
        for r in match_either_code(
            _sales_df(spark, sales), spark.createDataFrame(catalog, SCHEMAS[PRODUCT_CATALOG])
        ).collect()
    )
    want = Counter()
    for p, s, ps in sales:
        hits = [c for c in catalog if c[0] is not None and (c[0] == ps or c[0] == s)]
        for c in hits or [(None, None, None)]:
            want[(p, s, ps, *c)] += 1
    assert got == want


@SETTINGS
@given(catalog=CATALOG, sales=SALES)
def test_not_in_catalog_follows_three_valued_logic(spark, catalog, sales):
    got = Counter(
        (r["partner_id"], r["sku"], r["partner_sku"])
        for r in not_in_catalog(
            _sales_df(spark, sales), spark.createDataFrame(catalog, SCHEMAS[PRODUCT_CATALOG])
        ).collect()
    )
    codes = [c[0] for c in catalog]
    want = Counter()
    for p, s, ps in sales:
        if not codes:
            keep = True
        elif ps is None or None in codes:
            keep = False
        else:
            keep = ps not in codes
        if keep:
            want[(p, s, ps)] += 1
    assert got == want


@SETTINGS
@given(catalog=CATALOG, sales=SALES)
def test_either_code_match_without_broadcast_agrees(spark, catalog, sales):
    catalog_df = spark.createDataFrame(catalog, SCHEMAS[PRODUCT_CATALOG])
    sales_df = _sales_df(spark, sales)
    broadcast = Counter(tuple(r) for r in match_either_code(sales_df, catalog_df).collect())
    shuffled = Counter(tuple(r) for r in match_either_code(sales_df, catalog_df, max_rows=0).collect())
    assert broadcast == shuffled


@SETTINGS
@given(catalog=st.lists(st.tuples(CODES, DIVISIONS, DIVISIONS), max_size=6).map(lambda c: c * 3),
       sales=SALES)
def test_weighted_division_match_equals_fan_out(spark, catalog, sales):
    from pyspark.sql import functions as F

    from outletflow.operators.joins import match_either_code_division

    catalog_df = spark.createDataFrame(catalog, SCHEMAS[PRODUCT_CATALOG])
    sales_df = _sales_df(spark, sales)
    fanned = match_either_code(sales_df, catalog_df).groupBy("partner_id", "division").agg(
        F.sum(F.col("total_value").cast("int")).alias("v"), F.count(F.lit(1)).alias("n"))
    weighted = match_either_code_division(sales_df, catalog_df).groupBy("partner_id", "division").agg(
        F.sum(F.col("total_value").cast("int") * F.col("copies")).alias("v"),
        F.sum("copies").alias("n"))
    assert Counter(tuple(r) for r in fanned.collect()) == Counter(tuple(r) for r in weighted.collect())
