"""The tables analysts query: sales facts with one row for each outlet and
product in the masters, so that no join counts a sale twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.functions.text import strip_white_space
from outletflow.operators.joins import MAX_BROADCAST_CODES, broadcast_if_bounded

GRAIN = ["partner_id", "product_code", "year", "month"]
OUTLET_ATTRIBUTES = {"partner_name_location": "outlet_name", "location": "location", "partner": "partner_tag"}
PRODUCT_ATTRIBUTES = {"division": "division", "sub_division": "sub_division"}


def one_row_per_key(master: DataFrame, key: str, attributes: dict[str, str]) -> DataFrame:
    """One row for each non-null ``key``. An attribute is the single value that the
    key's listings hold, white space around it aside, or null if they hold
    none or several."""
    lowest, highest = ({c: f(strip_white_space(c)) for c in attributes} for f in (F.min, F.max))
    return master.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.when(lowest[c] == highest[c], lowest[c]).alias(name) for c, name in attributes.items()])


def conflicting_listings(master: DataFrame, key: str, attributes: dict[str, str]) -> DataFrame:
    """The listings of keys that hold several values of an attribute, unchanged."""
    differs = F.lit(False)
    for c in attributes:
        text = strip_white_space(c)
        differs = differs | F.coalesce(F.min(text) != F.max(text), F.lit(False))
    keys = master.groupBy(key).agg(differs.alias("differs")).where("differs").select(key)
    return master.join(keys, key, "left_semi")


def sales_facts(curated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units and value per outlet, product and sales month. The product is the
    line's seller code if that is catalogued, else its outlet code if that is,
    else the first of them that is there."""
    listed = catalog.where("sku IS NOT NULL").select("sku").distinct()
    listed = broadcast_if_bounded(listed, catalog, MAX_BROADCAST_CODES)
    by_sku = listed.select(F.col("sku"), F.col("sku").alias("catalogued"))
    by_partner_sku = listed.select(F.col("sku").alias("partner_sku"), F.col("sku").alias("partner_catalogued"))
    return (
        curated.join(by_sku, "sku", "left").join(by_partner_sku, "partner_sku", "left")
        .withColumn("product_code", F.coalesce("catalogued", "partner_catalogued", "sku", "partner_sku"))
        .groupBy(*GRAIN).agg(F.sum("quantity_sold").alias("total_quantity"), F.sum("total_value").alias("total_value"))
    )


def build_sales_mart(curated: DataFrame, outlets: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Writes ``sales_facts``, ``outlet_master``, ``product_master``, the two review
    tables ``outlet_conflicts`` and ``product_conflicts``, and last ``sales_mart``, the facts
    with the masters' attributes, to new folders under ``folder``. Returns the last.

    Raises ValueError, and leaves ``sales_mart`` unwritten, if the facts don't add up to
    the curated sales."""
    def write(table: DataFrame, name: str) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}"
        table.write.mode("errorifexists").parquet(path)
        return curated.sparkSession.read.schema(table.schema).parquet(path)

    facts = write(sales_facts(curated, catalog), "sales_facts")
    outlet_master = write(one_row_per_key(outlets, "partner_id", OUTLET_ATTRIBUTES), "outlet_master")
    products = one_row_per_key(catalog, "sku", PRODUCT_ATTRIBUTES).withColumnRenamed("sku", "product_code")
    product_master = write(products, "product_master")
    write(conflicting_listings(outlets, "partner_id", OUTLET_ATTRIBUTES), "outlet_conflicts")
    write(conflicting_listings(catalog, "sku", PRODUCT_ATTRIBUTES), "product_conflicts")

    outlet_master = broadcast_if_bounded(outlet_master)
    product_master = broadcast_if_bounded(product_master, max_rows=MAX_BROADCAST_CODES)
    mart = facts.join(outlet_master, "partner_id", "left").join(product_master, "product_code", "left").select(
        "partner_id", "outlet_name", "location", "partner_tag", "product_code", "division", "sub_division",
        "year", "month", "total_quantity", "total_value")
    published = mart.agg(F.sum("total_quantity"), F.sum("total_value")).first()
    expected = curated.agg(F.sum("quantity_sold"), F.sum("total_value")).first()
    if tuple(published) != tuple(expected):
        raise ValueError(f"the mart holds {tuple(published)} units and value, the curated sales {tuple(expected)}")
    return write(mart, "sales_mart")
