"""Division and sub-division for catalog products that lack them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def suggested_values(catalog: DataFrame, column: str) -> DataFrame:
    """``sku`` and ``suggested``: the value of ``column`` that products with a like code
    mostly hold; null if no other product holds any.

    Products are alike by each part of their code (``RG`` or ``G22`` in
    ``RG-G22-104512``), and all are alike a little. The part whose products agree most
    decides. Every product has one vote for each value it holds, and its own
    votes never count for itself. A product meets each value of its parts once, so
    the work grows with the catalog times the number of different values."""
    held = catalog.where(F.col("sku").isNotNull() & F.col(column).isNotNull()).select(
        "sku", F.col(column).alias("value")).distinct()
    parts = F.transform(F.split("sku", "-"), lambda part, at: F.concat_ws("-", at.cast("string"), part))
    part = F.explode(F.concat(F.array(F.lit("")), parts)).alias("part")
    votes = held.select("value", part).groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = votes.groupBy("part").agg(F.sum("n").alias("total"))

    own = held.groupBy("sku").agg(F.collect_set("value").alias("own"))
    codes = catalog.where("sku IS NOT NULL").select("sku").distinct().join(own, "sku", "left").withColumn(
        "own", F.coalesce("own", F.array().cast("array<string>")))
    others = F.col("n") - F.array_contains("own", F.col("value")).cast("int")
    # One more vote below the line keeps parts with few products from deciding.
    agreement = others / (F.col("total") - F.size("own") + 1)
    offered = codes.select("sku", "own", part).join(votes, "part").join(totals, "part").where(others > 0)
    best = offered.groupBy("sku").agg(F.max(F.struct(agreement, others, "value")).alias("best"))
    return codes.select("sku").join(best, "sku", "left").select("sku", F.col("best.value").alias("suggested"))


def missing_product_hierarchy(catalog: DataFrame) -> DataFrame:
    """Each catalog code with the division and sub-division its listings agree on
    (null if they hold none or several) and the ones suggested by other products.
    Classified products get suggestions too: how often those are right shows how far
    the others can be trusted."""
    columns = ["division", "sub_division"]
    result = catalog.where("sku IS NOT NULL").groupBy("sku").agg(
        *[F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in columns])
    for c in columns:
        result = result.join(suggested_values(catalog, c).withColumnRenamed("suggested", f"suggested_{c}"), "sku")
    return result
