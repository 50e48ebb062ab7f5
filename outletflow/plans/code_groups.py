"""Groups of product codes used for the same goods.

Outlets report products under their own codes (13-digit or ``PX...``) next to
the seller's code. Linking the two codes of every line and taking connected
components gives, for each code, the group it belongs to: its smallest code,
its size and how many catalog codes it holds. A group with no catalog code is
a product the catalog does not know; one with several catalog codes points at
outlet codes used for different products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.operators.components import label_components
from outletflow.operators.lineage import cut_lineage
from outletflow.session import checkpoint_folder


def product_code_groups(sales: DataFrame, dispatches: DataFrame, catalog: DataFrame,
                        checkpoint: bool = True) -> DataFrame:
    """One row per distinct code: ``group_code`` (smallest code of its
    component, byte order), ``group_size`` and ``in_catalog``."""
    pairs = (
        sales.select(F.col("sku").alias("src"), F.col("partner_sku").alias("dst"))
        .unionByName(dispatches.select(F.col("sku").alias("src"), F.col("partner_sku").alias("dst")))
        .distinct()
    )
    if checkpoint:
        checkpoint_folder(sales.sparkSession)
        # The fact tables are scanned once; every later step reads the pairs.
        pairs = cut_lineage(pairs)
    catalog_codes = catalog.where(F.col("sku").isNotNull()).select(
        F.col("sku").alias("node")
    ).distinct().withColumn("catalogued", F.lit(1))
    nodes = (
        pairs.select(F.col("src").alias("node"))
        .unionByName(pairs.select(F.col("dst").alias("node")))
        .where(F.col("node").isNotNull())
        .unionByName(catalog_codes.select("node"))
        .distinct()
        .join(catalog_codes, "node", "left")
    )
    labelled = label_components(nodes, pairs, checkpoint=checkpoint)
    sizes = labelled.groupBy("root").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.coalesce(F.sum("catalogued"), F.lit(0)).cast("bigint").alias("in_catalog"),
    )
    return labelled.join(sizes, "root").select(
        F.col("node").alias("code"),
        F.col("root").alias("group_code"),
        "group_size",
        "in_catalog",
    )
