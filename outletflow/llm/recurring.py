"""What recurs on a site because the site repeats it, not because pages are copies.

Copies of one article share all they hold. So pages are put into groups of
near-duplicates first, and each group counts once. Only pages that hold a
candidate are compared; a candidate is anything that would pass if every page
counted.

Pages whose own text is so short beside what they share that they are
near-duplicates of each other count once too, since nothing tells them from copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.llm.near_text import near_duplicate_groups
from outletflow.llm.staging import stage


def recurring_items(pages: DataFrame, totals: DataFrame, share: float, least: int) -> DataFrame:
    """``site`` (null is a site of its own) and ``items``: those found on over
    ``share`` of the site's distinct articles, and on ``least`` at least. Sites
    without any are left out.

    ``pages`` has ``site``, ``text`` and ``found`` (the candidates on the page)
    for each page with a candidate, ``totals`` has ``site`` and ``total``, the
    number of all its pages."""
    texts = stage(
        pages.select("site", F.xxhash64("text").alias("id"), "text", "found").groupBy("site", "id").agg(
            F.first("text").alias("text"), F.first("found").alias("found"), F.count(F.lit(1)).alias("pages")),
        "recurring-texts")
    groups = near_duplicate_groups(texts, "id").select("id", F.col("component_id").alias("article"))
    articles = stage(texts.drop("text").join(groups, "id"), "recurring-articles")
    copies = articles.groupBy("site", "article").agg((F.sum("pages") - 1).alias("copies")).groupBy(
        F.col("site").alias("copied_on")).agg(F.sum("copies").alias("copies"))
    distinct = totals.join(copies, F.col("site").eqNullSafe(F.col("copied_on"))).select(
        F.col("site").alias("of"), (F.col("total") - F.col("copies")).alias("total"))
    counted = articles.select("site", "article", F.explode("found").alias("item")).distinct().groupBy(
        "site", "item").agg(F.count(F.lit(1)).alias("articles"))
    return (
        counted.where(F.col("articles") >= least).join(distinct, F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("articles") > share * F.col("total"))
        .groupBy("site").agg(F.collect_list("item").alias("items"))
    )
