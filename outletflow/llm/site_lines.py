"""Boilerplate lines by how common they are on their own site.

A menu, licence or footer line stands on a large share of one site's pages,
whatever its count in the whole corpus. For each site the share of its pages
that hold a line is computed, and lines above ``ratio`` are dropped from that
site's pages only. Copies and near copies of a page count once, or else a text
that a site holds many times would be taken for boilerplate.

Lines are counted by hash, one row a page and line, so a line on every page
is summed before the shuffle. What a site drops is a short list: pages hold n
lines on average, so at most n / ratio lines can pass the ratio. That list is
joined to the pages by site, not by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletflow.llm.recurring import recurring_items
from outletflow.llm.staging import stage

#: A line is dropped where over a tenth of a site's distinct pages hold it, and five at least.
BOILERPLATE_RATIO = 0.1
LEAST_PAGES = 5


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))


def _key(line: Column) -> Column:
    # 96 bits, so that no two lines of a corpus of any size share a key in practice.
    return F.struct(F.xxhash64(_bare(line)).alias("a"), F.hash(_bare(line)).alias("b"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _keys(text: Column) -> Column:
    return F.array_distinct(F.transform(F.filter(_lines(text), lambda x: _bare(x) != ""), _key))


def boilerplate_lines(docs: DataFrame, site: str, text: str, ratio: float = BOILERPLATE_RATIO,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """``site`` (null is a site of its own) and ``lines``: the keys of its
    boilerplate lines. Lines are compared without white space at their ends;
    blank ones never count. Sites without boilerplate are left out."""
    pages = docs.select(F.col(f"`{site}`").alias("site"), F.col(f"`{text}`").alias("text"))
    # A page adds one row without a line, which counts the site's pages in the same pass.
    counted = (
        pages.select("site", F.explode(F.concat(
            F.array(F.lit(None).cast("struct<a:bigint,b:int>")),
            F.coalesce(_keys(F.col("text")), F.array().cast("array<struct<a:bigint,b:int>>")))).alias("line"))
        .groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages"))
    )
    counted = stage(counted.where(F.col("line").isNull() | (F.col("pages") >= least_pages)), "site-lines")
    totals = counted.where("line is null").select("site", F.col("pages").alias("total"))
    of_all = totals.select(F.col("site").alias("of"), "total")
    common = stage(
        counted.where("line is not null").join(of_all, F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("pages") > ratio * F.col("total"))
        .groupBy("of").agg(F.collect_list("line").alias("lines")), "site-common")
    holding = pages.join(common, F.col("site").eqNullSafe(F.col("of"))).select(
        "site", "text", F.array_intersect(_keys(F.col("text")), "lines").alias("found")).where(F.size("found") > 0)
    return recurring_items(holding, totals, ratio, least_pages).withColumnRenamed("items", "lines")


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text",
                     ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES,
                     dropped: str | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines of each row's site taken out of its
    text; the other lines keep their order and spacing. Every row stays, with
    all its columns: a null text stays null, and a text of nothing but
    boilerplate becomes empty. ``dropped`` names a column for the number of
    lines taken out."""
    found = stage(boilerplate_lines(docs, site, text, ratio, least_pages), "site-boilerplate")
    found = found.select(F.col("site").alias("_line_site"), F.col("lines").alias("_line_keys"))
    joined = docs.join(found, F.col(f"`{site}`").eqNullSafe(F.col("_line_site")), "left")
    lines = _lines(F.col(f"`{text}`"))
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col("_line_keys"), _key(x)))
    if dropped:
        joined = joined.withColumn(dropped, F.when(
            F.col("_line_keys").isNotNull() & F.col(f"`{text}`").isNotNull(), F.size(lines) - F.size(kept)).otherwise(0))
    return joined.withColumn(text, F.when(F.col("_line_keys").isNull(), F.col(f"`{text}`")).otherwise(
        F.array_join(kept, "\n"))).drop("_line_site", "_line_keys")
