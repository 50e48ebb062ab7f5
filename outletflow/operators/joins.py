"""Joins between the fact tables and the outlet master or product catalog.

Broadcasting is decided by a row-count check on the dimension, never assumed:
``limit(n + 1).count()`` reads at most ``n + 1`` rows, so the check itself
stays cheap however large the table grows. Beyond the bound the join is left
to Spark as a shuffle join, where AQE splits skewed partitions (one outlet,
one product code or the NULL key can hold a large share of all lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletflow.functions.measures import product_code

# The product catalog stays near 50,000 listings whatever the sales volume, so
# it is normally broadcast. The outlet master grows with the business and is
# broadcast only while it stays under this many rows (a few tens of MB).
DEFAULT_MAX_BROADCAST_ROWS = 500_000
# What a code is looked up for, one narrow row a code, takes some 200 bytes each in every
# executor. A shuffle join would move each sales line twice more, once for either code.
MAX_BROADCAST_CODES = 4_000_000


def fits_in_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(small: DataFrame, bound_source: DataFrame | None = None,
                         max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when ``bound_source`` (default ``small``)
    has at most ``max_rows`` rows. Pass the raw table as ``bound_source`` when
    ``small`` is derived from it by grouping, which cannot add rows."""
    source = small if bound_source is None else bound_source
    return F.broadcast(small) if fits_in_rows(source, max_rows) else small


def outlet_listings(outlets: DataFrame, columns: dict[str, str | Column],
                    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Outlet attributes keyed by id: one row per distinct
    ``(partner_id, *columns)`` with ``_listings``, the number of outlet rows
    that carry it.

    A fact line joins every outlet row of its id, so an id listed twice counts
    twice. Collapsing identical listings and multiplying sums by
    ``_listings`` gives the same totals while keeping the join one-to-one per
    output group. ``columns`` maps output names to outlet column expressions.
    """
    listings = (
        outlets.where(F.col("partner_id").isNotNull())
        .groupBy(
            F.col("partner_id").alias("_outlet_id"),
            *[(F.col(src) if isinstance(src, str) else src).alias(dst)
              for dst, src in columns.items()],
        )
        .agg(F.count(F.lit(1)).alias("_listings"))
    )
    return broadcast_if_bounded(listings, outlets, max_rows)


def with_outlet_names(lines: DataFrame, outlets: DataFrame,
                      max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Each line once for every distinct name of its outlet, or once with a NULL ``name``.
    ``listings`` is the number of outlet rows behind the name; ``first_name`` is true for
    one name of each line."""
    by_name = Window.partitionBy("_outlet_id").orderBy("name")
    names = outlets.where(F.col("partner_id").isNotNull()).groupBy(
        F.col("partner_id").alias("_outlet_id"), F.col("partner_name_location").alias("name"),
    ).agg(F.count(F.lit(1)).alias("_listings")).withColumn("_first", F.row_number().over(by_name) == 1)
    names = broadcast_if_bounded(names, outlets, max_rows)
    return lines.join(names, F.col("partner_id") == F.col("_outlet_id"), "left").select(
        *[F.col(c) for c in lines.columns], "name", F.coalesce("_listings", F.lit(1)).alias("listings"),
        F.coalesce("_first", F.lit(True)).alias("first_name"))


def attach_outlets(per_outlet: DataFrame, outlets: DataFrame, columns: dict[str, str | Column],
                   sums: list[str], max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join rows keyed by ``partner_id`` to outlet attributes.

    ``per_outlet`` is already aggregated per outlet id (and any other keys), so
    the hot outlet is a few rows here rather than a tenth of the fact table.
    Lines of unknown or missing outlets keep NULL attributes. Columns named in
    ``sums`` are multiplied by the number of identical listings. Returns
    ``id`` (the line's partner_id), the outlet columns, then the rest.
    """
    listings = outlet_listings(outlets, columns, max_rows)
    joined = per_outlet.join(listings, F.col("partner_id") == F.col("_outlet_id"), "left")
    times = F.coalesce(F.col("_listings"), F.lit(1))
    rest = [c for c in per_outlet.columns if c != "partner_id"]
    return joined.select(
        F.col("partner_id").alias("id"),
        *columns.keys(),
        *[(F.col(c) * times).alias(c) if c in sums else F.col(c) for c in rest],
    )


def catalog_entries_by_code(catalog: DataFrame) -> DataFrame:
    """One row per catalog code with every listing of it, duplicates kept, as
    ``entries: array<struct<catalog_sku, division, sub_division>>``."""
    return (
        catalog.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.collect_list(
                F.struct(
                    F.col("sku").alias("catalog_sku"),
                    F.col("division"),
                    F.col("sub_division"),
                )
            ).alias("entries")
        )
    )


def match_either_code(lines: DataFrame, catalog: DataFrame,
                      max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Pair each line with every catalog row whose sku equals the line's
    ``partner_sku`` or ``sku`` (exact text).

    A catalog row equal to both codes pairs once, duplicate catalog rows each
    pair, and a line matching nothing stays once with NULL ``catalog_sku``,
    ``division`` and ``sub_division``. Written as two equi-joins whose match
    lists are concatenated and exploded, instead of a join on an OR, which
    Spark can only run as a nested loop.
    """
    by_code = broadcast_if_bounded(catalog_entries_by_code(catalog), catalog, max_rows)
    on_partner_code = by_code.select(F.col("sku").alias("_code1"), F.col("entries").alias("_match1"))
    on_own_code = by_code.select(F.col("sku").alias("_code2"), F.col("entries").alias("_match2"))
    joined = (
        lines.join(on_partner_code, F.col("partner_sku") == F.col("_code1"), "left")
        # A code equal to the partner code was matched above already.
        .join(
            on_own_code,
            (F.col("sku") == F.col("_code2")) & ~F.col("sku").eqNullSafe(F.col("partner_sku")),
            "left",
        )
    )
    matches = F.flatten(F.array_compact(F.array(F.col("_match1"), F.col("_match2"))))
    return joined.select(*[F.col(c) for c in lines.columns], F.inline_outer(matches))


def catalog_divisions_by_code(catalog: DataFrame) -> DataFrame:
    """One row per catalog code with its distinct divisions and how many
    listings carry each, as ``entries: array<struct<division, copies>>``.
    The array holds one element per distinct division of a code, however
    often the code is listed."""
    return (
        catalog.where(F.col("sku").isNotNull())
        .groupBy("sku", "division")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("sku")
        .agg(F.collect_list(F.struct("division", "copies")).alias("entries"))
    )


def match_either_code_division(lines: DataFrame, catalog: DataFrame,
                               max_rows: int = MAX_BROADCAST_CODES) -> DataFrame:
    """match_either_code reduced to what the division reports use: each line
    with ``division`` and ``copies``, the number of catalog rows behind it.

    Weighting a line's measures by ``copies`` gives the same totals as
    repeating it once per catalog row, without that fan-out: a code listed
    many times costs one row per distinct division. ``copies`` is 1 for a
    line matching nothing (NULL division)."""
    by_code = broadcast_if_bounded(catalog_divisions_by_code(catalog), catalog, max_rows)
    on_partner_code = by_code.select(F.col("sku").alias("_code1"), F.col("entries").alias("_match1"))
    on_own_code = by_code.select(F.col("sku").alias("_code2"), F.col("entries").alias("_match2"))
    joined = (
        lines.join(on_partner_code, F.col("partner_sku") == F.col("_code1"), "left")
        .join(
            on_own_code,
            (F.col("sku") == F.col("_code2")) & ~F.col("sku").eqNullSafe(F.col("partner_sku")),
            "left",
        )
    )
    matches = F.flatten(F.array_compact(F.array(F.col("_match1"), F.col("_match2"))))
    return joined.select(*[F.col(c) for c in lines.columns], F.inline_outer(matches)).withColumn(
        "copies", F.coalesce(F.col("copies"), F.lit(1))
    )


def with_divisions(lines: DataFrame, catalog: DataFrame,
                   max_rows: int = MAX_BROADCAST_CODES) -> DataFrame:
    """Each line once, with what match_either_code_division finds for it as
    ``matches: array<struct<division, copies>>``, one element per division in a fixed
    order; empty if neither code is in the catalog."""
    by_code = broadcast_if_bounded(catalog_divisions_by_code(catalog), catalog, max_rows).select(
        "sku", F.sort_array("entries").alias("entries"))
    on_partner_code = by_code.select(F.col("sku").alias("_code1"), F.col("entries").alias("_match1"))
    on_own_code = by_code.select(F.col("sku").alias("_code2"), F.col("entries").alias("_match2"))
    joined = lines.join(on_partner_code, F.col("partner_sku") == F.col("_code1"), "left").join(
        on_own_code, (F.col("sku") == F.col("_code2")) & ~F.col("sku").eqNullSafe(F.col("partner_sku")), "left")
    both = F.concat("_match1", "_match2")
    added_up = F.transform(
        F.array_distinct(F.transform(both, lambda match: match["division"])),
        lambda division: F.struct(division.alias("division"), F.aggregate(
            F.filter(both, lambda match: match["division"].eqNullSafe(division)),
            F.lit(0).cast("bigint"), lambda copies, match: copies + match["copies"]).alias("copies")))
    matches = F.when(both.isNotNull(), added_up).otherwise(
        F.coalesce("_match1", "_match2", F.array().cast("array<struct<division:string,copies:bigint>>")))
    return joined.select(*[F.col(c) for c in lines.columns], matches.alias("matches"))


def each_division(lines: DataFrame) -> DataFrame:
    """Lines of with_divisions as match_either_code_division gives them."""
    rest = [c for c in lines.columns if c != "matches"]
    return lines.select(*rest, F.inline_outer("matches")).withColumn("copies", F.coalesce("copies", F.lit(1)))


def classified_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows that place a product in the hierarchy (division or
    sub-division known), one per distinct (sku, division, sub_division) with
    ``copies``, the number of listings behind it."""
    return (
        catalog.where(
            F.col("sku").isNotNull()
            & (F.col("division").isNotNull() | F.col("sub_division").isNotNull())
        )
        .groupBy(F.col("sku").alias("_catalog_code"), "division", "sub_division")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def match_classified(lines: DataFrame, catalog: DataFrame, code_column: str,
                     max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner-join lines to the classified catalog rows whose sku equals
    ``code_column`` exactly; unmatched or unclassified lines drop out.
    Identical catalog rows are joined once, with ``copies`` counting them;
    weight a line's measures by it to count each listing."""
    entries = broadcast_if_bounded(classified_catalog(catalog), catalog, max_rows)
    return lines.join(entries, F.col(code_column) == F.col("_catalog_code"), "inner").drop(
        "_catalog_code"
    )


def without_catalog_code(lines: DataFrame, catalog: DataFrame,
                         max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Lines whose product code (sku, else partner_sku) equals no catalog sku.
    A NULL code matches nothing, so such lines are kept."""
    codes = broadcast_if_bounded(
        catalog.where(F.col("sku").isNotNull()).select(F.col("sku").alias("_catalog_code")),
        catalog,
        max_rows,
    )
    return lines.join(codes, product_code() == F.col("_catalog_code"), "left_anti")


def not_in_catalog(lines: DataFrame, catalog: DataFrame, column: str = "partner_sku",
                   max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``column NOT IN (SELECT sku FROM catalog)`` in three-valued logic.

    An empty catalog returns every line; a catalog holding a NULL sku returns
    none; otherwise lines whose non-NULL code equals no catalog sku. The two
    catalog counts decide which plan to build (one small aggregate on a
    bounded table), and the common case runs as an ordinary anti join, which
    may broadcast or shuffle, unlike Spark's NULL-aware anti join that always
    broadcasts the subquery.
    """
    stats = catalog.agg(
        F.count(F.lit(1)).alias("rows"), F.count("sku").alias("codes")
    ).first()
    if stats["rows"] == 0:
        return lines
    if stats["codes"] < stats["rows"]:
        return lines.where(F.lit(False))
    codes = broadcast_if_bounded(
        catalog.select(F.col("sku").alias("_catalog_code")), catalog, max_rows
    )
    return lines.where(F.col(column).isNotNull()).join(
        codes, F.col(column) == F.col("_catalog_code"), "left_anti"
    )
