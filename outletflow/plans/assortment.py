"""What outlets sell alike, and which products sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.functions.measures import product_code
from outletflow.functions.text import is_month_name, strip_white_space

#: A sketch of an outlet's range keeps 2 to this many codes. An overlap is then off
#: by under 0.8% of both ranges together, as a standard error.
RANGE_SKETCH_SIZE = 12


#: Outlets of one place meet in blocks of about this many.
BLOCK = 32


def _places(outlets: DataFrame) -> DataFrame:
    """The partner tags and towns that each outlet is listed with, white space around
    them aside."""
    return outlets.select(
        "partner_id", strip_white_space("partner").alias("tag"), strip_white_space("location").alias("town"),
    ).where("partner_id IS NOT NULL AND tag <> '' AND town <> ''").distinct()


def neighbours(outlets: DataFrame) -> DataFrame:
    """Pairs of outlet ids (the smaller first) with a listing of the same partner
    tag and town each, white space around them aside."""
    places = _places(outlets)
    others = places.withColumnRenamed("partner_id", "other_partner_id")
    return places.join(others, ["tag", "town"]).where("partner_id < other_partner_id").select(
        "partner_id", "other_partner_id").distinct()


def assortment_overlap(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """How many product codes two neighbouring outlets both sell, and which share
    that is of all they sell; both are estimates. Neighbours have a listing of the same
    partner tag and town each.

    Each outlet's lines are read once, into a sketch of bounded size. Sketches are
    moved once for each pair of blocks, not for each pair of outlets, and only the
    estimates leave the place where two blocks meet."""
    # Sketches skip empty text, so every code gets a character before it.
    ranges = sales.where(F.col("partner_id").isNotNull() & product_code().isNotNull()).groupBy("partner_id").agg(
        F.theta_sketch_agg(F.concat(F.lit("="), product_code()), RANGE_SKETCH_SIZE).alias("range"))
    places = _places(outlets)
    blocks = places.groupBy("tag", "town").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("partner_id"), F.col("blocks")).cast("int").alias("block")
    # Every outlet goes to each pair of blocks that its own is one of.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = (
        places.join(blocks, ["tag", "town"]).select("partner_id", "tag", "town", block, other).join(ranges, "partner_id")
        .groupBy("tag", "town", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(F.struct("partner_id", "block", "range")).alias("met"))
    )
    pairs = (
        met.select("low", "high", "met", F.explode("met").alias("a"))
        .select("low", "high", "a", F.explode("met").alias("b"))
        .where("a.partner_id < b.partner_id AND (low = high OR a.block <> b.block)")
    )
    common = F.theta_sketch_estimate(F.theta_intersection("a.range", "b.range"))
    either = F.theta_sketch_estimate(F.theta_union("a.range", "b.range", RANGE_SKETCH_SIZE))
    return (
        pairs.select(F.col("a.partner_id").alias("partner_id"), F.col("b.partner_id").alias("other_partner_id"),
                     common.alias("approx_common_skus"), (common / either).alias("approx_overlap"))
        # Neighbours in several places have the same estimates in each.
        .dropDuplicates(["partner_id", "other_partner_id"])
    )


def products_sold_together(sales: DataFrame, share: float) -> DataFrame:
    """Pairs of product codes that at least ``share`` of all baskets hold, and how
    many times as often as chance would have it. A basket is what an outlet sold
    in a month.

    A pair can't be in more baskets than either code, so codes in too few baskets
    are dropped before any pair is made. Those that stay number at most the mean
    size of a basket divided by ``share``, which bounds the pairs of even the
    largest basket; pairs are added up before they are shuffled."""
    basket = ["partner_id", "year", "month"]
    held = sales.select(*basket, product_code().alias("code")).where(
        F.col("partner_id").isNotNull() & F.col("year").isNotNull() & is_month_name("month") & F.col("code").isNotNull()
    ).distinct()
    baskets = held.select(*basket).distinct().agg(F.count(F.lit(1)).alias("baskets"))
    often = held.groupBy("code").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(baskets)).where(
        F.col("n") >= share * F.col("baskets"))
    pairs = (
        held.join(often.select("code"), "code").groupBy(*basket).agg(F.array_sort(F.collect_list("code")).alias("codes"))
        .select("codes", F.posexplode("codes").alias("at", "product_a"))
        .select("product_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together"))
    )
    first = often.select(F.col("code").alias("product_a"), F.col("n").alias("with_a"), "baskets")
    second = often.select(F.col("code").alias("product_b"), F.col("n").alias("with_b"))
    return (
        pairs.join(first, "product_a").join(second, "product_b")
        .where(F.col("baskets_together") >= share * F.col("baskets"))
        .select("product_a", "product_b", "baskets_together",
                (F.col("baskets_together") * F.col("baskets") / F.col("with_a") / F.col("with_b")).alias("lift"))
    )
