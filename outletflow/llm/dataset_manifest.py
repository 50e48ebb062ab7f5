"""A dataset's fingerprint, and proofs that a row belongs to it.

The manifest is a Merkle tree stored by content: a record maps the digest of a
node to its children's digests. Rows of one group, in order, are the leaves of
the group's tree, and the groups' roots are the leaves of the tree above them.
Whoever trusts the root alone can check any row with the few digests beside
its path, and two datasets with equal roots hold the same rows.

A proof is found from above. A request starts at the root, and at each record
the next digit of the leaf's rank (to the base of the fan-out) selects a child;
the children not selected are what the proof needs. Requests below the same
node travel as one row until they part, so a proof of every leaf costs little
more than reading the tree. The path is then reversed, since checking goes upwards.

Digests are lowercase hex SHA-256 of text; nodes hash their children's digests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from outletflow.llm.staging import stage

FANOUT = 8


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text,
    or a hyphen if null, so no two rows of different values hash the same text."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)), 256)


@dataclass(frozen=True)
class Forest:
    """Trees over ranked leaves. ``leaves`` has the given columns with ``tree``
    and ``rank``; ``levels[k]`` the records (digest, children) of the nodes k + 1
    steps above the leaves; ``roots`` one row (tree, height, digest) per tree."""

    leaves: DataFrame
    levels: list[DataFrame]
    roots: DataFrame


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``rank``, from 0 in each tree by ``order``, and ``size``,
    the tree's number of leaves. Rows are sorted in ranges over all trees, so a
    tree of any size is spread over many tasks; only one count for each range
    and tree is added up."""
    keys = ["tree", *order]
    placed = stage(
        leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")),
        "manifest-leaves")
    counts = placed.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "tree", "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy("tree")).alias("size"))
    return placed.join(starts, ["tree", "_range"]).withColumn("rank", F.col("_row") + F.col("_shift")).drop(
        "_range", "_row", "_shift")


def build_forest(leaves: DataFrame, order: list[str]) -> Forest:
    """One tree for each value of ``tree`` (text, not null) over the column
    ``digest``, with leaves by ``order``. A single leaf is its tree's root."""
    leaves = stage(_ranked(leaves, order), "manifest-ranked")
    level = leaves.select("tree", "rank", "digest", "size")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, roots = [], [level.where("size = 1")]
    while largest > 1:
        run = F.array_sort(F.collect_list(F.struct("rank", "digest"))).getField("digest")
        level = stage(
            level.where("size > 1")
            .groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("rank"), F.ceil(F.col("size") / FANOUT).alias("size"))
            .agg(run.alias("children"))
            .withColumn("digest", F.sha2(F.concat_ws("", "children"), 256)),
            "manifest-records")
        levels.append(level.select("digest", "children"))
        roots.append(level.where("size = 1"))
        largest = -(-largest // FANOUT)
    tops = None
    for height, found in enumerate(roots):
        found = found.select("tree", F.lit(height).alias("height"), "digest")
        tops = found if tops is None else tops.unionByName(found)
    return Forest(leaves, levels, tops)


def _step(children: Column, at: Column) -> Column:
    """What a path keeps of a record: the children before and after the selected one."""
    return F.struct(
        F.concat_ws("", F.slice(children, 1, at)).alias("before"),
        F.concat_ws("", F.slice(children, at + 2, FANOUT)).alias("after"))


def descend(forest: Forest, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (rows of the forest's leaves) with ``path``: the steps from
    the top down to each leaf. ``starts`` has (tree, path), the steps that lead
    to each tree's root."""
    roots = forest.roots.join(starts, "tree")
    done = requests.join(roots.where("height = 0").select("tree", "path"), "tree")
    if not forest.levels:
        return done
    here = None
    for height in range(len(forest.levels), 0, -1):
        entering = roots.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("node"), "digest", "path")
        here = entering if here is None else here.unionByName(entering)
        # Equal runs of leaves have one record; each request needs it once.
        opened = here.join(forest.levels[height - 1].dropDuplicates(["digest"]), "digest")
        if height > 1:
            wanted = requests.select("tree", F.floor(F.col("rank") / FANOUT ** (height - 1)).alias("node")).distinct()
            here = (
                opened.select("tree", F.col("node").alias("above"), "path", "children", F.posexplode("children").alias("at", "digest"))
                .select("tree", (F.col("above") * FANOUT + F.col("at")).alias("node"), "digest",
                        F.concat("path", F.array(_step(F.col("children"), F.col("at")))).alias("path"))
                .join(wanted, ["tree", "node"], "left_semi")
            )
    # At most FANOUT leaves hang on a node: they meet its long path as one row.
    asked = requests.groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("node")).agg(
        F.collect_list(F.struct(*requests.columns)).alias("leaf"))
    at = (F.col("leaf.rank") % FANOUT).cast("int")
    found = opened.join(asked, ["tree", "node"]).select("path", "children", F.explode("leaf").alias("leaf"))
    return done.unionByName(found.select("leaf.*", F.concat("path", F.array(_step(F.col("children"), at))).alias("path")))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof (steps upwards)."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def prove_rows(rows: DataFrame, group: str, order: list[str], digest: str = "digest") -> DataFrame:
    """``rows`` with ``subroot`` (their group's root), ``root`` and ``proof``:
    the digests before and after the row's own path, a step for each level from
    the leaf up to the root.

    Rows of a group are leaves by ``order``, equal ones by digest; groups follow
    as text, the null group first. Repeated rows are leaves of their own, whose
    proofs may differ. An empty table has no root and gives no row. ``rows`` may
    have any other columns but ``subroot``, ``root`` and ``proof``."""
    columns = rows.columns
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{digest}`").alias("digest"), *[F.col(f"`{c}`").alias(f"order{k}") for k, c in enumerate(order)],
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    groups = build_forest(leaves, [*[f"order{k}" for k in range(len(order))], "digest"])
    above = build_forest(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    no_steps = above.roots.select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    subroots = stage(
        descend(above, no_steps, above.leaves)
        .join(above.roots.select("tree", F.col("digest").alias("root")), "tree")
        .select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path"),
        "manifest-subroots")
    proofs = descend(groups, subroots.select("tree", "path"), groups.leaves.select("tree", "rank", "row"))
    return proofs.join(subroots.drop("path"), "tree").select(
        "row.*", "subroot", "root", F.reverse("path").alias("proof"))
