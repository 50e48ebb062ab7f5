"""Connected components of an undirected graph held as a DataFrame of edges.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is one
aggregation (the smallest neighbour of every node) and one join, so no node's
neighbourhood is ever collected into one place, and the number of rounds grows
with the logarithm of the graph size rather than with its diameter.

Edges are kept canonical: ``(a, b)`` with ``a < b`` and no self loops. The
loop stops when the edges form stars: every ``b`` has exactly one ``a`` and no
``a`` is itself a ``b``. Each star's centre is then the smallest node of its
component. Every round is checkpointed to the shared checkpoint folder, so an
executor lost late in the loop does not replay the earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.operators.lineage import cut_lineage


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``(a, b)`` pairs with ``a < b``; self loops and NULLs dropped."""
    return (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    # m(u) = smallest of u and its neighbours; every larger neighbour v of u
    # is re-linked to m(u).
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        edges.join(smallest, F.col("a") == F.col("u"))
        .select(F.least("m", "a").alias("a"), F.col("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # For each node b, m(b) = its smallest (smaller) neighbour; b and all its
    # smaller neighbours are re-linked to m(b).
    smallest = edges.groupBy("b").agg(F.min("a").alias("m"))
    leaves = edges.join(smallest, "b").select(F.col("m").alias("a"), F.col("a").alias("b"))
    centres = smallest.select(F.col("m").alias("a"), F.col("b"))
    return leaves.unionByName(centres).where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    # One pass: a node that is a leaf of two centres, or both a centre and a
    # leaf, means another round is needed.
    roles = edges.select(
        F.col("a").alias("node"), F.lit(1).alias("as_centre"), F.lit(0).alias("as_leaf")
    ).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("as_centre"), F.lit(1).alias("as_leaf"))
    )
    per_node = roles.groupBy("node").agg(
        F.max("as_centre").alias("as_centre"), F.sum("as_leaf").alias("as_leaf")
    )
    unsettled = per_node.where(
        (F.col("as_leaf") > 1) | ((F.col("as_centre") == 1) & (F.col("as_leaf") > 0))
    )
    return unsettled.limit(1).count() == 0


def component_roots(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """``(node, root)`` for every node that has an edge, where ``root`` is the
    smallest node of its component. ``edges`` must be canonical."""
    current = edges
    while True:  # every round brings edges closer to stars, so this ends
        current = _small_star(_large_star(current))
        if checkpoint:
            current = cut_lineage(current)
        if _is_star_forest(current):
            break
    roots = current.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    leaves = current.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.unionByName(leaves)


def label_components(nodes: DataFrame, edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Every row of ``nodes`` (column ``node``, distinct) with ``root``: the
    smallest node of its component, or the node itself when it has no edge."""
    roots = component_roots(canonical_edges(edges), checkpoint=checkpoint)
    return (
        nodes.join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
