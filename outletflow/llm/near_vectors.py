"""Near-duplicate vectors by range search in a pruned neighbour graph.

Vectors are only compared under one label. Each goes to the shards of its two
nearest pivots, so shards overlap, and a shard too large for one task is cut
into blocks. Within each block, a flat graph links every vector to near ones in
different directions: a neighbour is pruned if another neighbour already leads
to it. A vector's adjacency lists from all its shards are united.

Every vector then searches all blocks of its shards. A large group of near
vectors can fill the lists of its members, so that no link leads out or in. The
search therefore starts at the medoid of every connected part of the block's
graph, and of every large group within a part. It walks greedily to the nearest
vectors, and from there expands as long as it finds vectors in range. Similarities are checked in double
precision before a link counts. Links are summed up where they are found, as
counts and as trees that connect what is linked, never written out as pairs.

``audit_recall`` compares the result with brute force over a sample of queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from outletflow.llm.staging import stage
from outletflow.operators.components import label_components

LEAST_COSINE = 0.98
#: Vectors for each pivot of a label, and about the most pivots of all labels, which
#: bounds what every task gets of them. Beyond that, shards are cut into more blocks.
SHARD_VECTORS, MOST_PIVOTS = 500, 4096
#: Vectors in a block of a large shard.
BLOCK_VECTORS = 2000
#: Neighbours a vector has in each block at most, before lists are united.
DEGREE = 16
#: Candidates for neighbours: as many of the nearest, and as many at random.
POOL = 48
#: How much nearer a neighbour must be to a candidate than the vector itself to prune it.
PRUNE = 1.2
#: The search always follows this many of the nearest, and all that are so near.
BEAM, EXPAND_COSINE = 4, 0.97


def unit_rows(vectors: list) -> np.ndarray:
    """The vectors in double precision, each of length one."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very small or large numbers would vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_neighbours(rows: np.ndarray, seed: int = 5) -> np.ndarray:
    """For each row the indices of up to DEGREE neighbours, -1 where fewer."""
    n = len(rows)
    cosine = rows @ rows.T
    np.fill_diagonal(cosine, -np.inf)
    near = np.argpartition(-cosine, min(POOL, n - 1), axis=1)[:, :POOL]
    pool = np.hstack([near, np.random.default_rng(seed).integers(0, n, (n, POOL))])
    worth = np.take_along_axis(cosine, pool, axis=1)
    distance = np.sqrt(np.maximum(0, 2 - 2 * worth))
    chosen = np.full((n, DEGREE), -1)
    for k in range(DEGREE):
        best = worth.argmax(axis=1)
        is_left = worth[np.arange(n), best] > -np.inf
        picked = pool[np.arange(n), best]
        chosen[is_left, k] = picked[is_left]
        between = np.sqrt(np.maximum(0, 2 - 2 * np.minimum(1, cosine[picked[:, None], pool])))
        worth[(PRUNE * between <= distance) | (pool == picked[:, None])] = -np.inf
    return chosen


def search_starts(rows: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The medoids of all connected parts of the graph, and of the parts with
    over DEGREE vectors that stay connected by links of EXPAND_COSINE or more."""
    at, k = np.nonzero(links >= 0)
    to = links[at, k]
    near = np.einsum("ij,ij->i", rows[at], rows[to]) >= EXPAND_COSINE
    starts = set()
    for a, b, least in ((at, to, 1), (at[near], to[near], DEGREE + 1)):
        _, part, size = np.unique(connect(a, b, len(rows)), return_inverse=True, return_counts=True)
        for p in np.flatnonzero(size >= least):
            members = np.flatnonzero(part == p)
            starts.add(int(members[(rows[members] @ rows[members].mean(axis=0)).argmax()]))
    return np.array(sorted(starts))


def range_search(queries: np.ndarray, rows: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) with a cosine of LEAST_COSINE or more that the search
    finds. ``links`` has the indices of each row's neighbours, padded with -1."""
    n = len(rows)
    seen = np.full((len(queries), n), -np.inf)
    fresh = np.zeros((len(queries), n), bool)
    starts = search_starts(rows, links)
    seen[:, starts] = queries @ rows[starts].T
    fresh[:, starts] = True
    while True:
        reach = np.partition(seen, n - BEAM, axis=1)[:, n - BEAM] if n > BEAM else np.full(len(queries), -np.inf)
        at, node = np.nonzero(fresh & (seen >= np.minimum(reach, EXPAND_COSINE)[:, None]))
        if not len(at):
            break
        fresh[at, node] = False
        found = np.zeros((len(queries), n + 1), bool)  # the last column takes the padding
        for k in range(links.shape[1]):
            found[at, links[node, k]] = True
        at, node = np.nonzero(found[:, :n] & np.isneginf(seen))
        for k in range(0, len(at), 100_000):
            a, b = at[k:k + 100_000], node[k:k + 100_000]
            seen[a, b] = np.einsum("ij,ij->i", queries[a], rows[b])
        fresh[at, node] = True
    return np.nonzero(seen >= LEAST_COSINE)


def connect(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the edges (a, b) lead to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], least)
        np.minimum.at(after, root[b], least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _points(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """One row for each non-null key: id, kind (null: links with nothing) and v."""
    v = F.col(f"`{vector}`")
    usable = (F.col(f"`{label}`").isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(v, lambda x: x != 0))
    kind = F.when(usable, F.concat_ws("/", F.col(f"`{label}`").cast("string"), F.size(v).cast("string")))
    rows = vectors.select(F.col(f"`{key}`").alias("id"), kind.alias("kind"), v.alias("v")).where("id is not null")
    return rows.groupBy("id").agg(F.min(F.struct("kind", "v")).alias("x")).select("id", "x.*")


def _pivots(points: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """By kind, numbers and vectors of the pivots: a random sample that grows with
    the kind, without pivots that are near each other, which would part what
    belongs together. A kind that fits one shard has none."""
    share = max(SHARD_VECTORS, -(-points.count() // MOST_PIVOTS))
    wanted = points.groupBy("kind").agg(F.ceil(F.count(F.lit(1)) / share).alias("wanted")).where("wanted > 1")
    draw = F.xxhash64("id", F.lit(3))
    # Only a few vectors for each pivot are ranked, not whole kinds.
    drawn = points.where(F.pmod(draw, F.lit(share)) < 4).join(wanted, "kind").withColumn(
        "place", F.row_number().over(Window.partitionBy("kind").orderBy(draw, "id")))
    rows = drawn.where("place <= wanted").orderBy("kind", "place").select("kind", "v").collect()
    found = pd.DataFrame(rows, columns=["kind", "v"])
    pivots = {}
    for kind, vectors in found.groupby("kind")["v"]:
        units, kept = unit_rows(vectors.tolist()), []
        for k, v in enumerate(units):
            if (units[kept] @ v < 0.9).all():
                kept.append(k)
        pivots[kind] = vectors.index.to_numpy()[kept], units[kept]
    return pivots


def _with_shards(points: DataFrame) -> DataFrame:
    """``points`` with ``shard`` and ``other``, a row for each shard: two, or
    one (other: -1) where the kind has a single pivot or none."""
    pivots = points.sparkSession.sparkContext.broadcast(_pivots(points))

    @F.pandas_udf("array<int>")
    def nearest(kinds: pd.Series, vectors: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(kinds), index=kinds.index, dtype=object)
        for kind, part in vectors.groupby(kinds.to_numpy()):
            if kind in pivots.value:
                numbers, rows = pivots.value[kind]
                best = np.argsort(-(unit_rows(part.tolist()) @ rows.T), axis=1, kind="stable")[:, :2]
                out.loc[part.index] = pd.Series(numbers[best].tolist(), index=part.index, dtype=object)
        return out

    both = points.withColumn("shards", nearest("kind", "v"))
    return both.withColumn("shard", F.explode("shards")).withColumn(
        "other", F.coalesce(F.get(F.filter("shards", lambda x: x != F.col("shard")), F.lit(0)), F.lit(-1))).drop("shards")


def _graph(group: pd.DataFrame) -> pd.DataFrame:
    ids = group["id"].to_numpy()
    if len(ids) == 1:
        return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
    chosen = pruned_neighbours(unit_rows(group["v"].tolist()))
    at, k = np.nonzero(chosen >= 0)
    a, b = ids[at], ids[chosen[at, k]]
    return pd.DataFrame({"a": np.r_[a, b], "b": np.r_[b, a]})  # both ways, so that every vector can be reached


def _search(nodes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Counts of links by query, and for each vector the smallest id it is
    connected to here."""
    if not len(nodes) or not len(queries):
        return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
    ids, asked = nodes["id"].to_numpy(), queries["id"].to_numpy()
    place = {i: k for k, i in enumerate(ids.tolist())}
    lists = [[place[i] for i in found if i in place] if found is not None else [] for found in nodes["near"]]
    links = np.full((len(ids), max(1, *map(len, lists))), -1)
    for row, found in zip(links, lists):
        row[:len(found)] = found
    a, b = range_search(unit_rows(queries["v"].tolist()), unit_rows(nodes["v"].tolist()), links)
    apart = asked[a] != ids[b]
    a, b = a[apart], b[apart]
    # Two vectors that share both shards are counted in the lower one only.
    shard, other = int(nodes["shard"].iloc[0]), queries["other"].to_numpy()[a]
    here = ~((other == nodes["other"].to_numpy()[b]) & (other >= 0) & (other < shard))
    count = np.bincount(a[here], weights=nodes["copies"].to_numpy()[b[here]], minlength=len(asked))
    everyone, at = np.unique(np.r_[asked, ids], return_inverse=True)
    root = everyone[connect(at[a], at[len(asked) + b], len(everyone))]
    out = pd.DataFrame({"id": everyone, "links": 0, "root": root})
    out.loc[at[:len(asked)], "links"] = count.astype(np.int64)
    return out[(out["links"] > 0) | (out["root"] != out["id"])]


def near_vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       label: str = "label") -> DataFrame:
    """One row for each distinct non-null key: ``id``, ``n_links`` (other
    vectors linked directly) and ``component_id`` (the smallest id that links
    lead to, itself included).

    Null labels, and vectors that are null, zero or hold null or non-finite
    components, link with nothing; so do vectors of different length."""
    rows = stage(_points(vectors, key, vector, label), "vector-rows")
    # Equal vectors are one with a count.
    points = stage(rows.where("kind is not null").groupBy("kind", "v").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-points")
    placed = stage(_with_shards(points), "vector-shards")
    sizes = placed.groupBy("kind", "shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    cut = stage(placed.join(sizes, ["kind", "shard"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "vector-blocks")

    edges = cut.select("id", "v", "kind", "shard", "block").groupBy("kind", "shard", "block").applyInPandas(
        _graph, "a long, b long")
    near = edges.groupBy("a").agg(F.collect_set("b").alias("near"))
    nodes = stage(cut.join(near, F.col("id") == F.col("a"), "left").drop("a"), "vector-graph")

    def all_blocks(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(name)

    # Each block of a shard is searched by each block of queries.
    held = nodes.select("id", "v", "kind", "shard", "other", "copies", "near", "block", all_blocks("by"))
    asking = cut.select("id", "v", "kind", "shard", "other", F.col("block").alias("by"), all_blocks("block"))
    task = ["kind", "shard", "block", "by"]
    found = stage(held.groupBy(*task).cogroup(asking.groupBy(*task)).applyInPandas(
        _search, "id long, links long, root long"), "vector-links")

    groups = label_components(points.select(F.col("id").alias("node")),
                              found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    known = points.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        groups.withColumnRenamed("node", "id"), "id").select(
        "kind", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "root")
    return rows.join(known, ["kind", "v"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("component_id"))


def audit_recall(vectors: DataFrame, groups: DataFrame, queries: int = 200, key: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> float:
    """The share of all links of ``queries`` random vectors that ``groups``, the
    result for ``vectors``, counts. 1.0 if they have none."""
    points = _points(vectors, key, vector, label).where("kind is not null")
    sample = points.orderBy(F.xxhash64("id", F.lit(11)), "id").limit(queries).join(groups, "id").select(
        "id", "kind", "v", "n_links").collect()
    asked = points.sparkSession.sparkContext.broadcast([(r["id"], r["kind"], unit_rows([r["v"]])[0]) for r in sample])

    @F.pandas_udf("long")
    def linked(ids: pd.Series, kinds: pd.Series, rows: pd.Series) -> pd.Series:
        total = pd.Series(0, index=rows.index)
        for kind, part in rows.groupby(kinds.to_numpy()):
            units = unit_rows(part.tolist())
            for i, of, v in asked.value:
                if of == kind:
                    total.loc[part.index] += (units @ v >= LEAST_COSINE) & (ids.loc[part.index].to_numpy() != i)
        return total

    exact = points.select(F.sum(linked("id", "kind", "v"))).first()[0]
    return sum(r["n_links"] for r in sample) / exact if exact else 1.0
