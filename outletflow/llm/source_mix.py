"""Mixing sources to target weights.

Every source has a weight, and the mix is as large as the corpus. Shares
follow the weights by capped water-filling: a source that would have to be
repeated more than ``max_epochs`` times stops there, and what it can't supply
is shared anew among the others by weight until no source is above its cap.

A source is then taken whole as often as fits into its target, and once more
in part: documents have a fixed random order given by the seed, and the part
is those up to the last that fits into the target, and one more document that
fills the rest best. The place is found from sums over slices of the order, so
no task or driver sees a source's documents together, and every run takes the
same documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletflow.llm.staging import stage

#: A source's random order is cut into 2 to this power slices; only one of them is ordered in full.
SLICE_BITS = 12


def count_words(text: Column) -> Column:
    """Runs of other than space, \\t, \\n, \\v, \\f and \\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sizes: dict, weights: dict, total: float, max_epochs: float) -> dict:
    """The target of each source: ``total`` shared by weight, none above
    ``max_epochs`` times its size. If all sources reach their caps, the targets
    add up to less than ``total``."""
    targets: dict = {}
    open_sources = [s for s in sizes if weights[s] > 0]
    left = float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        over = [s for s in open_sources if weights[s] * unit > max_epochs * sizes[s]]
        if not over:
            targets |= {s: weights[s] * unit for s in open_sources}
            break
        for s in over:
            targets[s] = float(max_epochs * sizes[s])
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in over]
    return {s: targets.get(s, 0.0) for s in sizes}


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...]) -> dict:
    """Weights dealt in turn to the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[k % len(cycle)] for k, s in enumerate(ordered)}


@dataclass(frozen=True)
class Mix:
    """What to take of each source. ``plan`` has a row for each: ``source``,
    ``source_size``, ``target``, ``whole`` (full passes), ``last`` (the last
    place in the order that the part pass takes; null: none) and ``extra`` (one
    more place that it takes; null: none)."""

    plan: DataFrame
    seed: int
    key: str
    source: str

    def take(self, docs: DataFrame, copies: str, details: bool = False) -> DataFrame:
        """``docs`` with how often the mix takes each row, in column ``copies``;
        with ``details`` also source_size and target."""
        plan = self.plan.select([F.col(c).alias(f"_mix_{c}") for c in self.plan.columns])
        place = _place(F.col(f"`{self.key}`"), self.seed)
        # One row for each source that has been given a weight: a bounded table.
        out = docs.join(F.broadcast(plan), F.col(f"`{self.source}`").eqNullSafe(F.col("_mix_source")), "left")
        out = out.withColumn(copies, F.coalesce(
            F.col("_mix_whole") + F.when(
                (place <= F.col("_mix_last")) | (place == F.col("_mix_extra")), 1).otherwise(0), F.lit(0)).cast("long"))
        if details:
            out = out.withColumns({"source_size": F.col("_mix_source_size"), "target": F.col("_mix_target")})
        return out.drop(*plan.columns)


def _place(key: Column, seed: int) -> Column:
    """A document's place in the random order of its source."""
    return F.xxhash64(key, F.lit(seed))


def plan_mix(docs: DataFrame, cycle: tuple[float, ...] | None = None, weights: dict | None = None,
             size: str = "size", key: str = "doc_id", source: str = "source",
             max_epochs: int = 3, seed: int = 17) -> Mix:
    """The mix of ``docs`` (columns ``key``, ``source`` and ``size``).

    Weights come by source in ``weights`` (left out: 0) or are dealt in turn
    from ``cycle``. Sources are things that people weigh, so their sizes fit on
    the driver. Rows that share a key have one place and go together."""
    rows = docs.select(F.col(f"`{source}`").alias("source"), F.col(f"`{size}`").cast("long").alias("size"),
                       _place(F.col(f"`{key}`"), seed).alias("place"))
    # Slices in the order of places: the top bits of a signed 64-bit number.
    by_slice = stage(rows.groupBy("source", F.shiftright("place", 64 - SLICE_BITS).alias("slice"))
                     .agg(F.sum("size").alias("size")), "mix-slices")
    sizes = {r["source"]: r["size"] for r in by_slice.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    weights = cycled_weights(list(sizes), cycle) if weights is None else {s: weights.get(s, 0) for s in sizes}
    targets = water_fill(sizes, weights, sum(sizes.values()), max_epochs)
    spark = docs.sparkSession
    plan = []
    for s, total in sizes.items():
        whole = min(int(targets[s] // total), max_epochs) if total else 0
        part = targets[s] - whole * total if whole < max_epochs else 0.0
        plan.append((s, total, targets[s], whole, part))
    plan = spark.createDataFrame(
        plan, "source string, source_size long, target double, whole int, part double")

    in_order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.broadcast(plan.where("part > 0").select(F.col("source").alias("of"), "part"))
    crossing = (
        by_slice.withColumn("before", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
        .join(wanted, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") < F.col("part")) & (F.col("before") + F.col("size") >= F.col("part")))
        .select("of", "slice", "before", "part")
    )
    places = (
        rows.join(F.broadcast(crossing), F.col("source").eqNullSafe(F.col("of"))
                  & (F.shiftright("place", 64 - SLICE_BITS) == F.col("slice")))
        .groupBy("of", "place", "before", "part").agg(F.sum("size").alias("size"))
    )
    upto = Window.partitionBy("of").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("part") - F.col("before") - F.coalesce(F.sum("size").over(upto), F.lit(0))
    # If nothing of the slice fits, the part ends just before its first place.
    cuts = places.withColumn("missing", missing).groupBy("of", "before", "part").agg(
        F.coalesce(F.max(F.when(F.col("missing") >= F.col("size"), F.col("place"))), F.min("place") - 1).alias("last"),
        F.coalesce(F.sum(F.when(F.col("missing") >= F.col("size"), F.col("size"))), F.lit(0)).alias("fits"),
    ).select("of", "last", (F.col("part") - F.col("before") - F.col("fits")).alias("rest"))
    cuts = F.broadcast(spark.createDataFrame(cuts.collect(), "of string, last long, rest double"))
    # The document after the cut whose size is nearest to what is missing there.
    error = F.abs(F.col("size") - F.col("rest"))
    fill = (
        rows.groupBy("source", "place").agg(F.sum("size").alias("size"))
        .join(cuts, F.col("source").eqNullSafe(F.col("of")), "right")
        .groupBy("of", "last").agg(F.min_by(F.when(error < F.col("rest"), F.col("place")), F.when(
            F.col("place") > F.col("last"), F.struct(error, "place"))).alias("extra"))
    )
    found = {r["of"]: (r["last"], r["extra"]) for r in fill.collect()}
    full = [(r["source"], r["source_size"], r["target"], r["whole"], *found.get(r["source"], (None, None)))
            for r in plan.collect()]
    return Mix(spark.createDataFrame(
        full, "source string, source_size long, target double, whole int, last long, extra long"), seed, key, source)


def mixed_documents(docs: DataFrame, cycle: tuple[float, ...], text: str = "text", key: str = "doc_id",
                    source: str = "source", max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, sized by words.
    Documents without words are never needed to reach a target; they come as
    often as their place says."""
    n, copy = "_mix_words", "_mix_copies"
    mix = plan_mix(docs.withColumn(n, count_words(F.col(f"`{text}`"))), cycle, size=n, key=key,
                   source=source, max_epochs=max_epochs, seed=seed)
    taken = mix.take(docs, copy).where(F.col(copy) > 0)
    # Repeats are made in place, beside their document.
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copy)))).drop(copy)
