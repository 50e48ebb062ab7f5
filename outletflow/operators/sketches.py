"""Mergeable distinct-count sketches.

Spark's HLL sketches (Apache DataSketches) are built per group with partial
aggregation, can be stored, and merge with ``hll_union_agg``, so a coarse
rollup is computed from fine-grained sketches without touching the lines
again. With ``lg_k = 12`` the relative standard error is about 1.6%, and the
sketch stays in its exact list/set mode for small groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 12


def distinct_sketch(c: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: an HLL sketch of the distinct non-NULL values of ``c``."""
    # Sketches skip empty text, so every value gets a character before it.
    return F.hll_sketch_agg(F.concat(F.lit("="), c), lg_k)


def merged_sketch(sketch: str | Column) -> Column:
    """Aggregate: the union of stored sketches."""
    return F.hll_union_agg(sketch, True)


def estimate(sketch: str | Column) -> Column:
    """The distinct-count estimate of a sketch, as a long."""
    return F.hll_sketch_estimate(sketch).cast("bigint")
