"""Cutting lineage in iterative jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read from there.

    A reliable checkpoint writes its data in a second job after the first
    computes it; persisting first lets that second job read the computed
    blocks instead of recomputing the whole plan. The blocks are released
    once the checkpoint files exist, and a lost executor is then recovered
    from those files, not from the start of the iteration."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
