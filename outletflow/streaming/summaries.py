"""Streaming division summary and dispatch totals.

Sales lines: every micro-batch is merged into the saved summaries
(outletflow.sources.snapshot), which rewrites the sales months of its lines. The
batch's number is saved with them, so a batch that comes again is left out.

Delivery lines: Spark's file sink appends each line once, across restarts, to a
Parquet table of what the totals need. The totals are then an ordinary report.

No watermark is used: a line loaded months after its sales month must still
update that month, so no group is ever closed. The catalog and the outlet
master are read as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from outletflow.plans import reports
from outletflow.sources.snapshot import DIVISION, SummarySnapshot

DISPATCH_COLUMNS = ["partner_id", "sku", "partner_sku", "total_quantity"]


def start_division_summary(sales_lines: DataFrame, snapshot_root: str, outlets: DataFrame,
                           catalog: DataFrame, checkpoint: str, available_now: bool = False,
                           keep: int = 3) -> StreamingQuery:
    """Keep the summaries under ``snapshot_root`` current with a stream of sales
    lines, and the latest ``keep`` versions of them. The stream is known by its
    ``checkpoint`` folder."""
    saved = SummarySnapshot(sales_lines.sparkSession, snapshot_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            saved.apply_batch(batch, checkpoint, batch_id, outlets, catalog)
            saved.keep_latest(keep)

    writer = (
        sales_lines.writeStream.queryName("division_summary")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_division_summary(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """The division summary of every sales line the stream has merged."""
    return SummarySnapshot(spark, snapshot_root).read(DIVISION)


def start_dispatch_lines(dispatch_lines: DataFrame, path: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Append a stream of delivery lines to the table at ``path``."""
    writer = (
        dispatch_lines.select(*DISPATCH_COLUMNS)
        .writeStream.queryName("dispatch_lines")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def current_dispatch_totals(spark: SparkSession, path: str, outlets: DataFrame) -> DataFrame:
    """dispatch_totals of every delivery line the stream has stored."""
    return reports.dispatch_totals(spark.read.parquet(path), outlets)
