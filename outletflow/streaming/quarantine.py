"""Streaming quarantine of bad sales lines.

Each arriving line is checked as sales_line_validation checks it (the
outlet master is joined as a table) and every failure is appended to a
Parquet quarantine table through Spark's file sink, whose commit log makes
the append exactly-once across restarts. Readers of the table see only
committed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from outletflow.plans.quality import sales_line_validation


def start_sales_quarantine(sales_lines: DataFrame, outlets: DataFrame, quarantine_path: str,
                           checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append every failed check of a stream of sales lines to
    ``quarantine_path``."""
    writer = (
        sales_line_validation(sales_lines, outlets)
        .writeStream.queryName("sales_quarantine")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(quarantine_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path)
