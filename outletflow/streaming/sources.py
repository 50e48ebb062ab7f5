"""Streaming readers of the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outletflow.schemas import DISPATCH_LINES, OUTLET_SALES, SCHEMAS


def line_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of ``table`` from Parquet files added to ``folder``, oldest file
    first, with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def sales_stream(spark: SparkSession, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return line_stream(spark, folder, OUTLET_SALES, max_files_per_trigger)


def dispatch_stream(spark: SparkSession, folder: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return line_stream(spark, folder, DISPATCH_LINES, max_files_per_trigger)
