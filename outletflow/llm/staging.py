"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from outletflow.session import checkpoint_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir``
    and read from there.

    What is read often is then computed once, a lost executor is made good from
    the files, and the planner knows the table's size when it picks a join. The
    folder is removed when the application ends."""
    spark = df.sparkSession
    folder = f"{checkpoint_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.parquet(folder)
