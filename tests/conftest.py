import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from outletflow.session import RECOMMENDED_CONF

# Folder holding the sample table folders (sf0.001, sf0.01, sf0.1, odd).
DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("outlet_sales", "outlets", "product_catalog", "dispatch_lines")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("outletflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoint")))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


def folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duckdb_over(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)
