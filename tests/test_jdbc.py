"""The JDBC readers' arguments, checked with a stand-in reader that records
calls instead of opening a connection (no database is started in tests)."""

import pytest
from pyspark.sql import functions as F

from outletflow.sources import jdbc
from tests.conftest import folder


class _Reader:
    def __init__(self, log, result):
        self.log = log
        self.result = result
        self.opts = {}

    def jdbc(self, url, table, **kwargs):
        self.log.append(("jdbc", url, table, kwargs))
        return "table"

    def format(self, name):
        self.opts["format"] = name
        return self

    def options(self, **kwargs):
        self.opts.update(kwargs)
        return self

    def option(self, key, value):
        self.opts[key] = value
        return self

    def load(self):
        self.log.append(("load", dict(self.opts)))
        return self.result


class _Row(dict):
    def __getitem__(self, key):
        return dict.__getitem__(self, key)


class _Frame:
    def __init__(self, row):
        self.row = row

    def first(self):
        return self.row


class _Spark:
    def __init__(self, bounds_row):
        self.log = []
        self.bounds_row = bounds_row

    @property
    def read(self):
        return _Reader(self.log, _Frame(self.bounds_row))


# Made-up connection settings for the test.
URL = "jdbc:postgresql://db.example/sales"
PROPS = {"user": "reader", "password": "not-a-real-password", "driver": "org.postgresql.Driver"}


def _ranges(spark, df, columns, ranges):
    """The conditions for ``df``, and how many rows each selects."""
    df.createOrReplaceTempView("sold")
    parts = jdbc.balanced_ranges(spark.sql, "sold", columns, ranges)
    held = df.select(*[F.coalesce(F.expr(p), F.lit(False)).cast("int").alias(f"p{k}") for k, p in enumerate(parts)])
    total = sum((F.col(c) for c in held.columns), F.lit(0))
    sums = held.agg(F.min(total).alias("fewest"), F.max(total).alias("most"), *[F.sum(c).alias(c) for c in held.columns]).first()
    assert (sums["fewest"], sums["most"]) == (1, 1), "every row is in one range"
    return parts, [sums[c] for c in held.columns]


@pytest.mark.parametrize("sample, ranges", [("odd", 16), ("sf0.01", 64), ("sf0.01", 3)])
def test_ranges_hold_each_sales_line_once_and_are_balanced(spark, sample, ranges):
    df = spark.read.parquet(folder(f"{sample}/outlet_sales.parquet"))
    parts, sizes = _ranges(spark, df, jdbc.SALES_RANGE_COLUMNS, ranges)
    assert max(sizes) <= 2 * df.count() / ranges
    assert any("month" in p for p in parts) == (ranges == 64)  # the busiest outlet is split by month


def test_ranges_of_text_nulls_and_nothing(spark):
    rows = [("it's", 1)] * 9 + [(None, k) for k in range(12)] + [("", None), ("b", 2), ("é", 3)]
    df = spark.createDataFrame(rows, "name string, n int")
    parts, sizes = _ranges(spark, df, ["name", "n"], 6)
    assert max(sizes) == 9 and "name IS NULL AND n >= 4" in " ".join(parts)
    df.limit(0).createOrReplaceTempView("sold")
    assert all(spark.table("sold").where(p).count() == 0 for p in jdbc.balanced_ranges(spark.sql, "sold", ["name", "n"], 6))


def test_table_read_passes_the_ranges_on(monkeypatch):
    spark = _Spark(None)
    monkeypatch.setattr(jdbc, "balanced_ranges", lambda run, table, columns, ranges: [table, *columns, ranges])
    jdbc.read_jdbc_table(spark, URL, "outlet_sales", PROPS, ranges=16)
    kind, url, table, kwargs = spark.log[0]
    assert (kind, url, table) == ("jdbc", URL, "outlet_sales")
    assert kwargs["predicates"] == ["outlet_sales", "partner_id", "year", "month", 16]
    assert kwargs["properties"]["fetchsize"] == "10000"


def test_sql_over_tables_leaves_the_sessions_views(spark):
    spark.range(3).createOrReplaceTempView("outlets")
    found = jdbc.run_sql(spark, "WITH x AS (SELECT id + 1 AS id FROM outlets) SELECT max(id) AS m FROM x", {"outlets": spark.range(9)})
    assert found.first().m == 9 and spark.table("outlets").count() == 3
    assert not [v for v in spark.catalog.listTables() if v.name.startswith("outlets_")]
    spark.catalog.dropTempView("outlets")


def test_query_read_pushes_the_sql():
    spark = _Spark(None)
    jdbc.read_jdbc_query(spark, URL, "SELECT 1 AS x", PROPS)
    kind, opts = spark.log[0]
    assert opts["format"] == "jdbc" and opts["query"] == "SELECT 1 AS x" and opts["url"] == URL
