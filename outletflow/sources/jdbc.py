"""Relational databases over JDBC.

A table is read in parallel ranges of about equal size. The database itself says
where they begin: one outlet can hold a tenth of all lines, so ranges of equal width
would leave most of the work to one task. Any SQL query can also be pushed to the
database and read back as a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

#: What the sales lines are split by: the outlet, and a busy outlet's lines by month.
SALES_RANGE_COLUMNS = ("partner_id", "year", "month")


def _literal(value) -> str:
    return str(value) if isinstance(value, (int, float)) else "'" + str(value).replace("'", "''") + "'"


def balanced_ranges(run: Callable[[str], DataFrame], table: str, columns: Sequence[str], ranges: int) -> list[str]:
    """SQL conditions that each select one part of ``table``, and every row exactly once.

    ``run`` runs a query on the database. With T the number of rows divided by
    ``ranges``, no part has more than 2 T rows, unless that many share a value in all of
    ``columns``. A value of the first column with over T rows gets parts of its own, by the
    next column. The other values are cut into ranges of at most 2 T rows, the first
    and the last open, so that rows added since are read too. NULLs are a value.

    The database returns one row for each range, never one for each value."""
    rows = run(f"SELECT COUNT(*) AS n FROM {table}").first()["n"]
    return _split(run, table, list(columns), max(rows / ranges, 1), "1 = 1")


def _split(run: Callable[[str], DataFrame], table: str, columns: list[str], most: float, scope: str) -> list[str]:
    if not columns:
        return [scope]
    column, rest = columns[0], columns[1:]
    counted = f"SELECT {column} AS v, COUNT(*) AS n FROM {table} WHERE {scope} GROUP BY {column}"
    # Fewer than ``ranges`` values can have that many rows.
    busy = [r["v"] for r in run(f"SELECT v FROM ({counted}) c WHERE n > {most} AND v IS NOT NULL").collect()]
    # A range holds the values whose running total ends within the same multiple of T.
    upto = f"SELECT v, SUM(n) OVER (ORDER BY v) AS total FROM ({counted}) c WHERE n <= {most} AND v IS NOT NULL"
    starts = run(f"SELECT MIN(v) AS low FROM ({upto}) t GROUP BY FLOOR((total - 1) / {most}) ORDER BY low").collect()
    lows = [r["low"] for r in starts][1:]
    others = f" AND {column} NOT IN ({', '.join(map(_literal, busy))})" if busy else ""
    found = []
    for low, high in zip([None, *lows], [*lows, None]):
        bounds = ([f"{column} >= {_literal(low)}"] if low is not None else []) + (
            [f"{column} < {_literal(high)}"] if high is not None else [])
        found.append(" AND ".join([scope, *(bounds or [f"{column} IS NOT NULL"])]) + others)
    for value in busy:
        found += _split(run, table, rest, most, f"{scope} AND {column} = {_literal(value)}")
    return found + _split_nulls(run, table, rest, most, f"{scope} AND {column} IS NULL")


def _split_nulls(run: Callable[[str], DataFrame], table: str, rest: list[str], most: float, scope: str) -> list[str]:
    rows = run(f"SELECT COUNT(*) AS n FROM {table} WHERE {scope}").first()["n"]
    return _split(run, table, rest, most, scope) if rows > most else [scope]


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    columns: Sequence[str] = SALES_RANGE_COLUMNS, ranges: int = 64,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in parallel, one task for each of about ``ranges`` balanced
    ranges of ``columns``; an index on the first makes each a short read.
    Column types follow the database's, and values come unchanged."""
    parts = balanced_ranges(lambda query: read_jdbc_query(spark, url, query, properties), table, columns, ranges)
    return spark.read.jdbc(url, table, predicates=parts, properties={**properties, "fetchsize": str(fetch_size)})


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str]) -> DataFrame:
    """The result of ``query``, run by the database, as a DataFrame."""
    return spark.read.format("jdbc").options(**properties).option("url", url).option(
        "query", query
    ).load()


def run_sql(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run Spark SQL over the given tables, each under its name; for data already
    loaded into Spark. The session's own views stay as they are."""
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    for name, view in views.items():
        tables[name].createOrReplaceTempView(view)
    try:
        named = ", ".join(f"{name} AS (SELECT * FROM {view})" for name, view in views.items())
        return spark.sql(f"WITH {named} SELECT * FROM ({query})")
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
