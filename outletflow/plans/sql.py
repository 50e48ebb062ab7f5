"""Equivalent SQL kept beside the jobs as an independent statement of what
several of them return. Each ``<name>.sql`` file in this folder is plain SQL
over views named like the input tables (outlet_sales, outlets,
product_catalog, dispatch_lines), written for DuckDB, so a test can run it
against the same Parquet files and compare the rows with the Spark job.
Parameters are fixed in the text to the values the tests use."""

from __future__ import annotations

from importlib import resources


def equivalent_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files("outletflow.plans").joinpath(f"{name}.sql").read_text()


def equivalent_sql_names() -> list[str]:
    """Names of every query that has equivalent SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("outletflow.plans").iterdir()
        if p.name.endswith(".sql")
    )
