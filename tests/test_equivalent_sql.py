"""Every job with equivalent SQL returns the same multiset of rows as that SQL
run by DuckDB over the same Parquet files, on the dirty sample (nulls,
repeated rows and keys) and on the 0.01 scale sample."""

import pytest

from outletflow import jobs
from outletflow.plans.sql import equivalent_sql, equivalent_sql_names
from tests.conftest import as_multiset, duckdb_over, folder

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def sample(request):
    path = folder(request.param)
    return path, duckdb_over(path)


@pytest.mark.parametrize("name", equivalent_sql_names())
def test_job_matches_equivalent_sql(spark, sample, name):
    path, con = sample
    got = as_multiset(getattr(jobs, name)(spark, path).collect())
    want = as_multiset(con.sql(equivalent_sql(name)).fetchall())
    assert sum(want.values()) == sum(got.values())
    assert got == want


def test_schemas_follow_declared_columns(spark):
    df = jobs.division_summary(spark, folder("odd"))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "bigint"), ("partner_tag", "string"), ("name", "string"), ("year", "int"),
        ("month", "string"), ("division", "string"), ("sku_unique_count", "bigint"),
        ("total_quantity", "bigint"), ("total_value", "bigint"),
    ]
