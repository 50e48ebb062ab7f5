"""Input tables: names, declared schemas and a required-column check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTLETS = "outlets"
PRODUCT_CATALOG = "product_catalog"
OUTLET_SALES = "outlet_sales"
DISPATCH_LINES = "dispatch_lines"

SCHEMAS: dict[str, T.StructType] = {
    OUTLETS: T.StructType(
        [
            T.StructField("partner_id", T.LongType()),
            T.StructField("partner_name_location", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("partner", T.StringType()),
        ]
    ),
    PRODUCT_CATALOG: T.StructType(
        [
            T.StructField("sku", T.StringType()),
            T.StructField("division", T.StringType()),
            T.StructField("sub_division", T.StringType()),
        ]
    ),
    OUTLET_SALES: T.StructType(
        [
            T.StructField("partner_id", T.LongType()),
            T.StructField("sku", T.StringType()),
            T.StructField("partner_sku", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.StringType()),
            T.StructField("quantity_sold", T.StringType()),
            T.StructField("total_value", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    DISPATCH_LINES: T.StructType(
        [
            T.StructField("partner_id", T.LongType()),
            T.StructField("sku", T.StringType()),
            T.StructField("partner_sku", T.StringType()),
            T.StructField("total_quantity", T.StringType()),
            T.StructField("issue_date", T.StringType()),
            T.StructField("challan_no", T.StringType()),
        ]
    ),
}

# Measure columns may arrive as text (the usual case) or as numbers; both are
# accepted and parsed by functions.measures.counted_int.
_MEASURES = {"quantity_sold", "total_value", "total_quantity"}
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
            T.FloatType, T.DoubleType)


class SchemaError(ValueError):
    """An input table lacks a required column or has it with the wrong type."""


def _compatible(field: str, expected: T.DataType, actual: T.DataType) -> bool:
    if actual == expected:
        return True
    if field in _MEASURES:
        return isinstance(actual, (T.StringType, *_NUMERIC))
    if isinstance(expected, T.LongType):
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(expected, T.IntegerType):
        return isinstance(actual, (T.ByteType, T.ShortType))
    if isinstance(expected, T.TimestampType):
        return isinstance(actual, T.TimestampNTZType)
    return False


def check_columns(df: DataFrame, table: str) -> DataFrame:
    """Fail fast when ``df`` lacks a column of ``table`` or holds it with an
    incompatible type. Extra columns are allowed. Returns ``df`` unchanged."""
    expected = SCHEMAS[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.name, field.dataType, actual[field.name]):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` and check its columns."""
    return check_columns(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"), table)


class Tables:
    """Lazily read input tables of one folder. Reads nothing until asked."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def outlets(self) -> DataFrame:
        return read_table(self.spark, self.folder, OUTLETS)

    @property
    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.folder, PRODUCT_CATALOG)

    @property
    def sales(self) -> DataFrame:
        return read_table(self.spark, self.folder, OUTLET_SALES)

    @property
    def dispatches(self) -> DataFrame:
        return read_table(self.spark, self.folder, DISPATCH_LINES)
