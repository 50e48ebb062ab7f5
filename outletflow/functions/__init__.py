"""Column expressions shared by every job: measure parsing, product codes,
white-space stripping, month names and day/month/year dates. All are built
from pyspark.sql.functions, so they run inside whole-stage code generation."""

from outletflow.functions.measures import counted_int, product_code
from outletflow.functions.text import (
    MONTH_NAMES,
    is_month_name,
    month_end_utc,
    month_name_of,
    month_number,
    parse_day_month_year,
    strip_white_space,
)

__all__ = [
    "MONTH_NAMES",
    "counted_int",
    "is_month_name",
    "month_end_utc",
    "month_name_of",
    "month_number",
    "parse_day_month_year",
    "product_code",
    "strip_white_space",
]
