"""Measures and product codes.

Outlets report units and values as text. A measure *counts* when its text,
trimmed of white space, spells a 32-bit signed integer: an optional sign and
digits, leading zeros allowed. Anything else (``12.5``, ``1,250``, ``N/A``,
an empty string, ``4 pcs``, values past the 32-bit range) is not counted and
adds nothing to a sum; it is never silently rounded or truncated.

Spark's ANSI cast from text to ``int`` parses in generated code, with no regular
expression, but also skips control characters around the digits; text with
those doesn't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

WHITE_SPACE = " \t\n\x0b\x0c\r\u00a0"
CONTROLS = "".join(map(chr, [*range(0x20), 0x7F]))


def _in_int32(value: Column) -> Column:
    return F.when(value.between(INT32_MIN, INT32_MAX), value)


def counted_int(col: str | Column, data_type: T.DataType | None = None) -> Column:
    """The value a measure contributes, as a long, or NULL when it does not count.

    ``data_type`` is the column's input type when it is not text: integral
    values count when they fit in 32 bits, decimals are rounded half away from
    zero and floating values half to even, as a database cast to integer does.
    """
    c = F.col(col) if isinstance(col, str) else col
    if data_type is None or isinstance(data_type, T.StringType):
        value, text = c.try_cast("int"), F.btrim(c, F.lit(WHITE_SPACE))
        # Most measures are plain digits, which need no trimming; that takes far longer than the cast.
        return F.when(c == value.cast("string"), value).when(
            text == F.btrim(text, F.lit(CONTROLS)), text.try_cast("int")).cast("bigint")
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return _in_int32(c.cast("bigint"))
    if isinstance(data_type, T.DecimalType):
        return _in_int32(F.round(c, 0).try_cast("bigint"))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return _in_int32(F.bround(c, 0).try_cast("bigint"))
    raise TypeError(f"cannot read a measure from {data_type.simpleString()}")


def counted(df: DataFrame, name: str) -> Column:
    """counted_int for column ``name`` of ``df``, using its declared type."""
    return counted_int(name, df.schema[name].dataType)


def well_formed(df: DataFrame, name: str) -> Column:
    """True when a non-NULL measure counts, False when it is present but does
    not, NULL when the measure is NULL."""
    return F.when(F.col(name).isNotNull(), counted(df, name).isNotNull())


def product_code(sku: str | Column = "sku", partner_sku: str | Column = "partner_sku") -> Column:
    """A line's product code: the seller's code, else the outlet's code."""
    return F.coalesce(
        F.col(sku) if isinstance(sku, str) else sku,
        F.col(partner_sku) if isinstance(partner_sku, str) else partner_sku,
    )
