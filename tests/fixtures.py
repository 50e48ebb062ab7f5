"""A hand-sized set of the four tables with one row per edge case.

Sales rows, in order: both codes on one product; codes naming products of
two divisions; only the outlet's code and a padded tag; codes naming two
products of one division; own code only, with a value past float32
precision; a product with no hierarchy; no codes and no measures; an
unknown outlet and product."""

import datetime as dt

from outletflow.schemas import DISPATCH_LINES, OUTLET_SALES, OUTLETS, PRODUCT_CATALOG, SCHEMAS

OUTLET_ROWS = [
    (1, "Alpha North", "North", "Alpha"),
    (2, "Alpha South", "South", "Alpha\t"),
    (6, "Mall ", "North", "Mall "),
]
CATALOG_ROWS = [
    ("A", "Rings", "Gold"),
    ("B", "Chains", None),
    ("C", None, None),
    ("D", "Rings", "Silver"),
]
_T = dt.datetime(2024, 5, 1, 12, 0, 0)
SALES_ROWS = [
    (1, "A", "A", 2024, "January", "2", "200", _T),
    (1, "A", "B", 2024, "January", "1", "50", _T),
    (2, None, "A", 2024, "January", "3", "300", _T),
    (2, "A", "D", 2024, "January", "1", "10", _T),
    (6, "B", "X", 2024, "April", "4", "16777217", _T),
    (6, "C", None, 2024, "January", "1", "70", _T),
    (6, None, None, 2023, "December", None, None, _T),
    (9, "Z", "Z", 2024, "January", "5", "500", _T),
]
DISPATCH_ROWS = [
    (6, "A", None, "10", "15/01/2024", "N1"),
    (6, "Z", "A", "5", "31/12/2023", "N2"),
    (6, None, "X", "2", "1/2/2024", "N3"),
    (1, None, "B", "7", "30/12/2023", "N4"),
]


def tables(spark):
    return (
        spark.createDataFrame(SALES_ROWS, SCHEMAS[OUTLET_SALES]),
        spark.createDataFrame(OUTLET_ROWS, SCHEMAS[OUTLETS]),
        spark.createDataFrame(CATALOG_ROWS, SCHEMAS[PRODUCT_CATALOG]),
        spark.createDataFrame(DISPATCH_ROWS, SCHEMAS[DISPATCH_LINES]),
    )
