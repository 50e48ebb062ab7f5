"""How old the goods are that still lie at the outlets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from outletflow.functions.measures import counted, product_code
from outletflow.functions.text import parse_day_month_year


def stock_age_by_outlet(dispatches: DataFrame, sales: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each delivery of a product to an outlet, with the units of it that are
    left and its age in days at ``as_of``.

    Units sold are taken from the oldest delivery first, so a delivery keeps what the
    deliveries up to and with it hold beyond all units sold: no sale is matched
    with a delivery one by one. Returns reduce the units sold. Deliveries without
    positive units or a real date are left out, as are lines without outlet or code.

    Both tables are reduced to one row per outlet, code and day before they meet,
    and the running total spans one product's deliveries to one outlet."""
    keys = ["partner_id", "product_code"]
    delivered = (
        dispatches.select(
            "partner_id", product_code().alias("product_code"),
            parse_day_month_year("issue_date").alias("issued_on"),
            counted(dispatches, "total_quantity").alias("units"))
        .where("units > 0 AND issued_on IS NOT NULL AND partner_id IS NOT NULL AND product_code IS NOT NULL")
        .groupBy(*keys, "issued_on").agg(F.sum("units").alias("units_delivered"))
    )
    sold = sales.groupBy("partner_id", product_code().alias("product_code")).agg(
        F.greatest(F.sum(counted(sales, "quantity_sold")), F.lit(0)).alias("units_sold"))
    so_far = F.sum("units_delivered").over(Window.partitionBy(*keys).orderBy("issued_on"))
    beyond_sales = so_far - F.coalesce("units_sold", F.lit(0))
    return delivered.join(sold, keys, "left").select(
        *keys, "issued_on", "units_delivered",
        F.least("units_delivered", F.greatest(beyond_sales, F.lit(0))).alias("units_left"),
        F.datediff(F.lit(str(as_of)).cast("date"), "issued_on").cast("long").alias("age_days"))
