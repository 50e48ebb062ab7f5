"""What becomes of delivered goods, announced while lines arrive.

Delivery lines and sales lines are two streams, each in time order: deliveries by
issue date, sales by the time they were loaded. Every micro-batch is first added up
by outlet, product code and day, and then joined with what earlier batches left
open. Days are enough to compare the two, since a delivery counts from midnight (UTC).

What is left open is kept as Parquet tables beside the query's checkpoint, one folder for
each micro-batch, so it may outgrow the memory. A batch that comes again after a stop
starts from the same tables as before. Announcements reach their table through Spark's
file sink, which writes each of them once. Each batch goes over all that is open, so
batches of minutes or hours suit these streams better than batches of seconds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outletflow.functions.measures import counted, product_code
from outletflow.functions.text import parse_day_month_year

KEYS = ["partner_id", "product_code"]
DAY_US = 24 * 60 * 60 * 1_000_000


def _deliveries_and_sales(dispatch_lines: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Both streams in one shape: outlet, code, the day a delivery was issued (days
    since 1970, null for sales), its units, and the time a sale was loaded (null
    for deliveries). Delivery lines without outlet, code or real date are left
    out. Every sales line stays, as even an unusable one tells how late it is;
    ``sold`` says whether it counts as a sale."""
    delivered = dispatch_lines.select(
        "partner_id", product_code().alias("product_code"),
        F.unix_date(parse_day_month_year("issue_date")).alias("issued"),
        F.coalesce(counted(dispatch_lines, "total_quantity"), F.lit(0)).alias("units"),
        F.lit(None).cast("timestamp").alias("loaded_at"), F.lit(False).alias("sold"),
    ).where("partner_id IS NOT NULL AND product_code IS NOT NULL AND issued IS NOT NULL")
    sales = sales_lines.select(
        "partner_id", product_code().alias("product_code"), F.lit(None).cast("int").alias("issued"),
        F.lit(0).cast("long").alias("units"), "loaded_at",
        F.coalesce((counted(sales_lines, "quantity_sold") > 0) & F.col("partner_id").isNotNull()
                   & product_code().isNotNull(), F.lit(False)).alias("sold"))
    return delivered.unionByName(sales)


class _Kept:
    """The tables that a stream keeps in ``root``, with a folder for each micro-batch."""

    def __init__(self, lines: DataFrame, root: str):
        self.spark = lines.sparkSession
        self.root = root
        self._written: set[str] = set()

    def write(self, table: str, batch: int, rows: DataFrame) -> DataFrame:
        """``rows`` as the batch's part of a table, read from there."""
        path = f"{self.root}/{table}/{batch}"
        rows.write.mode("overwrite").parquet(path)
        self._written.add(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self, table: str, batch: int | str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}/{batch}")

    def forget(self, table: str, batch: int) -> None:
        """Remove a batch's part of a table, if this run of the stream wrote it."""
        path = f"{self.root}/{table}/{batch}"
        if path in self._written:
            self._written.remove(path)
            self._files(path).delete(self._path(path), True)

    def is_whole(self, table: str, batch: int) -> bool:
        path = f"{self.root}/{table}/{batch}/_SUCCESS"
        return self._files(path).exists(self._path(path))

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self, path: str):
        return self._path(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())


def _start(lines: DataFrame, name: str, path: str, checkpoint: str, available_now: bool,
           find: Callable[[_Kept, DataFrame, int], DataFrame]) -> StreamingQuery:
    """Append what ``find`` makes of each micro-batch of ``lines`` to the table at ``path``."""
    kept = _Kept(lines, f"{checkpoint}/kept")

    def apply(batch: DataFrame, number: int) -> None:
        # Rows that were found before a stop may have been announced: they stay as they are.
        if not kept.is_whole("found", number):
            kept.write("found", number, find(kept, batch, number))
        found = kept.read("found", number)
        (kept.spark.readStream.schema(found.schema).parquet(f"{kept.root}/found/*")
         .writeStream.format("parquet").option("checkpointLocation", f"{kept.root}/announced")
         .trigger(availableNow=True).start(path).awaitTermination())

    writer = lines.writeStream.queryName(name).foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_unsold_alerts(dispatch_lines: DataFrame, sales_lines: DataFrame, path: str, checkpoint: str,
                        days: int = 180, available_now: bool = False) -> StreamingQuery:
    """Append to the Parquet table at ``path``, once, each delivery of which the outlet
    reported no sale within ``days`` days of the issue date.

    A delivery is all lines of one outlet, product code and issue date. It falls due
    once sales lines loaded ``days`` days after its issue date arrive, and is then
    given out, unless a sale of its product was loaded in between. A delivery that
    arrives after it fell due is judged at once."""

    def find(kept: _Kept, batch: DataFrame, number: int) -> DataFrame:
        # Every sales line tells how late it is; those that are no sales are one group a day.
        usable = F.col("sold") | F.col("issued").isNotNull()
        lines = kept.write("lines", number, batch.groupBy(
            *[F.when(usable, F.col(key)).alias(key) for key in KEYS], "issued", "sold",
            F.floor(F.unix_micros("loaded_at") / DAY_US).cast("int").alias("sale_day"),
        ).agg(F.sum("units").alias("units"), F.max(F.unix_micros("loaded_at")).alias("loaded")))
        clock = lines.select("loaded")
        waiting = lines.where("issued IS NOT NULL").select(*KEYS, "issued", "units")
        if number:
            clock = clock.unionByName(kept.read("clock", number - 1))
            waiting = waiting.unionByName(kept.read("waiting", number - 1))
        now = kept.write("clock", number, clock.agg(F.max("loaded").alias("loaded"))).first()[0]
        is_due = F.lit(False) if now is None else (F.col("issued").cast("long") + days) * DAY_US <= now
        waiting = waiting.groupBy(*KEYS, "issued").agg(F.sum("units").alias("units"))
        kept.write("waiting", number, waiting.where(~is_due))
        due = kept.write("due", number, waiting.where(is_due))
        kept.forget("waiting", number - 2)
        kept.forget("due", number - 1)

        # Sales of other days than these can't matter; Parquet's statistics skip their files.
        since, until = due.agg(F.min("issued"), F.max("issued") + days).first()
        sales = kept.read("lines", "*").where(
            F.col("sold") & (F.col("sale_day") >= F.lit(since)) & (F.col("sale_day") < F.lit(until)))
        sold = sales.select(*[F.col(key).alias(f"sold_{key}") for key in KEYS], "sale_day")
        in_time = (F.col("sale_day") >= F.col("issued")) & (F.col("sale_day") < F.col("issued") + days)
        same = [F.col(key) == F.col(f"sold_{key}") for key in KEYS]
        return due.join(sold, [*same, in_time], "left_anti").select(
            *KEYS, F.date_from_unix_date("issued").alias("issued_on"),
            F.date_from_unix_date(F.col("issued") + days).alias("due_on"), "units")

    return _start(_deliveries_and_sales(dispatch_lines, sales_lines), "unsold_deliveries",
                  path, checkpoint, available_now, find)


def start_first_sales(dispatch_lines: DataFrame, sales_lines: DataFrame, path: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Append to the Parquet table at ``path``, once, the first sale that an outlet
    reports of each product delivered to it, however long that takes. Sales loaded
    before the first delivery don't count, nor do lines without positive units."""

    def find(kept: _Kept, batch: DataFrame, number: int) -> DataFrame:
        loaded = F.unix_micros("loaded_at")
        lines = kept.write("lines", number, batch.where("sold OR issued IS NOT NULL").groupBy(
            *KEYS, F.floor(loaded / DAY_US).alias("sale_day"),
        ).agg(F.min("issued").alias("issued"), F.min(loaded).alias("loaded")))
        products = lines.select(*KEYS, "issued", F.array_compact(F.array("loaded")).alias("times"),
                                F.lit(None).cast("int").alias("announced"))
        if number:
            products = products.unionByName(kept.read("products", number - 1).select(*products.columns))
        products = products.groupBy(*KEYS).agg(
            F.min("issued").alias("issued"), F.flatten(F.collect_list("times")).alias("times"),
            F.min("announced").alias("announced"))
        since = F.array_min(F.filter("times", lambda time: time >= F.col("issued").cast("long") * DAY_US))
        products = products.withColumn("loaded", F.when(F.col("announced").isNull(), since))
        # Sales wait for a delivery only; those before the first one never count.
        products = kept.write("products", number, products.select(
            *KEYS, "issued", "loaded",
            F.when(F.col("issued").isNull(), F.col("times")).otherwise(F.array().cast("array<bigint>")).alias("times"),
            F.coalesce("announced", F.when(F.col("loaded").isNotNull(), F.lit(number))).alias("announced")))
        kept.forget("products", number - 2)
        kept.forget("lines", number)
        return products.where("loaded IS NOT NULL").select(
            *KEYS, F.date_from_unix_date("issued").alias("first_issued_on"),
            F.timestamp_micros("loaded").alias("first_reported_at"),
            F.floor(F.col("loaded") / DAY_US - F.col("issued")).cast("long").alias("days_waited"))

    return _start(_deliveries_and_sales(dispatch_lines, sales_lines), "first_sales",
                  path, checkpoint, available_now, find)
