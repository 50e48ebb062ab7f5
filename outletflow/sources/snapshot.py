"""The dashboard's summaries, saved as plain Parquet tables.

Each summary is a table of its own, partitioned by the run that wrote it and by
sales month::

    <root>/<summary>/run=<run>/month_key=<year>-<month number>/part-*.parquet

A refresh reads the newly loaded sales lines only and writes the months they
belong to. Its last step adds one row to ``<root>/versions``, which names the run that
holds each month; a version without its row doesn't exist for readers. So a
stopped refresh changes nothing, and repeating it counts no line twice. One writer
at a time is assumed.

The product-code summary is nearly as long as the sales lines, so it is stored once, in
``code_rows``, with what refreshes need: the lines added up by outlet, month and codes. A
late line is merged into its month there, and a change of the outlet master or the
catalog needs no second look at old lines. The division summary likewise keeps its tags
as listed and clean, side by side. ``read`` gives each summary its own columns.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletflow.functions.measures import product_code
from outletflow.functions.text import MONTH_NAMES, month_number
from outletflow.operators.aggregates import CUBE_KEYS, SALES_MEASURES, add_up_cubes, cube_rows
from outletflow.operators.joins import (
    DEFAULT_MAX_BROADCAST_ROWS,
    MAX_BROADCAST_CODES,
    each_division,
    with_divisions,
    with_outlet_names,
)
from outletflow.plans import reports, summaries
from outletflow.schemas import OUTLET_SALES, OUTLETS, PRODUCT_CATALOG, check_columns

CUBE = "code_cube"
CODE_ROWS = "code_rows"
DIVISION = "division_summary"
CLEAN = "division_summary_clean_tags"
FILLED = "sku_summary_filled"
OUTLET_MONTH = "rollup_outlet_month"
TAG_MONTH = "rollup_tag_month"
TAG_MONTH_DIVISION = "rollup_tag_month_division"
SUMMARIES = (CLEAN, FILLED, OUTLET_MONTH, TAG_MONTH, TAG_MONTH_DIVISION)

_MEASURES = "sku_unique_count long, total_quantity long, total_value long"
#: The stored tables. A row of CODE_ROWS is one division and one outlet name of a cube's row;
#: ``first_division`` and ``first_name`` tell which of them stand for the whole.
COLUMNS = {
    CODE_ROWS: "partner_id long, name string, year int, month string, sku string, partner_sku string, division string, "
               "copies long, listings long, first_division boolean, first_name boolean, "
               "lines long, total_quantity long, total_value long",
    DIVISION: f"id long, partner_tag string, clean_tag string, name string, year int, month string, division string, {_MEASURES}",
    OUTLET_MONTH: f"name string, year int, month string, {_MEASURES}",
    TAG_MONTH: f"partner_tag string, year int, month string, {_MEASURES}",
    TAG_MONTH_DIVISION: f"partner_tag string, year int, month string, division string, {_MEASURES}",
}


def _cube(rows: DataFrame) -> DataFrame:
    return rows.where("first_division AND first_name").select(*CUBE_KEYS, "lines", *SALES_MEASURES)


def _with_clean_tag(rows: DataFrame) -> DataFrame:
    return rows.withColumn("partner_tag", F.col("clean_tag")).drop("clean_tag")


#: Tables that are columns and rows of a stored one.
VIEWS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    CUBE: (CODE_ROWS, _cube),
    FILLED: (CODE_ROWS, lambda rows: summaries.fill_missing(reports.sku_rows(rows))),
    DIVISION: (DIVISION, lambda rows: rows.drop("clean_tag")),
    CLEAN: (DIVISION, _with_clean_tag),
}
#: Lines of a month that are added up in one task and stored in one file.
LINES_A_PART = 500_000
_PLACE = ["month_key", "part"]
#: A task writes the files of so many months side by side. With more, Spark sorts the rest by month first.
MONTHS_A_TASK = 100
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_VERSION = "version long, cut long, master string, months map<string,string>, batches map<string,long>"


def utc_micros(time: dt.datetime) -> int:
    """Microseconds since 1970 in UTC; a time without a zone is the driver's local time."""
    return (time.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _loaded(upto: int, after: int | None = None) -> Column:
    """True for lines loaded at or before ``upto`` and later than ``after``, in UTC
    microseconds. The column is compared as it is stored, so that files and row groups
    which hold other times only are skipped."""
    loaded = F.col("loaded_at")
    in_time = loaded <= F.timestamp_micros(F.lit(upto))
    return in_time if after is None else in_time & (loaded > F.timestamp_micros(F.lit(after)))


def month_key() -> Column:
    """The partition of a row: its year and month number, 0 for text that is no
    month's exact name. The month itself stays a column, as reported."""
    return F.concat(F.coalesce(F.col("year").cast("string"), F.lit("none")), F.lit("-"),
                    F.coalesce(month_number("month"), F.lit(0)).cast("string"))


def _by_month(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` partitioned by month, and each month by outlet into ``parts``: they can be
    added up and written from there without being moved again."""
    return rows.withColumns({
        "month_key": month_key(), "part": F.pmod(F.xxhash64("partner_id"), F.lit(parts))}).repartition(*_PLACE)


def _rows_by_month(rows: DataFrame) -> dict[str, int]:
    """The number of rows of each month_key."""
    counts = rows.groupBy("year", "month").count().groupBy(month_key()).agg(F.sum("count"))
    return {row[0]: row[1] for row in counts.collect()}


@dataclass(frozen=True)
class Version:
    """One row of the table of versions. ``cut`` is the load time that the lines
    reach up to, in UTC microseconds, or None if streams feed the summaries;
    ``batches`` then has the last batch of each. ``months`` names the run that
    wrote each month."""

    version: int
    cut: int | None
    master: str
    months: dict[str, str]
    batches: dict[str, int]


def _fingerprint(df: DataFrame) -> tuple[int, str]:
    """The number of rows, and a text that is the same for the same rows in whatever order."""
    rows, total = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return rows, f"{rows}:{total}"


class SummarySnapshot:
    """The saved summaries under ``root``, a folder that every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[int, str] = {}  # versions that this object wrote, and their runs

    # -- reading -----------------------------------------------------------

    def versions(self) -> list[Version]:
        """All versions, the latest first."""
        try:
            rows = self.spark.read.schema(_VERSION).option("recursiveFileLookup", True).parquet(f"{self.root}/versions").collect()
        except Exception as err:  # nothing saved yet
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise
        return sorted((Version(**row.asDict()) for row in rows), key=lambda v: v.version, reverse=True)

    def latest(self) -> Version | None:
        return next(iter(self.versions()), None)

    def read(self, table: str, version: Version | None = None, months: Iterable[str] | None = None) -> DataFrame:
        """A table of the latest (or the given) version, or only some of its months
        (by month_key). Other months' files aren't opened."""
        stored, view = VIEWS.get(table, (table, lambda rows: rows))
        return view(self._stored(stored, version, months))

    def _stored(self, table: str, version: Version | None, months: Iterable[str] | None) -> DataFrame:
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"no summaries are saved under {self.root}")
        wanted = version.months if months is None else {m: version.months[m] for m in months if m in version.months}
        runs: dict[str, list[str]] = {}
        for month, run in wanted.items():
            runs.setdefault(run, []).append(month)
        if not runs:
            return self.spark.createDataFrame([], COLUMNS[table])
        here = F.lit(False)
        for run, held in runs.items():
            here = here | ((F.col("run") == run) & F.col("month_key").isin(held))
        return (
            self.spark.read.schema(f"{COLUMNS[table]}, run string, month_key string")
            .option("basePath", f"{self.root}/{table}").parquet(*[f"{self.root}/{table}/run={run}" for run in runs])
            .where(here).drop("run", "month_key")
        )

    def read_month(self, year: int, month: str) -> list[DataFrame]:
        """Each of SUMMARIES in turn, its rows of one sales month only."""
        version = self.latest()
        key = f"{year}-{MONTH_NAMES.index(month) + 1 if month in MONTH_NAMES else 0}"
        return [self.read(table, version, [key]).where((F.col("year") == year) & (F.col("month") == month))
                for table in SUMMARIES]

    def month_rows(self, year: int, month: str) -> DataFrame:
        """All summaries' rows of one sales month, for every outlet and tag, labelled
        with their summary. Columns that a summary lacks are NULL."""
        rows = None
        for table, saved in zip(SUMMARIES, self.read_month(year, month)):
            if "id" in saved.columns:
                saved = saved.withColumn("id", F.col("id").cast("string"))
            saved = saved.select(F.lit(table).alias("summary"), "*")
            rows = saved if rows is None else rows.unionByName(saved, allowMissingColumns=True)
        return rows

    # -- writing -----------------------------------------------------------

    def _write(self, table: str, run: str, df: DataFrame, in_place: bool = False) -> DataFrame:
        """``df`` written as the run's part of a table, and read from there. Each
        month goes to as many files as its size needs; rows that are ``in_place``, with
        few months in a task, are not moved for it."""
        path = f"{self.root}/{table}/run={run}"
        rows = df.withColumn("month_key", month_key())
        rows = rows if in_place else rows.hint("rebalance", F.col("month_key"))
        conf = rows.sparkSession.conf
        before = conf.get(_WRITERS)
        conf.set(_WRITERS, MONTHS_A_TASK)  # one open file a month, instead of sorting the rows by month
        try:
            rows.write.mode("errorifexists").partitionBy("month_key").parquet(path)
        finally:
            conf.set(_WRITERS, before)
        return self.spark.read.schema(COLUMNS[table]).parquet(path).drop("month_key")

    def _write_summaries(self, run: str, code_rows: DataFrame, outlets: DataFrame, parts: int, stay: bool) -> None:
        one_code = code_rows.where("first_name").withColumns(
            {"sku": product_code(), "partner_sku": F.lit(None).cast("string")})
        totals = reports.division_totals(_by_month(one_code, parts), outlets, presummed=True, placed_by=_PLACE)
        tags = summaries.clean_partner_tags(totals.select(F.col("partner_tag").alias("listed_tag"), "*"))
        division = self._write(DIVISION, run, tags.withColumnsRenamed(
            {"partner_tag": "clean_tag", "listed_tag": "partner_tag"}), stay)
        clean = _with_clean_tag(division)
        self._write(OUTLET_MONTH, run, summaries.rollup_outlet_month(clean))
        self._write(TAG_MONTH, run, summaries.rollup_tag_month(clean))
        self._write(TAG_MONTH_DIVISION, run, summaries.rollup_tag_month_division(clean))

    def _save(self, base: Version | None, lines: DataFrame, outlets: DataFrame, catalog: DataFrame,
              cut: int | None, batches: dict[str, int]) -> Version:
        """A new version: ``base`` (None for nothing) and ``lines``. All summaries of
        a month follow from that month's lines alone, so only the months of the new
        lines are written; or all, if the outlets or the catalog have changed."""
        (outlet_rows, outlet_mark), (catalog_rows, catalog_mark) = _fingerprint(outlets), _fingerprint(catalog)
        run, master = f"r{uuid.uuid4().hex}", f"matched:{outlet_mark}/{catalog_mark}"
        months = dict(base.months) if base else {}
        new = cube_rows(lines)
        sizes = _rows_by_month(new)
        if base:
            old = self.read(CUBE, base, None if base.master != master else sizes)
            for key, rows in _rows_by_month(old).items():
                sizes[key] = sizes.get(key, 0) + rows
        rows = old.unionByName(new) if base else new
        parts = -(-max(sizes.values(), default=1) // LINES_A_PART)
        # Matched when added up: there are fewer rows then, and no divisions to move with them.
        cube = add_up_cubes(_by_month(rows, parts), _PLACE).drop(*_PLACE)
        matched = each_division(with_divisions(cube, catalog).withColumn("first", F.get("matches", F.lit(0))["division"]))
        code_rows = with_outlet_names(matched.withColumn("first_division", F.col("division").eqNullSafe(F.col("first"))), outlets)
        # Attaching a broadcast table leaves rows where they are.
        few_outlets, few_codes = outlet_rows <= DEFAULT_MAX_BROADCAST_ROWS, catalog_rows <= MAX_BROADCAST_CODES
        saved = self._write(CODE_ROWS, run, code_rows.drop("first"), few_outlets and few_codes)
        self._write_summaries(run, saved, outlets, parts, few_outlets)
        months.update(dict.fromkeys(sizes, run))
        version = Version(base.version + 1 if base else self._next(), cut, master, months, batches)
        row = (version.version, cut, master, months, batches)
        self.spark.createDataFrame([row], _VERSION).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/versions/run={run}")
        self._written[version.version] = run
        return version

    def _next(self) -> int:
        latest = self.latest()
        return latest.version + 1 if latest else 1

    def build(self, sales: DataFrame, outlets: DataFrame, catalog: DataFrame,
              cut: dt.datetime | None = None) -> Version:
        """Save every summary anew, from the lines loaded at or before ``cut`` (all
        lines when None)."""
        check_columns(sales, OUTLET_SALES)
        check_columns(outlets, OUTLETS)
        check_columns(catalog, PRODUCT_CATALOG)
        if cut is None:
            lines, upto = sales, sales.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        else:
            upto = utc_micros(cut)
            lines = sales.where(_loaded(upto))
        return self._save(None, lines, outlets, catalog, upto, {})

    def refresh(self, sales: DataFrame, outlets: DataFrame, catalog: DataFrame, cut: dt.datetime) -> Version:
        """Bring the summaries up to the lines loaded at or before ``cut``; nothing is
        done if they reach that far already."""
        latest = self.latest()
        if latest is None:
            return self.build(sales, outlets, catalog, cut)
        if latest.cut is None:
            raise ValueError("a stream keeps these summaries; a refresh would add its lines again")
        upto = utc_micros(cut)
        if upto <= latest.cut:
            return latest
        return self._save(latest, sales.where(_loaded(upto, latest.cut)), outlets, catalog, upto, {})

    def apply_batch(self, lines: DataFrame, stream: str, batch: int, outlets: DataFrame, catalog: DataFrame) -> Version:
        """Add one micro-batch of ``stream``. Its number is saved with the version, so
        a batch that comes again after a stop is left out. Streams have numbers of
        their own: one that starts afresh under another name is not mistaken."""
        latest = self.latest()
        done = latest.batches if latest else {}
        if batch <= done.get(stream, -1):
            return latest
        return self._save(latest, lines, outlets, catalog, None, {**done, stream: batch})

    # -- retention ---------------------------------------------------------

    def keep_latest(self, count: int) -> list[Version]:
        """Remove all versions but the latest ``count``, with the files that only they
        used, and return those kept.

        Only what this object wrote is deleted. ``outdated`` lists the rest."""
        versions = self.versions()
        for old in versions[count:]:
            if old.version in self._written:  # first the row, so that readers find whole versions only
                self._delete(f"{self.root}/versions/run={self._written[old.version]}")
        kept = [v for v in versions if v in versions[:count] or v.version not in self._written]
        for path in self._unused(kept, set(self._written.values())):
            self._delete(path)
        return versions[:count]

    def outdated(self, count: int) -> list[str]:
        """Folders that none of the latest ``count`` versions uses, those of earlier
        programs included, for whoever looks after the storage to remove."""
        versions = self.versions()
        runs = {run for v in versions for run in v.months.values()}
        return self._unused(versions[:count], runs)

    def _unused(self, kept: list[Version], runs: set[str]) -> list[str]:
        used = {item for v in kept for item in v.months.items()}
        context = self.spark.sparkContext
        paths = []
        for run in sorted(runs):
            for table in COLUMNS:
                folder = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}/run={run}")
                files = folder.getFileSystem(context._jsc.hadoopConfiguration())
                for found in files.listStatus(folder) if files.exists(folder) else []:
                    name = found.getPath().getName()
                    if name.startswith("month_key=") and (name.removeprefix("month_key="), run) not in used:
                        paths.append(f"{self.root}/{table}/run={run}/{name}")
        return paths

    def _delete(self, path: str) -> None:
        context = self.spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
