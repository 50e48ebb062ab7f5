"""Cuts across clock changes, and odd text in measures, codes and months."""

import datetime as dt
from zoneinfo import ZoneInfo

from outletflow.functions.measures import counted_int
from outletflow.functions.text import readable_month
from outletflow.operators.sketches import distinct_sketch, estimate
from outletflow.sources.snapshot import utc_micros


def test_cuts_keep_their_order_when_clocks_go_back():
    berlin = ZoneInfo("Europe/Berlin")
    first = dt.datetime(2024, 10, 27, 0, 40, tzinfo=dt.timezone.utc)
    later = first + dt.timedelta(hours=1)  # shows the same time on Berlin's clocks
    assert first.astimezone(berlin).replace(tzinfo=None) == later.astimezone(berlin).replace(tzinfo=None)
    assert utc_micros(later.astimezone(berlin)) - utc_micros(first.astimezone(berlin)) == 3_600_000_000


def test_control_characters_spoil_a_measure_and_white_space_does_not(spark):
    texts = [" 12\t", " 12", "+5\n", "\x0012", "12\x7f", "\x1b7", "1 2", "", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r[0] for r in rows.orderBy("k").select(counted_int("t")).collect()] == [
        12, 12, 5, None, None, None, None, None, None]


def test_plain_measures_are_read_without_trimming(spark):
    texts = ["0", "-7", "2147483647", "2147483648", "-0", "007", "+5", " 5", "5.0", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    values = rows.orderBy("k").select(counted_int("t").alias("value"))
    assert [r[0] for r in values.collect()] == [0, -7, 2147483647, None, 0, 7, 5, 5, None, None]
    plan = values._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.index("CASE WHEN (t#") < plan.index("trim(")


def test_empty_text_is_a_value_to_sketches(spark):
    rows = spark.createDataFrame([("",), ("A",), (None,), ("A",)], "c string")
    assert rows.select(estimate(distinct_sketch("c"))).first()[0] == 2


def test_months_are_read_from_short_names_and_each_text_once(spark):
    texts = ["May", "january", " SEPT\t", "Jun", "ju", "Julyy", "Ma", "\u00a0dec", "", "5", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    months = rows.orderBy("k").select(readable_month("t").alias("month"))
    assert [r[0] for r in months.collect()] == [
        "May", "January", "September", "June", None, None, None, "December", None, None, None]
    assert months._jdf.queryExecution().analyzed().toString().count("translate(") == 1
