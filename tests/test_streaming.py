"""Streaming jobs fed file by file, stopped and restarted, against their
batch versions over the same lines."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from outletflow.plans import quality, reports
from outletflow.plans import summaries as summaries_module
from outletflow.schemas import DISPATCH_LINES, OUTLET_SALES, SCHEMAS, Tables
from outletflow.sources.snapshot import SummarySnapshot
from outletflow.streaming import deliveries, quarantine, sources, summaries
from tests.conftest import folder


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _feed(df, incoming, years):
    for y in years:
        df.where(F.year("loaded_at") == y).coalesce(1).write.mode("append").parquet(incoming)


def test_streaming_division_summary_restarts(spark, tmp_path):
    t = Tables(spark, folder("odd"))
    incoming, root, ckpt = (str(tmp_path / p) for p in ("in", "snapshot", "ckpt"))

    def run():
        return summaries.start_division_summary(
            sources.sales_stream(spark, incoming, 1), root, t.outlets, t.catalog, ckpt,
            available_now=True)

    _feed(t.sales, incoming, [2021, 2022, 2023])
    run().awaitTermination()
    partial = summaries.current_division_summary(spark, root)
    seen = t.sales.where(F.year("loaded_at") <= 2023)
    assert multiset(partial) == multiset(reports.division_summary(seen, t.outlets, t.catalog))
    _feed(t.sales, incoming, [2024, 2025, 2026])
    run().awaitTermination()
    versions = SummarySnapshot(spark, root).latest().version
    run().awaitTermination()  # nothing new: no batch, no new version
    assert SummarySnapshot(spark, root).latest().version == versions
    final = summaries.current_division_summary(spark, root)
    assert multiset(final) == multiset(reports.division_summary(t.sales, t.outlets, t.catalog))
    clean = SummarySnapshot(spark, root).read("division_summary_clean_tags").select(*final.columns)
    assert multiset(clean) == multiset(summaries_module.clean_partner_tags(final))


def test_replayed_batch_is_counted_once(spark, tmp_path):
    t = Tables(spark, folder("odd"))
    snap = SummarySnapshot(spark, str(tmp_path / "snapshot"))
    first = t.sales.where(F.year("loaded_at") == 2022)
    second = t.sales.where(F.year("loaded_at") == 2023)
    snap.apply_batch(first, "a", 0, t.outlets, t.catalog)
    snap.apply_batch(first, "a", 0, t.outlets, t.catalog)  # replayed after a stop
    snap.apply_batch(second, "b", 0, t.outlets, t.catalog)  # another stream's first batch
    got = summaries.current_division_summary(spark, str(tmp_path / "snapshot"))
    want = reports.division_summary(first.unionByName(second), t.outlets, t.catalog)
    assert multiset(got) == multiset(want)


def test_streaming_dispatch_totals_restart(spark, tmp_path):
    t = Tables(spark, folder("odd"))
    incoming, out, ckpt = (str(tmp_path / p) for p in ("in", "lines", "ckpt"))
    for part in (F.col("challan_no") < "DC-00-00003000", F.col("challan_no") >= "DC-00-00003000"):
        t.dispatches.where(part).write.mode("append").parquet(incoming)
        summaries.start_dispatch_lines(sources.dispatch_stream(spark, incoming, 1), out, ckpt, available_now=True).awaitTermination()
    got = summaries.current_dispatch_totals(spark, out, t.outlets)
    assert multiset(got) == multiset(reports.dispatch_totals(t.dispatches, t.outlets))


def test_streaming_quarantine_equals_batch_validation(spark, tmp_path):
    t = Tables(spark, folder("odd"))
    incoming, out, ckpt = (str(tmp_path / p) for p in ("in", "q", "ckpt"))
    def run():
        return quarantine.start_sales_quarantine(
            sources.sales_stream(spark, incoming, 1), t.outlets, out, ckpt, available_now=True)

    _feed(t.sales, incoming, [2021, 2022, 2023])
    run().awaitTermination()
    _feed(t.sales, incoming, [2024, 2025, 2026])
    run().awaitTermination()
    want = quality.sales_line_validation(t.sales, t.outlets)
    assert multiset(quarantine.read_quarantine(spark, out).select(*want.columns)) == multiset(want)


def _delivered(outlet, code, units, issued):
    return outlet, code, None, units, issued, "N"


def _sold(outlet, code, units, loaded):
    return outlet, None, code, 2024, "January", units, "1", dt.datetime.fromisoformat(loaded + "+00:00")


def _arrivals(spark, folder, start, parts):
    """The rows found after each part has arrived and a new run has read it."""
    for dispatched, sales in parts:
        spark.createDataFrame(dispatched, SCHEMAS[DISPATCH_LINES]).write.mode("append").parquet(f"{folder}/d")
        spark.createDataFrame(sales, SCHEMAS[OUTLET_SALES]).write.mode("append").parquet(f"{folder}/s")
        start(sources.dispatch_stream(spark, f"{folder}/d"), sources.sales_stream(spark, f"{folder}/s"),
              f"{folder}/found", f"{folder}/checkpoint", available_now=True).awaitTermination()
        yield multiset(spark.read.parquet(f"{folder}/found"))


def test_unsold_deliveries_are_announced_once_when_due(spark, tmp_path):
    def start(*args, **options):
        return deliveries.start_unsold_alerts(*args, days=10, **options)

    first = dt.date(2024, 1, 1)
    parts = [
        ([_delivered(1, "A", "3", "1/1/2024"), _delivered(1, "A", " 4 ", "01/01/2024"),
          _delivered(1, "B", "5", "1/1/2024"), _delivered(1, "C", "n/a", "1/1/2024"),
          _delivered(None, "A", "1", "1/1/2024"), _delivered(1, "A", "1", "31/2/2024")],
         [_sold(1, "B", "1", "2024-01-10T23:59:59"), _sold(1, "A", "0", "2024-01-10T23:59:59")]),
        # A line of no outlet still tells the time; a sale at the due time comes too late.
        ([], [_sold(None, None, None, "2024-01-11T00:00:00"), _sold(1, "C", "2", "2024-01-11T00:00:00")]),
        # Repeated goods fall due by themselves; one that arrives after its time is judged at once.
        ([_delivered(1, "A", "6", "12/1/2024"), _delivered(2, "A", "7", "1/1/2024")],
         [_sold(1, "B", "1", "2024-01-21T00:00:00")]),
        ([], [_sold(1, "B", "1", "2024-01-22T00:00:00")]),
        ([], [_sold(1, "B", "1", "2025-01-22T00:00:00")]),
    ]
    due = dt.date(2024, 1, 11)
    second = {(1, "A", first, due, 7), (1, "C", first, due, 0)}
    third = second | {(2, "A", first, due, 7)}
    fourth = third | {(1, "A", dt.date(2024, 1, 12), dt.date(2024, 1, 22), 6)}
    wanted = [set(), second, third, fourth, fourth]
    assert list(_arrivals(spark, tmp_path, start, parts)) == [Counter(rows) for rows in wanted]


def test_first_sales_are_announced_once_however_late(spark, tmp_path):
    parts = [
        ([_delivered(1, "A", "3", "5/1/2024"), _delivered(1, "B", "3", "5/1/2024")],
         [_sold(1, "A", "1", "2024-01-04T23:59:59"), _sold(1, "B", "1", "2024-01-05T00:00:00"),
          _sold(1, "B", "1", "2024-01-05T00:00:00"), _sold(1, "C", "1", "2024-01-05T00:00:00")]),
        ([_delivered(1, "B", "3", "6/2/2024"), _delivered(1, "C", "1", "6/2/2024")],
         [_sold(1, "A", "-1", "2024-02-07T00:00:00"), _sold(1, "B", "1", "2024-02-07T00:00:00")]),
        ([], [_sold(1, "A", "2", "2029-01-04T12:00:00"), _sold(1, "A", "2", "2029-01-05T12:00:00")]),
    ]
    at_once = (1, "B", dt.date(2024, 1, 5), 0)
    late = (1, "A", dt.date(2024, 1, 5), 1826)
    found = [Counter((r[0], r[1], r[2], r[4]) for r in rows.elements())
             for rows in _arrivals(spark, tmp_path, deliveries.start_first_sales, parts)]
    assert found == [Counter([at_once]), Counter([at_once]), Counter([at_once, late])]


def test_a_batch_that_comes_again_announces_nothing_twice(spark, tmp_path):
    part = ([_delivered(1, "A", "3", "5/1/2024")], [_sold(1, "A", "1", "2024-01-20T00:00:00")])
    for name, start in (("first", deliveries.start_first_sales),
                        ("unsold", lambda *a, **o: deliveries.start_unsold_alerts(*a, days=10, **o))):
        [once] = _arrivals(spark, tmp_path / name, start, [part])
        assert sum(once.values()) == 1
        for commit in (tmp_path / name / "checkpoint" / "commits").glob("*0*"):
            commit.unlink()  # as if the query had been stopped just before the batch's end
        [again] = _arrivals(spark, tmp_path / name, start, [([], [])])
        assert again == once
