"""Months in which an outlet's sales moved to another level for good."""

from __future__ import annotations

from math import lcm

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.functions.measures import counted
from outletflow.functions.text import index_month_name, index_year, month_index, month_number

#: What one shift costs, in mean squared steps from month to month.
SHIFT_COST = 10


def best_shifts(units: list[int], shortest: int) -> list[int]:
    """Where to cut a series so that its stretches, of ``shortest`` months at
    least, are as level as possible for the number of cuts.

    The cost is the squared distance of all months from their stretch's mean, plus
    SHIFT_COST times the mean squared step between neighbouring months for each
    cut. Of equal costs the fewer cuts win, then the earlier ones. Costs are whole
    numbers, multiplied by what all lengths divide, so that equal ones are equal."""
    n = len(units)
    if n < 2 * shortest:
        return []
    scale = lcm(*range(shortest, n + 1), n - 1)
    sums, squares = [0], [0]
    for u in units:
        sums.append(sums[-1] + u)
        squares.append(squares[-1] + u * u)
    steps = sum((b - a) ** 2 for a, b in zip(units, units[1:]))
    per_cut = SHIFT_COST * steps * (scale // (n - 1))

    def unevenness(start: int, end: int) -> int:
        total, length = sums[end] - sums[start], end - start
        return scale * (squares[end] - squares[start]) - total * total * (scale // length)

    # The best way to cut the first months, for each number of them: cost, cuts, places.
    best: dict[int, tuple[int, int, tuple[int, ...]]] = {}
    for end in range(shortest, n + 1):
        ways = [(unevenness(0, end), 0, ())]
        for start in range(shortest, end - shortest + 1):
            cost, cuts, places = best[start]
            ways.append((cost + unevenness(start, end) + per_cut, cuts + 1, (*places, start)))
        best[end] = min(ways)
    return list(best[n][2])


def outlet_level_shifts(sales: DataFrame, first: tuple[int, int], last: tuple[int, int],
                        shortest: int = 6) -> DataFrame:
    """The first month of each new level of an outlet's units, with the mean of
    the stretch before it and of the one it starts. ``first`` and ``last`` are the
    period's ends as (year, month number); months without lines count 0 units.

    Lines are added up to one row per outlet and month first. What Python gets is
    one short series per outlet."""
    begin, end = first[0] * 12 + first[1] - 1, last[0] * 12 + last[1] - 1
    months = end - begin + 1

    @F.pandas_udf("array<struct<at:int,mean_before:double,mean_after:double>>")
    def shifts(at: pd.Series, units: pd.Series) -> pd.Series:
        found = []
        for places, values in zip(at, units):
            series = [0] * months
            for place, value in zip(places, values):
                series[int(place)] = int(value)
            cuts = [0, *best_shifts(series, shortest), months]
            means = [sum(series[a:b]) / (b - a) for a, b in zip(cuts, cuts[1:])]
            found.append([{"at": cut, "mean_before": before, "mean_after": after}
                          for cut, before, after in zip(cuts[1:], means, means[1:])])
        return pd.Series(found, dtype=object)

    at = month_index("year", month_number("month"))
    monthly = (
        sales.select("partner_id", at.alias("at"), counted(sales, "quantity_sold").alias("units"))
        .where(F.col("partner_id").isNotNull() & F.col("at").between(begin, end))
        .groupBy("partner_id", "at").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    )
    series = monthly.groupBy("partner_id").agg(F.collect_list(F.struct((F.col("at") - begin).alias("at"), "units")).alias("s"))
    return series.select("partner_id", F.inline(shifts("s.at", "s.units"))).select(
        "partner_id", index_year(F.col("at") + begin).alias("year"), index_month_name(F.col("at") + begin).alias("month"),
        "mean_before", "mean_after")
