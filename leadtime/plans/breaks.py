"""When the lead time of a route changed for good.

Every route has a series of weekly medians. It is cut into segments so that the
squared deviations from the segments' means, plus a price for every cut, are
smallest. The price follows the route's own week-to-week noise, so steady but
noisy routes stay in one piece.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from leadtime.operators.percentiles import percentiles_of_distribution
from leadtime.plans.reports import ROUTE_KEYS, promised_rows

FEWEST_WEEKS = 8
SHORTEST_SEGMENT = 4
PRICE = 3.0
TIE = 1e-9


def cheapest_cut(x: np.ndarray, shortest: int = SHORTEST_SEGMENT, price: float = PRICE) -> list[int]:
    """Where the segments of ``x`` begin, for the cheapest cut.

    Of cuts whose costs are within 1e-9, the one with the fewest breaks counts,
    then the one whose first differing break is earliest.
    """
    n = len(x)
    per_break = price * float(np.mean(np.diff(x) ** 2)) / 2 * np.log(n)
    x = x - x.mean()
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    begin, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    length = end - begin
    spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / np.maximum(length, 1)
    spread = np.where(length >= shortest, np.maximum(spread, 0), np.inf)
    # rest[k][i]: cost of the weeks from i on in k + 1 segments.
    rest = [spread[:, n]]
    while (len(rest) + 1) * shortest <= n and len(rest) * per_break <= min(r[0] + k * per_break for k, r in enumerate(rest)) + TIE:
        rest.append((spread + rest[-1][None, :]).min(axis=1))
    costs = [r[0] + k * per_break for k, r in enumerate(rest)]
    limit = min(costs) + TIE
    breaks = next(k for k, cost in enumerate(costs) if cost <= limit)
    starts, spent = [0], breaks * per_break
    for left in range(breaks - 1, -1, -1):
        totals = spent + spread[starts[-1]] + rest[left]
        at = int(np.flatnonzero(totals <= limit)[0])
        spent += spread[starts[-1], at]
        starts.append(at)
    return starts


def weekly_medians(history: DataFrame) -> DataFrame:
    """(route, week, n, median): deliveries and their median lead per route and week of receipt, from Monday."""
    rows = promised_rows(history, "date_receipt").withColumn("week", F.trunc(F.to_date("date_receipt"), "week"))
    keys = [*ROUTE_KEYS, "week"]
    counts = rows.groupBy(*keys, "lead").agg(F.count("*").alias("weight"))
    medians = percentiles_of_distribution(counts, keys, [50]).select(*keys, F.col("pct")[0].alias("median"))
    return medians.join(counts.groupBy(*keys).agg(F.sum("weight").alias("n")), keys)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _segment_starts(series: pd.Series) -> pd.Series:
    return series.map(cheapest_cut)


def lead_time_breaks(history: DataFrame) -> DataFrame:
    """The segments of every route's lead time, in order; a route without a lasting change has one.

    A route's series has one entry for each week, so it fits in a row however
    many deliveries the route has. Routes with fewer than 8 weeks are left out.
    """
    weeks = weekly_medians(history).groupBy(*ROUTE_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("week", F.log("median").alias("x"), "n"))).alias("series"))
    cut = weeks.where(F.size("series") >= FEWEST_WEEKS).withColumn("starts", _segment_starts(F.col("series.x")))
    # Every segment runs up to the start of the next one.
    segments = cut.select(*ROUTE_KEYS, "series", "starts", F.posexplode("starts").alias("i", "start"))
    end = F.coalesce(F.get("starts", F.col("i") + 1), F.size("series"))
    segments = segments.withColumn("part", F.slice("series", F.col("start") + 1, end - F.col("start")))
    level = F.exp(F.aggregate("part.x", F.lit(0.0), lambda total, x: total + x) / F.size("part"))
    before = Window.partitionBy(*ROUTE_KEYS).orderBy("i")
    return segments.withColumn("level", level).select(
        *ROUTE_KEYS, (F.col("i") + 1).alias("segment"), F.array_min("part.week").cast("timestamp_ntz").alias("first_week"),
        F.array_max("part.week").cast("timestamp_ntz").alias("last_week"), F.size("part").alias("weeks"),
        F.aggregate("part.n", F.lit(0).cast("long"), lambda total, n: total + n).alias("n"), "level",
        (F.col("level") / F.lag("level").over(before) - 1).alias("change"))
