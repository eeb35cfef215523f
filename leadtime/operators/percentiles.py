"""Lead-time percentiles per group.

Exact percentiles are computed from a distribution. First the rows are
counted per (group, lead): an ordinary hash aggregate with map-side combining,
so a group holding a third of all rows is reduced inside each task before it
is shuffled. Lead times are whole days, so a group's distribution has at most
a few thousand entries however many rows it has, and no task ever sees the
raw rows of a whole group.

Then each percentile is a rank lookup. A window over the distribution, sorted
by lead within the group, gives the running count; the value at 0-based rank
``r`` is the smallest lead whose running count exceeds ``r``. The two ranks
around ``p * (n - 1)`` are found with conditional minimums in one hash
aggregate, and interpolated. The rank is computed in integer arithmetic for
whole percents, so no rounding moves it. The result equals numpy's default:
sort the group's values, repeats counted, and interpolate linearly at rank
``p * (n - 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHT = "weight"


def lead_distribution(df: DataFrame, keys: Sequence[str], value: str = "lead") -> DataFrame:
    """Rows counted per (keys, value); rows with a null value drop out."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias(WEIGHT))
    )


def _rank_bounds(p: float, n: Column) -> tuple[Column, Column, Column]:
    """Lower and upper 0-based rank around ``p`` percent of ``n - 1``, and the fraction between."""
    if float(p).is_integer():
        scaled = (n - 1) * F.lit(int(p))
        lo = F.floor(scaled / 100).cast("long")
        frac = (scaled - lo * 100).cast("double") / 100.0
    else:
        pos = (n - 1).cast("double") * F.lit(p / 100.0)
        lo = F.floor(pos).cast("long")
        frac = pos - lo
    hi = F.when(frac > 0, lo + 1).otherwise(lo)
    return lo, hi, frac


def percentiles_of_distribution(
    dist: DataFrame,
    keys: Sequence[str],
    percents: Sequence[float],
    value: str = "lead",
    weight: str = WEIGHT,
    *,
    name: str = "pct",
    with_count: bool = False,
    with_mean: bool = False,
    with_max: bool = False,
) -> DataFrame:
    """Exact percentiles per group of a distribution of (keys, value, weight) rows.

    A (keys, value) pair may appear on several rows; their weights add up.
    One window (partitioned by the group, sorted by value) adds the running
    and total weight; one hash aggregate per group picks the values at the two
    ranks around each percentile. Groups appear once; the percentile array is
    named ``name``.
    """
    ordered = Window.partitionBy(*keys).orderBy(value)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = dist.where(F.col(value).isNotNull()).select(
        *keys, value, weight,
        F.sum(weight).over(running).alias("_cum"),
        F.sum(weight).over(whole).alias("_n"),
    )
    n = F.col("_n")
    aggs, finals = [], []
    for i, p in enumerate(percents):
        lo, hi, frac = _rank_bounds(p, n)
        aggs += [
            F.min(F.when(F.col("_cum") > lo, F.col(value))).alias(f"_lo{i}"),
            F.min(F.when(F.col("_cum") > hi, F.col(value))).alias(f"_hi{i}"),
            F.max(frac).alias(f"_fr{i}"),
        ]
        lo_v, hi_v = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        finals.append(F.when(F.col(f"_fr{i}") == 0, lo_v).otherwise(lo_v + F.col(f"_fr{i}") * (hi_v - lo_v)))
    extra = [F.max("_n").cast("long").alias("n")]
    if with_mean:
        extra.append((F.sum(F.col(value) * F.col(weight)) / F.sum(weight)).cast("double").alias("mean"))
    if with_max:
        extra.append(F.max(value).cast("double").alias("max"))
    agg = ranked.groupBy(*keys).agg(*aggs, *extra)
    out = [F.array(*finals).alias(name)]
    if with_count:
        out.append("n")
    if with_mean:
        out.append("mean")
    if with_max:
        out.append("max")
    return agg.select(*keys, *out)


def with_percentiles(dist: DataFrame, keys: Sequence[str], percents: Sequence[float], value: str, weight: str, name: str) -> DataFrame:
    """Every row of a distribution with the exact percentiles of its group, as the array ``name``.

    Rows of weight 0 count for nothing; a group of only such rows gets null.
    """
    ordered = Window.partitionBy(*keys).orderBy(value)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = dist.withColumns({
        "_cum": F.sum(weight).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_n": F.sum(weight).over(whole),
    })
    found = []
    for p in percents:
        low, high, part = _rank_bounds(p, F.col("_n"))
        at_low, at_high = (F.min(F.when(F.col("_cum") > rank, F.col(value))).over(whole).cast("double") for rank in (low, high))
        found.append(F.when(part == 0, at_low).otherwise(at_low + part * (at_high - at_low)))
    return ranked.withColumn(name, F.when(F.col("_n") > 0, F.array(*found))).drop("_cum", "_n")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percents: Sequence[float],
    value: str = "lead",
    *,
    with_count: bool = False,
    with_mean: bool = False,
    with_max: bool = False,
    name: str = "pct",
) -> DataFrame:
    """One row per group of ``keys``: ``name`` is the array of exact percentiles.

    Optional ``n`` (row count), ``mean`` and ``max`` come from the same
    distribution, in the same aggregate.
    """
    dist = lead_distribution(df, keys, value)
    return percentiles_of_distribution(dist, keys, percents, value, name=name, with_count=with_count,
                                       with_mean=with_mean, with_max=with_max)


def sketched_percentiles(value: Column, percents: Sequence[float], accuracy: int = 10000,
                         tolerance: float = 0.01) -> Column:
    """Aggregate: an array of percentiles within ``tolerance`` in rank, for groups of every size.

    ``percentile_approx`` (a mergeable sketch whose size is bounded by
    ``accuracy``) gives the group's values at evenly spaced marks. The values
    at the two ranks around each percentile are looked up among the marks and
    interpolated. A group of fewer rows than marks has every rank at a mark of
    its own; in a larger one the nearest mark is off by less than the tolerance.
    """
    marks = math.ceil(2 / tolerance)
    n = F.count(value)
    values = F.percentile_approx(value, F.array(*(F.lit((i + 0.5) / marks) for i in range(marks))), accuracy)

    def at(rank: Column) -> Column:
        return F.get(values, F.floor((2 * rank + 1) * marks / (2 * n)).cast("int")).cast("double")

    found = []
    for p in percents:
        low, high, part = _rank_bounds(p, n)
        found.append(at(low) + part * (at(high) - at(low)))
    return F.array(*found)


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percents: Sequence[float],
    value: str = "lead",
    *,
    accuracy: int = 10000,
    tolerance: float = 0.01,
    with_count: bool = False,
    with_mean: bool = False,
    with_max: bool = False,
    name: str = "pct",
) -> DataFrame:
    """Approximate percentiles per group, within ``tolerance`` in rank, from one aggregate over the rows."""
    v = F.col(value)
    aggs = [sketched_percentiles(v, percents, accuracy, tolerance).alias(name)]
    if with_count:
        aggs.append(F.count(v).cast("long").alias("n"))
    if with_mean:
        aggs.append(F.avg(v).cast("double").alias("mean"))
    if with_max:
        aggs.append(F.max(v).cast("double").alias("max"))
    return df.where(v.isNotNull()).groupBy(*keys).agg(*aggs)


def spread(pct: str, percents: Sequence[float], names: Sequence[str] | None = None) -> list[Column]:
    """The elements of a percentile array as separate columns."""
    labels = names or [str(int(p)) if float(p).is_integer() else str(p) for p in percents]
    return [F.col(pct)[i].alias(label) for i, label in enumerate(labels)]
