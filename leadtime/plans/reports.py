"""The two published reports: the customer-facing lead-time band and the chart points.

``delivery_stats`` answers "how many days should we promise for this offer on
this route?" over the last 31 days; ``chart_stats`` gives one point per
supplier route over the whole history. Both run as one scan, one hash
aggregate of (group, lead) counts and one percentile aggregate; no join and no
Python code runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.functions.keys import clamp_high, clamp_low, offer_key, warehouse_code
from leadtime.functions.timestamps import epoch_millis, lead_days, window_start
from leadtime.operators.filters import as_timestamp, valid_route_condition
from leadtime.operators.percentiles import (
    WEIGHT,
    approx_percentiles,
    exact_percentiles,
    percentiles_of_distribution,
    sketched_percentiles,
)
from leadtime.schema import (
    CHART_STATS_COLUMNS,
    DELIVERY_STATS_COLUMNS,
    LOOKBACK_DAYS,
    NIL_GUID,
    SUPPLIER_BAND,
    TRANSFER_BAND,
)

ROUTE_KEYS = ("PlacementFromId", "PlacementToId", "IsFromSupplier")


def band_rows(history: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS, nil_guid: str = NIL_GUID) -> DataFrame:
    """Rows that enter the band report of ``as_of``."""
    recent = F.col("date_receipt") >= window_start(as_timestamp(as_of), lookback_days)
    return promised_rows(history.where(recent), nil_guid=nil_guid)


def promised_rows(history: DataFrame, *carried: str, nil_guid: str = NIL_GUID) -> DataFrame:
    """Rows that promises rest on, renamed to report names, with lead, Offer and the ``carried`` columns."""
    lead = lead_days("date_orders", "date_receipt")
    keep = (
        (lead > 0)
        & F.col("IsFromSupplier").isin(0, 1)
        & F.col("fabricator_guid").isNotNull()
        & F.col("warehouse_guid").isNotNull()
        & valid_route_condition(nil_guid=nil_guid)
    )
    return history.where(keep).select(
        F.col("fabricator_guid").alias("PlacementFromId"),
        F.col("warehouse_guid").alias("PlacementToId"),
        F.col("IsFromSupplier").cast("int").alias("IsFromSupplier"),
        offer_key().alias("Offer"),
        lead.alias("lead"),
        *carried,
    )


def band_columns(pct: str, percents: Sequence[int], supplier_band=SUPPLIER_BAND, transfer_band=TRANSFER_BAND):
    """DaysFrom and DaysTo of a row's supply type, from the array ``pct`` of its ``percents``."""
    index = {p: i for i, p in enumerate(percents)}
    is_supplier = F.col("IsFromSupplier") == 1
    days_from = F.when(is_supplier, F.col(pct)[index[supplier_band[0]]]).otherwise(F.col(pct)[index[transfer_band[0]]])
    days_to = F.when(is_supplier, F.col(pct)[index[supplier_band[1]]]).otherwise(F.col(pct)[index[transfer_band[1]]])
    return days_from.cast("double"), days_to.cast("double")


def two_grain_distribution(rows: DataFrame, keys: list[str], value: str = "lead") -> DataFrame:
    """(group, lead) counts at the offer grain and at the route grain.

    ``keys`` ends with the offer column. Each count row is emitted once for
    its offer and once for its route (offer null, ``route_level`` 1); offer
    rows with a null offer are dropped.
    """
    return stacked_grains(rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(WEIGHT)), keys, value)


def stacked_grains(dist: DataFrame, keys: list[str], value: str = "lead") -> DataFrame:
    """Counts per (``keys``, ``value``) summed at the offer grain and at the route grain.

    Route rows are summed over their offers before the percentile window, so
    that a route's group holds one row for each lead however many offers it has.
    """
    offer = keys[-1]
    grains = F.array(
        F.struct(F.col(offer).alias("o"), F.lit(0).alias("route_level")),
        F.struct(F.lit(None).cast("string").alias("o"), F.lit(1).alias("route_level")),
    )
    spread = dist.select(*keys[:-1], value, WEIGHT, F.inline(grains))
    kept = spread.where((F.col("route_level") == 1) | F.col("o").isNotNull())
    return kept.groupBy(*keys[:-1], F.col("o").alias(offer), "route_level", value).agg(F.sum(WEIGHT).alias(WEIGHT))


def two_grain_band(
    rows: DataFrame,
    supplier_band: tuple[int, int] = SUPPLIER_BAND,
    transfer_band: tuple[int, int] = TRANSFER_BAND,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Band per (route, flag, Offer) and per (route, flag), stacked.

    Both grains come from the same (group, lead) counts, so the input is read
    once. Route rows carry ``Offer = ''``; offer rows with a null Offer are
    left out, while their rows still count at route level.
    """
    percents = band_percents(supplier_band, transfer_band)
    keys = list(ROUTE_KEYS) + ["Offer"]
    grain = F.grouping("Offer").alias("route_level")
    if approximate:
        pct = sketched_percentiles(F.col("lead"), percents, accuracy)
        agg = rows.groupingSets([keys, list(ROUTE_KEYS)], *keys).agg(pct.alias("pct"), grain)
    else:
        agg = percentiles_of_distribution(two_grain_distribution(rows, keys), [*keys, "route_level"], percents)
    return band_of_percentiles(agg, supplier_band=supplier_band, transfer_band=transfer_band)


def band_percents(supplier_band=SUPPLIER_BAND, transfer_band=TRANSFER_BAND) -> list[int]:
    """The percentiles that the bands of both supply types need."""
    return sorted(set(supplier_band) | set(transfer_band))


def band_of_percentiles(found: DataFrame, *keys: str, supplier_band=SUPPLIER_BAND, transfer_band=TRANSFER_BAND) -> DataFrame:
    """Report rows, led by ``keys``, from both grains' ``band_percents`` in column pct."""
    days_from, days_to = band_columns("pct", band_percents(supplier_band, transfer_band), supplier_band, transfer_band)
    return found.where((F.col("route_level") == 1) | F.col("Offer").isNotNull()).select(
        *keys, *ROUTE_KEYS,
        F.when(F.col("route_level") == 1, F.lit("")).otherwise(F.col("Offer")).alias("Offer"),
        days_to.alias("DaysTo"),
        days_from.alias("DaysFrom"),
    )


def delivery_stats(
    history: DataFrame,
    as_of,
    lookback_days: int = LOOKBACK_DAYS,
    nil_guid: str = NIL_GUID,
    supplier_band: tuple[int, int] = SUPPLIER_BAND,
    transfer_band: tuple[int, int] = TRANSFER_BAND,
) -> DataFrame:
    """Lead-time band 'from DaysFrom to DaysTo days' per route and per offer.

    Keeps receipts from ``as_of - lookback_days`` on (no upper bound), lead
    time of at least one day, flags 0 and 1, and valid routes. Suppliers get
    p50-p90, transfers p30-p70, interpolated exactly.
    """
    rows = band_rows(history, as_of, lookback_days, nil_guid)
    return two_grain_band(rows, supplier_band, transfer_band).select(*DELIVERY_STATS_COLUMNS)


def approx_delivery_stats(
    history: DataFrame,
    as_of,
    lookback_days: int = LOOKBACK_DAYS,
    nil_guid: str = NIL_GUID,
    accuracy: int = 10000,
) -> DataFrame:
    """``delivery_stats`` with sketch-based percentiles, within 1 % in rank."""
    rows = band_rows(history, as_of, lookback_days, nil_guid)
    return two_grain_band(rows, approximate=True, accuracy=accuracy).select(*DELIVERY_STATS_COLUMNS)


def chart_rows(history: DataFrame, nil_guid: str = NIL_GUID) -> DataFrame:
    """Supplier rows of valid routes with lead of a day or more and an integer warehouse code."""
    lead = lead_days("date_orders", "date_receipt")
    code = warehouse_code("warehouse_id")
    keep = (
        (F.col("IsFromSupplier") == 1)
        & (lead > 0)
        & F.col("fabricator_guid").isNotNull()
        & F.col("warehouse_guid").isNotNull()
        & valid_route_condition(nil_guid=nil_guid)
        & code.isNotNull()
    )
    return history.where(keep).select(
        F.col("fabricator_guid").alias("guid_manufactorer"),
        F.col("warehouse_guid").alias("warehouseOuterId"),
        code.alias("warehouse_id"),
        lead.alias("lead"),
    )


def chart_points(metrics: DataFrame, as_of, zone: str = "UTC") -> DataFrame:
    """Clamp route metrics (p50, p90, mean) into chart points stamped with ``as_of``."""
    low = clamp_low("p50", "mean")
    return metrics.select(
        "guid_manufactorer",
        "warehouseOuterId",
        "warehouse_id",
        F.col("p50").alias("p10Dates"),
        clamp_high("p90", low).alias("highDates"),
        low.alias("lowDates"),
        epoch_millis(as_timestamp(as_of), zone).cast("long").alias("date"),
        F.lit(True).alias("isArrivalOnly"),
    )


def chart_stats(history: DataFrame, as_of, zone: str = "UTC", nil_guid: str = NIL_GUID) -> DataFrame:
    """Chart point per supplier route and warehouse code over the whole history.

    ``p10Dates`` is the median, ``lowDates`` the mean raised to the median and
    ``highDates`` the p90 raised to ``lowDates``; ``date`` is ``as_of`` read as
    local time in ``zone``, in epoch milliseconds.
    """
    keys = ["guid_manufactorer", "warehouseOuterId", "warehouse_id"]
    metrics = exact_percentiles(chart_rows(history, nil_guid), keys, [50, 90], with_mean=True)
    metrics = metrics.select(*keys, F.col("pct")[0].alias("p50"), F.col("pct")[1].alias("p90"), "mean")
    return chart_points(metrics, as_of, zone).select(*CHART_STATS_COLUMNS)


def approx_chart_stats(
    history: DataFrame, as_of, zone: str = "UTC", nil_guid: str = NIL_GUID, accuracy: int = 10000
) -> DataFrame:
    """``chart_stats`` with sketch-based p50 and p90 (within 1 % in rank) and the exact mean."""
    keys = ["guid_manufactorer", "warehouseOuterId", "warehouse_id"]
    metrics = approx_percentiles(chart_rows(history, nil_guid), keys, [50, 90], with_mean=True, accuracy=accuracy)
    metrics = metrics.select(*keys, F.col("pct")[0].alias("p50"), F.col("pct")[1].alias("p90"), "mean")
    return chart_points(metrics, as_of, zone).select(*CHART_STATS_COLUMNS)
