"""Analyst tables: per-route percentiles, deciles, summaries and route extracts.

These follow the research notebook: unlike the published reports they keep
lead times of zero or less and bad routes unless a table says otherwise, and
they never clamp. All percentiles are exact and interpolated, computed from
(group, lead) counts as in ``leadtime.operators.percentiles``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.keys import clamp_high, clamp_low, offer_key, warehouse_code
from leadtime.functions.timestamps import lead_days
from leadtime.operators.filters import keys_present, valid_route_condition
from leadtime.operators.percentiles import (
    approx_percentiles,
    exact_percentiles,
    percentiles_of_distribution,
    spread,
)
from leadtime.plans.reports import two_grain_distribution
from leadtime.schema import DECILE_KEY, DECILES, NIL_GUID, SUPPLIER_BAND, TRANSFER_BAND
from leadtime.sources.sinks import write_csv

ROUTE = ("fabricator_guid", "warehouse_guid")


def _with_lead(history: DataFrame) -> DataFrame:
    return history.withColumn("lead", lead_days("date_orders", "date_receipt"))


def route_percentile(history: DataFrame, p: float = 50) -> DataFrame:
    """Exact percentile ``p`` of lead time per route over every row with a lead."""
    rows = keys_present(_with_lead(history), ROUTE)
    out = exact_percentiles(rows, ROUTE, [p])
    return out.select(*ROUTE, F.col("pct")[0].alias("value"))


def route_mean(history: DataFrame) -> DataFrame:
    """Row count and mean lead time per route over every row with a lead."""
    rows = keys_present(_with_lead(history), ROUTE).where(F.col("lead").isNotNull())
    return rows.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("lead").cast("double").alias("mean")
    )


def band_by_type(history: DataFrame, supplier_band=SUPPLIER_BAND, transfer_band=TRANSFER_BAND) -> DataFrame:
    """Low and high percentile per (route, flag): p50-p90 for suppliers, p30-p70 for transfers.

    One percentile array per group holds all four points; the flag picks two.
    """
    keys = list(ROUTE) + ["IsFromSupplier"]
    rows = keys_present(_with_lead(history), keys).where((F.col("lead") > 0) & F.col("IsFromSupplier").isin(0, 1))
    percents = sorted(set(supplier_band) | set(transfer_band))
    idx = {p: i for i, p in enumerate(percents)}
    pct = exact_percentiles(rows, keys, percents)
    sup = F.col("IsFromSupplier") == 1
    return pct.select(
        *keys,
        F.when(sup, F.col("pct")[idx[supplier_band[0]]]).otherwise(F.col("pct")[idx[transfer_band[0]]]).alias("DaysFrom"),
        F.when(sup, F.col("pct")[idx[supplier_band[1]]]).otherwise(F.col("pct")[idx[transfer_band[1]]]).alias("DaysTo"),
    )


def two_grains(history: DataFrame, p: float = 50) -> DataFrame:
    """Row count and percentile per offer and per route, stacked; route rows have Offer ''.

    One grouping-sets aggregate over (route, flag, Offer, lead) counts gives
    both grains; rows with a null Offer count at route level only.
    """
    keys = list(ROUTE) + ["IsFromSupplier"]
    rows = keys_present(_with_lead(history), keys).where(F.col("lead") > 0).select(
        *keys, offer_key().alias("Offer"), "lead"
    )
    dist = two_grain_distribution(rows, [*keys, "Offer"])
    agg = percentiles_of_distribution(dist, [*keys, "Offer", "route_level"], [p], with_count=True)
    return agg.select(
        *keys,
        F.when(F.col("route_level") == 1, F.lit("")).otherwise(F.col("Offer")).alias("Offer"),
        "n",
        F.col("pct")[0].alias("p50"),
    )


def route_metrics(history: DataFrame) -> DataFrame:
    """Unclamped p50, p90 and mean per supplier route and integer warehouse code.

    Supplier rows with a lead of a day or more and an integer warehouse code;
    no route validity filter.
    """
    rows = (
        keys_present(_with_lead(history), ROUTE)
        .where((F.col("IsFromSupplier") == 1) & (F.col("lead") > 0))
        .withColumn("warehouse_id", warehouse_code("warehouse_id"))
        .where(F.col("warehouse_id").isNotNull())
    )
    keys = list(ROUTE) + ["warehouse_id"]
    pct = exact_percentiles(rows, keys, [50, 90], with_mean=True)
    return pct.select(*keys, F.col("pct")[0].alias("p50"), F.col("pct")[1].alias("p90"), "mean")


def clamp_metrics(metrics: DataFrame) -> DataFrame:
    """Row-wise clamp: lowDates = max(p50, mean), then highDates = max(p90, lowDates)."""
    low = clamp_low("p50", "mean")
    return metrics.select(
        *ROUTE,
        "warehouse_id",
        F.col("p50").alias("p10Dates"),
        low.alias("lowDates"),
        clamp_high("p90", low).alias("highDates"),
    )


def route_deciles_by(history: DataFrame, keys) -> DataFrame:
    """Exact p10 ... p100 of lead time in columns '10' ... '100' per group of ``keys``."""
    rows = keys_present(_with_lead(history), keys)
    pct = exact_percentiles(rows, keys, DECILES)
    return pct.select(*keys, *spread("pct", DECILES))


def route_deciles_all(history: DataFrame) -> DataFrame:
    """Deciles per (warehouse_id as text, warehouse_guid, fabricator_guid, flag), every row with a lead."""
    return route_deciles_by(history, list(DECILE_KEY))


def approx_route_deciles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``route_deciles_all`` with sketch-based p10 ... p90 and the exact maximum as '100'."""
    keys = list(DECILE_KEY)
    rows = keys_present(_with_lead(history), keys)
    pct = approx_percentiles(rows, keys, DECILES[:-1], accuracy=accuracy, with_max=True)
    return pct.select(*keys, *spread("pct", DECILES[:-1]), F.col("max").alias("100"))


def watched_routes(watchlist: DataFrame) -> DataFrame:
    """Distinct (source, destination) pairs of a watch list; a route listed twice counts once."""
    return watchlist.select(*ROUTE).distinct()


def route_deciles(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The decile table for the watched routes, matched exactly as text."""
    routes = watched_routes(watchlist)
    rows = history.join(routes, list(ROUTE), "left_semi")
    return route_deciles_all(rows)


def route_deciles_of(history: DataFrame, keys=ROUTE) -> DataFrame:
    """Deciles per route only (source, destination)."""
    return route_deciles_by(history, list(keys))


def route_extract(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows of each watched route without item columns, with the raw order-to-receipt interval.

    A route listed under two names gives its rows under both.
    """
    routes = watchlist.select("route_name", *ROUTE)
    joined = history.join(routes, list(ROUTE), "inner")
    return joined.select(
        "route_name",
        "date_receipt",
        "date_orders",
        "warehouse_id",
        "warehouse_guid",
        "fabricator_id",
        "fabricator_guid",
        "IsFromSupplier",
        (F.col("date_receipt") - F.col("date_orders")).alias("difference"),
    )


def supplier_extract(history: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every supplier delivery of ``suppliers`` (fabricator_guid), whatever its destination, dates or lead time."""
    rows = history.where(F.col("IsFromSupplier") == 1).join(suppliers, "fabricator_guid", "left_semi")
    return rows.select(
        "date_receipt",
        "date_orders",
        "warehouse_id",
        F.col("warehouse_guid").alias("PlacementToId"),
        F.col("fabricator_guid").alias("PlacementFromId"),
        "IsFromSupplier",
        offer_key().alias("OFFER_ID"),
        (F.col("date_receipt") - F.col("date_orders")).alias("difference"),
        lead_days("date_orders", "date_receipt").cast("int").alias("delivery"),
    )


def write_route_extract(extract: DataFrame, path: str) -> str:
    """One CSV file per route name (with a header, no index), in folders ``route_name=<name>``.

    Each route's rows go to one writer task, so a route's file is whole.
    """
    return write_csv(extract.repartition("route_name"), path, ["route_name"])


def supplier_summary(history: DataFrame, with_warehouse_id: bool = True) -> DataFrame:
    """Unclamped n, p50, p90 and mean per supplier route (and warehouse code as text).

    Every supplier row with a lead counts: lead of zero or less, nil and self
    routes included, no date window.
    """
    keys = list(ROUTE) + (["warehouse_id"] if with_warehouse_id else [])
    rows = keys_present(_with_lead(history), keys).where(F.col("IsFromSupplier") == 1)
    pct = exact_percentiles(rows, keys, [50, 90], with_count=True, with_mean=True)
    return pct.select(*keys, "n", F.col("pct")[0].alias("p50"), F.col("pct")[1].alias("p90"), "mean")


def supplier_routes_with_metrics(history: DataFrame) -> DataFrame:
    """Every supplier route with its p50 and mean lead over rows of a day or more.

    The measures are computed on their own rows and left-joined onto the set
    of supplier routes, so a route without any such row keeps null measures
    and no route is added or lost. Both sides are aggregates grouped by the
    route, so the join reuses their partitioning and adds no shuffle.
    """
    rows = keys_present(_with_lead(history), ROUTE).where(F.col("IsFromSupplier") == 1)
    routes = rows.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("_rows")).select(*ROUTE)
    measures = exact_percentiles(rows.where(F.col("lead") > 0), ROUTE, [50], with_mean=True)
    joined = routes.join(measures, list(ROUTE), "left")
    return joined.select(*ROUTE, F.col("pct")[0].alias("p50"), "mean")


def week_start(ts: str = "date_receipt") -> Column:
    """Monday of the calendar week of a zone-less timestamp, as a date."""
    day = F.to_date(F.col(ts))
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def route_lead_trend(history: DataFrame, nil_guid: str = NIL_GUID) -> DataFrame:
    """Weekly n, p50 and p90 lead time per supplier route, by receipt week.

    The same rows as the chart (supplier rows of valid routes with a lead of a
    day or more), grouped by route and the Monday of the receipt's week, so a
    supplier that is getting slower shows before the 31-day band moves.
    """
    lead = lead_days("date_orders", "date_receipt")
    rows = history.where(
        (F.col("IsFromSupplier") == 1) & (lead > 0) & F.col("fabricator_guid").isNotNull()
        & F.col("warehouse_guid").isNotNull() & valid_route_condition(nil_guid=nil_guid)
    ).select(*ROUTE, week_start().alias("week_start"), lead.alias("lead"))
    keys = [*ROUTE, "week_start"]
    pct = exact_percentiles(rows, keys, [50, 90], with_count=True)
    return pct.select(*keys, "n", F.col("pct")[0].alias("p50"), F.col("pct")[1].alias("p90"))
