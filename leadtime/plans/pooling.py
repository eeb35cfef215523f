"""Bands for offers with few deliveries, which draw on what comparable deliveries show.

Percentiles of a handful of deliveries say little about the next ones. The band
of a key is therefore drawn towards the long-run percentiles of its route, and
those towards the ones of the whole source, the more so the fewer deliveries
stand behind it. Keys with many deliveries keep their own band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.timestamps import window_start
from leadtime.operators.filters import as_timestamp
from leadtime.operators.percentiles import WEIGHT, lead_distribution, percentiles_of_distribution
from leadtime.plans.reports import ROUTE_KEYS, band_of_percentiles, band_percents, promised_rows, two_grain_distribution
from leadtime.schema import DELIVERY_STATS_COLUMNS, LOOKBACK_DAYS

# Deliveries with which a key's recent band weighs as much as its route's history, and a route's history as its source's.
# On dates before 2026 these gave a pinball loss some 30 % below the plain bands'; half and double of each are within 1 %.
KEY_STRENGTH = 20
ROUTE_STRENGTH = 200


def _drawn(own: Column, pooled: Column, share: Column) -> Column:
    return F.zip_with(own, pooled, lambda a, b: share * a + (1 - share) * b)


def pooled_promises(history: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The keys of the band report of ``as_of`` with pooled bands and ``n``, the deliveries behind each key.

    Only receipts before ``as_of`` count, but all of them. Every percentile is
    an average of percentiles that keep their order, so bands do too.
    """
    moment = as_timestamp(as_of)
    rows = promised_rows(history.where(F.col("date_receipt") < moment), "date_receipt")
    percents = band_percents()
    recent = rows.where(F.col("date_receipt") >= window_start(moment, lookback_days))
    keys = [*ROUTE_KEYS, "Offer", "route_level"]
    own = percentiles_of_distribution(two_grain_distribution(recent, [*ROUTE_KEYS, "Offer"]), keys, percents, name="own", with_count=True)

    by_route = lead_distribution(rows, ROUTE_KEYS)
    routes = percentiles_of_distribution(by_route, ROUTE_KEYS, percents, name="of_route", with_count=True).withColumnRenamed("n", "n_route")
    source = ["PlacementFromId", "IsFromSupplier"]
    by_source = by_route.groupBy(*source, "lead").agg(F.sum(WEIGHT).alias(WEIGHT))
    sources = percentiles_of_distribution(by_source, source, percents, name="of_source")

    known = routes.join(sources, source).withColumn(
        "pooled", _drawn(F.col("of_route"), F.col("of_source"), F.col("n_route") / (F.col("n_route") + ROUTE_STRENGTH)))
    square = F.col("n").cast("double") * F.col("n")
    found = own.join(known.select(*ROUTE_KEYS, "pooled"), list(ROUTE_KEYS)).withColumn(
        "pct", _drawn(F.col("own"), F.col("pooled"), square / (square + KEY_STRENGTH**2)))
    return band_of_percentiles(found, "n").select(*DELIVERY_STATS_COLUMNS, "n")
