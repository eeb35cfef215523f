"""Daily counts of lead times, from which a band report of any day is summed without reading the history.

The counts of different batches add up, so a new batch of deliveries only
appends its own. The table grows with the days, offers and lead times that
occur, not with the units delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.operators.percentiles import WEIGHT, percentiles_of_distribution
from leadtime.plans.reports import ROUTE_KEYS, band_of_percentiles, band_percents, promised_rows, stacked_grains
from leadtime.schema import DELIVERY_STATS_COLUMNS, LOOKBACK_DAYS

MONTH = "month"


def daily_lead_counts(history: DataFrame) -> DataFrame:
    """(day, route, Offer, lead, weight): units received per day with each lead time."""
    rows = promised_rows(history, "date_receipt").withColumn("day", F.to_date("date_receipt"))
    return rows.groupBy("day", *ROUTE_KEYS, "Offer", "lead").agg(F.count("*").alias(WEIGHT))


def append_counts(counts: DataFrame, path: str) -> None:
    """Add ``counts`` to the table at ``path``, which is partitioned by month."""
    counts.withColumn(MONTH, F.substring(F.col("day").cast("string"), 1, 7)).write.mode("append").partitionBy(MONTH).parquet(path)


def report_from_counts(counts: DataFrame, as_of: dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The band report of ``as_of``, at midnight, from stored daily counts."""
    first = as_of - dt.timedelta(days=lookback_days)
    recent = counts.where(F.col("day") >= F.lit(first))
    if MONTH in counts.columns:
        recent = recent.where(F.col(MONTH) >= f"{first:%Y-%m}")
    keys = [*ROUTE_KEYS, "Offer"]
    found = percentiles_of_distribution(stacked_grains(recent, keys), [*keys, "route_level"], band_percents())
    return band_of_percentiles(found).select(*DELIVERY_STATS_COLUMNS)
