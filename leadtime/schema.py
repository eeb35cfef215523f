"""Declared schemas and fixed values of the lead-time data model.

Every reader in the package applies these schemas instead of inferring them,
so a history, a feed batch and a CSV export all arrive with the same column
order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The all-zero GUID the source system uses for "no warehouse / no supplier".
NIL_GUID = "00000000-0000-0000-0000-000000000000"

# Supply-type labels of the feed request, and the IsFromSupplier flag each one
# carries: deliveries from suppliers, and transfers from free stock.
SUPPLIER_LABEL = "От поставщиков"
TRANSFER_LABEL = "Со свободных остатков"
SUPPLY_TYPES = ((SUPPLIER_LABEL, 1), (TRANSFER_LABEL, 0))

# Keys of the feed request body: period start, period end, supply type.
REQUEST_KEYS = ("НачалоПериода", "КонецПериода", "ВидПоставкиТоваров")

# Lookback of the band report, in days.
LOOKBACK_DAYS = 31

# Percentile bands (low, high) per IsFromSupplier flag, in percent.
SUPPLIER_BAND = (50, 90)
TRANSFER_BAND = (30, 70)

DECILES = (10, 20, 30, 40, 50, 60, 70, 80, 90, 100)

# The ten fields of a feed record, in history order.
FEED_FIELDS = (
    "date_receipt",
    "date_orders",
    "warehouse_id",
    "warehouse_guid",
    "fabricator_id",
    "fabricator_guid",
    "item_id",
    "item_guid",
    "item_charac_id",
    "item_charac_guid",
)

HISTORY_COLUMNS = FEED_FIELDS + ("IsFromSupplier",)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("date_receipt", T.TimestampNTZType()),
        T.StructField("date_orders", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in FEED_FIELDS[2:]]
    + [T.StructField("IsFromSupplier", T.IntegerType())]
)

# A feed record as text: every field a string, dates included.
FEED_RECORD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in FEED_FIELDS])

FEED_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("supply_type", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

REFRESH_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_date", T.TimestampNTZType()),
        T.StructField("shift_weeks", T.IntegerType()),
        T.StructField("started_at", T.TimestampNTZType()),
    ]
)

DELIVERY_STATS_COLUMNS = (
    "PlacementFromId",
    "PlacementToId",
    "IsFromSupplier",
    "Offer",
    "DaysTo",
    "DaysFrom",
)
DELIVERY_STATS_KEY = ("PlacementFromId", "PlacementToId", "IsFromSupplier", "Offer")

CHART_STATS_COLUMNS = (
    "guid_manufactorer",
    "warehouseOuterId",
    "warehouse_id",
    "p10Dates",
    "highDates",
    "lowDates",
    "date",
    "isArrivalOnly",
)
CHART_STATS_KEY = ("guid_manufactorer", "warehouseOuterId", "warehouse_id")

DECILE_KEY = ("warehouse_id", "warehouse_guid", "fabricator_guid", "IsFromSupplier")


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
