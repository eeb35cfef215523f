"""Row filters of the lead-time reports.

Each filter is a plain ``where`` on stored columns or on the lead time, so
Catalyst pushes the parts on stored columns into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.timestamps import lead_days, window_start
from leadtime.schema import LOOKBACK_DAYS, NIL_GUID


def as_timestamp(value: dt.datetime | str | Column) -> Column:
    """A zone-less timestamp literal from a datetime or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def with_lead(df: DataFrame, name: str = "lead") -> DataFrame:
    """Add the lead time in whole days (elapsed time floored)."""
    return df.withColumn(name, lead_days("date_orders", "date_receipt"))


def positive_lead(df: DataFrame) -> DataFrame:
    """Keep deliveries that took at least one whole day; adds ``lead``."""
    out = df if "lead" in df.columns else with_lead(df)
    return out.where(F.col("lead") > 0)


def recent(df: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Keep receipts on or after ``as_of - lookback_days``; no upper bound."""
    return df.where(F.col("date_receipt") >= window_start(as_timestamp(as_of), lookback_days))


def supply_type(df: DataFrame, flag: int = 1) -> DataFrame:
    """Keep supplier deliveries (flag 1) or warehouse transfers (flag 0)."""
    return df.where(F.col("IsFromSupplier") == F.lit(flag))


def valid_route_condition(
    source: str = "fabricator_guid", destination: str = "warehouse_guid", nil_guid: str = NIL_GUID
) -> Column:
    """Source is not the nil GUID and differs from the destination, as exact text.

    A null on either side counts as different, so such rows pass.
    """
    src, dst = F.col(source), F.col(destination)
    return F.coalesce(src != F.lit(nil_guid), F.lit(True)) & F.coalesce(src != dst, F.lit(True))


def valid_routes(df: DataFrame, nil_guid: str = NIL_GUID) -> DataFrame:
    """Drop rows whose source is the nil GUID or equals the destination."""
    return df.where(valid_route_condition(nil_guid=nil_guid))


def route(df: DataFrame, source: str, destination: str) -> DataFrame:
    """Rows of one route, matched exactly as text."""
    return df.where((F.col("fabricator_guid") == F.lit(source)) & (F.col("warehouse_guid") == F.lit(destination)))


def keys_present(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)
