"""What moves on the routes, and where the history's rows get lost on the way to the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadtime.functions.keys import warehouse_code
from leadtime.functions.timestamps import lead_days
from leadtime.plans.reports import ROUTE_KEYS, promised_rows
from leadtime.schema import NIL_GUID


def goods_in_transit(history: DataFrame) -> DataFrame:
    """Units ordered, received and still on their way, per route and day on which any was ordered or received.

    Every unit is an event on the day it is ordered and one on the day it
    arrives. They are summed per route and day before the running sum, which so
    takes one row for each day of a route, however busy it is.
    """
    units = promised_rows(history, "date_orders", "date_receipt")
    events = F.array(
        F.struct(F.to_date("date_orders").alias("day"), F.lit(1).alias("ordered"), F.lit(0).alias("received")),
        F.struct(F.to_date("date_receipt").alias("day"), F.lit(0).alias("ordered"), F.lit(1).alias("received")),
    )
    daily = units.select(*ROUTE_KEYS, F.inline(events)).groupBy("day", *ROUTE_KEYS).agg(
        F.sum("ordered").alias("ordered"), F.sum("received").alias("received"))
    so_far = Window.partitionBy(*ROUTE_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("in_transit", F.sum(F.col("ordered") - F.col("received")).over(so_far))


def shipments(history: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Receipts of a route that follow each other by less than ``gap_hours``, taken for one shipment.

    Units are counted per route and moment first, so sessions are built from
    one row for each moment at which anything arrived.
    """
    moments = promised_rows(history, "date_receipt").groupBy(*ROUTE_KEYS, "date_receipt").agg(F.count("*").alias("units"))
    session = F.session_window("date_receipt", f"{gap_hours} hours")
    found = moments.groupBy(*ROUTE_KEYS, session.alias("session")).agg(
        F.min("date_receipt").alias("first_receipt"), F.max("date_receipt").alias("last_receipt"), F.sum("units").alias("units"))
    return found.drop("session")


def history_audit(history: DataFrame) -> DataFrame:
    """Per source and issue: how many of its rows the reports lose or split, out of how many, and when.

    One aggregate counts every issue of a source, so the history is read and
    shuffled once; spellings are compared among the sources, not the rows.
    """
    source, destination, flag = F.col("fabricator_guid"), F.col("warehouse_guid"), F.col("IsFromSupplier")
    issues = {
        "no_order_date": F.col("date_orders").isNull(),
        "under_a_day": lead_days("date_orders", "date_receipt") <= 0,
        "no_source": source.isNull(),
        "no_destination": destination.isNull(),
        "nil_source": source == NIL_GUID,
        "self_route": source == destination,
        "unknown_supply_type": flag.isNull() | ~flag.isin(0, 1),
        "no_offer": F.col("item_guid").isNull() | F.col("item_charac_guid").isNull(),
        "bad_warehouse_code": warehouse_code("warehouse_id").isNull(),
    }

    def span(condition):
        receipt = F.when(condition, F.col("date_receipt"))
        return F.struct(F.count_if(condition).alias("n"), F.min(receipt).alias("first_receipt"), F.max(receipt).alias("last_receipt"))

    found = history.groupBy(source.alias("PlacementFromId")).agg(
        F.count("*").alias("total"), span(F.lit(True)).alias("several_spellings"), *(span(c).alias(name) for name, c in issues.items()))
    plain = F.translate(F.trim("PlacementFromId"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spellings = F.count("PlacementFromId").over(Window.partitionBy(plain))
    found = found.withColumn("spellings", spellings)
    names = [*issues, "several_spellings"]
    kept = [F.when((F.col("spellings") > 1) | F.lit(name != "several_spellings"), F.struct(F.lit(name).alias("issue"), f"{name}.*")) for name in names]
    return found.select("PlacementFromId", "total", F.inline(F.array_compact(F.array(*kept)))).where("n > 0").select(
        "PlacementFromId", "issue", "n", "total", "first_receipt", "last_receipt")
