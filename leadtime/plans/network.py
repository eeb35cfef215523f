"""Shortest promises through the network of suppliers and warehouses.

Goods reach a warehouse from a supplier, or come on from another warehouse.
Supplier routes are where paths start, and transfers lengthen them. The search
goes by rounds: round k holds the shortest paths of k transfers that beat all
paths of fewer, and joins only those with the transfers that go on from their
ends. It stops when no path gets shorter, after as many rounds as the longest
useful chain of warehouses has links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-6
# The id column of a warehouse that paths must not touch, where there is one.
CLOSED = "ClosedId"


def route_promises(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Supplier routes and transfer routes (PlacementFromId, PlacementToId, DaysTo) of a band report.

    They are checkpointed, so that no round of a search works the report out again.
    """
    routes = report.where("Offer = ''").checkpoint()
    columns = ("PlacementFromId", "PlacementToId", "DaysTo")
    return routes.where("IsFromSupplier = 1").select(*columns), routes.where("IsFromSupplier = 0").select(*columns)


def reached(starts: DataFrame, transfers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(``keys``, PlacementToId, DaysTo, Transfers, Through): how soon, and over how few transfers, each origin reaches each warehouse.

    ``starts`` has a row for each first step: ``keys`` name the origin. If they
    include ``ClosedId``, no transfer goes to that warehouse. Transfers counts
    those of the shortest path, or of a shorter chain that is at most 1e-6 days
    longer. Through lists the warehouses that a shortest path passes on its way. All lengths are positive, so cycles end by themselves. Each round's
    paths are checkpointed in the shared folder.
    """
    at = [*keys, "PlacementToId"]
    newest = starts.groupBy(*at).agg(F.min("DaysTo").alias("DaysTo")).withColumns(
        {"Transfers": F.lit(0), "Through": F.lit([]).cast("array<string>")}).checkpoint()
    found = newest
    steps = transfers.select(F.col("PlacementFromId").alias("via"), F.col("PlacementToId").alias("to"), F.col("DaysTo").alias("days"))
    while not newest.isEmpty():
        longer = newest.join(steps, F.col("PlacementToId") == F.col("via"))
        if CLOSED in keys:
            longer = longer.where(F.col("to") != F.col(CLOSED))
        longer = longer.groupBy(*keys, F.col("to").alias("PlacementToId"), F.col("Transfers")).agg(
            F.min(F.struct((F.col("DaysTo") + F.col("days")).alias("DaysTo"), F.array_append("Through", F.col("via")).alias("Through")))
            .alias("path")).select(*at, "Transfers", "path.*")
        best = found.groupBy(*at).agg(F.min("DaysTo").alias("best"))
        newest = longer.join(best, at, "left").where("best IS NULL OR DaysTo < best").select(
            *at, "DaysTo", (F.col("Transfers") + 1).alias("Transfers"), "Through").checkpoint()
        found = found.unionByName(newest)
    return found.groupBy(*at).agg(F.array_agg(F.struct("DaysTo", "Transfers", "Through")).alias("paths")).select(
        *at, F.array_min("paths")["DaysTo"].alias("DaysTo"),
        F.array_min(F.transform(F.filter("paths", lambda p: p["DaysTo"] <= F.array_min("paths")["DaysTo"] + TOLERANCE),
                                lambda p: p["Transfers"])).alias("Transfers"),
        F.array_min("paths")["Through"].alias("Through"))


def supply_paths(report: DataFrame) -> DataFrame:
    """The shortest promise from every supplier to every warehouse that it reaches, directly or through others."""
    suppliers, transfers = route_promises(report)
    direct = suppliers.withColumnRenamed("DaysTo", "DirectDaysTo")
    paths = reached(suppliers, transfers, ["PlacementFromId"]).where("PlacementFromId <> PlacementToId")
    return paths.join(direct, ["PlacementFromId", "PlacementToId"], "left").select(
        "PlacementFromId", "PlacementToId", "DaysTo", "Transfers", "DirectDaysTo")


def offer_promises(report: DataFrame) -> DataFrame:
    """The shortest promise for every offer at every warehouse that it reaches, from whichever supplier."""
    offers = report.where("IsFromSupplier = 1 AND Offer <> ''").groupBy("Offer", "PlacementToId").agg(F.min("DaysTo").alias("DaysTo"))
    _, transfers = route_promises(report)
    direct = offers.withColumnRenamed("DaysTo", "DirectDaysTo")
    return reached(offers, transfers, ["Offer"]).join(direct, ["Offer", "PlacementToId"], "left").select(
        "Offer", "PlacementToId", "DaysTo", "Transfers", "DirectDaysTo")


def warehouse_outage(report: DataFrame) -> DataFrame:
    """What closing each forwarding warehouse does to the others: suppliers lost, and goods that come later.

    A closure changes nothing for a pair of supplier and destination whose
    shortest path does not pass the closed warehouse. For the others the new
    path is the best of the supplier's first steps, each followed by the
    shortest way on between warehouses. Those ways are sought once for each
    closure, not for each supplier.
    """
    suppliers, transfers = route_promises(report)
    paths = reached(suppliers, transfers, ["PlacementFromId"]).where("PlacementFromId <> PlacementToId").select(
        "PlacementFromId", "PlacementToId", F.col("DaysTo").alias("usual"), "Through").checkpoint()
    pairs = paths.select("PlacementFromId", "PlacementToId", "usual", F.explode(F.array_distinct("Through")).alias(CLOSED)).where(
        F.col("PlacementToId") != F.col(CLOSED))
    closed = transfers.select(F.col("PlacementFromId").alias(CLOSED)).distinct()
    open_steps = transfers.withColumnRenamed("PlacementFromId", "first").join(
        closed, (F.col("first") != F.col(CLOSED)) & (F.col("PlacementToId") != F.col(CLOSED)))
    onward = reached(open_steps, transfers, [CLOSED, "first"]).select(
        CLOSED, "first", "PlacementToId", F.col("DaysTo").alias("onward"))
    firsts = suppliers.select("PlacementFromId", F.col("PlacementToId").alias("first"), F.col("DaysTo").alias("days"))
    tried = pairs.join(firsts, "PlacementFromId").join(onward, [CLOSED, "first", "PlacementToId"], "left")
    length = F.col("days") + F.when(F.col("first") == F.col("PlacementToId"), 0.0).otherwise(F.col("onward"))
    compared = tried.groupBy(CLOSED, "PlacementFromId", "PlacementToId").agg(
        F.first("usual").alias("usual"), F.min(F.when(F.col("first") != F.col(CLOSED), length)).alias("DaysTo"))
    later = F.when(F.col("DaysTo") > F.col("usual") + TOLERANCE, F.col("DaysTo") - F.col("usual"))
    effects = compared.groupBy(CLOSED, "PlacementToId").agg(
        F.count_if(F.col("DaysTo").isNull()).alias("lost"), F.count(later).alias("slower"), F.avg(later).alias("extra_days"))
    served = paths.groupBy("PlacementToId").agg(F.count("*").alias("suppliers"))
    return effects.where("lost + slower > 0").join(served, "PlacementToId").select(
        CLOSED, "PlacementToId", "suppliers", "lost", "slower", "extra_days")
