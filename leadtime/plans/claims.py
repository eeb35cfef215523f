"""Deliveries that came later than was promised when they were ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.plans.replay import Replay, delivery_stats_by_run
from leadtime.plans.reports import ROUTE_KEYS, promised_rows
from leadtime.schema import HISTORY_COLUMNS

TOLERANCE = 1e-6


def publication_starts(replay: Replay, runs: DataFrame) -> list[tuple]:
    """(started_at, run_id) of every run that published, in order; of equal starts only the higher run_id."""
    published = {s.run_id for s in replay.applied}
    starts = {r["started_at"]: r["run_id"] for r in runs.orderBy("started_at", "run_id").collect() if r["run_id"] in published}
    return list(starts.items())


def late_delivery_claims(replay: Replay, runs: DataFrame) -> DataFrame:
    """Every delivery of the replayed feed that came after the promise in force at its order.

    The publication in force is the last one started by then. There is one a
    week, so their starts are a short list that every row is compared with.
    Units that several runs deliver count once. An offer without a promise of
    its own takes its route's; orders before the first publication, or without
    any promise, can't be late.
    """
    spark = replay.spark
    starts = publication_starts(replay, runs)
    delivery = ["date_orders", "date_receipt", *ROUTE_KEYS, "Offer"]
    new_runs = spark.createDataFrame([(run,) for _, run in starts] or [(None,)], "run_id bigint")
    applied = spark.createDataFrame([(s.run_id,) for s in replay.applied], "run_id bigint") if replay.applied else new_runs
    records = replay.feed.records.join(applied, "run_id", "left_semi").select("run_id", *HISTORY_COLUMNS)
    units = promised_rows(records, "date_orders", "date_receipt", "run_id").groupBy("run_id", *delivery, "lead").agg(F.count("*").alias("units"))
    units = units.groupBy(*delivery, "lead").agg(F.max("units").alias("units"))

    known = F.array(*(F.struct(F.lit(at).cast("timestamp_ntz").alias("at"), F.lit(run).cast("bigint").alias("run_id")) for at, run in starts))
    known = known.cast("array<struct<at: timestamp_ntz, run_id: bigint>>")
    in_force = F.try_element_at(F.filter(known, lambda p: p["at"] <= F.col("date_orders")), F.lit(-1))["run_id"]
    ordered = units.withColumn("run_id", in_force).where("run_id IS NOT NULL")

    promises = delivery_stats_by_run(replay).select("run_id", *ROUTE_KEYS, "Offer", "DaysTo")
    routes = promises.where("Offer = ''").drop("Offer").withColumnRenamed("DaysTo", "of_route")
    offers = promises.where("Offer <> ''").withColumnRenamed("DaysTo", "of_offer")
    judged = ordered.join(offers, ["run_id", *ROUTE_KEYS, "Offer"], "left").join(routes, ["run_id", *ROUTE_KEYS], "left")
    judged = judged.withColumn("DaysTo", F.coalesce("of_offer", "of_route")).where(F.col("lead") > F.col("DaysTo") + TOLERANCE)
    return judged.select(*delivery, "units", "run_id", F.col("lead").cast("int").alias("lead"), "DaysTo",
                         (F.col("lead") - F.col("DaysTo")).alias("days_late"))
