"""How delivery promises change from one publication to the next, and how well they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.operators.percentiles import with_percentiles
from leadtime.plans.replay import Replay, delivery_stats_by_run
from leadtime.plans.reports import ROUTE_KEYS, band_columns, band_percents, promised_rows
from leadtime.schema import DELIVERY_STATS_KEY, LOOKBACK_DAYS

TOLERANCE = 1e-6
PARTITION_ROWS = 100_000
_BAND = "struct<DaysFrom: double, DaysTo: double>"


def delivery_stats_changes(replay: Replay) -> DataFrame:
    """What each published band report changed in the one before it: keys added, removed or with another band.

    Every report row goes to its own run as the new band and to the next
    publication as the old one, so one aggregate compares all of them.
    """
    ids = [step.run_id for step in replay.applied]
    order = replay.spark.createDataFrame(list(zip(ids, [*ids[1:], None], strict=True)), "run_id bigint, next_id bigint")
    band, none = F.struct("DaysFrom", "DaysTo"), F.lit(None).cast(_BAND)
    sides = F.array(
        F.struct(F.col("run_id").alias("run"), band.alias("new"), none.alias("old")),
        F.struct(F.col("next_id").alias("run"), none.alias("new"), band.alias("old")),
    )
    rows = delivery_stats_by_run(replay).join(order, "run_id").select(*DELIVERY_STATS_KEY, F.inline(sides))
    both = rows.where("run IS NOT NULL").groupBy(F.col("run").alias("run_id"), *DELIVERY_STATS_KEY).agg(
        F.max("new").alias("new"), F.max("old").alias("old"))
    moved = (F.abs(F.col("new.DaysFrom") - F.col("old.DaysFrom")) > TOLERANCE) | (
        F.abs(F.col("new.DaysTo") - F.col("old.DaysTo")) > TOLERANCE)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(moved, "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "run_id", *DELIVERY_STATS_KEY, "change", "new.DaysFrom", "new.DaysTo",
        F.col("old.DaysFrom").alias("OldDaysFrom"), F.col("old.DaysTo").alias("OldDaysTo"))


def _monday(day: Column) -> Column:
    return F.trunc(day.cast("date"), "week")


def promise_backtest(history: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per route and week of order: deliveries that came before, within and after the promise of that Monday.

    The promise rests on receipts before that Monday only. An offer without a
    promise of its own takes its route's; deliveries on a route without one are
    unpromised. Repeated rows each count.

    The history is shuffled once, by route, into as many partitions as its rows
    call for, since they multiply there. Only then does each delivery count
    for the Mondays whose window it falls in (``promised``) and for the week of
    its order (``judged``). It keeps its offer only for Mondays on which a
    delivery of that offer is judged, so that all else is summed up per lead.
    """
    week = ["week_start", *ROUTE_KEYS]
    first = F.date_add(_monday(F.col("date_receipt")), 7)
    last = _monday(F.col("date_receipt") + F.make_dt_interval(F.lit(lookback_days)))
    # Offers are only compared here, and their digests take less than half the room.
    rows = promised_rows(history, "date_receipt", "date_orders").select(
        *ROUTE_KEYS, F.unhex(F.sha2("Offer", 256)).alias("Offer"), "lead", first.alias("first"), last.alias("last"),
        _monday(F.col("date_orders")).alias("ordered")).repartition(history.count() // PARTITION_ROWS + 1, *ROUTE_KEYS)
    judged_weeks = F.collect_set("ordered").over(Window.partitionBy(*ROUTE_KEYS, "Offer"))
    mondays = F.when(F.col("first") <= F.col("last"), F.expr("sequence(first, last, interval 7 days)")).otherwise(
        F.array().cast("array<date>"))

    def entry(day: Column, offer: Column, promised: int) -> Column:
        return F.struct(day.alias("week_start"), offer.alias("Offer"), F.lit(promised).alias("promised"), F.lit(1 - promised).alias("judged"))

    promised = F.transform(mondays, lambda day: entry(day, F.when(F.array_contains("weeks", day), F.col("Offer")), 1))
    entries = F.concat(promised, F.array(entry(F.col("ordered"), F.col("Offer"), 0)))
    counts = rows.withColumn("weeks", judged_weeks).select(*ROUTE_KEYS, "lead", F.inline(entries)).groupBy(*week, "Offer", "lead").agg(
        F.sum("promised").alias("promised"), F.sum("judged").alias("judged"))

    percents = band_percents()
    of_offer = with_percentiles(counts, [*week, "Offer"], percents, "lead", "promised", "of_offer")
    of_route = with_percentiles(of_offer, week, percents, "lead", "promised", "of_route")
    pct = F.coalesce(F.when(F.col("Offer").isNotNull(), F.col("of_offer")), F.col("of_route"))
    days_from, days_to = band_columns("pct", percents)
    outcome = (
        F.when(F.col("pct").isNull(), "n_unpromised")
        .when(F.col("lead") < days_from - TOLERANCE, "n_early")
        .when(F.col("lead") > days_to + TOLERANCE, "n_late")
        .otherwise("n_within")
    )
    judged = of_route.where("judged > 0").withColumn("pct", pct).withColumn("outcome", outcome)
    counted = [F.sum(F.when(F.col("outcome") == c, F.col("judged")).otherwise(0)).alias(c)
               for c in ("n_early", "n_within", "n_late", "n_unpromised")]
    found = judged.groupBy(*week).agg(F.sum("judged").alias("n"), *counted)
    return found.withColumn("week_start", F.col("week_start").cast("timestamp_ntz"))
