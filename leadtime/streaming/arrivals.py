"""Units arriving per warehouse and week, counted while the feed lands.

Of several landings of a page the earliest counts, so the stream keeps for each
page what its counted landing added. When an earlier landing turns up, the
stream takes the old counts back and adds the new ones. Every batch thus
appends changes to a table, exactly once, and their sums are the current
counts, whatever order the files come in and wherever the batches are cut.

A unit is late if its response landed more than two weeks after the end of the
week it arrived in. Late units have a table of their own. Dates stay text in
Python, as feed dates may lie centuries outside what pandas can hold.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leadtime.functions.timestamps import parse_iso, shift_days
from leadtime.schema import FEED_RECORD_SCHEMA
from leadtime.sources.feed import is_array_of_objects, strip_bom, supply_flag
from leadtime.sources.snapshots import path_exists, write_version
from leadtime.streaming.feed_stream import landed_files, start_append

IN_TIME_DAYS = 14
CHANGES = "run_id long, response_id long, week_start timestamp_ntz, PlacementToId string, IsFromSupplier int, n long, late boolean"
ARRIVALS, LATE = "arrivals", "late_arrivals"


def _units(text: Column, landed_at: Column) -> Column:
    """Monday of the receipt week, warehouse and lateness of every valid record of a good body, as a JSON array."""
    records = F.filter(F.from_json(text, T.ArrayType(FEED_RECORD_SCHEMA)), lambda r: parse_iso(r["date_receipt"]).isNotNull() & (
        r["date_orders"].isNull() | parse_iso(r["date_orders"]).isNotNull()))

    def unit(record: Column) -> Column:
        week = F.trunc(F.to_date(parse_iso(record["date_receipt"])), "week")
        late = landed_at > shift_days(week.cast("timestamp_ntz"), 7 + IN_TIME_DAYS)
        return F.struct(week.cast("string").alias("week"), record["warehouse_guid"].alias("to"), late.alias("late"))

    units = F.transform(records, unit)
    return F.to_json(F.when(is_array_of_objects(text), units).otherwise(F.array()), {"ignoreNullFields": "false"})


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the earliest landing of a page changes in the counts."""
    known = state.get if state.exists else None
    first = known
    for frame in frames:
        for landed_at, response_id, units in zip(frame["landed_at"], frame["response_id"], frame["units"], strict=True):
            first = min(first or (landed_at, response_id, units), (landed_at, response_id, units), key=lambda f: f[:2])
    if known is not None and tuple(first[:2]) == tuple(known[:2]):
        return
    state.update(tuple(first))
    rows = []
    for landing, sign in ((known, -1), (first, 1)):
        if landing is None:
            continue
        _, response_id, units = landing
        for (week, to, late), n in Counter((u["week"], u["to"], u["late"]) for u in json.loads(units)).items():
            rows.append((key[0], response_id, week, to, key[3], sign * n, late))
    if rows:
        yield pd.DataFrame(rows, columns=["run_id", "response_id", "week_start", "PlacementToId", "IsFromSupplier", "n", "late"])


def counted_changes(landed: DataFrame) -> DataFrame:
    """The stream of changes that landed responses make to the counts."""
    flag = supply_flag("supply_type")
    pages = landed.where(flag.isNotNull()).select(
        "run_id", "supply_type", "page", flag.alias("flag"), F.col("landed_at").cast("string").alias("landed_at"), "response_id",
        _units(strip_bom("body"), F.col("landed_at")).alias("units"))
    changes = pages.groupBy("run_id", "supply_type", "page", "flag").applyInPandasWithState(
        _changes, CHANGES.replace("timestamp_ntz", "string"), "landed_at string, response_id long, units string", "append",
        GroupStateTimeout.NoTimeout)
    return changes.withColumn("week_start", F.col("week_start").cast("timestamp_ntz"))


def arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Units in time and late units per week, warehouse and supply type, from all changes so far."""
    path = f"{root}/{ARRIVALS}"
    changes = spark.read.schema(CHANGES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], CHANGES)
    keys = ["week_start", "PlacementToId", "IsFromSupplier"]
    in_time = F.coalesce(F.sum(F.when(~F.col("late"), F.col("n"))), F.lit(0))
    late = F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0))
    return changes.groupBy(*keys).agg(in_time.alias("n"), late.alias("n_late")).where("n + n_late > 0")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Late units by the response that reported them."""
    changes = spark.read.schema(CHANGES).parquet(f"{root}/{ARRIVALS}").where("late")
    keys = [c for c in changes.columns if c not in ("n", "late")]
    return changes.groupBy(*keys).agg(F.sum("n").alias("n")).where("n > 0")


def live_arrivals(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every file that has landed since the last call, and return the current counts.

    ``root`` holds the changes, the late units and the stream's checkpoint; run
    it again with the same ``root`` to continue.
    """
    changes = counted_changes(landed_files(spark, landing, max_files_per_trigger))
    start_append(changes, root, ARRIVALS, f"{root}/checkpoints").awaitTermination()
    if path_exists(spark, f"{root}/{ARRIVALS}"):
        write_version(spark, late_arrivals(spark, root), f"{root}/{LATE}")
    return arrival_counts(spark, root)
