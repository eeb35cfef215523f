"""Streaming feed ingestion and the incremental refresh survive restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from leadtime.schema import FEED_RESPONSE_SCHEMA, SUPPLIER_LABEL
from leadtime.sources.feed import parse_feed
from leadtime.sources.tables import feed_responses_table
from leadtime.streaming import arrivals


def _landing(spark, folder: str) -> str:
    """The feed responses as a fresh folder of landed files, in no order."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    _land(feed_responses_table(spark, folder), path, 12)
    return path


def _land(responses, path: str, files: int = 1) -> None:
    responses.repartition(files, "response_id").write.mode("append").parquet(path)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _data_files(root: str) -> set[str]:
    return {os.path.join(d, f) for d, _, files in os.walk(root) for f in files if "/checkpoints/" not in d}


def _arrivals(spark, responses) -> list:
    """The counts that all responses together give."""
    parsed = parse_feed(responses)
    landed = responses.select("response_id", "landed_at")
    week = F.trunc(F.to_date("date_receipt"), "week").cast("timestamp_ntz")
    late = F.col("landed_at") > F.col("week_start") + F.expr("INTERVAL 21 DAYS")
    rows = parsed.records.join(landed, "response_id").withColumn("week_start", week).groupBy(
        "week_start", F.col("warehouse_guid").alias("PlacementToId"), "IsFromSupplier")
    return _sorted(rows.agg(F.count_if(~late).alias("n"), F.count_if(late).alias("n_late")))


def test_live_arrivals_equal_the_whole_feed(spark, folder):
    responses = feed_responses_table(spark, folder)
    landing, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/x" for _ in range(2))
    early = F.col("response_id") % 3 == 0
    _land(responses.where(early), landing, 3)
    assert _sorted(arrivals.live_arrivals(spark, landing, root, 1)) == _arrivals(spark, responses.where(early))
    # The rest lands later; some of it is older than what was counted.
    _land(responses.where(~early), landing, 4)
    assert _sorted(arrivals.live_arrivals(spark, landing, root, 2)) == _arrivals(spark, responses)
    assert _sorted(arrivals.live_arrivals(spark, landing, root)) == _arrivals(spark, responses)
    late = arrivals.late_arrivals(spark, root)
    assert late.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] == sum(r[-1] for r in _arrivals(spark, responses))


def test_an_earlier_landing_takes_counts_back(spark):
    def landed(response_id, at, receipts):
        # Made-up responses of one page; the last receipt date is impossible.
        body = json.dumps([{"date_receipt": r, "warehouse_guid": "W"} for r in receipts])
        return response_id, 1, SUPPLIER_LABEL, 0, dt.datetime.fromisoformat(at), body

    landing, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/x" for _ in range(2))
    monday = dt.datetime(2026, 1, 5)
    rows = [landed(2, "2026-01-26T00:00:01", ["2026-01-05T00:00:00", "2026-01-11T23:59:59", "2026-02-30T00:00:00"]),
            landed(1, "2026-01-26T00:00:00", ["2026-01-05T00:00:00"])]
    for row, expected in zip(rows, [(monday, "W", 1, 0, 2), (monday, "W", 1, 1, 0)], strict=True):
        _land(spark.createDataFrame([row], FEED_RESPONSE_SCHEMA), landing)
        assert [tuple(r) for r in arrivals.live_arrivals(spark, landing, root).collect()] == [expected]


def test_live_arrivals_take_dates_of_any_century(spark):
    # Made-up response: valid dates at both ends of the calendar.
    body = json.dumps([{"date_receipt": f"{day}T00:00:00", "warehouse_guid": "W"} for day in ("0001-01-03", "9999-12-31")])
    landing, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/x" for _ in range(2))
    _land(spark.createDataFrame([(1, 1, SUPPLIER_LABEL, 0, dt.datetime(2026, 1, 5), body)], FEED_RESPONSE_SCHEMA), landing)
    assert _sorted(arrivals.live_arrivals(spark, landing, root)) == [
        (dt.datetime(1, 1, 1), "W", 1, 0, 1), (dt.datetime(9999, 12, 27), "W", 1, 1, 0)]
