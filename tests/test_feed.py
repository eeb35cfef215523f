"""Feed validation and parsing on made-up responses."""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from leadtime.schema import FEED_RESPONSE_SCHEMA, SUPPLIER_LABEL, TRANSFER_LABEL
from leadtime.sources.feed import is_array_of_objects, parse_feed, read_feed_files, record_date_texts

T0 = dt.datetime(2026, 3, 2, 0, 10)


def _rec(receipt="2026-02-27T06:15:00", order="2026-02-01T21:51:40", **extra):
    rec = {"date_receipt": receipt, "date_orders": order, "warehouse_id": "033", "warehouse_guid": "W",
           "fabricator_id": "7", "fabricator_guid": "S", "item_id": "42", "item_guid": "A",
           "item_charac_id": "1", "item_charac_guid": "x"}
    rec.update(extra)
    return rec


def _responses(spark):
    # Made-up landed responses covering every rejection rule.
    good = json.dumps([_rec(), _rec(order=None), _rec(warehouse_id=7)], ensure_ascii=False)
    missing_key = json.dumps([{k: v for k, v in _rec().items() if k != "item_charac_guid"}])
    bad_dates = json.dumps([_rec(receipt="2026-02-30T00:00:00"), _rec(order="2026-02-01 21:51:40"), _rec(order=""),
                            _rec(receipt=None), _rec()])
    rows = [
        (1, 10, SUPPLIER_LABEL, 0, T0, good),
        (2, 10, SUPPLIER_LABEL, 0, T0 + dt.timedelta(minutes=5), good),  # same page landed again later
        (3, 10, SUPPLIER_LABEL, 1, T0, "﻿" + missing_key),
        (4, 10, TRANSFER_LABEL, 0, T0, "<html><body>503</body></html>"),
        (5, 10, "  от поставщиков ", 0, T0, good),
        (6, 10, TRANSFER_LABEL, 1, T0, "[]"),
        (7, 11, SUPPLIER_LABEL, 0, T0, bad_dates),
        (8, 11, SUPPLIER_LABEL, 1, T0, ""),
        (9, 11, SUPPLIER_LABEL, 2, T0, good[:40]),
        (10, 11, SUPPLIER_LABEL, 3, T0, '{"date_receipt": "2026-02-27T06:15:00"}'),
        (11, 11, SUPPLIER_LABEL, 4, T0, "[1, 2]"),
        (12, 11, TRANSFER_LABEL, 0, T0, "[null]"),
        (14, 12, TRANSFER_LABEL, 0, T0, good),
        (13, 12, TRANSFER_LABEL, 0, T0, good),  # same landing time: the lower response_id counts
    ]
    return spark.createDataFrame(rows, FEED_RESPONSE_SCHEMA)


def test_quarantine_reasons(spark):
    q = {(r["response_id"], r["record_index"]): r["reason"] for r in parse_feed(_responses(spark)).quarantine.collect()}
    assert q == {
        (2, None): "duplicate_landing",
        (4, None): "not_json_array",
        (5, None): "unknown_supply_type",
        (7, 0): "bad_date_receipt",
        (7, 1): "bad_date_orders",
        (7, 2): "bad_date_orders",
        (7, 3): "bad_date_receipt",
        (8, None): "not_json_array",
        (9, None): "not_json_array",
        (10, None): "not_json_array",
        (11, None): "not_json_array",
        (12, None): "not_json_array",
        (14, None): "duplicate_landing",
    }


def test_records(spark):
    recs = parse_feed(_responses(spark)).records.collect()
    by_response = {}
    for r in recs:
        by_response.setdefault(r["response_id"], []).append(r)
    assert sorted(by_response) == [1, 3, 7, 13]
    assert [r["warehouse_id"] for r in by_response[1]] == ["033", "033", "7"]
    assert [r["date_orders"] for r in by_response[1]][1] is None
    assert by_response[3][0]["item_charac_guid"] is None
    assert all(r["IsFromSupplier"] == 1 for r in by_response[1])
    assert all(r["IsFromSupplier"] == 0 for r in by_response[13])
    assert len(by_response[7]) == 1


def test_run_status(spark):
    status = {r["run_id"]: r["is_new"] for r in parse_feed(_responses(spark)).run_status().collect()}
    assert status == {10: False, 11: False, 12: True}


def test_date_texts(spark):
    rows = {(r["response_id"], r["record_index"]): r for r in record_date_texts(_responses(spark)).collect()}
    assert rows[(7, 0)]["date_receipt_text"] == "2026-02-30T00:00:00" and rows[(7, 0)]["date_receipt"] is None
    assert rows[(7, 2)]["date_orders_text"] == "" and rows[(7, 2)]["date_orders"] is None
    assert rows[(1, 1)]["date_orders_text"] is None
    assert rows[(1, 0)]["date_receipt"] == dt.datetime(2026, 2, 27, 6, 15)
    assert (4, 0) not in rows and (5, 0) in rows


def test_feed_files(spark, scratch):
    landing = f"{scratch}/landing"
    _responses(spark).select("response_id", "body").write.partitionBy("response_id").text(landing)
    scan = read_feed_files(spark, landing)
    rejected = sorted(r["response_id"] for r in scan.rejected.collect())
    assert rejected == [4, 8, 9, 10, 11, 12]
    counts = {}
    for r in scan.records.collect():
        counts[r["response_id"]] = counts.get(r["response_id"], 0) + 1
    assert counts == {1: 3, 2: 3, 3: 1, 5: 3, 7: 5, 13: 3, 14: 3}
    assert scan.records.where("response_id = 1 AND warehouse_id = '7'").count() == 1


def test_feed_coverage(spark):
    from leadtime.sources.feed import feed_coverage

    got = {(r["run_id"], r["supply_type"]): tuple(r)[2:] for r in feed_coverage(parse_feed(_responses(spark))).collect()}
    # pages, responses, duplicates, unknown_label, rejected_bodies, records_kept, records_quarantined
    assert got == {
        (10, SUPPLIER_LABEL): (2, 3, 1, 0, 0, 4, 0),
        (10, TRANSFER_LABEL): (2, 2, 0, 0, 1, 0, 0),
        (10, "  от поставщиков "): (1, 1, 0, 1, 0, 0, 0),
        (11, SUPPLIER_LABEL): (5, 5, 0, 0, 4, 1, 4),
        (11, TRANSFER_LABEL): (1, 1, 0, 0, 1, 0, 0),
        (12, TRANSFER_LABEL): (1, 2, 1, 0, 0, 3, 0),
    }


def test_only_one_strict_array_of_objects_counts(spark):
    # Made-up bodies, deliberately malformed but for the first four.
    good = ["[]", " [{}]\n", '[{"a": 1}, {"a": "x"}]', '[{"a": null}]']
    bad = ['[{"a":1}][{"a":2}]', '[{"a":1}] junk ]', "[{'a':1}]", '["{x"]', '[{"a":1}],[{"a":2}]', "[null]", "[1]", "{}", ""]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = {r["t"]: r["ok"] for r in rows.select("t", is_array_of_objects(rows.t).alias("ok")).collect()}
    assert found == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_checking_a_body_takes_about_as_long_as_parsing_it(spark):
    record = '{"item_id":"' + "x" * 80 + '"},'
    bodies = spark.range(2000).select(F.concat(F.lit(" [" + record * 200), F.lit("{}]\n")).alias("body")).repartition(8).cache()
    bodies.count()

    def seconds(check):
        times = []
        for _ in range(3):
            start = time.perf_counter()
            assert bodies.where(check).count() == 2000
            times.append(time.perf_counter() - start)
        return min(times)

    parsed = seconds(F.try_parse_json("body").isNotNull())
    assert seconds(is_array_of_objects(F.col("body"))) < 8 * parsed + 0.5
