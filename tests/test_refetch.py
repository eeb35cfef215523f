"""Runs to fetch again, receipts delivered twice, and one supplier's extract, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from conftest import history_rows

from leadtime.plans import explore, refetch
from leadtime.schema import FEED_FIELDS, FEED_RESPONSE_SCHEMA, SUPPLIER_LABEL, TRANSFER_LABEL
from leadtime.sources.feed import parse_feed

T0 = dt.datetime(2026, 3, 2)


def _body(*receipts: str) -> str:
    return json.dumps([dict.fromkeys(FEED_FIELDS, "7") | {"date_receipt": r, "date_orders": None} for r in receipts])


def _tables(spark):
    one, two = "2026-03-01T10:00:00", "2026-03-01T11:00:00"
    landed = [
        (1, 10, SUPPLIER_LABEL, 0, T0, _body(one, one, two)),
        (2, 11, SUPPLIER_LABEL, 0, T0, _body(one)),
        (3, 12, SUPPLIER_LABEL, 0, T0, _body(one, two)),
        (4, 12, SUPPLIER_LABEL, 2, T0, "<html>\n</html>"),
        (5, 12, SUPPLIER_LABEL, 2, T0 + dt.timedelta(hours=1), _body(two)),  # a later landing repairs nothing
        (6, 13, TRANSFER_LABEL, 1, T0, "[]"),
    ]
    runs = [(run, T0 + dt.timedelta(weeks=i), 0, T0) for i, run in enumerate((10, 11, 12, 13))]
    return (spark.createDataFrame(landed, FEED_RESPONSE_SCHEMA),
            spark.createDataFrame(runs, "run_id long, run_date timestamp_ntz, shift_weeks int, started_at timestamp_ntz"))


def test_resent_receipts(spark):
    responses, runs = _tables(spark)
    (found,) = refetch.resent_receipts(parse_feed(responses), runs).collect()
    assert found["date_receipt"] == dt.datetime(2026, 3, 1, 10)
    assert (found["run_ids"], found["copies"], found["surplus"]) == ([10, 11], 3, 1)


def test_supplier_extract(spark):
    history = history_rows(spark, [
        ("2026-03-01T10:00:00", "2026-03-01T12:00:00", "1", None, "S", "A", "", 1),
        ("2026-03-01T10:00:00", None, "1", "S", "S", "A", None, 1),
        ("2026-03-01T10:00:00", None, "1", "W", "s", "A", "x", 1),
        ("2026-03-01T10:00:00", None, "1", "W", "S", "A", "x", 0),
    ])
    found = explore.supplier_extract(history, spark.createDataFrame([("S",)], "fabricator_guid string")).collect()
    assert sorted((r["OFFER_ID"] or "", r["delivery"], r["difference"]) for r in found) == [
        ("", None, None), ("A#", -1, dt.timedelta(hours=-2))]
