"""Changes between publications, the promise backtest and a first load, against row-by-row versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

from conftest import history_rows

from leadtime import jobs
from leadtime.plans import promises, reports

KEY = ("PlacementFromId", "PlacementToId", "IsFromSupplier", "Offer")


def test_backtest_judges_by_earlier_receipts_only(spark, small_history):
    # Made-up orders of the week from 2021-01-18 beside the shared ones.
    more = [("2021-01-23T00:00:00", "2021-01-18T00:00:00", "1", "WH-1", "SUP-A", "A", "x", 1),
            ("2021-03-23T00:00:00", "2021-01-24T23:00:00", "1", "WH-1", "SUP-A", "NEW", None, 1),
            ("2021-01-20T00:00:00", "2021-01-19T00:00:00", "1", "WH-1", "SUP-Z", "A", "x", 1)]
    history = small_history.union(history_rows(spark, more))
    expected: dict = defaultdict(Counter)
    rows = reports.promised_rows(history, "date_orders", "date_receipt").collect()
    for monday in {(r["date_orders"] - dt.timedelta(days=r["date_orders"].weekday())).date() for r in rows}:
        at = dt.datetime.combine(monday, dt.time())
        known = history.where(history.date_receipt < at)
        bands = {tuple(b[k] for k in KEY): b for b in reports.delivery_stats(known, at).collect()}
        for r in rows:
            if at <= r["date_orders"] < at + dt.timedelta(days=7):
                route = tuple(r[k] for k in KEY[:3])
                band = bands.get((*route, r["Offer"])) or bands.get((*route, ""))
                kind = ("n_unpromised" if band is None else "n_early" if r["lead"] < band["DaysFrom"]
                        else "n_late" if r["lead"] > band["DaysTo"] else "n_within")
                expected[(at, *route)].update([kind, "n"])
    found = {tuple(r)[:4]: Counter({k: v for k, v in r.asDict().items() if k[0] == "n" and v})
             for r in promises.promise_backtest(history).collect()}
    assert found == dict(expected)
    assert {k for c in found.values() for k in c} >= {"n_unpromised", "n_late"}


def test_first_load(spark, data_root):
    rows = jobs.first_load(spark, os.path.join(data_root, "sf0.001")).collect()
    before, loaded = 0, False
    for r in rows:
        assert r["rows_before"] == before
        assert r["rows_after"] == before - r["rows_evicted"] + r["rows_added"]
        assert loaded or r["period_start"] == dt.datetime(2026, 2, 22)
        before, loaded = r["rows_after"], loaded or r["is_new"]
    assert loaded and before


def test_backtest_shuffles_the_history_once(small_history):
    plan = promises.promise_backtest(small_history)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
