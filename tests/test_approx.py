"""Approximate percentiles stay within one percent in rank of the exact ones."""

from __future__ import annotations

import os

import numpy as np

from leadtime.operators.percentiles import approx_percentiles
from leadtime.plans import explore, reports
from leadtime.sources.tables import history_table

AS_OF = "2026-03-02 00:00:00"


def _within(value, leads, q):
    lo = np.percentile(leads, max(q - 0.01, 0.0) * 100)
    hi = np.percentile(leads, min(q + 0.01, 1.0) * 100)
    return lo - 1e-9 <= value <= hi + 1e-9


def test_groups_of_every_size(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in enumerate([1, 2, 3, 50, 199, 200, 201, 5000]):
        rows += [(f"g{g}", int(v)) for v in rng.integers(-20, 400, size=n)]
    df = spark.createDataFrame(rows, "g string, lead int")
    got = {r["g"]: r["pct"] for r in approx_percentiles(df, ["g"], [10, 50, 90, 99]).collect()}
    for g, n in enumerate([1, 2, 3, 50, 199, 200, 201, 5000]):
        leads = [v for k, v in rows if k == f"g{g}"]
        for q, value in zip([0.1, 0.5, 0.9, 0.99], got[f"g{g}"]):
            assert _within(value, leads, q), (g, q, value)


def test_approx_reports_keep_the_groups(spark, data_root):
    h = history_table(spark, os.path.join(data_root, "sf0.01"))
    exact = reports.delivery_stats(h, AS_OF)
    approx = reports.approx_delivery_stats(h, AS_OF)
    key = ["PlacementFromId", "PlacementToId", "IsFromSupplier", "Offer"]
    assert approx.select(*key).exceptAll(exact.select(*key)).count() == 0
    assert exact.select(*key).exceptAll(approx.select(*key)).count() == 0
    assert approx.where("DaysFrom > DaysTo").count() == 0
    chart = reports.approx_chart_stats(h, AS_OF)
    assert chart.count() == reports.chart_stats(h, AS_OF).count()
    assert chart.where("p10Dates > lowDates OR lowDates > highDates").count() == 0


def test_approx_deciles_bounds(spark, data_root):
    h = history_table(spark, os.path.join(data_root, "sf0.01"))
    approx = {tuple(r[:4]): r[4:] for r in explore.approx_route_deciles(h).collect()}
    exact = {tuple(r[:4]): r[4:] for r in explore.route_deciles_all(h).collect()}
    assert approx.keys() == exact.keys()
    for k, row in approx.items():
        assert list(row) == sorted(row)
        assert row[-1] == exact[k][-1]
