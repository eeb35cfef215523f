"""Pooled bands on held-out deliveries, and band reports from daily counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from leadtime.plans import daily, pooling, reports
from leadtime.sources.tables import history_table


def _loss(bound: float, lead: int, percent: int) -> float:
    return percent / 100 * (lead - bound) if lead > bound else (1 - percent / 100) * (bound - lead)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("as_of", [dt.datetime(2025, 9, 1), dt.datetime(2026, 1, 26)])
def test_thin_offers_are_promised_better(spark, data_root, as_of):
    history = history_table(spark, os.path.join(data_root, "sf0.01")).cache()
    past = history.where(history.date_receipt < as_of)
    plain = {tuple(r[:4]): (r["DaysFrom"], r["DaysTo"]) for r in reports.delivery_stats(past, as_of).collect()}
    found = pooling.pooled_promises(history, as_of).collect()
    pooled = {tuple(r[:4]): (r["DaysFrom"], r["DaysTo"]) for r in found}
    n = {tuple(r[:4]): r["n"] for r in found}
    assert pooled.keys() == plain.keys()
    assert all(1 <= low <= high for low, high in pooled.values())
    coming = history.where((history.date_receipt >= as_of) & (history.date_receipt < as_of + dt.timedelta(days=28)))
    before = after = 0.0
    for row in reports.promised_rows(coming).collect():
        key = next((k for k in (tuple(row[:4]), (*row[:3], "")) if k in n), None)
        if key is not None and n[key] < 10:
            for i, percent in enumerate((50, 90) if row["IsFromSupplier"] else (30, 70)):
                before += _loss(plain[key][i], row["lead"], percent)
                after += _loss(pooled[key][i], row["lead"], percent)
    assert 0 < after < 0.85 * before


def test_busy_keys_keep_their_band(spark, data_root):
    history = history_table(spark, os.path.join(data_root, "sf0.1"))
    as_of = dt.datetime(2026, 1, 26)
    plain = {tuple(r[:4]): r for r in reports.delivery_stats(history.where(history.date_receipt < as_of), as_of).collect()}
    busy = [r for r in pooling.pooled_promises(history, as_of).where("n >= 500").collect()]
    for r in busy:
        assert r["DaysTo"] == pytest.approx(plain[tuple(r[:4])]["DaysTo"], rel=0.1)
        assert r["DaysFrom"] == pytest.approx(plain[tuple(r[:4])]["DaysFrom"], rel=0.1)


def test_daily_counts_give_every_report(spark, data_root, scratch):
    history = history_table(spark, os.path.join(data_root, "odd"))
    # Two batches, as they come in.
    first = history.date_receipt < dt.datetime(2025, 12, 15, 9)
    for batch in (history.where(first), history.where(~first)):
        daily.append_counts(daily.daily_lead_counts(batch), f"{scratch}/counts")
    counts = spark.read.parquet(f"{scratch}/counts")
    for as_of in (dt.date(2024, 3, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 9), dt.date(2030, 1, 1)):
        report = reports.delivery_stats(history, dt.datetime.combine(as_of, dt.time()))
        assert _sorted(daily.report_from_counts(counts, as_of)) == _sorted(report)
