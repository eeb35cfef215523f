"""History upkeep: roll-forward, fetch plan, snapshots and refresh."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from conftest import history_rows
from leadtime.sources import snapshots

OLD = ["2021-01-01T12:00:00", "2021-01-07T11:59:59", "2021-01-07T12:00:00", "2021-01-20T18:00:00"]


def _history(spark, receipts):
    return history_rows(spark, [(r, "2020-12-01T00:00:00", "1", "W", "S", "A", "x", 1) for r in receipts])


def _run(spark, shift_weeks):
    return spark.createDataFrame([(dt.datetime(2021, 2, 1), shift_weeks)], "run_date timestamp_ntz, shift_weeks int")


def test_newest_complete_version_counts(spark, scratch):
    store = f"{scratch}/store"
    first = snapshots.write_snapshot(spark, _history(spark, OLD[:1]), store)
    second = snapshots.write_snapshot(spark, _history(spark, OLD[:2]), store, "second")
    assert (first.sequence, second.sequence) == (1, 2)
    assert snapshots.read_history(spark, store).count() == 2
    # A newer version that is still being written, or was given up, has no marker yet.
    _history(spark, OLD).write.parquet(f"{store}/version-0000000003")
    os.remove(f"{store}/version-0000000003/_SUCCESS")
    assert snapshots.read_history(spark, store).count() == 2
    # The newest complete version is not written again under its own label.
    assert snapshots.write_snapshot(spark, _history(spark, OLD), store, "second").path.endswith(second.path.rsplit("/", 1)[1])
    fourth = snapshots.write_snapshot(spark, _history(spark, OLD), store)
    assert fourth.sequence == 4
    assert snapshots.read_history(spark, store).count() == 4
    assert snapshots.read_history(spark, second.path).count() == 2


def test_old_months_are_not_read(spark, scratch):
    rows = _history(spark, ["2020-11-30T23:59:59", "2020-12-31T23:59:59", "2021-01-01T00:00:00", "2021-02-28T00:00:00"])
    snapshots.write_snapshot(spark, rows, f"{scratch}/store")
    recent = snapshots.read_history(spark, f"{scratch}/store", dt.datetime(2020, 12, 31, 23, 59, 59))
    assert recent.count() == 3
    assert recent.columns == rows.columns
    assert all("receipt_month=2020-11" not in name for name in recent.inputFiles()) or "PartitionFilters: [isnotnull(receipt_month" in (
        recent._jdf.queryExecution().executedPlan().toString())


def test_plain_table_reads_as_single_snapshot(spark, scratch):
    _history(spark, OLD).write.parquet(f"{scratch}/plain.parquet")
    assert snapshots.read_history(spark, f"{scratch}/plain.parquet").count() == 4


def test_snapshots_are_written_from_small_splits(spark, small_history, scratch, monkeypatch):
    usual, during = spark.conf.get(snapshots.SPLIT_SIZE), []
    write = snapshots.write_version
    monkeypatch.setattr(snapshots, "write_version", lambda *args: (during.append(spark.conf.get(snapshots.SPLIT_SIZE)), write(*args))[1])
    snapshots.write_snapshot(spark, small_history, f"{scratch}/history")
    assert during == ["32m"]
    assert spark.conf.get(snapshots.SPLIT_SIZE) == usual
