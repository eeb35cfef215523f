"""Jobs over a folder of tables: their defaults, and what they write beside their result."""

from __future__ import annotations

import json
import os

import pytest

from leadtime import jobs
from leadtime.sources.tables import history_table


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stored_histories_and_reports_read_back(spark, folder):
    history = _sorted(history_table(spark, folder))
    assert _sorted(jobs.scan_history(spark, folder)) == history
    assert _sorted(jobs.sink_history(spark, folder)) == history
    assert _sorted(jobs.sink_json_records(spark, folder)) == _sorted(jobs.delivery_stats(spark, folder))
    split = jobs.sink_json_split(spark, folder)
    assert _sorted(split.drop("idx")) == _sorted(jobs.chart_stats(spark, folder))
    assert sorted(r["idx"] for r in split.collect()) == list(range(split.count()))
    assert _sorted(jobs.sink_csv(spark, folder)) == _sorted(jobs.route_deciles(spark, folder))


def test_request_bodies_name_the_periods(spark, folder):
    plan = {r["supply_type"]: r for r in jobs.fetch_plan(spark, folder).collect()}
    for r in jobs.request_json(spark, folder).collect():
        row = plan[r["supply_type"]]
        assert list(json.loads(r["body"]).values()) == [row["period_start_text"], row["period_end_text"], r["supply_type"]]


def test_outbox_has_every_enabled_route(spark, folder):
    entries = {r["route_id"]: r for r in jobs.publish_outbox(spark, folder).collect()}
    routes = spark.read.parquet(f"{folder}/publish_routes.parquet").where("enabled").collect()
    assert set(entries) == {r["route_id"] for r in routes}
    sizes = {"delivery_stats": jobs.delivery_stats(spark, folder).count(), "chart_stats": jobs.chart_stats(spark, folder).count()}
    assert all(e["n_records"] == len(json.loads(e["body"])) == sizes[e["report"]] for e in entries.values())


def test_replayed_runs_agree_with_each_other(spark, folder):
    steps = jobs.replay_history_runs(spark, folder).collect()
    plans = jobs.fetch_plan_by_run(spark, folder).collect()
    assert {r["run_id"] for r in steps} == {r["run_id"] for r in plans}
    assert len(plans) == 2 * len(steps)
    assert all(r["rows_after"] == r["rows_before"] - r["rows_evicted"] + r["rows_added"] for r in steps)
    lost = {r["run_id"] for r in jobs.feed_refetch_plan(spark, folder).collect()}
    assert lost <= {r["run_id"] for r in steps if not r["is_new"]}


def test_feed_table_grows_with_every_call(spark, folder, scratch):
    first = jobs.feed_ingest(spark, folder, f"{scratch}/feed").count()
    jobs.feed_ingest(spark, folder, f"{scratch}/feed")
    assert spark.read.parquet(f"{scratch}/feed/records").count() == 2 * first
    assert spark.read.parquet(f"{scratch}/feed/quarantine").count() == 2 * jobs.feed_quarantine(spark, folder).count()
