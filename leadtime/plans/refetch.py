"""What weekly runs lost or delivered twice, and what to request again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.plans.replay import Replay, fetch_plans
from leadtime.schema import HISTORY_COLUMNS
from leadtime.sources.feed import FeedParse


def refetch_plan(replay: Replay) -> DataFrame:
    """The fetch plan of every run that a rejected body cost its data, with ``missing_pages``.

    Such a run applied neither supply type, so both are requested again, for
    the period it asked for. ``missing_pages`` lists the pages up to the last
    one landed that have no accepted body; it is null if none landed at all.
    """
    landed = replay.feed.responses.where(F.col("IsFromSupplier").isNotNull())
    lost = landed.where(F.col("reason") == "not_json_array").select("run_id").distinct()
    pages = landed.groupBy("run_id", "supply_type").agg(
        F.max("page").alias("last"), F.collect_set(F.when(F.col("reason").isNull(), F.col("page"))).alias("good"))
    missing = F.array_except(F.sequence(F.lit(0), "last"), "good").cast("array<int>")
    pages = pages.select("run_id", "supply_type", missing.alias("missing_pages"))
    return fetch_plans(replay).join(lost, "run_id", "left_semi").join(pages, ["run_id", "supply_type"], "left").select(
        "run_id", "supply_type", "IsFromSupplier", "period_start", "period_end", "period_start_text", "period_end_text",
        "missing_pages")


def resent_receipts(feed: FeedParse, runs: DataFrame) -> DataFrame:
    """Records that two or more of ``runs`` delivered alike in every history column.

    Adds ``run_ids``, ``copies`` (the record's count over all runs) and
    ``surplus`` (copies beyond the most that one run holds). Only runs with
    new data count, since no other reached the history; equal records within
    one run are separate units.
    """
    applied = feed.run_status().where("is_new").join(runs, "run_id", "left_semi").select("run_id")
    per_run = feed.records.join(applied, "run_id", "left_semi").groupBy(*HISTORY_COLUMNS, "run_id").agg(
        F.count("*").alias("n"))
    found = per_run.groupBy(*HISTORY_COLUMNS).agg(
        F.sort_array(F.collect_set("run_id")).alias("run_ids"), F.sum("n").alias("copies"),
        (F.sum("n") - F.max("n")).alias("surplus"))
    return found.where(F.size("run_ids") > 1)
