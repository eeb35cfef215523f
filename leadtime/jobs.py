"""Jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``receipt_history.parquet``, ``feed_responses.parquet``, ...) and returns the
job's result as a DataFrame. Parameters beyond the folder are keywords with
the service's defaults. Jobs that write (snapshots, reports, outbox, stream
checkpoints) write below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.functions.keys import offer_key as offer_key_expr
from leadtime.functions.keys import warehouse_code
from leadtime.functions.timestamps import (
    day_span as day_span_expr,
)
from leadtime.functions.timestamps import (
    epoch_millis as epoch_millis_expr,
)
from leadtime.functions.timestamps import (
    format_period,
    lead_days,
    midnight,
    parse_period,
    shift_days,
    shift_weeks,
)
from leadtime.operators import aggregates, filters, ordering
from leadtime.plans import explore, reports
from leadtime.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, LOOKBACK_DAYS
from leadtime.plans import history as history_plans
from leadtime.plans import breaks, claims, daily, flows, network, pooling, promises, publish, refetch, replay
from leadtime.schema import CHART_STATS_KEY, DELIVERY_STATS_KEY, table_path
from leadtime.sources import csv_history, feed, sinks, snapshots
from leadtime.sources.storage import run_folder
from leadtime.sources.tables import feed_responses_table, history_table, refresh_runs_table, table

# as_of of the first weekly run of the service (Monday 2026-03-02, midnight);
# pass as_of for any other run.
DEFAULT_AS_OF = "2026-03-02 00:00:00"

# The watched route that analysts open first.
DEFAULT_ROUTE_NAME = "центр → склад 2"

# The watched route of the supplier whose deliveries analysts extract first.
DEFAULT_SUPPLIER_ROUTE = "основной поставщик → центр"

# Zone of the second chart consumer, next to UTC.
CHART_ZONE = "Asia/Yekaterinburg"


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return history_table(spark, folder)


# -- published reports -------------------------------------------------------


def _written(report: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
    """The rows of ``report``, computed once and stored; a JSON array file, sorted by ``key``, lies beside them."""
    spark = report.sparkSession
    base = run_folder(spark, name)
    report.write.parquet(f"{base}/rows")
    rows = spark.read.schema(report.schema).parquet(f"{base}/rows")
    sinks.write_json_array(rows, f"{base}/json", key)
    return rows


def delivery_stats(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                   lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The band report, also written as one JSON array file."""
    report = reports.delivery_stats(_history(spark, folder), as_of, lookback_days)
    return _written(report, "delivery_stats", DELIVERY_STATS_KEY)


def chart_stats(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, zone: str = "UTC") -> DataFrame:
    """The chart report, also written as one JSON array file."""
    return _written(reports.chart_stats(_history(spark, folder), as_of, zone), "chart_stats", CHART_STATS_KEY)


def approx_delivery_stats(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.approx_delivery_stats(_history(spark, folder), as_of)


def approx_chart_stats(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, zone: str = "UTC") -> DataFrame:
    return reports.approx_chart_stats(_history(spark, folder), as_of, zone)


# -- route aggregates --------------------------------------------------------


def agg_percentile(spark: SparkSession, folder: str, p: float = 50) -> DataFrame:
    return explore.route_percentile(_history(spark, folder), p)


def agg_mean(spark: SparkSession, folder: str) -> DataFrame:
    return explore.route_mean(_history(spark, folder))


def agg_band_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return explore.band_by_type(_history(spark, folder))


def agg_two_grains(spark: SparkSession, folder: str) -> DataFrame:
    return explore.two_grains(_history(spark, folder))


def agg_route_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return explore.route_metrics(_history(spark, folder))


def clamp_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return explore.clamp_metrics(explore.route_metrics(_history(spark, folder)))


def agg_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return explore.route_deciles_of(_history(spark, folder))


def join_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return explore.supplier_routes_with_metrics(_history(spark, folder))


def route_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """The watched routes' decile table, also written as CSV with a header."""
    out = explore.route_deciles(_history(spark, folder), table(spark, folder, "route_watchlist"))
    sinks.write_csv(out, run_folder(spark, "route_deciles"))
    return out


def route_deciles_all(spark: SparkSession, folder: str) -> DataFrame:
    return explore.route_deciles_all(_history(spark, folder))


def approx_route_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return explore.approx_route_deciles(_history(spark, folder))


def route_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the watched routes, also written as one CSV file per route name."""
    out = explore.route_extract(_history(spark, folder), table(spark, folder, "route_watchlist"))
    explore.write_route_extract(out, run_folder(spark, "route_extract"))
    return out


def supplier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explore.supplier_summary(_history(spark, folder), with_warehouse_id=True)


def supplier_summary_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return explore.supplier_summary(_history(spark, folder), with_warehouse_id=False)


# -- filters -----------------------------------------------------------------


def filter_positive_lead(spark: SparkSession, folder: str) -> DataFrame:
    return filters.positive_lead(_history(spark, folder)).select(*HISTORY_COLUMNS, "lead")


def filter_recent(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                  lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    return filters.recent(_history(spark, folder), as_of, lookback_days)


def filter_supply_type(spark: SparkSession, folder: str, flag: int = 1) -> DataFrame:
    return filters.supply_type(_history(spark, folder), flag)


def filter_valid_routes(spark: SparkSession, folder: str) -> DataFrame:
    return filters.valid_routes(_history(spark, folder))


def filter_route(spark: SparkSession, folder: str, route_name: str = DEFAULT_ROUTE_NAME) -> DataFrame:
    """Rows of the watched route called ``route_name``."""
    watch = table(spark, folder, "route_watchlist").where(F.col("route_name") == route_name)
    routes = watch.select("fabricator_guid", "warehouse_guid").distinct()
    return _history(spark, folder).join(routes, ["fabricator_guid", "warehouse_guid"], "left_semi").select(
        *HISTORY_COLUMNS
    )


# -- ordering and samples ----------------------------------------------------


def sort_by_receipt(spark: SparkSession, folder: str) -> DataFrame:
    return ordering.sort_by_receipt(_history(spark, folder))


def head_rows(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    return ordering.head_rows(_history(spark, folder), n)


def sample_rows(spark: SparkSession, folder: str, n: int = 10, seed: int = 42) -> DataFrame:
    return ordering.sample_rows(_history(spark, folder), n, seed)


# -- whole-table aggregates --------------------------------------------------

_SOURCES_AND_DESTINATIONS = {"n_sources": "fabricator_guid", "n_destinations": "warehouse_guid"}


def agg_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.time_bounds(_history(spark, folder))


def agg_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.count_distinct(_history(spark, folder), _SOURCES_AND_DESTINATIONS)


def approx_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.approx_count_distinct(_history(spark, folder), _SOURCES_AND_DESTINATIONS)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.distinct_values(_history(spark, folder), ["IsFromSupplier", "fabricator_guid"])


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.profile_columns(_history(spark, folder))


# -- column functions --------------------------------------------------------


def lead_time_days(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select("date_receipt", "date_orders",
                                          lead_days("date_orders", "date_receipt").alias("lead"))


def offer_key(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _history(spark, folder).select("item_guid", "item_charac_guid").distinct()
    return pairs.select("item_guid", "item_charac_guid", offer_key_expr().alias("Offer"))


def cast_warehouse_id(spark: SparkSession, folder: str) -> DataFrame:
    codes = _history(spark, folder).select("warehouse_id").where(F.col("warehouse_id").isNotNull()).distinct()
    return codes.select("warehouse_id", warehouse_code("warehouse_id").alias("warehouse_code"))


def day_span(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_runs_table(spark, folder).select(
        "run_id", day_span_expr("started_at", "run_date").alias("start_delay_days"))


def shift_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_runs_table(spark, folder).select(
        "run_id",
        shift_days("started_at", -LOOKBACK_DAYS).alias("window_start"),
        shift_days("started_at", 1).alias("next_day"),
        shift_weeks("started_at", 1).alias("next_week"),
    )


def run_date_midnight(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_runs_table(spark, folder).select("run_id", midnight("started_at").alias("as_of"))


def epoch_millis(spark: SparkSession, folder: str, zone: str = CHART_ZONE) -> DataFrame:
    runs = refresh_runs_table(spark, folder).withColumn("as_of", shift_weeks("run_date", F.col("shift_weeks")))
    return runs.select(
        "run_id",
        "as_of",
        epoch_millis_expr("as_of", "UTC").alias("millis_utc"),
        epoch_millis_expr("as_of", zone).alias("millis_zone"),
    )


def period_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    runs = refresh_runs_table(spark, folder)
    text = format_period("run_date")
    return runs.select(
        "run_id",
        text.alias("run_date_text"),
        format_period("started_at").alias("started_at_text"),
        parse_period(text).alias("run_date_parsed"),
    )


# -- the landed feed ---------------------------------------------------------


def feed_ingest(spark: SparkSession, folder: str, feed_table: str | None = None) -> DataFrame:
    """Valid delivery records of every counted feed response, tagged with their supply type.

    They are appended to the feed table at ``feed_table``, and what was rejected
    to a quarantine below it; without a location both start in a new folder.
    """
    base = run_folder(spark, "feed_ingest")
    feed_table = feed_table or f"{base}/feed"
    parsed = feed.parse_feed(feed_responses_table(spark, folder)).materialize(spark, f"{base}/parsed")
    parsed.records.write.mode("append").parquet(f"{feed_table}/records")
    parsed.quarantine.write.mode("append").parquet(f"{feed_table}/quarantine")
    return parsed.records


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected feed response or record, with the reason."""
    return feed.parse_feed(feed_responses_table(spark, folder)).quarantine


def parse_iso_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and strictly parsed date texts of every record of every array body."""
    return feed.record_date_texts(feed_responses_table(spark, folder))


def first_run_id(spark: SparkSession, folder: str) -> int:
    """The earliest weekly run by run date (the default run of the run-based jobs)."""
    row = refresh_runs_table(spark, folder).orderBy("run_date", "run_id").select("run_id").first()
    if row is None:
        raise ValueError("no weekly runs stored")
    return int(row[0])


def union_by_name(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """The stored history stacked with one run's parsed feed records, aligned by name."""
    run = first_run_id(spark, folder) if run_id is None else run_id
    records = feed.parse_feed(feed_responses_table(spark, folder).where(F.col("run_id") == run)).records
    return ordering.union_by_name(_history(spark, folder), records)


# -- history upkeep ----------------------------------------------------------


def _run(spark: SparkSession, folder: str, run_id: int | None) -> int:
    return first_run_id(spark, folder) if run_id is None else run_id


def scan_history(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete history snapshot (the stored table is the only one here)."""
    return snapshots.read_history(spark, table_path(folder, "receipt_history"))


def sink_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history as a new snapshot and read the newest complete one back."""
    store = run_folder(spark, "history")
    snapshots.write_snapshot(spark, _history(spark, folder), store)
    return snapshots.read_history(spark, store)


def fetch_plan(spark: SparkSession, folder: str, run_id: int | None = None, gap_days: int = 1,
               shift_weeks: int | None = None, start: dt.datetime | None = None) -> DataFrame:
    """The feed period each supply type requests for one run; with an empty history it begins at ``start``."""
    run = refresh_runs_table(spark, folder).where(F.col("run_id") == _run(spark, folder, run_id))
    return history_plans.fetch_plan(_history(spark, folder), run, gap_days, shift_weeks, start)


def request_json(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """The feed request body of each supply type for one run."""
    return history_plans.request_bodies(fetch_plan(spark, folder, run_id))


def roll_history(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """The history rolled forward with one run's valid feed records."""
    run = _run(spark, folder, run_id)
    records = feed.parse_feed(feed_responses_table(spark, folder).where(F.col("run_id") == run)).records
    return history_plans.roll_history(_history(spark, folder), records)


def refresh_history(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """One run's refresh: validated, quarantined, rolled and stored as a new snapshot."""
    base = run_folder(spark, "refresh")
    result = history_plans.refresh_history(
        spark, _history(spark, folder), feed_responses_table(spark, folder),
        _run(spark, folder, run_id), store=f"{base}/history", quarantine_path=f"{base}/quarantine")
    return result.history


def migrate_csv_history(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy CSV export as a typed history snapshot; bad lines quarantined with their line_id."""
    parsed = csv_history.parse_csv_lines(table(spark, folder, "history_csv_lines"))
    base = run_folder(spark, "migrate_csv")
    parsed.quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    snapshots.write_snapshot(spark, parsed.rows, f"{base}/history")
    return snapshots.read_history(spark, f"{base}/history")


# -- sinks and publishing ----------------------------------------------------


def sink_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """delivery_stats written as one JSON array file and read back."""
    report = reports.delivery_stats(_history(spark, folder), DEFAULT_AS_OF)
    path = sinks.write_json_array(report, run_folder(spark, "json_records"), DELIVERY_STATS_KEY)
    return sinks.read_json_array(spark, path, report.schema)


def sink_json_split(spark: SparkSession, folder: str) -> DataFrame:
    """chart_stats written in split form (columns, index, data) and read back."""
    report = reports.chart_stats(_history(spark, folder), DEFAULT_AS_OF)
    path = sinks.write_json_split(report, run_folder(spark, "json_split"), CHART_STATS_KEY)
    return sinks.read_json_split(spark, path, report.schema)


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """route_deciles written as CSV with a header and read back under its types."""
    out = explore.route_deciles(_history(spark, folder), table(spark, folder, "route_watchlist"))
    path = sinks.write_csv(out, run_folder(spark, "csv"))
    return sinks.read_csv(spark, path, out.schema)


def publish_outbox(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Both reports of the stored history, routed to every enabled consumer's outbox."""
    history = _history(spark, folder)
    built = {
        "delivery_stats": reports.delivery_stats(history, as_of),
        "chart_stats": reports.chart_stats(history, as_of),
    }
    return publish.publish(spark, built, table(spark, folder, "publish_routes"), run_folder(spark, "publish"))


def weekly_service_run(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """One weekly run: refresh, then build and publish both reports if there was new data."""
    result = publish.weekly_service_run(
        spark,
        _history(spark, folder),
        feed_responses_table(spark, folder),
        refresh_runs_table(spark, folder),
        table(spark, folder, "publish_routes"),
        _run(spark, folder, run_id),
        run_folder(spark, "weekly"),
    )
    return result.entries


# -- replaying the weekly runs -----------------------------------------------


def _replay(spark: SparkSession, folder: str, work: str) -> replay.Replay:
    return replay.replay_runs(
        spark, _history(spark, folder), feed_responses_table(spark, folder), refresh_runs_table(spark, folder), work
    )


def replay_history_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every weekly run applied in order; one row per run with what the roll-forward did.

    The final history is stored.
    """
    work = run_folder(spark, "replay")
    r = _replay(spark, folder, work)
    snapshots.write_snapshot(spark, r.final_history(), f"{work}/history", label="final")
    return replay.run_summary(r)


def delivery_stats_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The band report each run with new data would publish, over the history right after it."""
    return replay.delivery_stats_by_run(_replay(spark, folder, run_folder(spark, "replay")))


def chart_stats_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The chart points each run with new data would publish, over the history right after it."""
    return replay.chart_stats_by_run(_replay(spark, folder, run_folder(spark, "replay")))


def fetch_plan_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The feed period each run requests, given the history the runs before it left."""
    return replay.fetch_plans(_replay(spark, folder, run_folder(spark, "replay")))


def delivery_stats_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each published band report changed in the one before it."""
    return promises.delivery_stats_changes(_replay(spark, folder, run_folder(spark, "replay")))


def first_load(spark: SparkSession, folder: str, start: str = "2026-02-22 00:00:00") -> DataFrame:
    """Every weekly run applied to an empty history, requesting from ``start``; the final history is stored."""
    work = run_folder(spark, "first_load")
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    r = replay.replay_runs(spark, empty, feed_responses_table(spark, folder), refresh_runs_table(spark, folder), work)
    snapshots.write_snapshot(spark, r.final_history(), f"{work}/history", label="final")
    return replay.first_load(r, dt.datetime.fromisoformat(start))


# -- further analyst tables --------------------------------------------------


def route_lead_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly n, p50 and p90 lead time per supplier route, by the Monday of the receipt week."""
    return explore.route_lead_trend(_history(spark, folder))


def promise_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How many deliveries of each route and order week kept the promise of that Monday."""
    return promises.promise_backtest(_history(spark, folder))


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and supply-type label: pages and files landed, files rejected by reason, records kept."""
    return feed.feed_coverage(feed.parse_feed(feed_responses_table(spark, folder)))


def supplier_extract(spark: SparkSession, folder: str, fabricator_guid: str | None = None) -> DataFrame:
    """All deliveries of one supplier, by default that of the first watched supplier route."""
    if fabricator_guid is None:
        watch = table(spark, folder, "route_watchlist").where(F.col("route_name") == DEFAULT_SUPPLIER_ROUTE)
        suppliers = watch.select("fabricator_guid").distinct()
    else:
        suppliers = spark.createDataFrame([(fabricator_guid,)], "fabricator_guid string")
    return explore.supplier_extract(_history(spark, folder), suppliers)


def resent_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts that more than one weekly run delivered, which the history counts too often."""
    parsed = feed.parse_feed(feed_responses_table(spark, folder))
    parsed = parsed.materialize(spark, run_folder(spark, "resent_receipts"))
    return refetch.resent_receipts(parsed, refresh_runs_table(spark, folder))


def feed_refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Feed periods to request again for runs that lost their data to rejected responses."""
    return refetch.refetch_plan(_replay(spark, folder, run_folder(spark, "replay")))


def _default_report(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """The band report, for jobs that search its routes."""
    return reports.delivery_stats(_history(spark, folder), as_of)


def supply_paths(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How soon goods of every supplier reach every warehouse, directly or through transfers."""
    return network.supply_paths(_default_report(spark, folder, as_of))


def offer_promises(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How soon every offer reaches every warehouse, also those that no supplier delivers it to."""
    return network.offer_promises(_default_report(spark, folder, as_of).checkpoint())


def warehouse_outage(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Which warehouses lose suppliers or wait longer if a forwarding warehouse closes."""
    return network.warehouse_outage(_default_report(spark, folder, as_of))


def goods_in_transit(spark: SparkSession, folder: str) -> DataFrame:
    """Units on their way per route at the end of each day."""
    return flows.goods_in_transit(_history(spark, folder))


def history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sources whose rows the reports lose or split, with the reasons."""
    return flows.history_audit(_history(spark, folder))


def lead_time_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """When, and by how much, the lead time of each route changed for good."""
    return breaks.lead_time_breaks(_history(spark, folder))


def late_delivery_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of the feed that came later than promised when they were ordered."""
    return claims.late_delivery_claims(
        _replay(spark, folder, run_folder(spark, "replay")), refresh_runs_table(spark, folder))


def pooled_promises(spark: SparkSession, folder: str, as_of: str = "2026-01-26 00:00:00") -> DataFrame:
    """Bands that also hold for offers with few deliveries."""
    return pooling.pooled_promises(_history(spark, folder), as_of)


def shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of each route gathered into shipments, with their units."""
    return flows.shipments(_history(spark, folder))


def daily_band_report(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The band report from a stored table of daily lead counts, which serves any other day as well."""
    table_folder = run_folder(spark, "daily_lead_counts")
    daily.append_counts(daily.daily_lead_counts(_history(spark, folder)), table_folder)
    return daily.report_from_counts(spark.read.parquet(table_folder), dt.datetime.fromisoformat(as_of).date())
