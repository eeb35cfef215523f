"""The published reports and the analysts' tables on hand-checked deliveries."""

from __future__ import annotations

from conftest import NIL, SMALL_AS_OF

from leadtime.plans import explore, reports


def _round(v):
    return round(v, 9) if isinstance(v, float) else v


def _rows(df):
    return sorted(tuple(_round(v) for v in r) for r in df.collect())


def test_delivery_stats_bands(small_history):
    got = _rows(reports.delivery_stats(small_history, SMALL_AS_OF))
    assert got == sorted([
        ("SUP-A", "WH-1", 1, "A#x", 3.6, 2.0),
        ("SUP-A", "WH-1", 1, "B#", 10.0, 10.0),
        ("SUP-A", "WH-1", 1, "", 8.2, 3.0),
        ("SUP-B", NIL, 1, "A#x", 5.0, 5.0),
        ("SUP-B", NIL, 1, "", 5.0, 5.0),
        ("WH-2", "WH-1", 0, "A#x", 4.8, 3.2),
        ("WH-2", "WH-1", 0, "", 4.8, 3.2),
    ])
    assert [r for r in got if r[4] < r[5]] == []


def test_delivery_stats_columns(small_history):
    df = reports.delivery_stats(small_history, SMALL_AS_OF)
    assert df.dtypes == [("PlacementFromId", "string"), ("PlacementToId", "string"), ("IsFromSupplier", "int"),
                         ("Offer", "string"), ("DaysTo", "double"), ("DaysFrom", "double")]


def test_null_offer_counts_at_route_level_only(spark, small_history):
    extra = small_history.limit(1).selectExpr(
        "timestamp_ntz'2021-01-20 00:00:00' as date_receipt", "timestamp_ntz'2021-01-10 00:00:00' as date_orders",
        "'1' as warehouse_id", "'WH-1' as warehouse_guid", "'f' as fabricator_id", "'SUP-A' as fabricator_guid",
        "'i' as item_id", "cast(null as string) as item_guid", "'c' as item_charac_id", "'x' as item_charac_guid",
        "1 as IsFromSupplier")
    got = {r[3]: tuple(_round(v) for v in r) for r in reports.delivery_stats(small_history.unionByName(extra), SMALL_AS_OF)
           .where("PlacementFromId = 'SUP-A'").collect()}
    assert set(got) == {"A#x", "B#", ""}
    assert got["A#x"][4:] == (3.6, 2.0)
    assert got[""][5] == 4.0  # median of 1, 2, 4, 10, 10


def test_chart_stats_points(small_history):
    got = _rows(reports.chart_stats(small_history, SMALL_AS_OF))
    assert got == sorted([
        ("SUP-A", "WH-1", 1, 4.0, 16.0, 7.4, 1612137600000, True),
        ("SUP-B", NIL, 9, 5.0, 5.0, 5.0, 1612137600000, True),
        ("SUP-C", "WH-1", 1, 9.0, 9.0, 9.0, 1612137600000, True),
        ("SUP-D", "WH-1", 1, 1.0, 10.0, 10.0, 1612137600000, True),
    ])


def test_chart_stats_zone(small_history):
    dates = {r[0] for r in reports.chart_stats(small_history, SMALL_AS_OF, "Asia/Yekaterinburg")
             .select("date").collect()}
    assert dates == {1612119600000}


def test_chart_stats_empty_is_typed(spark, small_history):
    df = reports.chart_stats(small_history.where("IsFromSupplier = 7"), SMALL_AS_OF)
    assert df.count() == 0
    assert [n for n, _ in df.dtypes] == ["guid_manufactorer", "warehouseOuterId", "warehouse_id", "p10Dates",
                                         "highDates", "lowDates", "date", "isArrivalOnly"]


def test_route_deciles_keep_non_positive_leads(small_history):
    routes = small_history.sparkSession.createDataFrame([("r", "SUP-A", "WH-1")],
                                                        "route_name string, fabricator_guid string, warehouse_guid string")
    got = {r[0]: tuple(_round(v) for v in r[4:]) for r in explore.route_deciles(small_history, routes).collect()}
    assert got["1"] == (-0.5, 0.0, 0.5, 1.0, 1.5, 2.0, 6.0, 10.0, 15.0, 20.0)
    assert got["001"] == (4.0,) * 10


def test_two_grains_counts_add_up(small_history):
    rows = explore.two_grains(small_history).collect()
    route = {(r[0], r[1], r[2]): r[4] for r in rows if r[3] == ""}
    offers = {}
    for r in rows:
        if r[3] != "":
            offers[(r[0], r[1], r[2])] = offers.get((r[0], r[1], r[2]), 0) + r[4]
    assert all(offers.get(k, 0) <= n for k, n in route.items())
    assert route[("SUP-D", "WH-1", 1)] == 11


def test_join_metrics_keeps_routes_without_measures(spark):
    from conftest import history_rows

    h = history_rows(spark, [
        ("2021-01-02T00:00:00", "2021-01-01T00:00:00", "1", "W", "S1", "A", "x", 1),
        ("2021-01-01T01:00:00", "2021-01-01T00:00:00", "1", "W", "S2", "A", "x", 1),
        ("2021-01-09T00:00:00", "2021-01-01T00:00:00", "1", "W", "S3", "A", "x", 0),
    ])
    got = _rows(explore.supplier_routes_with_metrics(h))
    assert got == [("S1", "W", 1.0, 1.0), ("S2", "W", None, None)]


def test_supplier_summary_keeps_everything(small_history):
    got = {(r[0], r[2]): r for r in explore.supplier_summary(small_history).collect()}
    assert got[("SUP-A", "1")][3] == 6  # leads 1, 2, 10, 20, 0, -1
    assert got[(NIL, "1")][3] == 1
    assert [r for r in got.values() if r[4] > r[5]] == []
