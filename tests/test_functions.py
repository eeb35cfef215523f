"""Column functions: lead time, timestamp arithmetic and text forms, keys, clamps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadtime.functions import (
    clamp_high,
    clamp_low,
    day_span,
    epoch_millis,
    format_period,
    lead_days,
    midnight,
    offer_key,
    parse_iso,
    parse_period,
    shift_days,
    warehouse_code,
)


def _one(spark, expr, schema, *values):
    return spark.createDataFrame([values], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "ordered, received, lead",
    [
        ("2021-01-15 23:00:00", "2021-01-16 01:00:00", 0),
        ("2021-01-16 01:00:00", "2021-01-15 23:00:00", -1),
        ("2021-01-08 10:00:00", "2021-01-11 09:59:59", 2),
        ("2021-01-10 00:00:00", "2021-01-14 00:00:00", 4),
        (None, "2021-01-14 00:00:00", None),
    ],
)
def test_lead_is_elapsed_time_floored(spark, ordered, received, lead):
    o = dt.datetime.fromisoformat(ordered) if ordered else None
    r = dt.datetime.fromisoformat(received)
    assert _one(spark, lead_days("o", "r"), "o timestamp_ntz, r timestamp_ntz", o, r) == lead


def test_lead_and_shift_ignore_the_session_zone(spark):
    # 2021-03-14 02:30 does not exist in New York; zone-less arithmetic must not care.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        o, r = dt.datetime(2021, 3, 13, 2, 30), dt.datetime(2021, 3, 14, 2, 30)
        schema = "o timestamp_ntz, r timestamp_ntz"
        assert _one(spark, lead_days("o", "r"), schema, o, r) == 1
        assert _one(spark, shift_days("o", 1), schema, o, r) == r
        assert _one(spark, format_period("r"), schema, o, r) == "14.03.2021 02:30:00"
        assert _one(spark, parse_period(format_period("r")), schema, o, r) == r
        assert _one(spark, day_span("r", "o"), schema, o, r) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_span_takes_abs_before_floor(spark):
    a, b = dt.datetime(2026, 4, 13), dt.datetime(2026, 4, 22, 0, 9, 5)
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert _one(spark, day_span("a", "b"), schema, a, b) == 9
    assert _one(spark, day_span("b", "a"), schema, a, b) == 9


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2021-01-10T01:02:03", dt.datetime(2021, 1, 10, 1, 2, 3)),
        ("0001-01-01T00:00:00", dt.datetime(1, 1, 1)),
        ("2026-02-30T00:00:00", None),
        ("2026-02-28T24:00:00", None),
        ("2026-02-28 10:00:00", None),
        ("10.01.2021 0:00:00", None),
        ("", None),
        (" 2026-02-28T10:00:00", None),
        (None, None),
    ],
)
def test_parse_iso_is_strict(spark, text, expected):
    assert _one(spark, parse_iso("t"), "t string", text) == expected


def test_period_text_forms(spark):
    t = dt.datetime(2021, 1, 21, 8, 5, 9)
    assert _one(spark, format_period("t"), "t timestamp_ntz", t) == "21.01.2021 08:05:09"
    assert _one(spark, parse_period("s"), "s string", "10.01.2021 0:00:00") == dt.datetime(2021, 1, 10)
    assert _one(spark, parse_period("s"), "s string", "31.02.2021 00:00:00") is None


def test_midnight_keeps_the_calendar_day(spark):
    t = dt.datetime(2026, 4, 22, 0, 9, 5)
    assert _one(spark, midnight("t"), "t timestamp_ntz", t) == dt.datetime(2026, 4, 22)


def test_epoch_millis_in_named_zone(spark):
    t = dt.datetime(2026, 3, 2)
    assert _one(spark, epoch_millis("t"), "t timestamp_ntz", t) == 1772409600000
    assert _one(spark, epoch_millis("t", "Asia/Yekaterinburg"), "t timestamp_ntz", t) == 1772391600000
    assert _one(spark, epoch_millis("t"), "t timestamp_ntz", dt.datetime(2021, 2, 1)) == 1612137600000


@pytest.mark.parametrize(
    "item, variant, expected",
    [("A", "x", "A#x"), ("B", "", "B#"), (None, "x", None), ("A", None, None)],
)
def test_offer_key_never_hides_a_null_half(spark, item, variant, expected):
    assert _one(spark, offer_key("i", "v"), "i string, v string", item, variant) == expected


@pytest.mark.parametrize(
    "text, code",
    [("007", 7), ("7", 7), (" 7 ", 7), ("+3", 3), ("-12", -12), ("2147483648", None), ("7a", None),
     ("", None), (None, None), ("1.0", None)],
)
def test_warehouse_code(spark, text, code):
    assert _one(spark, warehouse_code("c"), "c string", text) == code


def test_clamps_in_order(spark):
    df = spark.createDataFrame([(4.0, 16.0, 7.4), (1.0, 1.0, 10.0), (5.0, 3.0, 2.0), (None, 3.0, 2.0)],
                               "p50 double, p90 double, mean double")
    low = clamp_low("p50", "mean")
    got = [tuple(r) for r in df.select(low.alias("low"), clamp_high("p90", low).alias("high")).collect()]
    assert got == [(7.4, 16.0), (10.0, 10.0), (5.0, 5.0), (None, None)]
    assert df.select(F.lit(1)).count() == 4


def test_a_trailing_newline_is_no_date_and_no_code(spark):
    row = spark.range(1).select(parse_iso(F.lit("2026-01-02T03:04:05\n")).alias("t"), warehouse_code(F.lit("7\n")).alias("c")).first()
    assert tuple(row) == (None, None)
