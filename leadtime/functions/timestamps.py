"""Column expressions over zone-less timestamps.

All arithmetic here works on ``timestamp_ntz`` values by subtraction and
interval addition, which never consult the session time zone. Formatting and
parsing are built from calendar fields for the same reason: a ``date_format``
on a zone-less value goes through the session zone and moves inside a
daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadtime.schema import LOOKBACK_DAYS

SECONDS_PER_DAY = 86400

# yyyy-MM-ddTHH:mm:ss and nothing else; the calendar check is left to the cast.
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# dd.MM.yyyy H:mm:ss or HH:mm:ss, the day-first period form.
_PERIOD_SHAPE = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, negative when ``end`` is earlier."""
    return (_col(end) - _col(start)).cast("long")


def lead_days(order: Column | str = "date_orders", receipt: Column | str = "date_receipt") -> Column:
    """Lead time in whole days: elapsed time floored, null if either date is null.

    23:00 to 01:00 the next day is 0 and a receipt two hours before the order
    is -1, which neither ``datediff`` nor ``timestampdiff`` gives.
    """
    return F.floor(elapsed_seconds(order, receipt) / SECONDS_PER_DAY).cast("int")


def day_span(a: Column | str, b: Column | str) -> Column:
    """Absolute gap in whole days; the absolute value is taken before flooring."""
    return F.floor(F.abs(elapsed_seconds(a, b)) / SECONDS_PER_DAY).cast("int")


def shift_days(ts: Column | str, days: Column | int) -> Column:
    """Move a timestamp by whole days (exact 24-hour steps), keeping the time of day."""
    n = F.lit(days) if isinstance(days, int) else days
    return _col(ts) + F.make_dt_interval(n)


def shift_weeks(ts: Column | str, weeks: Column | int) -> Column:
    n = F.lit(weeks) if isinstance(weeks, int) else weeks
    return shift_days(ts, n * 7)


def window_start(as_of: Column | str, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """First receipt time inside the lookback window that ends at ``as_of``."""
    return shift_days(as_of, -lookback_days)


def midnight(ts: Column | str) -> Column:
    """The calendar day of a zone-less timestamp, at 00:00:00."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def parse_iso(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss`` into a zone-less timestamp.

    Any other shape, and any impossible date or time (``2026-02-30``, hour 24),
    gives null instead of raising.
    """
    t = _col(text)
    return F.when(t.rlike(_ISO_SHAPE), t.try_cast("timestamp_ntz"))


def iso_shaped(text: Column | str) -> Column:
    return _col(text).rlike(_ISO_SHAPE)


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_period(ts: Column | str) -> Column:
    """Print a zone-less timestamp as ``dd.MM.yyyy HH:mm:ss``, two-digit fields."""
    t = _col(ts)
    return F.concat(
        _two(F.dayofmonth(t)),
        F.lit("."),
        _two(F.month(t)),
        F.lit("."),
        F.lpad(F.year(t).cast("string"), 4, "0"),
        F.lit(" "),
        _two(F.hour(t)),
        F.lit(":"),
        _two(F.minute(t)),
        F.lit(":"),
        _two(F.second(t)),
    )


def parse_period(text: Column | str) -> Column:
    """Parse ``dd.MM.yyyy H:mm:ss`` (one- or two-digit hour); null when invalid."""
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _PERIOD_SHAPE, i)

    iso = F.concat(part(3), F.lit("-"), part(2), F.lit("-"), part(1), F.lit("T"),
                   F.lpad(part(4), 2, "0"), F.lit(":"), part(5), F.lit(":"), part(6))
    return F.when(t.rlike(_PERIOD_SHAPE), parse_iso(iso))


def epoch_millis(ts: Column | str, zone: str = "UTC") -> Column:
    """Milliseconds since the epoch of a zone-less timestamp read as local time in ``zone``."""
    t = _col(ts)
    instant = F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
        F.extract(F.lit("SECOND"), t), F.lit(zone),
    )
    return F.unix_millis(instant)
