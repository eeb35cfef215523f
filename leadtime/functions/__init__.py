"""Column expressions: lead time, timestamp arithmetic and text forms, keys."""

from leadtime.functions.keys import clamp_high, clamp_low, offer_key, warehouse_code
from leadtime.functions.timestamps import (
    day_span,
    elapsed_seconds,
    epoch_millis,
    format_period,
    iso_shaped,
    lead_days,
    midnight,
    parse_iso,
    parse_period,
    shift_days,
    shift_weeks,
    window_start,
)

__all__ = [
    "clamp_high",
    "clamp_low",
    "day_span",
    "elapsed_seconds",
    "epoch_millis",
    "format_period",
    "iso_shaped",
    "lead_days",
    "midnight",
    "offer_key",
    "parse_iso",
    "parse_period",
    "shift_days",
    "shift_weeks",
    "warehouse_code",
    "window_start",
]
