"""Column expressions for keys and route metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^ *[+-]?[0-9]+ *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offer_key(item: Column | str = "item_guid", variant: Column | str = "item_charac_guid") -> Column:
    """Item GUID, '#', variant GUID; null when either half is null.

    ``concat`` rather than ``concat_ws`` so that a missing half is never passed
    off as an empty one.
    """
    return F.concat(_col(item), F.lit("#"), _col(variant))


def warehouse_code(code: Column | str = "warehouse_id") -> Column:
    """Warehouse code as an int: '007' and ' 7 ' both give 7.

    Null for text that is not an optionally signed decimal integer within the
    int range; never raises.
    """
    c = _col(code)
    return F.when(c.rlike(_INT_TEXT), F.trim(c).try_cast("int"))


def clamp_low(p50: Column | str, mean: Column | str) -> Column:
    """Mean raised to the median; null if either is null."""
    a, b = _col(p50), _col(mean)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def clamp_high(p90: Column | str, low: Column | str) -> Column:
    """p90 raised to the clamped mean; null if either is null."""
    a, b = _col(p90), _col(low)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))
