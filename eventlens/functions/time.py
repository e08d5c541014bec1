"""Event-time helpers.

Feeds carry raw epoch numbers (seconds, or milliseconds where a column ends in
``_ms``). Window arithmetic is done on whole milliseconds as ``long`` so that
pane and window indices stay exact integers; timestamps are made only for
output.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def parse_duration_ms(value: str | int) -> int:
    """``'1 hour'``, ``'5 minutes'``, ``'2s'`` or a number of ms to milliseconds."""
    if isinstance(value, int):
        return value
    total = 0
    parts = re.findall(r"(\d+)\s*([a-zA-Z]+)", value)
    if not parts:
        raise ValueError(f"not a duration: {value!r}")
    for amount, unit in parts:
        unit = unit.lower()
        if unit not in _UNITS_MS:
            raise ValueError(f"unknown time unit {unit!r} in {value!r}")
        total += int(amount) * _UNITS_MS[unit]
    return total


def ts_from_epoch_s(col: str | Column) -> Column:
    """Epoch seconds to a UTC timestamp."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def ts_from_epoch_ms(col: str | Column) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def epoch_ms_col(col: str | Column) -> Column:
    """A timestamp as whole epoch milliseconds (``long``)."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def ms_to_ts(col: str | Column) -> Column:
    """Whole epoch milliseconds back to a timestamp."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def day_in_zone(ts: str | Column, tz: str) -> Column:
    """Calendar date of a UTC timestamp as seen in zone ``tz`` (``'+08:00'`` or a region id)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.from_utc_timestamp(ts, tz))
