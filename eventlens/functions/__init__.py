"""Column expressions shared by the jobs: event time, URL tests, bit offsets."""

from eventlens.functions.hashing import bloom_offset
from eventlens.functions.text import is_page, warning_text
from eventlens.functions.time import (day_in_zone, epoch_ms_col, ms_to_ts, parse_duration_ms,
                                      ts_from_epoch_ms, ts_from_epoch_s)

__all__ = [
    "bloom_offset", "day_in_zone", "epoch_ms_col", "is_page", "ms_to_ts", "parse_duration_ms",
    "ts_from_epoch_ms", "ts_from_epoch_s", "warning_text",
]
