"""A daily per-key cap: tag each row keep, warn (first over the cap) or drop.

Rows of one key and calendar day (in a given zone) are numbered by
``(time, seq)``. Positions up to ``limit`` are kept, ``limit + 1`` raises the
only warning, later ones are dropped; kept rows are never withdrawn. The
numbering uses ``positions`` with one-minute buckets, so a key clicked
thousands of times a day is numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import day_in_zone
from eventlens.operators.positions import positions
from eventlens.operators.windows import floor_div

KEEP, WARN, DROP = "keep", "warn", "drop"


def daily_cap(df: DataFrame, keys: Sequence[str], limit: int = 100, tz: str = "+08:00",
              epoch_s: str = "epoch_s", seq: str = "seq", order: str = "event",
              bucket_s: int = 60) -> DataFrame:
    """Add ``day``, ``click_no`` and ``tag`` to rows holding one row per ``seq``.

    ``order='event'`` numbers by ``(epoch_s, seq)``; ``order='seq'`` by
    arrival, as a stream sees the rows.
    """
    rows = df.withColumn("day", day_in_zone(F.timestamp_seconds(epoch_s), tz))
    group = [*keys, "day"]
    if order == "event":
        numbered = positions(rows, group, [epoch_s, seq], floor_div(F.col(epoch_s), bucket_s), out="click_no")
    elif order == "seq":
        numbered = positions(rows, group, [seq], floor_div(F.col(seq), 1 << 16), out="click_no")
    else:
        raise ValueError("order must be 'event' or 'seq'")
    tag = (F.when(F.col("click_no") <= limit, F.lit(KEEP))
           .when(F.col("click_no") == limit + 1, F.lit(WARN))
           .otherwise(F.lit(DROP)))
    return numbered.withColumn("click_no", F.col("click_no").cast("long")).withColumn("tag", tag)
