"""Distinct counts per window: exact, one-hash bit set, sketch, and running.

* exact: a two-level aggregate (window and value, then window), combined on
  the map side, so a busy value never gathers in one task;
* bit set: the number of distinct bit offsets, kept as fixed 32768-bit
  bitmaps per (window, bucket of offsets), so memory per window is bounded
  by the bit count whatever the number of users;
* sketch: HyperLogLog++ (``approx_count_distinct``), fixed size per window;
* running: one row each time a value is first seen in its window, in arrival
  order, numbered with ``positions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.positions import positions
from eventlens.operators.windows import floor_div

BITMAP_BITS = 32768
DEFAULT_RSD = 0.02
SEQ_BUCKET = 1 << 16


def distinct_per_window(df: DataFrame, window_idx: Column, value: str, out: str = "uv") -> DataFrame:
    """Exact distinct ``value`` per window index: ``idx, out``."""
    return (df.select(window_idx.alias("idx"), value)
            .groupBy("idx").agg(F.count_distinct(value).alias(out)))


def approx_distinct_per_window(df: DataFrame, window_idx: Column, value: str, out: str = "uv",
                               rsd: float = DEFAULT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per window index: ``idx, out``."""
    return (df.select(window_idx.alias("idx"), value)
            .groupBy("idx").agg(F.greatest(F.approx_count_distinct(value, rsd), F.lit(1)).alias(out)))


def bitset_count_per_window(df: DataFrame, window_idx: Column, offset: Column, out: str = "uv") -> DataFrame:
    """Number of distinct bit offsets per window index, as bitmaps: ``idx, out``."""
    cells = df.select(window_idx.alias("idx"), offset.alias("_o"))
    bitmaps = (cells.groupBy("idx", floor_div(F.col("_o"), BITMAP_BITS).alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.pmod(F.col("_o"), F.lit(BITMAP_BITS))).alias("_bm")))
    return bitmaps.groupBy("idx").agg(F.sum(F.bitmap_count("_bm")).alias(out))


def running_distinct(df: DataFrame, window_idx: Column, value: Column, seq: str = "seq",
                     carry: tuple[str, ...] = (), out: str = "uv") -> DataFrame:
    """One row per first arrival of a value in its window: ``idx, seq, carry..., out``.

    ``out`` counts the distinct values of the window up to and including that
    arrival (``seq`` order). ``carry`` columns are taken from the first row.
    """
    firsts = (df.select(window_idx.alias("idx"), value.alias("_v"), seq, *carry)
              .groupBy("idx", "_v")
              .agg(F.min(F.struct(seq, *carry)).alias("_first")))
    firsts = firsts.select("idx", *[F.col(f"_first.{c}").alias(c) for c in (seq, *carry)])
    return positions(firsts, ["idx"], [seq], floor_div(F.col(seq), SEQ_BUCKET), out=out)
