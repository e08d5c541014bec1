"""Counting over tumbling and sliding event-time windows.

Windows are ``[start, start + size)`` with ``start`` a multiple of ``slide``
since the epoch, and are labelled by their end. Times are whole epoch
milliseconds (``long``). With ``size = m * slide`` a row at time ``t`` lies in
the ``m`` windows whose end index runs from ``p = floor(t / slide)`` to
``p + m - 1`` (window ``e`` ends at ``(e + 1) * slide``).

Rather than copying every row into each of its ``m`` windows, rows are first
counted per pane of one slide (a map-side combined aggregate), so the fan-out
works on pane counts, not on events:

* small ``m`` (an hour by five minutes): each pane count is spread over its
  ``m`` window ends and summed;
* large ``m`` (an hour by five seconds, 720 windows): each pane contributes
  ``+c`` where its run of windows starts and ``-c`` after it ends; a running
  sum over those change points, partitioned by key and by a bounded chunk of
  the time axis, yields every window count while touching each pane only
  twice. Output rows are produced only for windows that hold rows.

Rows may also carry an earlier first window (``lo``) than their pane, which
is how windows that already refused a late row are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import parse_duration_ms

# Fan-out at or below which pane counts are spread directly.
EXPLODE_MAX_WINDOWS = 48
# Pane counts that one task spreads, where the number of tasks follows the input.
PANES_PER_TASK = 250_000
LEAST_TASKS = 8


def tasks_for(rows: int) -> int:
    """Number of tasks that spread the pane counts of at most ``rows`` events."""
    return max(LEAST_TASKS, rows // PANES_PER_TASK + 1)


def floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d))


def window_geometry(size: str | int, slide: str | int | None) -> tuple[int, int, int]:
    """``(size_ms, slide_ms, m)`` for a window spec; ``slide`` defaults to ``size``."""
    size_ms = parse_duration_ms(size)
    slide_ms = parse_duration_ms(slide) if slide is not None else size_ms
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("window size and slide must be positive")
    if size_ms % slide_ms:
        raise ValueError("window size must be a whole multiple of the slide")
    return size_ms, slide_ms, size_ms // slide_ms


def window_index_range(t_ms: Column, size_ms: int, slide_ms: int, wm_ms: Column | None = None,
                       lateness_ms: int = 0) -> tuple[Column, Column]:
    """First and last window index a row at ``t_ms`` counts in.

    Without a watermark that is every window holding the row. With one, a
    window ending at ``end`` accepts the row only when
    ``wm < end - 1 ms + lateness``; a null watermark (first arrival) accepts.
    The range is empty (``lo > hi``) for a row every window refuses.
    """
    m = size_ms // slide_ms
    p = floor_div(t_ms, slide_ms)
    hi = p + F.lit(m - 1)
    if wm_ms is None:
        return p, hi
    first_open = floor_div(wm_ms + F.lit(1 - lateness_ms), slide_ms)
    lo = F.when(wm_ms.isNull(), p).otherwise(F.greatest(p, first_open))
    return lo, hi


def window_end_ts(idx: Column, slide_ms: int) -> Column:
    """Timestamp ending window index ``idx``."""
    return F.timestamp_millis((idx + F.lit(1)) * F.lit(slide_ms))


def interval_counts(df: DataFrame, keys: Sequence[str], lo: str = "lo", hi: str = "hi",
                    weight: str | None = None, method: str = "auto",
                    chunk: int | None = None, may_be_empty: bool = True,
                    extra_weights: dict[str, str] | None = None, tasks: int | None = None) -> DataFrame:
    """Per key and index, the total weight of intervals ``[lo, hi]`` covering it.

    Returns ``keys + [idx, cnt]`` for indices with a positive total only.
    ``method`` is ``'explode'``, ``'sweep'`` or ``'auto'`` (by interval length).
    ``extra_weights`` (output name to column) adds further totals over the
    same intervals; it needs the ``'explode'`` method.

    With ``tasks``, keys are dealt to so many tasks before intervals are
    spread. A task then holds few of them however large the input is, and what
    they are spread to isn't shuffled. It suits keys of many values, none of
    which has most of the intervals.
    """
    keys = list(keys)
    w = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    if may_be_empty:
        df = df.where(F.col(lo) <= F.col(hi))
    extra = dict(extra_weights or {})
    spans = df.groupBy(*keys, lo, hi).agg(w.alias("_w"), *[F.sum(c).alias(f"_x_{k}") for k, c in extra.items()])
    if method == "auto":
        method = "explode"
    if extra and method != "explode":
        raise ValueError("further totals need the explode method")
    if tasks:
        spans = spans.repartition(tasks, *keys)
    if method == "explode":
        return (spans
                .select(*keys, F.explode(F.sequence(F.col(lo), F.col(hi))).alias("idx"), "_w",
                        *[f"_x_{k}" for k in extra])
                .groupBy(*keys, "idx").agg(F.sum("_w").alias("cnt"), *[F.sum(f"_x_{k}").alias(k) for k in extra]))
    if not chunk:
        raise ValueError("the sweep needs a chunk length no shorter than the longest interval")
    return _sweep(spans, keys, lo, hi, chunk)


def _sweep(spans: DataFrame, keys: list[str], lo: str, hi: str, chunk: int) -> DataFrame:
    # Each interval is clipped to the chunks of the index axis it touches (at
    # most two, as no interval is longer than a chunk) and becomes a +w and a
    # -w change point inside each.
    q = F.explode(F.sequence(floor_div(F.col(lo), chunk), floor_div(F.col(hi), chunk))).alias("_q")
    clipped = spans.select(*keys, lo, hi, "_w", q)
    start = F.greatest(F.col(lo), F.col("_q") * F.lit(chunk))
    stop = F.least(F.col(hi), F.col("_q") * F.lit(chunk) + F.lit(chunk - 1)) + F.lit(1)
    points = clipped.select(
        *keys, "_q",
        F.explode(F.array(
            F.struct(start.alias("pos"), F.col("_w").alias("d")),
            F.struct(stop.alias("pos"), (-F.col("_w")).alias("d")),
        )).alias("_e"))
    net = (points.select(*keys, "_q", F.col("_e.pos").alias("pos"), F.col("_e.d").alias("d"))
           .groupBy(*keys, "_q", "pos").agg(F.sum("d").alias("d"))
           .where(F.col("d") != 0))
    order = Window.partitionBy(*keys, "_q").orderBy("pos")
    level = (net
             .withColumn("cnt", F.sum("d").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_next", F.lead("pos").over(order))
             .where(F.col("cnt") > 0))
    return level.select(*keys, F.explode(F.sequence(F.col("pos"), F.col("_next") - F.lit(1))).alias("idx"),
                        "cnt")


def window_counts(df: DataFrame, t_ms: str | Column, keys: Sequence[str] = (), size: str | int = "1 hour",
                  slide: str | int | None = None, wm_ms: Column | None = None,
                  lateness_ms: int = 0, method: str = "auto",
                  extra_weights: dict[str, str] | None = None, tasks: int | None = None) -> DataFrame:
    """Rows per key and window, labelled by ``window_end`` (timestamp).

    ``df`` must already hold one row per event (see ``distinct_events``).
    Output: ``keys + [window_end, cnt]``, only windows with counted rows.
    ``extra_weights`` (output name to a numeric column) adds the column's
    total over the same rows and windows, computed in the same pass. For
    ``tasks`` see :func:`interval_counts`.
    """
    keys = list(keys)
    size_ms, slide_ms, m = window_geometry(size, slide)
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    lo, hi = window_index_range(t, size_ms, slide_ms, wm_ms, lateness_ms)
    extra = dict(extra_weights or {})
    if m == 1 and wm_ms is None:
        counts = (df.select(*keys, floor_div(t, slide_ms).alias("idx"), *extra.values())
                  .groupBy(*keys, "idx").agg(F.count(F.lit(1)).alias("cnt"),
                                             *[F.sum(c).alias(k) for k, c in extra.items()]))
    else:
        rows = df.select(*keys, lo.alias("lo"), hi.alias("hi"), *extra.values())
        if method == "auto":
            method = "explode" if m <= EXPLODE_MAX_WINDOWS or extra else "sweep"
        counts = interval_counts(rows, keys, method=method, chunk=max(4 * m, 256), may_be_empty=wm_ms is not None,
                                 extra_weights=extra, tasks=tasks)
    return counts.select(*keys, window_end_ts(F.col("idx"), slide_ms).alias("window_end"), "cnt", *extra)


def window_sums(df: DataFrame, t_ms: str | Column, value: str, keys: Sequence[str] = (), size: str | int = "1 hour",
                slide: str | int | None = None) -> DataFrame:
    """Sum of ``value`` per key and window: ``keys + [window_end, total]``.

    Sums per pane of one slide are spread over their windows. Every window
    that holds a row appears, also with a total of zero or less.
    """
    keys = list(keys)
    size_ms, slide_ms, m = window_geometry(size, slide)
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    lo, hi = window_index_range(t, size_ms, slide_ms)
    rows = df.select(*keys, lo.alias("lo"), hi.alias("hi"), F.col(value).alias("_v"))
    sums = interval_counts(rows, keys, weight="_v", method="explode", chunk=max(4 * m, 256), may_be_empty=False)
    return sums.select(*keys, window_end_ts(F.col("idx"), slide_ms).alias("window_end"), F.col("cnt").alias("total"))
