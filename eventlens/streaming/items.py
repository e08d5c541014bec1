"""Sliding-window counts of items over the live behaviour feed.

A page view lies in many windows, so views are kept as one count per item and
pane of one slide. Each micro-batch adds its new views to the panes it touches,
an hour's panes at a time, and window counts are made from panes when they are
wanted. The clock is the newest view of all earlier batches, less a delay. A view
counts, in all its windows, as long as one of them ends after the clock. So a
window is final one window length after its end. Panes are forgotten once no open
window needs them. Replayed copies (equal ``seq``) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import parse_duration_ms
from eventlens.operators.windows import floor_div, interval_counts, tasks_for, window_end_ts, window_geometry
from eventlens.streaming.sinks import newest_before, write_newest
from eventlens.streaming.tables import PartTable, SeenRows

COUNTS = ["window_end", "item_id", "cnt"]


def page_views(behavior: DataFrame) -> DataFrame:
    return behavior.where(F.col("behavior") == "pv").select("seq", "item_id", "epoch_s")


class ItemPanes:
    """Page views per item and pane, kept below ``root`` for the windows that are still open."""

    def __init__(self, root: str, size: str, slide: str, delay: str):
        self.size_ms, self.slide_ms, self.m = window_geometry(size, slide)
        self.delay_ms = parse_duration_ms(delay)
        self.root = root.rstrip("/")
        self.seen = SeenRows(f"{self.root}/_seen")
        self.panes = PartTable(f"{self.root}/_panes", "item_id long, pane long, n long, changed long")

    def _first_open(self, newest_ms: int | None) -> int | None:
        """The first window that can still change."""
        return None if newest_ms is None else (newest_ms - self.delay_ms + 1) // self.slide_ms - self.m + 1

    def add(self, views: DataFrame, batch_id: int) -> tuple[list[int], int | None, int | None]:
        """Count a batch of ``seq, item_id, epoch_s``; returns the parts it changed and the first open window before and after it."""
        before = newest_before(views.sparkSession, f"{self.root}/_max", batch_id)
        first_open = self._first_open(before)
        new = self.seen.unseen(views, batch_id).persist()
        try:
            rows = new.select("item_id", floor_div(F.col("epoch_s") * 1000, self.slide_ms).alias("pane"),
                              F.lit(1).cast("long").alias("n"), F.lit(batch_id).cast("long").alias("changed"))
            if first_open is not None:
                rows = rows.where(F.col("pane") >= first_open)
            # The first open window begins so many panes before its last one.
            forget = None if first_open is None else (first_open - self.m + 1) // self.m
            _, parts = self.panes.merge(
                rows.withColumn("part", floor_div(F.col("pane"), self.m)), batch_id,
                lambda both: both.groupBy("part", "item_id", "pane").agg(F.sum("n").alias("n"), F.max("changed").alias("changed")),
                forget)
            last = new.agg(F.max("epoch_s")).first()[0]
            newest = max((t for t in (before, None if last is None else last * 1000) if t is not None), default=None)
            write_newest(views.sparkSession, f"{self.root}/_max", batch_id, newest)
            self.seen.add(new, batch_id)
        finally:
            new.unpersist()
        return parts, first_open, self._first_open(newest)

    def changed(self, views: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch; returns what the counts it changes are made of: ``item_id, lo, hi, n, changed``.

        The ``n`` views of a row lie in the windows from ``lo`` to ``hi``. Counts change where a row has ``changed`` 1.
        """
        parts, _, _ = self.add(views, batch_id)
        near = self.panes.read(views.sparkSession, sorted({p + d for p in parts for d in (-1, 0, 1)}), batch_id + 1)
        return near.select("item_id", F.col("pane").alias("lo"), (F.col("pane") + (self.m - 1)).alias("hi"), "n",
                           (F.col("changed") == batch_id).cast("long").alias("changed"))

    def changed_counts(self, views: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch; returns the counts it changes: ``window_end, item_id, cnt``."""
        spans = self.changed(views, batch_id)
        counts = interval_counts(spans, ["item_id"], weight="n", may_be_empty=False, extra_weights={"changes": "changed"},
                                 tasks=tasks_for(spans.count()))
        return counts.where("changes > 0").withColumn("window_end", window_end_ts(F.col("idx"), self.slide_ms)).select(*COUNTS)

    def closed_counts(self, views: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch; returns the final counts of the windows that it closes: ``window_end, item_id, cnt``."""
        _, first, end = self.add(views, batch_id)
        held = self.panes.read(views.sparkSession, before=batch_id + 1)
        lo = F.col("pane") if first is None else F.greatest("pane", F.lit(first))
        spans = held.select("item_id", lo.alias("lo"), F.least(F.col("pane") + (self.m - 1), F.lit(end).cast("long") - 1).alias("hi"), "n")
        spans = spans.where(F.lit(end is not None) & (F.col("lo") <= F.col("hi")))
        counts = interval_counts(spans, ["item_id"], weight="n", may_be_empty=False, tasks=tasks_for(spans.count()))
        return counts.withColumn("window_end", window_end_ts(F.col("idx"), self.slide_ms)).select(*COUNTS)
