"""Sliding-window counts over a stream from finalised pane counts.

An hour sliding by five seconds puts every row in 720 windows; keeping a
state row per window and key is 720 times the state of one pane. Here the
streaming state is one count per pane of one slide and key. A pane is held
open until every window containing it has closed (the watermark runs
``size - slide`` behind the window watermark), so a row still on time for
any of its windows is counted, and the pane is then emitted once, final.

Each micro-batch adds its final panes to a pane store and emits the windows
that became complete: those ending at or before the latest final pane. The
store keeps only panes that a later window can still use, and is written as
a snapshot named by the batch id, so replaying a batch rewrites the same
snapshot and the same output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import parse_duration_ms
from eventlens.operators.windows import window_geometry
from eventlens.streaming.sinks import snapshot_trimmer, snapshot_versions, start, write_batch


def sliding_counts_from_panes(df: DataFrame, t_ms: F.Column, keys: Sequence[str], size: str, slide: str,
                              sink: str, checkpoint: str, delay: str = "0 seconds",
                              trigger: dict | None = None, labels: dict[str, str] | None = None) -> StreamingQuery:
    """Start the query; window counts ``keys, window_end, cnt`` go to ``sink`` per batch.

    ``df`` holds one row per event (with ``seq``); replayed copies are dropped.
    ``labels`` adds constant text columns to the output.
    """
    keys = list(keys)
    size_ms, slide_ms, _ = window_geometry(size, slide)
    hold_ms = parse_duration_ms(delay) + size_ms - slide_ms
    timed = (df.withColumn("ts", F.timestamp_millis(t_ms)).withWatermark("ts", f"{hold_ms} milliseconds")
             .select("seq", *keys, F.window("ts", f"{slide_ms} milliseconds").alias("window"))
             .dropDuplicates(["seq", "window"]))
    panes = (timed.groupBy("window", *keys).agg(F.count(F.lit(1)).alias("c"))
             .select(*keys, F.unix_millis(F.col("window.end")).alias("pane_end"), "c"))
    store = f"{sink.rstrip('/')}/_panes"
    out = f"{sink.rstrip('/')}/windows"
    trim = snapshot_trimmer(store)
    label_cols = [F.lit(v).alias(k) for k, v in (labels or {}).items()]

    def roll_up(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in snapshot_versions(spark, store, "frontier/_SUCCESS") if v < batch_id]
        if earlier:
            prev = f"{store}/v={max(earlier)}"
            old_panes = spark.read.parquet(f"{prev}/panes")
            old_frontier = spark.read.parquet(f"{prev}/frontier").first()["frontier"]
        else:
            old_panes, old_frontier = None, None
        all_panes = batch if old_panes is None else old_panes.unionByName(batch)
        new_frontier = batch.agg(F.max("pane_end")).first()[0]
        frontier = old_frontier if new_frontier is None else (
            new_frontier if old_frontier is None else max(old_frontier, new_frontier))
        if frontier is not None and new_frontier is not None:
            lo = old_frontier if old_frontier is not None else -(1 << 62)
            ends = F.sequence(F.col("pane_end"), F.col("pane_end") + F.lit(size_ms - slide_ms), F.lit(slide_ms))
            windows = (all_panes.select(*keys, "c", F.explode(ends).alias("e"))
                       .where((F.col("e") > lo) & (F.col("e") <= frontier))
                       .groupBy(*keys, "e").agg(F.sum("c").alias("cnt"))
                       .select(*label_cols, *keys, F.timestamp_millis("e").alias("window_end"), "cnt"))
            write_batch(windows, out, batch_id)
        keep = all_panes if frontier is None else all_panes.where(F.col("pane_end") > frontier - size_ms)
        keep.write.mode("overwrite").parquet(f"{store}/v={batch_id}/panes")
        spark.createDataFrame([(frontier,)], "frontier long").write.mode("overwrite").parquet(
            f"{store}/v={batch_id}/frontier")
        trim(spark, batch_id)

    return start(panes, checkpoint, "append", foreach_batch=roll_up, trigger=trigger)
