"""Top-N rankings kept current from stored counts, re-emitted when they change.

A micro-batch gives only the counts that changed. Counts
only grow, so an item outside a window's top ``n`` that did not change cannot
enter it: the new top ``n`` of a window is the top ``n`` of its stored top
``n`` and its changed counts. The store therefore holds ``n`` rows per open
window, written as a snapshot named by the batch id (a replay rewrites it).
Each batch emits the full ranking of every window whose ranking changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.ranking import changelog, top_n
from eventlens.streaming.sinks import read_batches, snapshot_trimmer, snapshot_versions, start, write_batch


def ranking_updates(rows: DataFrame, count: Callable[[DataFrame, int], DataFrame], key: str, n: int, sink: str,
                    checkpoint: str, retain_ms: int, trigger: dict | None = None, rank_col: str = "rank", changes: bool = False) -> StreamingQuery:
    """Start a query over ``rows``, of which ``count`` makes the changed counts of each batch (``window_end, key, cnt``).

    Revised rankings ``window_end, rank, key, cnt`` go to ``sink/rankings``
    (one folder per batch, the folder's batch id is the revision). With
    ``changes``, only the rows added to and retracted from the rankings are
    written, to ``sink/changes`` with a column ``is_add``. Windows
    more than ``retain_ms`` older than the newest window are dropped from the
    store: by then the clock has closed them.
    """
    store = f"{sink.rstrip('/')}/_top"
    out = f"{sink.rstrip('/')}/rankings"
    cols = ["window_end", rank_col, key, "cnt"]
    trim = snapshot_trimmer(store)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # No other changed count can enter a ranking.
        batch = top_n(count(batch, batch_id), ["window_end"], key, n).select("window_end", key, "cnt").persist()
        try:
            earlier = [v for v in snapshot_versions(spark, store) if v < batch_id]
            prev = spark.read.parquet(f"{store}/v={max(earlier)}") if earlier else None
            touched = batch.select("window_end").distinct()
            if prev is None:
                old_top = batch.limit(0).withColumn(rank_col, F.lit(0).cast("int")).select(*cols)
            else:
                old_top = prev.join(touched, "window_end")
            both = old_top.select("window_end", key, "cnt").unionByName(batch).groupBy("window_end", key).agg(F.max("cnt").alias("cnt"))
            new_top = top_n(both, ["window_end"], key, n, rank_col=rank_col).select(*cols)
            if changes:
                write_batch(changelog(old_top.select(*cols), new_top), f"{sink.rstrip('/')}/changes", batch_id)
            else:
                moved = new_top.exceptAll(old_top.select(*cols)).select("window_end").distinct()
                write_batch(new_top.join(moved, "window_end").select(*cols), out, batch_id)
            kept = new_top if prev is None else prev.join(touched, "window_end", "left_anti").unionByName(new_top)
            # The next batch admits rows by the watermark from before this one.
            newest = None if prev is None else prev.agg(F.max("window_end")).first()[0]
            if newest is not None:
                kept = kept.where(F.col("window_end") > F.lit(newest) - F.expr(f"INTERVAL {retain_ms // 1000} SECONDS"))
            kept.write.mode("overwrite").parquet(f"{store}/v={batch_id}")
            trim(spark, batch_id)
        finally:
            batch.unpersist()

    return start(rows, checkpoint, "append", foreach_batch=merge, trigger=trigger)


def latest_rankings(spark: SparkSession, sink: str, schema=None) -> DataFrame:
    """The newest ranking of every window, from the revisions in ``sink/rankings``."""
    revisions = read_batches(spark, f"{sink.rstrip('/')}/rankings", schema)
    last = revisions.groupBy("window_end").agg(F.max("batch_id").alias("batch_id"))
    return revisions.join(last, ["window_end", "batch_id"]).drop("batch_id")


def ranking_now(spark: SparkSession, sink: str, schema=None) -> DataFrame:
    """The rankings that remain when all rows of ``sink/changes`` are applied."""
    rows = read_batches(spark, f"{sink.rstrip('/')}/changes", schema).drop("batch_id")
    cols = [c for c in rows.columns if c != "is_add"]
    net = F.sum(F.when(F.col("is_add"), 1).otherwise(-1))
    return rows.groupBy(*cols).agg(net.alias("_net")).where("_net > 0").drop("_net")
