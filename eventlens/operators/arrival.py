"""Watermarks that follow arrival order.

For replayable, deterministic lateness the watermark seen by a row is the
largest event time among rows that arrived before it (smaller ``seq``), less
the allowed delay. That is a running maximum over the whole feed, computed
here without ever putting the feed in one task:

1. rows are cut into chunks of consecutive ``seq`` values (``seq div chunk``);
2. each chunk's maximum is taken (one row per chunk);
3. the maximum of all earlier chunks is a prefix scan over that small table,
   itself done per block of chunks plus a scan over the block maxima;
4. the prefix is joined back and finished with a running maximum inside each
   chunk, which holds at most ``chunk`` rows.

Spark's adaptive execution broadcasts the per-chunk table when it is small and
shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import floor_div

DEFAULT_CHUNK = 1 << 16
DEFAULT_BLOCK = 1 << 12


def arrival_watermark(df: DataFrame, t_ms: str, seq: str = "seq", out: str = "wm_prev",
                      chunk: int = DEFAULT_CHUNK, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the largest ``t_ms`` among rows with a smaller ``seq`` (null for the first).

    ``df`` must hold one row per ``seq``.
    """
    # The joins below would add these filters to some of their inputs only, and Spark shares one read of ``df``
    # among inputs that are planned alike.
    rows = (df.withColumn("_chunk", floor_div(F.col(seq), chunk)).withColumn("_block", floor_div(F.col("_chunk"), block))
            .where(F.col("_chunk").isNotNull() & F.col("_block").isNotNull()))
    per_chunk = rows.groupBy("_block", "_chunk").agg(F.max(t_ms).alias("_cmax"))
    in_block = Window.partitionBy("_block").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.withColumn("_pin", F.max("_cmax").over(in_block))
    blocks = per_chunk.groupBy("_block").agg(F.max("_cmax").alias("_bmax"))
    # One row per block of ``chunk * block`` arrivals: small enough for one task.
    before_block = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.max("_bmax").over(before_block).alias("_bpre"))
    prefix = (per_chunk.join(blocks, "_block")
              .select("_chunk", F.greatest("_pin", "_bpre").alias("_before")))
    in_chunk = Window.partitionBy("_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(prefix, "_chunk")
            .withColumn(out, F.greatest(F.col("_before"), F.max(t_ms).over(in_chunk)))
            .drop("_chunk", "_block", "_before"))
