"""Sessions: a key's events split wherever it pauses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import floor_div

BUCKET_S = 3600


def sessions(df: DataFrame, keys: Sequence[str], t: str, gap: int, totals: dict[str, Column],
             bucket_width: int = BUCKET_S) -> DataFrame:
    """One row per session: ``keys, first_t, last_t`` and the sum of each column in ``totals``.

    A row less than ``gap`` after the key's row before it belongs to the same
    session. Rows are joined into parts of sessions per key and time bucket,
    so a busy key is shared among tasks; then only the parts, at most a few
    per bucket, are put in order per key and joined across bucket borders.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(t).alias("first_t"), F.col(t).alias("last_t"),
                     *[c.alias(name) for name, c in totals.items()])
    rows = rows.withColumn("_bucket", floor_div(F.col("first_t"), bucket_width))
    return _joined(_joined(rows, [*keys, "_bucket"], gap, totals), keys, gap, totals).select(
        *keys, "first_t", "last_t", *totals)


def _joined(spans: DataFrame, keys: list[str], gap: int, totals: dict[str, Column]) -> DataFrame:
    """Spans of each key, which do not overlap, merged where less than ``gap`` lies between them."""
    in_order = Window.partitionBy(*keys).orderBy("first_t")
    pause = F.col("first_t") - F.lag("last_t").over(in_order)
    numbered = (spans.withColumn("_new", F.when(pause < gap, 0).otherwise(1))
                .withColumn("_session", F.sum("_new").over(in_order)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"),
        *[F.sum(name).alias(name) for name in totals]).drop("_session")
