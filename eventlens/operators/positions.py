"""Numbering rows within a group without sorting a whole group in one task.

``row_number`` over a group puts the whole group in one task; a group can
hold a large share of a feed (a robot user, a hot ad). Here each group is cut
into ordered buckets (a time second, a range of ``seq``), the bucket sizes are
counted with a combined aggregate, a running sum over the bucket sizes gives
each bucket's offset, and rows are numbered inside their bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], bucket: Column,
              out: str = "pos") -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group by ``order``.

    ``bucket`` must not decrease along ``order`` within a group; the group
    columns must not be null. Equal to
    ``row_number() over (partition by group order by order)``.
    """
    group = list(group)
    rows = df.withColumn("_b", bucket)
    sizes = rows.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*group, "_b").orderBy(*order)
    return (rows.join(offsets, [*group, "_b"])
            .withColumn(out, F.col("_off") + F.row_number().over(inside))
            .drop("_b", "_off"))
