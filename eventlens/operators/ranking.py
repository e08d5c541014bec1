"""Top-N per window, ranking changelogs and printable leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(counts: DataFrame, partition: Sequence[str], key: str, n: int, value: str = "cnt",
          rank_col: str = "rank") -> DataFrame:
    """Keep the ``n`` rows with the largest ``value`` per partition.

    Ties go to the smaller ``key``, so the ranking is total and does not
    depend on row order. Filtering ``row_number() <= n`` lets Spark plan a
    per-partition group limit before the exchange, so at most ``n`` rows per
    window and task are shuffled however many keys a window holds.
    """
    order = Window.partitionBy(*partition).orderBy(F.col(value).desc(), F.col(key).asc())
    return (counts.withColumn(rank_col, F.row_number().over(order))
            .where(F.col(rank_col) <= n))


def changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add (``is_add`` true) and retract rows turning ``before`` into ``after``.

    A multiset difference: every distinct row is counted on both sides in one
    aggregate (``+1`` for ``after``, ``-1`` for ``before``) and the surplus is
    emitted, so applying the retractions then the additions to ``before``
    yields ``after`` exactly.
    """
    cols = before.columns
    signed = (after.select(*cols, F.lit(1).alias("_s"))
              .unionByName(before.select(*cols, F.lit(-1).alias("_s"))))
    net = signed.groupBy(*cols).agg(F.sum("_s").alias("_d")).where(F.col("_d") != 0)
    return net.select(*cols, F.explode(F.array_repeat(F.col("_d") > 0, F.abs(F.col("_d")).cast("int")))
                      .alias("is_add"))


def leaderboard_text(ranked: DataFrame, key: str, key_label: str, value: str = "cnt",
                     value_label: str = "views", rank_col: str = "rank",
                     window_col: str = "window_end", rule_width: int = 42) -> DataFrame:
    """One printable text block per window.

    The block is a rule of ``=``, a ``window end: <time>.0`` line, one
    ``NO <rank>: <key_label>= <key> <value_label>= <value>`` line per rank in
    rank order, a closing rule and a blank line. Lines are built per row, and
    only the ``n`` lines of a window are gathered, so a window's text is small.
    """
    rule = "=" * rule_width
    line = F.format_string(f"NO %d: {key_label}= %s {value_label}= %d",
                           F.col(rank_col), F.col(key).cast("string"), F.col(value))
    grouped = (ranked.groupBy(window_col)
               .agg(F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l"))))
                    .alias("_lines")))
    header = F.concat(F.lit(f"{rule}\nwindow end: "),
                      F.date_format(F.col(window_col), "yyyy-MM-dd HH:mm:ss"), F.lit(".0\n"))
    body = F.array_join(F.transform(F.col("_lines"), lambda s: F.concat(s["l"], F.lit("\n"))), "")
    return grouped.select(window_col, F.concat(header, body, F.lit(f"{rule}\n\n")).alias("board"))
