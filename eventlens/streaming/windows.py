"""Windowed counts, rankings and distinct counts over live feeds.

Event time gets a watermark ``delay`` behind the newest row; Spark keeps a
window's state until the watermark passes its end, then emits it (append
mode) and frees the state. Rows too late for a window are left out of it.
Replayed copies of a row (equal ``seq``) are dropped while its windows are open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.hashing import DEFAULT_BITS, DEFAULT_SEED, bloom_offset
from eventlens.functions.time import parse_duration_ms
from eventlens.operators.distinct import BITMAP_BITS
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import floor_div, tasks_for, window_end_ts
from eventlens.streaming.items import ItemPanes, page_views
from eventlens.streaming.panes import sliding_counts_from_panes
from eventlens.streaming.rankings import ranking_updates
from eventlens.streaming.sinks import snapshot_trimmer, start, stream_sql, upsert_latest, write_batch
from eventlens.streaming.tables import PartTable


def once_per_window(df: DataFrame, ts: Column, size: str, delay: str = "0 seconds") -> DataFrame:
    """``df`` without replayed copies (equal ``seq``), with the tumbling ``window`` that holds each row."""
    timed = df.withColumn("_ts", ts).withWatermark("_ts", delay).withColumn("window", F.window("_ts", size))
    return timed.drop("_ts").dropDuplicates(["seq", "window"])


def page_views_stream(behavior: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                      delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Hourly page views, appended once per hour when the hour closes: ``window_end, pv``."""
    views = once_per_window(page_views(behavior), F.timestamp_seconds("epoch_s"), size, delay)
    counts = (views.groupBy("window")
              .agg(F.count(F.lit(1)).alias("pv"))
              .select(F.col("window.end").alias("window_end"), "pv"))
    return start(counts, checkpoint, "append", sink=sink, trigger=trigger, name=None)


def item_view_counts_stream(behavior: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                            slide: str = "5 minutes", delay: str = "0 seconds",
                            trigger: dict | None = None) -> StreamingQuery:
    """Per-item counts per sliding window, emitted as they change.

    Each micro-batch's changed counts go to their own folder; the newest row
    per ``(window_end, item_id)`` is the current count (``latest_per_key``).
    """
    panes = ItemPanes(f"{checkpoint.rstrip('/')}/panes", size, slide, delay)

    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch(panes.changed_counts(batch, batch_id).select("item_id", "window_end", "cnt"), sink, batch_id)

    return start(page_views(behavior), checkpoint, "append", foreach_batch=count, trigger=trigger)


def hot_items_stream(behavior: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                     slide: str = "5 minutes", n: int = 5, delay: str = "0 seconds",
                     trigger: dict | None = None) -> StreamingQuery:
    """The final top-``n`` ranking of each sliding window, written once, by the micro-batch that closes it."""
    panes = ItemPanes(f"{checkpoint.rstrip('/')}/panes", size, slide, delay)

    def rank(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n(panes.closed_counts(batch, batch_id), ["window_end"], "item_id", n)
        write_batch(ranked.select("window_end", "rank", "item_id", "cnt"), sink, batch_id)

    return start(page_views(behavior), checkpoint, "append", foreach_batch=rank, trigger=trigger)


def unique_visitors_stream(behavior: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                           delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Exact distinct page-view users per hour: users per hour first, then their number.

    A replayed view doesn't add a user, so single views aren't remembered.
    """
    views = behavior.where(F.col("behavior") == "pv").select("user_id", F.timestamp_seconds("epoch_s").alias("ts"))
    users = (views.withWatermark("ts", delay).groupBy(F.window("ts", size).alias("window"), "user_id")
             .agg(F.count(F.lit(1)).alias("_n")))
    counts = (users.groupBy("window").agg(F.count(F.lit(1)).alias("uv"))
              .select(F.col("window.end").alias("window_end"), "uv"))
    return start(counts, checkpoint, "append", sink=sink, trigger=trigger)


def _counted_marketing(events: DataFrame) -> DataFrame:
    return events.where(~F.col("behavior").eqNullSafe("UNINSTALL")).select("seq", "channel", "behavior", "epoch_ms")


def marketing_by_channel_stream(events: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                                slide: str = "5 seconds", delay: str = "0 seconds",
                                trigger: dict | None = None) -> StreamingQuery:
    """Marketing actions per channel, behaviour and sliding window, rolled up from pane counts.

    Window rows ``channel, behavior, window_end, cnt`` go to ``sink/windows``.
    """
    return sliding_counts_from_panes(_counted_marketing(events), F.col("epoch_ms"), ["channel", "behavior"], size,
                                     slide, sink, checkpoint, delay, trigger)


def marketing_total_stream(events: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                           slide: str = "5 seconds", delay: str = "0 seconds",
                           trigger: dict | None = None) -> StreamingQuery:
    """Marketing actions over all channels per sliding window, labelled ``total``."""
    return sliding_counts_from_panes(_counted_marketing(events), F.col("epoch_ms"), [], size, slide, sink,
                                     checkpoint, delay, trigger, labels={"channel": "total", "behavior": "total"})


def _bitset_cells(behavior: DataFrame, size: str, delay: str, bits: int, seed: int) -> DataFrame:
    """Per window and bucket of offsets, the number of bits set, kept as a bounded bitmap state.

    Offsets are dealt by window and bucket before they become bitmaps, so each bitmap is made in one task only.
    """
    pv = behavior.where(F.col("behavior") == "pv").select("user_id", "epoch_s")
    timed = pv.withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", delay)
    offset = bloom_offset("user_id", bits, seed)
    cells = (timed.select(F.window("ts", size).alias("window"), offset.alias("_o"))
             .withColumn("bucket", floor_div(F.col("_o"), BITMAP_BITS)).repartition("window", "bucket")
             .groupBy("window", "bucket")
             .agg(F.bitmap_construct_agg(F.pmod(F.col("_o"), F.lit(BITMAP_BITS))).alias("_bm")))
    return cells.select(F.col("window.end").alias("window_end"), "bucket", F.bitmap_count("_bm").alias("bits"))


def _merged_cells(batch: DataFrame, batch_id: int, cell_table: str, touched: DataFrame, open_for_ms: int) -> DataFrame:
    """Merge a batch of changed cells into the cell table; return the touched hours' current cells.

    A batch admits rows by the watermark of the batch before the last, so an
    hour's cells leave the snapshot once the newest hour of the *previous*
    snapshot is twice ``open_for_ms`` past it.
    """
    from eventlens.streaming.sinks import snapshot_versions
    spark = batch.sparkSession
    cells = batch.select("window_end", "bucket", "bits")
    earlier = [v for v in snapshot_versions(spark, cell_table) if v < batch_id]
    current, newest = cells, None
    if earlier:
        previous = spark.read.parquet(f"{cell_table.rstrip('/')}/v={max(earlier)}").select(*cells.columns)
        newest = previous.agg(F.max("window_end")).first()[0]
        unchanged = (previous.join(touched, "window_end")
                     .join(cells.select("window_end", "bucket"), ["window_end", "bucket"], "left_anti"))
        current = unchanged.unionByName(cells)
    keep = None
    if newest is not None:
        horizon = F.lit(newest) - F.expr(f"INTERVAL {2 * open_for_ms // 1000} SECONDS")

        def keep(table: DataFrame):
            return table["window_end"] > horizon
    upsert_latest(cells, batch_id, ["window_end", "bucket"], cell_table, keep=keep)
    return current


def unique_visitors_bloom_stream(behavior: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                                 bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED, delay: str = "0 seconds",
                                 trigger: dict | None = None) -> StreamingQuery:
    """Bit-set visitor count per hour, updated whenever an hour's count grows.

    State is one 32768-bit bitmap per hour and bucket of offsets, whatever
    the number of users. Each micro-batch merges its changed buckets into a
    keyed table (``sink/cells``) and publishes the hours it touched with
    their new totals (``sink/counts``, one folder per batch; the newest row
    per hour is current).
    """
    cells = _bitset_cells(behavior, size, delay, bits, seed)
    cell_table = f"{sink.rstrip('/')}/cells"
    counts_out = f"{sink.rstrip('/')}/counts"

    open_for = parse_duration_ms(size) + parse_duration_ms(delay)

    trim = snapshot_trimmer(cell_table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("window_end").distinct()
        table = _merged_cells(batch, batch_id, cell_table, touched, open_for)
        totals = (table.join(touched, "window_end").groupBy("window_end")
                  .agg(F.sum("bits").cast("long").alias("uv")))
        write_batch(totals, counts_out, batch_id)
        trim(batch.sparkSession, batch_id)

    return start(cells, checkpoint, "update", foreach_batch=merge, trigger=trigger)


def visitor_table(table: str) -> PartTable:
    """The counts ``window_end, uv`` kept by :func:`unique_visitors_upsert`."""
    return PartTable(f"{table.rstrip('/')}/hours", "window_end timestamp, uv long")


def unique_visitors_upsert(behavior: DataFrame, table: str, checkpoint: str, size: str = "1 hour",
                           bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` holding the latest bit-set visitor count per hour, merged in place.

    The bits of an hour's visitors are a part of their own in ``table/words``, 64 to a row, so few visitors take little room. Each micro-batch adds its visitors to the
    hours it touches and replaces their counts, so a page view counts however late it comes, and hours without news
    are neither read nor written. See :func:`visitor_table` for reading.
    """
    size_ms = parse_duration_ms(size)
    cells = PartTable(f"{table.rstrip('/')}/words", "bucket long, bits long")
    counts = visitor_table(table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = batch.select(floor_div(F.col("epoch_s") * 1000, size_ms).alias("part"), bloom_offset("user_id", bits, seed).alias("_o"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("_o", F.lit(64)).cast("int"))
        new = seen.groupBy("part", floor_div(F.col("_o"), 64).alias("bucket")).agg(F.bit_or(bit).alias("bits"))
        now, _ = cells.merge(new, batch_id, lambda both: both.groupBy("part", "bucket").agg(F.bit_or("bits").alias("bits")))
        # A day of hours is a part of the small table of counts.
        totals = now.groupBy("part").agg(F.sum(F.bit_count("bits")).alias("uv")).select(
            floor_div(F.col("part"), 24).alias("part"), window_end_ts(F.col("part"), size_ms).alias("window_end"), "uv")
        counts.upsert(totals, batch_id, ["window_end"])

    views = behavior.where(F.col("behavior") == "pv").select("user_id", "epoch_s")
    return start(views, checkpoint, "append", foreach_batch=merge, trigger=trigger)


def hot_items_ranking_updates(behavior: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                              slide: str = "5 minutes", n: int = 5, delay: str = "0 seconds",
                              trigger: dict | None = None) -> StreamingQuery:
    """Hot-items rankings re-emitted whenever revised counts change a window's top ``n``."""
    panes = ItemPanes(f"{checkpoint.rstrip('/')}/panes", size, slide, delay)
    retain = 2 * (parse_duration_ms(size) + parse_duration_ms(delay))
    return ranking_updates(page_views(behavior), panes.changed_counts, "item_id", n, sink, checkpoint, retain, trigger)


PAGE_VIEWS_SQL = "SELECT seq, item_id, epoch_s FROM {view} WHERE behavior = 'pv'"
ITEM_COUNTS_SQL = """
SELECT timestamp_millis((idx + 1) * {slide_ms}) AS window_end, item_id, sum(n) AS cnt
FROM (SELECT /*+ REPARTITION({tasks}, item_id) */ * FROM {view}) LATERAL VIEW explode(sequence(lo, hi)) w AS idx
GROUP BY item_id, idx HAVING max(changed) = 1
"""


def hot_items_sql_stream(behavior: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                         slide: str = "5 minutes", n: int = 5, delay: str = "0 seconds", view: str = "live_behavior",
                         trigger: dict | None = None) -> StreamingQuery:
    """The hot-items ranking from SQL over the live feed, as add and retract rows while it changes.

    The feed is registered as ``view``, and what a batch's window counts are made of as ``view`` with ``_panes``
    appended. Rows ``window_end, row_num, item_id, cnt, is_add`` go to ``sink/changes``; ``rankings.ranking_now``
    applies them.
    """
    panes = ItemPanes(f"{checkpoint.rstrip('/')}/panes", size, slide, delay)
    views = stream_sql(behavior.sparkSession, behavior, view, PAGE_VIEWS_SQL.format(view=view))

    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        spans = panes.changed(batch, batch_id)
        statement = ITEM_COUNTS_SQL.format(view=f"{view}_panes", slide_ms=panes.slide_ms, tasks=tasks_for(spans.count()))
        return stream_sql(batch.sparkSession, spans, f"{view}_panes", statement)

    retain = 2 * (parse_duration_ms(size) + parse_duration_ms(delay))
    return ranking_updates(views, count, "item_id", n, sink, checkpoint, retain, trigger, rank_col="row_num", changes=True)
