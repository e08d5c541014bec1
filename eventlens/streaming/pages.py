"""The live hot-pages job: ranking revisions and a late-row sink.

Raw web-server lines are parsed as they arrive. A page request counts in those
of its 10-minute windows that still accept it: their end, and a minute of
lateness, must lie after the watermark at its arrival. That watermark is the
largest time among all readable rows that arrived earlier, less the delay; its
maximum is carried from batch to batch. So rankings are those of the batch job,
however the feed is cut into batches, and are written again as late rows revise
them. Rows that every window refuses go to a sink of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import parse_duration_ms
from eventlens.operators.arrival import arrival_watermark
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import (EXPLODE_MAX_WINDOWS, floor_div, interval_counts, window_end_ts, window_geometry,
                                         window_index_range)
from eventlens.plans.traffic import PAGE_DELAY, PAGE_LATENESS, PAGE_SIZE, PAGE_SLIDE, PAGE_TOP_N, page_requests
from eventlens.sources.lines import parse_access_log
from eventlens.streaming.sinks import newest_before, start, write_batch, write_newest
from eventlens.streaming.tables import PartTable, SeenRows

RANKED = ["window_end", "rank", "url", "cnt"]


def hot_pages_stream(lines: DataFrame, sink: str, checkpoint: str, size: str = PAGE_SIZE, slide: str = PAGE_SLIDE,
                     n: int = PAGE_TOP_N, delay: str = PAGE_DELAY, lateness: str = PAGE_LATENESS, tz: str = "UTC",
                     stretch: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Top-``n`` page rankings per window, revised as late rows arrive.

    Each micro-batch writes the rankings that changed to ``sink/rankings`` (``rankings.latest_rankings`` gives the
    current ones) and the requests refused by every window to ``sink/late``. What is kept between batches, per
    ``stretch`` of time, is the number of requests by page and accepting windows, until the last of these windows refuses
    all rows.
    """
    size_ms, slide_ms, m = window_geometry(size, slide)
    delay_ms, lateness_ms = parse_duration_ms(delay), parse_duration_ms(lateness)
    per_part = parse_duration_ms(stretch) // slide_ms
    root = sink.rstrip("/")
    seen = SeenRows(f"{root}/_seen")
    spans = PartTable(f"{root}/_spans", "url string, lo long, hi long, n long")
    tops = PartTable(f"{root}/_top", "window_end timestamp, rank int, url string, cnt long")

    def rank(held: DataFrame) -> DataFrame:
        counts = interval_counts(held, ["url"], weight="n", method="explode" if m <= EXPLODE_MAX_WINDOWS else "sweep",
                                 chunk=max(4 * m, 256), may_be_empty=False)
        ranked = top_n(counts.withColumn("window_end", window_end_ts(F.col("idx"), slide_ms)), ["window_end"], "url", n)
        return ranked.select(*RANKED, floor_div(F.col("idx"), per_part).alias("part"))

    def revise(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = seen.unseen(batch, batch_id).persist()
        req = parse_access_log(new, tz=tz, on_error="drop").drop("error").withColumn("t_ms", F.unix_millis("ts"))
        carried = newest_before(spark, f"{root}/_max", batch_id)
        before = F.greatest(F.col("wm_prev"), F.lit(carried).cast("long"))
        lo, hi = window_index_range(F.col("t_ms"), size_ms, slide_ms, before - F.lit(delay_ms), lateness_ms)
        marked = arrival_watermark(req, "t_ms")
        pages = marked.where(page_requests(marked)).withColumns({"lo": lo, "hi": hi}).persist()
        try:
            write_batch(pages.where("lo > hi").select("seq", "ip", "ident", "ts", "method", "url"), f"{root}/late", batch_id)
            touched = F.explode(F.sequence(floor_div(F.col("lo"), per_part), floor_div(F.col("hi"), per_part)))
            first = F.col("part") * per_part
            cut = pages.where("lo <= hi").select("url", "lo", "hi", touched.alias("part")).select(
                "url", "part", F.greatest("lo", first).alias("lo"), F.least("hi", first + (per_part - 1)).alias("hi"))
            # No row to come is accepted by the windows before this one.
            first_open = None if carried is None else (carried - delay_ms + 1 - lateness_ms) // slide_ms // per_part
            held, parts = spans.merge(cut.withColumn("n", F.lit(1).cast("long")), batch_id, lambda both: both.groupBy(
                "part", "url", "lo", "hi").agg(F.sum("n").alias("n")), first_open)
            if parts:
                tops.replace(rank(held), batch_id, parts, first_open)
            now = tops.read(spark, parts, batch_id + 1).select(*RANKED)
            moved = now.exceptAll(tops.read(spark, parts, batch_id).select(*RANKED)).select("window_end").distinct()
            write_batch(now.join(moved, "window_end").select(*RANKED), f"{root}/rankings", batch_id)
            newest = max((t for t in (carried, req.agg(F.max("t_ms")).first()[0]) if t is not None), default=None)
            write_newest(spark, f"{root}/_max", batch_id, newest)
            seen.add(new, batch_id)
        finally:
            pages.unpersist()
            new.unpersist()

    return start(lines.select("seq", "line"), checkpoint, "append", foreach_batch=revise, trigger=trigger)
