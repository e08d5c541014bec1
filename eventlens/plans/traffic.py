"""Traffic: page views, unique visitors, top pages and web-log counts.

Shop traffic comes from the behaviour feed (``behavior = 'pv'`` rows); web
traffic from raw web-server lines parsed with ``parse_access_log``. Windows
are tumbling hours unless stated; the hot-pages ranking uses 10-minute
windows sliding by 5 seconds with an arrival-order watermark, so rows late by
up to the allowed lateness still revise their windows and rows later than
every window go to a late output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.hashing import DEFAULT_BITS, DEFAULT_SEED, bloom_offset
from eventlens.functions.text import is_page
from eventlens.functions.time import parse_duration_ms
from eventlens.operators.arrival import arrival_watermark
from eventlens.operators.distinct import (approx_distinct_per_window, bitset_count_per_window,
                                          distinct_per_window, running_distinct)
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import (floor_div, window_counts, window_end_ts, window_geometry,
                                         window_index_range)
from eventlens.plans.common import write_table
from eventlens.sources.lines import parse_access_log
from eventlens.sources.tables import distinct_events, read_feed

HOUR = "1 hour"
PAGE_SIZE = "10 minutes"
PAGE_SLIDE = "5 seconds"
PAGE_TOP_N = 3
PAGE_DELAY = "1 second"
PAGE_LATENESS = "1 minute"


def _hour_index(epoch_s: Column, size: str) -> tuple[Column, int]:
    size_ms = parse_duration_ms(size)
    return floor_div(epoch_s * F.lit(1000), size_ms), size_ms


def _page_view_rows(behavior: DataFrame) -> DataFrame:
    return behavior.where(F.col("behavior") == "pv")


# ------------------------------------------------------------ shop traffic

def page_views(behavior: DataFrame, size: str = HOUR, salt: int | None = None) -> DataFrame:
    """Page views per tumbling window: ``window_end, pv``.

    Counting is combined on the map side, so a busy window never gathers its
    rows in one task. ``salt`` first counts under that many sub-keys of
    ``hash(seq)`` and then adds the partial counts; the result is the same.
    """
    pv = distinct_events(_page_view_rows(behavior).select("seq", "epoch_s"))
    idx, size_ms = _hour_index(F.col("epoch_s"), size)
    rows = pv.select(idx.alias("idx"), "seq")
    if salt:
        counts = (rows.groupBy("idx", F.pmod(F.hash("seq"), F.lit(salt)).alias("_salt"))
                  .agg(F.count(F.lit(1)).alias("_c"))
                  .groupBy("idx").agg(F.sum("_c").alias("pv")))
    else:
        counts = rows.groupBy("idx").agg(F.count(F.lit(1)).alias("pv"))
    return counts.select(window_end_ts(F.col("idx"), size_ms).alias("window_end"), "pv")


def unique_visitors(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Exact distinct page-view users per tumbling window: ``window_end, uv``.

    Replayed copies carry the same user, so no ``seq`` deduplication is needed.
    """
    idx, size_ms = _hour_index(F.col("epoch_s"), size)
    counts = distinct_per_window(_page_view_rows(behavior), idx, "user_id")
    return counts.select(window_end_ts(F.col("idx"), size_ms).alias("window_end"), "uv")


def unique_visitors_approx(behavior: DataFrame, size: str = HOUR, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct page-view users per window: ``window_end, uv``."""
    idx, size_ms = _hour_index(F.col("epoch_s"), size)
    counts = approx_distinct_per_window(_page_view_rows(behavior), idx, "user_id", rsd=rsd)
    return counts.select(window_end_ts(F.col("idx"), size_ms).alias("window_end"), "uv")


def visitor_bloom_offsets(behavior: DataFrame, bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Bit offset of every distinct user of the feed: ``user_id, offset``."""
    users = behavior.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return users.select("user_id", bloom_offset("user_id", bits, seed).alias("offset"))


def unique_visitors_bloom(behavior: DataFrame, size: str = HOUR, bits: int = DEFAULT_BITS,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Distinct bit offsets of page-view users per tumbling window: ``window_end, uv``.

    A one-hash bit set of ``bits`` bits per window, kept as bounded bitmaps.
    Never above the exact count; equal to it when no two users share a bit.
    """
    idx, size_ms = _hour_index(F.col("epoch_s"), size)
    counts = bitset_count_per_window(_page_view_rows(behavior), idx, bloom_offset("user_id", bits, seed))
    return counts.select(window_end_ts(F.col("idx"), size_ms).alias("window_end"), "uv")


def unique_visitors_running(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """A row per first page view of a user in its window: ``window_end, user_id, seq, uv``."""
    idx, size_ms = _hour_index(F.col("epoch_s"), size)
    rows = _page_view_rows(behavior).select("epoch_s", "user_id", "seq")
    runs = running_distinct(rows, idx, F.col("user_id"), carry=("user_id",))
    return runs.select(window_end_ts(F.col("idx"), size_ms).alias("window_end"), "user_id", "seq", "uv")


def unique_visitors_bloom_running(behavior: DataFrame, size: str = HOUR, bits: int = DEFAULT_BITS,
                                  seed: int = DEFAULT_SEED) -> DataFrame:
    """A row per page view that sets a clear bit of its window's bit set: ``window_end, user_id, seq, uv``."""
    idx, size_ms = _hour_index(F.col("epoch_s"), size)
    rows = _page_view_rows(behavior).select("epoch_s", "user_id", "seq")
    runs = running_distinct(rows, idx, bloom_offset("user_id", bits, seed), carry=("user_id",))
    return runs.select(window_end_ts(F.col("idx"), size_ms).alias("window_end"), "user_id", "seq", "uv")


# ------------------------------------------------------------- web traffic

REQUEST_COLUMNS = ("ip", "ident", "ts", "method", "url")


def requests_of(access_log: DataFrame, tz: str = "UTC", cols: tuple[str, ...] = REQUEST_COLUMNS,
                pages_only: bool = False) -> DataFrame:
    """Parsed, readable request rows, one per ``seq``, with ``t_ms``.

    Only ``cols`` are kept (and, with ``pages_only``, only GET page requests)
    before replayed copies are removed, so the exchange carries no more.
    """
    parsed = parse_access_log(access_log.select("seq", "line"), tz=tz, on_error="drop")
    if pages_only:
        parsed = parsed.where(page_requests(parsed))
    keep = [c for c in ("ts", *cols) if c in REQUEST_COLUMNS]
    return distinct_events(parsed.select("seq", *dict.fromkeys(keep))).withColumn("t_ms", F.unix_millis("ts"))


def page_requests(requests: DataFrame) -> Column:
    """GET requests for pages (not static files); the method compares exactly."""
    return (F.col("method") == "GET") & is_page("url")


def url_hits_hourly(access_log: DataFrame, size: str = HOUR, tz: str = "UTC") -> DataFrame:
    """GET page requests per url and tumbling window: ``url, window_end, cnt``."""
    req = requests_of(access_log, tz, cols=("url",), pages_only=True)
    return window_counts(req, "t_ms", ["url"], size).select("url", "window_end", "cnt")


def unique_ips_hourly(access_log: DataFrame, size: str = HOUR, tz: str = "UTC") -> DataFrame:
    """Exact distinct client addresses of GET page requests per window: ``window_end, uv``."""
    req = parse_access_log(access_log.select("seq", "line"), tz=tz, on_error="drop")
    req = req.where(page_requests(req))
    size_ms = parse_duration_ms(size)
    counts = distinct_per_window(req, floor_div(F.unix_millis("ts"), size_ms), "ip")
    return counts.select(window_end_ts(F.col("idx"), size_ms).alias("window_end"), "uv")


def unique_ips_approx(access_log: DataFrame, size: str = HOUR, tz: str = "UTC", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per window: ``window_end, uv``."""
    req = parse_access_log(access_log.select("seq", "line"), tz=tz, on_error="drop")
    req = req.where(page_requests(req))
    size_ms = parse_duration_ms(size)
    counts = approx_distinct_per_window(req, floor_div(F.unix_millis("ts"), size_ms), "ip", rsd=rsd)
    return counts.select(window_end_ts(F.col("idx"), size_ms).alias("window_end"), "uv")


def _watermarked_requests(access_log: DataFrame, size: str, slide: str, delay: str, lateness: str,
                     tz: str, chunk: int | None) -> tuple[DataFrame, Column, Column]:
    size_ms, slide_ms, _ = window_geometry(size, slide)
    req = requests_of(access_log, tz)
    kwargs = {"chunk": chunk} if chunk else {}
    req = arrival_watermark(req, "t_ms", **kwargs)
    wm = F.col("wm_prev") - F.lit(parse_duration_ms(delay))
    lo, hi = window_index_range(F.col("t_ms"), size_ms, slide_ms, wm, parse_duration_ms(lateness))
    return req, lo, hi


def page_request_counts(access_log: DataFrame, size: str = PAGE_SIZE, slide: str = PAGE_SLIDE,
                        delay: str = PAGE_DELAY, lateness: str = PAGE_LATENESS, tz: str = "UTC",
                        chunk: int | None = None) -> DataFrame:
    """Requests per page url and sliding window after late-row handling: ``url, window_end, cnt``.

    The watermark follows every readable request in arrival order; a window
    ending at ``end`` takes a row while ``wm < end - 1 ms + lateness``.
    """
    size_ms, slide_ms, _ = window_geometry(size, slide)
    parsed = parse_access_log(access_log.select("seq", "line"), tz=tz, on_error="drop")
    # Other requests only move the watermark, so their urls stay behind.
    page = F.when(page_requests(parsed), F.col("url")).alias("url")
    req = distinct_events(parsed.select("seq", "ts", page)).withColumn("t_ms", F.unix_millis("ts"))
    kwargs = {"chunk": chunk} if chunk else {}
    req = arrival_watermark(req, "t_ms", **kwargs).where(F.col("url").isNotNull())
    wm = F.col("wm_prev") - F.lit(parse_duration_ms(delay))
    counts = window_counts(req, "t_ms", ["url"], size, slide, wm_ms=wm,
                           lateness_ms=parse_duration_ms(lateness))
    return counts.select("url", "window_end", "cnt")


def hot_pages(access_log: DataFrame, size: str = PAGE_SIZE, slide: str = PAGE_SLIDE, n: int = PAGE_TOP_N,
              delay: str = PAGE_DELAY, lateness: str = PAGE_LATENESS, tz: str = "UTC") -> DataFrame:
    """Top ``n`` page urls per sliding window: ``window_end, rank, url, cnt`` (ties by smaller url)."""
    counts = page_request_counts(access_log, size, slide, delay, lateness, tz)
    return top_n(counts, ["window_end"], "url", n).select("window_end", "rank", "url", "cnt")


def hot_pages_late_rows(access_log: DataFrame, size: str = PAGE_SIZE, slide: str = PAGE_SLIDE,
                        delay: str = PAGE_DELAY, lateness: str = PAGE_LATENESS, tz: str = "UTC",
                        chunk: int | None = None) -> DataFrame:
    """Page requests refused by every window they belong to: ``seq, ip, ident, ts, method, url``."""
    req, lo, hi = _watermarked_requests(access_log, size, slide, delay, lateness, tz, chunk)
    return (req.where(page_requests(req) & (lo > hi))
            .select("seq", "ip", "ident", "ts", "method", "url"))


# ------------------------------------------------------------ entry points

def run_page_views(spark: SparkSession, data_dir: str, output: str | None = None, salt: int | None = None):
    return write_table(page_views(read_feed(spark, data_dir, "user_behavior"), salt=salt), output)


def run_unique_visitors(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(unique_visitors(read_feed(spark, data_dir, "user_behavior")), output)


def run_unique_visitors_approx(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(unique_visitors_approx(read_feed(spark, data_dir, "user_behavior")), output)


def run_visitor_bloom_offsets(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(visitor_bloom_offsets(read_feed(spark, data_dir, "user_behavior")), output)


def run_unique_visitors_bloom(spark: SparkSession, data_dir: str, output: str | None = None,
                              bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED):
    return write_table(unique_visitors_bloom(read_feed(spark, data_dir, "user_behavior"), bits=bits, seed=seed),
                       output)


def run_unique_visitors_running(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(unique_visitors_running(read_feed(spark, data_dir, "user_behavior")), output)


def run_unique_visitors_bloom_running(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(unique_visitors_bloom_running(read_feed(spark, data_dir, "user_behavior")), output)


def run_url_hits_hourly(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(url_hits_hourly(read_feed(spark, data_dir, "access_log")), output)


def run_unique_ips_hourly(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(unique_ips_hourly(read_feed(spark, data_dir, "access_log")), output)


def run_unique_ips_approx(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(unique_ips_approx(read_feed(spark, data_dir, "access_log")), output)


def run_hot_pages(spark: SparkSession, data_dir: str, output: str | None = None,
                  late_output: str | None = None):
    """The hot-pages job: the ranking, and with ``late_output`` the late rows beside it."""
    log = read_feed(spark, data_dir, "access_log")
    if late_output:
        write_table(hot_pages_late_rows(log), late_output)
    return write_table(hot_pages(log), output)


def run_page_request_counts(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(page_request_counts(read_feed(spark, data_dir, "access_log")), output)


def run_hot_pages_late_rows(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(hot_pages_late_rows(read_feed(spark, data_dir, "access_log")), output)
