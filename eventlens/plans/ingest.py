"""Ingestion: raw feed lines and web-log lines to typed tables, with a quarantine.

``feed_lines`` holds comma-separated lines of four feeds (``behavior``,
``ad_click``, ``login``, ``order``) with the feed named per line. Each line is
parsed by its feed's layout; unreadable lines are flagged and can be written
to a quarantine table with their raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import parse_duration_ms
from eventlens.plans.common import write_table
from eventlens.plans.items import SIZE, SLIDE, TOP_N, hot_items
from eventlens.sources.lines import MAX_EPOCH_S, PARSERS, line_outcome, parse_access_log, split_quarantine
from eventlens.sources.tables import distinct_events, read_feed
from eventlens.sources.topic import render_csv

OUTPUT_COLUMNS = {
    "behavior": ["seq", "user_id", "item_id", "category_id", "behavior", "ts", "error"],
    "ad_click": ["seq", "user_id", "ad_id", "province", "city", "ts", "error"],
    "login": ["seq", "user_id", "ip", "login_state", "ts", "error"],
    "order": ["seq", "order_id", "event_type", "tx_id", "ts", "error"],
}


def feed_of(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed, one per ``seq``."""
    return distinct_events(feed_lines.where(F.col("feed") == feed).select("seq", "feed", "line"))


def parse_feed(feed_lines: DataFrame, feed: str, on_error: str = "keep") -> DataFrame:
    """Typed rows of one feed with ``error``; see ``eventlens.sources.lines``."""
    return PARSERS[feed](feed_of(feed_lines, feed), on_error=on_error).select(*OUTPUT_COLUMNS[feed])


def ingest_feed(feed_lines: DataFrame, feed: str, output: str | None = None,
                quarantine: str | None = None, on_error: str = "keep") -> DataFrame:
    """Parse one feed; write good rows to ``output`` and bad lines (raw text) to ``quarantine``."""
    # Rejected lines are left out only after the quarantine has them.
    parsed = PARSERS[feed](feed_of(feed_lines, feed), keep_cols=("seq", "feed", "line"),
                           on_error="keep" if on_error == "drop" else on_error)
    if output or quarantine:
        good, bad = split_quarantine(parsed, raw_cols=("seq", "feed", "line"))
        if output:
            write_table(good.drop("feed", "line"), output)
        if quarantine:
            write_table(bad, quarantine)
    return (parsed.where("error is null") if on_error == "drop" else parsed).select(*OUTPUT_COLUMNS[feed])


def hot_items_from_lines(lines: DataFrame, size: str = SIZE, slide: str = SLIDE, n: int = TOP_N,
                         quarantine: str | None = None) -> DataFrame:
    """The most viewed items per sliding window, from raw behaviour lines ``seq, line``.

    The lines may come from text files (``number_lines(read_lines(...))``) or
    from topic messages (``topic_lines``). Unreadable ones don't count; with
    ``quarantine`` they are written there as ``seq, line, error``. Times that a
    timestamp can't hold have no window.
    """
    once = distinct_events(lines.select("seq", "line"))
    good, bad = split_quarantine(PARSERS["behavior"](once, keep_cols=("seq", "line"), epoch_field=None),
                                 raw_cols=("seq", "line"))
    if quarantine:
        write_table(bad, quarantine)
    reach = MAX_EPOCH_S - parse_duration_ms(size) // 1000
    return hot_items(good.where(F.col("epoch_s").between(-reach, reach)), size, slide, n)


def feed_lines_quality(feed_lines: DataFrame) -> DataFrame:
    """Lines per feed and outcome (``ok`` or the rejection reason): ``feed, outcome, lines``."""
    lines = distinct_events(feed_lines.select("seq", "feed", "line"))
    return (lines.select("feed", line_outcome(lines).alias("outcome"))
            .groupBy("feed", "outcome").agg(F.count(F.lit(1)).alias("lines")))


def quarantine_of(feed_lines: DataFrame) -> DataFrame:
    """Bad lines of every feed, and lines of unknown feeds: ``seq, feed, line, error``."""
    lines = distinct_events(feed_lines.select("seq", "feed", "line"))
    outcome = line_outcome(lines)
    return (lines.select("seq", "feed", "line", outcome.alias("error"))
            .where(F.col("error") != "ok"))


def publish_behavior(behavior: DataFrame) -> DataFrame:
    """Behaviour rows as comma-separated messages: ``seq, value``."""
    return render_csv(distinct_events(behavior))


def parsed_access_log(access_log: DataFrame, tz: str = "UTC", on_error: str = "keep") -> DataFrame:
    """Typed requests with ``error``, one per ``seq``."""
    return parse_access_log(distinct_events(access_log.select("seq", "line")), tz=tz, on_error=on_error)


def run_parse_feed(spark: SparkSession, data_dir: str, feed: str, output: str | None = None,
                   quarantine: str | None = None, on_error: str = "keep") -> DataFrame:
    return ingest_feed(read_feed(spark, data_dir, "feed_lines"), feed, output, quarantine, on_error)


def run_parse_behavior_lines(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    return run_parse_feed(spark, data_dir, "behavior", **kwargs)


def run_parse_ad_click_lines(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    return run_parse_feed(spark, data_dir, "ad_click", **kwargs)


def run_parse_login_lines(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    return run_parse_feed(spark, data_dir, "login", **kwargs)


def run_parse_order_lines(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    return run_parse_feed(spark, data_dir, "order", **kwargs)


def run_hot_items_from_lines(spark: SparkSession, data_dir: str, output: str | None = None,
                             quarantine: str | None = None, size: str = SIZE, slide: str = SLIDE,
                             n: int = TOP_N) -> DataFrame:
    """From raw lines to a results table of rankings, with a quarantine beside it."""
    lines = feed_of(read_feed(spark, data_dir, "feed_lines"), "behavior")
    return write_table(hot_items_from_lines(lines, size, slide, n, quarantine), output)


def run_feed_lines_quality(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return write_table(feed_lines_quality(read_feed(spark, data_dir, "feed_lines")), output)


def run_feed_lines_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every rejected raw line of ``feed_lines`` with its feed, text and reason."""
    return write_table(quarantine_of(read_feed(spark, data_dir, "feed_lines")), output)


def run_publish_feed_topic(spark: SparkSession, data_dir: str, servers: str | None = None,
                           topic: str | None = None) -> DataFrame:
    """Render the behaviour feed as messages; with ``servers`` and ``topic``, publish them."""
    messages = publish_behavior(read_feed(spark, data_dir, "user_behavior"))
    if servers and topic:
        from eventlens.sources.topic import write_topic
        write_topic(messages, servers, topic)
    return messages


def run_parse_access_log(spark: SparkSession, data_dir: str, tz: str = "UTC", output: str | None = None,
                         quarantine: str | None = None, on_error: str = "keep") -> DataFrame:
    """Parse the web log; good rows to ``output``, unreadable lines with their text to ``quarantine``."""
    log = read_feed(spark, data_dir, "access_log")
    if output or quarantine:
        parsed = parse_access_log(distinct_events(log.select("seq", "line")), tz=tz, keep_cols=("seq", "line"),
                                  on_error="keep" if on_error == "drop" else on_error)
        good, bad = split_quarantine(parsed, raw_cols=("seq", "line"))
        if output:
            write_table(good.drop("line"), output)
        if quarantine:
            write_table(bad, quarantine)
    return parsed_access_log(log, tz, on_error)
