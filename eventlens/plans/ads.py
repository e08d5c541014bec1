"""Ad statistics with click-fraud filtering.

A user clicking one ad more than ``limit`` times in a calendar day (in zone
``tz``) is capped: later clicks are dropped from the statistics and the first
one over the cap raises a blacklist warning. The kept clicks are counted per
province (and city) over sliding windows, and ranked per province.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.cap import KEEP, WARN, daily_cap
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import window_counts
from eventlens.plans.common import write_table
from eventlens.sources.tables import distinct_events, read_feed

SIZE = "1 hour"
SLIDE = "5 minutes"
LIMIT = 100
TZ = "+08:00"
TOP_N = 3


def cap_tags(clicks: DataFrame, limit: int = LIMIT, tz: str = TZ, order: str = "event") -> DataFrame:
    """Every click with its day, position and tag, one per ``seq``."""
    rows = distinct_events(clicks.select("seq", "user_id", "ad_id", "province", "city", "epoch_s"))
    return daily_cap(rows, ["user_id", "ad_id"], limit, tz, order=order)


def ad_click_cap_tags(clicks: DataFrame, limit: int = LIMIT, tz: str = TZ) -> DataFrame:
    """``seq, user_id, ad_id, day, click_no, tag`` for every click."""
    return cap_tags(clicks, limit, tz).select("seq", "user_id", "ad_id", "day", "click_no", "tag")


def blacklist_warnings(tagged: DataFrame, limit: int = LIMIT) -> DataFrame:
    """The warning rows of tagged clicks: ``user_id, ad_id, day, ts, warning``."""
    return (tagged.where(F.col("tag") == WARN)
            .select("user_id", "ad_id", "day", F.timestamp_seconds("epoch_s").alias("ts"),
                    F.lit(f"click over{limit}times").alias("warning")))


def ad_blacklist(clicks: DataFrame, limit: int = LIMIT, tz: str = TZ) -> DataFrame:
    """One warning per user, ad and day over the cap."""
    return blacklist_warnings(cap_tags(clicks, limit, tz), limit)


def kept_clicks(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("tag") == KEEP).withColumn("t_ms", F.col("epoch_s") * 1000)


def clicks_by_province(tagged: DataFrame, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Kept clicks per province and window: ``province, window_end, cnt``."""
    counts = window_counts(kept_clicks(tagged), "t_ms", ["province"], size, slide)
    return counts.select("province", "window_end", "cnt")


def ad_clicks_by_province(clicks: DataFrame, size: str = SIZE, slide: str = SLIDE, limit: int = LIMIT,
                          tz: str = TZ) -> DataFrame:
    return clicks_by_province(cap_tags(clicks, limit, tz), size, slide)


def ad_clicks_by_city(clicks: DataFrame, size: str = SIZE, slide: str = SLIDE, limit: int = LIMIT,
                      tz: str = TZ) -> DataFrame:
    """Kept clicks per province, city and window: ``province, city, window_end, cnt``."""
    counts = window_counts(kept_clicks(cap_tags(clicks, limit, tz)), "t_ms", ["province", "city"], size, slide)
    return counts.select("province", "city", "window_end", "cnt")


def hot_ads_by_province(clicks: DataFrame, size: str = SIZE, slide: str = SLIDE, n: int = TOP_N,
                        limit: int = LIMIT, tz: str = TZ) -> DataFrame:
    """Top ``n`` ads per province and window: ``window_end, province, rank, ad_id, cnt``."""
    kept = kept_clicks(cap_tags(clicks, limit, tz)).where(F.col("province").isNotNull())
    counts = window_counts(kept, "t_ms", ["province", "ad_id"], size, slide)
    return (top_n(counts, ["window_end", "province"], "ad_id", n)
            .select("window_end", "province", "rank", "ad_id", "cnt"))


def run_ad_click_cap_tags(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(ad_click_cap_tags(read_feed(spark, data_dir, "ad_clicks")), output)


def run_ad_blacklist(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(ad_blacklist(read_feed(spark, data_dir, "ad_clicks")), output)


def run_ad_clicks_by_province(spark: SparkSession, data_dir: str, output: str | None = None,
                              warnings_output: str | None = None):
    """The province job: counts to ``output``, blacklist warnings as a second output."""
    tagged = cap_tags(read_feed(spark, data_dir, "ad_clicks"))
    if warnings_output:
        write_table(blacklist_warnings(tagged), warnings_output)
    return write_table(clicks_by_province(tagged), output)


def run_ad_clicks_by_city(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(ad_clicks_by_city(read_feed(spark, data_dir, "ad_clicks")), output)


def run_hot_ads_by_province(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(hot_ads_by_province(read_feed(spark, data_dir, "ad_clicks")), output)
