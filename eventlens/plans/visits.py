"""What users do over a visit and after a click: sessions, conversions and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import parse_duration_ms
from eventlens.operators.sequences import latest_before
from eventlens.operators.sessions import sessions
from eventlens.operators.windows import window_counts
from eventlens.plans.ads import LIMIT, TZ, cap_tags, kept_clicks
from eventlens.plans.common import write_table
from eventlens.sources.tables import distinct_events, read_feed


def user_sessions(behavior: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits of each user, split at pauses of ``gap`` or more.

    Columns ``user_id, session_start, session_end, events, views, buys``.
    Events of every behaviour belong to a visit, null ones too.
    """
    rows = distinct_events(behavior.select("seq", "user_id", "behavior", "epoch_s"))
    visits = sessions(rows, ["user_id"], "epoch_s", parse_duration_ms(gap) // 1000, {
        "events": F.lit(1).cast("long"),
        "views": F.col("behavior").eqNullSafe("pv").cast("long"),
        "buys": F.col("behavior").eqNullSafe("buy").cast("long")})
    return visits.select("user_id", F.timestamp_seconds("first_t").alias("session_start"),
                         F.timestamp_seconds("last_t").alias("session_end"), "events", "views", "buys")


def ad_conversions(clicks: DataFrame, behavior: DataFrame, within: str = "24 hours", limit: int = LIMIT,
                   tz: str = TZ) -> DataFrame:
    """Valid clicks per ad and the purchases that followed: ``ad_id, clicks, purchases, buyers``.

    Clicks over the daily cap are ignored. A purchase is credited to the ad of
    the user's latest click before it, if that is less than ``within`` ago.
    """
    valid = kept_clicks(cap_tags(clicks, limit, tz)).select("user_id", "ad_id", "epoch_s", "seq")
    bought = distinct_events(behavior.where(F.col("behavior") == "buy").select("seq", "user_id", "epoch_s"))
    rows = valid.unionByName(bought, allowMissingColumns=True)
    found = latest_before(rows, ["user_id"], F.col("ad_id").isNotNull(), "ad_id", t="epoch_s")
    is_click = F.col("ad_id").isNotNull()
    recent = F.col("epoch_s") - F.col("last_t") < parse_duration_ms(within) // 1000
    # First per user, so that counting buyers needs no distinct and a popular ad is shared among tasks.
    per_user = (found.select("user_id", is_click.alias("_click"),
                             F.when(is_click, F.col("ad_id")).when(recent, F.col("last_ad_id")).alias("ad_id"))
                .where("ad_id is not null").groupBy("ad_id", "user_id")
                .agg(F.count_if("_click").alias("clicks"), F.count_if(~F.col("_click")).alias("purchases")))
    return per_user.groupBy("ad_id").agg(F.sum("clicks").alias("clicks"), F.sum("purchases").alias("purchases"),
                                         F.count_if(F.col("purchases") > 0).alias("buyers"))


def purchase_value(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """Number and total value of purchases per tumbling window: ``window_end, purchases, total``.

    Rows equal in every column are one event. Windows without purchases are
    left out; a window whose total is zero is not. Null values add nothing.
    """
    bought = events.where((F.col("event_type") == "purchase") & F.col("ts").isNotNull()).distinct()
    timed = bought.select(F.unix_millis(F.col("ts").cast("timestamp")).alias("t_ms"), "value")
    sums = window_counts(timed, "t_ms", [], size, extra_weights={"total": "value"})
    return sums.select("window_end", F.col("cnt").alias("purchases"), "total")


def run_user_sessions(spark: SparkSession, data_dir: str, output: str | None = None,
                      gap: str = "30 minutes") -> DataFrame:
    return write_table(user_sessions(read_feed(spark, data_dir, "user_behavior"), gap), output)


def run_ad_conversions(spark: SparkSession, data_dir: str, output: str | None = None,
                       within: str = "24 hours") -> DataFrame:
    return write_table(ad_conversions(read_feed(spark, data_dir, "ad_clicks"),
                                      read_feed(spark, data_dir, "user_behavior"), within), output)


def run_purchase_value(spark: SparkSession, data_dir: str, output: str | None = None,
                       size: str = "1 hour") -> DataFrame:
    return write_table(purchase_value(read_feed(spark, data_dir, "events"), size), output)
