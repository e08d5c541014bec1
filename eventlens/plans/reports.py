"""Reports on the shop as a whole: its daily figures, its users' return, its channels, and items viewed in a row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import parse_duration_ms
from eventlens.operators.ranking import top_n
from eventlens.operators.sequences import match_sequence
from eventlens.plans.ads import cap_tags
from eventlens.plans.common import write_table
from eventlens.plans.logins import login_fail_runs
from eventlens.plans.orders import order_pay_status
from eventlens.sources.tables import distinct_events, read_feed

DAILY = ("views", "visitors", "buys", "installs", "ad_clicks", "login_alerts", "paid", "timeout")


def _day(epoch_s: str | Column = "epoch_s") -> Column:
    return F.to_date(F.timestamp_seconds(epoch_s)).alias("day")


def shop_daily_report(behavior: DataFrame, marketing: DataFrame, clicks: DataFrame, logins: DataFrame,
                      orders: DataFrame) -> DataFrame:
    """The shop's figures of each UTC day with an event in any feed: ``day`` and the columns of ``DAILY``.

    Ad clicks are those within the daily cap, login alerts are runs of three failures on the day they end, and orders
    count on the day they were created. Nothing to count gives 0.
    """
    users = distinct_events(behavior.select("seq", "user_id", "behavior", "epoch_s")).groupBy(_day(), "user_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("buys"))
    orders_made = order_pay_status(orders).groupBy(F.to_date("create_ts").alias("day"))
    parts = [
        users.groupBy("day").agg(F.sum("views").alias("views"), F.count_if(F.col("views") > 0).alias("visitors"),
                                 F.sum("buys").alias("buys")),
        distinct_events(marketing.select("seq", "behavior", "epoch_ms")).groupBy(
            F.to_date(F.timestamp_millis("epoch_ms")).alias("day")).agg(F.count_if(F.col("behavior") == "INSTALL").alias("installs")),
        cap_tags(clicks).drop("day").groupBy(_day()).agg(F.count_if(F.col("tag") == "keep").alias("ad_clicks")),
        login_fail_runs(logins).groupBy(F.to_date("last_fail_ts").alias("day")).agg(F.count("*").alias("login_alerts")),
        orders_made.agg(*[F.count_if(F.col("result") == r).alias(r) for r in ("paid", "timeout")]),
        logins.select(_day()).distinct(), orders.select(_day()).distinct()]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return days.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in DAILY])


def next_items(behavior: DataFrame, n: int = 5, gap: str = "30 minutes") -> DataFrame:
    """The ``n`` items most often viewed right after each item: ``item_id, rank, next_item_id, cnt``.

    Counted are pairs of different items that a user views one directly after the other, less than ``gap`` apart.
    """
    views = distinct_events(behavior.where(F.col("behavior") == "pv").select("seq", "user_id", "item_id", "epoch_s"))
    pairs = match_sequence(views, ["user_id"], [F.lit(True)] * 2, parse_duration_ms(gap) // 1000, t="epoch_s", carry=("item_id",))
    steps = pairs.select(F.col("item_id")[0].alias("item_id"), F.col("item_id")[1].alias("next_item_id")).where("item_id != next_item_id")
    counts = steps.groupBy("item_id", "next_item_id").agg(F.count("*").alias("cnt"))
    return top_n(counts, ["item_id"], "next_item_id", n).select("item_id", "rank", "next_item_id", "cnt")


def channel_acquisition(marketing: DataFrame, behavior: DataFrame) -> DataFrame:
    """Users won by each channel and what they bought since: ``channel, users, buyers, purchases``.

    The channel of a user's first install wins the user. A null channel is a channel of its own.
    """
    installs = distinct_events(marketing.where(F.col("behavior") == "INSTALL").select("seq", "user_id", "channel", "epoch_ms"))
    won = installs.groupBy("user_id").agg(F.min(F.struct("epoch_ms", "seq", "channel")).alias("first"))
    bought = distinct_events(behavior.where(F.col("behavior") == "buy").select("seq", "user_id", "epoch_s")).groupBy(
        "user_id", "epoch_s").agg(F.count("*").alias("n"))
    since = F.when(F.col("epoch_s") * 1000 >= F.col("first.epoch_ms"), F.col("n")).otherwise(0)
    users = won.join(bought, "user_id", "left").groupBy("user_id", "first.channel").agg(F.sum(since).alias("n"))
    return users.groupBy("channel").agg(F.count("*").alias("users"), F.count_if(F.col("n") > 0).alias("buyers"),
                                        F.sum("n").alias("purchases"))


def user_retention_daily(behavior: DataFrame) -> DataFrame:
    """Users by the day they were first seen and the days until they came back.

    Columns ``first_day, days_later, new_users, active_users``. Events of every behaviour count.
    """
    days = behavior.select("user_id", _day()).distinct()
    first = F.min("day").over(Window.partitionBy("user_id")).alias("first_day")
    active = days.select(first, "day").groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count("*").alias("active_users"))
    new = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return active.select("first_day", "days_later", new.alias("new_users"), "active_users")


def run_shop_daily_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    feeds = ("user_behavior", "marketing_events", "ad_clicks", "login_events", "order_events")
    return write_table(shop_daily_report(*[read_feed(spark, data_dir, f) for f in feeds]), output)


def run_next_items(spark: SparkSession, data_dir: str, output: str | None = None, n: int = 5, gap: str = "30 minutes") -> DataFrame:
    return write_table(next_items(read_feed(spark, data_dir, "user_behavior"), n, gap), output)


def run_channel_acquisition(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return write_table(channel_acquisition(read_feed(spark, data_dir, "marketing_events"),
                                           read_feed(spark, data_dir, "user_behavior")), output)


def run_user_retention_daily(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return write_table(user_retention_daily(read_feed(spark, data_dir, "user_behavior")), output)
