"""Schemas of the raw feeds and of the typed events the parsers produce."""

from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("seq", T.LongType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

MARKETING_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("epoch_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
])

AD_CLICKS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("seq", T.LongType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("login_state", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("seq", T.LongType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("seq", T.LongType()),
])

FEED_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "access_log": ACCESS_LOG,
    "marketing_events": MARKETING_EVENTS,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "feed_lines": FEED_LINES,
    "events": EVENTS,
}

# Typed records produced by the line parsers (field name, type), in line order.
BEHAVIOR_LAYOUT = [("user_id", "long"), ("item_id", "long"), ("category_id", "int"),
                   ("behavior", "string"), ("epoch_s", "long")]
AD_CLICK_LAYOUT = [("user_id", "long"), ("ad_id", "long"), ("province", "string"),
                   ("city", "string"), ("epoch_s", "long")]
LOGIN_LAYOUT = [("user_id", "long"), ("ip", "string"), ("login_state", "string"),
                ("epoch_s", "long")]
ORDER_LAYOUT = [("order_id", "long"), ("event_type", "string"), ("tx_id", "string"),
                ("epoch_s", "long")]

FEED_LAYOUTS = {
    "behavior": BEHAVIOR_LAYOUT,
    "ad_click": AD_CLICK_LAYOUT,
    "login": LOGIN_LAYOUT,
    "order": ORDER_LAYOUT,
}
