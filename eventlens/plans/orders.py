"""Order payment timeouts.

Each created order is ``paid`` when the first payment of the same order that
follows the create (in ``(epoch_s, seq)`` order) comes less than ``within``
after it, otherwise ``timeout``. Payments without a create give no result row
and are reported separately for reconciliation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import parse_duration_ms
from eventlens.operators.sequences import followed_by
from eventlens.operators.windows import floor_div, window_end_ts
from eventlens.plans.common import write_table
from eventlens.sources.tables import distinct_events, read_feed

WITHIN = "15 minutes"
CREATE, PAY = "create", "pay"
PAID, TIMEOUT = "paid", "timeout"


def _orders(events: DataFrame) -> DataFrame:
    return distinct_events(events.select("seq", "order_id", "event_type", "tx_id", "epoch_s"))


def _status(orders: DataFrame, within_s: int, as_of_s: int | None) -> DataFrame:
    created = followed_by(orders, ["order_id"], F.col("event_type") == CREATE, F.col("event_type") == PAY,
                          t="epoch_s", carry=("tx_id",), within=within_s)
    paid = F.col("next_t").isNotNull() & ((F.col("next_t") - F.col("epoch_s")) < within_s)
    result = F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMEOUT))
    out = created.select(
        "order_id", F.col("seq").alias("create_seq"), F.timestamp_seconds("epoch_s").alias("create_ts"),
        result.alias("result"),
        F.when(paid, F.timestamp_seconds("next_t")).alias("pay_ts"),
        F.when(paid, F.col("next_tx_id")).alias("tx_id"),
        (F.col("epoch_s") + F.lit(within_s)).alias("_due"))
    if as_of_s is not None:
        out = out.where((F.col("result") == PAID) | (F.col("_due") <= as_of_s))
    return out.drop("_due")


def order_pay_status(events: DataFrame, within: str = WITHIN) -> DataFrame:
    """One row per create: ``order_id, create_seq, create_ts, result, pay_ts, tx_id``."""
    return _status(_orders(events), parse_duration_ms(within) // 1000, None)


def order_pay_status_as_of(events: DataFrame, as_of, within: str = WITHIN) -> DataFrame:
    """Labels as known at ``as_of`` (a timestamp or epoch seconds); orders not yet due are left out."""
    as_of_s = _epoch_seconds(as_of)
    seen = _orders(events).where(F.col("epoch_s") <= as_of_s)
    return _status(seen, parse_duration_ms(within) // 1000, as_of_s)


def order_pay_status_hourly(events: DataFrame, within: str = WITHIN, size: str = "1 hour") -> DataFrame:
    """Created, paid and timed-out orders per hour of creation: ``window_end, created, paid, timeout``."""
    size_ms = parse_duration_ms(size)
    status = order_pay_status(events, within)
    idx = floor_div(F.unix_millis("create_ts"), size_ms)
    return (status.groupBy(idx.alias("idx"))
            .agg(F.count(F.lit(1)).alias("created"),
                 F.count(F.when(F.col("result") == PAID, 1)).alias("paid"),
                 F.count(F.when(F.col("result") == TIMEOUT, 1)).alias("timeout"))
            .select(window_end_ts(F.col("idx"), size_ms).alias("window_end"), "created", "paid", "timeout"))


def order_orphan_pays(events: DataFrame) -> DataFrame:
    """Payments whose order has no create anywhere: ``order_id, seq, pay_ts, tx_id``."""
    orders = _orders(events)
    creates = orders.where(F.col("event_type") == CREATE).select("order_id").distinct()
    pays = orders.where(F.col("event_type") == PAY)
    return (pays.join(creates, "order_id", "left_anti")
            .select("order_id", "seq", F.timestamp_seconds("epoch_s").alias("pay_ts"), "tx_id"))


def _epoch_seconds(value) -> int:
    import datetime as _dt
    if isinstance(value, (int,)):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(value.timestamp())
    raise TypeError("as_of must be epoch seconds, an ISO text or a datetime")


def run_order_pay_status(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(order_pay_status(read_feed(spark, data_dir, "order_events")), output)


def run_order_pay_status_as_of(spark: SparkSession, data_dir: str, as_of=None, output: str | None = None):
    """Without ``as_of``, the moment halfway through the feed's event-time range."""
    events = read_feed(spark, data_dir, "order_events")
    if as_of is None:
        lo, hi = events.agg(F.min("epoch_s"), F.max("epoch_s")).first()
        as_of = (lo + hi) // 2 if lo is not None else 0
    return write_table(order_pay_status_as_of(events, as_of), output)


def run_order_pay_status_hourly(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(order_pay_status_hourly(read_feed(spark, data_dir, "order_events")), output)


def run_order_orphan_pays(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(order_orphan_pays(read_feed(spark, data_dir, "order_events")), output)
