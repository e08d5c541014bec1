"""Login-failure detection: pairs, bursts, runs and spraying from one address.

A failure is a login whose state is exactly ``'fail'``; any other state,
``'FAIL'`` and null included, is a non-failure and breaks a pattern. Rows
are taken per user in event-time order ``(epoch_s, seq)`` unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import parse_duration_ms
from eventlens.operators.positions import positions
from eventlens.operators.sequences import adjacent_pairs, anchored_bursts, consecutive, match_sequence, time_buckets
from eventlens.operators.windows import floor_div
from eventlens.plans.common import write_table
from eventlens.sources.tables import distinct_events, read_feed

FAIL = "fail"
PAIR_WITHIN = "2 seconds"
RUN_TIMES = 3
RUN_WITHIN = "5 seconds"
STAGE_WITHIN = "3 seconds"


def _seconds(duration: str | int) -> int:
    return parse_duration_ms(duration) // 1000 if isinstance(duration, str) else int(duration)


def _logins(events: DataFrame, *cols: str) -> DataFrame:
    rows = distinct_events(events.select("seq", "user_id", "login_state", "epoch_s", *cols))
    return rows.withColumnRenamed("epoch_s", "t")


def _is_fail():
    return F.coalesce(F.col("login_state") == FAIL, F.lit(False))


def _alert(matches: DataFrame, key: str, warning: str | None, extra=()) -> DataFrame:
    cols = [key, F.timestamp_seconds("first_t").alias("first_fail_ts"),
            F.timestamp_seconds("last_t").alias("last_fail_ts"), "first_seq", "last_seq", *extra]
    if warning is not None:
        cols.append(F.lit(warning).alias("warning"))
    return matches.select(*cols)


def login_fail_pairs(events: DataFrame, within: str | int = PAIR_WITHIN, order: str = "event") -> DataFrame:
    """A failure directly after another failure of the user, at most ``within`` apart.

    ``order='seq'`` pairs rows in arrival order with a signed gap, so an older
    failure arriving later always pairs. Columns ``user_id, first_fail_ts, last_fail_ts, first_seq, last_seq, warning``.
    """
    secs = _seconds(within)
    pairs = adjacent_pairs(_logins(events), ["user_id"], _is_fail(), secs, order=order)
    return _alert(pairs, "user_id", f"login fail two times in {secs}s")


def login_fail_runs(events: DataFrame, times: int = RUN_TIMES, within: str | int = RUN_WITHIN) -> DataFrame:
    """Every ``times`` consecutive failures of a user spanning less than ``within``."""
    secs = _seconds(within)
    runs = consecutive(_logins(events), ["user_id"], _is_fail(), times, secs)
    return _alert(runs, "user_id", f"login fail {times} times in {secs}s")


def login_fail_three_stage(events: DataFrame, within: str | int = STAGE_WITHIN) -> DataFrame:
    """Three adjacent logins matching the stages first, second and third failure within ``within``."""
    secs = _seconds(within)
    stages = [_is_fail(), _is_fail(), _is_fail()]
    runs = match_sequence(_logins(events), ["user_id"], stages, secs)
    return _alert(runs, "user_id", f"login fail three times in {secs}s")


def login_fail_runs_by_ip(events: DataFrame, times: int = RUN_TIMES, within: str | int = RUN_WITHIN) -> DataFrame:
    """``times`` consecutive failures from one address, whatever the user.

    Columns ``ip, first_fail_ts, last_fail_ts, first_seq, last_seq, users``.
    """
    secs = _seconds(within)
    rows = _logins(events, "ip").where(F.col("ip").isNotNull())
    runs = consecutive(rows, ["ip"], _is_fail(), times, secs, carry=("user_id",))
    users = F.size(F.array_distinct(F.col("user_id"))).cast("long").alias("users")
    return _alert(runs, "ip", None, extra=[users])


def login_fail_bursts(events: DataFrame, within: str | int = PAIR_WITHIN, min_fails: int = 2) -> DataFrame:
    """A first failure opens a ``within`` deadline; ``min_fails`` failures by then alert.

    Columns ``user_id, first_fail_ts, first_seq, last_fail_ts, fails, warning``.
    """
    secs = _seconds(within)
    bursts = anchored_bursts(_logins(events), ["user_id"], _is_fail(), secs, min_fails)
    return bursts.select(
        "user_id", F.timestamp_seconds("first_t").alias("first_fail_ts"), "first_seq",
        F.timestamp_seconds("last_t").alias("last_fail_ts"), "fails",
        F.format_string(f"login fail in {secs}s for%dtimes", F.col("fails")).alias("warning"))


def login_takeovers(events: DataFrame, min_fails: int = 3, within: str | int = PAIR_WITHIN) -> DataFrame:
    """Successes that end a series of ``min_fails`` failures or more: accounts whose password was probably guessed.

    In a series each row follows the one before it by ``within`` at most, the success included; anything but a failure
    ends it. Columns ``user_id, success_seq, success_ts, ip, first_fail_ts, fails``. Rows are numbered and linked
    per stretch of time; per user only the beginnings of series and their successes are put in order.
    """
    secs = _seconds(within)
    rows = positions(_logins(events, "ip"), ["user_id"], ["t", "seq"], floor_div(F.col("t"), 3600))
    before = Window.partitionBy("user_id", "_bucket").orderBy("t", "seq")
    fails = _is_fail()
    linked = F.coalesce(F.lag(fails).over(before) & (F.col("t") - F.lag("t").over(before) <= secs), F.lit(False))
    ends = time_buckets(rows, "t", secs).withColumn("_linked", linked).where("_home").withColumns({
        "_begins": fails & ~F.col("_linked"), "_taken": F.col("login_state").eqNullSafe("success") & F.col("_linked")})
    begun = F.last(F.when(F.col("_begins"), F.struct("t", "pos")), ignorenulls=True).over(
        Window.partitionBy("user_id").orderBy("pos"))
    found = ends.where("_begins or _taken").withColumn("_first", begun).withColumn("fails", F.col("pos") - F.col("_first.pos"))
    return found.where(F.col("_taken") & (F.col("fails") >= min_fails)).select(
        "user_id", F.col("seq").alias("success_seq"), F.timestamp_seconds("t").alias("success_ts"), "ip",
        F.timestamp_seconds("_first.t").alias("first_fail_ts"), "fails")


def run_login_takeovers(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(login_takeovers(read_feed(spark, data_dir, "login_events")), output)


def run_login_fail_pairs(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(login_fail_pairs(read_feed(spark, data_dir, "login_events")), output)


def run_login_fail_pairs_arrival(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(login_fail_pairs(read_feed(spark, data_dir, "login_events"), order="seq"), output)


def run_login_fail_bursts(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(login_fail_bursts(read_feed(spark, data_dir, "login_events")), output)


def run_login_fail_runs(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(login_fail_runs(read_feed(spark, data_dir, "login_events")), output)


def run_login_fail_three_stage(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(login_fail_three_stage(read_feed(spark, data_dir, "login_events")), output)


def run_login_fail_runs_by_ip(spark: SparkSession, data_dir: str, output: str | None = None):
    return write_table(login_fail_runs_by_ip(read_feed(spark, data_dir, "login_events")), output)
