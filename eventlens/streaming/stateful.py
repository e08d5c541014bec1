"""Per-key stateful detectors over live feeds.

Spark deals a micro-batch's rows into groups of keys, hands each group's rows to
a pandas function, and keeps the function's state in the state store between
batches, checkpointed with the query. The functions are defined inside the builders so
that they travel to the Python workers by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.functions.time import parse_duration_ms
from eventlens.operators.windows import floor_div, window_geometry
from eventlens.streaming.sinks import keyed_state, start, write_batch

PAIR_ALERT_SCHEMA = ("user_id long, first_fail_ts timestamp, last_fail_ts timestamp, first_seq long, "
                     "last_seq long, warning string")
# Users share a state in so many groups. Calling a function for each user alone takes far longer than its work.
GROUPS = 256
TAG_SCHEMA = ("seq long, user_id long, ad_id long, province string, city string, epoch_s long, day date, "
              "click_no long, tag string")


def group_of(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(GROUPS)).alias("users")


def login_fail_pairs_arrival_stream(logins: DataFrame, sink: str, checkpoint: str, within_s: int = 2,
                                    trigger: dict | None = None) -> StreamingQuery:
    """Failure pairs evaluated in arrival order: alerts ``user_id, first_fail_ts, last_fail_ts, first_seq, last_seq, warning``.

    The state per user is the last row. No row is dropped for lateness, so no watermark is needed.
    """
    warning = f"login fail two times in {within_s}s"
    columns = ["user_id", "seq", "epoch_s", "is_fail"]
    rows = logins.select("user_id", "seq", "epoch_s", F.coalesce(F.col("login_state") == "fail", F.lit(False))
                         .alias("is_fail"), group_of("user_id"))

    def detect(key, chunks, state):
        new = pd.concat(list(chunks))[columns]
        last = pd.DataFrame(dict(zip(columns, state.get if state.exists else [[]] * 4))).astype(new.dtypes)
        seen = new["user_id"].map(last.set_index("user_id")["seq"])
        pdf = pd.concat([last, new[seen.isna() | (new["seq"] > seen)]]).drop_duplicates("seq").sort_values(
            ["user_id", "seq"], ignore_index=True)
        before = pdf.shift(1)
        hit = (pdf["is_fail"] & before["is_fail"].eq(True) & (pdf["user_id"] == before["user_id"])
               & (pdf["epoch_s"] - before["epoch_s"] <= within_s))
        now = pdf.drop_duplicates("user_id", keep="last")
        state.update(tuple(now[c].tolist() for c in columns))
        yield pd.DataFrame({
            "user_id": pdf["user_id"][hit], "first_fail_ts": pd.to_datetime(before["epoch_s"][hit], unit="s"),
            "last_fail_ts": pd.to_datetime(pdf["epoch_s"][hit], unit="s"), "first_seq": before["seq"][hit].astype("int64"),
            "last_seq": pdf["seq"][hit], "warning": warning})

    alerts = rows.groupBy("users").applyInPandasWithState(
        detect, PAIR_ALERT_SCHEMA, "user_id array<long>, last_seq array<long>, last_t array<long>, last_fail array<boolean>",
        "append", GroupStateTimeout.NoTimeout)
    return start(alerts, checkpoint, "append", sink=sink, trigger=trigger)


def _number_clicks(limit: int, remember_ms: int, passed_on: bool) -> StatefulProcessor:
    """Numbers the clicks of each user and ad in arrival order and tags them, for one group of users and ads and one day.

    The state is the last number and ``seq`` of each user and ad, cleared by a timer ``remember_ms`` after the end of the
    day. With ``passed_on``, rows go to a window count in the same query: only kept clicks whose last window is still
    open and the warnings, none of them timed before the watermark.
    """
    pair = ["user_id", "ad_id"]

    class ClickCap(StatefulProcessor):
        def init(self, handle):
            self.handle = handle
            self.counters = handle.getValueState(
                "counters", "user_id array<long>, ad_id array<long>, n array<long>, last_seq array<long>")

        def handleInputRows(self, key, rows, timerValues):
            pdf = pd.concat(list(rows), ignore_index=True).drop_duplicates("seq").sort_values("seq", ignore_index=True)
            known = self.counters.get()
            if known is None:
                self.handle.registerTimer(pd.Timestamp(pdf["day_end"].iloc[0]).value // 1_000_000 + remember_ms)
            before = pd.DataFrame(dict(zip([*pair, "n", "last_seq"], known or [[]] * 4)), dtype="int64")
            pdf = pdf.merge(before, "left", pair)
            pdf = pdf[pdf["last_seq"].isna() | (pdf["seq"] > pdf["last_seq"])].drop(columns="last_seq")
            if pdf.empty:
                return
            pdf["click_no"] = pdf.pop("n").fillna(0).astype("int64") + pdf.groupby(pair).cumcount() + 1
            pdf["tag"] = np.select([pdf["click_no"] <= limit, pdf["click_no"] == limit + 1], ["keep", "warn"], "drop")
            now = pdf[[*pair, "click_no", "seq"]].set_axis(before.columns, axis=1)
            now = pd.concat([before, now]).drop_duplicates(pair, keep="last")
            self.counters.update(tuple(now[c].tolist() for c in now))
            if passed_on:
                # Timed rows may not lie before the watermark. A late warning is sent on at once instead.
                clock = pd.Timestamp(timerValues.getCurrentWatermarkInMs() + 1, unit="ms")
                open_until = pdf["last_end"].dt.tz_localize(None)
                pdf["last_end"] = open_until.clip(lower=clock)
                pdf = pdf[((pdf["tag"] == "keep") & (open_until >= clock)) | (pdf["tag"] == "warn")]
            yield pdf.drop(columns=["day_end", "users"])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            self.counters.clear()
            return iter([])

        def close(self):
            pass

    return ClickCap()


def _tagged_clicks(clicks: DataFrame, limit: int, tz: str, remember: str, delay: str = "0 seconds",
                   last_end: Column | None = None) -> DataFrame:
    """Live clicks with ``day, click_no, tag``; with ``last_end``, those a window count can use, timed by it."""
    ts = F.timestamp_seconds("epoch_s")
    day = F.to_date(F.from_utc_timestamp(ts, tz))
    # The watermark moves with the clicks, but without its column no click is refused for being late.
    rows = clicks.withColumn("ts", ts).withWatermark("ts", delay).drop("ts").select(
        "seq", "user_id", "ad_id", "province", "city", "epoch_s", day.alias("day"),
        F.to_utc_timestamp(F.date_add(day, 1).cast("timestamp"), tz).alias("day_end"), group_of("user_id", "ad_id"),
        *([last_end.alias("last_end")] if last_end is not None else []))
    schema = TAG_SCHEMA if last_end is None else TAG_SCHEMA.replace("click_no", "last_end timestamp, click_no")
    return rows.groupBy("users", "day").transformWithStateInPandas(
        _number_clicks(limit, parse_duration_ms(remember), last_end is not None), schema, "Append", "EventTime",
        **({} if last_end is None else {"eventTimeColumnName": "last_end"}))


def _warnings(rows: DataFrame, limit: int) -> DataFrame:
    return rows.select("user_id", "ad_id", "day", F.timestamp_seconds("epoch_s").alias("ts"),
                       F.lit(f"click over{limit}times").alias("warning"))


def ad_click_cap_stream(clicks: DataFrame, sink: str, checkpoint: str, limit: int = 100, tz: str = "+08:00",
                        remember: str = "30 days", trigger: dict | None = None) -> StreamingQuery:
    """Tag live clicks keep, warn or drop under the daily per-user, per-ad cap.

    Clicks of a ``(user_id, ad_id, day)`` are numbered in arrival order, however late they are. The counter is the
    only state and is cleared once the event-time clock is ``remember`` past the end of its day; a click that comes
    later still is numbered from 1. Each micro-batch writes every tagged click to ``sink/tags``, kept clicks to
    ``sink/kept`` and warnings to ``sink/warnings``.
    """
    root = sink.rstrip("/")

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.select("seq", "user_id", "ad_id", "day", "click_no", "tag"), f"{root}/tags", batch_id)
            write_batch(batch.where(F.col("tag") == "keep").drop("tag"), f"{root}/kept", batch_id)
            write_batch(_warnings(batch.where(F.col("tag") == "warn"), limit), f"{root}/warnings", batch_id)
        finally:
            batch.unpersist()

    with keyed_state(clicks.sparkSession):
        return start(_tagged_clicks(clicks, limit, tz, remember), checkpoint, "append", foreach_batch=split, trigger=trigger)


def ad_clicks_by_province_stream(clicks: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                                 slide: str = "5 minutes", limit: int = 100, tz: str = "+08:00", delay: str = "0 seconds",
                                 remember: str = "30 days", trigger: dict | None = None) -> StreamingQuery:
    """Clicks per province and sliding window after the daily cap, and the cap's warnings, from one query.

    The cap's counters are a first stateful step, whose rows carry their time on to a second one, the window count.
    Counts ``province, window_end, cnt`` go to ``sink/counts`` once a window has closed; warnings go to
    ``sink/warnings`` when the clock has moved on by a ``slide`` at most. The cap refuses no click for lateness. A window stays open for one
    ``size`` after its end, so that every click on time for it counts, whichever of its windows closes first.
    """
    size_ms, slide_ms, _ = window_geometry(size, slide)
    last_end = F.timestamp_millis(floor_div(F.col("epoch_s") * 1000, slide_ms) * F.lit(slide_ms) + F.lit(size_ms))
    passed = _tagged_clicks(clicks, limit, tz, remember, delay, last_end)
    warned = F.when(F.col("tag") == "warn", F.struct("user_id", "ad_id", "day", "epoch_s"))
    # A warning needs no count; the first of its windows to close brings it out.
    first = F.col("window.end") <= F.col("last_end") + F.expr(f"INTERVAL {slide_ms / 1000} SECONDS")
    counts = (passed.withColumn("warned", warned).withColumn("window", F.window("last_end", size, slide))
              .where(F.col("warned").isNull() | first)
              .withColumn("province", F.when(F.col("warned").isNull(), F.col("province")))
              .groupBy("window", "province", "warned").agg(F.count(F.lit(1)).alias("cnt")))
    root = sink.rstrip("/")

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            closed = batch.where(F.col("warned").isNull())
            # The windows over the last end begin where the click's own windows end.
            write_batch(closed.select("province", F.col("window.start").alias("window_end"), "cnt"), f"{root}/counts", batch_id)
            write_batch(_warnings(batch.where(F.col("warned").isNotNull()).select("warned.*"), limit), f"{root}/warnings", batch_id)
        finally:
            batch.unpersist()

    with keyed_state(clicks.sparkSession):
        return start(counts, checkpoint, "append", foreach_batch=split, trigger=trigger)
