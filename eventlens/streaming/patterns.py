"""Event-time sequence detectors over live feeds.

Rows may arrive out of order, so they wait in the state until the watermark has
passed their time. Many users or orders share a state, so that a function call
serves all of them. Waiting rows are appended to it in parts, and a timer brings
a part back when its first row is due. The further ahead rows lie, the longer is
the time that their part covers, so a batch makes few parts, and a row is put
back a few times at most, however long it waits. Detectors keep only the rows
that a later match can need: the last few failures, an open burst, or orders
awaiting payment. Copies of a row are due together and count once. Rows later
than the watermark are dropped by Spark.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from eventlens.streaming.sinks import keyed_state, start
from eventlens.streaming.stateful import group_of

COLUMNS = ["key", "t", "seq", "kind", "note"]
PART = "key array<long>, t array<long>, seq array<long>, kind array<int>, note array<string>"
MATCH_SCHEMA = ("user_id long, first_fail_ts timestamp, last_fail_ts timestamp, first_seq long, last_seq long, "
                "warning string")
BURST_SCHEMA = ("user_id long, first_fail_ts timestamp, first_seq long, last_fail_ts timestamp, fails long, "
                "warning string")
ORDER_SCHEMA = ("order_id long, create_seq long, create_ts timestamp, result string, pay_ts timestamp, "
                "tx_id string")
CREATE, PAY = 1, 2

# Takes rows by key, time and seq, those that it kept before among them, which of them are new, and the time up to
# which all rows are known. Returns matches, which rows to keep, and until when (None: nothing to wake for).
Detector = Callable[[pd.DataFrame, np.ndarray, int], tuple[list[tuple], np.ndarray, int | None]]


def in_time_order(detect: Detector, schema: str, slice_s: int) -> StatefulProcessor:
    """Hands the rows of a group of keys to ``detect`` once no earlier row can come, in steps of ``slice_s``."""
    names = [column.split()[0] for column in schema.split(", ")]

    class InTimeOrder(StatefulProcessor):
        def init(self, handle):
            self.handle = handle
            self.parts = handle.getMapState("parts", "slice long, no int", PART)
            self.counts = handle.getMapState("counts", "slice long", "n int")
            self.kept = handle.getValueState("kept", f"{PART}, until long")

        def put(self, rows: pd.DataFrame) -> None:
            """Let ``rows`` wait, in parts that cover 1, 1, 2, 4, 8 and so on slices from the first."""
            number = rows["t"] // slice_s
            for _, part in rows.groupby(np.ceil(np.log2(number - number.min() + 1))):
                at = (int(part["t"].min() // slice_s),)
                n = self.counts.getValue(at)[0] if self.counts.containsKey(at) else 0
                if not n:
                    self.handle.registerTimer((at[0] + 1) * slice_s * 1000)
                self.parts.updateValue((at[0], n), tuple(part[c].tolist() for c in COLUMNS))
                self.counts.updateValue(at, (n + 1,))

        def take(self, number: int) -> list[tuple]:
            """The parts that begin with a slice, which leave the state."""
            parts = [(number, i) for i in range(self.counts.getValue((number,))[0])]
            held = [self.parts.getValue(part) for part in parts]
            for part in parts:
                self.parts.removeKey(part)
            self.counts.removeKey((number,))
            return held

        def handleInputRows(self, key, rows, timerValues):
            pdf = pd.concat(list(rows), ignore_index=True).reindex(columns=COLUMNS)
            pdf["note"] = pdf["note"].astype(object).where(pdf["note"].notna(), None)
            self.put(pdf)
            return iter([])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            # The clock may have jumped over many slices. All that are due are taken at once, and the timers of the
            # later ones then find nothing to do.
            clock = timerValues.getCurrentWatermarkInMs() // 1000 // slice_s * slice_s
            due = [number for number, in self.counts.keys() if number * slice_s < clock]
            kept = self.kept.get()
            if not due and (kept is None or kept[-1] >= clock):
                return
            held = [part for number in due for part in self.take(number)]
            rows = pd.concat([pd.DataFrame(dict(zip(COLUMNS, part)), dtype=object) for part in [*([kept[:-1]] if kept else []), *held]])
            rows["new"] = np.arange(len(rows)) >= (len(kept[0]) if kept else 0)
            rows = rows.astype({"t": "int64", "seq": "int64", "kind": "int64"}).drop_duplicates("seq")
            later = rows["t"] >= clock
            if later.any():
                self.put(rows[later])
            rows = rows[~later].sort_values(["key", "t", "seq"], ignore_index=True)
            found, keep, until = detect(rows, rows["new"].to_numpy(), clock)
            if until is None:
                self.kept.clear()
            else:
                self.kept.update((*(rows[c][keep].tolist() for c in COLUMNS), until))
                self.handle.registerTimer((until // slice_s + 1) * slice_s * 1000)
            yield pd.DataFrame(found, columns=names)

        def close(self):
            pass

    return InTimeOrder()


def find_runs(times: int, within_s: int, inclusive: bool, warning: str) -> Detector:
    """``times`` failures in a row, the last less than ``within_s`` after the first (at most, if ``inclusive``)."""
    def detect(rows, new, clock):
        key, t, seq, fails = (rows[c].to_numpy() for c in ("key", "t", "seq", "kind"))
        place, so_far = np.arange(len(t)), np.concatenate([[0], np.cumsum(fails)])
        last = place[times - 1:]
        first = last - (times - 1)
        hit = (new[last] & (key[first] == key[last]) & (so_far[last + 1] - so_far[first] == times)
               & (t[last] - t[first] < within_s + inclusive))
        found = [(key[b], pd.Timestamp(t[a], unit="s"), pd.Timestamp(t[b], unit="s"), int(seq[a]), int(seq[b]), warning)
                 for a, b in zip(first[hit], last[hit], strict=True)]
        # Only rows after the last success can begin a run, and only for so long.
        ends = np.flatnonzero(np.append(key[1:] != key[:-1], True))
        end = ends[np.searchsorted(ends, place)]
        keep = (end - place < times - 1) & (so_far[end + 1] - so_far[place] == end - place + 1) & (t + within_s >= clock)
        return found, keep, int(t[keep].max()) + within_s if keep.any() else None

    return detect


def find_bursts(within_s: int, min_fails: int) -> Detector:
    """A first failure opens a burst, a success cancels it, and its deadline closes it."""
    def detect(rows, new, clock):
        found, keep, until = [], np.zeros(len(rows), bool), None
        key, t, seq, fails = (rows[c].tolist() for c in ("key", "t", "seq", "kind"))
        first = None  # the row that opened the burst
        for i in range(len(t) + 1):
            ended = i == len(t) or (first is not None and key[i] != key[first])
            if first is not None and ended and t[first] + within_s >= clock:
                keep[first:i] = True
                until = min(t[first] + within_s, until or clock + within_s)
                first = None
            elif first is not None and (ended or t[i] > t[first] + within_s):
                n = i - first
                if n >= min_fails:
                    found.append((key[first], pd.Timestamp(t[first], unit="s"), seq[first], pd.Timestamp(t[i - 1], unit="s"), n,
                                  f"login fail in {within_s}s for{n}times"))
                first = None
            if i < len(t):
                first = None if not fails[i] else i if first is None else first
        return found, keep, until

    return detect


def find_payments(within_s: int) -> Detector:
    """Created orders are paid by the next payment less than ``within_s`` later, or time out."""
    def detect(rows, new, clock):
        found, keep = [], np.zeros(len(rows), bool)
        key, t, seq, kind, note = (rows[c].tolist() for c in COLUMNS)
        pay = None  # the next payment of the order, as rows are read from the last to the first
        for i in reversed(range(len(t))):
            if pay is not None and key[pay] != key[i]:
                pay = None
            created = key[i], seq[i], pd.Timestamp(t[i], unit="s")
            if kind[i] == PAY:
                pay = i
            elif pay is not None and t[pay] - t[i] < within_s:
                found.append((*created, "paid", pd.Timestamp(t[pay], unit="s"), note[pay]))
            elif pay is not None or t[i] + within_s <= clock:
                found.append((*created, "timeout", None, None))
            else:
                keep[i] = True
        # Rows before the clock are all known, so a payment can come no earlier than now.
        return found, keep, int(rows["t"][keep].min()) + within_s - 1 if keep.any() else None

    return detect


def _start_detector(feed: DataFrame, key: str, kind: Column, note: Column, detect: Detector, schema: str, delay: str,
                    slice_s: int, sink: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    rows = (feed.select(group_of(key), F.col(key).alias("key"), "seq", F.col("epoch_s").alias("t"), kind.cast("int").alias("kind"), note.cast("string").alias("note"),
                        F.timestamp_seconds("epoch_s").alias("ts")).where(F.col("kind").isNotNull()).withWatermark("ts", delay))
    found = rows.groupBy("users").transformWithStateInPandas(in_time_order(detect, schema, slice_s), schema, "Append", "EventTime")
    with keyed_state(feed.sparkSession):
        return start(found, checkpoint, "append", sink=sink, trigger=trigger)


def _login_detector(logins: DataFrame, detect: Detector, schema: str, delay: str, sink: str, checkpoint: str,
                    trigger: dict | None) -> StreamingQuery:
    fails = F.coalesce(F.col("login_state") == "fail", F.lit(False))
    return _start_detector(logins, "user_id", fails, F.lit(None), detect, schema, delay, 1, sink, checkpoint, trigger)


def login_fail_runs_stream(logins: DataFrame, sink: str, checkpoint: str, times: int = 3, within_s: int = 5,
                           delay: str = "3 seconds", warning: str | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Every ``times`` consecutive failures of a user spanning less than ``within_s``, in event-time order."""
    detect = find_runs(times, within_s, False, warning or f"login fail {times} times in {within_s}s")
    return _login_detector(logins, detect, MATCH_SCHEMA, delay, sink, checkpoint, trigger)


def login_fail_pairs_stream(logins: DataFrame, sink: str, checkpoint: str, within_s: int = 2,
                            delay: str = "3 seconds", trigger: dict | None = None) -> StreamingQuery:
    """A failure directly after another failure of the user, at most ``within_s`` apart, in event-time order."""
    detect = find_runs(2, within_s, True, f"login fail two times in {within_s}s")
    return _login_detector(logins, detect, MATCH_SCHEMA, delay, sink, checkpoint, trigger)


def login_fail_bursts_stream(logins: DataFrame, sink: str, checkpoint: str, within_s: int = 2, min_fails: int = 2,
                             delay: str = "3 seconds", trigger: dict | None = None) -> StreamingQuery:
    """A first failure opens a deadline ``within_s`` later that fires on the event-time clock.

    A non-failure by the deadline cancels the burst; at the deadline ``min_fails`` or more failures alert.
    """
    return _login_detector(logins, find_bursts(within_s, min_fails), BURST_SCHEMA, delay, sink, checkpoint, trigger)


def order_pay_status_stream(orders: DataFrame, sink: str, checkpoint: str, within_s: int = 900,
                            delay: str = "2 hours", trigger: dict | None = None) -> StreamingQuery:
    """``paid`` when a create's first later payment comes within ``within_s``, ``timeout`` when the clock passes it.

    Rows later than ``delay`` are refused, so it covers the feed's usual disorder.
    """
    kind = F.when(F.col("event_type") == "create", CREATE).when(F.col("event_type") == "pay", PAY)
    return _start_detector(orders, "order_id", kind, F.col("tx_id"), find_payments(within_s), ORDER_SCHEMA, delay, 60,
                           sink, checkpoint, trigger)
