"""Live detectors equal their batch forms, over made-up feeds with disorder, copies and a restart."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from eventlens.plans import logins, orders
from eventlens.schemas import TABLES
from eventlens.sources.tables import read_feed_stream
from eventlens.streaming import patterns, stateful

NOW = {"availableNow": True}
T = 1_772_409_600


def made_logins() -> list[tuple]:
    """Arrivals up to three seconds late, mostly failures, of a few users; some rows come twice."""
    pick = random.Random(4)
    rows = [(pick.randint(1, 4), None, pick.choices(["fail", "success", None], [8, 2, 1])[0], T + i // 3 - pick.randint(0, 2), i)
            for i in range(300)]
    return [r for row in rows for r in [row] * (1 + (pick.random() < 0.1))]


def run(spark, folder: str, table: str, rows: list, closing: tuple, query, batches: int = 4, **settings):
    size = -(-len(rows) // batches)
    parts = [rows[i:i + size] for i in range(0, len(rows), size)] + [[closing]]
    for part in (parts[:2], parts[2:]):
        for k in part:
            spark.createDataFrame(k, TABLES[table]).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        stream = read_feed_stream(spark, f"{folder}/feed", table, max_files_per_trigger=1)
        query(stream, f"{folder}/out", f"{folder}/c", trigger=NOW, **settings).awaitTermination()
    return spark.read.parquet(f"{folder}/out")


@pytest.mark.parametrize(("live", "batch"), [
    (patterns.login_fail_pairs_stream, logins.login_fail_pairs), (patterns.login_fail_runs_stream, logins.login_fail_runs),
    (patterns.login_fail_bursts_stream, logins.login_fail_bursts)])
def test_live_detectors_equal_batch(spark, scratch_dir, live, batch):
    rows = made_logins()
    found = run(spark, scratch_dir, "login_events", rows, (99, None, "success", T + 10**6, 10**6), live)
    want = batch(spark.createDataFrame(rows, TABLES["login_events"])).select(*found.columns).collect()
    assert len(want) > 10 and sorted(map(tuple, found.collect())) == sorted(map(tuple, want))


def test_copies_in_later_batches_make_no_pair_in_arrival_order(spark, scratch_dir):
    rows = [(1, None, "fail", T, 1), (1, None, "success", T + 1, 2), (1, None, "fail", T, 1), (1, None, "fail", T + 1, 3),
            (1, None, "fail", T + 1, 4), (2, None, None, T, 5), (2, None, "fail", T, 6), (2, None, "fail", T - 9, 7)]
    found = run(spark, scratch_dir, "login_events", rows, (9, None, None, T, 9), stateful.login_fail_pairs_arrival_stream)
    assert sorted((r.user_id, r.first_seq, r.last_seq) for r in found.collect()) == [(1, 3, 4), (2, 6, 7)]


def test_live_payments_equal_batch(spark, scratch_dir):
    pick = random.Random(8)
    rows = [(pick.randint(1, 40), *pick.choice([("create", ""), ("pay", f"tx{i}"), ("pay", None)]), T + i * 30 - pick.randint(0, 600), i)
            for i in range(200)]
    found = run(spark, scratch_dir, "order_events", rows, (99, "pay", None, T + 10**6, 10**6), patterns.order_pay_status_stream)
    want = orders.order_pay_status(spark.createDataFrame(rows, TABLES["order_events"])).select(*found.columns).collect()
    assert {r.result for r in want} == {"paid", "timeout"}
    assert sorted(map(str, found.collect())) == sorted(map(str, want))


def test_waiting_rows_are_not_written_again():
    """A key's rows are appended part by part; a timer reads and removes only the parts that are due."""
    calls = []

    class Map(dict):
        def getValue(self, k):
            return self[k]

        def containsKey(self, k):
            return k in self

        def updateValue(self, k, v):
            calls.append((len(k), len(v[0]) if len(k) == 2 else 1))
            self[k] = v

        def removeKey(self, k):
            del self[k]

    class Value:
        held = None

        def get(self):
            return self.held

        def update(self, v):
            self.held = v

        def clear(self):
            self.held = None

    class Handle:
        getMapState = staticmethod(lambda *_: Map())
        getValueState = staticmethod(lambda *_: Value())
        registerTimer = staticmethod(lambda _: None)

    class Clock:
        def __init__(self, now):
            self.getCurrentWatermarkInMs = lambda: now

    job = patterns.in_time_order(patterns.find_runs(3, 5, False, "w"), patterns.MATCH_SCHEMA, 1)
    job.init(Handle())
    for batch in range(100):
        rows = pd.DataFrame({"t": T + batch, "seq": range(batch * 1000, batch * 1000 + 1000), "kind": 0, "note": None})
        list(job.handleInputRows((1,), iter([rows]), Clock(0)))
    assert sum(n for kind, n in calls if kind == 2) == 100_000
    list(job.handleExpiredTimer((1,), Clock((T + 3) * 1000), None))
    assert len(job.parts) == 97 and len(calls) == 200


@pytest.mark.parametrize(("live", "table", "columns"), [
    (patterns.login_fail_pairs_stream, "login_events", [None, "fail"]),
    (patterns.order_pay_status_stream, "order_events", ["create", None]),
    (stateful.login_fail_pairs_arrival_stream, "login_events", [None, "fail"]),
    (stateful.ad_click_cap_stream, "ad_clicks", [1, None, None])])
def test_many_keys_share_a_state(spark, scratch_dir, live, table, columns):
    rows = [(i, *columns, T, i) for i in range(5000)]
    spark.createDataFrame(rows, TABLES[table]).coalesce(1).write.parquet(f"{scratch_dir}/feed")
    query = live(read_feed_stream(spark, f"{scratch_dir}/feed", table), f"{scratch_dir}/out", f"{scratch_dir}/c", trigger=NOW)
    query.awaitTermination()
    assert 0 < max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) < 5000
