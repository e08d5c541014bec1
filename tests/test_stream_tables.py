"""Tables kept up to date by live queries: late rows, copies in later batches, and restarts, on made-up feeds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventlens.plans.ingest import quarantine_of
from eventlens.plans.traffic import hot_pages, hot_pages_late_rows, unique_visitors_bloom
from eventlens.schemas import TABLES
from eventlens.sources.tables import read_feed_stream
from eventlens.streaming import ingest, pages, windows
from eventlens.streaming.rankings import latest_rankings
from eventlens.streaming.sinks import read_batches
from eventlens.streaming.tables import PartTable, SeenRows

NOW = {"availableNow": True}
T = 1_772_409_600  # a full hour, midnight UTC
DAY = 86_400


def run(spark, folder: str, table: str, batches: list, query) -> None:
    """Run ``query`` over the first half of the batches, then, from its checkpoint, over the rest."""
    half = len(batches) // 2
    for part in (batches[:half], batches[half:]):
        for rows in part:
            spark.createDataFrame(rows, TABLES[table]).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        stream = read_feed_stream(spark, f"{folder}/feed", table, max_files_per_trigger=1)
        query(stream, f"{folder}/out", f"{folder}/c", trigger=NOW).awaitTermination()


def test_a_batch_writes_only_the_parts_it_touches(spark, scratch_dir):
    table = PartTable(f"{scratch_dir}/t", "k long, v string", keep=2)
    for batch_id, rows in enumerate([[(1, "a", 10), (2, "a", 20)], [(2, "b", 20)], [(3, "c", 20)], [], [(1, "d", 10)], [(9, "e", 30)]]):
        batch = spark.createDataFrame(rows, "k long, v string, part long")
        table.upsert(batch, batch_id, ["k", "part"])
        if batch_id == 2:  # again, as after a failure
            table.upsert(batch, batch_id, ["k", "part"])
        written = f"{scratch_dir}/t/data/written={batch_id}"
        assert rows == [] or {f"part={r[2]}" for r in rows} == {d for d in os.listdir(written) if d.startswith("part")}
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, "d", 10), (2, "b", 20), (3, "c", 20), (9, "e", 30)]
    assert not os.path.exists(f"{scratch_dir}/t/data/written=0/part=20") and os.path.exists(f"{scratch_dir}/t/data/written=2/part=20")
    table.replace(spark.createDataFrame([(5, "f", 30)], "k long, v string, part long"), 6, [30], forget_before=20)
    assert sorted(r.k for r in PartTable(f"{scratch_dir}/t", "k long, v string").read(spark).collect()) == [2, 3, 5]


def test_rows_are_known_again_by_their_seq(spark, scratch_dir):
    seqs = [0, 7, 8, 32767, 32768, 10**12 + 15, -1, -32769]
    seen = SeenRows(scratch_dir)
    first = spark.createDataFrame([(s,) for s in seqs + seqs[:2]], "seq long")
    assert sorted(r.seq for r in seen.unseen(first, 0).collect()) == sorted(seqs)
    seen.add(first, 0)
    more = spark.createDataFrame([(s + d,) for s in seqs for d in (0, 1)], "seq long")
    assert {r.seq for r in seen.unseen(more, 1).collect()} == {s + 1 for s in seqs} - set(seqs)
    assert sorted(r.seq for r in seen.unseen(first, 0).collect()) == sorted(seqs)  # batch 0 once more


def test_visitors_count_however_late(spark, scratch_dir):
    batches = [[(u, 1, 1, "pv", T + 60 * u, u) for u in range(50)], [(7, 1, 1, "pv", T + 4 * DAY, 60)],
               [(99, 1, 1, "pv", T + 60, 61), (3, 1, 1, "pv", T + 60, 62), (98, 1, 1, "cart", T + 60, 63)]]
    run(spark, scratch_dir, "user_behavior", batches, windows.unique_visitors_upsert)
    found = windows.visitor_table(f"{scratch_dir}/out").read(spark).select("window_end", "uv")
    want = unique_visitors_bloom(spark.createDataFrame([r for b in batches for r in b], TABLES["user_behavior"]))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.select("window_end", "uv").collect()))


def test_lines_are_stored_once_however_often_they_come(spark, scratch_dir):
    good, bad, odd = (1, "login", f"7,10.0.0.1,fail,{T}"), (2, "login", "x,10.0.0.1"), (40_000, "fax", "?")
    batches = [[good, bad], [odd, good], [good, bad, odd, (5, "order", f"3,create,,{T - 3 * DAY}")]]
    run(spark, scratch_dir, "feed_lines", batches, ingest.feed_lines_ingest_stream)
    counts = {name: read_batches(spark, f"{scratch_dir}/out/{name}").count() for name in ("login", "order", "quarantine")}
    assert counts == {"login": 1, "order": 1, "quarantine": 2}
    found = ingest.read_ingested(spark, f"{scratch_dir}/out/quarantine")
    want = quarantine_of(spark.createDataFrame([good, bad, odd], TABLES["feed_lines"])).select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_live_page_rankings_equal_batch_for_rows_of_any_lateness(spark, scratch_dir):
    def line(seq: int, t: int, url: str, method: str = "GET") -> tuple:
        return seq, spark.sql(f"SELECT date_format(timestamp_seconds({T + t}), 'dd/MM/yyyy:HH:mm:ss')").first()[0].join(
            ["192.0.2.1 - - ", f" +0000 {method} {url}"])

    batches = [[line(1, 0, "/a"), line(2, 400, "/b"), line(3, 390, "/a.css")], [line(4, 900, "/c"), line(2, 400, "/b")],
               # 30 seconds, 5 minutes and 12 minutes late
               [line(5, 870, "/a"), line(6, 600, "/a"), line(7, 180, "/a"), line(8, 2000, "/x", "POST"), line(9, 1300, "/late")],
               [line(10, 1990, "/a"), line(11, 1200, "/b"), line(5, 870, "/a"), (12, "cut short")]]
    run(spark, scratch_dir, "access_log", batches, pages.hot_pages_stream)
    log = spark.createDataFrame(sorted({r for b in batches for r in b}), TABLES["access_log"])
    found = latest_rankings(spark, f"{scratch_dir}/out").select("window_end", "rank", "url", "cnt")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, hot_pages(log).collect()))
    late = read_batches(spark, f"{scratch_dir}/out/late").drop("batch_id")
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, hot_pages_late_rows(log).collect()))
    assert sorted(r.seq for r in late.collect()) == [7, 9, 11]
    revised = read_batches(spark, f"{scratch_dir}/out/rankings").groupBy("window_end").agg(F.count_distinct("batch_id").alias("n"))
    assert revised.agg(F.max("n")).first()[0] > 1
