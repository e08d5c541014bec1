"""Rows that arrive in a later micro-batch while their windows are open must count, and copies only once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.plans.ingest import ingest_feed
from eventlens.plans.items import hot_items_sql
from eventlens.schemas import TABLES
from eventlens.sources.tables import read_feed_stream
from eventlens.streaming import stateful, windows
from eventlens.streaming.rankings import ranking_now
from eventlens.streaming.sinks import read_upserted, snapshot_trimmer, snapshot_versions, upsert_latest

NOW = {"availableNow": True}
T = 1_772_409_600  # a full hour
# Made-up views, one list per micro-batch: (seq, item, time). Some rows are late, and two are replayed.
BATCHES = [[(1, 5, T + 100), (2, 5, T + 2000)], [(3, 5, T + 1500), (1, 5, T + 100), (4, 6, T + 2100)],
           [(5, 5, T + 1990), (5, 5, T + 1990), (6, 6, T + 300)], [(7, 9, T + 10**6)], [(8, 9, T + 2 * 10**6)]]


def feed(spark, folder: str, table: str, batches: list, columns: str):
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
    return read_feed_stream(spark, f"{folder}/feed", table, max_files_per_trigger=1)


@pytest.fixture()
def views(spark, scratch_dir):
    rows = [[(7, item, 1, "pv", t, seq) for seq, item, t in batch] for batch in BATCHES]
    return feed(spark, scratch_dir, "user_behavior", rows,
                "user_id long, item_id long, category_id int, behavior string, epoch_s long, seq long")


def test_late_views_count_in_their_hour(spark, scratch_dir, views):
    windows.page_views_stream(views, f"{scratch_dir}/out", f"{scratch_dir}/c", trigger=NOW).awaitTermination()
    found = {int(r.window_end.timestamp()): r.pv for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert sorted(found.values())[-1] == 6


def test_sql_over_the_live_feed_applies_to_the_full_ranking(spark, scratch_dir, views):
    windows.hot_items_sql_stream(views, f"{scratch_dir}/out", f"{scratch_dir}/c", trigger=NOW).awaitTermination()
    rows = sorted({row for batch in BATCHES for row in batch})
    behavior = spark.createDataFrame([(1, item, 1, "pv", t, seq) for seq, item, t in rows], TABLES["user_behavior"])
    want = hot_items_sql(spark, behavior)
    assert sorted(map(tuple, ranking_now(spark, f"{scratch_dir}/out").select(*want.columns).collect())) == sorted(
        map(tuple, want.collect()))


def test_a_running_query_keeps_few_snapshots(spark, scratch_dir):
    trim = snapshot_trimmer(f"{scratch_dir}/t", keep=2)
    for batch_id in range(5):
        upsert_latest(spark.createDataFrame([(batch_id % 3, batch_id)], "k int, v int"), batch_id, ["k"], f"{scratch_dir}/t")
        trim(spark, batch_id)
    assert sorted(snapshot_versions(spark, f"{scratch_dir}/t")) == [3, 4]
    assert sorted(map(tuple, read_upserted(spark, f"{scratch_dir}/t").collect())) == [(0, 3), (1, 4), (2, 2)]


def test_late_views_count_in_sliding_windows(spark, scratch_dir, views):
    windows.hot_items_stream(views, f"{scratch_dir}/out", f"{scratch_dir}/c", trigger=NOW).awaitTermination()
    got = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/out").where("item_id < 9")
    rows = sorted({(seq, item, t) for batch in BATCHES for seq, item, t in batch if item < 9})
    want = {}
    for _, item, t in rows:
        for k in range(12):
            key = t // 300 * 300 + 300 * (k + 1), item
            want[key] = want.get(key, 0) + 1
    found = {(r.end, r.item_id): r.cnt for r in got.select(
        F.unix_seconds("window_end").alias("end"), "item_id", "cnt").collect()}
    assert found == want


def test_clicks_on_both_sides_of_midnight_are_tagged(spark, scratch_dir):
    midnight = T + 16 * 3600  # at +08:00
    clicks = [[(1, 2, "a", "b", midnight + 60, 1)], [(1, 2, "a", "b", midnight + 90, 2)],
              [(1, 2, "a", "b", midnight - 60, 3)], [(1, 2, "a", "b", midnight - 30, 4)]]
    stream = feed(spark, scratch_dir, "ad_clicks", clicks,
                  "user_id long, ad_id long, province string, city string, epoch_s long, seq long")
    stateful.ad_click_cap_stream(stream, f"{scratch_dir}/out", f"{scratch_dir}/c", trigger=NOW).awaitTermination()
    tags = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/out/tags")
    assert sorted((r.seq, r.click_no) for r in tags.collect()) == [(1, 1), (2, 2), (3, 1), (4, 2)]


def test_unreadable_lines_stop_the_job_or_fill_the_quarantine(spark, scratch_dir):
    # Made-up lines, the second one damaged.
    lines = spark.createDataFrame([(1, "login", "7,10.0.0.1,fail,1772409600"), (2, "login", "x,10.0.0.1")],
                                  "seq long, feed string, line string")
    with pytest.raises(Exception, match="unreadable line"):
        ingest_feed(lines, "login", on_error="fail").select("user_id").collect()
    good = ingest_feed(lines, "login", f"{scratch_dir}/good", f"{scratch_dir}/bad", on_error="drop")
    assert good.count() == 1 and spark.read.parquet(f"{scratch_dir}/bad").count() == 1
