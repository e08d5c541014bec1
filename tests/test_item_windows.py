"""Item counts over sliding windows of a live feed: jobs keep panes, not windows."""

from __future__ import annotations

import pytest

from eventlens.plans import items
from eventlens.schemas import TABLES
from eventlens.sources.tables import read_feed_stream
from eventlens.streaming import windows
from eventlens.streaming.rankings import latest_rankings, ranking_now
from eventlens.streaming.sinks import latest_per_key, read_batches

T = 1_772_409_600  # a full hour
# Made-up views (seq, item, time), one list per micro-batch. Some are late, and one comes twice.
BATCHES = [[(1, 5, T + 100), (2, 5, T + 2000), (3, 6, T + 2000)], [(4, 5, T + 1500), (1, 5, T + 100), (5, 6, T + 5000)],
           [(6, 6, T + 4000), (7, 7, T + 5100)], [(8, 9, T + 10**6)]]


def behavior(rows: list) -> list:
    return [(seq % 3, item, item % 2, "pv", t, seq) for seq, item, t in rows]


def replayed(spark, folder: str, query) -> list:
    """Run a live query, with a restart halfway; returns its last progress reports."""
    ended = []
    for part in (BATCHES[:2], BATCHES[2:]):
        for rows in part:
            spark.createDataFrame(behavior(rows), TABLES["user_behavior"]).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        stream = read_feed_stream(spark, f"{folder}/feed", "user_behavior", max_files_per_trigger=1)
        running = query(stream, f"{folder}/out", f"{folder}/c", trigger={"availableNow": True})
        running.awaitTermination()
        ended.append(running.lastProgress)
    return ended


@pytest.fixture()
def everything(spark):
    return spark.createDataFrame(behavior(sorted({r for b in BATCHES for r in b})), TABLES["user_behavior"])


def same(found, want) -> bool:
    return sorted(map(tuple, found.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_live_item_counts_keep_no_state_per_window(spark, scratch_dir, everything):
    ended = replayed(spark, scratch_dir, windows.item_view_counts_stream)
    assert [p["stateOperators"] for p in ended] == [[], []]
    assert same(latest_per_key(spark, f"{scratch_dir}/out", ["window_end", "item_id"]), items.item_view_counts(everything))


def test_live_rankings_keep_no_state_per_window(spark, scratch_dir, everything):
    ended = replayed(spark, scratch_dir, windows.hot_items_ranking_updates)
    assert [p["stateOperators"] for p in ended] == [[], []]
    assert same(latest_rankings(spark, f"{scratch_dir}/out"), items.hot_items(everything))


def test_live_sql_rankings_keep_no_state_per_window(spark, scratch_dir, everything):
    ended = replayed(spark, scratch_dir, windows.hot_items_sql_stream)
    assert [p["stateOperators"] for p in ended] == [[], []]
    assert same(ranking_now(spark, f"{scratch_dir}/out"), items.hot_items_sql(spark, everything))


def test_each_closed_ranking_is_written_once(spark, scratch_dir, everything):
    ended = replayed(spark, scratch_dir, windows.hot_items_stream)
    assert [p["stateOperators"] for p in ended] == [[], []]
    assert same(read_batches(spark, f"{scratch_dir}/out"), items.hot_items(everything).where("item_id < 9"))


def test_live_visitors_are_counted_without_remembering_views(spark, scratch_dir):
    ended = replayed(spark, scratch_dir, windows.unique_visitors_stream)
    assert "dedupe" not in {op["operatorName"] for p in ended for op in p["stateOperators"]}
    assert sorted(r.uv for r in spark.read.parquet(f"{scratch_dir}/out").collect()) == [3, 3]


def test_visitor_bits_are_dealt_before_they_become_bitmaps(everything, capsys):
    windows._bitset_cells(everything, "1 hour", "0 seconds", 1 << 29, 0).explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out


def test_few_visitors_take_little_room(spark, scratch_dir):
    replayed(spark, scratch_dir, windows.unique_visitors_upsert)
    assert dict(spark.read.parquet(f"{scratch_dir}/out/words/data").dtypes)["bits"] == "bigint"
