"""The live click cap and the window counts behind it, over made-up clicks in several batches and two runs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from eventlens.plans.ads import cap_tags, clicks_by_province
from eventlens.schemas import TABLES
from eventlens.sources.tables import read_feed_stream
from eventlens.streaming import stateful
from eventlens.streaming.sinks import read_batches

NOW = {"availableNow": True}
T = 1_772_409_600  # a full hour, 08:00 at +08:00
DAY = 86_400
# (user, ad, province, city, time, seq). Seq 6 to 8 are three days late, and seq 2 comes again in a later batch.
BATCHES = [[(1, 2, "A", None, T + 10, 1), (1, 2, "A", None, T + 20, 2), (5, 2, None, "x", T + 30, 3)],
           [(1, 2, "A", None, T + 40, 4), (1, 2, "A", None, T + 20, 2), (7, 2, "B", "x", T + 3 * DAY, 5)],
           [(1, 2, "A", None, T + 50, 6), (5, 2, "B", None, T + 60, 7), (5, 2, "B", None, T + 70, 8)],
           [(7, 2, "B", "x", T + 3 * DAY + 400, 9), (9, 9, "end", None, T + 9 * DAY, 10)]]


def run(spark, folder: str, query, batches=BATCHES) -> None:
    """Run ``query`` over the first half of the batches, then, from its checkpoint, over the rest."""
    half = len(batches) // 2
    for part in (batches[:half], batches[half:]):
        for rows in part:
            spark.createDataFrame(rows, TABLES["ad_clicks"]).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        stream = read_feed_stream(spark, f"{folder}/feed", "ad_clicks", max_files_per_trigger=1)
        query(stream, f"{folder}/out", f"{folder}/c", limit=2, trigger=NOW).awaitTermination()


def test_late_clicks_are_numbered_and_copies_are_not(spark, scratch_dir):
    run(spark, scratch_dir, stateful.ad_click_cap_stream)
    clicks = spark.createDataFrame(sorted({r for b in BATCHES for r in b}, key=lambda r: r[-1]), TABLES["ad_clicks"])
    want = cap_tags(clicks, limit=2, order="seq").select("seq", "click_no", "tag").collect()
    tags = read_batches(spark, f"{scratch_dir}/out/tags").select("seq", "click_no", "tag").collect()
    assert sorted(map(tuple, tags)) == sorted(map(tuple, want))
    warned = read_batches(spark, f"{scratch_dir}/out/warnings").select("user_id", F.unix_seconds("ts"), "warning").collect()
    assert sorted(map(tuple, warned)) == [(1, T + 40, "click over2times"), (5, T + 70, "click over2times")]


def test_one_query_counts_kept_clicks_and_warns(spark, scratch_dir):
    run(spark, scratch_dir, stateful.ad_clicks_by_province_stream)
    counts = read_batches(spark, f"{scratch_dir}/out/counts").where("province is null or province <> 'end'")
    found = {(r.province, r.end): r.cnt for r in counts.select("province", F.unix_seconds("window_end").alias("end"), "cnt").collect()}
    # Clicks three days late find their windows closed, yet they count for the cap.
    on_time = [("A", T + 10), ("A", T + 20), (None, T + 30), ("B", T + 3 * DAY), ("B", T + 3 * DAY + 400)]
    assert found == Counter((p, t // 300 * 300 + 300 * k) for p, t in on_time for k in range(1, 13))
    warned = read_batches(spark, f"{scratch_dir}/out/warnings").select("user_id", "ad_id", F.unix_seconds("ts")).collect()
    assert sorted(map(tuple, warned)) == [(1, 2, T + 40), (5, 2, T + 70)]


def test_without_late_clicks_the_counts_equal_the_batch_job(spark, scratch_dir):
    rows = [(i % 3, 1, "AB"[i % 2], None, T + 37 * i, i) for i in range(90)]
    run(spark, scratch_dir, stateful.ad_clicks_by_province_stream, [rows[:30], rows[30:60], rows[60:], [(9, 9, "end", None, T + 9 * DAY, 99)]])
    found = read_batches(spark, f"{scratch_dir}/out/counts").where("province <> 'end'").select("province", "window_end", "cnt")
    want = clicks_by_province(cap_tags(spark.createDataFrame(rows, TABLES["ad_clicks"]), limit=2, order="seq"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.select(*found.columns).collect()))
