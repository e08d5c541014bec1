"""Sessions across bucket borders, credited purchases, and rankings straight from text lines or messages."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.operators.sequences import latest_before
from eventlens.operators.sessions import sessions
from eventlens.plans.ingest import hot_items_from_lines
from eventlens.plans.visits import ad_conversions, purchase_value
from eventlens.sources.lines import number_lines, read_lines
from eventlens.sources.topic import topic_lines
from tests.helpers import frame


@pytest.mark.parametrize("width", [7, 50, 3600])
def test_sessions_do_not_depend_on_buckets(spark, width):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"k": rng.integers(0, 4, 400), "t": rng.integers(-500, 4000, 400)})
    expected = []
    for k, ts in pdf.sort_values("t").groupby("k")["t"]:
        for _, part in ts.groupby((ts.diff() >= 20).cumsum()):
            expected.append((k, part.min(), part.max(), len(part)))
    got = sessions(spark.createDataFrame(pdf), ["k"], "t", 20, {"n": F.lit(1)}, bucket_width=width)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("width", [5, 100, 3600])
def test_latest_before_equals_a_search(spark, width):
    rng = np.random.default_rng(5)
    rows = [(int(k), int(t), i, int(v) if v < 5 else None) for i, (k, t, v) in enumerate(
        zip(rng.integers(0, 3, 200), rng.integers(-50, 300, 200), rng.integers(0, 10, 200)))]
    expected = {}
    for k, t, s, _ in rows:
        before = [(t2, s2, v2) for k2, t2, s2, v2 in rows if k2 == k and t2 <= t and v2 is not None]
        expected[s] = (max(before)[0], max(before)[2]) if before else (None, None)
    df = spark.createDataFrame(rows, "k long, t long, seq long, v long")
    got = latest_before(df, ["k"], F.col("v").isNotNull(), "v", bucket_width=width)
    assert {r.seq: (r.last_t, r.last_v) for r in got.collect()} == expected


def test_a_purchase_a_day_after_the_click_is_not_credited(spark):
    clicks = frame(spark, "ad_clicks", [(1, 7, "p", "c", 100, 1), (1, 8, "p", "c", 100, 2), (2, 7, "p", "c", 0, 3)])
    behavior = frame(spark, "user_behavior", [(1, 5, 1, "buy", 100, 1), (1, 5, 1, "buy", 86499, 2),
                                              (1, 5, 1, "buy", 86500, 3), (2, 5, 1, "pv", 5, 4), (3, 5, 1, "buy", 5, 5)])
    assert sorted(map(tuple, ad_conversions(clicks, behavior).collect())) == [(7, 2, 0, 0), (8, 1, 2, 1)]


def test_purchases_without_value_keep_their_hour(spark):
    at = [datetime(2024, 1, 1, h, 30) for h in range(3)]
    rows = [(1, at[0], 1, "purchase", None, None), (2, at[1], 1, "purchase", 5.0, None),
            (3, at[1], 1, "purchase", -5.0, None), (3, at[1], 1, "purchase", -5.0, None),
            (4, at[2], 1, "view", 1.0, None), (5, None, 1, "purchase", 1.0, None)]
    got = purchase_value(frame(spark, "events", rows)).select(F.hour("window_end"), "purchases", "total")
    assert sorted(map(tuple, got.collect())) == [(1, 1, None), (2, 2, 0.0)]


def test_text_files_and_messages_give_one_ranking(spark, scratch_dir):
    # Made-up lines; the last three are unreadable, no page view, and beyond what a timestamp can hold.
    lines = ["1,10,3,pv,600", "2,10,3,pv,601", "1,11,3,pv,600", "1,10", "1,12,3,buy,600", f"1,12,3,pv,{2**62}"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch_dir}/lines")
    from_files = hot_items_from_lines(number_lines(read_lines(spark, f"{scratch_dir}/lines")),
                                      quarantine=f"{scratch_dir}/bad")
    messages = spark.createDataFrame([(i // 2, i % 2, x.encode(), datetime(2024, 1, 1)) for i, x in enumerate(lines)],
                                     "offset long, partition int, value binary, timestamp timestamp")
    from_topic = hot_items_from_lines(topic_lines(messages))
    ranked = sorted(map(tuple, from_files.collect()))
    assert ranked == sorted(map(tuple, from_topic.collect()))
    assert [r[1:] for r in ranked[:2]] == [(1, 10, 2), (2, 11, 1)] and len(ranked) == 24
    assert [(r.line, r.error) for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == [("1,10", "short_line")]
