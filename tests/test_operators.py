"""Properties of the building blocks against direct, brute-force forms."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators.arrival import arrival_watermark
from eventlens.operators.distinct import bitset_count_per_window
from eventlens.operators.positions import positions
from eventlens.operators.sequences import adjacent_pairs, anchored_bursts, consecutive
from eventlens.operators.windows import floor_div, window_counts
from eventlens.plans import traffic

T0 = 1772409600


def random_events(spark, n=400, span=7200, seed=1, keys=3):
    rng = np.random.default_rng(seed)
    key = rng.integers(0, keys, n).astype(object)
    key[rng.random(n) < 0.1] = None
    pdf = pd.DataFrame({"seq": np.arange(n, dtype="int64"),
                        "t_ms": (T0 + rng.integers(0, span, n)) * 1000 + rng.integers(0, 1000, n),
                        "k": key})
    return spark.createDataFrame(pdf, "seq long, t_ms long, k long")


def native_counts(df, size, slide):
    w = F.window(F.timestamp_millis("t_ms"), size, slide)
    return df.groupBy(w.alias("w"), "k").count().select("k", F.col("w.end").alias("window_end"),
                                                        F.col("count").alias("cnt"))


def as_set(df):
    return sorted(((-1 if r.k is None else r.k), r.window_end, r.cnt) for r in df.collect())


@pytest.mark.parametrize("size,slide", [("1 hour", "5 minutes"), ("10 minutes", "5 seconds"), ("1 hour", "1 hour"),
                                        ("30 minutes", "10 minutes")])
def test_pane_counts_equal_native_windows(spark, size, slide):
    df = random_events(spark)
    expected = as_set(native_counts(df, size, slide))
    for method in ("explode", "sweep"):
        got = as_set(window_counts(df, "t_ms", ["k"], size, slide, method=method))
        assert got == expected, method


def test_watermark_refusals_match_brute_force(spark):
    df = random_events(spark, n=300, span=3000, seed=3, keys=2)
    wm = F.col("wm")
    pdf = df.toPandas().sort_values("seq")
    pdf["wm"] = pdf["t_ms"].cummax().shift(1) - 1000
    with_wm = spark.createDataFrame(pdf[["seq", "t_ms", "k", "wm"]], "seq long, t_ms long, k long, wm double") \
        .withColumn("wm", F.col("wm").cast("long"))
    size_ms, slide_ms, lateness = 600_000, 5_000, 60_000
    expected = {}
    for row in pdf.itertuples():
        p = row.t_ms // slide_ms
        for e in range(p, p + size_ms // slide_ms):
            end = (e + 1) * slide_ms
            if np.isnan(row.wm) or row.wm < end - 1 + lateness:
                key = (None if row.k is None or (isinstance(row.k, float) and np.isnan(row.k)) else int(row.k), end)
                expected[key] = expected.get(key, 0) + 1
    for method in ("explode", "sweep"):
        got = window_counts(with_wm, "t_ms", ["k"], "10 minutes", "5 seconds", wm_ms=wm, lateness_ms=lateness,
                            method=method)
        got = {(r.k, int(r.window_end.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000)): r.cnt
               for r in got.collect()}
        assert got == expected, method


def test_arrival_watermark_equals_running_maximum(spark):
    df = random_events(spark, n=500, seed=5)
    got = arrival_watermark(df, "t_ms", chunk=7, block=3).select("seq", "wm_prev").toPandas().sort_values("seq")
    pdf = df.toPandas().sort_values("seq")
    expected = pdf["t_ms"].cummax().shift(1)
    assert got["wm_prev"].isna().sum() == 1
    assert np.array_equal(got["wm_prev"].to_numpy()[1:], expected.to_numpy()[1:].astype("int64"))


def test_positions_equal_row_number(spark):
    rng = np.random.default_rng(7)
    n = 600
    pdf = pd.DataFrame({"g": rng.integers(0, 3, n), "t": rng.integers(0, 50, n), "seq": rng.permutation(n)})
    df = spark.createDataFrame(pdf, "g long, t long, seq long")
    got = positions(df, ["g"], ["t", "seq"], floor_div(F.col("t"), 7))
    expected = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("t", "seq")))
    assert sorted(map(tuple, got.select("seq", "pos").collect())) == sorted(
        map(tuple, expected.select("seq", "pos").collect()))


def login_like(spark, n=500, seed=11):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({"user_id": rng.integers(0, 4, n), "t": rng.integers(0, 400, n),
                        "seq": rng.permutation(n).astype("int64"), "f": rng.random(n) < 0.7})
    return spark.createDataFrame(pdf, "user_id long, t long, seq long, f boolean")


def test_bucketed_patterns_equal_unbucketed(spark):
    df = login_like(spark)
    for within in (2, 5):
        small = consecutive(df, ["user_id"], F.col("f"), 3, within, bucket_width=10)
        whole = consecutive(df, ["user_id"], F.col("f"), 3, within, bucket_width=10_000)
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, whole.collect()))
        small = adjacent_pairs(df, ["user_id"], F.col("f"), within, bucket_width=within)
        whole = adjacent_pairs(df, ["user_id"], F.col("f"), within, bucket_width=10_000)
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, whole.collect()))


def _seq_pairs(df):
    return sorted((r.first_seq, r.last_seq) for r in df.collect())


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_arrival_pairs_across_seq_ranges(spark):
    df = login_like(spark, seed=13)
    small = adjacent_pairs(df, ["user_id"], F.col("f"), 2, order="seq", seq_range=5)
    whole = adjacent_pairs(df, ["user_id"], F.col("f"), 2, order="seq", seq_range=1 << 30)
    pdf = df.toPandas().sort_values(["user_id", "seq"])
    expected = []
    for _, g in pdf.groupby("user_id"):
        rows = list(g.itertuples())
        for a, b in zip(rows, rows[1:]):
            if a.f and b.f and b.t - a.t <= 2:
                expected.append((a.seq, b.seq))
    assert _seq_pairs(small) == _seq_pairs(whole) == sorted(expected)


def test_bitset_count_equals_distinct_offsets(spark):
    rng = np.random.default_rng(17)
    pdf = pd.DataFrame({"h": rng.integers(0, 3, 2000), "o": rng.integers(0, 1 << 20, 2000)})
    df = spark.createDataFrame(pdf, "h long, o long")
    got = {r.idx: r.uv for r in bitset_count_per_window(df, F.col("h"), F.col("o")).collect()}
    assert got == pdf.groupby("h")["o"].nunique().to_dict()


@pytest.mark.parametrize("job,exact", [(traffic.run_unique_visitors_approx, traffic.run_unique_visitors),
                                       (traffic.run_unique_ips_approx, traffic.run_unique_ips_hourly)])
def test_sketch_counts_within_tolerance(spark, data_root, job, exact):
    data_dir = str(data_root / "sf0.01")
    est = {r.window_end: r.uv for r in job(spark, data_dir).collect()}
    true = {r.window_end: r.uv for r in exact(spark, data_dir).collect()}
    assert est.keys() == true.keys()
    errors = [abs(est[k] - true[k]) / true[k] for k in true]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert min(est.values()) >= 1


def test_salted_page_views_equal_plain(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    plain = sorted(map(tuple, traffic.run_page_views(spark, data_dir).collect()))
    salted = sorted(map(tuple, traffic.run_page_views(spark, data_dir, salt=10).collect()))
    assert plain == salted


def test_bursts_do_not_depend_on_bucket_width(spark):
    from eventlens.operators.sequences import anchored_bursts
    df = login_like(spark, n=800, seed=19)
    pick = _rows
    whole = pick(anchored_bursts(df, ["user_id"], F.col("f"), 2, 2, bucket_width=100_000))
    assert whole
    assert pick(anchored_bursts(df, ["user_id"], F.col("f"), 2, 2, bucket_width=7)) == whole
    assert pick(anchored_bursts(df, ["user_id"], F.col("f"), 2, 2, bucket_width=2)) == whole


@pytest.mark.parametrize("slide", ["5 minutes", "1 minute"])
def test_window_sums_equal_native_sums(spark, slide):
    df = random_events(spark, n=300, seed=23).withColumn("v", (F.col("seq") % 7 - 3).cast("long"))
    from eventlens.operators.windows import window_sums
    w = F.window(F.timestamp_millis("t_ms"), "1 hour", slide)
    native = df.groupBy(w.alias("w"), "k").agg(F.sum("v").alias("total"))
    expected = sorted(((-1 if r.k is None else r.k), r.w.end, r.total) for r in native.collect())
    got = window_sums(df, "t_ms", "v", ["k"], "1 hour", slide)
    assert sorted(((-1 if r.k is None else r.k), r.window_end, r.total) for r in got.collect()) == expected


def test_bounded_follow_up_equals_unbounded(spark):
    from eventlens.operators.sequences import followed_by
    rng = np.random.default_rng(29)
    n = 600
    pdf = pd.DataFrame({"k": rng.integers(0, 5, n), "t": rng.integers(0, 3000, n), "seq": rng.permutation(n),
                        "pay": rng.random(n) < 0.5})
    df = spark.createDataFrame(pdf, "k long, t long, seq long, pay boolean")
    within = 120
    whole = followed_by(df, ["k"], ~F.col("pay"), F.col("pay"))
    whole = whole.withColumn("next_t", F.when(F.col("next_t") - F.col("t") < within, F.col("next_t")))
    expected = sorted((r.seq, r.next_t) for r in whole.collect())
    for width in (None, 130, 500):
        got = followed_by(df, ["k"], ~F.col("pay"), F.col("pay"), within=within, bucket_width=width)
        assert sorted((r.seq, r.next_t) for r in got.collect()) == expected, width


def bursts_one_by_one(rows, within, min_count):
    """The definition of a burst, followed row by row."""
    found = []
    for key in {r[0] for r in rows}:
        burst = None
        for _, t, seq, fail in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            if burst and t > burst[0] + within:
                found.append((key, *burst))
                burst = None
            if not fail:
                burst = None
            elif burst:
                burst = (burst[0], burst[1], t, burst[3] + 1)
            else:
                burst = (t, seq, t, 1)
        if burst:
            found.append((key, *burst))
    return sorted(f for f in found if f[-1] >= min_count)


@pytest.mark.parametrize("within", [0, 2, 7])
def test_bursts_across_buckets(spark, within):
    rng = random.Random(within)
    rows = [(1, t, t + 1000, True) for t in range(-50, 400)]  # fails every second
    rows += [(2, 2 * t, 5000 + t, True) for t in range(200)]  # and every other second
    rows += [(3 + i % 3, rng.randrange(300), 9000 + i, rng.random() < (0.5, 0.9, 0.97)[i % 3]) for i in range(900)]
    df = spark.createDataFrame(rows, "k long, t long, seq long, fail boolean")
    got = anchored_bursts(df, ["k"], F.col("fail"), within, 2, bucket_width=30)
    assert sorted(map(tuple, got.collect())) == bursts_one_by_one(rows, within, 2)


def test_states_are_handed_on_through_blocks(spark):
    """Made-up steps from state to state, with gaps, against following them one by one."""
    import random

    from eventlens.operators.sequences import entered_at
    pick = random.Random(2)
    rows = [(key, i, [pick.randint(0, 2) for _ in range(3)]) for key in range(3) for i in range(-40, 60) if pick.random() < 0.95]
    want, state, last = [], 0, None
    for key, i, steps in rows:
        state = state if last == (key, i - 1) else 0
        want.append((key, i, state))
        state, last = steps[state], (key, i)
    found = entered_at(spark.createDataFrame(rows, "k int, i long, steps array<int>"), ["k"], "i", F.col("steps"), 2, block=3)
    assert sorted(map(tuple, found.select("k", "i", "_entered").collect())) == want
