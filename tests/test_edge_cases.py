"""Boundary rules on small hand-built feeds.

Times are seconds after T0, a UTC midnight, so every window boundary lines up.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.functions.hashing import bloom_offset
from eventlens.functions.text import is_page
from eventlens.plans import ads, ingest, items, logins, marketing, orders, traffic
from eventlens.sources.lines import parse_access_log, parse_behavior_lines, parse_order_lines
from tests.helpers import frame

T0 = 1772409600  # 2026-03-02 00:00:00 UTC


def ts(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc).replace(tzinfo=None)


def behavior_rows(specs):
    """(seq, user, item, category, behavior, t) to feed rows."""
    return [(u, i, c, b, T0 + t, s) for s, u, i, c, b, t in specs]


def test_tumbling_window_edges(spark):
    df = frame(spark, "user_behavior", behavior_rows([(1, 1, 1, 1, "pv", 0), (2, 1, 1, 1, "pv", 3599),
                                                       (3, 1, 1, 1, "pv", 3600)]))
    got = {r.window_end: r.pv for r in traffic.page_views(df).collect()}
    assert got == {ts(3600): 2, ts(7200): 1}


def test_one_view_lies_in_twelve_windows(spark):
    df = frame(spark, "user_behavior", behavior_rows([(1, 1, 7, 1, "pv", 0)]))
    ends = sorted(r.window_end for r in items.hot_items(df).collect())
    assert ends == [ts(300 * k) for k in range(1, 13)]


def test_ties_go_to_smaller_ids(spark):
    df = frame(spark, "user_behavior", behavior_rows([(s, 1, 100 - s, 1, "pv", 10) for s in range(6)]))
    window = [r for r in items.hot_items(df).collect() if r.window_end == ts(300)]
    assert [(r.rank, r.item_id) for r in sorted(window, key=lambda r: r.rank)] == [
        (1, 95), (2, 96), (3, 97), (4, 98), (5, 99)]


def test_only_exact_pv_counts_and_replays_count_once(spark):
    rows = behavior_rows([(1, 1, 1, 1, "pv", 0), (1, 1, 1, 1, "pv", 0), (2, 1, 1, 1, "PV", 0),
                          (3, 1, 1, 1, "", 0), (4, 1, 1, 1, None, 0), (5, 1, 1, None, "pv", 0)])
    df = frame(spark, "user_behavior", rows)
    assert [r.pv for r in traffic.page_views(df).collect()] == [2]
    by_cat = {r.category_id: r.cnt for r in items.category_views_hourly(df).collect()}
    assert by_cat == {1: 1, None: 1}


def test_null_behaviour_is_counted_and_uninstall_dropped(spark):
    rows = [(1, None, "wechat", T0 * 1000, 1), (2, "UNINSTALL", "wechat", T0 * 1000, 2),
            (3, "INSTALL", None, T0 * 1000, 3)]
    df = frame(spark, "marketing_events", rows)
    got = marketing.marketing_by_channel(df).where(F.col("window_end") == ts(5)).collect()
    assert sorted((r.channel or "", r.behavior or "", r.cnt) for r in got) == [("", "INSTALL", 1), ("wechat", "", 1)]
    total = marketing.marketing_total(df).where(F.col("window_end") == ts(3600)).collect()
    assert [(r.channel, r.behavior, r.cnt) for r in total] == [("total", "total", 2)]
    # 720 windows hold the rows, the last ending one hour after the pane.
    assert marketing.marketing_total(df).count() == 720


def test_static_suffixes(spark):
    urls = ["/a.css", "/a.js", "/a.css?v=1", "/a.CSS", "/a.json", "/a.png", "/favicon.ico", "/"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    kept = [r.url for r in df.where(is_page("url")).collect()]
    assert kept == ["/a.css?v=1", "/a.CSS", "/a.json", "/"]


def log_line(seconds: int, url: str = "/home", method: str = "GET", ip: str = "192.0.2.1") -> str:
    when = dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc).strftime("%d/%m/%Y:%H:%M:%S")
    return f"{ip} - - {when} +0000 {method} {url}"


def test_late_row_inside_lateness_revises_only_open_windows(spark):
    log = frame(spark, "access_log", [(1, log_line(660, "/x")), (2, log_line(0, "/late"))])
    late_counts = traffic.page_request_counts(log).where(F.col("url") == "/late").collect()
    assert [r.window_end for r in late_counts] == [ts(600)]
    assert traffic.hot_pages_late_rows(log).count() == 0


def test_row_too_late_for_every_window_goes_to_late_output(spark):
    log = frame(spark, "access_log", [(1, log_line(661, "/x")), (2, log_line(0, "/late"))])
    assert traffic.page_request_counts(log).where(F.col("url") == "/late").count() == 0
    late = traffic.hot_pages_late_rows(log).collect()
    assert [(r.seq, r.url) for r in late] == [(2, "/late")]


def test_late_behaviour_rows_follow_every_behaviour(spark):
    # The cart row advances the watermark although only page views are checked for lateness.
    rows = behavior_rows([(1, 1, 1, 1, "cart", 3600), (2, 1, 2, 1, "pv", 0), (3, 1, 3, 1, "pv", 3599)])
    late = items.hot_items_late_rows(frame(spark, "user_behavior", rows)).collect()
    assert [r.seq for r in late] == [2]


def clicks(n: int, start: int, step: int = 1, user: int = 7, ad: int = 11):
    return [(user, ad, "north", "alpha", T0 + start + k * step, 1000 + k) for k in range(n)]


def test_click_cap_keep_warn_drop(spark):
    tags = ads.ad_click_cap_tags(frame(spark, "ad_clicks", clicks(102, 0))).collect()
    counts = {}
    for r in tags:
        counts[r.tag] = counts.get(r.tag, 0) + 1
    assert counts == {"keep": 100, "warn": 1, "drop": 1}
    warn = [r for r in tags if r.tag == "warn"][0]
    assert warn.click_no == 101
    alerts = ads.ad_blacklist(frame(spark, "ad_clicks", clicks(102, 0))).collect()
    assert [(r.user_id, r.ad_id, r.warning) for r in alerts] == [(7, 11, "click over100times")]


def test_click_cap_resets_at_midnight_in_zone(spark):
    # 16:00 UTC is midnight at +08:00.
    rows = clicks(100, 16 * 3600 - 100) + [(7, 11, "north", "alpha", T0 + 16 * 3600, 5000)]
    tags = ads.ad_click_cap_tags(frame(spark, "ad_clicks", rows)).collect()
    assert {r.tag for r in tags} == {"keep"}
    assert ads.ad_blacklist(frame(spark, "ad_clicks", rows)).count() == 0


def test_exactly_limit_clicks_give_no_warning(spark):
    assert ads.ad_blacklist(frame(spark, "ad_clicks", clicks(100, 0))).count() == 0


def logins_at(spec, user: int = 5):
    """(seq, state, t) to login rows."""
    return [(user, "192.0.2.9", state, T0 + t, s) for s, state, t in spec]


def pairs(df, **kw):
    return [(r.first_seq, r.last_seq) for r in sorted(logins.login_fail_pairs(df, **kw).collect(),
                                                     key=lambda r: r.last_seq)]


def test_failure_pairs(spark):
    df = frame(spark, "login_events", logins_at([(1, "fail", 0), (2, "fail", 2), (3, "fail", 5)]))
    assert pairs(df) == [(1, 2)]
    df = frame(spark, "login_events", logins_at([(1, "fail", 0), (2, "fail", 1), (3, "fail", 2)]))
    assert pairs(df) == [(1, 2), (2, 3)]
    df = frame(spark, "login_events", logins_at([(1, "fail", 0), (2, "FAIL", 1), (3, "fail", 2)]))
    assert pairs(df) == []


def test_failure_pairs_arrival_order_uses_a_signed_gap(spark):
    df = frame(spark, "login_events", logins_at([(1, "fail", 100), (2, "fail", 10)]))
    assert pairs(df, order="seq") == [(1, 2)]
    assert pairs(df) == []


def bursts(df):
    return [(r.first_seq, r.fails, r.warning) for r in logins.login_fail_bursts(df).collect()]


def test_bursts(spark):
    df = frame(spark, "login_events", logins_at([(1, "fail", 0), (2, "fail", 1), (3, "fail", 2), (4, "fail", 3)]))
    got = logins.login_fail_bursts(df).collect()
    assert [(r.first_fail_ts, r.last_fail_ts, r.fails, r.warning) for r in got] == [
        (ts(0), ts(2), 3, "login fail in 2s for3times")]
    df = frame(spark, "login_events", logins_at([(1, "fail", 0), (2, "fail", 1), (3, "success", 2)]))
    assert bursts(df) == []


def runs(df, fn=logins.login_fail_runs, **kw):
    return sorted((r.first_seq, r.last_seq) for r in fn(df, **kw).collect())


def test_runs_of_three(spark):
    df = frame(spark, "login_events", logins_at([(1, "fail", 0), (2, "fail", 1), (3, "fail", 2), (4, "fail", 3)]))
    assert runs(df) == [(1, 3), (2, 4)]
    df = frame(spark, "login_events", logins_at([(1, "fail", 0), (2, "fail", 1), (3, "fail", 5)]))
    assert runs(df) == []
    df = frame(spark, "login_events", logins_at([(1, "fail", 0), (2, "fail", 1), (3, "success", 2),
                                                 (4, "fail", 3)]))
    assert runs(df) == []
    df = frame(spark, "login_events", logins_at([(1, "fail", 0), (2, "fail", 1), (3, "fail", 3)]))
    assert runs(df, logins.login_fail_three_stage) == []
    assert runs(df) == [(1, 3)]


def test_runs_by_address_count_distinct_users(spark):
    # Made-up logins from one documentation-range address.
    rows = [(1, "203.0.113.5", "fail", T0, 1), (2, "203.0.113.5", "fail", T0 + 1, 2),
            (1, "203.0.113.5", "fail", T0 + 2, 3), (3, None, "fail", T0 + 2, 4)]
    got = logins.login_fail_runs_by_ip(frame(spark, "login_events", rows)).collect()
    assert [(r.ip, r.first_seq, r.last_seq, r.users) for r in got] == [("203.0.113.5", 1, 3, 2)]


def test_bit_offsets(spark):
    df = spark.createDataFrame([(10,), (23,), (543462,)], "user_id long")
    got = {r.user_id: r.o for r in df.select("user_id", bloom_offset("user_id", 64).alias("o")).collect()}
    assert got[10] == got[23] == 29
    default = df.where("user_id = 543462").select(bloom_offset("user_id").alias("o")).first().o
    assert default == 398203944
    rows = behavior_rows([(1, 10, 1, 1, "pv", 0), (2, 23, 1, 1, "pv", 5)])
    assert [r.uv for r in traffic.unique_visitors_bloom(frame(spark, "user_behavior", rows), bits=64).collect()] == [1]
    assert [r.uv for r in traffic.unique_visitors(frame(spark, "user_behavior", rows)).collect()] == [2]


def order_rows(spec):
    """(seq, order, type, tx, t) to order rows."""
    return [(o, e, tx, T0 + t, s) for s, o, e, tx, t in spec]


@pytest.mark.parametrize("gap,result", [(899, "paid"), (900, "timeout")])
def test_payment_deadline_is_exclusive(spark, gap, result):
    df = frame(spark, "order_events", order_rows([(1, 9, "create", "", 0), (2, 9, "pay", "tx0000001", gap)]))
    got = orders.order_pay_status(df).collect()
    assert [(r.result, r.tx_id is not None) for r in got] == [(result, result == "paid")]


def test_first_of_two_payments_and_orphans(spark):
    df = frame(spark, "order_events", order_rows([
        (1, 9, "create", "", 0), (2, 9, "pay", "tx0000001", 10), (3, 9, "pay", "tx0000002", 20),
        (4, 8, "pay", None, 30)]))
    got = orders.order_pay_status(df).collect()
    assert [(r.order_id, r.result, r.tx_id, r.pay_ts) for r in got] == [(9, "paid", "tx0000001", ts(10))]
    orphans = orders.order_orphan_pays(df).collect()
    assert [(r.order_id, r.seq, r.tx_id) for r in orphans] == [(8, 4, None)]


def test_status_as_of_leaves_out_orders_not_yet_due(spark):
    df = frame(spark, "order_events", order_rows([(1, 9, "create", "", 0), (2, 8, "create", "", 500),
                                                  (3, 8, "pay", "tx0000001", 600)]))
    got = orders.order_pay_status_as_of(df, T0 + 950).collect()
    assert sorted((r.order_id, r.result) for r in got) == [(8, "paid"), (9, "timeout")]
    got = orders.order_pay_status_as_of(df, T0 + 550).collect()
    assert got == []


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, 1)), "seq long, line string")


def test_csv_line_errors(spark):
    # Made-up damaged lines: too few fields, a letter in an id, a decimal, an overflowing int.
    df = lines(spark, ["7,42,3,pv,1704067200", "7,42,3", "x7,42,3,pv,1704067200", "7,42,3.5,pv,1704067200",
                       "7,42,99999999999,pv,1704067200", "", "7,42,3, pv ,1704067200,extra", "+7,42,-3,pv,1"])
    got = {r.seq: r for r in parse_behavior_lines(df).collect()}
    assert got[1].error is None and got[1].ts == dt.datetime(2024, 1, 1)
    assert [got[i].error for i in range(2, 7)] == ["short_line", "bad_number", "bad_number", "bad_number",
                                                  "short_line"]
    assert got[2].user_id is None and got[3].behavior is None
    assert got[7].error is None and got[7].behavior == " pv "
    assert (got[8].user_id, got[8].category_id) == (7, -3)
    assert parse_behavior_lines(df, on_error="drop").count() == 3
    with pytest.raises(Exception):
        parse_behavior_lines(df, on_error="fail").collect()


def test_empty_transaction_id_stays_empty(spark):
    got = parse_order_lines(lines(spark, ["9,create,,1704067200"])).first()
    assert (got.tx_id, got.error) == ("", None)


def test_access_log_errors(spark):
    # Made-up log lines: one good, one cut short, one with an impossible day.
    df = lines(spark, ["192.0.2.1 - - 01/01/2024:00:00:05 +0000 GET /home HTTP/1.1 200",
                       "192.0.2.1 - - 01/01/2024:00:00:05 +0000 GET",
                       "192.0.2.1 - - 32/01/2024:00:00:05 +0000 GET /home"])
    got = {r.seq: r for r in parse_access_log(df).collect()}
    assert (got[1].ip, got[1].ident, got[1].ts, got[1].method, got[1].url) == (
        "192.0.2.1", "-", dt.datetime(2024, 1, 1, 0, 0, 5), "GET", "/home")
    assert got[2].error == "short_line" and got[3].error == "bad_time" and got[3].ip is None
    shifted = parse_access_log(df, tz="+08:00").where("seq = 1").first().ts
    assert shifted == dt.datetime(2023, 12, 31, 16, 0, 5)


def test_render_then_parse_round_trip(spark):
    rows = behavior_rows([(1, 7, 42, 3, "pv", 0), (2, 8, 43, None, "cart", 5)])
    messages = ingest.publish_behavior(frame(spark, "user_behavior", rows))
    assert sorted(r.value for r in messages.collect()) == [f"7,42,3,pv,{T0}", f"8,43,,cart,{T0 + 5}"]
    back = parse_behavior_lines(messages.withColumnRenamed("value", "line")).where("seq = 1").first()
    assert (back.user_id, back.item_id, back.category_id, back.behavior, back.ts) == (7, 42, 3, "pv", ts(0))


def test_empty_inputs_keep_their_schema(spark):
    empty = frame(spark, "user_behavior", [])
    for job, cols in [(items.hot_items, ["window_end", "rank", "item_id", "cnt"]),
                      (traffic.page_views, ["window_end", "pv"]),
                      (traffic.unique_visitors_running, ["window_end", "user_id", "seq", "uv"])]:
        out = job(empty)
        assert out.columns == cols and out.count() == 0
    assert logins.login_fail_bursts(frame(spark, "login_events", [])).count() == 0


def test_write_results_batch_and_stream(spark, scratch_dir):
    from eventlens.sources.sinks import write_results
    from eventlens.sources.tables import read_feed_stream
    rows = behavior_rows([(1, 1, 1, 1, "pv", 0), (2, 1, 2, 1, "pv", 10)])
    frame(spark, "user_behavior", rows).write.parquet(f"{scratch_dir}/feed")
    write_results(traffic.page_views(frame(spark, "user_behavior", rows)), f"{scratch_dir}/batch")
    assert spark.read.parquet(f"{scratch_dir}/batch").count() == 1
    stream = read_feed_stream(spark, f"{scratch_dir}/feed", "user_behavior").select("seq", "item_id")
    q = write_results(stream, f"{scratch_dir}/stream", name="copied_rows", checkpoint=f"{scratch_dir}/ckpt",
                      trigger={"availableNow": True})
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/stream").count() == 2


def test_daily_funnel_counts_users_once_per_step(spark):
    rows = behavior_rows([(1, 1, 1, 1, "pv", 0), (2, 1, 1, 1, "pv", 5), (3, 1, 1, 1, "buy", 9),
                          (4, 2, 1, 1, "pv", 10), (5, 2, 1, 1, "PV", 11), (6, 3, 1, 1, "buy", 12),
                          (7, 3, 1, 1, "cart", 86400)])
    got = {r.day: r for r in items.behavior_funnel_daily(frame(spark, "user_behavior", rows)).collect()}
    first = got[ts(0).date()]
    assert (first.users_pv, first.users_cart, first.users_fav, first.users_buy, first.viewers_who_bought) == (
        2, 0, 0, 2, 1)
    assert first.buy_rate == 0.5
    second = got[ts(86400).date()]
    assert (second.users_cart, second.users_pv, second.buy_rate) == (1, 0, None)


def test_topic_rows_decode_to_ordered_lines(spark):
    from eventlens.sources.topic import topic_lines
    # Rows shaped like the Kafka source's: binary value, partition, offset, publish time (made up for the test).
    raw = spark.createDataFrame(
        [(bytearray(b"7,42,3,pv,1704067200"), 0, 5, dt.datetime(2024, 1, 1)),
         (bytearray(b"8,43,3,cart,1704067201"), 1, 5, dt.datetime(2024, 1, 1)),
         (bytearray(b"9,44,3,pv,1704067202"), 0, 6, dt.datetime(2024, 1, 1))],
        "value binary, partition int, offset long, timestamp timestamp")
    got = sorted((r.seq, r.line) for r in topic_lines(raw).collect())
    assert got == [(5 << 20, "7,42,3,pv,1704067200"), ((5 << 20) + 1, "8,43,3,cart,1704067201"),
                   (6 << 20, "9,44,3,pv,1704067202")]
    parsed = parse_behavior_lines(topic_lines(raw)).where(f"seq = {6 << 20}").first()
    assert (parsed.user_id, parsed.behavior) == (9, "pv")
