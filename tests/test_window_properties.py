"""Randomised checks of window counting against a direct Python count."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens.operators.windows import window_counts

T0_MS = 1772409600 * 1000

events = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 4 * 3600 * 1000)), min_size=0, max_size=40)
geometry = st.sampled_from([(3600_000, 300_000), (600_000, 5_000), (3600_000, 3600_000), (20_000, 5_000),
                            (7_000, 1_000)])


def direct(rows, size_ms, slide_ms):
    out = {}
    for k, t in rows:
        t += T0_MS
        first_end = (t // slide_ms + 1) * slide_ms
        for end in range(first_end, first_end + size_ms, slide_ms):
            out[(k, end)] = out.get((k, end), 0) + 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, geo=geometry, method=st.sampled_from(["explode", "sweep"]))
def test_window_counts_match_direct_counts(spark, rows, geo, method):
    size_ms, slide_ms = geo
    df = spark.createDataFrame([(i, k, T0_MS + t) for i, (k, t) in enumerate(rows)], "seq long, k long, t_ms long")
    got = window_counts(df, "t_ms", ["k"], size_ms, slide_ms, method=method).collect()
    as_ms = {(r.k, int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)): r.cnt for r in got}
    assert as_ms == direct(rows, size_ms, slide_ms)
