"""Parsing raw text lines into typed events, with validation and quarantine.

Every parser takes a DataFrame holding a string column of lines (``line`` by
default) and works the same in batch and streaming. A line is split on a
single separator with no quoting and no trimming. A bad line is flagged in an
``error`` column with all parsed fields null; ``on_error`` chooses whether
flagged rows are kept (``'keep'``), left out (``'drop'``) or stop the job at
the first one met (``'fail'``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.schemas import (AD_CLICK_LAYOUT, BEHAVIOR_LAYOUT, FEED_LAYOUTS, LOGIN_LAYOUT,
                               ORDER_LAYOUT)

# A number field is an optional sign and ASCII digits, and nothing else.
NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# Day, month, year, hours, minutes and seconds of a web-server log time.
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
# Largest epoch second a timestamp can hold (microsecond precision in a long).
MAX_EPOCH_S = 9_223_372_036_854

SHORT_LINE = "short_line"
BAD_NUMBER = "bad_number"
BAD_TIME = "bad_time"
UNKNOWN_FEED = "unknown_feed"

NUMBER_TYPES = {"long": "bigint", "int": "int"}


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Text files as one row per line in column ``line``."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).withColumnRenamed("value", "line")


def number_lines(lines: DataFrame) -> DataFrame:
    """Lines of a batch read with ``seq``, a number of their own, as the parsers and jobs expect."""
    return lines.withColumn("seq", F.monotonically_increasing_id())


def _number(token: Column, kind: str) -> tuple[Column, Column]:
    value = F.when(token.rlike(NUMBER_PATTERN), token.try_cast(NUMBER_TYPES[kind]))
    return value, value.isNull()


def epoch_s_to_ts(epoch_s: Column) -> Column:
    """Epoch seconds of any size to a timestamp; null beyond the timestamp range."""
    return F.when(F.abs(epoch_s) <= F.lit(MAX_EPOCH_S), F.timestamp_seconds(epoch_s))


def _apply_on_error(df: DataFrame, on_error: str, keep_cols: Sequence[str]) -> DataFrame:
    if on_error == "keep":
        return df
    if on_error == "drop":
        return df.where(F.col("error").isNull())
    if on_error == "fail":
        where = F.concat_ws(" ", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in keep_cols])
        stop = F.raise_error(F.concat(F.lit("unreadable line ("), where, F.lit("): "), F.col("error"))).cast("boolean")
        # As a condition it is checked for every row, whichever columns are read.
        return df.where(F.when(F.col("error").isNotNull(), stop).otherwise(F.lit(True)))
    raise ValueError("on_error must be 'keep', 'drop' or 'fail'")


def parse_delimited(lines: DataFrame, layout: Sequence[tuple[str, str]], line_col: str = "line",
                    sep: str = ",", keep_cols: Sequence[str] = ("seq",), on_error: str = "keep",
                    epoch_field: str | None = "epoch_s") -> DataFrame:
    """Split each line into the typed fields of ``layout``.

    Fields past the layout's count are ignored. ``error`` is ``'short_line'``
    for too few fields, else ``'bad_number'`` for a number field that is not a
    sign and digits within its type's range. With ``epoch_field`` the epoch
    seconds become ``ts`` in place of that field.
    """
    tokens = F.split(F.col(line_col), sep, -1)
    short = F.size(tokens) < F.lit(len(layout))
    values: dict[str, Column] = {}
    bad: list[Column] = []
    for i, (name, kind) in enumerate(layout):
        token = F.get(tokens, i)
        if kind in NUMBER_TYPES:
            value, is_bad = _number(token, kind)
            values[name] = value
            bad.append(is_bad)
        else:
            values[name] = token
    any_bad = bad[0] if bad else F.lit(False)
    for b in bad[1:]:
        any_bad = any_bad | b
    error = F.when(short, F.lit(SHORT_LINE)).when(any_bad, F.lit(BAD_NUMBER))
    staged = lines.select(*keep_cols, *[v.alias(k) for k, v in values.items()], error.alias("error"))
    out = []
    for name, kind in layout:
        col = F.when(F.col("error").isNull(), F.col(name))
        if name == epoch_field:
            out.append(epoch_s_to_ts(col).alias("ts"))
        else:
            out.append(col.cast(NUMBER_TYPES.get(kind, "string")).alias(name))
    parsed = staged.select(*keep_cols, *out, "error")
    return _apply_on_error(parsed, on_error, keep_cols)


def parse_access_log(lines: DataFrame, tz: str = "UTC", line_col: str = "line",
                     keep_cols: Sequence[str] = ("seq",), on_error: str = "keep") -> DataFrame:
    """Web-server lines to ``ip, ident, ts, method, url`` plus ``error``.

    Tokens split on single spaces: 0 ip, 1 ident, 3 time as
    ``dd/MM/yyyy:HH:mm:ss`` in zone ``tz``, 5 method, 6 url; tokens 2, 4 and
    any after 6 are ignored (the offset token is not read). ``error`` is
    ``'short_line'`` under seven tokens, else ``'bad_time'``.
    """
    tokens = F.split(F.col(line_col), " ", -1)
    local = F.try_to_timestamp(F.get(tokens, 3), F.lit(LOG_TIME_FORMAT))
    ts = local if tz.upper() in ("UTC", "Z", "+00:00") else F.to_utc_timestamp(local, tz)
    short = F.size(tokens) < F.lit(7)
    staged = lines.select(
        *keep_cols,
        F.get(tokens, 0).alias("ip"), F.get(tokens, 1).alias("ident"), ts.alias("ts"),
        F.get(tokens, 5).alias("method"), F.get(tokens, 6).alias("url"),
        F.when(short, F.lit(SHORT_LINE)).when(ts.isNull(), F.lit(BAD_TIME)).alias("error"))
    ok = F.col("error").isNull()
    parsed = staged.select(*keep_cols, *[F.when(ok, F.col(c)).alias(c) for c in ("ip", "ident", "ts", "method",
                                                                                 "url")], "error")
    return _apply_on_error(parsed, on_error, keep_cols)


def parse_behavior_lines(lines: DataFrame, **kwargs) -> DataFrame:
    """``user_id, item_id, category_id, behavior, ts`` from ``user,item,category,behavior,epoch_s``."""
    return parse_delimited(lines, BEHAVIOR_LAYOUT, **kwargs)


def parse_ad_click_lines(lines: DataFrame, **kwargs) -> DataFrame:
    """``user_id, ad_id, province, city, ts`` from ``user,ad,province,city,epoch_s``."""
    return parse_delimited(lines, AD_CLICK_LAYOUT, **kwargs)


def parse_login_lines(lines: DataFrame, **kwargs) -> DataFrame:
    """``user_id, ip, login_state, ts`` from ``user,ip,state,epoch_s``."""
    return parse_delimited(lines, LOGIN_LAYOUT, **kwargs)


def parse_order_lines(lines: DataFrame, **kwargs) -> DataFrame:
    """``order_id, event_type, tx_id, ts``; an empty ``tx_id`` stays the empty string."""
    return parse_delimited(lines, ORDER_LAYOUT, **kwargs)


PARSERS = {
    "behavior": parse_behavior_lines,
    "ad_click": parse_ad_click_lines,
    "login": parse_login_lines,
    "order": parse_order_lines,
}


def line_outcome(feed_lines: DataFrame, feed_col: str = "feed", line_col: str = "line") -> Column:
    """The outcome of parsing each line by the layout its feed names.

    ``'ok'``, ``'short_line'``, ``'bad_number'``, or ``'unknown_feed'`` for
    a feed with no layout. Evaluated per row, so all feeds are checked in one
    pass over the lines.
    """
    tokens = F.split(F.col(line_col), ",", -1)
    outcome = F.lit(UNKNOWN_FEED)
    branches = []
    for feed, layout in FEED_LAYOUTS.items():
        short = F.size(tokens) < F.lit(len(layout))
        bad = F.lit(False)
        for i, (_, kind) in enumerate(layout):
            if kind in NUMBER_TYPES:
                bad = bad | _number(F.get(tokens, i), kind)[1]
        outcome_of = F.when(short, F.lit(SHORT_LINE)).when(bad, F.lit(BAD_NUMBER)).otherwise(F.lit("ok"))
        branches.append((F.col(feed_col) == feed, outcome_of))
    expr = None
    for cond, outcome_of in branches:
        expr = F.when(cond, outcome_of) if expr is None else expr.when(cond, outcome_of)
    return expr.otherwise(outcome)


def split_quarantine(parsed: DataFrame, raw_cols: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Good rows (``error`` null, without it) and quarantined rows (keys, raw text, error)."""
    good = parsed.where(F.col("error").isNull()).drop("error")
    bad = parsed.where(F.col("error").isNotNull())
    if raw_cols:
        bad = bad.select(*raw_cols, "error")
    return good, bad
