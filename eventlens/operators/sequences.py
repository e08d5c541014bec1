"""Sequence patterns within a key: pairs, runs, stage sequences, bursts, follow-ups.

Rows of a key are taken in event-time order ``(t, seq)`` or in arrival order
(``seq``). A pattern is evaluated on a row and the rows just before it, so the
work is a window function, never a self-join.

To keep a busy key (a robot, an attacker address) from landing in one task,
event-time patterns whose matches span less than ``within`` are evaluated
per key and time bucket: each bucket also receives copies of the rows of the
``within`` seconds before it, and only matches ending on a bucket's own rows
are kept. Arrival-order pairs are evaluated per key and range of ``seq``,
with the last row of the earlier ranges carried in from a small per-range
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import floor_div

SEQ_RANGE = 1 << 16


def time_buckets(df: DataFrame, t: str, reach: int, width: int | None = None, forward: bool = False) -> DataFrame:
    """Add ``_bucket`` and ``_home``: each row in its own bucket (``_home``)
    and, when within ``reach`` of the next bucket's start, a copy there
    (with ``forward``, when within ``reach`` after its own bucket's start, a
    copy in the bucket before)."""
    width = width or max(3600, 4 * reach)
    if width < reach:
        raise ValueError("bucket width must be at least the reach")
    b = floor_div(F.col(t), width)
    own = F.struct(b.alias("b"), F.lit(True).alias("home"))
    if forward:
        copy = F.struct((b - F.lit(1)).alias("b"), F.lit(False).alias("home"))
        near = F.col(t) < b * F.lit(width) + F.lit(reach)
    else:
        copy = F.struct((b + F.lit(1)).alias("b"), F.lit(False).alias("home"))
        near = F.col(t) >= (b + F.lit(1)) * F.lit(width) - F.lit(reach)
    return (df.withColumn("_tb", F.explode(F.when(near, F.array(own, copy)).otherwise(F.array(own))))
            .withColumn("_bucket", F.col("_tb.b")).withColumn("_home", F.col("_tb.home")).drop("_tb"))


def match_sequence(df: DataFrame, keys: Sequence[str], conds: Sequence[Column], within: int,
                   t: str = "t", seq: str = "seq", inclusive: bool = False,
                   carry: Sequence[str] = (), bucket_width: int | None = None) -> DataFrame:
    """Every run of ``len(conds)`` strictly adjacent rows of a key meeting the
    stage conditions in order, with last ``t`` minus first ``t`` below
    ``within`` (at most, with ``inclusive``).

    Returns ``keys, first_t, first_seq, last_t, last_seq`` and, per carried
    column ``c``, an array ``c`` of its values over the stages.
    """
    keys = list(keys)
    k = len(conds)
    staged = df.select(*keys, t, seq, *carry, *[c.alias(f"_c{i}") for i, c in enumerate(conds)])
    rows = time_buckets(staged, t, within, bucket_width)
    w = Window.partitionBy(*keys, "_bucket").orderBy(t, seq)
    ok = F.col(f"_c{k - 1}")
    for i in range(k - 1):
        ok = ok & F.coalesce(F.lag(f"_c{i}", k - 1 - i).over(w), F.lit(False))
    first_t = F.lag(t, k - 1).over(w) if k > 1 else F.col(t)
    first_seq = F.lag(seq, k - 1).over(w) if k > 1 else F.col(seq)
    span = F.col(t) - first_t
    ok = ok & ((span <= within) if inclusive else (span < within))
    carried = [F.array(*[F.lag(c, k - 1 - i).over(w) if i < k - 1 else F.col(c) for i in range(k)]).alias(c)
               for c in carry]
    evaluated = rows.select(*keys, first_t.alias("first_t"), first_seq.alias("first_seq"),
                         F.col(t).alias("last_t"), F.col(seq).alias("last_seq"), *carried,
                         ok.alias("_ok"), "_home")
    return evaluated.where(F.col("_home") & F.col("_ok")).drop("_ok", "_home")


def consecutive(df: DataFrame, keys: Sequence[str], cond: Column, times: int, within: int,
                t: str = "t", seq: str = "seq", carry: Sequence[str] = (),
                bucket_width: int | None = None) -> DataFrame:
    """``times`` adjacent rows all meeting ``cond``, spanning less than ``within``."""
    return match_sequence(df, keys, [cond] * times, within, t, seq, carry=carry, bucket_width=bucket_width)


def adjacent_pairs(df: DataFrame, keys: Sequence[str], cond: Column, within: int, t: str = "t",
                   seq: str = "seq", order: str = "event", bucket_width: int | None = None,
                   seq_range: int = SEQ_RANGE) -> DataFrame:
    """A row meeting ``cond`` right after another of its key meeting it, gap at most ``within``.

    ``order='event'`` takes rows by ``(t, seq)``; ``order='seq'`` by arrival,
    where the gap is signed, so an older row arriving later always pairs.
    Returns ``keys, first_t, first_seq, last_t, last_seq``.
    """
    if order == "event":
        return match_sequence(df, keys, [cond, cond], within, t, seq, inclusive=True, bucket_width=bucket_width)
    if order != "seq":
        raise ValueError("order must be 'event' or 'seq'")
    keys = list(keys)
    rows = df.select(*keys, t, seq, cond.alias("_c")).withColumn("_r", floor_div(F.col(seq), seq_range))
    # The last row of each key and range of seq, and for each range the last
    # row of the key's earlier ranges.
    last = (rows.groupBy(*keys, "_r").agg(F.max(F.struct(seq, t, "_c")).alias("_last")))
    by_range = Window.partitionBy(*keys).orderBy("_r")
    carried = last.select(*keys, "_r", F.lag("_last").over(by_range).alias("_carry"))
    w = Window.partitionBy(*keys, "_r").orderBy(seq)
    prev = F.coalesce(F.lag(F.struct(seq, t, "_c")).over(w), F.col("_carry"))
    evaluated = (rows.join(carried, [*keys, "_r"])
              .select(*keys, F.col(t).alias("last_t"), F.col(seq).alias("last_seq"), "_c",
                      prev.alias("_p")))
    hit = (F.col("_c") & F.coalesce(F.col(f"_p._c"), F.lit(False))
           & ((F.col("last_t") - F.col(f"_p.{t}")) <= within))
    return (evaluated.where(hit)
            .select(*keys, F.col(f"_p.{t}").alias("first_t"), F.col(f"_p.{seq}").alias("first_seq"),
                    "last_t", "last_seq"))


def followed_by(df: DataFrame, keys: Sequence[str], first: Column, then: Column, t: str = "t",
                seq: str = "seq", carry: Sequence[str] = (), within: int | None = None,
                bucket_width: int | None = None) -> DataFrame:
    """For every row meeting ``first``, the first later row of its key meeting ``then``.

    A forward as-of lookup in ``(t, seq)`` order: a running minimum over the
    rows after each row. Returns the ``first`` rows with ``next_t``,
    ``next_seq`` and each carried column as ``next_<c>`` (null when none).

    With ``within``, only a follow-up less than ``within`` later is looked
    for (``next_*`` is null otherwise), so keys are split into time buckets
    that also hold copies of the ``within`` seconds after them.
    """
    keys = list(keys)
    marked = df.withColumn("_first", first).withColumn("_then", then)
    part = keys
    if within is not None:
        marked = time_buckets(marked, t, within, bucket_width, forward=True)
        part = [*keys, "_bucket"]
    # In reverse order, so that Spark keeps a running minimum instead of reading the rest of the key for each row.
    later = (Window.partitionBy(*part).orderBy(F.col(t).desc(), F.col(seq).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.min(F.when(F.col("_then"), F.struct(F.col(t).alias("t"), F.col(seq).alias("s"), *carry))).over(later)
    found = marked.withColumn("_next", nxt).where(F.col("_first"))
    if within is not None:
        found = found.where(F.col("_home")).withColumn(
            "_next", F.when(F.col("_next.t") - F.col(t) < within, F.col("_next")))
    return found.select(*df.columns, F.col("_next.t").alias("next_t"), F.col("_next.s").alias("next_seq"),
                        *[F.col(f"_next.{c}").alias(f"next_{c}") for c in carry])


def latest_before(df: DataFrame, keys: Sequence[str], cond: Column, value: str, t: str = "t", seq: str = "seq",
                  bucket_width: int = 3600) -> DataFrame:
    """All rows, with the latest row of their key meeting ``cond`` at or before their time.

    Adds ``last_t`` and ``last_<value>`` (null when there is none). Rows of
    equal time that meet ``cond`` come before those that don't, then larger
    ``seq`` is later. Rows are searched per key and time bucket; what earlier
    buckets leave over comes from a small table of one row per bucket.
    """
    keys = list(keys)
    part = [*keys, "_bucket"]
    hit = F.when(cond, F.struct(F.col(t).alias("t"), F.col(seq).alias("s"), F.col(value).alias("v")))
    rows = df.withColumn("_hit", hit).withColumn("_bucket", floor_div(F.col(t), bucket_width))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*part).agg(F.max("_hit").alias("_last"))
               .select(*part, F.max("_last").over(earlier).alias("_carry")))
    # Ordered by time alone, a frame up to the current row holds all rows of its time.
    so_far = F.max("_hit").over(Window.partitionBy(*part).orderBy(t))
    found = rows.withColumn("_so_far", so_far).join(carried, part).withColumn("_at", F.coalesce("_so_far", "_carry"))
    return found.select(*df.columns, F.col("_at.t").alias("last_t"), F.col("_at.v").alias(f"last_{value}"))


def entered_at(df: DataFrame, keys: Sequence[str], index: str, steps: Column, most: int, block: int = 256) -> DataFrame:
    """Add ``_entered``: the state in which each row is entered, a number from 0 to ``most``.

    ``steps`` lists, for each state in which a row may be entered, the state it leaves to the next ``index``. The first
    row of a key, and one whose predecessor is missing, is entered at 0. The steps of a block of indices are combined
    into one list, so a row looks at the earlier rows of its block and at one list for each earlier block: never at
    more than a block's number of either for ``block * block`` indices.
    """
    keys = list(keys)
    # Blocks follow one another as their rows do, so one sort serves all windows.
    order = Window.partitionBy(*keys).orderBy("_block", index)
    inside = Window.partitionBy(*keys, "_block").orderBy(index)
    rows = df.withColumn("_block", floor_div(F.col(index), block)).withColumn("_steps", steps)
    follows = F.coalesce(F.lag(index).over(order) == F.col(index) - 1, F.lit(False))
    ends = F.coalesce(F.lead("_block").over(order) != F.col("_block"), F.lit(True))
    rows = rows.withColumns({"_follows": follows, "_ends": ends})
    # A row without a predecessor leaves the same state however the rows before it end.
    rows = rows.withColumn("_step", F.when(F.col("_follows"), F.col("_steps")).otherwise(
        F.array_repeat(F.get("_steps", F.lit(0)), most + 1)))
    rows = rows.withColumn("_earlier", F.collect_list("_step").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    whole = F.aggregate(F.concat("_earlier", F.array("_step")), F.sequence(F.lit(0), F.lit(most)),
                        lambda so_far, step: F.transform(so_far, lambda state: F.get(step, state)))
    blocks = F.collect_list(F.when(F.col("_ends"), whole)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    entered = F.aggregate(F.concat(F.col("_blocks"), F.col("_earlier")), F.lit(0), lambda now, step: F.get(step, now))
    return rows.withColumn("_blocks", blocks).select(*df.columns, F.when(F.col("_follows"), entered).otherwise(0).alias("_entered"))


def anchored_bursts(df: DataFrame, keys: Sequence[str], cond: Column, within: int, min_count: int,
                    t: str = "t", seq: str = "seq", bucket_width: int | None = None) -> DataFrame:
    """Bursts opened by a row meeting ``cond``: a deadline ``within`` later,
    cancelled by a non-matching row, closed at the deadline (or at the end).

    Whatever is open when a second holds a non-matching row ends there, so a
    second is summed up by its matching rows after the last such row. What
    remains of a key is one row per second at most, however busy it is. Each
    burst depends on where the one before it ended. That is a single number,
    the time from which a new burst may open, which is folded along the seconds
    of a time bucket. A bucket whose last burst reaches into the next one also
    tells where it ends for every way it may have begun, so buckets are folded
    apart from one another.
    Returns ``keys, first_t, first_seq, last_t, fails``.
    """
    keys = list(keys)
    width = bucket_width or max(3600, 4 * within)
    rows = df.select(*keys, F.col(t).cast("long").alias("t"), F.col(seq).alias("seq"), cond.alias("_c"))
    last_break = F.max(F.when(~F.col("_c"), F.col("seq"))).over(Window.partitionBy(*keys, "t"))
    counted = F.col("_c") & (F.col("_break").isNull() | (F.col("seq") > F.col("_break")))
    seconds = (rows.withColumn("_break", last_break).groupBy(*keys, "t")
               .agg(F.count_if(counted).alias("n"), F.min(F.when(counted, F.col("seq"))).alias("s"),
                    F.max("_break").isNotNull().alias("breaks")))

    # What a burst opened in a second would hold, and whether it would alert.
    ahead = Window.partitionBy(*keys, "_bucket").orderBy("t").rangeBetween(0, within)
    second = F.struct("t", "s", (F.col("n") > 0).alias("opens"), "breaks", F.sum("n").over(ahead).alias("fails"),
                      F.max(F.when(F.col("n") > 0, F.col("t"))).over(ahead).alias("last_t"),
                      F.coalesce(F.max(F.when(F.col("breaks"), F.col("t"))).over(ahead) > F.col("t"),
                                 F.lit(False)).alias("cancelled"))
    buckets = (time_buckets(seconds, "t", within, width, forward=True)
               .select(*keys, "_bucket", F.when(F.col("_home"), second).alias("_second"))
               .groupBy(*keys, "_bucket").agg(F.sort_array(F.collect_list("_second")).alias("_seconds")))

    def opened(free: Column, x: Column) -> Column:
        return x["opens"] & (x["breaks"] | (x["t"] >= free))

    def free_after(free: Column, x: Column) -> Column:
        return F.when(opened(free, x), x["t"] + F.lit(within + 1)).when(x["breaks"], x["t"]).otherwise(free)

    def alerts(x: Column) -> Column:
        return x["opens"] & ~x["cancelled"] & (x["fails"] >= min_count)

    start = F.col("_bucket") * F.lit(width)
    # How far into the next bucket the last burst reaches, for every way this bucket may have begun.
    reach = F.transform(F.sequence(F.lit(0), F.lit(within)), lambda taken: F.greatest(
        F.lit(0), F.aggregate("_seconds", start + taken, free_after) - start - F.lit(width)).cast("int"))
    reaches_on = F.element_at("_seconds", -1)["t"] + F.lit(within) >= start + F.lit(width)
    buckets = (buckets.where(F.size("_seconds") > 0).withColumn("_on", F.when(reaches_on, reach))
               .where(F.exists("_seconds", alerts) | F.col("_on").isNotNull()))
    buckets = entered_at(buckets, keys, "_bucket", F.coalesce("_on", F.array_repeat(F.lit(0), within + 1)), within)
    free = start + F.col("_entered")
    bursts = F.aggregate(
        "_seconds", F.struct(F.col("_free").alias("free"), F.slice("_seconds", 1, 0).alias("found")),
        lambda so_far, x: F.struct(
            free_after(so_far["free"], x).alias("free"),
            F.when(opened(so_far["free"], x) & alerts(x), F.concat(so_far["found"], F.array(x)))
            .otherwise(so_far["found"]).alias("found")),
        lambda so_far: so_far["found"])
    return (buckets.withColumn("_free", free).select(*keys, F.explode(bursts).alias("_b"))
            .select(*keys, F.col("_b.t").alias("first_t"), F.col("_b.s").alias("first_seq"), "_b.last_t", "_b.fails"))
