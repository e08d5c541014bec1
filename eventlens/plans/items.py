"""Trending items: which items, categories and behaviours are hot right now.

All jobs read the behaviour feed (``user_id, item_id, category_id, behavior,
epoch_s, seq``). Only rows whose behaviour is exactly ``'pv'`` are page views;
replayed copies (equal ``seq``) count once; event time is ``epoch_s`` in UTC.
A view counts in many windows, so jobs per item take the number of ``tasks``
that share this work; the entry points derive it from the length of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import parse_duration_ms
from eventlens.operators.arrival import arrival_watermark
from eventlens.operators.ranking import changelog, leaderboard_text, top_n
from eventlens.operators.windows import tasks_for, window_counts, window_geometry, window_index_range
from eventlens.plans.common import write_table
from eventlens.sources.tables import distinct_events, read_feed

SIZE = "1 hour"
SLIDE = "5 minutes"
TOP_N = 5


def page_views_of(behavior: DataFrame, *cols: str) -> DataFrame:
    """Page-view rows (behaviour exactly ``'pv'``), one per ``seq``, with ``t_ms``."""
    pv = behavior.where(F.col("behavior") == "pv").select("seq", "epoch_s", *cols)
    return distinct_events(pv).withColumn("t_ms", F.col("epoch_s") * 1000)


def item_view_counts(behavior: DataFrame, size: str = SIZE, slide: str = SLIDE,
                     tasks: int | None = None) -> DataFrame:
    """Page views per item and sliding window: ``item_id, window_end, cnt``."""
    pv = page_views_of(behavior, "item_id")
    return window_counts(pv, "t_ms", ["item_id"], size, slide, tasks=tasks).select("item_id", "window_end", "cnt")


def hot_items(behavior: DataFrame, size: str = SIZE, slide: str = SLIDE, n: int = TOP_N,
              tasks: int | None = None) -> DataFrame:
    """The ``n`` most viewed items per sliding window: ``window_end, rank, item_id, cnt``."""
    counts = item_view_counts(behavior, size, slide, tasks)
    return top_n(counts, ["window_end"], "item_id", n).select("window_end", "rank", "item_id", "cnt")


HOT_ITEMS_SQL = """
WITH views AS (
  SELECT DISTINCT seq, item_id, epoch_s FROM {view} WHERE behavior = 'pv'
),
panes AS (
  SELECT item_id, CAST(floor(epoch_s * 1000 / {slide_ms}) AS BIGINT) AS pane, count(*) AS c
  FROM views GROUP BY 1, 2
),
dealt AS (
  SELECT {deal} item_id, pane, c FROM panes
),
windowed AS (
  SELECT item_id, idx, sum(c) AS cnt
  FROM dealt LATERAL VIEW explode(sequence(pane, pane + {m} - 1)) w AS idx
  GROUP BY item_id, idx
)
SELECT window_end, item_id, cnt, row_num FROM (
  SELECT timestamp_millis((idx + 1) * {slide_ms}) AS window_end, item_id, cnt,
         row_number() OVER (PARTITION BY idx ORDER BY cnt DESC, item_id ASC) AS row_num
  FROM windowed
) ranked
WHERE row_num <= {n}
"""


def hot_items_sql(spark: SparkSession, behavior: DataFrame, size: str = SIZE, slide: str = SLIDE,
                  n: int = TOP_N, view: str = "user_behavior", tasks: int | None = None) -> DataFrame:
    """The hot-items ranking as one SQL statement over ``behavior`` registered as ``view``.

    Columns ``window_end, item_id, cnt, row_num``. The statement counts per
    pane of one slide and spreads pane counts over their windows, as
    ``hot_items`` does.
    """
    _, slide_ms, m = window_geometry(size, slide)
    behavior.createOrReplaceTempView(view)
    deal = f"/*+ REPARTITION({tasks}, item_id) */" if tasks else ""
    return spark.sql(HOT_ITEMS_SQL.format(view=view, slide_ms=int(slide_ms), m=int(m), n=int(n), deal=deal))


def hot_items_by_category(behavior: DataFrame, size: str = SIZE, slide: str = SLIDE,
                          n: int = TOP_N, tasks: int | None = None) -> DataFrame:
    """Top ``n`` items within each category per window: ``window_end, category_id, rank, item_id, cnt``."""
    pv = page_views_of(behavior, "category_id", "item_id").where(F.col("category_id").isNotNull())
    counts = window_counts(pv, "t_ms", ["category_id", "item_id"], size, slide, tasks=tasks)
    return (top_n(counts, ["window_end", "category_id"], "item_id", n)
            .select("window_end", "category_id", "rank", "item_id", "cnt"))


def hot_categories(behavior: DataFrame, size: str = SIZE, slide: str = SLIDE, n: int = TOP_N) -> DataFrame:
    """Most viewed categories per window: ``window_end, rank, category_id, cnt``."""
    pv = page_views_of(behavior, "category_id").where(F.col("category_id").isNotNull())
    counts = window_counts(pv, "t_ms", ["category_id"], size, slide)
    return top_n(counts, ["window_end"], "category_id", n).select("window_end", "rank", "category_id", "cnt")


def behavior_counts(behavior: DataFrame, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Events per behaviour value as delivered, per window: ``behavior, window_end, cnt``."""
    rows = distinct_events(behavior.select("seq", "epoch_s", "behavior")).withColumn("t_ms", F.col("epoch_s") * 1000)
    return window_counts(rows, "t_ms", ["behavior"], size, slide).select("behavior", "window_end", "cnt")


def category_views_hourly(behavior: DataFrame, size: str = SIZE) -> DataFrame:
    """Page views per category (null is a group) per tumbling window: ``category_id, window_end, cnt``."""
    pv = page_views_of(behavior, "category_id")
    return window_counts(pv, "t_ms", ["category_id"], size).select("category_id", "window_end", "cnt")


def hot_items_changelog(behavior: DataFrame, cut: int, size: str = SIZE, slide: str = SLIDE,
                        n: int = TOP_N, tasks: int | None = None) -> DataFrame:
    """Add and retract rows from the ranking over rows ``seq <= cut`` to the ranking over all rows.

    Both rankings come from one pass over the feed: each pane carries its
    count over all rows and over the rows up to the cut.
    """
    pv = page_views_of(behavior, "item_id").withColumn("_early", (F.col("seq") <= cut).cast("long"))
    counts = window_counts(pv, "t_ms", ["item_id"], size, slide, extra_weights={"cnt_before": "_early"},
                           tasks=tasks)
    after = counts.select("window_end", "item_id", "cnt")
    before = counts.where(F.col("cnt_before") > 0).select("window_end", "item_id", F.col("cnt_before").alias("cnt"))
    ranked_after = top_n(after, ["window_end"], "item_id", n).select("window_end", "rank", "item_id", "cnt")
    ranked_before = top_n(before, ["window_end"], "item_id", n).select("window_end", "rank", "item_id", "cnt")
    return changelog(ranked_before, ranked_after).select("window_end", "rank", "item_id", "cnt", "is_add")


def hot_items_leaderboard(behavior: DataFrame, size: str = SIZE, slide: str = SLIDE,
                          n: int = TOP_N, tasks: int | None = None) -> DataFrame:
    """One printable leaderboard per window: ``window_end, board``."""
    return leaderboard_text(hot_items(behavior, size, slide, n, tasks), key="item_id", key_label="item_id",
                            value_label="views")


def hot_items_late_rows(behavior: DataFrame, size: str = SIZE, slide: str = SLIDE, delay: str | int = 0,
                        lateness: str | int = 0, chunk: int | None = None) -> DataFrame:
    """Page views too late for every window they belong to, under an arrival-order watermark.

    The watermark follows every behaviour row (before the page-view filter).
    Columns ``seq, user_id, item_id, category_id, behavior, ts``.
    """
    size_ms, slide_ms, _ = window_geometry(size, slide)
    rows = (distinct_events(behavior.select("seq", "user_id", "item_id", "category_id", "behavior", "epoch_s"))
            .withColumn("t_ms", F.col("epoch_s") * 1000))
    kwargs = {"chunk": chunk} if chunk else {}
    rows = arrival_watermark(rows, "t_ms", **kwargs)
    wm = F.col("wm_prev") - F.lit(parse_duration_ms(delay))
    lo, hi = window_index_range(F.col("t_ms"), size_ms, slide_ms, wm, parse_duration_ms(lateness))
    return (rows.where((F.col("behavior") == "pv") & (lo > hi))
            .select("seq", "user_id", "item_id", "category_id", "behavior",
                    F.timestamp_seconds("epoch_s").alias("ts")))


FUNNEL_STEPS = ("pv", "cart", "fav", "buy")


def behavior_funnel_daily(behavior: DataFrame) -> DataFrame:
    """Distinct users per UTC day at each behaviour step, and the share of viewers who bought.

    Columns ``day, users_pv, users_cart, users_fav, users_buy, viewers_who_bought, buy_rate``;
    behaviours compare exactly. Users are first reduced to one row per day
    with a flag per step (combined on the map side, so a busy user never
    gathers in one task), then the flags are summed per day.
    """
    flags = [F.max((F.col("behavior") == step).cast("int")).alias(step) for step in FUNNEL_STEPS]
    per_user = (behavior.where(F.col("behavior").isin(*FUNNEL_STEPS))
                .select(F.to_date(F.timestamp_seconds("epoch_s")).alias("day"), "user_id", "behavior")
                .groupBy("day", "user_id").agg(*flags))
    daily = per_user.groupBy("day").agg(
        *[F.sum(step).cast("long").alias(f"users_{step}") for step in FUNNEL_STEPS],
        F.sum(F.col("pv") * F.col("buy")).cast("long").alias("viewers_who_bought"))
    return daily.withColumn("buy_rate", F.when(F.col("users_pv") > 0,
                                               F.col("viewers_who_bought") / F.col("users_pv")))


# ---------------------------------------------------------------- entry points

def _behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "user_behavior")


def run_hot_items(spark: SparkSession, data_dir: str, output: str | None = None, size: str = SIZE,
                  slide: str = SLIDE, n: int = TOP_N, late_output: str | None = None) -> DataFrame:
    """The hot-items job: the ranking, and with ``late_output`` the late page views beside it."""
    behavior = _behavior(spark, data_dir)
    if late_output:
        write_table(hot_items_late_rows(behavior, size, slide), late_output)
    return write_table(hot_items(behavior, size, slide, n, tasks_for(behavior.count())), output)


def run_hot_items_sql(spark: SparkSession, data_dir: str, output: str | None = None, size: str = SIZE,
                      slide: str = SLIDE, n: int = TOP_N) -> DataFrame:
    behavior = _behavior(spark, data_dir)
    return write_table(hot_items_sql(spark, behavior, size, slide, n, tasks=tasks_for(behavior.count())), output)


def run_item_view_counts(spark: SparkSession, data_dir: str, output: str | None = None, size: str = SIZE,
                         slide: str = SLIDE) -> DataFrame:
    behavior = _behavior(spark, data_dir)
    return write_table(item_view_counts(behavior, size, slide, tasks_for(behavior.count())), output)


def run_hot_items_by_category(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    behavior = _behavior(spark, data_dir)
    return write_table(hot_items_by_category(behavior, tasks=tasks_for(behavior.count())), output)


def run_hot_categories(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return write_table(hot_categories(_behavior(spark, data_dir)), output)


def run_behavior_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return write_table(behavior_counts(_behavior(spark, data_dir)), output)


def run_category_views_hourly(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return write_table(category_views_hourly(_behavior(spark, data_dir)), output)


def run_hot_items_changelog(spark: SparkSession, data_dir: str, cut: int | None = None,
                            output: str | None = None) -> DataFrame:
    """Without ``cut``, the earlier ranking is the one over the first half of the ``seq`` range."""
    behavior = _behavior(spark, data_dir)
    if cut is None:
        bounds = behavior.agg(F.min("seq"), F.max("seq")).first()
        cut = (bounds[0] + bounds[1]) // 2 if bounds[0] is not None else 0
    return write_table(hot_items_changelog(behavior, cut, tasks=tasks_for(behavior.count())), output)


def run_hot_items_leaderboard(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    behavior = _behavior(spark, data_dir)
    return write_table(hot_items_leaderboard(behavior, tasks=tasks_for(behavior.count())), output)


def run_hot_items_late_rows(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return write_table(hot_items_late_rows(_behavior(spark, data_dir)), output)


def run_behavior_funnel_daily(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return write_table(behavior_funnel_daily(_behavior(spark, data_dir)), output)
