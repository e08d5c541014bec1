"""App marketing: actions per channel and behaviour over sliding windows.

Uninstalls are dropped (a null behaviour is kept); null channels and
behaviours form their own groups. An hour sliding by five seconds puts every
row in 720 windows, so counting goes through pane counts and a running sum
over change points (see ``eventlens.operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.windows import window_counts
from eventlens.plans.common import write_table
from eventlens.sources.tables import distinct_events, read_feed

SIZE = "1 hour"
SLIDE = "5 seconds"
DROPPED_BEHAVIOR = "UNINSTALL"


def counted_actions(events: DataFrame) -> DataFrame:
    """Marketing rows other than uninstalls, one per ``seq``."""
    kept = events.where(~F.col("behavior").eqNullSafe(DROPPED_BEHAVIOR))
    return distinct_events(kept.select("seq", "channel", "behavior", "epoch_ms"))


def marketing_by_channel(events: DataFrame, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Actions per channel, behaviour and window: ``channel, behavior, window_end, cnt``."""
    counts = window_counts(counted_actions(events), "epoch_ms", ["channel", "behavior"], size, slide)
    return counts.select("channel", "behavior", "window_end", "cnt")


def marketing_total(events: DataFrame, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Actions over all channels per window, labelled ``total``: ``channel, behavior, window_end, cnt``."""
    counts = window_counts(counted_actions(events), "epoch_ms", [], size, slide)
    return counts.select(F.lit("total").alias("channel"), F.lit("total").alias("behavior"), "window_end", "cnt")


def run_marketing_by_channel(spark: SparkSession, data_dir: str, output: str | None = None,
                             size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    return write_table(marketing_by_channel(read_feed(spark, data_dir, "marketing_events"), size, slide), output)


def run_marketing_total(spark: SparkSession, data_dir: str, output: str | None = None,
                        size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    return write_table(marketing_total(read_feed(spark, data_dir, "marketing_events"), size, slide), output)
