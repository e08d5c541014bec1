"""Message topics: rendering events as text messages, and reading them back.

Messages are key-less comma-separated text, the inverse of the line parsers.
Publishing and reading use Spark's Kafka source and sink, which need the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BEHAVIOR_FIELDS = ("user_id", "item_id", "category_id", "behavior", "epoch_s")


def render_csv(df: DataFrame, fields: Sequence[str] = BEHAVIOR_FIELDS, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """``value``: the fields joined by commas, numbers in plain decimal, a null as an empty field."""
    parts = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    return df.select(*keep, F.concat_ws(",", *parts).alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish the ``value`` column as one message per row.

    A batch DataFrame is written at once; a streaming one starts a query
    (``checkpoint`` required) and the query is returned.
    """
    out = df.select(F.col("value").cast("string"))
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming publish needs a checkpoint folder")
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def topic_lines(raw: DataFrame, partitions_bits: int = 20) -> DataFrame:
    """Kafka source rows to ``seq, line, published_at``.

    ``seq`` is the offset shifted left by ``partitions_bits`` plus the
    partition, which keeps arrival order within each partition and is unique
    for up to ``2**partitions_bits`` partitions.
    """
    return raw.select((F.col("offset") * F.lit(1 << partitions_bits) + F.col("partition")).alias("seq"),
                      F.col("value").cast("string").alias("line"), F.col("timestamp").alias("published_at"))


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A stream of the topic's messages as ``line`` text with an arrival ``seq`` (see ``topic_lines``)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return topic_lines(raw)
