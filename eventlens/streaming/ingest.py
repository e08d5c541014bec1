"""Continuous ingestion of raw lines into typed tables with a quarantine.

Each micro-batch is parsed and written into folders named by its batch id,
one per output table, so a replayed batch overwrites its own files and a
restart writes nothing twice. A line that is delivered again in a later batch is
known by its ``seq`` and left out, so the tables hold one row per ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.sources.lines import PARSERS, UNKNOWN_FEED, parse_access_log
from eventlens.streaming.sinks import read_batches, start, write_batch
from eventlens.streaming.tables import SeenRows


def feed_lines_ingest_stream(lines: DataFrame, root: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Typed tables ``root/<feed>`` for the four feeds and ``root/quarantine`` for bad lines."""
    base = root.rstrip("/")
    seen = SeenRows(f"{base}/_seen")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = seen.unseen(batch, batch_id).persist()
        held = [batch]
        try:
            bad = []
            for feed, parser in PARSERS.items():
                parsed = parser(batch.where(F.col("feed") == feed), keep_cols=("seq", "feed", "line"))
                held.append(parsed.persist())
                write_batch(parsed.where(F.col("error").isNull()).drop("feed", "line", "error"), f"{base}/{feed}",
                            batch_id)
                bad.append(parsed.where(F.col("error").isNotNull()).select("seq", "feed", "line", "error"))
            other = batch.where(~F.col("feed").isin(*PARSERS)).select("seq", "feed", "line",
                                                                      F.lit(UNKNOWN_FEED).alias("error"))
            quarantine = other
            for b in bad:
                quarantine = quarantine.unionByName(b)
            write_batch(quarantine, f"{base}/quarantine", batch_id)
            seen.add(batch, batch_id)
        finally:
            for table in held:
                table.unpersist()

    return start(lines.select("seq", "feed", "line"), checkpoint, "append", foreach_batch=ingest, trigger=trigger)


def access_log_ingest_stream(lines: DataFrame, root: str, checkpoint: str, tz: str = "UTC",
                             trigger: dict | None = None) -> StreamingQuery:
    """Typed requests to ``root/requests``, unreadable lines with their text to ``root/quarantine``."""
    base = root.rstrip("/")
    seen = SeenRows(f"{base}/_seen")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_access_log(seen.unseen(batch, batch_id), tz=tz, keep_cols=("seq", "line")).persist()
        try:
            write_batch(parsed.where(F.col("error").isNull()).drop("line", "error"), f"{base}/requests", batch_id)
            write_batch(parsed.where(F.col("error").isNotNull()).select("seq", "line", "error"),
                        f"{base}/quarantine", batch_id)
            seen.add(parsed, batch_id)
        finally:
            parsed.unpersist()

    return start(lines.select("seq", "line"), checkpoint, "append", foreach_batch=ingest, trigger=trigger)


def read_ingested(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The rows of an ingested table."""
    return read_batches(spark, path, schema).drop("batch_id")
