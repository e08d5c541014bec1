"""Reading the event feeds.

Every feed row carries ``seq``, its arrival position. A delivery may be
replayed, giving rows identical in every column; such copies are one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.schemas import TABLES
from eventlens.session import ensure_utc


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one feed table stored as Parquet under ``data_dir`` (in a UTC session)."""
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(feed_path(data_dir, name))


def read_feed_stream(spark: SparkSession, path: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files holding one feed (in a UTC session)."""
    ensure_utc(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def distinct_events(df: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Rows with equal ``seq`` are copies, equal in every column, so removing
    duplicate rows of the projected columns keeps one row per ``seq``; as a
    plain distinct it stays a hash aggregate even for text columns, with
    copies dropped on the map side. Apply after the job's filters and
    projections so the shuffle carries only the columns and rows the job
    needs. The exchange hashes the whole row, ``seq`` included, so it is even
    whatever the skew of the business keys.
    """
    return df.distinct()
