"""Starting streaming queries and writing their results idempotently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which list and map state and timers need."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def start(df: DataFrame, checkpoint: str, mode: str = "append", sink: str | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``df`` into a Parquet folder ``sink`` or through ``foreach_batch``."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if sink is None:
        raise ValueError("give a sink folder or a foreach_batch function")
    return writer.format("parquet").option("path", sink).start()


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder; a replay overwrites it with the same rows."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All micro-batches written by ``batch_writer``, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(f"{path.rstrip('/')}/batch_id=*")


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The row of the latest micro-batch for each key (an upsert view of update-mode output)."""
    rows = read_batches(spark, path, schema)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .drop("_r", "batch_id"))


def upsert_latest(batch: DataFrame, batch_id: int, keys: Sequence[str], path: str,
                  version: str | None = None, keep=None) -> None:
    """Merge ``batch`` into the keyed table at ``path``: a newer row replaces the older one.

    The table is kept as snapshots ``path/v=<batch_id>``; each batch writes
    the previous snapshot merged with its rows. Rerunning a batch rewrites the
    same snapshot from the same inputs, so replays and restarts leave the
    same table. ``version`` orders rows of one batch (largest wins).
    ``keep``, a function of the merged table giving a boolean column, drops
    rows that can no longer change from the snapshot.
    """
    spark = batch.sparkSession
    previous = _latest_snapshot(spark, path, batch_id)
    incoming = batch.withColumn("_v", F.lit(batch_id).cast("long"))
    if version:
        incoming = incoming.withColumn("_o", F.col(version))
    else:
        incoming = incoming.withColumn("_o", F.lit(0))
    merged = incoming
    if previous is not None:
        old = spark.read.parquet(previous).withColumn("_v", F.lit(-1).cast("long")).withColumn("_o", F.lit(0))
        merged = old.unionByName(incoming.select(*old.columns))
    order = Window.partitionBy(*keys).orderBy(F.col("_v").desc(), F.col("_o").desc())
    table = merged.withColumn("_r", F.row_number().over(order)).where("_r = 1").drop("_r", "_v", "_o")
    if keep is not None:
        table = table.where(keep(table))
    table.write.mode("overwrite").parquet(f"{path.rstrip('/')}/v={batch_id}")


def _latest_snapshot(spark: SparkSession, path: str, before: int) -> str | None:
    older = [v for v in snapshot_versions(spark, path) if v < before]
    return f"{path.rstrip('/')}/v={max(older)}" if older else None


def snapshot_versions(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[int]:
    """Batch ids of the complete snapshots ``path/v=<id>`` (those holding ``marker``).

    Listed through the Hadoop file system of the path, so it works on any
    shared store the session can write to.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
            found.append(int(name[2:]))
    return found


def snapshot_trimmer(path: str, keep: int = 10) -> Callable[[SparkSession, int], None]:
    """A function to call with each batch id once its snapshot ``path/v=<id>`` is complete.

    It deletes the oldest of the snapshots it was told of, so that a running
    query leaves ``keep`` of them: a replayed batch needs the one before it,
    and readers of an earlier one may still be at work. Snapshots of earlier
    runs of the query stay.
    """
    made: list[int] = []

    def trim(spark: SparkSession, batch_id: int) -> None:
        made.append(batch_id)
        while len(made) > keep:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/v={made.pop(0)}")
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    return trim


def newest_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The largest event time in all batches before this one, as :func:`write_newest` left it."""
    earlier = [v for v in snapshot_versions(spark, path) if v < batch_id]
    return spark.read.parquet(f"{path}/v={max(earlier)}").first()["t_max"] if earlier else None


def write_newest(spark: SparkSession, path: str, batch_id: int, t_max: int | None) -> None:
    spark.createDataFrame([(t_max,)], "t_max long").write.mode("overwrite").parquet(f"{path}/v={batch_id}")


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot of a table kept by ``upsert_latest``."""
    versions = snapshot_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no snapshot under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/v={max(versions)}")


def stream_sql(spark: SparkSession, df: DataFrame, view: str, statement: str) -> DataFrame:
    """Register a streaming DataFrame as a view and answer ``statement`` over it, as a stream."""
    df.createOrReplaceTempView(view)
    return spark.sql(statement)
