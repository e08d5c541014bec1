"""Tables that live queries keep up to date, batch by batch.

A table is cut into numbered parts (an hour, a range of ``seq``). A micro-batch
writes new files for the parts it touches and a list of the current files of
every part; all other parts stay as they are. The batch reads the list of the
batch before it, so replaying it, or restarting the query, gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.distinct import BITMAP_BITS
from eventlens.operators.windows import floor_div
from eventlens.streaming.sinks import snapshot_versions

RANGES_PER_PART = 1024


class PartTable:
    """A table with the columns of ``schema`` and ``part``, the number of the part a row belongs to.

    Files that are no longer current are deleted ``keep`` batches later, if this object wrote them: a replayed batch
    and slow readers may still need them until then.
    """

    def __init__(self, path: str, schema: str, keep: int = 10):
        self.path, self.schema, self.keep = path.rstrip("/"), schema, keep
        self._made: set[int] = set()
        self._old: list[tuple[int, str]] = []

    def _files(self, spark: SparkSession, before: int | None) -> dict[int, int]:
        """The batch that wrote the current files of each part."""
        versions = [v for v in snapshot_versions(spark, f"{self.path}/files") if before is None or v < before]
        if not versions:
            return {}
        return {r.part: r.v for r in spark.read.parquet(f"{self.path}/files/v={max(versions)}").collect()}

    def read(self, spark: SparkSession, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of ``parts`` (default: all), as they were before batch ``before`` (default: now)."""
        files = self._files(spark, before)
        chosen = files if parts is None else [p for p in parts if p in files]
        paths = [f"{self.path}/data/written={files[p]}/part={p}" for p in chosen]
        if not paths:
            return spark.createDataFrame([], f"{self.schema}, part long")
        rows = spark.read.schema(f"{self.schema}, written long, part long").option("basePath", f"{self.path}/data").parquet(*paths)
        return rows.drop("written")

    def replace(self, rows: DataFrame, batch_id: int, parts: Iterable[int], forget_before: int | None = None) -> None:
        """Make ``rows`` the whole content of ``parts``; parts below ``forget_before`` leave the table."""
        spark = rows.sparkSession
        before = self._files(spark, batch_id)
        # One file for a part, unless it is large.
        rows.hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/data/written={batch_id}")
        now = {p: v for p, v in before.items() if forget_before is None or p >= forget_before} | dict.fromkeys(parts, batch_id)
        spark.createDataFrame(sorted(now.items()), "part long, v long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/files/v={batch_id}")
        self._made.add(batch_id)
        self._old += [(batch_id, f"data/written={v}/part={p}") for p, v in before.items() if now.get(p) != v and v in self._made]
        self._old += [(batch_id, f"files/v={batch_id - 1}")] if batch_id - 1 in self._made else []
        while self._old and self._old[0][0] <= batch_id - self.keep:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{self._old.pop(0)[1]}")
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    def merge(self, batch: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame],
              forget_before: int | None = None) -> tuple[DataFrame, list[int]]:
        """Put ``batch`` into the parts it touches: ``combine`` makes their new content from the old rows and the batch's.

        It can tell them apart by a column ``is_new``. Returns that content and the parts. A batch without rows changes
        nothing.
        """
        spark = batch.sparkSession
        parts = sorted(r.part for r in batch.select("part").distinct().collect())
        if parts:
            old = self.read(spark, parts, batch_id).withColumn("is_new", F.lit(False))
            both = old.unionByName(batch.withColumn("is_new", F.lit(True)))
            self.replace(combine(both), batch_id, parts, forget_before)
        return self.read(spark, parts, batch_id + 1), parts

    def upsert(self, batch: DataFrame, batch_id: int, keys: list[str]) -> None:
        """Put ``batch`` into the table, one row for each of ``keys``: its rows replace those with equal keys."""
        columns = [F.col(f"`{c}`") for c in batch.columns]
        self.merge(batch, batch_id, lambda both: both.groupBy(*keys).agg(
            F.max_by(F.struct(*columns), "is_new").alias("_row")).select("_row.*"))


class SeenRows:
    """Remembers which ``seq`` a query has stored, one bit for each, so a row that is delivered again is left out."""

    def __init__(self, path: str):
        self.table = PartTable(path, "range long, bits binary")

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each ``seq`` of ``batch`` that no earlier batch held."""
        rows = batch.dropDuplicates(["seq"]).withColumn("range", floor_div(F.col("seq"), BITMAP_BITS))
        parts = [r.part for r in batch.select(floor_div(floor_div(F.col("seq"), BITMAP_BITS), RANGES_PER_PART).alias("part")).distinct().collect()]
        known = self.table.read(batch.sparkSession, parts, batch_id).select("range", "bits")
        place = F.pmod("seq", F.lit(BITMAP_BITS)).cast("int")
        byte = F.conv(F.hex(F.substring("bits", F.call_function("div", place, F.lit(8)).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        seen = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
        return rows.join(known, "range", "left").where(~seen).select(*batch.columns)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Remember ``rows``, once they are stored."""
        ranges = rows.groupBy(floor_div(F.col("seq"), BITMAP_BITS).alias("range")).agg(
            F.bitmap_construct_agg(F.pmod("seq", F.lit(BITMAP_BITS))).alias("bits"))
        self.table.merge(ranges.withColumn("part", floor_div(F.col("range"), RANGES_PER_PART)), batch_id,
                         lambda both: both.groupBy("part", "range").agg(F.bitmap_or_agg("bits").alias("bits")))
