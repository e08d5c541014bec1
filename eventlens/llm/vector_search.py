"""Exact search for the vectors with the highest inner products.

Queries are packed into tiles and all vectors into shards. A tile meets each
shard in one matrix product, of which every query keeps its best ``k``. These
short lists are merged in a tree: first within groups of shards, then over the
groups. No list is longer than ``k`` times the lists that meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TILE, SHARD, MERGE = 4096, 4096, 64
EXACT = 2.0**53


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(sizes.max(initial=0), 1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whole inner products: by floating point where that is exact, else by integers."""
    width = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :width], rows[:, :width]
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * width < EXACT:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def _best(lists: DataFrame, k: int, *by: str) -> DataFrame:
    order = Window.partitionBy("query_id", *by).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other rows of highest inner product.

    Components count as ``floor(scale * x)``; ties go to the smaller id. Vectors that are null or hold a null or
    non-finite component take no part, nor do rows without an id. Of vectors of unlike length the common part
    counts. Rows that repeat an id are one another's neighbours under that id only to other queries; a query finds
    fewer than ``k`` rows if there are no more. Scores must fit 64 bits.
    """
    whole = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.col(vector).cast("array<double>").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = whole.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & usable)
    whole = whole.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    asking = whole.where("asks").select("vec_id", "v").dropDuplicates()
    n_tiles = -(-asking.count() // TILE) or 1
    tiles = asking.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_tiles).cast("long")).alias("tile")).agg(
        F.collect_list(F.struct("vec_id", "v")).alias("queries"))

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, SHARD) for i in range(0, batch.num_rows, SHARD)):
                matrix = _matrix(rows.column("v"))
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([rows.column("vec_id").to_numpy().tobytes()]), "width": np.array([matrix.shape[1]], np.int32),
                    "matrix": pa.array([matrix.tobytes()], pa.binary())})

    shards = whole.select("vec_id", "v").mapInArrow(shard, "ids binary, width int, matrix binary")
    shards = shards.withColumn("shard", F.monotonically_increasing_id()).withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_tiles - 1).cast("long"))))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                asked = row.column("queries").flatten()
                mine, ids = asked.field("vec_id").to_numpy(), np.frombuffer(row.column("ids")[0].as_py(), np.int64)
                rows = np.frombuffer(row.column("matrix")[0].as_py()).reshape(len(ids), row.column("width")[0].as_py())
                order = np.argsort(ids, kind="stable")
                ids, queries = ids[order], _matrix(asked.field("v"))
                for a in range(0, len(mine), 512):
                    yield _select(mine[a:a + 512], ids, _products(queries[a:a + 512], rows[order]), k,
                                  row.column("shard")[0].as_py())

    kind = "query_id long, vec_id long, score long, shard long"
    found = shards.join(tiles, "tile").select("shard", "ids", "width", "matrix", "queries").mapInArrow(multiply, kind)
    groups = _best(found.withColumn("group", F.pmod("shard", F.lit(MERGE))), k, "group")
    return _best(groups, k).select("query_id", "rank", "vec_id", "score")


def _select(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int, shard: int) -> pa.RecordBatch:
    """Each query's best ``k`` of the rows with sorted ``ids``, but itself."""
    least = np.iinfo(np.int64).min
    scores[queries[:, None] == ids[None, :]] = least
    keep = min(k, len(ids))
    bound = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
    row, column = np.nonzero((scores >= bound[:, None]) & (scores > least))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    row, column = row[rank < keep], column[rank < keep]
    return pa.RecordBatch.from_pydict({"query_id": queries[row], "vec_id": ids[column],
                                       "score": scores[row, column], "shard": np.full(len(row), shard)})


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other rows of each vector whose id is divisible by 50, by inner product."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
