"""Questions that blocks of documents ask about each distinct key.

Many corpus operators need one global fact for every word or passage: its
count, its first owner, its token ids. Shuffling each occurrence would move
more than the corpus itself, and a word that a third of all rows hold would
land in one task. Instead a *block*, some thousand documents of one
partition, asks once for each distinct key. The questions are grouped into
buckets by key, answered, and sent back to the block, which applies them to
its documents. A key is asked at most once per block, however often it occurs.

Questions and documents come from two passes over the same rows, so these must
be a table or another input that reads alike each time. Blocks are named after
their content; if the rows do change, the job fails instead of mixing them up.
"""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import scratch_path

BLOCK_BYTES = 10_000_000


def bucket_count(spark: SparkSession) -> int:
    """Buckets for keys: two for each shuffle partition, so they grow with the cluster's settings."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def saved(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which also cuts its lineage."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Like :func:`saved`, but in buckets of ``key``, so that joins on it leave these rows where they are.

    Buckets need an entry in the catalog while the table is opened. The files stay when it is taken out again.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, purpose)
    name = f"spark_catalog.default.{purpose}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").format("parquet").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def with_doc(docs: DataFrame, text: str, made: Sequence[str], **more: Column) -> DataFrame:
    """Columns ``doc``, a struct of all columns but the text and those to be ``made``, ``text`` (null: empty), ``more``."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *made)]
    return docs.select(F.struct(*rest or [F.lit(0).alias("_")]).alias("doc"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                       *[column.alias(name) for name, column in more.items()])


def doc_columns(docs: DataFrame, *but: str) -> list[Column]:
    """The columns that :func:`with_doc` put into ``doc``."""
    return [F.col(f"doc.`{c}`") for c in docs.columns if c not in but]


def kinds(rows: DataFrame) -> str:
    """The columns of ``rows`` as a schema text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def name_blocks(rows: DataFrame, size: int = BLOCK_BYTES) -> DataFrame:
    """``rows`` with the name of each row's block, and its place in it as ``row``; ``size`` as in :func:`numbered`."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in numbered(batches, size):
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(n, block)), pa.array(np.arange(n))],
                                             [*batch.schema.names, "block", "row"])

    return rows.mapInArrow(name, f"{kinds(rows)}, block long, row long")


def pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(values).tobytes())


def unpack(data: bytes, dtype) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype)


def pieces_of(batch: pa.RecordBatch, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text, each of one row at least."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def numbered(batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Each block of a partition, of about ``size`` bytes of text, with its name: a hash of the partition, its place in it
    and its texts."""
    task, k = TaskContext.get(), 0
    for batch in batches:
        for rows in pieces_of(batch, size):
            name = xxhash.xxh3_64(f"{task.partitionId() if task else 0} {k}".encode())
            for value in rows.column("text"):
                name.update(value.as_buffer())
            yield int(np.uint64(name.intdigest()).astype(np.int64)), rows
            k += 1


def parts(begin: np.ndarray, n: int) -> list[slice]:
    """Slices from each place in ``begin`` to the next, the last to ``n``."""
    return [slice(a, b) for a, b in zip(begin, [*begin[1:], n])]


def packed(values: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(list(map(pack, values)), pa.binary())


def unpacked(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    return [unpack(x, dtype) for x in column.to_pylist()]


def by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of keys by bucket, the buckets that occur, and where each begins in that order."""
    order = np.argsort(buckets, kind="stable")
    found, begin = np.unique(buckets[order], return_index=True)
    return order, found, begin


def vocabulary(texts: Iterable[list], buckets: int) -> tuple[list[bytes], np.ndarray, list[np.ndarray]]:
    """The distinct words of a block sorted by bucket, their buckets, and each text as positions in that list."""
    known: defaultdict = defaultdict()
    known.default_factory = known.__len__
    codes = [np.fromiter(map(known.__getitem__, words), np.uint32, len(words)) for words in texts]
    words = [w if isinstance(w, bytes) else w.encode("utf-8", "surrogatepass") for w in known]
    bucket = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % buckets
    order, _, _ = by_bucket(bucket)
    place = np.empty(len(words), np.uint32)
    place[order] = np.arange(len(words), dtype=np.uint32)
    return [words[i] for i in order], bucket[order], [place[c] for c in codes]


def answered(questions: DataFrame, answer: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Answer the questions of a bucket together; the table holds one row for each block that asks."""
    return questions.groupBy("bucket").applyInArrow(answer, schema)


def applied(rows: DataFrame, answers: DataFrame, apply: Callable[[pa.Table, pa.Table], pa.Table],
            schema: str) -> DataFrame:
    """Bring each block's documents and answers together and apply them.

    ``answers`` holds ``block``, ``bucket`` and answers in the order of :func:`by_bucket`.
    """
    def checked(documents: pa.Table, found: pa.Table) -> pa.Table:
        if not documents.num_rows:
            raise RuntimeError("the documents changed between two reads; write them to a table first")
        if not found.num_rows:
            raise RuntimeError("a block got no answers: the documents changed between two reads")
        return apply(documents, found.sort_by("bucket"))

    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(checked, schema)
