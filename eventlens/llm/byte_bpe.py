"""Byte-level BPE: every distinct word of the corpus is encoded once.

Texts are cut into words with their leading white space, at places where the
tokenizer's split pattern always ends a match. So a word is one pre-token or a
few whole ones, and its token ids do not depend on its neighbours. Each block
of documents keeps the positions of its words and asks for the ids of each
distinct one (see :mod:`eventlens.llm.blocks`); all blocks' questions about a
word meet in one bucket, where it is encoded. Ids then replace the words by
position. Decoding looks the ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.blocks import (answered, applied, bucket_count, by_bucket, doc_columns, kinds, numbered,
                                   packed, parts, unpack, unpacked, vocabulary, with_doc)

RANKS = "byte_bpe_multi_50k.tiktoken"
# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space after something that is no white space: no match reaches across it.
CUT = re.compile(r"(?<=\S)(?= )")


def rank_lines(spark: SparkSession, path: str | None = None) -> list[str]:
    """The rank file's lines; ``path`` defaults to the multilingual ranks in ``$TOKENIZER_DIR``.

    A vocabulary is a fixed file of about a megabyte, so the driver reads it and tasks get it by closure.
    """
    if path is None:
        path = f"file://{os.path.join(os.environ['TOKENIZER_DIR'], RANKS)}"
    return [row.value for row in spark.read.text(path).where("value != ''").collect()]


@lru_cache(maxsize=2)
def _encoding(lines: tuple[str, ...]) -> tuple[tiktoken.Encoding, list[bytes]]:
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines)}
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), table


def encode(docs: DataFrame, lines: list[str], text: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, and ``ids array<int>``: the token ids of the whole text.

    A null or empty text has no ids. Repeated rows each keep their row. A column named ``ids`` is replaced.
    """
    spark, lines = docs.sparkSession, tuple(lines)
    buckets = bucket_count(spark)
    rows = with_doc(docs, text, ["ids"])
    kind = rows.schema["doc"].dataType.simpleString()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in numbered(batches):
            words, bucket, _ = vocabulary(map(CUT.split, batch.column("text").to_pylist()), buckets)
            _, found, begin = by_bucket(bucket)
            out = [words[part] for part in parts(begin, len(words))]
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(found), block), "bucket": found.astype(np.int32),
                "sizes": packed(np.fromiter(map(len, x), np.uint32) for x in out),
                "words": packed(np.frombuffer(b"".join(x), np.uint8) for x in out)})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in numbered(batches):
            _, _, codes = vocabulary(map(CUT.split, batch.column("text").to_pylist()), buckets)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(np.full(batch.num_rows, block)),
                                              packed(codes)],
                                             ["doc", "block", "places"])

    def look_up(asked: pa.Table) -> pa.Table:
        encoding, _ = _encoding(lines)
        known: dict[bytes, list[int]] = {}
        counts, ids = [], []
        for sizes, words in zip(asked["sizes"].to_pylist(), asked["words"].to_pylist(), strict=True):
            ends, data, out = np.cumsum(unpack(sizes, np.uint32)).tolist(), unpack(words, np.uint8).tobytes(), []
            for a, b in zip([0, *ends], ends):
                if (found := known.get(word := data[a:b])) is None:
                    found = known[word] = encoding.encode_ordinary(word.decode("utf-8", "surrogatepass"))
                out.append(found)
            counts.append(np.fromiter(map(len, out), np.uint32))
            ids.append(np.array([i for x in out for i in x], np.uint32))
        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "counts": packed(counts),
                         "ids": packed(ids)})

    def put_back(documents: pa.Table, found: pa.Table) -> pa.Table:
        counts = np.concatenate(unpacked(found["counts"], np.uint32)).astype(np.int64)
        ids = np.concatenate(unpacked(found["ids"], np.uint32)).astype(np.int32)
        begin = np.cumsum(counts) - counts
        out = []
        for places in unpacked(documents["places"], np.uint32):
            n = counts[places]
            ends = np.cumsum(n)
            out.append(ids[np.repeat(begin[places] - ends + n, n) + np.arange(ends[-1] if len(n) else 0)])
        lists = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, out)]), np.concatenate(out))
        return pa.table({"doc": documents["doc"], "ids": lists.cast(pa.list_(pa.int32()))})

    answers = answered(rows.mapInArrow(ask, "block long, bucket int, sizes binary, words binary"), look_up,
                       "block long, bucket int, counts binary, ids binary")
    placed = rows.mapInArrow(place, f"doc {kind}, block long, places binary")
    out = applied(placed, answers, put_back, f"doc {kind}, ids array<int>")
    return out.select(*doc_columns(docs, text, "ids"), "ids")


def decode(encoded: DataFrame, lines: list[str], ids: str = "ids") -> DataFrame:
    """All columns of ``encoded`` and ``decoded binary``: the bytes of its ids (null ids: no bytes)."""
    lines = tuple(lines)

    plain = encoded.drop("decoded")
    return plain.mapInArrow(lambda batches: join_bytes(batches, lines, ids), f"{kinds(plain)}, decoded binary")


def join_bytes(batches: Iterator[pa.RecordBatch], lines: tuple[str, ...], ids: str) -> Iterator[pa.RecordBatch]:
    """The batches, in smaller ones, with the bytes of their ids."""
    _, table = _encoding(lines)
    for batch in batches:
        for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
            out = [b"".join(map(table.__getitem__, x.as_py() or ())) for x in part.column(ids)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())], [*part.schema.names, "decoded"])


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each document's ids, as little-endian 32-bit integers, and of its decoded bytes."""
    for batch in batches:
        ids = batch.column("ids")
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), ids.value_lengths().cast(pa.int64()),
            pa.array([hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in ids]),
            pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("decoded")])],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def run_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    lines = rank_lines(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    # Decoding and both digests share one pass, so the decoded texts stay where they are made.
    return encode(docs, lines).mapInArrow(
        lambda batches: digests(join_bytes(batches, tuple(lines), "ids")),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
