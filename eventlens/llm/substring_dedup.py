"""Removing passages that were already seen, in runs of consecutive sentences.

Every run of ``run`` consecutive sentences is hashed. The run's first
occurrence, by document id and then position, stays; each sentence that any
later occurrence covers is removed, unless the whole passage is short. Blocks of documents ask once for each
distinct run whether they hold its first occurrence (see
:mod:`eventlens.llm.blocks`), so a passage that a third of all documents share
costs one question per block.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.blocks import (answered, applied, bucket_count, by_bucket, kinds, name_blocks, numbered,
                                   packed, parts, unpacked, with_doc)

# A sentence with the white space after it; a new line also ends one.
SENTENCE = re.compile(r"[^.!?\n。！？]*[.!?\n。！？]+\s*|[^.!?\n。！？]+")
# Letters of scripts that put no space between words; each counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
# In cutting, a string of over 32 characters is taken letter by letter; in counting, it is a word for each 32.
WORD = re.compile(rf"(?:[{UNSPACED}]|(?=\S{{33}})\S|[^\s{UNSPACED}]+)\s*|\s+")
COUNTED = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,32}}")
# A sentence of more words is cut after the word with the lowest hash of every ``WINDOW`` words in a row. So parts have
# at most that many words, and a passage is cut at the same words wherever it is repeated.
LONG_WORDS, WINDOW = 16, 11
# Sentences take several times the memory of their text. Hardly any run is repeated within a block, so small ones ask no more.
BLOCK_BYTES = 2_500_000


def sentences(text: str) -> list[str]:
    """The text in sentences; joined, they give it back."""
    out = []
    for sentence in SENTENCE.findall(text):
        if sentence.count(" ") < LONG_WORDS and len(sentence) <= 8 * LONG_WORDS:
            out.append(sentence)
            continue
        words = WORD.findall(sentence)
        if len(words) <= LONG_WORDS:
            out.append(sentence)
            continue
        hashes = np.fromiter((zlib.crc32(w.strip().lower().encode("utf-8", "replace")) for w in words), np.uint32, len(words))
        lowest = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[:, ::-1].argmin(axis=1)  # the last, if equal
        cuts = np.unique(np.arange(len(lowest)) + WINDOW - lowest).tolist()
        out += ["".join(words[x:y]) for x, y in zip([0, *cuts], [*cuts, len(words)]) if x < y]
    return out


def _runs(texts: list[list[str]], ids: np.ndarray, run: int, buckets: int) -> tuple[np.ndarray, ...]:
    """The block's distinct runs in bucket order, each one's bucket, lowest document id and first occurrence,
    then every occurrence's run and sentence position."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = [s for text in texts for s in text]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(s.strip().lower().encode("utf-8", "replace")) for s in flat),
                         np.uint64, len(flat))
    row = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(max(0, len(flat) - run + 1))
    at = at[row[at] == row[at + run - 1]]
    keys = np.zeros(len(at), np.uint64)
    for k in range(run):
        keys = (keys ^ hashes[at + k]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    order = np.lexsort((at, ids[row[at]], keys))
    distinct, first, of = np.unique(keys[order], return_index=True, return_inverse=True)
    occurrence = np.empty(len(at), np.int64)
    occurrence[order] = of
    bucket = (distinct >> np.uint64(20)) % np.uint64(buckets)
    by, _, _ = by_bucket(bucket)
    place = np.empty(len(by), np.int64)
    place[by] = np.arange(len(by))
    first = order[first][by]
    return distinct[by], bucket[by], ids[row[at[first]]], first, place[occurrence], at


def _first_owner(asked: pa.Table) -> pa.Table:
    """For each run that a block asks about in a bucket: has this block the run's lowest document id?"""
    keys, ids = unpacked(asked["keys"], np.uint64), np.concatenate(unpacked(asked["ids"], np.int64))
    sizes, flat = list(map(len, keys)), np.concatenate(keys)
    order = np.lexsort((np.repeat(asked["block"].to_numpy(), sizes), ids, flat))
    _, first = np.unique(flat[order], return_index=True)
    owns = np.zeros(len(flat), np.uint8)
    owns[order[first]] = 1
    return pa.table({"block": asked["block"], "bucket": asked["bucket"],
                     "owns": packed(np.split(owns, np.cumsum(sizes)[:-1]))})


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", run: int = 3,
                   min_words: int = 12) -> DataFrame:
    """``docs`` without sentences covered by repeated runs of ``run`` sentences.

    Runs that touch or overlap are one passage, which stays if it has fewer than ``min_words`` words.

    Adds ``n_sentences`` and ``n_removed`` (int) and ``removed``, the character spans taken out of the old text;
    columns of these names are replaced. Case and outer white space don't count in comparing sentences. Ids are
    whole numbers; a row with a null id comes after all others. Rows that repeat an id count in the order in which
    they are read. A null text stays null and an empty one empty; a text of fewer than ``run`` sentences is kept.
    """
    made = ("n_sentences", "n_removed", "removed")
    buckets = bucket_count(docs.sparkSession)
    rows = with_doc(docs, text, made, none=F.col(text).isNull(),
                    id=F.coalesce(F.col(doc_id).cast("long"), F.lit(np.iinfo(np.int64).max)))

    def runs(batch: pa.RecordBatch | pa.Table, texts: list[list[str]]) -> tuple[np.ndarray, ...]:
        return _runs(texts, batch.column("id").to_numpy(), run, buckets)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in numbered(batches, BLOCK_BYTES):
            keys, bucket, ids, *_ = runs(batch, list(map(sentences, batch.column("text").to_pylist())))
            _, found, begin = by_bucket(bucket)
            if not len(found):  # a block without runs still takes part
                found, begin = np.zeros(1), np.zeros(1, np.int64)
            own = parts(begin, len(keys))
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(found), block), "bucket": found.astype(np.int32),
                "keys": packed(keys[part] for part in own), "ids": packed(ids[part] for part in own)})

    def cut(documents: pa.Table, found: pa.Table) -> pa.Table:
        texts = list(map(sentences, documents["text"].to_pylist()))
        _, _, _, first, of, at = runs(documents, texts)
        stays = np.concatenate(unpacked(found["owns"], np.uint8)).astype(bool)
        again = ~stays[of]
        again |= first[of] != np.arange(len(of))
        begin = np.cumsum([0, *map(len, texts)])
        gone = np.zeros(begin[-1] + run, bool)
        for k in range(run):
            gone[at[again] + k] = True
        kept, spans = [], []
        for a, sentence in zip(begin, texts):
            out = gone[a:a + len(sentence)]
            edges = np.flatnonzero(np.diff(out, prepend=False, append=False)).reshape(-1, 2).tolist()
            for x, y in edges:
                if len(COUNTED.findall("".join(sentence[x:y]))) < min_words:
                    out[x:y] = False
            if out.any():
                ends = np.cumsum([0, *map(len, sentence)])
                spans.append([{"begin": ends[x], "end": ends[y]} for x, y in edges if out[x]])
                kept.append("".join(s for s, x in zip(sentence, out) if not x))
            else:
                spans.append([])
                kept.append("".join(sentence))
        return pa.table({
            "doc": documents["doc"], "none": documents["none"], "text": pa.array(kept, pa.string()),
            "n_sentences": pa.array(list(map(len, texts)), pa.int32()),
            "n_removed": pa.array([int(gone[a:b].sum()) for a, b in zip(begin, begin[1:])], pa.int32()),
            "removed": pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))})

    answers = answered(rows.select("doc", "text", "none", "id").mapInArrow(
        ask, "block long, bucket int, keys binary, ids binary"), _first_owner, "block long, bucket int, owns binary")
    out = applied(name_blocks(rows, BLOCK_BYTES), answers, cut,
                  f"{kinds(rows.select('doc', 'none', 'text'))}, n_sentences int, n_removed int, "
                  "removed array<struct<begin:long,end:long>>")
    out = out.withColumn("text", F.when(~F.col("none"), F.col("text")))
    return out.select(*[F.col("text").alias(text) if c == text else F.col(f"doc.`{c}`")
                        for c in docs.columns if c not in made], *made)


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one, or an earlier part of it, already holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs)
