"""Ranked search by shared words, exact, over an index whose posting lists are blocked by similarity.

A document scores for every word it shares with a question: more for rare words
and for repeated ones, less in a long document. The index is kept in shards of
some thousand documents. In a shard each posting list is clustered by the
likeness of its documents, and each cluster is cut into blocks. A block stores
the highest gain that any of its documents has in each coordinate, a word or a
few words. These maxima bound the score of every document in the block, so a
question opens the blocks with the highest bounds first and leaves out only
those whose bound is below its current last place.

Questions come in sets of bounded size. For each set the documents are read once
and indexed by the words that its questions use.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.blocks import pack, pieces_of, saved, unpack

TOP = 10
SHARD, BLOCK = 4096, 64
COORDINATES, OWN = 1024, 256  # The most common words have a coordinate of their own, others share the rest.
STEP = 4096  # Gains are stored in these steps, rounded up.
SET_BYTES = 10_000_000
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
PARTS = {"ids": np.int64, "starts": np.int64, "terms": np.int32, "gains": np.int32, "block_terms": np.int32,
         "block_starts": np.int64, "postings": np.int32, "bounds": np.uint8}


def split_terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


def ranges(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from ``starts[r]`` to ``starts[r + 1]`` for each row ``r`` in turn, and where each row begins."""
    sizes = starts[rows + 1] - starts[rows]
    begin = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(begin[-1]) + np.repeat(starts[rows] - begin[:-1], sizes), begin[:-1]


def _term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Each document with its number of terms, and how often it holds each of ``terms``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces_of(batch):
                sizes, ids, counts = [], [], []
                for text in rows.column("text"):
                    words = split_terms(text.as_py())
                    held = Counter(filter(None, map(terms.get, words)))
                    sizes.append(len(words))
                    ids.append(np.fromiter(held.keys(), np.int32, len(held)))
                    counts.append(np.fromiter(held.values(), np.int32, len(held)))
                yield pa.RecordBatch.from_pydict({
                    "doc": rows.column("doc"), "n": np.array(sizes, np.int64), "terms": pa.array(ids, pa.list_(pa.int32())),
                    "counts": pa.array(counts, pa.list_(pa.int32()))})

    return docs.mapInArrow(count, "doc long, n long, terms array<int>, counts array<int>").where("n > 0")


def coordinates(n_terms: int, frequency: np.ndarray) -> np.ndarray:
    """The coordinate of each term: its own for the most common ones, a shared one for the rest."""
    place = np.empty(n_terms, np.int64)
    place[np.argsort(-frequency, kind="stable")] = np.arange(n_terms)
    return np.where(place < OWN, place, OWN + (place - OWN) % (COORDINATES - OWN))


def build_shard(ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, gains: np.ndarray, axis: np.ndarray) -> dict:
    """Posting lists of a shard in blocks of similar documents, with the highest gain in each coordinate.

    ``terms`` and ``gains`` hold the entries of document ``i`` from ``starts[i]`` to ``starts[i + 1]``.
    """
    n = len(ids)
    owner = np.repeat(np.arange(n), np.diff(starts))
    # A document's place in space: its gains along a few random directions, one set for each term.
    signs = np.random.default_rng(7).choice(np.array([-1.0, 1.0], np.float32), (len(axis), 16))
    where = np.zeros((n, 16), np.float32)
    for d in range(16):
        where[:, d] = np.bincount(owner, gains * signs[terms, d], n)
    where /= np.maximum(np.linalg.norm(where, axis=1, keepdims=True), 1e-9)
    highest = np.zeros((n, COORDINATES), np.uint8)
    order = np.argsort(gains, kind="stable")  # The last of several values written to a place stays: the highest.
    highest[owner[order], axis[terms[order]]] = -(-gains[order] // STEP)

    by_term = np.argsort(terms, kind="stable")
    present, begin = np.unique(terms[by_term], return_index=True)
    postings, block_terms, block_sizes = [], [], []
    for term, docs in zip(present, np.split(owner[by_term], begin[1:]), strict=True):
        cluster = np.zeros(len(docs), np.int64)
        if len(docs) > BLOCK:
            centres = where[docs[::BLOCK]]
            cluster = np.argmax(where[docs] @ centres.T, axis=1)
            order = np.argsort(cluster, kind="stable")
            docs, cluster = docs[order], cluster[order]
        inside = np.arange(len(docs)) - np.searchsorted(cluster, cluster)
        cuts = np.flatnonzero(inside % BLOCK == 0)
        postings.append(docs)
        block_sizes.append(np.diff(np.append(cuts, len(docs))))
        block_terms.append(np.full(len(cuts), term))
    postings, sizes = np.concatenate(postings), np.concatenate(block_sizes)
    block_starts = np.concatenate([[0], np.cumsum(sizes)])
    bounds = []
    for a in range(0, len(sizes), 512):
        begin = block_starts[a:a + 512][:len(sizes) - a]
        held = postings[begin[0]:begin[-1] + sizes[a + len(begin) - 1]]
        bounds.append(np.maximum.reduceat(highest[held], begin - begin[0]))
    return {"ids": ids, "starts": starts, "terms": terms, "gains": gains, "block_terms": np.concatenate(block_terms),
            "block_starts": block_starts, "postings": postings, "bounds": np.concatenate(bounds)}


def build_index(counted: DataFrame, n_docs: int, n_words: int, axis: np.ndarray) -> DataFrame:
    """One row for each shard: the packed arrays of :func:`build_shard`."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, SHARD):
                rows = batch.slice(a, SHARD)
                starts = np.concatenate([[0], np.cumsum(rows.column("terms").value_lengths().to_numpy(zero_copy_only=False))])
                times = rows.column("counts").flatten().to_numpy().astype(np.int64)
                size = 25 + 75 * rows.column("n").to_numpy() * n_docs // n_words
                gains = 10**9 * times // (1000 * times + 8 * np.repeat(size, np.diff(starts)))
                shard = build_shard(rows.column("doc").to_numpy(), starts, rows.column("terms").flatten().to_numpy(), gains, axis)
                yield pa.RecordBatch.from_pydict({k: pa.array([pack(shard[k].astype(t))], pa.binary()) for k, t in PARTS.items()})

    return counted.where("size(terms) > 0").mapInArrow(build, ", ".join(f"{k} binary" for k in PARTS))


def search_shard(shard: dict, terms: np.ndarray, weights: np.ndarray, axis: np.ndarray, best: tuple, k: int) -> tuple:
    """Merge the ``k`` best documents of a shard for one question into ``best``, a pair of scores and ids."""
    scores, found = best
    blocks = np.flatnonzero(np.isin(shard["block_terms"], terms))
    bound = (shard["bounds"][np.ix_(blocks, axis[terms])].astype(np.int64) * STEP) @ weights
    order = np.argsort(-bound, kind="stable")
    blocks, bound = blocks[order], bound[order]
    by_term = np.zeros(len(axis), np.int64)
    by_term[terms] = weights
    seen = np.zeros(len(shard["ids"]), bool)
    at, step = 0, 4
    while at < len(blocks):
        least = scores[-1] if len(scores) == k else 1
        open_now = blocks[at:at + step][bound[at:at + step] >= least]
        if not len(open_now):
            break
        docs = np.unique(shard["postings"][ranges(shard["block_starts"], open_now)[0]])
        docs = docs[~seen[docs]]
        seen[docs] = True
        if len(docs):
            entries, begin = ranges(shard["starts"], docs)
            new = np.add.reduceat(by_term[shard["terms"][entries]] * shard["gains"][entries], begin)
            scores, found = np.concatenate([scores, new[new > 0]]), np.concatenate([found, shard["ids"][docs[new > 0]]])
            keep = np.lexsort((found, -scores))[:k]
            scores, found = scores[keep], found[keep]
        at, step = at + step, 2 * step
    return scores, found


def _search_set(docs: DataFrame, questions: dict, k: int) -> DataFrame:
    """The best documents of each partition for each of some questions, given as counts of terms."""
    names = sorted(set().union(*questions.values()))
    terms = {term: i for i, term in enumerate(names, 1)}  # 0 stands for all other words.
    counted = saved(_term_counts(docs, terms), "search-terms")
    n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(terms) + 1, np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    axis = coordinates(len(weight), frequency)
    index = saved(build_index(counted, n_docs, n_words, axis), "search-index")
    asked = []
    for item, held in questions.items():
        ids = np.array([terms[t] for t in held], np.int64)
        asked.append((item, ids, weight[ids] * np.array(list(held.values()), np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            for row in batch.to_pylist():
                shard = {name: unpack(row[name], kind) for name, kind in PARTS.items()}
                shard["bounds"] = shard["bounds"].reshape(-1, COORDINATES)
                best = [search_shard(shard, ids, weights, axis, so_far, k)
                        for so_far, (_, ids, weights) in zip(best, asked, strict=True)]
        for (item, _, _), (scores, found) in zip(asked, best, strict=True):
            yield pa.RecordBatch.from_pydict({"question": pa.array([item] * len(scores), pa.int64()), "doc": found, "score": scores})

    return saved(index.mapInArrow(search, "question long, doc long, score long"), "search-results")


def _question_sets(questions: DataFrame) -> Iterator[dict]:
    """Questions as counts of their terms, in sets of about ``SET_BYTES`` of text."""
    held, size = {}, 0
    for row in questions.toLocalIterator():
        counts = Counter(split_terms(row.text))
        if counts:
            held[row.question] = counts
            size += len(row.text)
        if size > SET_BYTES:
            yield held
            held, size = {}, 0
    if held:
        yield held


def search(docs: DataFrame, questions: DataFrame, k: int = TOP, doc_id: str = "doc_id", text: str = "text",
           question_id: str = "item_id", question: str = "text") -> DataFrame:
    """``question_id, rank, doc_id, score``: the ``k`` documents of highest score above 0 for each question.

    A term that ``df`` of ``N`` documents hold weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))``. In a document of ``n``
    terms, with ``m = 25 + 75 n N // L`` for ``L`` terms in all, ``tf`` occurrences gain ``10**9 tf // (1000 tf + 8 m)``. The
    score adds weight times gain over the question's terms, repeats included; equal scores are ranked by ``doc_id``.
    Rows without an id take no part, null and empty texts have no terms, and texts that share a question's id are one
    question. Repeated documents are ranked one by one.
    """
    spark = docs.sparkSession
    asked = questions.where(F.col(question_id).isNotNull() & F.col(question).isNotNull()).groupBy(
        F.col(question_id).cast("long").alias("question")).agg(F.concat_ws(" ", F.sort_array(F.collect_set(question))).alias("text"))
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    found = [_search_set(rows, held, k) for held in _question_sets(asked)]
    lists = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "question long, doc long, score long")
    order = Window.partitionBy("question").orderBy(F.desc("score"), "doc")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("question").alias(question_id), "rank", F.col("doc").alias(doc_id), "score")


def run_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
