"""Collocations: word sequences that stand together far more often than by chance.

Counts come from a weighted de Bruijn graph. Its edges are the longest word
sequences counted (three words, say), its nodes the overlaps between them, one
word shorter. Only edges are counted in the text. Near the end of a piece, where
no full sequence is left, a shorter one is counted instead. Every word begins
exactly one of these, so the count of any shorter phrase is what flows out of
it: all edges and piece ends that begin with it.

Where all occurrences of a node come in by one edge and go on by one other,
the path is unary, and its edges are joined into one expression of any length.

Edges are counted per block of documents first and then go, packed, to a bucket
that their first two words choose, so the flow through a phrase is complete there
and rare phrases end there. Where two words have very many different successors,
their edges are spread over all buckets and the parts added up at the end.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.blocks import BLOCK_BYTES, pack, pieces_of, saved, unpack

LONGEST, MIN_COUNT, INSIDE_PERCENT, REPORTED = 3, 10, 50, 2000
NO_LANG = "und"
ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"."
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + ENDS, b"abcdefghijklmnopqrstuvwxyz" + END * len(ENDS))


BUCKET_BYTES = 16_000_000  # Of text, for each bucket.


def edges(texts: list[bytes], longest: int = LONGEST) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """What begins at each word: the next ``longest`` words, or fewer at the end of a piece.

    Returns the distinct words, each different edge as a column of places in them (0: no word), and their counts.
    """
    known: defaultdict = defaultdict()
    known.default_factory = known.__len__
    words = [END, *b" . ".join(texts).translate(LOWER).replace(END, b" . ").split()]
    codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    del words
    codes = np.concatenate([codes, np.zeros(longest, np.int64)])
    at = np.flatnonzero(codes)
    inside, key = np.ones(len(at), bool), np.zeros(len(at), np.int64)
    for k in range(longest):
        inside &= codes[at + k] > 0
        if key.max(initial=0) > (1 << 62) // (len(known) + 1):
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(known) + codes[at + k] * inside
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    grams = codes[at[first] + np.arange(longest)[:, None]]
    grams *= np.logical_and.accumulate(grams > 0)
    return pa.array([b"", *list(known)[1:]], pa.binary()), grams, counts


def place_edges(words: pa.Array, grams: np.ndarray, counts: np.ndarray, buckets: int, wide: int) -> tuple:
    """Edges with their counts, marks and buckets, in the order of the buckets.

    A pair of first words with more than ``wide`` different edges is marked: its edges are dealt by all their words, and
    its own bucket gets an empty edge that says so.
    """
    hashes = np.fromiter(map(zlib.crc32, words.to_pylist()), np.uint64, len(words))
    # Edges come sorted by their first words, so those of a pair stand together.
    begin = np.flatnonzero(np.any(np.diff(grams[:2], axis=1, prepend=-1) != 0, axis=0))
    spread = np.repeat(np.diff(np.append(begin, grams.shape[1])) > wide, np.diff(np.append(begin, grams.shape[1])))
    pairs = begin[spread[begin]]
    told = np.where(np.arange(len(grams))[:, None] < 2, grams[:, pairs], 0)
    grams = np.concatenate([grams, told], axis=1)
    counts = np.concatenate([counts, np.zeros(len(pairs), np.int64)])
    marked = np.concatenate([spread, np.ones(len(pairs), bool)])
    mixed = np.zeros(grams.shape[1], np.uint64)
    for k, row in enumerate(grams):
        mixed = np.where((k < 2) | np.append(spread, np.zeros(len(pairs), bool)), mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[row], mixed)
    bucket = ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return grams[:, order], counts[order], marked[order], bucket[order]


def _packed_edges(words: pa.Array, grams: np.ndarray, counts: np.ndarray, marked: np.ndarray) -> tuple[bytes, bytes]:
    columns = [words.take(pa.array(row)) for row in grams]
    sizes = [pc.binary_length(c).to_numpy(zero_copy_only=False) for c in columns]
    data = [np.frombuffer(c.buffers()[2] or b"", np.uint8, size.sum()) for c, size in zip(columns, sizes, strict=True)]
    return pack(np.concatenate(data)), pack(np.concatenate([*sizes, counts, marked]).astype(np.int32))


def _unpacked_edges(text: bytes, numbers: bytes, longest: int) -> pa.Table:
    values = unpack(numbers, np.int32).reshape(longest + 2, -1)
    ends = np.concatenate([[0], np.cumsum(values[:longest])]).astype(np.int32)
    data, n, columns = pa.py_buffer(unpack(text, np.uint8)), values.shape[1], {}
    for k in range(longest):
        offsets = pa.py_buffer(np.ascontiguousarray(ends[k * n:(k + 1) * n + 1]))
        columns[f"w{k}"] = pa.BinaryArray.from_buffers(pa.binary(), n, [None, offsets, data])
    return pa.table(columns | {"n": values[-2].astype(np.int64), "marked": values[-1]})


def merge_edges(edges: pa.Table, longest: int, min_count: int) -> pa.Table:
    """``phrase, words, n`` of a bucket: phrases found ``min_count`` times, and all that other buckets may add to."""
    names, found = [f"w{k}" for k in range(longest)], []
    split = None
    for k in range(longest, 0, -1):
        edges = edges.group_by(names[:k], use_threads=False).aggregate([("n", "sum"), ("marked", "max")])
        edges = edges.rename_columns([*names[:k], "n", "marked"])
        keep = pc.greater_equal(edges["n"], min_count)
        if k > 1:
            if split is None:
                pairs = edges.filter(pc.equal(edges["marked"], 1))
                split = pc.unique(pc.binary_join_element_wise(pairs["w0"], pairs["w1"], b" ")) if pairs.num_rows else ()
            if len(split):
                keep = pc.or_(keep, pc.is_in(pc.binary_join_element_wise(edges["w0"], edges["w1"], b" "), value_set=split))
        else:
            keep = pc.greater(edges["n"], 0)
        rows = edges.filter(pc.and_(keep, pc.and_(pc.not_equal(edges[names[k - 1]], b""), pc.greater(edges["n"], 0))))
        phrase = pc.binary_join_element_wise(*[rows[c] for c in names[:k]], b" ")
        found.append(pa.table({"phrase": phrase.cast(pa.string()),
                               "words": np.full(rows.num_rows, k, np.int32), "n": rows["n"]}))
    return pa.concat_tables(found)


def _count_edges(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    # No pair may bring more edges to its bucket than the bucket's usual load of about one for 10 bytes.
    wide = max(1, BUCKET_BYTES // 10 // (size // BLOCK_BYTES + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces_of(batch):
                langs = rows.column("lang").dictionary_encode()
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    texts = rows.column("text").filter(pc.equal(langs.indices, i)).cast(pa.binary()).to_pylist()
                    words, grams, counts = edges(texts, longest)
                    if not len(counts):
                        continue
                    grams, counts, marked, bucket = place_edges(words, grams, counts, buckets, wide)
                    found, begin = np.unique(bucket, return_index=True)
                    parts = [slice(a, b) for a, b in zip(begin, [*begin[1:], len(bucket)], strict=True)]
                    text, numbers = zip(*[_packed_edges(words, grams[:, p], counts[p], marked[p]) for p in parts], strict=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()), "bucket": found,
                                                      "text": pa.array(text, pa.binary()), "numbers": pa.array(numbers, pa.binary())})

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        packed = zip(rows["text"].to_pylist(), rows["numbers"].to_pylist(), strict=True)
        found = merge_edges(pa.concat_tables([_unpacked_edges(t, n, longest) for t, n in packed]), longest, min_count)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * found.num_rows, pa.string()))

    packed = docs.mapInArrow(count, "lang string, bucket long, text binary, numbers binary")
    return packed.groupBy("lang", "bucket").applyInArrow(merge, "lang string, phrase string, words int, n long")


def _words(phrase: str | Column, count: Column) -> Column:
    """The first ``count`` words of a phrase, or the last ones if ``count`` is negative."""
    return F.call_function("substring_index", F.col(phrase) if isinstance(phrase, str) else phrase, F.lit(" "), count)


def phrase_counts(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """``lang, phrase, words, n`` for phrases of up to ``longest`` words found ``min_count`` times, and for all words.

    Texts are in lower case (A-Z only), a phrase never crosses punctuation or a line end, overlapping occurrences
    count, and a null language is ``und``. Null and empty texts have no words.
    """
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANG)).alias("lang"))
    flow = _count_edges(rows, longest, min_count).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return flow.where((F.col("n") >= min_count) | (F.col("words") == 1))


def score_phrases(counts: DataFrame, min_count: int = MIN_COUNT, inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """``lang, phrase, a, l, r, score`` for the phrases of several words that are no mere part of a longer one.

    ``a`` is the phrase's count. Cut in two, its parts have the counts ``l`` and ``r``, and the score is
    ``floor(1000000 * a * a / (l * r))`` for the cut where it is lowest (the first of these). A phrase goes if some longer
    frequent phrase holds it and is found at least ``inside_percent`` times for each 100 of its own.
    """
    known = counts.where(F.col("n") >= min_count)
    several = known.where("words > 1")
    cuts = several.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words").select(
        "lang", "phrase", "n", "k", _words("phrase", F.col("k")).alias("first"),
        _words("phrase", F.col("k") - F.col("words")).alias("rest"))
    left = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("n", "l", "r"))
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    w = F.split("phrase", " ")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("words") - m + 1), lambda i: F.array_join(F.slice(w, i, m), " "))))
    held = several.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("longer"))
    stands = F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))
    return scored.join(held, ["lang", "phrase"], "left").where(stands).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def expressions(counts: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, expression``: the frequent edges that lie on a unary path, with all words of that path.

    Two edges are joined where every occurrence of the node between them comes in by the one and goes on by the other.
    Each edge looks for the beginning of its path by jumps that double in length, so the rounds grow with the
    logarithm of the longest piece of text. A path can't close into a ring, since every text ends.
    """
    known = counts.where(F.col("n") >= min_count)
    full = known.where(F.col("words") == longest).select("lang", "phrase", "n")
    nodes = known.where(F.col("words") == longest - 1).select("lang", F.col("phrase").alias("node"), "n")
    enter = full.withColumn("node", _words("phrase", F.lit(1 - longest))).join(nodes, ["lang", "node", "n"])
    leave = full.withColumn("node", _words("phrase", F.lit(longest - 1))).join(nodes, ["lang", "node", "n"])
    steps = saved(leave.select("lang", "node", "phrase").join(
        enter.select("lang", "node", F.col("phrase").alias("to")), ["lang", "node"]).select(
        "lang", "phrase", "to", F.lit(1).cast("long").alias("away")), "phrase-steps")
    while True:
        onward = steps.select("lang", F.col("phrase").alias("to"), F.col("to").alias("further"), F.col("away").alias("more"))
        jumped = saved(steps.join(onward, ["lang", "to"], "left").select(
            "lang", "phrase", F.coalesce("further", "to").alias("to"),
            (F.col("away") + F.coalesce("more", F.lit(0))).alias("away"), F.col("more").isNotNull().alias("moved")), "phrase-steps")
        steps = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            break
    last = F.struct("away", _words("phrase", F.lit(-1)).alias("word"))
    paths = steps.groupBy("lang", "to").agg(F.sort_array(F.collect_list(last)).alias("rest")).select(
        "lang", "to", F.concat_ws(" ", "to", F.array_join("rest.word", " ")).alias("expression"))
    begun = paths.select("lang", F.col("to").alias("phrase"), "expression")
    return steps.join(paths, ["lang", "to"]).select("lang", "phrase", "expression").unionByName(begun)


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, inside_percent: int = INSIDE_PERCENT,
                 most: int = REPORTED, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` highest-scoring phrases of each language: ``lang, rank, phrase, a, l, r, n, score, expression``.

    See :func:`score_phrases` for the columns; ``n`` is the number of all words of the language, and ``expression`` the
    longer fixed expression that the phrase always belongs to, if any. Equal scores are ranked by ``a``, then by phrase.
    Without texts the result is empty.
    """
    counts = saved(phrase_counts(docs, longest, min_count, text, lang), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = score_phrases(counts, min_count, inside_percent).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(total, "lang").join(expressions(counts, longest, min_count), ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "expression")


def run_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
