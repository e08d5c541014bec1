"""A hidden Markov language model of word sequences.

A word is emitted in two steps: a latent state emits the word's *symbol*, a
number made from its last letters, and the symbol emits the word by its
smoothed share among the training words with that symbol. States, which come
to stand for languages and styles, are trained by Baum-Welch: each partition
adds up the expected counts of its text segments, the counts are summed over
partitions, and the driver only sees the sums, whose size is fixed. Each round
counts all training text.

Word counts cover the whole corpus. Each block of documents asks for the count
of each distinct word once (see :mod:`eventlens.llm.blocks`). The likelihood of
a text is exact: the scaled forward recursion runs over all of it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.blocks import (answered, applied, bucket_count, by_bucket, doc_columns, kinds, numbered, packed,
                                  parts, saved, unpacked, vocabulary, with_doc)

END = b"\n"
SYMBOLS = 4096
LAST_BYTES = 3
SMOOTHING = 0.1
MADE = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def tokens(text: str) -> list[bytes]:
    """The words between white space with A-Z in lower case, then one end."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


def symbol(word: bytes) -> int:
    return 0 if word == END else 1 + zlib.crc32(word[-LAST_BYTES:]) % (SYMBOLS - 1)


@dataclass
class Model:
    """Probabilities of the first state, of the next state by state, and of the symbol by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def forward(self, flat: np.ndarray, first: np.ndarray, size: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Natural log probability of each sequence ``flat[first:first + size]``; sizes must not rise.

        With ``keep``, the scaled forward values and their scales of each step are appended to it.
        """
        by_symbol, out = np.ascontiguousarray(self.emit.T), np.zeros(len(first))
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        values = None
        for step, n in enumerate(active):
            before = np.broadcast_to(self.start, (n, len(self.start))) if values is None else values[:n] @ self.move
            values = before * by_symbol[flat[first[:n] + step]]
            scale = values.sum(axis=1)
            values /= scale[:, None]
            out[:n] += np.log(scale)
            if keep is not None:
                keep.append((values, scale))
        return out

    def expected(self, flat: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Expected counts by state, from the sequences: of its symbols, of the state after it, of being the first."""
        k, by_symbol, kept = len(self.start), np.ascontiguousarray(self.emit.T), []
        self.forward(flat, first, size, kept)
        moves, states, symbols = np.zeros((k, k)), [], []
        after = np.zeros((0, k))
        for step in range(len(kept) - 1, -1, -1):
            values, _ = kept[step]
            back = np.ones_like(values)
            if n := len(after):
                moves += values[:n].T @ after
                back[:n] = after @ self.move.T
            states.append(values * back)
            symbols.append(flat[first[:len(values)] + step])
            after = by_symbol[symbols[-1]] * back / kept[step][1][:, None]
        states, symbols = np.concatenate(states), np.concatenate(symbols)
        emitted = [np.bincount(symbols, states[:, i], self.emit.shape[1]) for i in range(k)]
        return np.hstack([emitted, moves * self.move, (self.start * after.sum(axis=0))[:, None]])


def sequences(docs: list[np.ndarray], longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All symbols in a row; then each sequence's document, begin and size, the longest first.

    With ``longest``, documents are cut into segments of at most so many symbols.
    """
    sizes = np.fromiter(map(len, docs), np.int64, len(docs))
    n = -(-sizes // longest) if longest else np.minimum(sizes, 1)
    doc = np.repeat(np.arange(len(docs)), n)
    part = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    step = longest or 0
    first = (np.cumsum(sizes) - sizes)[doc] + part * step
    size = np.minimum(sizes[doc] - part * step, longest) if longest else sizes[doc]
    order = np.argsort(-size, kind="stable")
    return np.concatenate([np.zeros(0, np.uint16), *docs]), doc[order], first[order], size[order]


def _first_model(sample: list[np.ndarray], share: np.ndarray, states: int) -> Model:
    """States that each stand for some of the sampled documents, found by their symbols."""
    seen = np.array([np.bincount(x, minlength=SYMBOLS) / len(x) for x in sample] or [share])
    points = np.sqrt(seen)
    middle = [points[0]]
    for _ in range(states - 1):
        middle.append(points[np.argmax(np.min([((points - m) ** 2).sum(axis=1) for m in middle], axis=0))])
    for _ in range(5):
        near = np.argmin([((points - m) ** 2).sum(axis=1) for m in middle], axis=0)
        middle = [points[near == i].mean(axis=0) if (near == i).any() else m for i, m in enumerate(middle)]
    emit = np.array([0.7 * m**2 / max((m**2).sum(), 1e-9) + 0.3 * share for m in middle])
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=1, keepdims=True))


def _maximised(counts: np.ndarray, share: np.ndarray) -> Model:
    """The model that fits the expected counts, smoothed by the symbols' overall shares."""
    k = len(counts)
    emit = counts[:, :SYMBOLS] + 5 * share
    move = counts[:, SYMBOLS:SYMBOLS + k] + 0.01
    start = counts[:, -1] + 0.01
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def train(placed: DataFrame, share: np.ndarray, states: int = 8, rounds: int = 8, segment: int = 256,
          sample: int = 400) -> Model:
    """Baum-Welch over the documents of ``placed`` that are not held out.

    ``sample`` documents serve to begin with unlike states. Each of the ``rounds`` counts all segments.
    """
    learn = placed.where("not held_out")
    begin = learn.select("symbols").orderBy(F.xxhash64("symbols")).limit(sample).toArrow()
    model = _first_model(unpacked(begin["symbols"], np.uint16), share, states)
    for _ in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                flat, _, first, size = sequences(unpacked(batch.column("symbols"), np.uint16), segment)
                if len(first):
                    # An eighth of the segments at a time, to bound the memory for their forward values.
                    counts = sum(model.expected(flat, first[k::8], size[k::8]) for k in range(min(8, len(first))))
                    yield pa.RecordBatch.from_pydict({
                        "state": np.arange(states, dtype=np.int32), "part": np.full(states, int(first[-1]) % 64, np.int32),
                        "counts": packed(counts)})

        def add(group: pa.Table) -> pa.Table:
            return group.slice(0, 1).set_column(2, "counts", packed([np.sum(unpacked(group["counts"], float), axis=0)]))

        kind = "state int, part int, counts binary"
        partial = learn.select("symbols").mapInArrow(count, kind).groupBy("state", "part").applyInArrow(add, kind)
        found = partial.groupBy("state").applyInArrow(add, kind).toArrow()
        total = np.zeros((states, SYMBOLS + states + 1))
        for state, counts in zip(found["state"].to_pylist(), unpacked(found["counts"], float)):
            total[state] = counts
        model = _maximised(total, share)
    return model


def score_documents(docs: DataFrame, held_out: str = "held_out", text: str = "text", states: int = 8) -> DataFrame:
    """Score every text by the model and by a smoothed word frequency table, both learnt where ``held_out`` is false.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    by frequencies alone) and ``score`` (by the model). Columns of these names are replaced. A null text counts as
    empty, one end. A word never seen in training has the smoothing's share, in both scores. Repeated rows count
    as often as they occur. Without training rows all words are equally unknown.
    """
    buckets = bucket_count(docs.sparkSession)
    rows = with_doc(docs, text, MADE, held_out=F.coalesce(F.col(held_out), F.lit(True)))

    def words_of(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, list[np.ndarray]]:
        return vocabulary(map(tokens, batch.column("text").to_pylist()), buckets)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in numbered(batches):
            words, bucket, places = words_of(batch)
            keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            kinds_of = np.fromiter(map(symbol, words), np.uint16, len(words))
            learnt = [x for x, out in zip(places, batch.column("held_out").to_pylist()) if not out]
            n = np.bincount(np.concatenate([np.zeros(0, np.uint32), *learnt]), minlength=len(words)).astype(np.uint32)
            _, found, begin = by_bucket(bucket)
            own = parts(begin, len(words))
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(found), block), "bucket": found.astype(np.int32),
                "keys": packed(keys[x] for x in own), "n": packed(n[x] for x in own),
                "symbols": packed(kinds_of[x] for x in own)})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in numbered(batches):
            words, _, places = words_of(batch)
            kinds_of = np.fromiter(map(symbol, words), np.uint16, len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("held_out"), pa.array(np.full(batch.num_rows, block)),
                 packed(places), packed(kinds_of[x] for x in places)],
                ["doc", "held_out", "block", "places", "symbols"])

    def count(asked: pa.Table) -> pa.Table:
        keys, n = unpacked(asked["keys"], np.uint64), np.concatenate(unpacked(asked["n"], np.uint32))
        distinct, first, of = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(of, n, len(distinct)).astype(np.int64)
        kind = np.concatenate(unpacked(asked["symbols"], np.uint16))[first]
        tokens_by, words_by = np.bincount(kind, total), np.bincount(kind[total > 0], minlength=kind.max() + 1)
        used = np.flatnonzero(tokens_by)
        ends = np.cumsum(list(map(len, keys)))[:-1]
        answers = pa.table({"block": asked["block"], "bucket": asked["bucket"], "n": packed(np.split(total[of], ends))})
        return pa.concat_tables([answers, pa.table({
            "symbol": used.astype(np.int32), "tokens": tokens_by[used].astype(np.int64),
            "words": words_by[used].astype(np.int64)})], promote_options="default").select(
                ["block", "bucket", "n", "symbol", "tokens", "words"])

    answers = saved(answered(rows.mapInArrow(ask, "block long, bucket int, keys binary, n binary, symbols binary"), count,
                             "block long, bucket int, n binary, symbol int, tokens long, words long"), "word-counts")
    placed = saved(rows.mapInArrow(place, f"{kinds(rows.select('doc', 'held_out'))}, block long, places binary, "
                                          "symbols binary"), "word-places")
    by_symbol = np.zeros((2, SYMBOLS))
    for row in answers.where("symbol is not null").groupBy("symbol").agg(F.sum("tokens"), F.sum("words")).collect():
        by_symbol[:, row[0]] = row[1:]
    n_tokens, n_words = by_symbol.sum(axis=1)
    share = (by_symbol[0] + 1) / (n_tokens + SYMBOLS)
    model = train(placed, share, states)

    def score(documents: pa.Table, found: pa.Table) -> pa.Table:
        n = np.concatenate(unpacked(found["n"], np.int64))
        symbols, out = unpacked(documents["symbols"], np.uint16), []
        flat, doc, first, size = sequences(symbols)
        likely = np.zeros(len(symbols))
        likely[doc] = model.forward(flat, first, size) / np.log(10)
        for places, kind in zip(unpacked(documents["places"], np.uint32), symbols):
            c = n[places]
            within = np.log10((c + SMOOTHING) / (by_symbol[0][kind] + SMOOTHING * (by_symbol[1][kind] + 1)))
            base = np.log10((c + SMOOTHING) / (n_tokens + SMOOTHING * (n_words + 1)))
            out.append((len(c), int((c > 0).sum()), int(n_tokens), base.sum(), within.sum()))
        table = pa.table({"doc": documents["doc"]})
        for name, values in zip(MADE, zip(*out)):
            table = table.append_column(name, pa.array(np.add(values, likely) if name == "score" else values))
        return table

    out = applied(placed.drop("held_out"), answers.where("symbol is null").select("block", "bucket", "n"), score,
                  f"{kinds(rows.select('doc'))}, n_tokens long, n_known long, train_tokens long, base_score double, "
                  "score double")
    return out.select(*doc_columns(docs, text, *MADE), *MADE)


def run_hidden_markov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log likelihood of every document; a tenth of them, by a checksum of their ids, is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(docs.select("doc_id", held_out.alias("held_out"), "text"))
