"""Language identification by character models with Kneser-Ney smoothing.

Each language has an interpolated Kneser-Ney model of the next letter after
three others. Its probabilities lie in arrays sorted by a 64-bit key of the
letters, side by side for all languages. The text's language is the one whose
model has the lowest cross-entropy per letter. Texts that even this model finds
unlikely, measured by its own training texts, are marked as rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.blocks import doc_columns, kinds, pieces_of, with_doc
from eventlens.llm.samples import sample_of_each

ORDER, BITS, SPACE, DISCOUNT = 4, 16, 32, 0.75
PIECE = 1_000_000
UNKNOWN = "und"
MADE = ("lang_pred", "score", "cross_entropy", "rejected")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Letters and their marks as they are, all else as a space; one code stands for all beyond 16 bits."""
    return np.array([i if unicodedata.category(chr(i))[0] in "LM" else SPACE for i in range(2**BITS - 1)] + [2**BITS - 1],
                    np.uint64)


def _is_letter(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which characters are letters, marks left aside, and which beyond 16 bits are neither."""
    beyond = np.unique(flat[flat >= 2**BITS - 1])
    kinds = np.array([unicodedata.category(chr(c))[0] for c in beyond], "U1")
    letter = _letter_table()[np.minimum(flat, 2**BITS - 1)]
    if len(beyond):
        letter |= np.isin(flat, beyond[kinds == "L"])
    return letter, np.isin(flat, beyond[(kinds != "L") & (kinds != "M")])


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    return np.array([unicodedata.category(chr(i))[0] == "L" for i in range(2**BITS - 1)] + [False])


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter or gap: its text and the key of it and the three before; then whether a text has letters.

    Letters count in lower case, and all between two words is one space. Very long texts are read in pieces.
    """
    parts = [(i, text[a:a + PIECE].lower()) for i, text in enumerate(texts) for a in range(0, len(text), PIECE)]
    start = "\0" * (ORDER - 1)
    flat = np.frombuffer("".join(start + part for _, part in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(part) + ORDER - 1 for _, part in parts], np.int64)
    doc = np.repeat(np.array([i for i, _ in parts], np.int64), sizes)
    letter, other = _is_letter(flat)
    has_letter = np.bincount(doc[letter], minlength=len(texts)) > 0
    code = np.where(other, np.uint64(SPACE), _letters()[np.minimum(flat, 2**BITS - 1)])
    begins = (np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER - 1)
    code[begins.ravel()] = 0
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != SPACE) | (code[:-1] != SPACE)
    code, doc = code[keep], doc[keep]
    key = code.copy()
    for back in range(1, ORDER):
        key[back:] |= code[:-back] << np.uint64(BITS * back)
    real = code > 0
    return doc[real], key[real], has_letter


def _low(keys: np.ndarray, n: int) -> np.ndarray:
    return keys & np.uint64(2 ** (BITS * n) - 1)


@dataclass
class Table:
    """Values of each language by sorted keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, found: list[tuple[np.ndarray, np.ndarray]], other: float) -> Table:
        keys = np.unique(np.concatenate([k for k, _ in found]))
        values = np.full((len(keys) + 1, len(found)), other)  # the last row is for keys that aren't there
        for language, (k, v) in enumerate(found):
            values[np.searchsorted(keys, k), language] = v
        return cls(keys, values)

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return self.values[np.where(self.keys[at] == keys, at, len(self.keys))]


@dataclass
class Model:
    """Of each order the discounted probabilities and, by the letters before, the weight of the next lower order."""

    languages: list[str]
    seen: list[Table]
    weight: list[Table]
    limits: np.ndarray | None = None

    @classmethod
    def of(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
        """From each language's distinct keys of four letters and their counts."""
        seen, weight = [], []
        for order in range(1, ORDER + 1):
            at_order, before = [], []
            for keys, n in counts.values():
                if order < ORDER:  # in how many different places, by the letter before, is it found?
                    keys, n = np.unique(_low(np.unique(_low(keys, order + 1)), order), return_counts=True)
                past = keys >> np.uint64(BITS)
                pasts, of = np.unique(past, return_inverse=True)
                total = np.bincount(of, n)
                at_order.append((keys, (n - DISCOUNT) / total[of]))
                before.append((pasts, DISCOUNT * np.bincount(of) / total))
            seen.append(Table.of(at_order, 0.0))
            weight.append(Table.of(before, 1.0))
        return cls(list(counts), seen, weight)

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        p = np.full((len(keys), len(self.languages)), 2.0**-BITS)
        for order, (seen, weight) in enumerate(zip(self.seen, self.weight), 1):
            now = _low(keys, order)
            p = seen.find(now) + weight.find(now >> np.uint64(BITS)) * p
        return np.log2(p)

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text in each language, and whether the text has letters."""
        doc, key, has_letter = grams(texts)
        of, distinct = pd.factorize(key)
        values = self.log_probabilities(distinct)
        n = np.maximum(np.bincount(doc, minlength=len(texts)), 1)
        return np.stack([-np.bincount(doc, v[of], len(texts)) / n for v in values.T.copy()], axis=1), has_letter


def train(docs: DataFrame, lang: str = "lang", text: str = "text", doc_id: str = "doc_id", rows: int = 1000) -> Model:
    """Learn from about ``rows`` documents of each language. Those of over a million characters aren't taken."""
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & (F.length(text) <= PIECE))
    some = sample_of_each(known, lang, rows, doc_id).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces_of(whole, 2_000_000)):
            names = batch.column("lang").to_pylist()
            texts = batch.column("text").to_pylist()
            for name in set(names):
                _, key, _ = grams([t for t, own in zip(texts, names) if own == name])
                keys, n = np.unique(key, return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [name] * len(keys), "key": keys.view(np.int64), "n": n})

    found = some.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(
        F.sum("n").alias("n")).toPandas()
    counts = {name: (g.key.to_numpy().view(np.uint64), g.n.to_numpy()) for name, g in found.groupby("lang")}
    if not counts:
        return Model([], [], [])
    model = Model.of(counts)
    usual = identify(some.withColumn("known", F.col("lang")), model).where("known = lang_pred").groupBy("known").agg(
        F.avg("cross_entropy"), F.coalesce(F.stddev("cross_entropy"), F.lit(0.0)))
    limits = {name: mean + 6 * spread + 0.1 for name, mean, spread in usual.collect()}
    model.limits = np.array([limits.get(name, np.inf) for name in model.languages])
    return model


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without the text, with the language of each whole text.

    ``lang_pred`` is ``und`` if the text is null or has no letter, or if the model knows no language; ``score`` is
    the language's share in the evidence of about twenty letters, 0 for ``und``; ``cross_entropy`` is in bits per
    letter; ``rejected`` marks texts beyond six standard deviations of the language's training texts, and ``und``.
    Columns of these names are replaced. Of equally likely languages the first in the alphabet is taken.
    """
    rows = with_doc(docs, text, MADE)
    names = np.array([*model.languages, UNKNOWN], object)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces_of(whole, 2_000_000)):
            best, bits, share = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            if model.languages:
                entropy, has_letter = model.cross_entropy(batch.column("text").to_pylist())
                lowest = entropy.min(axis=1)
                best = np.where(has_letter, entropy.argmin(axis=1), best)
                bits = np.where(has_letter, lowest, 0)
                share = np.where(has_letter, 1 / np.exp2(-20 * (entropy - lowest[:, None])).sum(axis=1), 0)
            limits = np.append(model.limits if model.limits is not None else np.full(len(names) - 1, np.inf), -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(names[best], pa.string()), pa.array(share),
                                              pa.array(bits), pa.array(bits > limits[best])], ["doc", *MADE])

    out = rows.mapInArrow(read, f"{kinds(rows.select('doc'))}, lang_pred string, score double, cross_entropy double, "
                                "rejected boolean")
    return out.select(*doc_columns(docs, text, *MADE), *MADE)


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, by a checksum of their ids, is held out from training."""
    checksum = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = identify(docs.select("doc_id", "text"), train(docs.where(checksum != 0)))
    return out.withColumn("held_out", F.coalesce(checksum == 0, F.lit(True)))
