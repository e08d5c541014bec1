"""Text quality on a graded scale, by ordinal regression.

One set of weights over hashed word features orders all texts; thresholds
between neighbouring grades cut this order (a cumulative-link model). This
gives the expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.blocks import doc_columns, kinds, pieces_of, with_doc
from eventlens.llm.samples import labelled_sample

FEATURES = 4096
MADE = ("expected_grade", "tail", "selected")


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value: the root of the share of the text's words with that feature.

    A word's feature is a hash of its last three bytes, or 0 if it repeats the word before it.
    """
    known: defaultdict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    words = [np.fromiter(map(known.__getitem__, t.encode("utf-8", "replace").split()), np.int64) for t in texts]
    hashed = np.fromiter((1 + zlib.crc32(w[-3:]) % (FEATURES - 1) for w in known), np.int64, len(known))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.concatenate([np.zeros(0, np.int64), *words])
    text = np.repeat(np.arange(len(texts)), sizes)
    feature = hashed[flat] if len(flat) else flat
    again = np.flatnonzero((flat[1:] == flat[:-1]) & (text[1:] == text[:-1])) + 1
    feature[again] = 0
    found, n = np.unique(text * FEATURES + feature, return_counts=True)
    text, feature = found // FEATURES, found % FEATURES
    return text, feature, np.sqrt(n / sizes[text])


@dataclass
class Model:
    """Weights of the features, and for each grade but the lowest the threshold to reach it."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def reach(self, texts: list[str]) -> np.ndarray:
        """Each text's probabilities of reaching each grade but the lowest."""
        text, feature, value = features(texts)
        order = np.bincount(text, self.weights[feature] * value, len(texts))
        return 1 / (1 + np.exp(-np.clip(order[:, None] - self.thresholds, -30, 30)))


def fit(x: np.ndarray, grade: np.ndarray, rounds: int = 150, rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Maximum likelihood by gradient steps; gaps between thresholds stay positive."""
    grades = np.unique(grade)
    y, k = np.searchsorted(grades, grade), len(grades) - 1
    if k < 1:
        return Model(np.zeros(FEATURES), np.zeros(0), grades)
    point = np.zeros(FEATURES + k)  # weights, the first threshold, then logs of the gaps
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, rounds + 1):
        gaps = np.exp(point[FEATURES + 1:])
        cuts = point[FEATURES] + np.concatenate([[0], np.cumsum(gaps)])
        reach = 1 / (1 + np.exp(-np.clip((x @ point[:FEATURES].astype(x.dtype))[:, None] - cuts, -30, 30)))
        edge = np.hstack([np.ones((len(x), 1)), reach, np.zeros((len(x), 1))])
        rows = np.arange(len(x))
        share = np.maximum(edge[rows, y] - edge[rows, y + 1], 1e-9)
        slope = edge * (1 - edge) / share[:, None]
        by_cut = np.zeros_like(edge)
        by_cut[rows, y] -= slope[rows, y]
        by_cut[rows, y + 1] += slope[rows, y + 1]
        by_cut = by_cut[:, 1:-1]
        cut = by_cut.mean(axis=0)
        up = np.concatenate([x.T @ -by_cut.sum(axis=1).astype(x.dtype) / len(x) - decay * point[:FEATURES], [cut.sum()],
                             np.cumsum(cut[::-1])[::-1][1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up**2
        point += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(point[:FEATURES], point[FEATURES] + np.concatenate([[0], np.cumsum(np.exp(point[FEATURES + 1:]))]), grades)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", grade: str = "grade",
          rows: int = 1000) -> Model:
    """Fit to the features of about ``rows`` labelled texts of each grade (see :func:`labelled_sample`)."""
    some = labelled_sample(docs.select(doc_id, F.coalesce(text, F.lit("")).alias("text")), labels, grade, rows, doc_id)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, feature, value = features(batch.column("text").to_pylist())
            ends = np.searchsorted(of, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column("grade"), pa.ListArray.from_arrays(ends.astype(np.int32), feature),
                pa.ListArray.from_arrays(ends.astype(np.int32), value)], ["grade", "feature", "value"])

    found = some.select(F.col(grade).cast("double").alias("grade"), "text").mapInArrow(
        read, "grade double, feature array<long>, value array<double>").toArrow()
    x = np.zeros((found.num_rows, FEATURES), np.float32)
    for row, feature, value in zip(x, found["feature"], found["value"]):
        row[feature.values.to_numpy()] = value.values.to_numpy()
    return fit(x, found["grade"].to_numpy())


def grade_texts(docs: DataFrame, model: Model, wanted: float, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` without the text, with ``expected_grade``, ``tail`` (the probability of reaching grade ``wanted``) and
    ``selected`` (``tail`` is at least ``least``).

    Null counts as empty; an empty text has no features and gets the grade of the thresholds alone. Columns of these
    names are replaced. A model of a single grade gives that grade, with a tail of 0 or 1.
    """
    rows = with_doc(docs, text, MADE)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces_of(whole)):
            reach = np.hstack([np.ones((batch.num_rows, 1)), model.reach(batch.column("text").to_pylist()),
                               np.zeros((batch.num_rows, 1))])
            grades = np.append(model.grades, 0.0) if len(model.grades) else np.zeros(1)
            expected = (reach[:, :-1] - reach[:, 1:]) @ (model.grades if len(model.grades) else grades)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(expected),
                                              pa.array(reach[:, np.searchsorted(model.grades, wanted)])],
                                             ["doc", *MADE[:2]])

    out = rows.mapInArrow(read, f"{kinds(rows.select('doc'))}, expected_grade double, tail double")
    return out.select(*doc_columns(docs, text, *MADE), *MADE[:2], (F.col("tail") >= least).alias("selected"))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade: 0 for poor text, 1 for good but toxic text, 2 for good text.

    A fifth of the documents, by a checksum of their ids, is held out from training.
    """
    checksum = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(checksum != 0)
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    out = grade_texts(docs, train(docs, labels.select("doc_id", grade.alias("grade"))), wanted=1)
    return out.withColumn("held_out", F.coalesce(checksum == 0, F.lit(True)))
