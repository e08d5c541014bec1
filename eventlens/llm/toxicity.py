"""Toxic text by compression distance.

Two zstandard dictionaries are made from a bounded sample of labelled texts:
one of ordinary words, one of words that are much likelier in toxic texts than in
ordinary ones. Each word of a text is a window. It is followed by its mirror
image, so that even a short word is long enough to be found in a dictionary as
a whole. The share of bytes that the toxic dictionary saves over the ordinary
one tells how toxic the window is. A text's three clearest windows and its
length give its score, calibrated on the sample.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.blocks import doc_columns, kinds, pieces_of, with_doc
from eventlens.llm.samples import labelled_sample

MARKS = ".,;:!?#$%&*|()\"'"
MOST_WORDS = 500
LIKELIER, LEAST_SHARE = 50, 0.02
MADE = ("score", "predicted")


def window(word: str) -> bytes:
    return f" {word} {word[::-1]} ".encode("utf-8", "replace")


def words_of(text: str) -> list[str]:
    """Lower-case words without outer punctuation."""
    return [word.strip(MARKS) for word in text.lower().split()]


class Distance:
    """Compares how well words compress with the dictionaries of ordinary and of toxic words."""

    def __init__(self, ordinary: list[str], toxic: list[str]):
        plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        settings = zstandard.ZstdCompressionParameters.from_level(3, source_size=100, min_match=5, **plain)
        self.sizes = []
        for words in (ordinary, toxic):
            content = zstandard.ZstdCompressionDict(b"".join(map(window, words)) or bytes(8),
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            self.sizes.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress)

    def gain(self, word: str) -> float:
        """The share of the word's window that the toxic dictionary saves over the ordinary one."""
        text = window(word.strip(MARKS))
        return (len(self.sizes[0](text)) - len(self.sizes[1](text))) / len(text)

    def features(self, texts: list[str]) -> np.ndarray:
        """For each text: one, the gains of its three clearest windows (none below zero), the log of its length.

        Words that several of the texts share are compressed once.
        """
        known: dict[str, float] = {}
        out = np.zeros((len(texts), 5))
        for row, text in zip(out, texts):
            words = text.lower().split()
            for word in set(words).difference(known):
                known[word] = self.gain(word)
            gains = np.fromiter(map(known.__getitem__, words), float, len(words))
            top = np.sort(np.partition(gains, len(gains) - 3)[-3:] if len(gains) > 3 else gains)[::-1]
            row[0], row[1:1 + len(top)], row[4] = 1, np.maximum(top, 0), np.log1p(len(words))
        return out


@dataclass
class Model:
    """The words of the two dictionaries, and the weights of a text's features in its score."""

    ordinary: list[str]
    toxic: list[str]
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def dictionary_words(toxic: list[str], ordinary: list[str]) -> tuple[list[str], list[str]]:
    """Ordinary words, and words that are much likelier in toxic texts than in ordinary ones.

    The latter stand in ``LEAST_SHARE`` of the toxic texts and in a share of them ``LIKELIER`` times that of the
    ordinary texts, both counted with half a text added. The ordinary dictionary takes the commonest other words and
    those that the toxic dictionary alone would compress well, so that parts of words don't count as toxic.
    """
    usual, bad = (Counter(w for text in texts for w in set(words_of(text)) if len(w) > 2) for texts in (ordinary, toxic))

    def ratio(word: str) -> float:
        return (bad[word] + 0.5) / (len(toxic) + 1) * (len(ordinary) + 1) / (usual[word] + 0.5)

    chosen = {w for w, n in bad.items() if n >= max(2, LEAST_SHARE * len(toxic)) and ratio(w) >= LIKELIER}
    found = sorted(chosen, key=lambda w: (-bad[w], w))
    common = [w for w, _ in usual.most_common(MOST_WORDS) if w not in chosen]
    distance, known = Distance(common, found), {*common, *found}
    alike = Counter({w: n for w, n in usual.items() if w not in known and distance.gain(w) > 0.1})
    return common + [w for w, _ in alike.most_common(4 * MOST_WORDS)], found


def fit(toxic: list[str], ordinary: list[str], toxic_share: float) -> Model:
    """Make the dictionaries, then weigh the features by logistic regression for ``toxic_share`` of toxic texts."""
    words = dictionary_words(toxic, ordinary)
    x = Distance(*words).features([*toxic, *ordinary])
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    # Each class counts by its share of all labelled texts.
    weigh = np.where(y == 1, toxic_share / max(len(toxic), 1), (1 - toxic_share) / max(len(ordinary), 1))
    # The first weight is left free, or the length would take its part and empty texts look toxic. The length's own weight
    # is held small unless many texts support it, so that it doesn't decide on texts longer than those of the sample.
    w, ease = np.zeros(5), np.diag([1e-6, 1e-3, 1e-3, 1e-3, 3e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (weigh * p * (1 - p))[:, None]).T @ x + ease, x.T @ (weigh * (y - p)) - ease @ w)
    return Model(*words, w)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
          rows: int = 2000) -> Model:
    """Fit to about ``rows`` labelled texts of each class (see :func:`labelled_sample`), the only ones that the
    driver reads. Texts of over 100,000 characters aren't taken for fitting."""
    some = labelled_sample(docs.select(doc_id, F.col(text).alias("text")).where(F.length(text) <= 100_000), labels,
                           label, rows, doc_id).select(label, "text").toPandas()
    share = labels.where(F.col(label).isNotNull()).agg(F.avg(label)).first()[0] or 0.0
    return fit(some.text[some[label] == 1].tolist(), some.text[some[label] == 0].tolist(), float(share))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic, and ``predicted``, 1 from ``threshold``.

    Null counts as empty; an empty text gets the score of a text without any toxic window. Columns of these names
    are replaced.
    """
    rows = with_doc(docs, text, MADE, plain=F.col(text))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = Distance(model.ordinary, model.toxic)
        for batch in (part for whole in batches for part in pieces_of(whole)):
            scores = model.score(distance.features(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("plain"), pa.array(scores),
                 pa.array((scores >= threshold).astype(np.int32))], ["doc", "plain", *MADE])

    out = rows.mapInArrow(read, f"{kinds(rows.select('doc', 'plain'))}, score double, predicted int")
    return out.select(*doc_columns(docs, text, *MADE), F.col("plain").alias(text), *MADE)


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them, by a checksum of their ids, is held out from training."""
    checksum = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(checksum != 2)
    out = score_toxicity(docs, train(docs, labels))
    return out.select("doc_id", F.coalesce(checksum == 2, F.lit(True)).alias("held_out"), "score", "predicted")
