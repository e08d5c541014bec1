"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_of_each(rows: DataFrame, label: str, most: int, row_id: str = "doc_id") -> DataFrame:
    """About ``most`` rows of each value of ``label`` (all, if fewer), chosen by a hash of their ids."""
    share = F.pmod(F.xxhash64(F.col(row_id)), F.lit(1_000_003)) / 1_000_003.0
    picked = F.lit(False)
    for value, size in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect():
        picked = picked | ((F.col(label) == value) & (share < min(1.0, most / size)))
    return rows.where(picked)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with their ``label``: about ``most`` documents of each value.

    ``labels`` holds ids and labels; rows without either take no part, and of several labels for an id the highest
    counts. The picked labels are few by construction, so they are broadcast to the documents.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(
        F.max(label).alias(label))
    return docs.drop(label).join(F.broadcast(sample_of_each(known, label, most, doc_id)), doc_id)
