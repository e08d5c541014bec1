"""From raw documents to token ids, in five stages.

Each stage takes what the one before has kept, as a written table, and decides
on all of it: toxic documents go, one document of each class of near duplicates
stays, passages seen before are cut out, documents with benchmark passages go,
and the rest is encoded. :func:`run` writes the tables between the stages to the
folder named in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import byte_bpe, decontamination, near_duplicates, substring_dedup, toxicity
from eventlens.llm.blocks import saved


KEYS = ("doc_id", "text")


def _aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all other columns in one, so that no operator replaces one of them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in KEYS]
    return docs.select(*KEYS, F.struct(*others or [F.lit(0).alias("none")]).alias("others"))


def _back(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that :func:`_aside` put away."""
    return rows.select(*[F.col(c) if c in KEYS else F.col(f"others.`{c}`").alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents, as learnt from the labelled ones among them.

    Null and empty texts count as texts without toxic words. Equal texts stay or go together.
    """
    docs, columns = _aside(docs), docs.columns
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _back(toxicity.score_toxicity(docs, model).where("predicted = 0"), columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each class of near duplicates.

    Null and empty texts are one class, of which one row stays. Of rows that repeat an id and a text, one stays.
    """
    return _back(near_duplicates.first_of_each(_aside(docs)), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes.

    Null and empty texts stay as they are. A column ``n_chars`` gets the new length.
    """
    left = substring_dedup.remove_repeats(_aside(docs)).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    left = _back(left, docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark. Null and empty texts hold none."""
    found = decontamination.contamination(_aside(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _back(found.where(~F.col("contaminated")), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text: ``ids`` and ``n_tokens``, which replace columns of these names.

    Null and empty texts have no tokens.
    """
    encoded = byte_bpe.encode(docs, byte_bpe.rank_lines(spark))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
