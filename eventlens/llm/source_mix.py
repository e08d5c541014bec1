"""Mixing sources to target weights, counted in words.

Every source gets a target: its weighted share of the mix, though never more
than a few times its own size. Whole epochs of the source come first; what is
then left of the target is drawn by weighted sampling without replacement
(Efraimidis and Spirakis): each document gets an exponential key divided by
its quality weight, and documents are taken by ascending key until the words
are used up. The keys come from a hash, so a rerun draws the same documents.

A source may hold most of the corpus, so it is never sorted in one task. The
documents are sorted by source and key over all partitions, the sizes of the
partitions are summed up, and a running sum inside each partition does the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.blocks import saved

SHARE, WEIGHTS, MOST_EPOCHS = 1.5, (5, 2, 1), 2
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}
MADE = ("source_size", "target", "epochs", "drawn", "taken")


def count_words(text: Column) -> Column:
    """Runs of anything but white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, weights: Sequence[float] = WEIGHTS,
                   most: float = MOST_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row for each source.

    Sources weigh ``weights`` in turn, in the order of their names, null last, and split ``share`` times all sizes.
    None gets more than ``most`` times its size; what it would get beyond that is split among the others, by weight.
    In the end all targets below that bound are one *level* times the weight. With the sources sorted by the level at
    which they reach their bound, each place gives the level if all before it are full; the highest of these holds.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(0, Window.unboundedFollowing)
    left = F.col("words") * F.lit(float(share)) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    return (sizes.withColumn("weight", turn).withColumn("full", full).withColumn("full_at", F.col("full") / F.col("weight"))
            .withColumn("words", F.sum("source_size").over(everything))
            .withColumn("level", left / F.sum("weight").over(onward))
            .withColumn("target", F.least("full", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def sampling_key(weight: Column, *identity: str | Column) -> Column:
    """An exponential variable for each row, divided by its weight, from a hash of ``identity``."""
    chance = (F.pmod(F.xxhash64(*identity), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    usable = F.coalesce(weight.cast("double"), F.lit(1.0))
    return F.when((usable > 0) & ~F.isnan(usable), -F.log(chance) / usable).otherwise(F.lit(float("inf")))


def mix_sources(docs: DataFrame, share: float = SHARE, weights: Sequence[float] = WEIGHTS, most: float = MOST_EPOCHS,
                doc_id: str = "doc_id", source: str = "source", size: str = "size", weight: str = "weight",
                seed: int = 0) -> DataFrame:
    """``docs`` with the number of words that the mix takes from each.

    ``docs`` holds no texts but their ``size`` in words (null: 0) and a quality ``weight`` (null counts as 1; a document
    whose weight is not above 0 is drawn last). Adds ``source_size`` and ``target`` of the document's source; ``epochs``,
    the whole times that all of the source is taken; ``drawn``, the words taken beyond that; and ``taken``, all words.
    The last document drawn gives only its first words, so each source meets its target to the word. Columns of these
    names are replaced. Rows with a null source are a source of their own. Repeated rows count each on its own.
    """
    rows = docs.drop(*MADE)
    kept = [F.col(f"`{c}`") for c in rows.columns]
    held = saved(rows.select(F.struct(*kept).alias("doc"), F.col(source).alias("source"),
                             F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                             sampling_key(F.col(weight), F.lit(seed), F.col(doc_id), F.col(size)).alias("key"),
                             F.xxhash64(doc_id, size).alias("tie")), "mix-sizes")
    ordered = saved(held.repartitionByRange(F.asc_nulls_last("source"), "key", "tie")
                    .withColumn("part", F.spark_partition_id()), "mix-order")

    parts = ordered.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), share, weights, most)
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    budgets = targets.withColumn("epochs", epochs).withColumn("rest", words - F.col("epochs") * F.col("source_size"))
    known = parts.alias("p").join(budgets.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source"))).select(
        F.col("p.source").alias("of"), F.col("p.part").alias("in_part"), "before", "source_size", "target", "epochs", "rest")

    inside = Window.partitionBy("source", "part").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    met = placed.join(known, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
    drawn = F.greatest(F.least("size", F.col("rest") - F.col("before") - F.col("inside")), F.lit(0)).cast("long")
    return met.select(*[F.col(f"doc.`{c}`") for c in rows.columns], "source_size", "target", "epochs",
                      drawn.alias("drawn"), (F.col("epochs") * F.col("size") + drawn).alias("taken"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each; labelled good ones are drawn sooner, poor ones later."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", count_words(F.col("text")).alias("size"))
    quality = F.create_map(*[F.lit(x) for pair in QUALITY_WEIGHTS.items() for x in pair])
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(
        F.max(quality[F.col("quality").cast("int")]).alias("weight"))
    mixed = mix_sources(docs.join(labels, "doc_id", "left"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "epochs", "source", "weight")
