"""Benchmark passages in training texts, found with a positional inverted index.

The rarest term of every ten-word window of the benchmark is looked up. The
index stores the postings of these terms: document, position and the nearest
words on both sides, which are the offset-adjusted entries of the other terms'
lists at that place. Meeting a posting with the benchmark items that use its
term gives the exact phrases around it and, where most words of the item are
near in any order, proximity matches. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.blocks import saved

WINDOW_WORDS = 10
# Everything in ASCII but letters and digits separates words.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Terms are sent to every task up to this number; beyond it the join shuffles.
MOST_BROADCAST = 1_000_000
MADE = ("n_words", "n_hit", "n_near", "n_items", "items_sha256", "contaminated")


def split_words(text: Column) -> Column:
    """The words in their own case; the first and the last may be empty."""
    return F.split(F.coalesce(text, F.lit("")), BREAK)


def count_words(words: Column) -> Column:
    empty = F.when(F.element_at(words, 1) == "", 1).otherwise(0)
    last = F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)
    return (F.size(words) - empty - last).cast("long")


def _common(a: Column, b: Column) -> Column:
    """How many words two lists share from their beginning on."""
    stop = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(stop == 0, F.greatest(F.size(a), F.size(b))).otherwise(stop - 1).cast("int")


def _near(words: Column, at: Column, width: int) -> list[Column]:
    """Up to ``width - 1`` words before position ``at``, the nearest first, and as many after it."""
    first = F.greatest(at - (width - 1), F.lit(0))
    return [F.reverse(F.slice(words, first + 1, at - first)).alias("before"),
            F.slice(words, at + 2, F.lit(width - 1)).alias("after")]


def _meet(words: DataFrame, terms: DataFrame, n_terms: int) -> DataFrame:
    return words.join(F.broadcast(terms) if n_terms <= MOST_BROADCAST else terms, "term")


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  width: int = WINDOW_WORDS, near: float = 0.8) -> DataFrame:
    """``doc, begin, end, item_id, exact``: the words of ``docs`` that stand in a benchmark window.

    ``docs`` has a column ``doc`` that tells its texts apart. A window is ``width`` consecutive words of an item, or
    the whole of a shorter one. Rows with ``exact`` false are proximity matches: a share ``near`` of a window's number
    of words stands near its rarest one, though not as a phrase. Items without an id or words give none.
    """
    items = benchmark.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).alias("item_id"),
        F.filter(split_words(F.translate(text, UPPER, LOWER)), lambda w: w != "").alias("item")).where("size(item) > 0")
    items = saved(items.dropDuplicates(), "benchmark-items")
    used = items.select("item_id", "item", F.posexplode("item").alias("j", "word")).withColumn("term", F.lower("word"))
    terms = used.select("term").distinct()
    n_terms = terms.count()
    found = docs.select(F.explode(split_words(F.col(text))).alias("word")).select(F.lower("word").alias("term"))
    counts = _meet(found, terms, n_terms).groupBy("term").agg(F.count("*").alias("n"))
    last = F.greatest(F.size("item") - width, F.lit(0))
    rarest = used.join(counts, "term", "left").select(
        "item_id", "item", F.explode(F.sequence(F.greatest(F.col("j") - (width - 1), F.lit(0)), F.least("j", last))).alias("k"),
        F.struct(F.coalesce("n", F.lit(0)).alias("n"), "j", "term", "word").alias("rare"))
    rarest = rarest.groupBy("item_id", "item", "k").agg(F.min("rare").alias("rare")).where("rare.n > 0")
    seeds = saved(rarest.select("item_id", "item", "rare.j", "rare.term", "rare.word").distinct().select(
        "term", "word", "item_id", F.least(F.size("item"), F.lit(width)).alias("least"), *_near(F.col("item"), F.col("j"), width)),
        "benchmark-terms")
    chosen = seeds.select("term").distinct()

    placed = docs.select("doc", split_words(F.col(text)).alias("words"))
    placed = placed.select("doc", "words", F.posexplode("words").alias("at", "word"))
    plain = [F.transform(c, lambda w: F.translate(w, UPPER, LOWER)) for c in _near(F.col("words"), F.col("at"), width)]
    postings = saved(_meet(placed.withColumn("term", F.lower("word")), chosen, n_terms).select(
        "term", "doc", "at", F.translate("word", UPPER, LOWER).alias("word"), plain[0].alias("doc_before"),
        plain[1].alias("doc_after")), "postings")
    met = postings.join(seeds, ["term", "word"]).withColumns({"left": _common(F.col("doc_before"), F.col("before")),
                           "right": _common(F.col("doc_after"), F.col("after"))})
    exact = F.col("left") + F.col("right") + 1 >= F.col("least")
    close = F.size(F.array_intersect(F.concat("doc_before", "doc_after"), F.concat("before", "after"))) + 1
    return met.where(exact | (close >= F.ceil(F.col("least") * near))).select(
        "doc", (F.col("at") - F.col("left")).alias("begin"), (F.col("at") + F.col("right") + 1).alias("end"), "item_id",
        exact.alias("exact"))


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the extent of benchmark passages in each text.

    Adds ``n_words``; ``n_hit``, the words inside an exact window; ``n_near``, the number of proximity matches;
    ``n_items``, the items with exact windows; ``items_sha256`` of their ids, sorted as text and comma-joined; and
    ``contaminated``, whether ``n_hit`` is above 0. Columns of these names are replaced. A null text has no words.
    Equal texts get equal results, however many rows or ids they have; without a benchmark no text has hits.
    """
    key = F.struct(F.xxhash64(F.coalesce(text, F.lit(""))), F.crc32(F.coalesce(text, F.lit("")).cast("binary")))
    keyed = docs.drop(*MADE)
    found = find_passages(docs.select(key.alias("doc"), text), benchmark, text, item_id, width).distinct()
    before = Window.partitionBy("doc").orderBy("exact", "begin", "end", "item_id").rowsBetween(
        Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(F.when(F.col("exact"), F.col("end"))).over(before), F.lit(0))
    new = F.when(F.col("exact"), F.greatest(F.col("end") - F.greatest("begin", reached), F.lit(0)))
    ids = F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))
    hits = saved(found.withColumn("new", new).groupBy("doc").agg(
        F.sum("new").alias("n_hit"), F.count_if(~F.col("exact")).alias("n_near"), F.sort_array(ids).alias("ids")),
        "benchmark-hits")
    out = keyed.withColumns({"__doc": key, "__words": count_words(split_words(F.col(text)))}).join(
        hits.select(F.col("doc").alias("__doc"), F.struct("n_hit", "n_near", "ids").alias("__hits")), "__doc", "left")
    n_hit = F.coalesce("__hits.n_hit", F.lit(0)).cast("long")
    ids = F.coalesce("__hits.ids", F.array().cast("array<string>"))
    return out.select(*[f"`{c}`" for c in keyed.columns], F.col("__words").alias("n_words"), n_hit.alias("n_hit"),
                      F.coalesce("__hits.n_near", F.lit(0)).cast("long").alias("n_near"),
                      F.size(ids).cast("long").alias("n_items"),
                      F.sha2(F.concat_ws(",", ids).cast("binary"), 256).alias("items_sha256"),
                      (n_hit > 0).alias("contaminated"))


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("text")
