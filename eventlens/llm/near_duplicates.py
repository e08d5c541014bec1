"""Near-duplicate documents by order MinHash, verified by alignment.

Equal texts are joined first, so a text takes part once, however often it is
copied. The five-word shingles of a text, numbered by their occurrence, are
hashed several times. Each time the lowest two are kept *in text order*, which
makes equal sketches likely for texts that few edits turn into one another.

Within a group of equal sketches each text is compared with one hub only: first
with the hub that most of its groups name, then with those of its other hubs
that are not yet known to be in its class. So a large class costs about one
comparison for each text. A text unlike its hub may share just a passage with
it, as thousands of other strangers do. It is sketched anew without the shingles
that it shares with the hub, and groups form again among such texts: strangers
part there, while true copies meet by what else they have in common. A text is
always one row, so the work of each step grows in proportion to the texts,
whatever they share. An alignment in a band around the diagonal confirms each
pair, however long. Classes are the connected components.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.blocks import name_blocks, pack, packed, parts, pieces_of, saved, saved_by, unpack, unpacked, with_doc
from eventlens.operators.windows import floor_div

SHINGLE, SKETCHES, SIMILAR = 5, 32, 0.8
# So many sketches of what a text has left without its hub's shingles hold one shingle. Little may be left of a copy.
SINGLE = 12
# A text this close to its hub has no neighbours worth a search of its own.
CLOSE = 0.9
# A worker keeps the most memory that it ever used, so texts are sketched and compared a few at a time.
BYTES_AT_ONCE, WORDS_AT_ONCE = 2_000_000, 250_000
ROWS = 4096
ODD = np.uint64(0x9E3779B97F4A7C15)
TOP = np.uint64(2**64 - 1)
MADE = ("class_id", "class_size", "first_of_class")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


def word_codes(texts: list[str]) -> list[np.ndarray]:
    """Each text's lower-case words as 16-bit codes."""
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__
    places = [np.fromiter(map(known.__getitem__, text.lower().split()), np.int64) for text in texts]
    codes = np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) >> 48 for w in known), np.uint16, len(known))
    return [codes[p] for p in places]


def shingles(codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed shingles of all texts in a row, each with its occurrence number, and the text that each belongs to.

    A text of fewer words than a shingle has is one shingle.
    """
    sizes = np.fromiter(map(len, codes), np.int64, len(codes))
    words = _mixed(np.concatenate([np.zeros(0, np.uint16), *codes]).astype(np.uint64) * ODD + np.uint64(1))
    text = np.repeat(np.arange(len(codes)), sizes)
    left = np.cumsum(sizes)[text] - np.arange(len(words))  # words from here to the text's end
    keys = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        inside = np.flatnonzero(left > k)
        keys[inside] = keys[inside] * ODD + words[inside + k]
    whole = (left >= SHINGLE) | (left == sizes[text])
    keys, text = keys[whole], text[whole]
    keys ^= _mixed(text.astype(np.uint64))  # for the numbering only: apart by text
    order = np.argsort(keys, kind="stable")
    run = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    number = np.empty(len(keys), np.uint64)
    number[order] = np.arange(len(keys)) - np.repeat(run, np.diff(np.append(run, len(keys))))
    return _mixed((keys ^ _mixed(text.astype(np.uint64))) + number * np.uint64(0xD6E8FEB86659FD93)), text


def sketch(keys: np.ndarray, text: np.ndarray, n: int, single: int = 0) -> np.ndarray:
    """The sketches of ``n`` texts, a row for each, from their :func:`shingles`; zeros for a text without any.

    The last ``single`` of them hold only the lowest shingle, so that texts meet more easily.
    """
    has, begin = np.unique(text, return_index=True)
    count = np.diff(np.append(begin, len(text)))
    out = np.zeros((n, SKETCHES), np.uint64)
    for k in range(SKETCHES if len(has) else 0):
        hashed = _mixed(keys + np.uint64((k + 1) * 0xA24BAED4963EE407 % 2**64))
        low = np.minimum.reduceat(hashed, begin)
        at = np.flatnonzero(hashed == np.repeat(low, count))
        first = at[np.searchsorted(at, begin)]
        if k >= SKETCHES - single:
            out[has, k] = _mixed(low * ODD + np.uint64(k))
            continue
        hashed[first] = TOP
        next_low = np.minimum.reduceat(hashed, begin)
        at = np.flatnonzero(hashed == np.repeat(next_low, count))
        second = at[np.searchsorted(at, begin)]
        a, b = np.where(first < second, low, next_low), np.where(first < second, next_low, low)
        out[has, k] = _mixed(a * ODD + b + np.uint64(k))
    return out


def sketch_apart(codes: list[np.ndarray], hubs: list[np.ndarray], names: np.ndarray, hub_of: np.ndarray,
                 left: list[np.ndarray | None]) -> list[tuple[np.ndarray | None, np.ndarray]]:
    """For each text, which of its shingles are left without those of its hub, and the sketches of these.

    ``left`` tells which shingles earlier hubs have left (``None``: all). If a text has nothing that its hub lacks, it
    keeps what it had, and its only sketch is the hub's name.
    """
    keys, text = shingles(codes)
    hub_keys, hub = shingles(hubs)
    apart = _mixed(names)
    own = ~np.isin(keys ^ apart[hub_of[text]], hub_keys ^ apart[hub])
    ends = np.searchsorted(text, np.arange(len(codes) + 1))
    for i, before in enumerate(left):
        if before is not None:
            own[ends[i]:ends[i + 1]] &= before
    sketches = sketch(keys[own], text[own], len(codes), SINGLE)
    return [(own[a:b], row) if own[a:b].any() else (before, names[h:h + 1])
            for a, b, row, before, h in zip(ends, ends[1:], sketches, left, hub_of)]


def edits(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Words to insert, delete or replace to turn ``a`` into ``b``, if at most ``most``.

    The table of distances is filled column by column for ``ROWS`` words of ``a`` at a time, whose steps up and down
    are the bits of two numbers. Of the table only the steps along the last row are kept, so memory grows with the
    texts and not with their product. Columns more than ``most`` away from the diagonal are left out.
    """
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return None
    columns, along = b.tolist(), [1] * m
    begin = corner = 0
    for top in range(0, n, ROWS):
        rows = a[top:top + ROWS].tolist()
        places: dict[int, int] = {}
        for i, word in enumerate(rows):
            places[word] = places.get(word, 0) | 1 << i
        left = max(0, top - most)
        corner += sum(along[begin:left]) + len(rows)  # the distance at the foot of the first column
        begin = left
        every, last = (1 << len(rows)) - 1, len(rows) - 1
        up, down = every, 0
        for j in range(begin, min(m, top + len(rows) + most)):
            same, step = places.get(columns[j], 0), along[j]
            straight = same | down
            if step < 0:
                same |= 1
            level = (((same & up) + up) ^ up) | same | down
            more, less = down | every & ~(level | up), up & level
            along[j] = (more >> last & 1) - (less >> last & 1)
            more, less = more << 1 | (step > 0), less << 1 | (step < 0)
            up, down = (less | ~(straight | more)) & every, more & straight & every
    found = corner + sum(along[begin:])
    return found if found <= most else None


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILAR) -> float:
    """One less the edits per word of the longer text; 0 if that is under ``least``."""
    n = max(len(a), len(b), 1)
    most = int((1 - least) * n + 1e-9)
    if abs(len(a) - len(b)) > most:
        return 0.0
    counts = np.bincount(a, minlength=2**16) - np.bincount(b, minlength=2**16)
    if max(counts[counts > 0].sum(), -counts[counts < 0].sum()) > most:  # no alignment has fewer edits than this
        return 0.0
    for _ in range(2):  # leave out the common beginning, then the common end
        same = a[:min(len(a), len(b))] == b[:min(len(a), len(b))]
        head = len(same) if same.all() else int(np.argmin(same))
        a, b = a[head:][::-1], b[head:][::-1]
    found = edits(a, b, most)
    return 0.0 if found is None else 1 - found / n


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in pieces_of(whole, BYTES_AT_ONCE)):
        codes = word_codes(batch.column("text").to_pylist())
        sketches = sketch(*shingles(codes), len(codes))
        ends = np.arange(len(codes) + 1, dtype=np.int32) * SKETCHES
        words = np.fromiter(map(len, codes), np.int32, len(codes))
        yield pa.RecordBatch.from_arrays(
            [batch.column("print"), packed(codes), pa.ListArray.from_arrays(ends, sketches.view(np.int64).ravel()),
             pa.array(words)], ["print", "codes", "sketches", "words"]).filter(pa.array(words > 0))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each text is like its hub, and if it is its first and not close, its sketches without the hub's shingles."""
    for whole in batches:
        size = np.cumsum(whole.column("words").to_numpy() + whole.column("hub_words").to_numpy().astype(np.int64))
        for rows in parts(np.unique(size // WORDS_AT_ONCE, return_index=True)[1], whole.num_rows):
            batch = whole.slice(rows.start, rows.stop - rows.start)
            names, first, hub_of = np.unique(batch.column("hub").to_numpy(), return_index=True, return_inverse=True)
            codes = unpacked(batch.column("codes"), np.uint16)
            hubs = unpacked(batch.column("hub_codes").take(pa.array(first)), np.uint16)
            alike = np.array([similarity(x, hubs[h]) for x, h in zip(codes, hub_of)])
            on = np.flatnonzero((alike < CLOSE) & batch.column("first").to_numpy(zero_copy_only=False))
            before = [None if x is None else unpack(x, np.bool_) for x in batch.column("left").take(pa.array(on)).to_pylist()]
            left, sketches = [None] * len(codes), [[]] * len(codes)
            for i, (own, found) in zip(on, sketch_apart([codes[i] for i in on], hubs, names.view(np.uint64), hub_of[on], before)):
                left[i], sketches[i] = None if own is None else pack(own), found.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("print", "hub", "words")), pa.array(alike >= SIMILAR), pa.array(alike >= CLOSE),
                 pa.array(left, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                ["print", "hub", "words", "alike", "close", "left", "sketches"])


def _meetings(texts: DataFrame) -> DataFrame:
    """``print, hub, first``: the hubs that each text meets, and whether it is the one that most of its groups name.

    A group holds texts of about one length with an equal sketch; its hub is the text with the lowest fingerprint. Of
    two overlapping rows of length bands, one holds any two texts that can be similar. Most sketches belong to one text
    only. They are moved once, to find that out, and no further.
    """
    band = F.log("words") / (-2 * math.log(SIMILAR))
    bands = F.array(F.floor(band) * 2, F.floor(band + 0.5) * 2 + 1)
    members = texts.select("print", "words", F.posexplode("sketches").alias("k", "sketch")).select(
        "print", "words", F.xxhash64("k", "sketch").alias("sketch"))
    alike, group = Window.partitionBy("sketch"), Window.partitionBy("sketch", "band")
    shared = members.withColumns({"low": F.min("print").over(alike), "high": F.max("print").over(alike)}).where("low < high")
    grouped = shared.select("print", "sketch", F.explode(bands).alias("band")).withColumn("hub", F.min("print").over(group))
    met = grouped.where("print != hub").groupBy("print", "hub").count()
    most = met.groupBy("print").agg(F.max(F.struct("count", "hub")).alias("most"), F.collect_list("hub").alias("hubs"))
    return most.select("print", F.explode("hubs").alias("hub"), F.col("most.hub").alias("most")).select(
        "print", "hub", (F.col("hub") == F.col("most")).alias("first"))


def similar_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``a, b``: pairs of text fingerprints found similar, enough of them to connect each class."""
    prints = docs.select(fingerprint(text).alias("print"), F.coalesce(text, F.lit("")).alias("text"))
    texts = saved_by(prints.mapInArrow(_read, "print long, codes binary, sketches array<long>, words int").dropDuplicates(
        ["print"]), "print", "sketches")
    codes = texts.select("print", "codes", "words")

    def compared(met: DataFrame, left: DataFrame) -> DataFrame:
        # Codes lie in buckets of ``print``, so only those of texts that meet are moved. They are dealt by another key than
        # the buckets', as Spark divides the many texts of one hub among tasks only if both sides of the join are moved.
        own = codes.join(met, "print", "left_semi")
        hubs = codes.toDF("hub", "hub_codes", "hub_words").join(met, "hub", "left_semi")
        dealt = F.xxhash64("hub")
        both = met.join(left, "print").join(own, "print").withColumn("dealt", dealt).join(
            hubs.withColumn("dealt", dealt), ["dealt", "hub"])
        return saved(both.select("print", "hub", "words", "hub_words", "first", "left", "codes", "hub_codes").mapInArrow(
            _compare, "print long, hub long, words int, alike boolean, close boolean, left binary, sketches array<long>"), "compared")

    def links(found: DataFrame) -> DataFrame:
        return found.where("alike").select(F.col("print").alias("a"), F.col("hub").alias("b"))

    # ``left`` stands for the shingles that a text has left without those of its hubs.
    active = texts.select("print", "words", F.lit(None).cast("binary").alias("left"), "sketches")
    met = saved(_meetings(active), "met")
    first = compared(met.where("first"), active.select("print", "left"))
    label = components(links(first))
    others = met.where("!first").join(label.toDF("print", "class"), "print", "left").join(
        label.toDF("hub", "hub_class"), "hub", "left").where(
        F.coalesce("class", "print") != F.coalesce("hub_class", "hub")).select("print", "hub", "first")
    rest = compared(saved(others, "met"), active.select("print", "left"))
    pairs = links(first).union(links(rest))
    columns = ["print", "words", "left", "sketches"]
    active = first.where("!close").join(rest.where("close").select("print").distinct(), "print", "left_anti").select(*columns)
    while True:
        active = saved(active, "left")
        met = saved(_meetings(active).where("first"), "met")
        if met.isEmpty():
            return pairs
        found = compared(met, active.select("print", "left"))
        pairs = pairs.union(links(found))
        # A text that nothing of its own is left of, for the second time, has met all it can.
        on = found.where("!close").join(active.where("size(sketches) = 1").select("print", F.lit(True).alias("covered")), "print", "left")
        on = on.where("size(sketches) > 1 or covered is null").select(*columns)
        # Those alone in their groups wait for texts that need more hubs to get there.
        active = on.union(active.join(found.select("print"), "print", "left_anti").select(*columns))


def fingerprint(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def components(edges: DataFrame) -> DataFrame:
    """``node, label``: for each node of the edges ``a, b`` the lowest node that it is connected with.

    Labels spread along the edges until none changes, with a written table after each step.
    """
    both = saved(edges.union(edges.select("b", "a")).toDF("node", "other"), "edges")
    labels = saved(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        offers = both.join(labels.withColumnRenamed("node", "other"), "other").select("node", "label", F.lit(0).alias("own"))
        own = labels.select("node", "label", F.lit(1).alias("own"))
        found = saved(offers.union(own).groupBy("node").agg(
            F.min("label").alias("label"), F.max(F.when(F.col("own") == 1, F.col("label"))).alias("before")), "labels")
        labels = found.select("node", "label")
        if found.where("label < before").isEmpty():
            return labels


def _labels(docs: DataFrame, text: str) -> DataFrame:
    """``print, label``: the class of each text that is not named after itself."""
    return components(similar_texts(docs, text)).where("label != node").toDF("print", "label")


def classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the class of near duplicates that each row belongs to.

    Adds ``class_id``, the lowest id in the class; ``class_size``, its rows; and ``first_of_class``, true for the row
    with that id. Columns of these names are replaced. Similar means at most one edit for five words. Null and empty
    texts are equal. Rows without an id are first only in a class that has no ids. Of rows that repeat the id and the
    class, all are first; :func:`first_of_each` keeps one of them.
    """
    docs = docs.drop(*MADE)
    labels = _labels(docs, text).toDF("__print", "__label")
    named = docs.withColumn("__print", fingerprint(text))
    label = F.coalesce("__label", "__print").alias("__class")
    sizes = named.select(F.col(doc_id).alias("id"), "__print").groupBy("id", "__print").count().join(
        labels, "__print", "left").groupBy("id", label).agg(F.sum("count").alias("n"))
    found = saved(sizes.groupBy("__class").agg(
        F.min(F.struct(F.col("id").isNull().alias("none"), "id")).alias("__first"), F.sum("n").alias("__size")), "classes")
    out = named.join(labels, "__print", "left").withColumn("__class", label).join(found, "__class")
    return out.select(*[f"`{c}`" for c in docs.columns], F.col("__first.id").alias("class_id"),
                      F.col("__size").alias("class_size"),
                      F.col(doc_id).eqNullSafe(F.col("__first.id")).alias("first_of_class"))


def first_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of each class of near duplicates: that with the lowest id (see :func:`classes`).

    The texts stay where they are. Only each row's id, fingerprint and place are moved to choose among them, and a
    block of rows gets back one bit for each of its rows.
    """
    labels = _labels(docs.drop(*MADE), text)
    rows = name_blocks(with_doc(docs, text, MADE, none=F.col(text).isNull()))
    places = saved(rows.select("block", "row", F.col(f"doc.`{doc_id}`").alias("id"), fingerprint("text").alias("print")), "places")
    named = places.join(labels, "print", "left").withColumn("class", F.coalesce("label", "print"))
    firsts = named.groupBy("class").agg(F.min(F.struct(F.col("id").isNull(), "id", "block", "row")).alias("first"))
    # Rows that go count as zeros, so that a row without any bit must be new.
    bits = firsts.select("first.block", "first.row", F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("first.row") % 64).cast("int"))
                         .alias("bit")).union(places.select("block", "row", F.lit(0)))
    stay = saved(bits.groupBy("block", floor_div(F.col("row"), 64).alias("word")).agg(F.bit_or("bit").alias("stay")), "stay")
    changed = F.raise_error(F.lit("the documents changed between two reads; write them to a table first")).cast("long")
    found = rows.withColumn("word", floor_div(F.col("row"), 64)).join(stay, ["block", "word"], "left").where(
        F.getbit(F.coalesce("stay", changed), (F.col("row") % 64).cast("int")) == 1)
    return found.select(*[F.when(~F.col("none"), F.col("text")).alias(c) if c == text else F.col(f"doc.`{c}`")
                          for c in docs.columns if c not in MADE])


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return classes(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text")
