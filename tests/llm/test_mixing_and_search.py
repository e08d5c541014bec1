"""Mixing, phrases and ranked search against brute force, on rows made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import lexical_search, phrases, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, n int, score string"


def texts(seed: int, n: int, words: int = 40) -> list[str]:
    """Invented sentences over few words, so that sequences repeat."""
    pick = random.Random(seed)
    names = [a + b for a in ("ka", "Lo", "mi", "nu") for b in ("t", "é", "r9", "ss", "x-y")]
    shared = "Once upon a time, there was one long and winding road to the sea"
    out = []
    for _ in range(n):
        body = [pick.choices(names, weights=range(1, 21))[0] + pick.choices(["", ",", ".", "\n", "\t"], [20, 1, 1, 1, 1])[0]
                for _ in range(pick.randint(0, words))]
        out.append(" ".join(body) + (f"! {shared}" if pick.random() < 0.3 else ""))
    return out


# With nulls, empty and long texts, repeated rows, repeated ids and columns with clashing names.
ROWS = [(i, t, ["aa", "bb", None][i % 3], ["s1", "s2", "s3", None, "é"][min(i % 7, 4)], 5, "x")
        for i, t in enumerate(texts(5, 240))]
ROWS += [(1, ROWS[1][1], "bb", "s2", 5, "x")] * 2 + [(500, None, "aa", "empty", 0, None), (501, "", None, "s1", 0, None),
         (502, " ".join(texts(6, 900)), "aa", "s1", 1, "y"), (503, " \n.,;\x1c", "und", "s1", 1, "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3, "doc_id").sortWithinPartitions("doc_id", "text")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _phrases(rows: list, least: int, most: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", _lower(row[1])):
            words = re.findall("[^ \t]+", piece)
            lang = row[2] or "und"
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        found = []
        for phrase, a in n.items():
            if len(phrase) == 1 or a < least:
                continue
            longer = [b for other, b in n.items() if len(phrase) == 2 and len(other) == 3 and b >= least
                      and phrase in (other[:2], other[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(1_000_000 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), n[phrase[:k]], n[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_equal_brute_force(docs, empty):
    found = phrases.collocations(docs, most=50)
    assert sorted(tuple(r)[:8] for r in found.collect()) == _phrases(ROWS, 10, 50)
    assert phrases.collocations(empty).count() == 0


def test_phrases_on_one_path_share_their_expression(docs):
    found = {(r.lang, r.phrase): r.expression for r in phrases.expressions(phrases.phrase_counts(docs)).collect()}
    assert found["aa", "was one long"] == "there was one long and winding road to the sea" == found["aa", "to the sea"]
    assert found["bb", "once upon a"] == "once upon a time"


def _targets(sizes: dict) -> dict:
    """Shares by weight, with the excess over twice a source's size given to the others until there is none."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-6:
        free = [s for s in names if target[s] < 2 * sizes[s]]
        part = left / sum(weight[s] for s in free)
        left = 0.0
        for s in free:
            target[s] += part * weight[s]
            left += max(0.0, target[s] - 2 * sizes[s])
            target[s] = min(target[s], 2.0 * sizes[s])
    return target


def test_sources_meet_their_targets(docs, empty):
    sized = docs.withColumn("size", source_mix.count_words(F.col("text"))).drop("text").withColumn(
        "weight", F.when(F.col("doc_id") % 3 == 0, 4.0).when(F.col("doc_id") == 7, -1.0)).withColumn("taken", F.lit("old"))
    mixed = source_mix.mix_sources(sized).collect()
    again = source_mix.mix_sources(sized.repartition(5)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again)) and len(mixed) == len(ROWS)
    sizes, taken = Counter(), Counter()
    for r in mixed:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"] and r.epochs * r["size"] <= r.taken <= (r.epochs + 1) * r["size"]
    assert sizes[None] == sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in ROWS if r[3] is None)
    for source, target in _targets(sizes).items():
        assert taken[source] == pytest.approx(target, abs=1)
        assert {round(r.target, 3) for r in mixed if r.source == source} == {round(target, 3)}
    assert source_mix.mix_sources(empty.withColumns({"size": F.lit(1), "weight": F.lit(1.0)})).count() == 0


def test_heavier_documents_are_drawn_sooner(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1000, "a").otherwise("b").alias("source"),
                                    F.lit(10).alias("size"), F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0).alias("weight"))
    drawn = source_mix.mix_sources(rows, share=0.3, weights=(1, 3)).where("drawn > 0").groupBy("weight").count().collect()
    share = {r.weight: r["count"] / 2000 for r in drawn}
    # Of two kinds drawn at three to one, a share of 0.3 holds x of the light and 1 - (1 - x) ** 3 of the heavy ones.
    assert share[1.0] == pytest.approx(0.164, abs=0.03) and share[3.0] == pytest.approx(0.436, abs=0.03)


def _search(rows: list, items: list, k: int) -> list[tuple]:
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(t)) for i, t in enumerate(r[1] for r in rows)}
    counts = {i: Counter(w) for i, w in words.items() if w}
    n, total = len(counts), sum(c.total() for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 25 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text)) if c[w])
            if score > 0:
                scores.append((-score, rows[i][0]))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranked_search_equals_brute_force(spark, docs, empty, monkeypatch):
    items = [(i, t) for i, t in enumerate(texts(9, 12, 9))] + [(50, None), (51, "?!"), (52, "unheard"), (53, "Road road LONG")]
    asked = spark.createDataFrame([*items, (None, "road"), items[0]], "item_id long, text string")
    want = _search(ROWS, items, 10)
    assert sorted(map(tuple, lexical_search.search(docs, asked).collect())) == want
    monkeypatch.setattr(lexical_search, "SET_BYTES", 100)  # several sets of questions
    assert sorted(map(tuple, lexical_search.search(docs, asked).collect())) == want
    assert lexical_search.search(empty, asked).count() == 0 == lexical_search.search(docs, asked.limit(0)).count()


def test_blocks_are_skipped_only_below_the_last_place(monkeypatch):
    pick = np.random.default_rng(3)
    n, terms = 3000, 1500
    sizes = pick.integers(1, 40, n)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    held = np.concatenate([pick.permutation(np.minimum(pick.zipf(1.3, 400), terms) - 1)[:s] for s in sizes])
    held = np.concatenate([np.pad(np.unique(held[a:b]), (0, b - a - len(np.unique(held[a:b]))), constant_values=-1)
                           for a, b in zip(starts, starts[1:])])
    starts = np.concatenate([[0], np.cumsum([np.sum(held[a:b] >= 0) for a, b in zip(starts, starts[1:])])])
    held = held[held >= 0].astype(np.int32)
    gains = pick.integers(1, 10**6, len(held)).astype(np.int32)
    axis = lexical_search.coordinates(terms, np.bincount(held, minlength=terms))
    shard = lexical_search.build_shard(np.arange(n), starts, held, gains, axis)
    opened, ranges = [], lexical_search.ranges
    monkeypatch.setattr(lexical_search, "ranges", lambda starts, rows: opened.append(len(rows)) or ranges(starts, rows))
    for _ in range(20):
        asked = np.unique(pick.integers(0, 60, 6))
        weights = pick.integers(1, 9000, len(asked))
        by_term = np.zeros(terms, np.int64)
        by_term[asked] = weights
        scores = np.add.reduceat(by_term[held] * gains, starts[:-1])
        order = np.lexsort((np.arange(n), -scores))[:10]
        got = lexical_search.search_shard(shard, asked, weights, axis, (np.zeros(0, np.int64), np.zeros(0, np.int64)), 10)
        assert got[1].tolist() == order.tolist() and got[0].tolist() == scores[order].tolist()
    # Calls alternate between blocks and the documents in them.
    assert sum(opened[1::2]) < 0.9 * 20 * n
