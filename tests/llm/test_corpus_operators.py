"""The corpus operators against brute force, round trips and known answers, on rows made up for these tests."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import (blocks, byte_bpe, decontamination, hidden_markov, language_id, licences, near_duplicates, quality,
                           substring_dedup, toxicity, vector_search)

SCHEMA = "doc_id long, text string, ids int, word string"


def prose(seed: int, words: int = 60, letters: str = "abcdefgh") -> str:
    """Invented sentences."""
    pick = random.Random(seed)
    out = ["".join(pick.choices(letters, k=pick.randint(2, 7))) + ("." if i % 9 == 8 else "") for i in range(words)]
    return " ".join(out)


LONG = prose(1, 3000)
# Made-up documents with nulls, empty and long texts, repeated rows, repeated ids and columns with clashing names.
ROWS = [(1, prose(1), 0, "a"), (2, prose(2), 0, "b"), (3, None, 0, None), (4, "", 0, ""), (5, "  \n\t ", 0, "x"),
        (6, LONG, 0, "y"), (7, prose(1), 0, "z"), (2, prose(2), 0, "b"), (2, prose(3), 0, "b"), (None, prose(4), 0, "n"),
        (8, "Ünï #\x1c# 漢字 😀 don't  stop \n\n 12x", 0, "u")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3, "doc_id").sortWithinPartitions("doc_id", "text")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(spark, docs, empty):
    lines = byte_bpe.rank_lines(spark)
    encoding, _ = byte_bpe._encoding(tuple(lines))
    encoded = byte_bpe.encode(docs.withColumn("copy", F.col("text")), lines)
    rows = byte_bpe.decode(encoded, lines).collect()
    assert len(rows) == len(ROWS) and encoded.columns == ["doc_id", "word", "copy", "ids"]
    for row in rows:
        assert row.ids == encoding.encode_ordinary(row.copy or "")
        assert bytes(row.decoded) == (row.copy or "").encode()
    assert byte_bpe.encode(empty, lines).count() == 0


def test_repeated_passages_go_but_first_ones_stay(spark, docs, empty):
    passage = prose(99, 54)
    made = [(1, f"{prose(10)}. {passage}. {prose(11)}", 0, ""), (2, f"{prose(12)}. {passage}. {prose(13)}", 0, ""),
            (3, prose(14), 0, "")]
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(spark.createDataFrame(made, SCHEMA)).collect()}
    assert found[1].text == made[0][1] and found[3].n_removed == 0
    assert " ".join(passage.split()[9:45]) not in found[2].text and prose(12)[:200] in found[2].text
    odd = substring_dedup.remove_repeats(docs).collect()
    assert len(odd) == len(ROWS) and [r.text for r in odd if r.doc_id == 3] == [None]
    assert [r.text for r in odd if r.doc_id == 7] == [""]
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_menus_and_unspaced_passages_count_as_repeated(spark):
    menu = "\n".join(prose(70, 60).replace(".", "").split()) + "\n"
    han = "".join(chr(0x4e00 + x) for x in np.random.default_rng(3).integers(0, 5000, 90))  # letters at random
    made = [(i, f"{prose(80 + i)}\n{part}{prose(90 + i)}", 0, "") for i, part in enumerate([menu, menu, han, han, "a\nb\nc\n", "a\nb\nc\n"])]
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(spark.createDataFrame(made, SCHEMA)).collect()}
    assert [found[i].text == made[i][1] for i in range(6)] == [True, False, True, False, True, True]
    assert menu not in found[1].text and len(found[1].text) <= len(made[1][1]) - len(menu)
    assert han[30:60] not in found[3].text


def test_every_passage_of_fifty_words_holds_a_whole_run():
    for seed in range(300):
        passage = prose(seed, 50).replace(".", "")
        one, two = (substring_dedup.sentences(f"{prose(seed + k, 30).replace('.', '')} {passage} {prose(seed + k + 1, 30).replace('.', '')}")
                    for k in (1000, 2000))
        assert {tuple(one[i:i + 3]) for i in range(len(one))} & {tuple(two[i:i + 3]) for i in range(len(two) - 2)}


def test_sentences_give_the_text_back():
    for text in ("", "a", "a. b\n\n c!? d", LONG, "word " * 100, "漢字。" * 50, "x" * 500):
        assert "".join(substring_dedup.sentences(text)) == text


def test_forward_and_expected_counts_equal_enumeration():
    rng = np.random.default_rng(1)
    start, move, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1, 1, 1], 2)
    model, seen = hidden_markov.Model(start, move, emit), np.array([0, 2, 1, 1], np.uint16)
    total, counts = 0.0, np.zeros((2, 3 + 2 + 1))
    for path in np.ndindex(2, 2, 2, 2):
        p = start[path[0]] * emit[path[0], seen[0]]
        for a, b, s in zip(path, path[1:], seen[1:]):
            p *= move[a, b] * emit[b, s]
        total += p
        counts[path[0], -1] += p
        for state, s in zip(path, seen):
            counts[state, s] += p
        for a, b in zip(path, path[1:]):
            counts[a, 3 + b] += p
    one = np.array([0]), np.array([4])
    assert math.isclose(model.forward(seen, *one)[0], math.log(total))
    assert np.allclose(model.expected(seen, *one), counts / total)


def test_each_training_round_counts_all_segments(spark):
    pick = np.random.default_rng(2)
    made = [(hidden_markov.packed([pick.integers(0, 50, 700).astype(np.uint16)])[0].as_py(), False) for _ in range(9)]
    placed = spark.createDataFrame(made, "symbols binary, held_out boolean")
    ordered = placed.orderBy(F.xxhash64("symbols")).toArrow()
    texts = hidden_markov.unpacked(ordered["symbols"], np.uint16)
    share = np.full(hidden_markov.SYMBOLS, 1 / hidden_markov.SYMBOLS)
    want = hidden_markov._first_model(texts, share, 3)
    flat, _, first, size = hidden_markov.sequences(texts, 256)
    for _ in range(2):
        want = hidden_markov._maximised(want.expected(flat, first, size), share)
    got = hidden_markov.train(placed, share, states=3, rounds=2)
    assert np.allclose(got.emit, want.emit) and np.allclose(got.move, want.move)


def test_word_model_beats_frequencies(spark, docs, empty):
    made = [(i, prose(i, 80, "abcde" if i % 2 else "vwxyz"), 0, "") for i in range(80)]
    frame = spark.createDataFrame(made, SCHEMA).withColumn("held_out", F.col("doc_id") % 5 == 0)
    rows = hidden_markov.score_documents(frame, states=3).collect()
    counts = Counter(w for i, t, *_ in made if i % 5 for w in hidden_markov.tokens(t))
    n, v = sum(counts.values()), len(counts)
    for row in rows:
        words = hidden_markov.tokens(made[row.doc_id][1])
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.n_known == sum(counts[w] > 0 for w in words)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    odd = hidden_markov.score_documents(docs.withColumn("held_out", F.lit(False))).collect()
    assert len(odd) == len(ROWS) and {r.n_tokens for r in odd if r.doc_id in (3, 4, 5)} == {1}
    assert hidden_markov.score_documents(empty.withColumn("held_out", F.lit(False))).count() == 0


def _distance(a: list, b: list) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
        last = now
    return last[-1]


def test_banded_alignment_equals_edit_distance():
    pick = random.Random(5)
    for _ in range(200):
        a = [pick.randrange(5) for _ in range(pick.randrange(30))]
        b = [x for x in a if pick.random() > 0.1] + [pick.randrange(5)] * pick.randrange(3)
        want = _distance(a, b)
        got = near_duplicates.edits(np.array(a, np.uint16), np.array(b, np.uint16), 6)
        assert got == (want if want <= 6 else None)


def test_long_texts_are_aligned_like_short_ones():
    pick = np.random.default_rng(5)
    text = pick.integers(0, 2**16, 12_000).astype(np.uint16)
    assert near_duplicates.similarity(text[:10_000], text) == pytest.approx(10 / 12)
    assert near_duplicates.similarity(text, text[2_000:]) == pytest.approx(10 / 12)
    every_eighth = text.copy()
    every_eighth[::8] += 1
    assert near_duplicates.similarity(text, every_eighth) == pytest.approx(7 / 8)


def test_near_duplicates_share_a_class(spark, docs, empty):
    words = prose(50, 200).split()
    changed = [" ".join("new" if j == 7 * i + 3 else w for j, w in enumerate(words)) for i in range(12)]
    made = [(i, t, 0, "") for i, t in enumerate([*changed, *(prose(60 + k, 200) for k in range(12)), changed[3]])]
    frame = spark.createDataFrame(made, SCHEMA)
    found = {r.doc_id: r for r in near_duplicates.classes(frame).collect()}
    assert {found[i].class_id for i in (*range(12), 24)} == {0} and found[24].class_size == 13
    assert all(found[i].class_id == i and found[i].first_of_class for i in range(12, 24))
    assert sorted(r.doc_id for r in near_duplicates.first_of_each(frame).collect()) == [0, *range(12, 24)]
    once = near_duplicates.first_of_each(docs)
    assert once.columns == docs.columns and once.where("doc_id = 2").count() == 2
    assert near_duplicates.classes(docs).count() == len(ROWS) and near_duplicates.classes(empty).count() == 0


def test_texts_are_not_moved_to_choose_one_of_each_class(spark):
    made = [(i, f"{prose(i // 2, 20)}{' x' * (i % 2)}", 0, "") for i in range(3000)]
    frame = near_duplicates.saved(spark.createDataFrame(made, SCHEMA), "made")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Too little for a row for each text, enough for a bit.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20KB")
    try:
        found = near_duplicates.first_of_each(frame)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in found.collect()) == list(range(0, 3000, 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_near_duplicates_are_found_among_strangers_with_a_common_passage(spark):
    passage, texts = prose(500, 225), []
    for i in range(60):
        words = f"{passage} {prose(600 + i, 75)}".split()
        texts += [" ".join(words), " ".join("new" if k % 10 == 0 else word for k, word in enumerate(words))]
    codes = near_duplicates.word_codes(texts)
    sketches = near_duplicates.sketch(*near_duplicates.shingles(codes), len(codes))
    meet = [i for i in range(0, 120, 2) if (sketches[i] == sketches[i + 1]).any()]
    assert len(meet) > 50 and near_duplicates.similarity(codes[0], codes[1]) and not near_duplicates.similarity(codes[0], codes[2])
    frame = spark.createDataFrame([(i, text, 0, "") for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(frame).collect()}
    assert [i for i in meet if found[i] != found[i + 1]] == []


def test_strangers_with_a_common_passage_are_compared_in_proportion_to_their_number(spark, monkeypatch):
    compared, kept = [], near_duplicates.saved

    def saved(frame, purpose):
        out = kept(frame, purpose)
        compared.append(out.count() if purpose == "compared" else 0)
        return out

    monkeypatch.setattr(near_duplicates, "saved", saved)
    passage, pairs = prose(500, 150), []
    for n in (100, 400):
        compared.clear()
        made = [(i, f"{passage} {prose(700 + i, 90)}", 0, "") for i in range(n)]
        assert near_duplicates.classes(spark.createDataFrame(made, SCHEMA)).where("class_size = 1").count() == n
        pairs.append(sum(compared))
    assert pairs[1] < 8 * pairs[0] and pairs[1] < 24 * 400


def test_a_large_class_takes_about_one_comparison_for_each_text(spark, monkeypatch):
    rows, kept = Counter(), near_duplicates.saved

    def saved(frame, purpose):
        out = kept(frame, purpose)
        rows[purpose] += out.count()
        return out

    monkeypatch.setattr(near_duplicates, "saved", saved)
    pick, words, n = random.Random(6), prose(900, 200).split(), 300
    made = [(i, " ".join(f"new{pick.random()}" if pick.random() < 0.04 else w for w in words), 0, "") for i in range(n)]
    assert near_duplicates.classes(spark.createDataFrame(made, SCHEMA)).where(f"class_size = {n}").count() == n
    assert rows["compared"] < 3 * n


def test_copies_with_edits_are_found_as_all_pairs_find_them(spark):
    pick, texts = random.Random(5), []
    for i in range(50):
        words = prose(2000 + i, 200).split()
        texts += [" ".join(words)] + [" ".join(f"new{pick.random()}" if pick.random() < share else w for w in words)
                                      for share in (0.03, 0.06)]
    codes = near_duplicates.word_codes(texts)
    links = [(i, j) for i in range(len(texts)) for j in range(i) if near_duplicates.similarity(codes[i], codes[j])]
    frame = spark.createDataFrame([(i, text, 0, "") for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(frame).collect()}
    assert len(links) >= 140 and sum(found[i] == found[j] for i, j in links) >= 0.95 * len(links)
    assert all(found[i] // 3 == i // 3 for i in found)


def test_benchmark_passages_equal_brute_force(spark, docs, empty):
    item = "The Quick brown fox, jumps over a lazy dog; while Élan waits for rain"
    bench = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (4, "..."), (1, item)], "item_id long, text string")
    made = [(1, f"x y {item.upper().replace('É', chr(201))} z", 0, ""), (2, "a SHORT-one b", 0, ""), (3, "one short", 0, ""),
            (4, " ".join(reversed(item.split())), 0, ""), (5, f"{item} {item}", 0, "")]
    found = {r.doc_id: r for r in decontamination.contamination(spark.createDataFrame(made, SCHEMA), bench).collect()}

    def words(text: str) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = {tuple(w[k:k + 10]) for w in (words(item), words("short one")) for k in range(max(1, len(w) - 9))}
    for doc_id, text, *_ in made:
        w = words(text)
        hit = {k + j for n in (2, 10) for k in range(len(w) - n + 1) if tuple(w[k:k + n]) in windows for j in range(n)}
        assert (found[doc_id].n_words, found[doc_id].n_hit) == (len(w), len(hit))
    assert found[4].n_near > 0
    odd = decontamination.contamination(docs, bench)
    assert odd.count() == len(ROWS) and odd.where("contaminated").count() == 0
    assert decontamination.contamination(docs, bench.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(empty, bench).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    made = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (304, made[0][1])]
    frame = spark.createDataFrame([*made, *odd], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(frame, F.col("vec_id") % 50 == 0).collect()}
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in [*made, odd[-1]]}
    want = {(q, k + 1): (i, -s) for q in range(0, 300, 50)
            for k, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])}
    assert got == want
    assert vector_search.top_k(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("text, tree", [
    ("MIT", "mit"), ("MIT OR Apache-2.0 AND ISC", "(or mit (and apache-2.0 isc))"),
    ("(MIT OR ISC) AND GPL-2.0 WITH Classpath-exception-2.0", "(and (or mit isc) (with gpl-2.0 classpath-exception-2.0))"),
    ("MIT OR", None), ("OR MIT", None), ("(MIT", None), ("", None)])
def test_licence_expressions(text, tree):
    found = licences.parse_expression(text)
    assert (found and found[0]) == tree


def test_licence_scan(spark, docs, empty):
    made = [(1, "Under the MIT-License, cc by and CC BY-NC.\nSPDX-License-Identifier: ISC", 0, "")]
    row = licences.scan(spark.createDataFrame(made, SCHEMA)).first()
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (3, 2, 7, "cc-by,mit")
    assert row.labels == "cc-by,cc-by-nc,isc,mit" and row.expressions == ["isc"]
    assert licences.scan(docs).where("labels = '' and n_base = 0 and first_word is null").count() == len(ROWS)
    assert licences.scan(empty).count() == 0


def test_long_licence_expressions_are_read_to_their_end():
    names = [f"licence-{i}" for i in range(100)]
    text = f"SPDX-License-Identifier: ({' OR '.join(names)}) SPDX-License-Identifier: ISC\nMIT"
    found = dict(zip(licences.MADE, licences.scan_text(text, licences.PHRASES, licences.MORE_PHRASES)))
    assert found["labels"] == ",".join(sorted([*names, "isc"])) and len(found["expressions"]) == 2


def test_pipeline_drops_what_is_predicted_toxic(spark, data_root, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda *_: None)
    monkeypatch.setattr(toxicity, "score_toxicity", lambda docs, _: docs.withColumn("score", F.lit(0.4)).withColumn(
        "predicted", (F.col("doc_id") == 1).cast("int")))
    made = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, made, f"{data_root}/sf0.001").collect()] == [2]


def test_classifiers_on_held_out_texts(spark, docs, empty):
    # "grumpf" and "zonk" stand in for insults; shouting stands in for poor text.
    def text(i: int) -> str:
        body = prose(i, 40, "abcde" if i % 2 else "vwxyz")
        return f"{body} {['grumpf', 'zonk'][i % 2]} {prose(i + 999, 9)}" if i % 5 == 0 else body

    made = [(i, text(i).upper().replace(" ", "!! ") if i % 7 == 0 else text(i), 0, "") for i in range(400)]
    frame = spark.createDataFrame(made, SCHEMA)
    learn = F.col("doc_id") % 4 != 0
    labels = frame.where(learn).select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"), F.when(
        F.col("doc_id") % 7 == 0, 0).when(F.col("doc_id") % 5 == 0, 1).otherwise(2).alias("grade"))
    toxic = toxicity.train(frame, labels)
    for row in toxicity.score_toxicity(frame, toxic).where(~learn).collect():
        assert row.predicted == (row.doc_id % 5 == 0), row.doc_id
    grades = quality.train(frame, labels)
    for row in quality.grade_texts(frame, grades, wanted=1).where(~learn).collect():
        assert row.selected == (row.doc_id % 7 != 0), row.doc_id
    assert toxicity.score_toxicity(docs, toxic).where("score between 0 and 1").count() == len(ROWS)
    assert quality.grade_texts(docs, grades, wanted=1).where("tail between 0 and 1").count() == len(ROWS)
    none = toxicity.train(empty, labels.limit(0)), quality.train(empty, labels.limit(0))
    assert toxicity.score_toxicity(docs, none[0]).count() == quality.grade_texts(docs, none[1], wanted=1).count()

    spoken = frame.withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("vv"))
    model = language_id.train(spoken.where(learn))
    for row in language_id.identify(spoken, model).where(~learn).collect():
        assert row.lang_pred == row.lang
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert odd[3] == odd[4] == odd[5] == "und" and odd[1] != "und"
    assert language_id.identify(docs, language_id.train(empty.withColumn("lang", F.lit("x")))).where(
        "lang_pred = 'und'").count() == len(ROWS)


def test_character_model_sums_to_one():
    _, keys, _ = language_id.grams(["abc abd abe", "cab"])
    distinct, n = np.unique(keys, return_counts=True)
    model = language_id.Model.of({"aa": (distinct, n)})
    letters = np.arange(2**16, dtype=np.uint64)
    history = np.uint64(0x0020_0061_0062 << 16)
    p = np.exp2(model.log_probabilities(history | letters))[:, 0].sum()
    assert math.isclose(p, 1)


def test_only_letters_make_a_language():
    texts = ["\U0001F600 \U0001F680", "\u0301\u0302", "12 ?!", "", "\U00020000", "é", "a\U0001F600", "\U000E0100"]
    assert language_id.grams(texts)[2].tolist() == [False, False, False, False, True, True, True, False]


def test_insults_of_unequal_frequency_are_learnt():
    """Made-up insults, one ten times as common as another, which a few ordinary texts hold too."""
    pick = random.Random(6)
    names = ["zorgling", "quibnark", "flumpard"]
    toxic = [f"{prose(i)} {pick.choices(names, [10, 3, 1])[0]} {prose(1000 + i, 20)}" for i in range(400)]
    ordinary = [prose(2000 + i) + (f" {pick.choice(names)}" if i % 400 == 0 else "") for i in range(1600)]
    model = toxicity.fit(toxic[:300], ordinary[:1200], 0.2)
    assert set(names) <= set(model.toxic)
    scores = model.score(toxicity.Distance(model.ordinary, model.toxic).features(toxic[300:] + ordinary[1200:]))
    assert np.mean(scores[:100] >= 0.3) > 0.95 and np.mean(scores[100:] >= 0.3) < 0.02


def test_joins_on_a_bucketed_tables_key_leave_its_rows_in_place(spark):
    table = blocks.saved_by(spark.range(1000).select("id", F.lit("codes").alias("codes")), "id", "bucketed")
    met = table.join(spark.range(0, 1000, 5).hint("merge"), "id")
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert met.count() == 200 and plan.count("Exchange hashpartitioning") == 1, plan
    assert not spark.catalog.listTables()


def test_texts_are_sketched_a_few_at_a_time():
    texts = pa.array([prose(i, 400) for i in range(50)] * 80)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["print", "text"])
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in near_duplicates._read(iter([batch])))
        assert rows == len(texts) and tracemalloc.get_traced_memory()[1] < 10 * texts.nbytes
    finally:
        tracemalloc.stop()
