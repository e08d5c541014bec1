"""All stages of the corpus pipeline on a small corpus made up for these tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

# Columns that operators inside the stages also make.
SCHEMA = "doc_id long, text string, score string, class_id int, n_removed int, n_words string, n_chars long"
ITEM = prose(31, 14)
PASSAGE = prose(32, 70)


def row(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, f"s{doc_id}", doc_id, 7, None, len(text or "")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    # "grumpf" stands in for an insult.
    labelled = [row(i, f"{prose(i, 40)} {'grumpf ' * (i % 2)}{prose(i + 500, 9)}") for i in range(100, 180)]
    near = prose(40, 100).split()
    odd = [row(1, None), row(2, ""), row(3, " ".join(near)), row(4, " ".join([*near[:50], "other", *near[51:]])),
           row(5, f"{prose(41)}. {PASSAGE}. {prose(42)}"), row(6, f"{prose(43)}. {PASSAGE}. {prose(44)}"),
           row(7, f"{prose(45)} {ITEM} {prose(46)}"), row(8, prose(47, 20_000)), row(9, prose(48)), row(9, prose(48)),
           row(None, prose(49)), row(10, f"{prose(50)} grumpf {prose(51)}")]
    spark.createDataFrame(labelled + odd, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(100, 180)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", ITEM), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect_and_keeps_clashing_columns(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.saved(stage(spark, docs, tables), name.replace(" ", "-"))
        assert out.columns == docs.columns
        rows = out.collect()
        assert all(r.score == f"s{r.doc_id}" and r.class_id == r.doc_id and r.n_removed == 7 for r in rows)
        kept.append({r.doc_id: r.text for r in rows if r.doc_id is None or r.doc_id < 100})
        docs = out
    toxic, near, repeated, clean = kept
    assert set(toxic) == {None, *range(1, 10)}
    assert set(near) == {None, 1, 3, 5, 6, 7, 8, 9} and docs.where("doc_id = 9").count() == 1
    assert repeated[5] == near[5] and len(repeated[6]) < len(near[6]) - 200 and repeated[8] == near[8]
    assert set(clean) == {None, 1, 3, 5, 6, 8, 9}


def test_the_whole_run_encodes_what_is_kept(spark, tables):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).where("doc_id < 100 or doc_id is null").collect()}
    assert set(found) == {None, 1, 3, 5, 6, 8, 9}
    assert found[1].n_tokens == 0 and found[8].n_tokens > 20_000 and "text" not in found[8]


def test_an_empty_table_gives_an_empty_result(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.count() == 0, name
