"""The corpus pipeline over small tables made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_operators import words

SCHEMA = "doc_id long, text string, lang string, row string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder of tables; the texts by what should become of them."""
    rng, folder = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    clean = [(i, " ".join(words(rng, 120)), "en" if i % 2 else None, "kept") for i in range(8)]
    clean += [(None, " ".join(words(rng, 120)), None, "kept") for _ in range(3)]  # no ids, but different texts
    copied, item = " ".join(words(rng, 400)), " ".join(words(rng, 30))
    rows = clean + [(20, copied, "en", "kept"), (21, copied, "en", "copy"), (21, copied, "en", "copy"),
                    (30, f"{' '.join(words(rng, 60))} {item} {' '.join(words(rng, 60))}", "en", "leak"),
                    (40, "too short", "en", "short"), (41, None, None, "short"), (42, "same old words " * 60, "en", "repetitive")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(8)] + [(None, 1), (40, None)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    want = sorted((r.doc_id or -1, r.text) for r in docs.where("row = 'kept'").collect())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, corpus).checkpoint()
        assert docs.columns == columns
    assert sorted((r.doc_id or -1, r.text) for r in docs.collect()) == want


def test_run_packs_what_is_left(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in pieces} == {*range(8), 20, None}
    assert sum(r.doc_id is None and r.piece == 0 for r in pieces) == 3


def test_empty_documents(spark, corpus):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus)
        assert docs.count() == 0
