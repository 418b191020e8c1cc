"""Stages of the corpus pipeline, one by one and in turn."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

DOCS = "doc_id long, text string"


def test_every_distinct_text_stays_once(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (None, "c  c"), (None, "c c"), (None, "d"), (2, "a"), (3, "d"), (None, "c c")]
    got = corpus_pipeline.without_copies(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(" ".join(r.text.split()) for r in got) == ["a", "b", "c c", "d"]
    assert {r.text: r.doc_id for r in got if r.text in "abd"} == {"a": 1, "b": 1, "d": 3}


def test_near_duplicates_and_shared_ids(spark):
    rng = random.Random(6)
    first, second, third = (prose(rng, 80) for _ in range(3))
    rows = [(5, first), (4, f"{first} end"), (5, second), (None, f"{second} end"), (None, third)]
    got = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert {(r.doc_id, r.text) for r in got} == {(4, f"{first} end"), (5, second), (None, third)}


STAGE_NAMES = ["without_toxic", "without_copies", "without_near_duplicates", "without_leaks"]


@pytest.fixture(scope="module")
def folder(spark):
    """Invented prose with a copy, a near copy, a benchmark item and made-up insults."""
    rng = random.Random(8)
    texts = [prose(rng, 60) for _ in range(60)]
    insults = [f"{prose(rng, 12)} you vile nitwit, vile nitwit {prose(rng, 12)}" for _ in range(60)]
    item = prose(rng, 40)
    texts += [texts[0], f"{texts[1]} end", f"{texts[2]} {item}", None, ""]
    rows = [(i, t, None, "k", 3) for i, t in enumerate(texts + insults)]
    root = tempfile.mkdtemp(prefix="driftlog-corpus-")
    spark.createDataFrame(rows, "doc_id long, text string, row_key string, text_key string, score int").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, int(i >= len(texts))) for i in range(len(rows))], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_drops_what_it_is_for_and_keeps_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = set(range(docs.count()))
    dropped = [set(range(65, 125)), {60, 64}, {60, 61}, {62}]
    for name, gone in zip(STAGE_NAMES, dropped):
        left = getattr(corpus_pipeline, name)(spark, docs, folder)
        assert left.columns == docs.columns
        assert {r.doc_id for r in left.collect()} == every - gone, name
        assert getattr(corpus_pipeline, name)(spark, docs.limit(0), folder).count() == 0


def test_all_stages_in_turn(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.collect()} == set(range(65)) - {60, 61, 62, 64}
    assert corpus_pipeline.packed(spark, spark.read.parquet(f"{folder}/documents.parquet").limit(0), folder).count() == 0
