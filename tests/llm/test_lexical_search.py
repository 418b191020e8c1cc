"""Ranked search against exact scores of every document."""

from __future__ import annotations

import math
import random
import re
import tempfile
from collections import Counter

import pytest

from driftlog.llm import lexical_search
from driftlog.llm.lexical_search import search, sign

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _all_scores(docs, items, k):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    holders, rows = Counter(t for _, c in counted for t in c), set()
    for item, text in items:
        scores = {}
        for i, c in counted:
            size = 50 + 50 * c.total() * n_docs // n_terms
            worth = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size)) for t in set(_terms(text)) if c[t]}
            if i is not None and sum(worth.values()):
                scores[i] = sum(worth.values())
        rows |= {(item, r, i, s) for r, (i, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k], start=1)}
    return rows


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(3)
    common = [f"w{i}" for i in range(400)]
    draw = lambda n: [common[min(int(rng.paretovariate(0.6)), 399)] for _ in range(n)]
    made = {100 + i: " ".join(draw(rng.choice([1, 5, 60, 700]))) for i in range(400)}
    copies = {600 + i: "W7, w8; w9 été w300 w301" for i in range(70)}
    return odd_texts | made | copies


@pytest.mark.parametrize("k", [3, 50])
def test_equals_exact_scores_of_all(spark, monkeypatch, texts, k):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 4)
    rng = random.Random(k)
    docs = [*texts.items(), (None, "w7 w300 w301")]
    items = [(i, " ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 4, 30])))) for i in range(12)]
    items += [(50, None), (51, "?!"), (52, "unheard"), (53, "ÉTÉ été w301 w301"), (None, "w7 w8"), (55, texts[8]), (56, texts[499])]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, term string").repartition(4)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    path = f"{tempfile.mkdtemp(prefix='driftlog-signatures-')}/index"
    sign(table, path)
    found = [tuple(r) for r in search(table, path, asked, k).collect()]
    assert len(found) == len(set(found)) and set(found) == _all_scores(docs, items, k)
    assert search(table, path, asked.limit(0), k).count() == 0


def test_repeated_and_missing_documents(spark, no_docs):
    asked = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    path = tempfile.mkdtemp(prefix="driftlog-signatures-")
    sign(no_docs, f"{path}/none")
    assert search(no_docs, f"{path}/none", asked).count() == 0
    rows = spark.createDataFrame([(1, "one"), (1, "one"), (2, "two"), (2, "one two"), (3, "six"), (4, "seven")], "doc_id long, text string")
    sign(rows, f"{path}/some")
    assert [(r.rank, r.doc_id) for r in search(rows, f"{path}/some", asked).orderBy("rank").collect()] == [(1, 2), (2, 2), (3, 1), (4, 1)]
