"""Largest inner products against a comparison of all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from driftlog.llm import inner_products
from driftlog.llm.inner_products import in_steps, largest_products, nearest_embeddings

SCHEMA = "id long, vector array<long>, score long, size int"


def _all_pairs(vectors, queries, k):
    rows = set()
    for q, x in queries:
        if q is None or x is None or None in x:
            continue
        scores = [(-sum(a * b for a, b in zip(x, v)), i) for i, v in vectors if i is not None and v is not None and None not in v and len(v) == len(x) and i != q]
        rows |= {(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], start=1)}
    return rows


def _rows(frame):
    found = [tuple(r) for r in frame.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("spread", [3, 400, 2**29])
def test_equals_all_pairs(spark, monkeypatch, spread):
    """Few different values give many ties; very large ones need whole-number products."""
    monkeypatch.setattr(inner_products, "VECTOR_ROWS", 60)
    monkeypatch.setattr(inner_products, "QUERY_ROWS", 7)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread + 1, (5, 8))
    vectors = [(i, (centres[i % 5] + rng.integers(-spread // 3, spread // 3 + 1, 8)).tolist()) for i in range(300)]
    vectors += [(900 + i, vectors[3][1]) for i in range(15)] + [(800, None), (801, [1, None] + [0] * 6), (None, [1] * 8), (802, [5, 5]), (803, [2, -7]), (804, [])]
    table = spark.createDataFrame([(*v, 1, 2) for v in vectors], SCHEMA).repartition(5)
    queries = table.where("id % 10 = 0 or id > 800")
    asked = [v for v in vectors if v[0] is not None and (v[0] % 10 == 0 or v[0] > 800)]
    for k in (1, 10, 400):
        assert _rows(largest_products(table, queries, k)) == _all_pairs(vectors, asked, k)
    assert largest_products(table.limit(0), queries).count() == largest_products(table, queries.limit(0)).count() == 0


def test_no_table_is_collected_for_a_broadcast(spark):
    table = spark.createDataFrame([(i, [i, 1]) for i in range(50)], "id long, vector array<long>")
    found = largest_products(table, table, 3)
    assert found.count() == 150
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_embeddings_of_a_folder(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet")).collect()
    usable = [(r.vec_id, np.floor(np.array(r.embedding, np.float64) * 1024).astype(int).tolist()) for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    assert _rows(nearest_embeddings(spark, odd_dir)) == _all_pairs(usable, [v for v in usable if v[0] % 100 == 0], 10)


def test_components_that_are_no_numbers(spark):
    table = spark.createDataFrame([([0.5, -0.0001],), ([float("nan")],), ([float("-inf")],), ([None],), (None,)], "v array<float>")
    assert [r[0] for r in table.select(in_steps(table.v)).collect()] == [[512, -1], None, None, None, None]
