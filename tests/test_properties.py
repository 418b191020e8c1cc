"""Properties over generated logs: range splits, landing totals, routing by brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftlog.functions.routing import with_route
from driftlog.operators.positions import scan_ranges
from tests.helpers import log

# Keys drawn from a small alphabet so that quotes, separators and empty tokens all occur.
keys = st.one_of(st.none(), st.text(alphabet="ab_'\" ", max_size=6))
payloads = st.one_of(st.none(), st.text(alphabet="xy\n", max_size=3))
rows = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), keys, payloads), min_size=1, max_size=40)

RANGE_SCHEMA = "topic string, part_id int, from_offset bigint, until_offset bigint"


def _route(key):
    if key is None:
        return None
    clean = key.replace('"', "").replace("'", "")
    if "_" not in clean:
        return None
    first, rest = clean.split("_", 1)
    second = rest.split("_", 1)[0]
    return (first, second) if first and second else None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.integers(0, 40), st.integers(0, 40), st.integers(0, 40))
def test_any_split_of_a_range_reads_the_same_messages(spark, data, a, b, cut):
    lo, hi = min(a, b), max(a, b)
    mid = min(max(cut, lo), hi)
    df = log(spark, [("t", p, o, k, v) for p, o, k, v in data])
    whole = spark.createDataFrame([("t", p, lo, hi) for p in range(3)], RANGE_SCHEMA)
    split = spark.createDataFrame(
        [("t", p, lo, mid) for p in range(3)] + [("t", p, mid, hi) for p in range(3)], RANGE_SCHEMA
    )
    ids = lambda frame: sorted((r.part_id, r.msg_offset) for r in frame.select("part_id", "msg_offset").collect())
    assert ids(scan_ranges(df, whole)) == ids(scan_ranges(df, split))
    assert ids(scan_ranges(df, whole)) == sorted({(p, o) for p, o, _, _ in data if lo <= o < hi})


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_routing_and_reasons_match_brute_force(spark, data):
    df = log(spark, [("t", p, o, k, v) for p, o, k, v in data])
    got = sorted(
        (r.msg_key or "", r.source_system or "", r.table_name or "", r.reason or "")
        for r in with_route(df, payload="payload").collect()
    )
    expected = []
    for _, _, k, v in data:
        route = _route(k)
        reason = "null_key" if k is None else "bad_key" if route is None else "null_payload" if v is None else ""
        expected.append((k or "", route[0] if route else "", route[1] if route else "", reason))
    assert got == sorted(expected)
    landed = with_route(df, payload="payload").where(F.col("reason").isNull()).count()
    rejected = with_route(df, payload="payload").where(F.col("reason").isNotNull()).count()
    assert landed + rejected == len(data)
