"""Routing keys: cleaning, splitting and the reasons a key cannot be routed."""

from __future__ import annotations

from pyspark.sql import functions as F

from driftlog.functions.routing import bare_destination, key_problem, reject_reason, route_columns
from tests.helpers import log

CASES = [
    ("crm_users", "crm", "users", None),
    ('"crm_users"', "crm", "users", None),
    ("'crm_users'", "crm", "users", None),
    ("CRM_Users", "CRM", "Users", None),
    ("007_users", "007", "users", None),
    ("crm_order_items", "crm", "order", None),
    (" crm_users ", " crm", "users ", None),
    ("retail_prix_été", "retail", "prix", None),
    ("crm", None, None, "too_few_tokens"),
    ("", None, None, "too_few_tokens"),
    ("crm_", None, None, "empty_token"),
    ("_", None, None, "empty_token"),
    ("_users", None, None, "empty_token"),
    ("crm__users", None, None, "empty_token"),
    (None, None, None, "null_key"),
    ("crm_../x", "crm", "../x", None),
]


def test_routes_and_reasons(spark):
    df = spark.createDataFrame([(k,) for k, *_ in CASES], "msg_key string")
    source, table = route_columns(F.col("msg_key"))
    got = {
        r.msg_key: (r.s, r.t, r.reason)
        for r in df.select("msg_key", source.alias("s"), table.alias("t"),
                           key_problem(F.col("msg_key")).alias("reason")).collect()
    }
    for key, s, t, reason in CASES:
        assert got[key] == (s, t, reason), key


def test_keep_suffix_keeps_everything_after_first_separator(spark):
    df = spark.createDataFrame([("crm_order_items",), ('"crm_a_b_c"',), ("crm_",)], "msg_key string")
    source, table = route_columns(F.col("msg_key"), keep_suffix=True)
    got = sorted((r.s, r.t) for r in df.select(source.alias("s"), table.alias("t")).collect()
                 if r.s is not None)
    assert got == [("crm", "a_b_c"), ("crm", "order_items")]


def test_reject_reason_prefers_key_reasons(spark):
    df = spark.createDataFrame(
        [(None, None), ("bad", None), ("a_b", None), ("a_b", ""), ("a_b", "x")], "k string, p string"
    )
    got = [r.reason for r in df.select(reject_reason(F.col("k"), F.col("p")).alias("reason")).collect()]
    assert got == ["null_key", "bad_key", "null_payload", None, None]


def test_bare_destination_removes_quotes_without_escaping(spark):
    df = spark.createDataFrame([("core", "../shared")], "s string, t string")
    path = df.select(bare_destination("/lake/landing", F.col("s"), F.col("t"), "202503290000")).first()[0]
    assert path == "/lake/landing/core/../shared/202503290000"


def test_recommended_settings_are_plain_strings():
    from driftlog.session import recommended_conf

    conf = recommended_conf(shuffle_partitions=64)
    assert conf["spark.sql.shuffle.partitions"] == "64"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert all(isinstance(v, str) for v in conf.values())


def test_key_merges_over_many_raw_keys_match_brute_force(spark):
    from collections import Counter

    from driftlog.operators.routes import key_merges

    keys = [f"crm_users_{i % 40}" for i in range(200)] + ["'crm_users'"] * 3 + ["shop_orders"] * 5 + [None, "solo"]
    rows = [("t", i % 3, i, k, f"v{i}") for i, k in enumerate(keys)]
    rows.append(rows[0])
    got = sorted(tuple(r) for r in key_merges(log(spark, rows)).collect())
    per_key = Counter(k for k in keys if k is not None and k != "solo")
    route = {k: tuple(k.replace("'", "").split("_")[:2]) for k in per_key}
    totals = Counter()
    for k, n in per_key.items():
        totals[route[k]] += n
    n_keys = Counter(route.values())
    want = sorted(
        (*route[k], k, n, totals[route[k]]) for k, n in per_key.items() if n_keys[route[k]] > 1
    )
    assert got == want
