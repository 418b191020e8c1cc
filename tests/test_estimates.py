"""Sketch-based and sampling reports against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from driftlog.operators import routes
from driftlog.sources import tables


def test_distinct_payload_estimate_within_five_percent(spark, sf01):
    log = tables.messages(spark, sf01)
    est = {(r.source_system, r.table_name): r for r in routes.approx_distinct_payloads(log).collect()}
    exact = (routes.routable(log).where(F.col("payload").isNotNull())
             .dropDuplicates(["topic", "part_id", "msg_offset"])
             .groupBy("source_system", "table_name")
             .agg(F.count("*").alias("n"), F.count_distinct("payload").alias("d")).collect())
    for r in exact:
        e = est[(r.source_system, r.table_name)]
        assert e.n_messages == r.n
        assert abs(e.distinct_payloads - r.d) <= 0.05 * r.d + (0 if r.n >= 1000 else 1)


def test_length_quantiles_within_one_percent_of_rank(spark, sf01):
    log = tables.messages(spark, sf01)
    est = {(r.source_system, r.table_name): r for r in routes.approx_length_quantiles(log).collect()}
    lengths = (routes.routable(log).where(F.col("payload").isNotNull())
               .dropDuplicates(["topic", "part_id", "msg_offset"])
               .groupBy("source_system", "table_name")
               .agg(F.sort_array(F.collect_list(F.char_length("payload"))).alias("ls")).collect())
    for r in lengths:
        e, ls, n = est[(r.source_system, r.table_name)], r.ls, len(r.ls)
        for q, v in ((0.5, e.p50), (0.9, e.p90), (0.99, e.p99)):
            ranks = [i + 1 for i, x in enumerate(ls) if x == v]
            assert ranks, (r.source_system, q, v)
            target = q * n
            assert min(abs(k - target) for k in range(ranks[0] - 1, ranks[-1] + 1)) <= max(0.01 * n, 1)


def test_route_sample_takes_k_real_messages_per_route(spark, sf01):
    log = tables.messages(spark, sf01)
    k = 50
    sample = routes.route_sample(log, k)
    sizes = {(r.source_system, r.table_name): r.c for r in
             sample.groupBy("source_system", "table_name").agg(F.count("*").alias("c")).collect()}
    totals = {(r.source_system, r.table_name): r.c for r in
              routes.routable(log).where(F.col("payload").isNotNull())
              .dropDuplicates(["topic", "part_id", "msg_offset"])
              .groupBy("source_system", "table_name").agg(F.count("*").alias("c")).collect()}
    assert sizes == {key: min(k, n) for key, n in totals.items()}
    assert sample.join(log, ["topic", "part_id", "msg_offset", "payload"], "left_anti").count() == 0
    assert sample.select("topic", "part_id", "msg_offset").distinct().count() == sample.count()


def test_heavy_hitters_meet_the_bounds(spark, sf01):
    log = tables.messages(spark, sf01)
    got = {r.msg_key: r.approx_count for r in routes.heavy_hitter_keys(log).collect()}
    exact = {r.msg_key: r.c for r in log.dropDuplicates(["topic", "part_id", "msg_offset"])
             .groupBy("msg_key").agg(F.count("*").alias("c")).collect()}
    n = sum(exact.values())
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, c in got.items():
        assert math.isclose(c, exact[key], abs_tol=0.005 * n)
