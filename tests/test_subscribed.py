"""The ingest of all configured consumers from one copy of the log."""

from __future__ import annotations

import os
import tempfile

from driftlog.plans import ingest
from driftlog.plans.multi import ingest_all_subscribed
from tests.helpers import T0, ledger, log


def test_consumers_share_one_shuffle_of_the_log(spark, monkeypatch):
    shuffled, cluster = [], ingest.cluster_for_landing
    monkeypatch.setattr(ingest, "cluster_for_landing", lambda *args: shuffled.append(1) or cluster(*args))
    rows = [(t, part, o, "crm_users" if o else None, "x") for t in ("a", "b") for part in (0, 1) for o in range(4)]
    data = log(spark, rows + rows[:5])
    subs = spark.createDataFrame(
        [("new", "a, b,gone", "/n", False), ("late", "a", "/l", True), ("past", "a", "/p", False), ("none", "gone", "/x", False)],
        "consumer string, topic_list string, landing_root string, keep_suffix boolean",
    )
    saved = [(c, 1, "committed", "a", 0, 0, until, "202503011100", None, T0.replace(tzinfo=None)) for c, until in (("late", 3), ("past", 9))]
    work = tempfile.mkdtemp(prefix="driftlog-multi-")
    got = ingest_all_subscribed(spark, data, subs, ledger(spark, saved), work, T0).collect()
    assert sorted(tuple(r) for r in got) == [
        ("late", "a", True, 4, 1), ("new", "a", True, 6, 2), ("new", "b", True, 6, 2), ("new", "gone", False, 0, 0),
        ("none", "gone", False, 0, 0), ("past", "a", True, 0, 0),
    ]
    assert not shuffled and not os.path.exists(f"{work}/new_messages")


def test_no_consumer_has_a_known_topic(spark):
    subs = spark.createDataFrame([("c", "gone", "/x", False)], "consumer string, topic_list string, landing_root string, keep_suffix boolean")
    got = ingest_all_subscribed(spark, log(spark, []), subs, ledger(spark), tempfile.mkdtemp(prefix="driftlog-multi-"), T0)
    assert [tuple(r) for r in got.collect()] == [("c", "gone", False, 0, 0)]
