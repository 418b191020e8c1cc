"""Runs that stopped before or during their commit, and logs of many topics and files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from driftlog.operators.messages import partition_bounds
from driftlog.operators.positions import pending_ranges, scan_ranges
from driftlog.plans import ingest
from driftlog.sources import landed
from tests.helpers import T0, ledger, log, paths

LATER = T0 + dt.timedelta(minutes=9)


def _rows(topic, part, offsets, key="crm_users"):
    return [(topic, part, o, key, f"v{o}") for o in offsets]


def _entry(seq, state, part, start, end, topic="t", consumer="c"):
    return (consumer, seq, state, topic, part, start, end, f"20250301120{seq}", None, T0.replace(tzinfo=None))


def _batches(spark, p):
    return sorted((r.batch_id, r.part_id, r.msg_offset) for r in landed.read_manifest(spark, p.landing_root).collect())


def test_a_partly_committed_run_is_finished_in_place_before_new_work(spark):
    p = paths()
    rows = [_entry(1, s, part, 0, 3) for s in ("planned", "committed") for part in (0, 1)]
    rows += [_entry(2, "planned", part, 3, 5) for part in (0, 1)] + [_entry(2, "committed", 0, 3, 5), _entry(2, "planned", 7, 0, 9, "elsewhere")]
    ingest.copy_ledger(spark, ledger(spark, rows + rows[:2]), p.ledger_path)
    data = log(spark, _rows("t", 0, range(6)) + _rows("t", 1, range(6)))
    repeated = ingest.run_ingest(spark, data, p, "c", LATER)
    assert (repeated.batch_id, repeated.batch_ts, repeated.reused_plan) == (2, "202503011202", True)
    assert _batches(spark, p) == [(2, part, o) for part in (0, 1) for o in (3, 4)]
    done = ingest.read_ledger(spark, p.ledger_path).where("state = 'committed' and commit_seq = 2").collect()
    assert sorted((r.topic, r.part_id) for r in done) == [("t", 0), ("t", 1)]
    assert ingest.recover_open_runs(spark, data, p, "c").isEmpty()
    assert ingest.run_ingest(spark, data, p, "c", LATER).batch_id == 3
    assert _batches(spark, p)[4:] == [(3, 0, 5), (3, 1, 5)]


def test_ranges_that_a_later_run_committed_are_not_repeated(spark):
    p = paths()
    rows = [_entry(1, "planned", part, 0, 4) for part in (0, 1, 2)] + [_entry(2, "committed", 1, 0, 6), _entry(1, "committed", 2, 0, 4)]
    ingest.copy_ledger(spark, ledger(spark, rows), p.ledger_path)
    data = log(spark, [row for part in (0, 1, 2) for row in _rows("t", part, range(6))])
    got = ingest.recover_open_runs(spark, data, p, "c").collect()
    assert sorted((r.batch_id, r.part_id, r.was_open) for r in got) == [(1, 0, True), (1, 2, False)]


def test_old_plan_and_new_messages_land_in_one_call(spark):
    p = paths()
    ingest.copy_ledger(spark, ledger(spark, [_entry(1, "planned", 0, 0, 2)]), p.ledger_path)
    runs = ingest.run_until_new(spark, log(spark, _rows("t", 0, range(5))), p, "c", LATER)
    assert [r.batch_id for r in runs] == [1, 2]
    assert _batches(spark, p) == [(1, 0, 0), (1, 0, 1), (2, 0, 2), (2, 0, 3), (2, 0, 4)]


@pytest.fixture(scope="module")
def many_topics(spark):
    """A stored log of 10,000 topics with three messages each, in files by offset."""
    root = tempfile.mkdtemp(prefix="driftlog-topics-") + "/messages.parquet"
    rows = spark.range(30_000).select(
        F.concat(F.lit("t."), (F.col("id") % 10_000).cast("string")).alias("topic"),
        F.lit(0).alias("part_id"),
        F.floor(F.col("id") / 10_000).cast("bigint").alias("msg_offset"),
        F.lit("crm_users").alias("msg_key"),
        F.col("id").cast("string").alias("payload"),
        F.current_timestamp().alias("msg_ts"),
        F.lit(0).alias("ts_type"),
    )
    for offset in range(3):
        rows.where(F.col("msg_offset") == offset).coalesce(1).write.mode("append").parquet(root)
    return root


def test_thousands_of_topics_are_planned_scanned_and_resumed(spark, many_topics):
    data, p = spark.read.parquet(many_topics), paths()
    ranges = partition_bounds(data).select("topic", "part_id", (F.col("end_offset") - 1).alias("from_offset"), F.col("end_offset").alias("until_offset"))
    assert scan_ranges(data, ranges).count() == 10_000
    index = f"{tempfile.mkdtemp(prefix='driftlog-index-')}/index"
    ingest.run_ingest(spark, data.where("msg_offset < 2"), p, "c", T0)
    assert ingest.run_ingest(spark, data, p, "c", LATER, index_path=index).batch_id == 2
    per_batch = landed.read_manifest(spark, p.landing_root).groupBy("batch_id").agg(F.count("*"), F.min("msg_offset")).collect()
    assert sorted(map(tuple, per_batch)) == [(1, 20_000, 0), (2, 10_000, 2)]


def _files_read(frame):
    """Files that the scan of an executed plan opened."""
    frame.collect()
    todo, found = [frame._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if node.metrics().contains("numFiles"):
            found += node.metrics().get("numFiles").get().value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_pending_counts_of_a_thousand_consumers(spark):
    offsets = [o for o in range(400) if o % 7]
    saved = {f"c{i}": (i * 37) % 430 for i in range(1000)}
    data = log(spark, _rows("t", 0, offsets) + _rows("t", 0, offsets[:50]))
    rows = ledger(spark, [_entry(1, "committed", 0, 0, at, consumer=c) for c, at in saved.items()])
    pending = pending_ranges(rows, data)
    assert {(r.consumer, r.from_offset, r.n_messages) for r in pending.collect()} == {(c, at, sum(o >= at for o in offsets)) for c, at in saved.items() if at < 399}
