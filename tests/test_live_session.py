"""Ingests in a session that lives on while the log and the ledger change."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest

from driftlog.operators.offset_exchange import import_json_docs, import_text_docs
from driftlog.operators.routes import route_daily_volume, route_minute_counts
from driftlog.plans.ingest import read_ledger, run_ingest, run_until_caught_up
from driftlog.sinks.files import REJECTS_SCHEMA
from driftlog.sources.landed import read_manifest
from driftlog.workspace import read_written
from tests.helpers import log, paths


def _landed(spark, where):
    rows = read_manifest(spark, where.landing_root).collect()
    return sorted((r.topic, r.part_id, r.msg_offset) for r in rows)


def _messages(topic, part, offsets):
    return [(topic, part, o, "core_a", f"v{o}") for o in offsets]


def test_files_that_arrive_later_are_landed_in_the_same_session(spark):
    """The new file is copied in behind Spark's back, as another process would write it."""
    folder = tempfile.mkdtemp(prefix="driftlog-log-")
    log(spark, _messages("t", 0, range(5))).coalesce(1).write.parquet(f"{folder}/log")
    log(spark, _messages("t", 0, range(5, 9)) + _messages("u", 3, range(2))).coalesce(1).write.parquet(f"{folder}/more")
    where = paths()
    run = lambda: run_ingest(spark, spark.read.parquet(f"{folder}/log"), where, "c")
    assert run().landed
    assert not run().landed
    for i, file in enumerate(glob.glob(f"{folder}/more/part-*")):
        shutil.copy(file, os.path.join(folder, "log", f"part-9{i}.parquet"))
    assert run().landed
    assert _landed(spark, where) == [("t", 0, o) for o in range(9)] + [("u", 3, 0), ("u", 3, 1)]


@pytest.mark.parametrize("again", [{"topics": ["a"]}, {"cap": 1}])
def test_a_repeated_plan_is_landed_whole(spark, again):
    rows = log(spark, _messages("a", 0, range(4)) + _messages("b", 0, range(4)))
    where = paths()

    def stop(_run):
        raise RuntimeError("stopped before the commit")

    with pytest.raises(RuntimeError, match="stopped"):
        run_ingest(spark, rows, where, "c", before_commit=stop)
    assert run_ingest(spark, rows, where, "c", **again).reused_plan
    assert not run_ingest(spark, rows, where, "c").landed
    assert _landed(spark, where) == [(t, 0, o) for t in "ab" for o in range(4)]
    done = read_ledger(spark, where.ledger_path).where("state = 'committed'").collect()
    assert sorted((r.topic, r.from_offset, r.until_offset) for r in done) == [("a", 0, 4), ("b", 0, 4)]


def test_a_log_without_rejects_reads_back_as_none(spark):
    where = paths()
    run_until_caught_up(spark, log(spark, _messages("t", 0, range(3))), where, "c", cap=2)
    assert read_written(spark, where.rejects_root, REJECTS_SCHEMA).count() == 0
    assert read_written(spark, where.rejects_root + "/absent", REJECTS_SCHEMA).count() == 0


def test_long_documents_parse_and_trailing_line_breaks_do_not(spark):
    n = 100_000
    text = ",".join(f"{i}:{i * 2}" for i in range(n)) + ",7:1"
    json = "{" + ",".join(f'"{i}":{i * 2}' for i in range(n)) + "}"
    at = dt.datetime(2025, 3, 1)
    rows = [(1, "c", "t", "text", text, at), (2, "c", "t", "json", json, at)]
    rows += [(3 + i, "c", "t", "text", doc, at) for i, doc in enumerate(["0:1\n", "0:1,\n", "0:1,"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, consumer string, topic string, fmt string, doc string, saved_at timestamp")
    found, rejects = import_text_docs(docs)
    assert found.where("doc_id = 1").count() == n
    assert found.where("doc_id = 1 and part_id = 7").first().offset_value == 1
    assert sorted(r.doc_id for r in rejects.collect()) == [3, 4]
    assert import_json_docs(docs)[0].count() == n


def test_days_and_minutes_are_utc_in_any_session_zone(spark):
    rows = log(spark, _messages("t", 0, [0, 50_000]))
    minutes, days = (sorted(map(tuple, f(rows).collect())) for f in (route_minute_counts, route_daily_volume))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert sorted(map(tuple, route_minute_counts(rows).collect())) == minutes
        assert sorted(map(tuple, route_daily_volume(rows).collect())) == days
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
