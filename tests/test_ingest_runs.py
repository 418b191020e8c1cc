"""Run scenarios of the incremental ingest: resume, retry, caps, skips and failures."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from driftlog.operators.messages import partition_bounds
from driftlog.operators.positions import saved_positions
from driftlog.plans import ingest
from driftlog.sources import landed
from tests.helpers import T0, log, paths


def _rows(n, topic="t", part=0, key="crm_users", start=0):
    return [(topic, part, start + i, key, f"v{start + i}") for i in range(n)]


def _landed_ids(spark, p):
    return sorted(
        (r.topic, r.part_id, r.msg_offset) for r in landed.read_manifest(spark, p.landing_root).collect()
    )


def _ledger_rows(spark, p):
    return ingest.read_ledger(spark, p.ledger_path).collect()


def test_first_run_lands_everything_and_text_matches(spark):
    p = paths()
    data = _rows(5) + _rows(3, part=1, key='"crm_orders"') + [("t", 1, 3, None, "x"), ("t", 1, 4, "crm_users", None)]
    run = ingest.run_ingest(spark, log(spark, data), p, "c", T0)
    assert run.landed and run.batch_id == 1 and run.batch_ts == "202503011200"
    lines = landed.read_landed_text(spark, p.landing_root).collect()
    assert sorted((r.source_system, r.table_name, r.payload) for r in lines) == sorted(
        [("crm", "users", f"v{i}") for i in range(5)] + [("crm", "orders", f"v{i}") for i in range(3)]
    )
    rejects = spark.read.parquet(p.rejects_root).collect()
    assert sorted((r.msg_offset, r.reason) for r in rejects) == [(3, "null_key"), (4, "null_payload")]
    states = sorted((r.state, r.part_id, r.from_offset, r.until_offset) for r in _ledger_rows(spark, p))
    assert states == [("committed", 0, 0, 5), ("committed", 1, 0, 5), ("planned", 0, 0, 5), ("planned", 1, 0, 5)]


def test_second_run_with_nothing_new_adds_nothing(spark):
    p = paths()
    df = log(spark, _rows(4))
    ingest.run_ingest(spark, df, p, "c", T0)
    before = len(_ledger_rows(spark, p))
    run = ingest.run_ingest(spark, df, p, "c", T0 + dt.timedelta(minutes=1))
    assert not run.landed
    assert len(_ledger_rows(spark, p)) == before
    assert _landed_ids(spark, p) == [("t", 0, i) for i in range(4)]


def test_single_key_batch_lands(spark):
    p = paths()
    ingest.run_ingest(spark, log(spark, _rows(3, topic="orders", key="shop_orders")), p, "c", T0)
    assert len(_landed_ids(spark, p)) == 3


def test_two_runs_in_one_minute_keep_both_batches(spark):
    p = paths()
    ingest.run_ingest(spark, log(spark, _rows(3)), p, "c", T0)
    ingest.run_ingest(spark, log(spark, _rows(6)), p, "c", T0)
    batches = sorted({(r.batch_ts, r.batch_id) for r in landed.read_landed_text(spark, p.landing_root).collect()})
    assert batches == [("202503011200", 1), ("202503011200", 2)]
    assert _landed_ids(spark, p) == [("t", 0, i) for i in range(6)]


def test_failure_before_commit_is_repeated_then_growth_is_taken(spark):
    p = paths()

    def stop(run):
        raise RuntimeError("stop")

    with pytest.raises(RuntimeError, match="stop"):
        ingest.run_ingest(spark, log(spark, _rows(4)), p, "c", T0, before_commit=stop)
    grown = log(spark, _rows(7))
    rerun = ingest.run_ingest(spark, grown, p, "c", T0 + dt.timedelta(minutes=1))
    assert rerun.reused_plan and rerun.batch_id == 1 and rerun.batch_ts == "202503011200"
    nxt = ingest.run_ingest(spark, grown, p, "c", T0 + dt.timedelta(minutes=2))
    assert nxt.batch_id == 2
    assert _landed_ids(spark, p) == [("t", 0, i) for i in range(7)]


def test_gaps_count_messages_not_offsets(spark):
    p = paths()
    df = log(spark, [("t", 0, o, "a_b", "x") for o in (0, 1, 5)])
    ingest.run_ingest(spark, df, p, "c", T0)
    assert len(_landed_ids(spark, p)) == 3
    assert [r.until_offset for r in _ledger_rows(spark, p) if r.state == "committed"] == [6]


def test_position_past_end_fails_and_writes_nothing(spark):
    p = paths()
    ingest.skip_to_latest(spark, log(spark, _rows(9)), p.ledger_path, "c", "t", T0)
    with pytest.raises(ingest.PositionPastEnd):
        ingest.run_ingest(spark, log(spark, _rows(5)), p, "c", T0)
    assert not spark.read.parquet(p.ledger_path).where("state = 'planned'").take(1)
    from driftlog.workspace import path_exists

    assert not path_exists(spark, p.landing_root)


def test_every_key_invalid_goes_to_rejects_and_advances(spark):
    p = paths()
    run = ingest.run_ingest(spark, log(spark, _rows(4, key="nokey")), p, "c", T0)
    assert run.landed
    assert spark.read.parquet(p.rejects_root).count() == 4
    assert [r.until_offset for r in _ledger_rows(spark, p) if r.state == "committed"] == [4]


def test_capped_runs_land_the_same_as_one_run(spark):
    data = _rows(23) + _rows(7, part=1, start=100)
    capped, whole = paths(), paths()
    runs = ingest.run_until_caught_up(spark, log(spark, data), capped, "c", cap=5, run_time=T0)
    ingest.run_ingest(spark, log(spark, data), whole, "c", T0)
    assert len(runs) == 5
    assert _landed_ids(spark, capped) == _landed_ids(spark, whole)


def test_capped_runs_plan_the_backlog_once(spark, monkeypatch):
    planned, p = [], paths()
    plan = ingest.plan_ranges
    monkeypatch.setattr(ingest, "plan_ranges", lambda *args: planned.append(1) or plan(*args))
    runs = ingest.run_until_caught_up(spark, log(spark, _rows(9)), p, "c", cap=3, run_time=T0)
    assert [r.batch_id for r in runs] == [1, 2, 3]
    assert len(planned) == 2  # once for the backlog, once to see that nothing is left
    rows = sorted((r.commit_seq, r.state, r.from_offset, r.until_offset) for r in _ledger_rows(spark, p))
    assert rows == [(n, state, 3 * n - 3, 3 * n) for n in (1, 2, 3) for state in ("committed", "planned")]


def test_skip_to_latest_then_run_lands_nothing(spark):
    p = paths()
    df = log(spark, _rows(5))
    appended = ingest.skip_to_latest(spark, df, p.ledger_path, "c", "t", T0).collect()
    assert [(r.from_offset, r.until_offset, r.state) for r in appended] == [(5, 5, "committed")]
    assert not ingest.run_ingest(spark, df, p, "c", T0).landed


def test_repeated_deliveries_land_once_and_order_holds_in_files(spark):
    p = paths()
    data = _rows(50) + _rows(10)
    ingest.run_ingest(spark, log(spark, data), p, "c", T0)
    lines = landed.read_text_lines(spark, p.landing_root + "/source_system=crm/table_name=users")
    assert [r.line for r in lines.collect()] == [f"v{i}" for i in range(50)]


def test_routed_write_shuffles_once(spark):
    df = log(spark, _rows(10))
    clustered = ingest.prepare_landing(df, 1, "202503011200")
    plan = clustered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_saved_positions_on_other_logs_are_ignored_and_bounds_scan_is_pushed(spark):
    p = paths()
    other = log(spark, _rows(3, topic="other"))
    ingest.run_ingest(spark, other, p, "c", T0)
    df = log(spark, _rows(4) + _rows(2, start=10))
    run = ingest.run_ingest(spark, df, p, "c", T0 + dt.timedelta(minutes=1))
    assert run.landed
    assert [i for i in _landed_ids(spark, p) if i[0] == "t"] == [("t", 0, o) for o in (0, 1, 2, 3, 10, 11)]
    stored = tempfile.mkdtemp(prefix="driftlog-log-") + "/messages.parquet"
    df.write.parquet(stored)
    ledger = ingest.read_ledger(spark, p.ledger_path)
    saved = saved_positions(ledger).select("topic", "part_id", F.col("resume_offset").alias("saved")).collect()
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = partition_bounds(ingest.rows_past_saved(spark.read.parquet(stored), saved))
        scan = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    log_scans = [line for line in scan.splitlines() if "PushedFilters" in line and "messages.parquet" in line]
    assert any("GreaterThanOrEqual(msg_offset,11)" in line for line in log_scans)
    ahead = log(spark, _rows(1, topic="other"))
    with pytest.raises(ingest.PositionPastEnd):
        ingest.run_ingest(spark, ahead, p, "c", T0 + dt.timedelta(minutes=2))


def test_reports_run_without_python_udfs(spark, sf001):
    import inspect

    from driftlog.plans import reports

    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ != reports.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] != ["spark", "base_dir"]:
            continue
        if any(p.default is inspect.Parameter.empty for p in params[2:]):
            continue
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_plan_with_many_saved_partitions_matches_brute_force(spark):
    p = paths()
    n = 300
    first = [row for part in range(n) for row in _rows(3, part=part)]
    ingest.run_ingest(spark, log(spark, first), p, "c", T0)
    grown = [row for part in range(n) for row in _rows(3 + part % 4, part=part)]
    unsaved = _rows(3, part=n, start=5)
    ledger = ingest.read_ledger(spark, p.ledger_path)
    plan = ingest.plan_ranges(ledger, log(spark, grown + unsaved), "c")
    got = sorted((r.part_id, r.saved, r.end_offset, r.from_offset, r.until_offset) for r in plan.collect())
    want = [(part, 3, 3 + part % 4, 3, 3 + part % 4) for part in range(n)] + [(n, None, 8, 5, 8)]
    assert got == want


def test_many_partitions_ending_before_their_saved_positions_fail_the_run(spark):
    p = paths()
    n = 266
    ingest.run_ingest(spark, log(spark, [row for part in range(n) for row in _rows(5, part=part)]), p, "c", T0)
    shrunk = [row for part in range(n) for row in _rows(2, part=part)]
    with pytest.raises(ingest.PositionPastEnd):
        ingest.run_ingest(spark, log(spark, shrunk), p, "c", T0 + dt.timedelta(minutes=1))
