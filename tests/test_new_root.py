"""A ledger that goes on with another landing root."""

from __future__ import annotations

from driftlog.plans import ingest
from driftlog.sources import landed
from tests.helpers import T0, ledger, log, paths


def test_unfinished_plans_of_another_root_are_new_messages(spark):
    p = paths()
    rows = [("c", 2, state, "t", part, 0, 3, "202503011100", None, T0.replace(tzinfo=None)) for state, part in (("planned", 0), ("planned", 1), ("committed", 0))]
    ingest.copy_ledger(spark, ingest.new_root_ledger(ledger(spark, rows)), p.ledger_path)
    data = log(spark, [("t", part, o, "crm_users", "x") for part in (0, 1) for o in range(5)])
    assert [(r.batch_id, r.reused_plan) for r in ingest.run_until_new(spark, data, p, "c", T0)] == [(3, False)]
    got = sorted((r.batch_id, r.part_id, r.msg_offset) for r in landed.read_manifest(spark, p.landing_root).collect())
    assert got == [(3, 0, 3), (3, 0, 4)] + [(3, 1, o) for o in range(5)]
