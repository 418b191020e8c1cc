"""Change records applied in one run and in several, and one run at a time for a consumer."""

from __future__ import annotations

import tempfile
import threading

import pytest
from driftlog.plans.change_table import build_table, with_change
from tests.helpers import log

PAYLOADS = {
    '{"id":5,"op":"c"}': True,
    ' {"op":"d","id":-5}\n': True,
    '{"id":5,"op":"c","tags":["]"]}': True,
    '{"id":5,"op":"c"} | memo': False,
    '{"id":5,"op":"c"}]': False,
    '{"id":5,"op":"c"}] {}': False,
    '{"id":5,"op":"c"},{"id":6}': False,
    '{"id":"5","op":"c"}': False,
    '{"id":5.0,"op":"c"}': False,
    '{"id":5,"op":"x"}': False,
    '[{"id":5,"op":"c"}]': False,
    "": False,
}


def test_only_whole_objects_are_changes(spark):
    rows = with_change(log(spark, [("t", 0, i, "a_b", p) for i, p in enumerate(PAYLOADS)])).collect()
    assert {r.payload: r.reason is None for r in rows} == PAYLOADS


def test_several_runs_give_the_rows_of_one(spark):
    ops = ["c", "u", "d", "r", "u", "d"]
    changes = [("t", part, o, f"crm_{'ab'[o % 2]}", f'{{"id":{(o * 7) % 13},"op":"{ops[(o * 5 + part) % 6]}"}}') for part in (0, 1) for o in range(90)]
    data, work = log(spark, changes + changes[:9] + [("t", 0, 95, None, "x")]), tempfile.mkdtemp(prefix="driftlog-changes-")
    rows = lambda path: {tuple(r) for r in spark.read.parquet(path).where("op <> 'd'").select("source_system", "table_name", "part_id", "row_id", "msg_offset", "payload").collect()}
    build_table(data, f"{work}/whole", f"{work}/rejects")
    previous = None
    for run, span in enumerate([(0, 40), (20, 60), (0, 99)]):
        build_table(data.where(f"msg_offset between {span[0]} and {span[1]}"), f"{work}/{run}", f"{work}/rejects-{run}", previous)
        previous = spark.read.parquet(f"{work}/{run}")
    last = {}
    for _, part, o, key, payload in changes:
        last[key[4:], part, (o * 7) % 13] = (o, payload)
    want = {("crm", table, part, row, o, p) for (table, part, row), (o, p) in last.items() if '"op":"d"' not in p}
    assert rows(f"{work}/whole") == rows(f"{work}/2") == want
