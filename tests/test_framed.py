"""Framed binary records: headers, bodies, folders and rejects."""

from __future__ import annotations

import os
import tempfile

from driftlog.plans.framed import land_framed_records, read_framed_records

BLOBS = "topic string, part_id int, msg_offset bigint, msg_key binary, payload binary"


def test_records_land_by_schema_with_their_bytes(spark):
    records = [
        (b"crm_users", b"\x00\x00\x00\x00\x07body\xff\n"),
        (b"'crm'_users_x", b"\x00\xff\xff\xff\xff"),
        (b"crm_users", b"\x00\x00\x00\x07"),
        (b"crm_users", b"\x01\x00\x00\x00\x07text"),
        (b"crm_users", None),
        (None, b"\x00\x00\x00\x00\x07x"),
        (b"a_\xff", b"\x00\x00\x00\x00\x07x"),
        (b"crm", None),
    ]
    blobs = spark.createDataFrame([("b", 0, i, k, v) for i, (k, v) in enumerate(records)] + [("b", 0, 0, *records[0])], BLOBS)
    work = tempfile.mkdtemp(prefix="driftlog-framed-")
    for _ in range(2):
        land_framed_records(blobs, f"{work}/landing", f"{work}/rejects", 1)
    got = {r.msg_offset: (r.source_system, r.table_name, r.schema_id, bytes(r.body)) for r in read_framed_records(spark, f"{work}/landing").collect()}
    assert got == {0: ("crm", "users", 7, b"body\xff\n"), 1: ("crm", "users", 2**32 - 1, b""), 6: ("a", "�", 7, b"x")}
    assert read_framed_records(spark, f"{work}/landing").count() == 3
    assert sorted(os.listdir(f"{work}/landing/source_system=crm/table_name=users")) == ["schema_id=4294967295", "schema_id=7"]
    rejects = {r.msg_offset: r.reason for r in spark.read.parquet(f"{work}/rejects").collect()}
    assert rejects == {2: "not_framed", 3: "not_framed", 4: "null_payload", 5: "null_key", 7: "bad_key"}


def test_nothing_to_land(spark):
    work = tempfile.mkdtemp(prefix="driftlog-framed-")
    land_framed_records(spark.createDataFrame([], BLOBS), f"{work}/landing", f"{work}/rejects", 1)
    assert read_framed_records(spark, f"{work}/landing").count() == 0
