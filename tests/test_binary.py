"""Binary logs: decoding and Avro landing checked row by row against plain Python."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from driftlog.plans import landing, reports


def _blob_rows(folder):
    table = pq.read_table(os.path.join(folder, "blob_messages.parquet"))
    return table.to_pylist()


def _route(key):
    if key is None:
        return None
    clean = key.replace('"', "").replace("'", "")
    if "_" not in clean:
        return None
    first, rest = clean.split("_", 1)
    second = rest.split("_", 1)[0]
    return (first, second) if first and second else None


def test_decoding_replaces_invalid_sequences(spark, odd_dir):
    expected = sorted(
        (
            r["topic"], r["part_id"], r["msg_offset"],
            None if r["msg_key"] is None else r["msg_key"].decode("utf-8", "replace"),
            None if r["payload"] is None else r["payload"].decode("utf-8", "replace"),
        )
        for r in _blob_rows(odd_dir)
    )
    got = sorted(
        (r.topic, r.part_id, r.msg_offset, r.msg_key, r.payload)
        for r in reports.decode_messages(spark, odd_dir).collect()
    )
    assert got == expected


def test_bad_bytes_flag(spark, odd_dir):
    def bad(b):
        if b is None:
            return False
        try:
            b.decode("utf-8")
            return False
        except UnicodeDecodeError:
            return True

    expected = sorted((r["topic"], r["part_id"], r["msg_offset"], bad(r["msg_key"]) or bad(r["payload"]))
                      for r in _blob_rows(odd_dir))
    got = sorted((r.topic, r.part_id, r.msg_offset, r.bad_bytes) for r in reports.decode_messages(spark, odd_dir).collect())
    assert got == expected


def test_avro_landing_matches_brute_force(spark, odd_dir):
    expected = {}
    for r in _blob_rows(odd_dir):
        key = None if r["msg_key"] is None else r["msg_key"].decode("utf-8", "replace")
        route = _route(key)
        if route is None or r["payload"] is None:
            continue
        expected[(r["topic"], r["part_id"], r["msg_offset"])] = (*route, key, bytes(r["payload"]))
    got = {
        (r.topic, r.part_id, r.msg_offset): (r.source_system, r.table_name, r.msg_key, bytes(r.payload))
        for r in landing.blob_avro_ingest(spark, odd_dir).collect()
    }
    assert got == expected
