"""Payload round trips through the text, pair, value, SequenceFile and Avro sinks."""

from __future__ import annotations

import glob
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from driftlog.plans import landing
from driftlog.sinks import files
from driftlog.sources import landed, tables
from tests.helpers import T0, log, paths
from driftlog.plans import ingest

BINARY = [b"plain", b"plain", b"", "naïve 日本".encode(), b"a\nb", b"a\xffb", b"\x00\x00\x00\x00\x07body"]


def test_text_landing_keeps_payloads_verbatim(spark):
    p = paths()
    payloads = ["plain", "plain", "", "naïve 日本", "a\nb", "tab\there", None]
    data = [("t", 0, i, "a_b", v) for i, v in enumerate(payloads)]
    ingest.run_ingest(spark, log(spark, data), p, "c", T0)
    lines = [r.payload for r in landed.read_landed_text(spark, p.landing_root).collect()]
    assert sorted(lines) == sorted(["plain", "plain", "", "naïve 日本", "a", "b", "tab\there"])


def test_sequencefile_round_trip_keeps_bytes(spark):
    target = tempfile.mkdtemp(prefix="driftlog-seq-") + "/out"
    df = spark.createDataFrame([(bytearray(b),) for b in BINARY], "payload binary")
    files.write_sequence_file(df, target)
    back = sorted(bytes(r.payload) for r in landed.read_sequence_file(spark, target).collect())
    assert back == sorted(BINARY)


def test_sequencefile_of_no_rows(spark):
    target = tempfile.mkdtemp(prefix="driftlog-seq-") + "/out"
    files.write_sequence_file(spark.createDataFrame([], "payload binary"), target)
    assert landed.read_sequence_file(spark, target).count() == 0


def test_avro_landing_keeps_bytes_and_rejects(spark):
    work = tempfile.mkdtemp(prefix="driftlog-avro-")
    rows = [("b", 0, i, bytearray(b"core_blob"), bytearray(v)) for i, v in enumerate(BINARY)]
    rows += [("b", 0, 100, None, bytearray(b"x")), ("b", 0, 101, bytearray(b"core_blob"), None),
             ("b", 0, 102, bytearray(b"core_\xffx"), bytearray(b"y"))]
    df = spark.createDataFrame([r + (T0.replace(tzinfo=None),) for r in rows],
                               "topic string, part_id int, msg_offset bigint, msg_key binary, payload binary, msg_ts timestamp")
    landing.land_blobs_avro(spark, df, f"{work}/l", f"{work}/r", 1)
    back = landed.read_avro(spark, f"{work}/l", landing.BLOB_AVRO_SCHEMA).collect()
    assert sorted(bytes(r.payload) for r in back if r.msg_offset < 100) == sorted(BINARY)
    assert {r.table_name for r in back if r.msg_offset == 102} == {"�x"}
    assert sorted((r.msg_offset, r.reason) for r in spark.read.parquet(f"{work}/r").collect()) == [
        (100, "null_key"), (101, "null_payload")]


def test_documents_round_trip_through_sequencefile(spark, sf001):
    target = tempfile.mkdtemp(prefix="driftlog-seq-") + "/docs"
    docs = tables.read_table(spark, sf001, "documents").select(F.encode("text", "UTF-8").alias("payload"))
    files.write_sequence_file(docs, target)
    digest = lambda rows: sorted(hashlib.sha256(bytes(r.payload)).hexdigest() for r in rows)
    assert digest(landed.read_sequence_file(spark, target).collect()) == digest(docs.collect())


def test_pair_sink_prints_null_keys(spark):
    target = tempfile.mkdtemp(prefix="driftlog-pair-") + "/out"
    df = spark.createDataFrame([("k", "v"), (None, "v")], "msg_key string, payload string")
    files.write_pair_text(df, target)
    assert sorted(r.line for r in landed.read_text_lines(spark, target).collect()) == ["(k,v)", "(null,v)"]


def test_value_sink_refuses_existing_location(spark):
    target = tempfile.mkdtemp(prefix="driftlog-val-") + "/out"
    df = spark.createDataFrame([("a",), ("",)], "payload string")
    files.write_value_text(spark, df, target)
    with pytest.raises(FileExistsError):
        files.write_value_text(spark, df, target)
    assert sorted(r.line for r in landed.read_text_lines(spark, target).collect()) == ["", "a"]


def test_bounded_landing_caps_lines_per_file_and_keeps_order(spark):
    p = paths()
    data = [("t", part, o, "hot_route", f"{part}:{o}") for part in (0, 1) for o in range(23)]
    data += [("t", 0, 100, "cold_route", "c")]
    clustered = ingest.prepare_landing(log(spark, data), 1, "202503011200")
    ingest.land_batch(clustered, p, max_records_per_file=5)
    lines = landed.read_landed_text(spark, p.landing_root).withColumn("_f", F.col("_metadata.file_path"))
    per_file = {}
    for r in lines.collect():
        per_file.setdefault((r.source_system, r._f), []).append(r.payload)
    assert all(len(v) <= 5 for v in per_file.values())
    assert sum(len(v) for k, v in per_file.items() if k[0] == "hot") == 46
    assert len([k for k in per_file if k[0] == "hot"]) >= 10
    for values in per_file.values():
        offsets = [(int(v.split(":")[0]), int(v.split(":")[1])) for v in values if ":" in v]
        assert offsets == sorted(offsets)
