"""Position documents: JSON and text parsing, rejection, and export round trips."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from driftlog.operators.offset_exchange import (
    export_json_docs,
    export_text_docs,
    import_json_docs,
    import_text_docs,
    validate_docs,
)

DOC_SCHEMA = "doc_id bigint, consumer string, topic string, fmt string, doc string, saved_at timestamp"
T0 = dt.datetime(2025, 3, 1)


def docs(spark, rows):
    return spark.createDataFrame([(i, "c", "t", fmt, doc, T0) for i, (fmt, doc) in enumerate(rows)], DOC_SCHEMA)


def positions(df):
    return sorted((r.doc_id, r.part_id, r.offset_value) for r in df.collect())


def test_json_documents(spark):
    rows = [
        ("json", '{"0":200,"1":150}'),
        ("json", '{"1":9007199254740993}'),
        ("json", "{}"),
        ("json", '{ "2" : 7 , "3":8 }'),
        ("json", '{"x":1}'),
        ("json", '{"0":"x"}'),
        ("json", '{"0":null}'),
        ("json", ""),
        ("json", None),
        ("json", '{"0":1.5}'),
        ("json", "[1]"),
        ("json", '{"0":99999999999999999999}'),
    ]
    got, rejects = import_json_docs(docs(spark, rows))
    assert positions(got) == [(0, 0, 200), (0, 1, 150), (1, 1, 9007199254740993), (3, 2, 7), (3, 3, 8)]
    assert sorted(r.doc_id for r in rejects.collect()) == [4, 5, 6, 7, 8, 9, 10, 11]


def test_text_documents(spark):
    rows = [
        ("text", "0:100,1:100"),
        ("text", "0:1,0:2,1:7"),
        ("text", "10:1,2:3"),
        ("text", "0:1,"),
        ("text", None),
        ("text", "0"),
        ("text", "0:1:2"),
        ("text", "a:1"),
        ("text", ""),
        ("text", " 0:7"),
        ("text", "0:1,,2:3"),
    ]
    got, rejects = import_text_docs(docs(spark, rows))
    assert positions(got) == [(0, 0, 100), (0, 1, 100), (1, 0, 2), (1, 1, 7), (2, 2, 3), (2, 10, 1), (3, 0, 1)]
    assert sorted(r.doc_id for r in rejects.collect()) == [5, 6, 7, 8, 9, 10]


def test_validation_counts_positions(spark):
    rows = [("json", '{"0":1,"1":2}'), ("text", "0:1,0:2"), ("text", None), ("xml", "<a/>"), ("json", None)]
    got = sorted((r.doc_id, r.valid, r.n_positions) for r in validate_docs(docs(spark, rows)).collect())
    assert got == [(0, True, 2), (1, True, 1), (2, True, 0), (3, False, None), (4, False, None)]


LEDGER = (
    "consumer string, commit_seq bigint, state string, topic string, part_id int, from_offset bigint, "
    "until_offset bigint, batch_ts string, note string, recorded_at timestamp"
)


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.integers(0, 2000), st.tuples(st.integers(0, 2**62), st.integers(0, 2**62)),
                       min_size=1, max_size=12))
def test_export_then_import_gives_back_positions(spark, parts):
    ledger = spark.createDataFrame(
        [("c", 1, "committed", "t", p, min(a, b), max(a, b), "202501010000", None, T0) for p, (a, b) in parts.items()],
        LEDGER,
    )
    as_json = export_json_docs(ledger).first().doc
    as_text = export_text_docs(ledger).first().doc
    back_json, _ = import_json_docs(docs(spark, [("json", as_json)]))
    back_text, _ = import_text_docs(docs(spark, [("text", as_text)]))
    assert {(r.part_id, r.offset_value) for r in back_json.collect()} == {(p, max(v)) for p, v in parts.items()}
    assert {(r.part_id, r.offset_value) for r in back_text.collect()} == {(p, min(v)) for p, v in parts.items()}
    assert as_text.split(",")[0].split(":")[0] == str(min(parts))
