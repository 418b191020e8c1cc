"""What texts say: personal data, toxicity, benchmark items and licences."""

from __future__ import annotations

import random
import re

from driftlog.llm.decontamination import benchmark_leaks
from driftlog.llm.licences import RULES, SENTENCES, TELLTALE, licences
from driftlog.llm.personal_data import KINDS, personal_spans, sanitised
from driftlog.llm.toxicity import model_of, score
from tests.llm.conftest import prose

DOCS = "doc_id long, text string"


def test_personal_data_in_odd_places(spark, odd_docs, no_docs):
    """All addresses and numbers are made up for this test."""
    texts = {
        1: ("a@b.c+d@e.f 1.2.3.4.5.6.7.8 999.1.1.1", ["email:0:5", "email:5:11", "ip:12:19", "ip:20:27"]),
        2: ("4111 1111 1111 1111, 4111-1111-1111-1112 +49 (30) 1234567", ["card:0:19", "phone:41:57"]),
        3: ("𝒳 a@b.co 𝒳" + "9" * 50, ["email:2:8"]),
        4: ("x@y" + ".z" * 6000 + " " + "1 " * 9000, ["email:0:12003"]),
        5: (None, []),
    }
    got = personal_spans(spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], DOCS)).collect()
    assert {r.doc_id: [f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in r.spans] for r in got} == {i: s for i, (_, s) in texts.items()}
    assert personal_spans(odd_docs).count() == odd_docs.count()
    assert personal_spans(no_docs).count() == 0


def test_personal_data_by_the_thousand(spark):
    """Made-up addresses in one text, more than one slice of them and far beyond one part of the text."""
    rng = random.Random(6)
    text = "".join(f"{prose(rng, rng.randint(0, 9))} 𝒳é u{i}@x.org 10.0.{i % 300}.1," for i in range(3000))
    want = [("email", *m.span()) for m in re.finditer(r"u[0-9]+@x\.org", text)]
    want += [("ip", *m.span()) for m in re.finditer(r"10\.0\.([0-9]+)\.1", text) if int(m[1]) <= 255]
    (got,) = personal_spans(spark.createDataFrame([(1, text)], DOCS)).collect()
    assert [(KINDS[s.kind], s.start, s.end) for s in got.spans] == sorted(want, key=lambda s: s[1])


def test_terms_that_give_an_address_away(spark):
    """Invented people: a name that stands by one address alone reveals it, a common word does not."""
    rng = random.Random(3)
    rows = [(i, f"{prose(rng, 5)} mail Quillona at q@x.org {prose(rng, 5)}") for i in range(6)]
    rows += [(i, f"{prose(rng, 5)} mail somebody at p{i}@x.org {prose(rng, 5)}") for i in range(6, 80)]
    docs = spark.createDataFrame(rows, DOCS)
    spans = personal_spans(docs)
    texts = {r.doc_id: r.text for r in sanitised(docs, spans).collect()}
    assert all("mail [TERM] at [EMAIL]" in texts[i] for i in range(6))
    assert all("mail somebody at [EMAIL]" in texts[i] for i in range(6, 80))


def test_terms_are_weighed_by_the_corpus_and_marked_everywhere(spark):
    """Invented people and addresses: a short name also goes far from its address, an everyday word stays."""
    rng = random.Random(4)
    rows = [(i, f"Ada {prose(rng, 40)} usually mail Ada at q@x.org {prose(rng, 40)} with ADA.") for i in range(6)]
    rows += [(i, f"{prose(rng, 20)} usually mail at {prose(rng, 20)}") for i in range(6, 200)]
    docs = spark.createDataFrame(rows, DOCS)
    texts = {r.doc_id: r.text for r in sanitised(docs, personal_spans(docs)).collect()}
    for i in range(6):
        assert texts[i].startswith("[TERM] ") and texts[i].endswith("with [TERM].")
        assert "usually mail [TERM] at [EMAIL]" in texts[i]


def test_toxicity_is_learnt_and_holds_on_unseen_texts(spark, no_docs):
    """Invented prose; made-up insults mark the toxic texts."""
    rng = random.Random(9)
    rows = [(i, prose(rng, 60) + (" you grobnik and plorfhead " if i % 4 == 0 else " ") + prose(rng, 20), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None)], DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300] + [(5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score(docs, model_of(docs, labels)).collect()}
    assert sum((got[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 300) >= 97
    assert 0 <= got[1000] < 0.5 and len(got) == 401
    nothing = model_of(docs, labels.limit(0))
    assert score(no_docs, nothing).count() == 0


def test_benchmark_items_also_with_other_numbers(spark, odd_docs, no_docs):
    item = "Anna buys 12 apples for 3 dollars each and then sells 5 apples to her friend Tom for 4 dollars each."
    told = item.replace("12", "97").replace("3 ", "8 ").replace("Tom", "Wim")
    rng = random.Random(1)
    docs = spark.createDataFrame([(1, f"{prose(rng, 30)}. {told} {prose(rng, 9)}"), (2, prose(rng, 90)), (3, None), (4, "12 apples for 3 dollars"), (5, item)], DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()) == [(1, 7), (5, 7)]
    assert benchmark_leaks(odd_docs, benchmark).count() == benchmark_leaks(no_docs, benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_items_of_numbers(spark):
    items = ["What is the capital of France?", "Add 12 34 56 78 90 11 22 33 44 and 55", "2 plus 2"]
    asked = [f"some words before {items[0]} Paris", f"they said: {items[1]} now", f"so {items[2]} is", "what is the capital", "Add 12 34 56 99 90 11 22 34 44 and 55", "2 plus 3"]
    docs, benchmark = (spark.createDataFrame(list(enumerate(t)), DOCS) for t in (asked, items))
    got = benchmark_leaks(docs, benchmark.withColumnRenamed("doc_id", "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (1, 1), (2, 2)]


def test_an_item_with_one_of_two_equal_numbers_changed(spark):
    item = "There are 12 red birds on the old roof and after a while 12 more come from the wide field behind the house to sit there"
    docs = spark.createDataFrame([(1, item.replace("12 more", "15 more"))], DOCS)
    got = benchmark_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [r.doc_id for r in got] == [1]


def test_licences(spark, odd_docs, no_docs):
    assert all(re.search(TELLTALE, s) for s in SENTENCES.values())
    wrapped = SENTENCES["permission-mit"].replace(" the ", "\nthe ") + "\n\n" + SENTENCES["keep-notice-mit"]
    texts = ["words\nReleased under the MIT License.", wrapped, SENTENCES["permission-mit"], "Get a licence", None]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    assert sorted((r.doc_id, r.licence) for r in licences(docs).collect()) == [(0, "MIT"), (1, "MIT")]
    assert licences(odd_docs).count() == licences(no_docs).count() == 0


def test_every_licence_is_found_by_its_own_text(spark):
    ways = [(licence, " ".join(SENTENCES[name] for name in way)) for licence, ways in RULES.items() for way in ways]
    texts = [t for _, text in ways for t in (text, f"Some words\n{text}\nmore", "# " + text.replace(" ", "\n# "))]
    got = licences(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(3 * i + k, licence) for i, (licence, _) in enumerate(ways) for k in range(3)]


def test_licences_on_one_line_and_over_several(spark):
    text = "words\nReleased under the MIT License.\n\nLicensed under the Apache License,\nVersion 2.0."
    assert {r.licence for r in licences(spark.createDataFrame([(1, text)], DOCS)).collect()} == {"MIT", "Apache-2.0"}
