"""Duplicates of whole texts, near texts and passages, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from driftlog.llm import jaccard_join, repeated_substrings
from driftlog.llm.chunk_dedup import repeated_passages
from driftlog.llm.components import connected_components
from driftlog.llm.exact_dedup import content_sort
from driftlog.llm.jaccard_join import jaccard_components
from driftlog.llm.repeated_substrings import without_repeats
from tests.llm.conftest import prose


def test_equal_texts(spark, odd_docs, odd_texts, no_docs):
    groups = defaultdict(list)
    for i, t in odd_texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = content_sort(odd_docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want and len(got) == len(want)
    assert content_sort(no_docs).count() == 0


def test_a_repeated_row_is_kept_once(spark):
    rows = content_sort(spark.createDataFrame([(1, "x")] * 3 + [(None, "x")], "doc_id long, text string")).collect()
    assert sorted(r.kept for r in rows) == [False, False, False, True]
    assert {r.keep_id for r in rows} == {1} and {r.group_size for r in rows} == {4}


def _shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_texts(odd_docs, odd_texts, no_docs):
    sets = {i: _shingles(t) for i, t in odd_texts.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = jaccard_components(odd_docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert jaccard_components(no_docs).count() == 0


def test_near_copies_meet_once_and_not_for_each_signature(spark, monkeypatch):
    rng = random.Random(8)
    base, met = prose(rng, 600).split(), []
    texts = [" ".join(w if rng.random() > 0.01 else "changed" for w in base) for _ in range(30)]
    across = jaccard_join._across
    monkeypatch.setattr(jaccard_join, "_across", lambda members, *more: met.append(members.count()) or across(members, *more))
    got = jaccard_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}
    assert 29 <= met[0] <= 10 * len(texts)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(51)} | {99: 99, 100: 99}


def test_repeated_strings(odd_docs, odd_texts, no_docs):
    texts = {i: (t or "").encode() for i, t in odd_texts.items()}
    seen = Counter(t[p : p + 200] for t in texts.values() for p in range(len(t) - 199))
    for r in without_repeats(odd_docs).collect():
        text = texts[r.doc_id]
        gone = bytearray(len(text))
        for p in range(len(text) - 199):
            if seen[text[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        left = bytes(c for c, g in zip(text, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(text), sum(gone), hashlib.sha256(left).hexdigest())
        assert r.n_spans == len(re.findall(b"\1+", bytes(gone)))
    assert without_repeats(no_docs).count() == 0


def test_large_groups_of_one_gram_are_spread(odd_docs, monkeypatch):
    """Whole groups never reach the step that decides them within a task."""
    want = sorted(map(str, without_repeats(odd_docs).collect()))
    monkeypatch.setattr(repeated_substrings, "LARGE_GROUP", 1)
    monkeypatch.setattr(repeated_substrings, "_last_digits", lambda depth: lambda batches: (1 // 0 for b in batches if b.num_rows))
    assert sorted(map(str, without_repeats(odd_docs).collect())) == want


def test_large_groups_shrink_by_longer_digits(spark, monkeypatch):
    """A place is dealt again at most once for either half, not for each string, and no string is lost."""
    rng, depth, dealt = random.Random(5), repeated_substrings.Depth(length=24, gram=8), []
    shared = "".join(rng.choices("abcdefgh", k=40))
    texts = ["".join(rng.choices("ab", k=20)) + shared[rng.randint(0, 12) : rng.randint(22, 40)] + "".join(rng.choices("ab", k=20)) for _ in range(400)]
    seen = Counter(t[p : p + 24] for t in texts for p in range(len(t) - 23))
    reaches = repeated_substrings._reaches
    monkeypatch.setattr(repeated_substrings, "LARGE_GROUP", 20)
    monkeypatch.setattr(repeated_substrings, "_reaches", lambda places, depth: dealt.append(places.count()) or reaches(places, depth))
    got = {r.doc_id: r.n_removed for r in without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), depth).collect()}
    want = {i: len({q for p in range(len(t) - 23) if seen[t[p : p + 24]] > 1 for q in range(p, p + 24)}) for i, t in enumerate(texts)}
    assert got == want
    assert len(dealt) > 1 and all(b <= 2 * a for a, b in zip(dealt, dealt[1:]))


def test_repeated_passages(odd_docs, odd_texts, no_docs):
    got = {r.doc_id: r for r in repeated_passages(odd_docs).collect()}
    sharing = [i for i, t in odd_texts.items() if i in range(14, 18)]
    assert set(sharing) <= set(got)
    assert sum(got[i].n_removed == 0 for i in sharing) == 1
    assert not {3, 4, 5, 6, 7, 8, max(odd_texts)} & set(got)
    assert repeated_passages(no_docs).count() == 0


def test_the_first_copy_of_a_passage_stays_whole(spark):
    """Short pieces of the passages also stand in many earlier texts."""
    rng = random.Random(8)
    passages = [prose(rng, 60).replace("e", "é").replace("o", "界") for _ in range(20)]
    pieces = [p[k : k + 12] for p in passages for k in range(0, len(p), 5)]
    rows = [(i, " ".join(rng.sample(pieces, 40))) for i in range(100)]
    rows += [(100 + i, f"{prose(rng, 20)}{passages[i % 20]}{chr(0x4E00 + i)}{prose(rng, 20)}") for i in range(60)]
    got = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].n_removed == 0 < got[i].n_repeated for i in range(100, 120))
    assert all(got[i].n_removed == got[i].n_repeated > 0 and len(got[i].removed) == 1 for i in range(120, 160))
    for i, text in rows[120:]:
        start, end = got[i].removed[0]
        assert text.encode()[start:end].decode() in passages[i % 20]
