"""Groups of repeated grams are decided alike in small and in large steps."""

from __future__ import annotations

import random

import pyarrow as pa

from driftlog.llm import repeated_substrings as r
from driftlog.llm.arrow_text import ByteHasher


def test_small_steps_find_the_same(monkeypatch):
    rng, depth = random.Random(2), r.Depth(length=12, gram=6)
    rows = []
    for doc in range(300):
        left, right = ("".join(rng.choices("ab", k=rng.randint(0, 6))).encode() for _ in range(2))
        rows.append((doc, rng.randint(0, 3), 10, len(left), left + right))
    names = ["doc_id", "gram", "at", "before", "around"]
    table = pa.table(dict(zip(names, (pa.array(c) for c in zip(*rows)))))
    whole = r._repeated(table, ByteHasher(), depth)
    monkeypatch.setattr(r, "STEP_KEYS", 200)
    monkeypatch.setattr(r, "STEP_ROWS", 7)
    assert r._repeated(table, ByteHasher(), depth).equals(whole)
    seen = {}
    for doc, gram, _, before, text in rows:
        for back in range(7):
            if before >= back and len(text) - before >= 6 - back:
                seen.setdefault((gram, back, text[before - back : before - back + 6]), []).append((doc, back))
    want = {}
    for places in (p for p in seen.values() if len(p) > 1):
        for doc, back in places:
            want.setdefault(doc, []).append(back)
    got = {d: (s, e) for d, s, e in zip(*(c.to_pylist() for c in whole.columns))}
    assert got == {d: (10 - max(b), 10 - min(b) + 12) for d, b in want.items()}
