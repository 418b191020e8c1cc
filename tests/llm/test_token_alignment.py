"""Alignment of two tokenizers against a comparison of every token with every other."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftlog.llm.token_alignment import _byte_of_character, align_tokenizers

BYTE_BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
A, B = Tokenizer.from_file(BYTE_BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
A.encode_special_tokens = True
BYTE = _byte_of_character()


def _spans(ids, spell):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(spell(i)), i))
        at = out[-1][1]
    return out


def _b_spelling(i):
    return bytes([int(B.id_to_piece(i)[3:-1], 16)]) if B.is_byte(i) else B.id_to_piece(i).replace("▁", " ").encode()


def _compared(text):
    """Tokens of both sides, written groups, and linked id pairs, token by token."""
    if not text:
        return 0, 0, "", []
    a = _spans(A.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(BYTE[c] for c in A.id_to_token(i)))
    b = _spans(B.encode(text), _b_spelling)
    if b"".join(_b_spelling(i) for _, _, i in b) != (" " + text).encode():
        return 0, 0, "", []
    ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
    groups, start = [], 0
    for end in ends:
        inside = [",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (a, b)]
        groups.append("|".join(inside))
        start = end
    return len(a), len(b), ";".join(groups), [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]


def _expected(texts):
    found = {i: _compared(t) for i, t in texts.items()}
    count = Counter(pair for *_, links in found.values() for pair in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    rows = {}
    for i, (n_a, n_b, groups, links) in found.items():
        sha = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        best = sum(count[pair] == most[pair[1]] for pair in links)
        rows[i] = (n_a, n_b, len(groups.split(";")) if groups else 0, len(links), best, sum(count[p] for p in links), sha)
    return rows, {(a, b, n, int(n == most[b])) for (a, b), n in count.items()}


def _check(spark, texts, docs):
    rows, pairs = _expected(texts)
    documents, counts = align_tokenizers(docs, BYTE_BPE, PIECES)
    assert {r[0]: tuple(r)[1:] for r in documents.collect()} == rows
    assert {tuple(r) for r in counts.collect()} == pairs


def test_alignment_equals_brute_force(spark, odd_texts, odd_docs):
    short = {i: t for i, t in odd_texts.items() if t is None or len(t) < 4000}
    _check(spark, short, odd_docs.where(f"doc_id in ({','.join(map(str, short))})"))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*"aéß Zz's'tre019.,;:!?|-_()\n\t\r  　́Σςσ×÷界𝒳▁\x1c\x7f<|>\x00", "<|endoftext|>", "<s>", "<0x41>", " the", "ing"]), max_size=30).map("".join), min_size=30, max_size=60))
def test_any_characters_align_like_whole_texts(spark, texts):
    texts = dict(enumerate(texts))
    _check(spark, texts, spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2))


def test_texts_without_tokens(spark, no_docs):
    documents, counts = align_tokenizers(no_docs, BYTE_BPE, PIECES)
    assert documents.count() == counts.count() == 0
    bare = spark.createDataFrame([(1, None), (2, ""), (None, "a▁b")], "doc_id long, text string")
    assert {tuple(r) for r in align_tokenizers(bare, BYTE_BPE, PIECES)[0].collect()} == {(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2, None)}
