"""Token ids against the tokenizers library, and exact round trips of what is written."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftlog.llm import tokens
from driftlog.llm.packing import Limits, pack
from driftlog.llm.token_files import read_token_files, write_token_files
from driftlog.llm.tokens import WordEncoder, read_definition
from tests.llm.conftest import prose

FILES = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}
ENCODERS = {name: WordEncoder(read_definition(path)) for name, path in FILES.items()}


def _reference(name, text):
    return Tokenizer.from_file(FILES[name]).encode(text, add_special_tokens=False).ids


SPECIAL = ["<|endoftext|>", "<|startoftext|>"]
LIBRARY = {name: Tokenizer.from_file(path) for name, path in FILES.items()}


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*SPECIAL, *"aéß Zz's'tre019.,;:!?|-_()$*#@`~\n\t\r  　́Σςσ×÷界𝒳\x1c\x7f<|>"]), max_size=30).map("".join), min_size=1, max_size=4))
def test_pieces_encode_like_whole_texts(texts):
    data = [t.encode() for t in texts]
    offsets = np.append(0, np.cumsum([len(d) for d in data])).astype(np.int64)
    for name, encoder in ENCODERS.items():
        ids, at = encoder.encode(offsets, np.frombuffer(b"".join(data), np.uint8))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [LIBRARY[name].encode(t, add_special_tokens=False).ids for t in texts]


def test_words_may_be_forgotten_at_any_time(monkeypatch):
    rng = random.Random(2)
    common = prose(rng, 40).split()
    for limit in (1, 100, 400):
        monkeypatch.setattr(tokens, "REMEMBERED", limit)
        encoder = WordEncoder(read_definition(FILES["byte_bpe_50k.json"]))
        for _ in range(12):
            text = " ".join(rng.sample(common, 30) + prose(rng, 50).split())
            ids, _ = encoder.encode(np.array([0, len(text)]), np.frombuffer(text.encode(), np.uint8))
            assert ids.tolist() == LIBRARY["byte_bpe_50k.json"].encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=64, segments=3, loss_tokens=40)])
def test_every_id_is_in_one_piece(odd_docs, odd_texts, no_docs, limits):
    sequences, docs = {}, {}
    for p in pack(odd_docs, FILES["word_bpe_49k.json"], 1, limits).collect():
        sequences.setdefault(p.sequence_id, []).append((p.offset, np.frombuffer(p.ids, "<u4")))
        docs.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p[0])
        assert [o for o, _ in pieces] == np.append(0, np.cumsum([len(i) for _, i in pieces]))[:-1].tolist()
        assert len(pieces) <= limits.segments and sum(len(i) for _, i in pieces) <= min(limits.tokens, limits.loss_tokens)
    joined = {i: sum((ids for _, ids in sorted(pieces)), []) for i, pieces in docs.items()}
    assert joined == {i: _reference("word_bpe_49k.json", t or "") + [1] for i, t in odd_texts.items()}
    assert pack(no_docs, FILES["word_bpe_49k.json"], 1, limits).count() == 0


def test_token_files_give_back_every_id(spark, odd_docs, odd_texts, no_docs):
    folder = tempfile.mkdtemp(prefix="driftlog-tokens-")
    write_token_files(odd_docs, f"{folder}/ids", FILES["byte_bpe_50k.json"], 2, length=128)
    found, start = {r.doc_id: r for r in read_token_files(spark, f"{folder}/ids").collect()}, 0
    for i, text in sorted(odd_texts.items()):
        ids = np.array(_reference("byte_bpe_50k.json", text or "") + [2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    name = sorted(f for f in os.listdir(f"{folder}/ids") if f.startswith("part-"))[0]
    rows = pa.ipc.open_file(pa.memory_map(f"{folder}/ids/{name}")).get_batch(0)
    assert rows.schema.field("ids").type == pa.list_(pa.uint16(), 128)
    write_token_files(no_docs, f"{folder}/none", FILES["byte_bpe_50k.json"], 2)
    assert read_token_files(spark, f"{folder}/none").count() == 0


def test_quoted_special_tokens_are_one_id():
    data = b"a  <|endoftext|> b"
    for name, special in (("word_bpe_49k.json", 49407), ("byte_bpe_50k.json", 50256)):
        ids, _ = ENCODERS[name].encode(np.array([0, len(data)]), np.frombuffer(data, np.uint8))
        assert ids.tolist() == _reference(name, data.decode()) and special in ids
