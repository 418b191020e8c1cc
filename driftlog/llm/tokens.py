"""Token ids of whole texts, encoded once for each distinct word of a task."""

from __future__ import annotations

import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Distinct words whose ids a worker remembers before it forgets those that it met once.
REMEMBERED = 400_000
#: Words given to the tokenizer at once; it holds much more for each than their ids.
BATCH = 4096

_BLANK, _NEWLINE = 0x20, 0x0A
#: First bytes of characters that are surely not white space (C2, E1, E2 and E3 may begin one).
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:] = True
_SOLID[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: Marks that never share a token with a letter before them; an apostrophe may.
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in string.punctuation if c != "'"]] = True


def _cuts(offsets: np.ndarray, data: np.ndarray, added: list[bytes]) -> np.ndarray:
    """Starts of the pieces of a block; where a piece starts, a pre-tokenizer starts a new token too.

    That holds before a blank that precedes a visible character, around a lone
    line break, and between an ASCII letter and a punctuation mark.  The strings of
    ``added`` tokens stay in one piece, with a blank before them: white space that
    ends there is one run.
    """
    cut = np.zeros(len(data), dtype=bool)
    solid, newline = _SOLID[data], data == _NEWLINE
    cut[:-1] = (data[:-1] == _BLANK) & solid[1:]
    lone = newline[1:-1] & (solid & (data < 0x80))[:-2] & solid[2:]
    cut[1:-1] |= lone
    cut[2:] |= lone
    cut[1:] |= _LETTER[data[:-1]] & _STOP[data[1:]]
    text = data.tobytes()
    for token in added:
        at = text.find(token)
        while at >= 0:
            cut[max(0, at - 1) : at + len(token)] = False
            at = text.find(token, at + 1)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def surely_visible(data: np.ndarray) -> np.ndarray:
    """Which first bytes of characters surely begin a visible one."""
    return _SOLID[data]


def _gathered(pool: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches of ``pool``, one after another."""
    ends = np.cumsum(length)
    return pool[np.arange(length.sum()) + np.repeat(start - ends + length, length)]


class WordEncoder:
    """Encodes blocks of texts as the tokenizer encodes each text, without adding special tokens.

    The string of a special token in a text is that token, as the tokenizer has it.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._added = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self.largest_id = max(self._tokenizer.get_vocab(with_added_tokens=True).values())
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._pool, self._used = np.empty(1 << 20, dtype=np.uint32), 0
        self._start, self._length = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        self._again = np.empty(0, dtype=bool)

    def _forget_rare(self) -> None:
        """Forget the words of one block only, or all when most came again."""
        kept = np.flatnonzero(self._again)
        words, start, length, pool = list(self._known), self._start[kept], self._length[kept], self._pool
        self._forget()
        if len(kept) <= REMEMBERED // 2:
            self._remember([words[i] for i in kept.tolist()], _gathered(pool, start, length), length)

    def _remember(self, pieces: list[bytes], ids: np.ndarray, length: np.ndarray) -> None:
        end = self._used + len(ids)
        if end > len(self._pool):
            self._pool = np.concatenate([self._pool, np.empty(max(len(ids), len(self._pool)), np.uint32)])
        self._pool[self._used : end] = ids
        self._start = np.append(self._start, self._used + np.cumsum(length) - length)
        self._length = np.append(self._length, length)
        self._again = np.append(self._again, np.zeros(len(length), dtype=bool))
        self._known.update(zip(pieces, range(len(self._known), len(self._start))))
        self._used = end

    def _learn(self, pieces: list[bytes]) -> None:
        ids, lengths = [], []
        for a in range(0, len(pieces), BATCH):
            found = [e.ids for e in self._tokenizer.encode_batch_fast([p.decode() for p in pieces[a : a + BATCH]], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, lengths[-1].sum()))
        self._remember(pieces, np.concatenate(ids), np.concatenate(lengths))

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and the offsets of each text in them."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = _cuts(offsets, data, self._added)
        bounds = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) + len(distinct) > REMEMBERED:
            self._forget_rare()
        known, before = self._known, len(self._known)
        if new := [p for p in distinct if p not in known]:
            self._learn(new)
        places = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
        self._again[places[places < before]] = True
        which = places[pieces.indices.to_numpy()]
        length = self._length[which]
        ids = _gathered(self._pool, self._start[which], length)
        return ids, np.append(0, np.cumsum(length))[np.searchsorted(starts, offsets)]


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, kept for its next tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def with_end(ids: np.ndarray, at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text."""
    return np.insert(ids, at[1:], end_id), at + np.arange(len(at))


def read_definition(path: str) -> str:
    """The tokenizer's JSON, read once by the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
