"""Sketches of sets: they may let unlike pairs through, but never hold back a link."""

from __future__ import annotations

import numpy as np

from driftlog.llm.jaccard_join import SKETCH_BITS, _sketches


def test_sketches_differ_in_no_more_cells_than_the_sets_in_members():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**64, 900, dtype=np.uint64)
    sizes = [0, 1, 30, 0, 200, 210, 850, 900, 0]
    sets = [np.sort(rng.choice(pool, n, replace=False)) for n in sizes]
    words = _sketches(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])).reshape(len(sets), 1 << SKETCH_BITS)
    for a, of_a in zip(sets, words):
        for b, of_b in zip(sets, words):
            cells = sum(int(x ^ y).bit_count() for x, y in zip(of_a.tolist(), of_b.tolist()))
            differing = len(set(a.tolist()) ^ set(b.tolist()))
            assert cells <= differing
            assert (differing - cells) % 2 == 0


def test_no_sets_have_no_sketches():
    assert len(_sketches(np.empty(0, np.uint64), np.zeros(1, np.int64))) == 0
