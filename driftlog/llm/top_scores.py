"""The best scores of many queries, kept while a task goes through its rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class TopScores:
    """The ``k`` best rows so far of each query of a block, ties to smaller ids.

    ``reached`` is the score of the last of them; lower ones need not be added.
    """

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.query, self.found, self.score = (np.empty(0, np.int64) for _ in range(3))
        self.reached = np.full(len(ids), -(1 << 62))

    def add(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        query, found, score = (np.append(x, y) for x, y in ((self.query, query), (self.found, found), (self.score, score)))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        self.query, self.found, self.score = query[keep], found[keep], score[keep]
        full = place == self.k - 1
        self.reached[query[full]] = score[full]

    def rows(self, query_name: str, found_name: str) -> pa.RecordBatch:
        return pa.record_batch({query_name: pa.array(self.ids[self.query]), found_name: pa.array(self.found), "score": pa.array(self.score)})
