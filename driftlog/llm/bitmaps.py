"""Bitmaps of bounded size that tell which keys a join cannot need.

A bitmap of hashed keys drops rows before they are shuffled.  It may let some
through that the join then drops, more of them the more keys it holds, and it
never holds back a row that the join needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap, as a power of two (8 MB), and of the largest one (64 MB).
BITS, MOST_BITS = 26, 29
_PART = 1 << 15


def bits_for(keys: int) -> int:
    """Bits with which at most an eighth of other keys pass, as far as the largest bitmap allows."""
    return min(max(BITS, (8 * keys).bit_length()), MOST_BITS)


def bitmap(keys: DataFrame, column: str, bits: int = BITS) -> bytes:
    """A bitmap of the top bits of ``column``, which holds 64-bit hashes."""
    slot = F.shiftrightunsigned(column, 64 - bits)
    parts = keys.select(slot.alias("slot")).groupBy(F.expr(f"int(slot div {_PART})").alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % _PART).alias("bits"))
    out = bytearray(1 << (bits - 3))
    for row in parts.toLocalIterator():
        out[row.part * _PART // 8 : (row.part + 1) * _PART // 8] = row.bits
    return bytes(out)


def may_hold(bits: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit hashes may be among the keys."""
    slot = hashes >> np.uint64(62 - len(bits).bit_length())
    return np.frombuffer(bits, np.uint8)[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
