"""Framed binary records: a zero byte, a four-byte schema id, and the record's body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5


def is_framed(record: Column) -> Column:
    """Whether a binary value starts with a whole header; false for null."""
    return F.coalesce((F.octet_length(record) >= HEADER_BYTES) & (F.substring(record, 1, 1) == F.lit(b"\x00")), F.lit(False))


def schema_id(record: Column) -> Column:
    """The schema id of a framed record, an unsigned big-endian number."""
    return F.conv(F.hex(F.substring(record, 2, 4)), 16, 10).cast("bigint")


def body(record: Column) -> Column:
    """The bytes after the header, possibly none."""
    return F.substring(record, F.lit(HEADER_BYTES + 1), F.octet_length(record))
