"""Byte and text helpers for payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(raw: Column) -> Column:
    """Binary to text, each maximal invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def has_bad_utf8(raw: Column) -> Column:
    """True when binary holds an invalid UTF-8 sequence; null stays null."""
    return ~F.is_valid_utf8(raw.cast("string"))


def char_length(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)


def utf8_bytes(text: Column) -> Column:
    """Length of the UTF-8 encoding in bytes."""
    return F.octet_length(text)


def has_non_ascii(text: Column) -> Column:
    return text.rlike("[^\\x00-\\x7F]")


def utc_time(ts: Column) -> Column:
    """The UTC wall clock of an instant, as a timestamp without zone, in any session time zone."""
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def minute_stamp(ts: Column) -> Column:
    """The ``yyyyMMddHHmm`` stamp of an instant in UTC."""
    return F.translate(F.substring(utc_time(ts).cast("string"), 1, 16), "-: ", "")
