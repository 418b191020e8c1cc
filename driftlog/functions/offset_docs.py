"""Position documents saved by older consumers, as column expressions.

Two formats exist:

* JSON: an object mapping partition to offset, such as ``{"0":200,"1":150}``.
  Every key must be a base-10 integer in quotes and every value a JSON
  integer; offsets are kept exactly as 64-bit integers.  ``{}`` is valid and
  holds nothing; an empty or null document is invalid.
* text: ``P:O`` pairs joined by ``,`` such as ``0:100,1:100``.  Trailing empty
  pieces are dropped, as Java's ``String.split`` does; every remaining piece
  must be exactly ``P:O`` with no blanks; a repeated partition keeps its last
  offset.  A null document is valid and holds nothing; an empty one is not.

The patterns never go back over an entry (``*+``), so documents of any length
are checked in one pass.  Parsing is done with regular expressions and exact integer casts so that
whole tables of documents are checked and exploded on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_INT_KEY = r'"[+-]?[0-9]+"'
_JSON_INT_VALUE = r"-?(?:0|[1-9][0-9]*)"
_BLANKS = r"[ \t\r\n]*"  # JSON knows no other white space
_JSON_ENTRY = rf"{_BLANKS}{_JSON_INT_KEY}{_BLANKS}:{_BLANKS}{_JSON_INT_VALUE}{_BLANKS}"
JSON_DOC_PATTERN = rf"^{_BLANKS}\{{(?:{_JSON_ENTRY}(?:,{_JSON_ENTRY})*+|{_BLANKS})\}}{_BLANKS}\z"
JSON_PAIR_PATTERN = rf'"([+-]?[0-9]+)"{_BLANKS}:{_BLANKS}(-?[0-9]+)'

_TEXT_PAIR = r"[+-]?[0-9]+:[+-]?[0-9]+"
TEXT_DOC_PATTERN = rf"^{_TEXT_PAIR}(?:,{_TEXT_PAIR})*+\z"


def _pairs_valid(pairs: Column) -> Column:
    """Every pair's partition fits an int and offset fits a bigint."""
    return F.forall(
        pairs, lambda p: p["part_id"].isNotNull() & p["offset_value"].isNotNull()
    )


def json_positions(doc: Column) -> tuple[Column, Column]:
    """(valid, positions) of a JSON document; positions is an array of (part_id, offset_value, pos)."""
    keys = F.regexp_extract_all(doc, F.lit(JSON_PAIR_PATTERN), 1)
    values = F.regexp_extract_all(doc, F.lit(JSON_PAIR_PATTERN), 2)
    pairs = F.transform(
        F.arrays_zip(keys.alias("k"), values.alias("v")),
        lambda z, i: F.struct(
            z["k"].try_cast("int").alias("part_id"),
            z["v"].try_cast("bigint").alias("offset_value"),
            i.alias("pos"),
        ),
    )
    shape_ok = F.coalesce(doc.rlike(JSON_DOC_PATTERN), F.lit(False))
    valid = shape_ok & F.coalesce(_pairs_valid(pairs), F.lit(False))
    return valid, F.when(valid, pairs)


def text_positions(doc: Column) -> tuple[Column, Column]:
    """(valid, positions) of a text document; positions is an array of (part_id, offset_value, pos)."""
    trimmed = F.regexp_replace(doc, r",+\z", "")
    pieces = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ","))
    pairs = F.transform(
        pieces,
        lambda piece, i: F.struct(
            F.split_part(piece, F.lit(":"), F.lit(1)).try_cast("int").alias("part_id"),
            F.split_part(piece, F.lit(":"), F.lit(2)).try_cast("bigint").alias("offset_value"),
            i.alias("pos"),
        ),
    )
    shape_ok = (doc != "") & ((trimmed == "") | trimmed.rlike(TEXT_DOC_PATTERN))
    valid = F.when(doc.isNull(), F.lit(True)).otherwise(
        F.coalesce(shape_ok & _pairs_valid(pairs), F.lit(False))
    )
    empty = F.array().cast("array<struct<part_id:int,offset_value:bigint,pos:int>>")
    return valid, F.when(doc.isNull(), empty).when(valid, pairs)


def positions_by_format(fmt: Column, doc: Column) -> tuple[Column, Column, Column]:
    """(valid, positions, reason) of a document by its format name."""
    j_valid, j_pairs = json_positions(doc)
    t_valid, t_pairs = text_positions(doc)
    valid = (
        F.when(fmt == "json", j_valid).when(fmt == "text", t_valid).otherwise(F.lit(False))
    )
    pairs = F.when(fmt == "json", j_pairs).when(fmt == "text", t_pairs)
    reason = (
        F.when(~fmt.isin("json", "text") | fmt.isNull(), F.lit("unknown_format"))
        .when(doc.isNull() & (fmt == "json"), F.lit("null_document"))
        .when(doc == "", F.lit("empty_document"))
        .when(~valid, F.lit("malformed"))
    )
    return valid, pairs, reason


def render_json(entries: Column) -> Column:
    """``{"P":O,...}`` from an array of (part_id, offset) structs sorted by part_id."""
    body = F.array_join(
        F.transform(
            entries, lambda e: F.concat(F.lit('"'), e["part_id"].cast("string"), F.lit('":'),
                                        e["offset"].cast("string"))
        ),
        ",",
    )
    return F.concat(F.lit("{"), body, F.lit("}"))


def render_text(entries: Column) -> Column:
    """``P:O,P:O`` from an array of (part_id, offset) structs sorted by part_id."""
    return F.array_join(
        F.transform(entries, lambda e: F.concat_ws(":", e["part_id"], e["offset"])), ","
    )
