"""Routing keys of the form ``<source>_<table>``.

A key is cleaned by removing every double and single quote, then split on
``_``: the first token is the source system, the second the table.  Later
tokens are ignored unless ``keep_suffix`` asks for everything after the first
``_`` as the table.  Case and blanks are kept.  A null key, a key without
``_`` and a key whose first or second token is empty cannot be routed.

``with_route`` is the form to use on large data: it computes the cleaned key
and its tokens once per row in a projection of their own, and derives route
and reasons from those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed from a key before it is split, and from destination paths.
QUOTE_CHARS = "\"'"
ROUTE_SEPARATOR = "_"

# Reasons a key cannot be routed.
NULL_KEY = "null_key"
TOO_FEW_TOKENS = "too_few_tokens"
EMPTY_TOKEN = "empty_token"

# Reasons an ingest rejects a message.
REJECT_NULL_KEY = "null_key"
REJECT_BAD_KEY = "bad_key"
REJECT_NULL_PAYLOAD = "null_payload"


def clean_key(key: Column) -> Column:
    return F.replace(F.replace(key, F.lit('"'), F.lit("")), F.lit("'"), F.lit(""))


def _tokens(keep_suffix: bool) -> dict[str, Column]:
    """First separator position, first and second token, and table of the cleaned key ``_rk``."""
    rk = F.col("_rk")
    at = F.instr(rk, ROUTE_SEPARATOR)
    after = F.substr(rk, at + 1)
    tok2 = F.substring_index(after, ROUTE_SEPARATOR, 1)
    return {
        "_at": at,
        "_t1": F.substring_index(rk, ROUTE_SEPARATOR, 1),
        "_t2": tok2,
        "_tt": after if keep_suffix else tok2,
    }


def _problem_of_columns(key: Column) -> Column:
    return (
        F.when(key.isNull(), F.lit(NULL_KEY))
        .when(F.col("_at") == 0, F.lit(TOO_FEW_TOKENS))
        .when((F.col("_t1") == "") | (F.col("_t2") == ""), F.lit(EMPTY_TOKEN))
    )


def with_route(
    df: DataFrame,
    key: str = "msg_key",
    keep_suffix: bool = False,
    payload: str | None = None,
    problem_col: str | None = None,
) -> DataFrame:
    """Add source_system and table_name (null when the key cannot be routed).

    With ``payload`` given, also add ``reason``: why an ingest rejects the
    row (key reasons before the payload reason), null when it lands.  With
    ``problem_col`` given, also add the key's routing problem under that name.
    """
    k = F.col(key)
    staged = df.withColumn("_rk", clean_key(k)).withColumns(_tokens(keep_suffix))
    problem = _problem_of_columns(k)
    ok = k.isNotNull() & (F.col("_at") > 0) & (F.col("_t1") != "") & (F.col("_t2") != "")
    added = {
        "source_system": F.when(ok, F.col("_t1")),
        "table_name": F.when(ok, F.col("_tt")),
    }
    if payload is not None:
        added["reason"] = (
            F.when(k.isNull(), F.lit(REJECT_NULL_KEY))
            .when(~ok, F.lit(REJECT_BAD_KEY))
            .when(F.col(payload).isNull(), F.lit(REJECT_NULL_PAYLOAD))
        )
    if problem_col is not None:
        added[problem_col] = problem
    return staged.withColumns(added).drop("_rk", "_at", "_t1", "_t2", "_tt")


def key_problem(key: Column) -> Column:
    """Why a key cannot be routed, or null when it can (a single-column form)."""
    cleaned = clean_key(key)
    at = F.instr(cleaned, ROUTE_SEPARATOR)
    tok1 = F.substring_index(cleaned, ROUTE_SEPARATOR, 1)
    tok2 = F.substring_index(F.substr(cleaned, at + 1), ROUTE_SEPARATOR, 1)
    return (
        F.when(key.isNull(), F.lit(NULL_KEY))
        .when(at == 0, F.lit(TOO_FEW_TOKENS))
        .when((tok1 == "") | (tok2 == ""), F.lit(EMPTY_TOKEN))
    )


def route_columns(key: Column, keep_suffix: bool = False) -> tuple[Column, Column]:
    """(source_system, table_name) of a key as plain expressions; both null when unroutable.

    For small inputs such as distinct keys; on large data use ``with_route``.
    """
    cleaned = clean_key(key)
    at = F.instr(cleaned, ROUTE_SEPARATOR)
    after = F.substr(cleaned, at + 1)
    tok1 = F.substring_index(cleaned, ROUTE_SEPARATOR, 1)
    tok2 = F.substring_index(after, ROUTE_SEPARATOR, 1)
    ok = key.isNotNull() & (at > 0) & (tok1 != "") & (tok2 != "")
    return F.when(ok, tok1), F.when(ok, after if keep_suffix else tok2)


def reject_reason(key: Column, payload: Column) -> Column:
    """Why an ingest cannot land a message: key reasons win over the payload reason."""
    return (
        F.when(key.isNull(), F.lit(REJECT_NULL_KEY))
        .when(key_problem(key).isNotNull(), F.lit(REJECT_BAD_KEY))
        .when(payload.isNull(), F.lit(REJECT_NULL_PAYLOAD))
    )


def bare_destination(root: str, source: Column, table: Column, stamp: str) -> Column:
    """``root/source/table/stamp`` with every quote removed, as a plain string."""
    path = F.concat_ws("/", F.lit(root.rstrip("/")), source, table, F.lit(stamp))
    return F.translate(path, QUOTE_CHARS, "")
