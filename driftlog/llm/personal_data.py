"""Personal data in texts, and the terms around it that give it away.

Addresses, numbers and the like are found by pattern.  A term near them can
reveal them as well, such as a name beside a mail address.  How strongly it does
is estimated from the corpus: among all documents that hold the term, the share
in which it stands near one entity, and how much more that is than the entity's
share of all documents.  Terms above the thresholds are spans too, wherever they
stand in the documents that hold the entity, and are removed with the rest.

All work is done by SQL expressions, without Python in the tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import whole_text

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "term")

#: Each pattern starts only where a run of its characters does, and never goes back
#: into a run, so its time is in proportion to the text.  A run of digits with single
#: separators is a card number only as a whole.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TERM = r"\p{L}++"
#: Matches that are placed one after another, and characters of the parts in which contexts are looked up.
SLICE, PART = 256, 1024
_SPANS = "array<struct<start: int, end: int, value: string>>"


@dataclass(frozen=True)
class Disclosure:
    """When a term reveals an entity.

    ``reach``: characters before and after it that are its context; ``contexts``:
    contexts of the entity that must hold the term, counting equal ones once;
    ``share``: of the documents with the term in which it must stand near the entity;
    ``bits``: by how much the term must raise the entity's probability.
    """

    reach: int = 60
    contexts: int = 3
    share: float = 0.5
    bits: float = 3.0


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often a nested function uses it."""
    return F.transform(F.array(value), body)[0]


def _placed(pairs: Column) -> Column:
    """Spans of matches that follow their gaps, from 0, and where the last one ends."""

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("value")))).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")), step)


def _shifted(slices: Column) -> Column:
    """The spans of all slices, each moved by the lengths of those before it."""
    starts = F.aggregate(slices, F.array(F.lit(0)), lambda done, part: F.concat(done, F.array(F.element_at(done, -1) + part["at"])))

    def move(starts: Column) -> Column:
        def of_slice(part: Column, number: Column) -> Column:
            return _bound(
                F.get(starts, number),
                lambda by: F.transform(part["spans"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value"))),
            )

        return F.flatten(F.transform(slices, of_slice))

    return _bound(starts, move)


def _located(text: Column, found: Column, pattern: str | Column) -> Column:
    """Start, end and value of the matches; what stands between them gives their places.

    They are placed in slices, so the time is in proportion to their number.
    """
    pairs = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda match, gap: F.struct(gap.alias("gap"), match.alias("match")))

    def in_slices(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(found), F.lit(SLICE))
        return _bound(F.transform(firsts, lambda first: _placed(F.slice(pairs, first, F.lit(SLICE)))), _shifted)

    return F.when(F.size(found) > 0, _bound(pairs, in_slices)).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    backwards = F.reverse(_digits(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(backwards, at, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(at % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), add) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _base_spans(text: DataFrame) -> DataFrame:
    """Column ``spans`` with the matches of all patterns, in order."""
    found = text.withColumns({f"m_{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in _PATTERNS.items()})
    placed = found.withColumns({f"s_{k}": _located(F.col("text"), F.col(f"m_{k}"), p) for k, p in _PATTERNS.items()})

    def of(kind: str) -> Column:
        valid = F.filter(f"s_{kind}", lambda s: _VALID[kind](s["value"]))
        rank = F.lit(KINDS.index(kind))
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), rank.alias("kind"), s["end"].alias("end"), s["value"].alias("value")))

    return placed.select("doc_id", "text", F.array_sort(F.concat(*(of(k) for k in _PATTERNS))).alias("spans"))


def _terms_near(span: Column, text: Column, reach: int) -> Column:
    """Lower-cased words of the span's context, those cut by its border left out.

    ``text`` has the ``size`` of the text and its ``parts`` of ``PART`` characters.
    """
    left = F.greatest(span["start"] - reach, F.lit(0))
    right = F.least(span["end"] + reach, text["size"])

    def between(start: Column, end: Column) -> Column:
        part = F.floor(start / PART).cast("int")
        both = F.concat(F.coalesce(F.get(text["parts"], part), F.lit("")), F.coalesce(F.get(text["parts"], part + 1), F.lit("")))
        return F.substring(both, start % PART + 1, end - start)

    cut_left = F.when(left > 0, r"^\p{L}+").otherwise("^")
    cut_right = F.when(right < text["size"], r"\p{L}+$").otherwise("$")
    before = F.regexp_replace(between(left, span["start"]), cut_left, F.lit(""))
    after = F.regexp_replace(between(span["end"], right), cut_right, F.lit(""))
    return F.transform(F.concat(*(F.regexp_extract_all(t, F.lit(_TERM), F.lit(0)) for t in (before, after))), F.lower)


def _disclosing(near: DataFrame, words: DataFrame, total: DataFrame, rule: Disclosure) -> DataFrame:
    """Pairs of entity and term where the term reveals the entity.

    ``near`` has the terms of each context with its row and entity, ``words`` the
    number of documents with each term, and ``total`` that of all documents.
    """
    by_entity = near.groupBy("entity").agg(F.count_distinct("row").alias("of_entity"))
    terms = near.select("row", "entity", F.xxhash64("terms").alias("context"), F.explode(F.array_distinct("terms")).alias("term"))
    both = terms.groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("row").alias("both"))
    strong = both.where(F.col("contexts") >= rule.contexts).join(words, "term").where(F.col("both") >= rule.share * F.col("of_term"))
    raised = F.log2(F.col("both") * F.col("total") / (F.col("of_term") * F.col("of_entity")))
    return strong.join(by_entity, "entity").join(F.broadcast(total)).where(raised >= rule.bits).select("entity", "term")


def personal_spans(docs: DataFrame, rule: Disclosure = Disclosure(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, base and spans for every row: places in characters, ends exclusive.

    ``base`` holds the matches of the patterns, ``spans`` also the disclosing terms,
    each as (start, kind, end) with the kind's place in ``KINDS``.  A null text is
    empty and has none.
    """
    entity = lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))
    text = whole_text(docs, id_col, text_col)
    spans = _base_spans(text)
    parts = F.struct(F.length("text").alias("size"), F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PART}}}+"), F.lit(0)).alias("parts"))
    around = _bound(parts, lambda t: F.transform("spans", lambda s: F.struct(entity(s).alias("entity"), _terms_near(s, t, rule.reach).alias("terms"))))
    near = F.when(F.size("spans") > 0, around)
    placed = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    holding = F.when(F.size("spans") > 0, F.col("text")).alias("text")
    found = spans.select(F.monotonically_increasing_id().alias("row"), "doc_id", holding, placed.alias("base"), near.alias("near")).checkpoint()
    contexts = found.select("row", F.inline("near"))
    words = text.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("term")).groupBy("term").agg(F.count("*").alias("of_term"))
    disclosing = _disclosing(contexts, words, found.agg(F.count("*").alias("total")), rule)
    terms = contexts.select("row", "entity").distinct().join(disclosing, "entity").groupBy("row").agg(F.array_join(F.collect_set("term"), "|").alias("terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("terms"), F.lit(r")(?!\p{L})"))
    places = _located(F.col("text"), F.regexp_extract_all("text", pattern, F.lit(0)), pattern)
    kind = F.lit(KINDS.index("term"))
    added = F.transform(places, lambda s: F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end")))
    marked = found.select("row", "text").where("text is not null").join(terms, "row").select("row", added.alias("added"))
    everything = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added")))
    return found.select("row", "doc_id", "base").join(marked, "row", "left").select("doc_id", "base", everything.alias("spans"))


def sanitised(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and text with every span replaced by its kind in brackets; overlapping spans become one."""
    text = whole_text(docs, id_col, text_col)
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        grown = F.when(fresh, F.concat(done["text"], kept, F.get(names, span["kind"]))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), grown.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    return text.join(spans.select("doc_id", "spans"), "doc_id").select("doc_id", F.aggregate("spans", start, step, rest).alias("text"))


def _listed(spans: str) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data every document of ``documents`` holds, and where."""
    found = personal_spans(spark.read.parquet(os.path.join(folder, "documents.parquet")))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in _PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
