"""Exchange of positions between the ledger and position documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlog.functions.offset_docs import (
    json_positions,
    positions_by_format,
    render_json,
    render_text,
    text_positions,
)
from driftlog.operators.messages import PARTITION, partition_bounds
from driftlog.operators.positions import COMMITTED

POSITION_COLUMNS = ["doc_id", "consumer", "topic", "part_id", "offset_value"]


def _last_per_partition(pairs: Column) -> Column:
    """Keep, per partition, only its last entry (the last duplicate wins)."""
    by_place = F.array_sort(
        F.transform(pairs, lambda p: F.struct(p["part_id"].alias("part_id"), p["pos"].alias("pos"), p["offset_value"].alias("offset_value")))
    )
    following = F.slice(F.transform(by_place, lambda p: p["part_id"]), 2, F.greatest(F.size(pairs), F.lit(1)))
    beside = F.arrays_zip(by_place.alias("own"), following.alias("next"))
    last = F.filter(beside, lambda x: x["next"].isNull() | (x["next"] != x["own"]["part_id"]))
    return F.transform(last, lambda x: x["own"])


def classify_docs(docs: DataFrame) -> DataFrame:
    """Add valid, positions (last duplicate per partition) and reject reason to each document."""
    valid, pairs, reason = positions_by_format(F.col("fmt"), F.col("doc"))
    return docs.withColumns(
        {"valid": valid, "positions": _last_per_partition(pairs), "reason": reason}
    )


def _explode_positions(classified: DataFrame) -> DataFrame:
    return classified.where("valid").select(
        "doc_id", "consumer", "topic", F.explode("positions").alias("_p")
    ).select("doc_id", "consumer", "topic", "_p.part_id", "_p.offset_value")


def import_json_docs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(positions, rejects) of the JSON documents."""
    rows = docs.where(F.col("fmt") == "json")
    valid, pairs = json_positions(F.col("doc"))
    classified = rows.withColumns({"valid": valid, "positions": _last_per_partition(pairs)})
    rejects = classified.where(~F.col("valid")).select(
        "doc_id", "consumer", "topic", "fmt", "doc",
        F.when(F.col("doc").isNull(), "null_document")
        .when(F.col("doc") == "", "empty_document")
        .otherwise("malformed").alias("reason"),
    )
    return _explode_positions(classified), rejects


def import_text_docs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(positions, rejects) of the text documents."""
    rows = docs.where(F.col("fmt") == "text")
    valid, pairs = text_positions(F.col("doc"))
    classified = rows.withColumns({"valid": valid, "positions": _last_per_partition(pairs)})
    rejects = classified.where(~F.col("valid")).select(
        "doc_id", "consumer", "topic", "fmt", "doc",
        F.when(F.col("doc") == "", "empty_document").otherwise("malformed").alias("reason"),
    )
    return _explode_positions(classified), rejects


def validate_docs(docs: DataFrame) -> DataFrame:
    """Every document classified as valid or not, with its number of positions."""
    return classify_docs(docs).select(
        "doc_id",
        "fmt",
        "valid",
        F.when(F.col("valid"), F.size("positions")).cast("bigint").alias("n_positions"),
    )


def _committed_distinct(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("state") == COMMITTED).distinct()


def export_json_docs(ledger: DataFrame) -> DataFrame:
    """One JSON document per committed batch and topic, partition to until offset."""
    batch = ["consumer", "commit_seq", "topic"]
    per_part = _committed_distinct(ledger).groupBy(*batch, "part_id").agg(
        F.max("until_offset").alias("offset")
    )
    entries = F.array_sort(F.collect_list(F.struct("part_id", "offset")))
    return per_part.groupBy(*batch).agg(render_json(entries).alias("doc"))


def export_text_docs(ledger: DataFrame) -> DataFrame:
    """One ``P:F`` text document per committed batch and topic, from the from offsets."""
    batch = ["consumer", "commit_seq", "topic"]
    per_part = _committed_distinct(ledger).groupBy(*batch, "part_id").agg(
        F.min("from_offset").alias("offset")
    )
    entries = F.array_sort(F.collect_list(F.struct("part_id", "offset")))
    return per_part.groupBy(*batch).agg(render_text(entries).alias("doc"))


def latest_valid_docs(docs: DataFrame) -> DataFrame:
    """Per (consumer, topic), the valid document with the latest saved_at (ties: larger doc_id)."""
    chosen = F.max_by(F.struct("doc_id", "positions"), F.struct("saved_at", "doc_id"))
    return (
        classify_docs(docs.where(F.col("consumer").isNotNull()))
        .where("valid")
        .groupBy("consumer", "topic")
        .agg(chosen.alias("_d"))
        .select("consumer", "topic", "_d.doc_id", F.explode("_d.positions").alias("_p"))
        .select("consumer", "topic", "_p.part_id", F.col("_p.offset_value").alias("until_offset"), "doc_id")
    )


def legacy_position_bounds(docs: DataFrame, logs: list[DataFrame]) -> DataFrame:
    """Positions of valid documents checked against the bounds of their partitions."""
    ids = None
    for log in logs:
        part = log.select(*PARTITION, "msg_offset")
        ids = part if ids is None else ids.unionByName(part)
    bounds = partition_bounds(ids)
    positions = _explode_positions(classify_docs(docs))
    return positions.join(bounds, PARTITION, "left").select(
        "doc_id",
        "topic",
        "part_id",
        "offset_value",
        "first_offset",
        "end_offset",
        F.when(F.col("end_offset").isNull(), "unknown")
        .when(F.col("offset_value") > F.col("end_offset"), "ahead")
        .when(F.col("offset_value") < F.col("first_offset"), "expired")
        .otherwise("ok")
        .alias("status"),
    )
