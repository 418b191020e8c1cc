"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept: toxic documents go, then
exact copies, then near duplicates (one document of each group stays), then
documents that hold benchmark items; the rest is packed into sequences.  A stage
takes and returns the columns of ``documents``; the last returns the pieces.
Documents are told apart by ``doc_id`` and text together, so those without an id and
different ones that share an id are judged each by its own text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import white_space_folded
from driftlog.llm.decontamination import benchmark_leaks
from driftlog.llm.exact_dedup import content_sort
from driftlog.llm.jaccard_join import jaccard_components
from driftlog.llm.packing import pack, pieces_report
from driftlog.llm.toxicity import model_of, score
from driftlog.workspace import fresh_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row``, apart from any names of their own, beside a key that only equal documents share."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier, learnt from ``labels``, calls toxic."""
    model = model_of(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    toxic = score(_keyed(docs), model, id_col="row_key", text_col="row.text").where("score >= 0.5").select(F.col("doc_id").alias("row_key"))
    return _keyed(docs).join(toxic, "row_key", "left_anti").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, that with the smallest id if any has one."""
    key = lambda sha: F.concat_ws(":", sha, F.col("doc_id").cast("string")).alias("text_key")
    kept = content_sort(docs).where("kept").select(key(F.col("text_sha256")))
    own = F.sha2(white_space_folded(F.coalesce("text", F.lit(""))), 256)
    return docs.select(F.struct("*").alias("row"), key(own)).join(kept, "text_key", "left_semi").dropDuplicates(["text_key"]).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each component of near duplicates, that with the smallest id if any has one."""
    keyed = _keyed(docs)
    groups = jaccard_components(keyed, id_col="row_key", text_col="row.text").select(F.col("doc_id").alias("row_key"), "component_id")
    members = groups.join(keyed.select("row_key", "row.doc_id"), "row_key")
    first = members.groupBy("component_id").agg(F.count("*").alias("n"), F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row_key")).alias("first"))
    others = members.join(first.where("n > 1"), "component_id").where("row_key <> first.row_key").select("row_key")
    return keyed.join(others, "row_key", "left_anti").select("row.*")


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``."""
    items = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    leaks = benchmark_leaks(_keyed(docs), items, id_col="row_key", text_col="row.text").select(F.col("doc_id").alias("row_key"))
    return _keyed(docs).join(leaks, "row_key", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 tokens."""
    return pieces_report(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    root = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
