"""Toxicity scores from a linear classifier on character n-grams.

Each n-gram that a text holds counts once, scaled by its naive Bayes log-count
ratio (how much more often toxic texts hold it), and a logistic regression
weighs the scaled features.  The classifier is fitted on a bounded sample of the
labelled rows, in one task; every whole text is scored.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import blocks, whole_text

#: Most labelled rows that a classifier is fitted on.
SAMPLE_ROWS = 12_000
#: Buckets that n-grams are hashed to, as a power of two.
BUCKET_BITS = 20


@dataclass(frozen=True)
class Settings:
    lengths: tuple[int, ...] = (3, 4, 5)
    #: Texts that must hold an n-gram, and standard errors its log-count ratio must lie from zero.
    least_texts: int = 4
    least_errors: float = 2.5
    penalty: float = 1.0
    steps: int = 300


def _grams(rows: pa.RecordBatch, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of a block's lower-cased texts (a blank before and after), and its row."""
    text = pc.utf8_lower(rows.column("text").cast(pa.large_string()))
    size = pc.utf8_length(text).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    joined = " " + "  ".join(text.to_pylist()) + " "
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    row = np.repeat(np.arange(len(size), dtype=np.int32), size)
    found, whose = [], []
    h = points * np.uint32(0x9E3779B1)
    for n in range(2, max(lengths) + 1):
        h = h[:-1] * np.uint32(0x85EBCA6B) + points[n - 1 :]
        if n in lengths:
            inside = row[: len(h)] == row[n - 1 :]
            h_mixed = (h ^ (h >> np.uint32(15))) * np.uint32(0xC2B2AE35)
            found.append((h_mixed >> np.uint32(32 - BUCKET_BITS))[inside])
            whose.append(row[: len(h)][inside])
    return np.concatenate(found), np.concatenate(whose)


def _present(bucket: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket once for each row."""
    both = np.unique(row.astype(np.int64) << BUCKET_BITS | bucket)
    return both & ((1 << BUCKET_BITS) - 1), both >> BUCKET_BITS


def _fit(columns: np.ndarray, row: np.ndarray, ratio: np.ndarray, labels: np.ndarray, settings: Settings) -> tuple[float, np.ndarray]:
    """Intercept, and a weight for each feature, from the features that each row holds."""
    n, prior = len(labels), _prior(int(labels.sum()), len(labels))
    value = ratio[columns]
    w, b = np.zeros(len(ratio)), prior
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, settings.steps + 1):
        margin = b + np.bincount(row, weights=w[columns] * value, minlength=n)
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.append(np.bincount(columns, weights=error[row] * value, minlength=len(w)) + settings.penalty * w, error.sum()) / n
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return float(b), w * ratio


def _prior(positives: int, n: int) -> float:
    return float(np.log((positives + 0.5) / (n - positives + 0.5)))


def _telling(labelled: DataFrame, positives: int, n: int, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that enough texts hold and whose log-count ratio is surely not zero, with that ratio."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for rows, _, _ in blocks(batches):
            bucket, row = _present(*_grams(rows, settings.lengths))
            label = rows.column("label").to_numpy()[row]
            for kind in (0, 1):
                texts[kind] += np.bincount(bucket[label == kind], minlength=texts.shape[1])
        held = np.flatnonzero(texts.any(axis=0))
        yield pa.record_batch({"bucket": pa.array(held.astype(np.int32)), "clean": pa.array(texts[0, held]), "toxic": pa.array(texts[1, held])})

    counts = labelled.mapInArrow(counted, "bucket int, clean long, toxic long").groupBy("bucket").agg((F.sum("clean") + 1).alias("clean"), (F.sum("toxic") + 1).alias("toxic"))
    ratio = F.log(F.col("toxic") / (positives + 2)) - F.log(F.col("clean") / (n - positives + 2))
    sure = F.abs("ratio") >= settings.least_errors * F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    found = counts.where(F.col("toxic") + F.col("clean") - 2 >= settings.least_texts).withColumn("ratio", ratio).where(sure)
    found = found.select("bucket", "ratio").toArrow().sort_by("bucket")
    return found.column("bucket").to_numpy(), found.column("ratio").to_numpy()


def train(labelled: DataFrame, settings: Settings = Settings()) -> tuple[float, bytes]:
    """Fit on a sample of bounded size (doc_id, text, label 0 or 1).

    All tasks count n-grams; only those that tell the labels apart, at most one for each
    bucket, go to the task that weighs them.  Without rows of both labels, every text scores
    the share of the label 1.
    """
    n, positives = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    if not 0 < positives < n:
        return _prior(positives, n), weights.tobytes()
    chosen, ratio = _telling(labelled, positives, n, settings)
    shared = labelled.sparkSession.sparkContext.broadcast((chosen, ratio))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
        feature[shared.value[0]] = np.arange(len(shared.value[0]))
        for rows, _, _ in blocks(batches):
            bucket, row = _grams(rows, settings.lengths)
            known = feature[bucket] >= 0
            bucket, row = _present(bucket[known], row[known])
            ends = np.searchsorted(row, np.arange(rows.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(feature[bucket]))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), lists], ["doc_id", "label", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        size = pc.list_value_length(rows["features"]).to_numpy()
        columns, row = rows["features"].combine_chunks().flatten().to_numpy(), np.repeat(np.arange(len(size), dtype=np.int32), size)
        intercept, weighed = _fit(columns, row, shared.value[1], rows["label"].to_numpy(), settings)
        yield pa.record_batch({"intercept": pa.array([intercept]), "weights": pa.array([weighed.astype(np.float32).tobytes()], pa.binary())})

    rows = labelled.mapInArrow(featured, "doc_id long, label int, features array<int>")
    model = rows.repartition(1).sortWithinPartitions("doc_id", "label", F.size("features")).mapInArrow(fitted, "intercept double, weights binary").first()
    weights[chosen] = np.frombuffer(model.weights, dtype=np.float32)
    return model.intercept, weights.tobytes()


def score(docs: DataFrame, model: tuple[float, bytes], settings: Settings = Settings(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) for every row; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        intercept, weights = shared.value[0], np.frombuffer(shared.value[1], dtype=np.float32)
        for rows, _, _ in blocks(batches):
            bucket, row = _grams(rows, settings.lengths)
            matters = weights[bucket] != 0
            bucket, row = _present(bucket[matters], row[matters])
            margin = intercept + np.bincount(row, weights=weights[bucket], minlength=rows.num_rows)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], ["doc_id", "score"])

    return whole_text(docs, id_col, text_col).mapInArrow(scored, "doc_id long, score double")


def fold(doc_id: Column) -> Column:
    """One of five folds, from the id alone; fold 0 is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def model_of(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[float, bytes]:
    """Fit on a sample of the documents whose label is known and that are not held out.

    The sample holds the rows with the smallest hashes of their ids.  Null labels
    are left out; of repeated labels of one id, the larger counts.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(fold(F.col("doc_id")) != 0)
    sample = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    text = whole_text(docs, "doc_id", "text")
    return train(text.join(F.broadcast(sample), "doc_id").checkpoint())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` with its score, learnt from ``labels``."""
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    scores = score(docs, model_of(docs, labels))
    return scores.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
