"""Token ids in Arrow files of equal-length sequences, for random access without copies.

A file holds rows of two fixed-size lists: ``ids`` (16 bits where the vocabulary
allows) and ``mask`` (false on padding).  Memory-mapped, row k of a batch is at
a fixed place.  Documents follow each other in the order of their ids and cross
row borders; the file's schema metadata says where each one lies.

Spark's own writer stores the files, so they can go to any store that Spark
writes to, and a lost or repeated task leaves no partial file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlog.llm.arrow_text import blocks, whole_text
from driftlog.llm.tokens import encoder, read_definition, with_end
from driftlog.workspace import fresh_dir

#: The closing magic of an Arrow file.  The text writer ends each row with it.
CLOSING = "ARROW1"
#: A file is closed at the first document end past this many ids.
FILE_IDS = 8_000_000
BATCH_ROWS = 512


def _file(number: int, ids: list[np.ndarray], docs: list[int | None], counts: list[int], length: int, kind) -> bytes:
    flat = np.concatenate(ids)
    rows = -(-len(flat) // length)
    padded, mask = np.zeros(rows * length, dtype=kind), np.zeros(rows * length, dtype=bool)
    padded[: len(flat)], mask[: len(flat)] = flat, True
    table = pa.table(
        {"ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length), "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length)}
    )
    index = pa.record_batch({"doc_id": pa.array(docs, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
    schema = table.schema.with_metadata({"number": str(number), "documents": index.serialize().to_pybytes()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, schema) as writer:
        writer.write_table(table.replace_schema_metadata(schema.metadata), max_chunksize=BATCH_ROWS)
    return sink.getvalue().to_pybytes().removesuffix(CLOSING.encode())


def _encoded(definition, end_id: int, length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        kind = np.uint16 if words.largest_id < 1 << 16 else np.uint32
        number = TaskContext.get().partitionId() << 20
        ids, docs, counts, held = [], [], [], 0
        for rows, offsets, data in blocks(batches):
            flat, at = with_end(*words.encode(offsets, data), end_id)
            ids.append(flat.astype(kind))
            docs.extend(rows.column("doc_id").to_pylist())
            counts.extend(np.diff(at).tolist())
            held += len(flat)
            if held >= FILE_IDS:
                yield pa.record_batch({"content": pa.array([_file(number, ids, docs, counts, length, kind)], pa.binary())})
                number, ids, docs, counts, held = number + 1, [], [], [], 0
        if docs:
            yield pa.record_batch({"content": pa.array([_file(number, ids, docs, counts, length, kind)], pa.binary())})

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, in ascending id order, into Arrow files under ``path`` (a new folder).

    ``end_id`` follows each document; a null or empty text is that id alone.
    Rows with the same id stand side by side; those with a null id come last.
    An empty table gives a folder without Arrow files.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    by_id = F.col("doc_id").asc_nulls_last()
    ordered = whole_text(docs, id_col, text_col).repartitionByRange(by_id).sortWithinPartitions(by_id)
    files = ordered.mapInArrow(_encoded(definition, end_id, length), "content binary")
    files.select(F.col("content").cast("string")).write.option("lineSep", CLOSING).option("maxRecordsPerFile", 1).text(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            if not len(buffer := content.as_buffer()):
                continue
            reader = pa.ipc.open_file(pa.BufferReader(buffer))
            metadata = reader.schema.metadata
            index = pa.ipc.read_record_batch(metadata[b"documents"], pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()}))
            table = reader.read_all()
            flat = np.concatenate([chunk.flatten().to_numpy() for chunk in table["ids"].chunks])
            real = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table["mask"].chunks])
            flat = flat[: np.count_nonzero(real)].astype("<u4")
            at = np.append(0, np.cumsum(index.column("n_tokens").to_numpy()))
            crcs = [zlib.crc32(flat[a:b]) for a, b in zip(at.tolist(), at[1:].tolist())]
            n = index.num_rows
            yield pa.record_batch(
                {
                    "number": pa.array([int(metadata[b"number"])] * n, pa.int64()),
                    "doc_id": index.column("doc_id"),
                    "start": pa.array(at[:-1]),
                    "n_tokens": index.column("n_tokens"),
                    "ids_crc32": pa.array(crcs, pa.int64()),
                }
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the files, with the CRC-32 of its ids as read.

    Returns doc_id, start (ids of all documents before it), n_tokens (its end id
    included) and ids_crc32 (over little-endian unsigned 32-bit ids).
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInArrow(_documents, "number long, doc_id long, start long, n_tokens long, ids_crc32 long").checkpoint()
    sizes = found.groupBy("number").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    return found.join(bases, "number").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` written as token files and found again in them."""
    path = fresh_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(os.path.join(folder, "documents.parquet")), path, tokenizer, end_id=2)
    return read_token_files(spark, path)
