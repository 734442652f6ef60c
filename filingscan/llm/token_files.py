"""Token ids of documents as Parquet files that allow selective reads.

The files hold one row per document in ascending ``doc_id`` order: the id list
dictionary-encoded, the plain integer columns delta-encoded, in row groups and
pages of a set size with page indexes. A reader can so fetch single columns or
narrow ranges of documents without the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import ship_package
from .batches import small
from .tokens import encoder, tokenizer_path

FILE_SCHEMA = "doc_id long, n_tokens int, tokens array<int>"
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` of each whole text, closed by ``end_id``.

    A null text counts as empty, so every document has at least its end id.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        encode = encoder(tokenizer_path(tokenizer, folder)).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in small(batches):
            packed = [encode(text or "") + end for text in batch.column("text").to_pylist()]
            sizes = np.array([len(p) // 4 for p in packed], np.int32)
            starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = pa.Array.from_buffers(pa.int32(), int(starts[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(starts), ids)],
                ["doc_id", "n_tokens", "tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, FILE_SCHEMA)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, folder: str | None = None) -> None:
    """Write the documents' token files; the files' names and rows follow ``doc_id``.

    Null ids come first; rows that share an id are ordered by their text's hash.
    """
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    (
        encode_documents(ordered, tokenizer, end_id, folder)
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.enable.dictionary", "true")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#n_tokens", "false")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files with ``file_no`` and ``row_no``, their place in the order."""
    return spark.read.schema(FILE_SCHEMA).parquet(path).select(
        "doc_id", "n_tokens", "tokens",
        F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("file_no"),
        F.col("_metadata.row_index").alias("row_no"),
    )


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``start`` (ids before it in the whole corpus), ``n_tokens``, ``ids_crc32``.

    Offsets between files come from a read of the count column alone. Within a
    file the running count is bounded by the file's rows.
    """
    ship_package(spark)
    rows = read_token_files(spark, path)

    def run(batches):
        for batch in small(batches):
            tokens = batch.column("tokens")
            ids, ends = tokens.flatten().to_numpy().astype("<i4", copy=False), np.cumsum(batch.column("n_tokens").to_numpy())
            starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            crcs = [zlib.crc32(ids[a:b].data) for a, b in zip(starts, ends)]
            kept = [batch.column(c) for c in ("doc_id", "n_tokens", "file_no", "row_no")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(crcs, pa.int64())], ["doc_id", "n_tokens", "file_no", "row_no", "ids_crc32"]
            )

    digest = rows.mapInArrow(run, "doc_id long, n_tokens int, file_no long, row_no long, ids_crc32 long")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
        .select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    )
    in_file = Window.partitionBy("file_no").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    return digest.join(offsets, "file_no").select(
        "doc_id",
        (F.col("file_start") + F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))).alias("start"),
        F.col("n_tokens").cast("long").alias("n_tokens"),
        "ids_crc32",
    )
