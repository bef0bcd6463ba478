"""Token ids as Parquet list columns that can be read selectively.

Documents are written in ascending ``doc_id`` order.  Ids are dictionary-encoded
(16 bits for a 49k vocabulary), document ids and lengths are delta-encoded, row
groups are small, and every page has its smallest and largest values in the page
index.  A reader that wants a range of documents, or lengths without tokens, reads
only the row groups, pages and columns that it needs.
"""

from __future__ import annotations

import os
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.session import new_workspace
from ordercraft.sources.tables import read_table

from .wordcache import load_encoder

FILE_SCHEMA = "part int, doc_id long, n_tokens int, ids array<int>"
WRITE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 2_000,
    "parquet.dictionary.page.size": 1 << 20,
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "zstd",
}


def _encode(batches, tokenizer: str, end_id: int):
    encoder, end = load_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            ids = [e + end for e in encoder.encode([t or "" for t in rows.column(2).to_pylist()])]
            lengths = np.array([len(i) // 4 for i in ids], np.int32)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(lengths),
                 pa.ListArray.from_arrays(pa.array(offsets), values)],
                ["part", "doc_id", "n_tokens", "ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every document and write its ids, closed by ``end_id``, to a new folder.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text
    has only the end id.  Rows that share a doc_id are kept side by side.  File names
    sort in doc_id order; ``part`` numbers the files.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    (ordered.mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), FILE_SCHEMA)
     .write.options(**WRITE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: part, doc_id, n_tokens and ids."""
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def _checksums(batches):
    for batch in batches:
        lists = batch.column("ids")
        offsets = lists.offsets.to_numpy()
        values = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
        sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("part"), batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)),
             pa.array(sums, pa.int64())], ["part", "doc_id", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids begin among all ids, with their count and checksum.

    Counts and checksums come from the stored ids.  The ids before each file come from
    the length column alone.  Returns doc_id, start, n_tokens and ids_crc32.
    """
    files = read_token_files(spark, path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
              .select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("before")))
    inside = (Window.partitionBy("part").orderBy("doc_id", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    sums = files.select("part", "doc_id", "ids").mapInArrow(
        _checksums, "part int, doc_id long, n_tokens long, ids_crc32 long")
    return (sums.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(before, "part")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens",
                    "ids_crc32"))


def run_token_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and index what they hold."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    path = new_workspace(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, f"{folder}/word_bpe_49k.json")
    return token_index(spark, path)
