"""Token ids of a corpus in compact, checksummed files.

The files are Parquet, in ascending order of ``doc_id``.  A row holds the coded
blocks (see ``id_coder``) of consecutive documents, up to about four million
ids, with the documents' ids and sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.flat_text import blocks
from llm.id_coder import BLOCK_IDS, BLOCKS_AT_ONCE, read_blocks, write_blocks
from llm.stages import documents, tokenizer_file
from llm.token_ids import BLOCK, library_encoder
from menuflow.session import scratch

END_ID = 2
ROWS = "first_doc long, n_ids long, doc_ids array<long>, sizes array<long>, coded binary"


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Tokenize every whole text, append ``end_id`` to each, and write the ids to ``path``.

    Null and empty texts have only ``end_id``.  ``tokenizer`` is the text of a
    ``tokenizers`` file with at most 65,536 ids.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_rows(held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        ids = np.concatenate([x for _, x in held])
        row = {"first_doc": held[0][0], "n_ids": len(ids), "doc_ids": [d for d, _ in held], "sizes": [len(x) for _, x in held], "coded": write_blocks(ids)}
        return pa.RecordBatch.from_pylist([row])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = library_encoder(shipped.value), np.array([end_id], np.uint32)
        held, size = [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, texts in blocks(batch.column(1), BLOCK):
                for doc_id, ids in zip(doc_ids[first:], encode(texts)):
                    held.append((doc_id, np.concatenate((ids, end))))
                    size += len(ids) + 1
                if size >= (BLOCKS_AT_ONCE - 256) * BLOCK_IDS:
                    yield pack_rows(held)
                    held, size = [], 0
        if held:
            yield pack_rows(held)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(code, ROWS).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit) from files.

    A damaged block fails the read.
    """
    rows = spark.read.schema(ROWS).parquet(path)
    # One small row per four million ids, so this window stays small at any size.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.select("first_doc", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = read_blocks(row["coded"]), np.cumsum(row["sizes"])
                for k in range(0, len(ends), 1000):
                    at = ends[k : k + 1000]
                    first = at - np.array(row["sizes"][k : k + 1000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][k : k + 1000]), pa.array(first + row["start"]), pa.array([ids[a:b].tobytes() for a, b in zip(first, at)], pa.binary())],
                        names=["doc_id", "start", "ids"],
                    )

    return rows.join(starts, "first_doc").select("start", "doc_ids", "sizes", "coded").mapInArrow(decode, "doc_id long, start long, ids binary")


def coded_id_digests(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as coded ids and read back, with a checksum of each one's ids."""
    path = scratch(spark, "token-ids")
    write_ids(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), path)
    return read_ids(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
