"""Packing documents into training sequences of a fixed number of tokens by best fit.

Documents are range-sorted by length.  The sweep then goes from the longest
length to the shortest: each document takes its successor, the open sequence
with the smallest gap that still holds it; documents that want the same gap
are settled by rank; the gaps shrink and the sweep repeats until every
document has a place.  Documents of equal length are interchangeable, as are
equal gaps, so a sweep moves runs of them at once.  The runs are as many as
the capacity allows, however many documents there are: only they pass through
the driver, while ranking and placing the documents stays distributed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.flat_text import blocks
from llm.stages import documents, settle, tokenizer_file
from llm.token_ids import BLOCK, library_encoder

CAPACITY = 4096
END_ID = 1

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` tokens.

    ``tokenizer`` is the text of a ``tokenizers`` JSON file.  Each document
    ends with ``end_id``, so a null or empty text gives one piece of one
    token.  Only documents longer than ``capacity`` are cut; ``start`` counts
    the document's ids before the piece and ``ids`` holds little-endian
    unsigned 32-bit integers.  Repeated ids of documents are kept.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(shipped.value)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, texts in blocks(batch.column(1), BLOCK):
                rows: list[tuple] = []
                for doc_id, ids in zip(doc_ids[first:], encode(texts)):
                    ids = np.concatenate((ids, end))
                    rows += [
                        (doc_id, k, at, min(capacity, len(ids) - at), ids[at : at + capacity].tobytes())
                        for k, at in enumerate(range(0, len(ids), capacity))
                    ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=PIECES.names,
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit_runs(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``lengths`` (length: how many pieces) by best fit, longest first.

    Returns runs (length, first, last, per, sequence, offset): pieces ranked
    ``first`` up to ``last`` (exclusive) among those of their length go,
    ``per`` to a sequence, to consecutive sequences from ``sequence`` on,
    the first of each at ``offset``.
    """
    runs = []
    gaps: list[int] = []  # ascending sizes of the gaps that are open
    open_at: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, how many)
    made = 0

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in open_at:
                open_at[gap] = []
                insort(gaps, gap)
            open_at[gap].append((sequence, count))

    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                sequence, count = open_at[gap].pop()
                if not open_at[gap]:
                    del open_at[gap], gaps[at]
            else:
                gap, sequence, count = capacity, made, -(-left // (capacity // length))
                made += count
            per = min(gap // length, left)
            used = min(count, left // per)
            runs.append((length, rank, rank + per * used, per, sequence, capacity - gap))
            rank, left = rank + per * used, left - per * used
            leave(gap - per * length, sequence, used)
            leave(gap, sequence + used, count - used)
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Every row gets a place, repeated rows too; no sequence exceeds
    ``capacity`` and its rows follow each other without gaps from 0.  Rows of
    equal length are placed in the order of their other columns.  ``pieces``
    should be narrow: it is sorted once and joined with the runs (broadcast:
    at most a few per possible length, and one per partition).
    """
    spark = pieces.sparkSession
    order = [F.desc("length"), *[F.col(f"`{c}`") for c, kind in pieces.dtypes if c != "length" and not kind.startswith("map")]]
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = settle(
        pieces.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "_place": in_partition}),
        "packing-order",
    )
    sizes = ranged.groupBy("_part", "length").agg(F.count("*").alias("n"), F.min("_place").alias("first")).collect()
    lengths: dict[int, int] = {}
    spans: dict[int, list[tuple[int, int, int, int]]] = {}
    for part, length, n, first in sorted(sizes):
        before = lengths.get(length, 0)
        spans.setdefault(length, []).append((before, before + n, part, first))
        lengths[length] = before + n
    placed = []
    at: dict[int, int] = {}
    for length, first, last, per, sequence, offset in best_fit_runs(lengths, capacity):
        own = spans[length]
        k = at.get(length, 0)
        while k < len(own) and own[k][0] < last:
            low, high, part, place = own[k]
            begin = place + max(first, low) - low
            placed.append((part, length, begin, place + min(last, high) - low, max(first, low) - first, per, sequence, offset))
            if high > last:
                break
            k += 1
        at[length] = k
    runs = spark.createDataFrame(
        placed, "_part int, length long, _from long, _to long, _ahead long, _per long, _sequence long, _offset long"
    )
    nth = F.col("_ahead") + F.col("_place") - F.col("_from")
    return (
        ranged.join(F.broadcast(runs), ["_part", "length"])
        .where((F.col("_place") >= F.col("_from")) & (F.col("_place") < F.col("_to")))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_per")))
        .withColumn("offset", F.col("_offset") + (nth % F.col("_per")) * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece's ids."""
    return pack_texts(documents(spark, folder))


def pack_texts(docs: DataFrame) -> DataFrame:
    """``docs`` tokenized and packed: a row per piece with its place and the checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    narrow = settle(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(narrow).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
