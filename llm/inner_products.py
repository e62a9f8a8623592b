"""Exact search for the largest inner products.

Vectors are processed from the longest to the shortest, in a basis that gathers
most of their energy in the first dimensions (the right singular vectors of
the whole table).  Inner products over those dimensions plus the product of the
remaining lengths bound the full value (Cauchy-Schwarz); vectors whose bound
stays under the best scores found so far are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.stages import settle

QUERY_BLOCK = 8192  # queries sent to every task at once
SEED_VECTORS = 2048  # longest vectors that give the first thresholds
HEAD_SHARE = 0.25
CHUNK = 1024


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of integers, padded with zeros to ``width``."""
    out = np.zeros((len(column), width), np.int64)
    values, offsets = column.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))))
    size = np.diff(offsets).astype(np.int64)
    row = np.repeat(np.arange(len(column)), size)
    out[row, np.arange(len(values)) - np.repeat(offsets[:-1], size).astype(np.int64)] = values
    return out


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products as integers; in floating point where that is exact, for its speed."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


class Best:
    """The ``k`` best vectors of each query so far; ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, basis: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.queries, self.basis, self.k = query_ids, queries, basis, k
        self.head = max(1, int(basis.shape[1] * HEAD_SHARE))
        self.turned = queries @ basis
        self.rest = np.linalg.norm(self.turned[:, self.head :], axis=1)
        self.length = np.linalg.norm(self.turned, axis=1)
        self.floor = floor.astype(float)
        self.found = [np.zeros(0, np.int64)] * 3  # query row, score, vector id

    def see(self, vector_ids: np.ndarray, vectors: np.ndarray) -> None:
        turned = vectors @ self.basis
        length = np.linalg.norm(turned, axis=1)
        rest = np.linalg.norm(turned[:, self.head :], axis=1)
        slack = 1e-9 * np.outer(self.length, length) + 1e-6
        bound = self.turned[:, : self.head] @ turned[:, : self.head].T + np.outer(self.rest, rest) + slack
        open_ = bound >= self.floor[:, None]
        rows, columns = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
        if not len(rows):
            return
        scores = _exact(self.queries[rows], vectors[columns])
        good = (scores >= self.floor[rows, None]) & (self.ids[rows, None] != vector_ids[columns])
        r, c = np.nonzero(good)
        self.found = [np.concatenate(x) for x in zip(self.found, (rows[r], scores[r, c], vector_ids[columns[c]]))]
        self.trim()

    def trim(self) -> None:
        query, score, vector = self.found
        order = np.lexsort((vector, -score, query))
        query, score, vector = query[order], score[order], vector[order]
        nth = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = [x[nth < self.k] for x in (query, score, vector)]
        full = nth == self.k - 1
        self.floor[query[full]] = np.maximum(self.floor[query[full]], score[full])


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id long`` and ``vector array<bigint>`` without nulls;
    shorter vectors count as padded with zeros.  A query never finds its own
    id.  Gives ``query_id, rank, vec_id, score``; ties go to the smaller id,
    fewer than ``k`` candidates all appear.  Scores must fit 64 bits.
    Queries go to the tasks in blocks of bounded size, so their number may
    grow with the table.
    """
    spark = vectors.sparkSession
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    ranged = settle(
        vectors.select("vec_id", "vector", length.alias("length")).repartitionByRange(F.desc("length"), "vec_id")
        .sortWithinPartitions(F.desc("length")),
        "vectors",
    )
    width = ranged.agg(F.max(F.size("vector"))).first()[0] or 1

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    totals = ranged.select("vector").mapInArrow(gram, "total binary").toLocalIterator()
    total = sum((np.frombuffer(r.total).reshape(width, width) for r in totals), np.zeros((width, width)))
    basis = np.linalg.eigh(total)[1][:, ::-1]
    longest = ranged.orderBy(F.desc("length"), "vec_id").limit(SEED_VECTORS).select("vec_id", "vector").toArrow().combine_chunks()
    seeds = _matrix(longest["vector"].combine_chunks(), width), longest["vec_id"].to_numpy()

    blocks = -(-queries.count() // QUERY_BLOCK)
    found = None
    for block in range(max(1, blocks)):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))) == block).select("vec_id", "vector").toArrow()
        rows, ids = _matrix(own["vector"].combine_chunks(), width), own["vec_id"].to_numpy()
        floor = np.full(len(ids), -np.inf)
        if len(ids) and len(seeds[1]) > k:
            scores = np.where(ids[:, None] == seeds[1], np.iinfo(np.int64).min, _exact(rows, seeds[0]))
            floor = np.partition(scores, -k, axis=1)[:, -k]
        sent = spark.sparkContext.broadcast((ids, rows, floor))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, rows, floor = sent.value
            best = Best(ids, rows, basis, k, floor)
            for batch in batches:
                for at in range(0, batch.num_rows, CHUNK):
                    part = batch.slice(at, CHUNK)
                    best.see(part.column(0).to_numpy(), _matrix(part.column(1), width))
            query, score, vector = best.found
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[query], vector, score)], names=["query_id", "vec_id", "score"])

        part = ranged.select("vec_id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")
        if blocks > 1:
            part = settle(part, "products")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the components times ``scale``, rounded down; rows with null or non-finite components go."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.col("embedding").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(usable).select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = integer_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)
