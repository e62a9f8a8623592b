"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each partition.

A table of merges holds every way in which two tokens make a third.  The
distinct chunks of a batch become rows of (position, token); each round of a
recursive query joins neighbours with the merges, contracts the pair of lowest
rank in every chunk, leftmost first, and ends when no pair is left.  Decoding
joins ids with the token bytes and aggregates them in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.flat_text import blocks
from llm.stages import documents, tokenizer_file
from llm.token_ids import BLOCK, ChunkEncoder

#: The split pattern of the rank files, with white space spelled out as Unicode's White_Space.
_SPACES = r"\x09-\x0d\x20\x85\xa0  -     　"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACES}\p{{L}}\p{{N}}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
CHUNKS_AT_ONCE = 15_000

CONTRACT = """
WITH RECURSIVE step AS (
  SELECT word, pos, pos + 1 AS stop, id, 0 AS round FROM letters
  UNION ALL
  (WITH pair AS MATERIALIZED (
     SELECT a.word, a.pos, a.stop AS middle, b.stop, m.rank, a.id = b.id AS twin
     FROM step a JOIN step b ON b.pos = a.stop JOIN merges m ON m.l = a.id AND m.r = b.id),
   low AS MATERIALIZED (SELECT word, min(rank) AS rank FROM pair GROUP BY word),
   tied AS MATERIALIZED (SELECT pair.* FROM pair JOIN low USING (word, rank)),
   hit AS MATERIALIZED (
     SELECT pos, middle, stop, rank FROM tied WHERE NOT twin
     UNION ALL
     -- In a run of one token, every second pair overlaps the one before it.
     SELECT pos, middle, stop, rank FROM (
       SELECT *, row_number() OVER (PARTITION BY word, run ORDER BY pos) AS nth FROM (
         SELECT *, pos - (middle - pos) * row_number() OVER (PARTITION BY word ORDER BY pos) AS run
         FROM tied WHERE twin))
     WHERE nth % 2 = 1)
   SELECT s.word, s.pos, coalesce(h.stop, s.stop), coalesce(h.rank, s.id), s.round + 1
   FROM step s SEMI JOIN low ON low.word = s.word
   LEFT JOIN hit h ON h.pos = s.pos ANTI JOIN hit g ON g.middle = s.pos)
)
SELECT word, list(id ORDER BY pos) AS ids
FROM step JOIN (SELECT word, max(round) AS round FROM step GROUP BY word) USING (word, round)
GROUP BY word ORDER BY word
"""

JOIN_BYTES = """
SELECT text, string_agg(hex, '' ORDER BY pos) AS hex FROM ids JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


class BytePairs:
    """Merge table and vocabulary of one rank file, in a DuckDB database private to the worker."""

    def __init__(self, definition: str):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in definition.splitlines() if line)}
        ranks = self.ranks
        merges = [
            (ranks[token[:k]], ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self.load("merges", l=[m[0] for m in merges], r=[m[1] for m in merges], rank=[m[2] for m in merges])
        self.load("vocabulary", id=list(ranks.values()), hex=[t.hex() for t in ranks])
        self.encoder = ChunkEncoder(self.encode_chunks, remembered=500_000)

    def load(self, table: str, **columns) -> None:
        rows = pa.table({k: pa.array(v, pa.string() if k == "hex" else pa.int32()) for k, v in columns.items()})
        self.db.register("rows_in", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {table} AS SELECT * FROM rows_in")
        self.db.unregister("rows_in")

    def contract(self, words: list[bytes]) -> list[list[int]]:
        """Ids of words, each merged on its own."""
        out: list[list[int]] = []
        for k in range(0, len(words), CHUNKS_AT_ONCE):
            part = words[k : k + CHUNKS_AT_ONCE]
            size = np.fromiter(map(len, part), np.int64, len(part))
            word = np.repeat(np.arange(len(part), dtype=np.int32), size)
            # A gap between words keeps the last token of one from meeting the next word.
            self.load("letters", word=word, pos=np.arange(len(word)) + word, id=self.letters[np.frombuffer(b"".join(part), np.uint8)])
            out += self.db.sql(CONTRACT).to_arrow_table()["ids"].to_pylist()
        return out

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Ids of texts: split by the pattern, words of the vocabulary taken whole, the others merged."""
        split = [[w.encode() for w in SPLIT.findall(chunk)] for chunk in chunks]
        ids = {w: [self.ranks[w]] if w in self.ranks else None for words in split for w in words}
        new = [w for w, known in ids.items() if known is None]
        ids.update(zip(new, self.contract(new)))
        return [[x for w in words for x in ids[w]] for words in split]

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        """Bytes of each list of ids."""
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        text = np.repeat(np.arange(len(texts), dtype=np.int32), size)
        self.load("ids", text=text, pos=np.arange(len(text)), id=np.concatenate([*texts, np.zeros(0, np.int32)]))
        out = [b""] * len(texts)
        found = self.db.sql(JOIN_BYTES).to_arrow_table()
        for k, joined in zip(found["text"].to_pylist(), found["hex"].to_pylist()):
            out[k] = bytes.fromhex(joined)
        return out


@lru_cache(maxsize=2)
def byte_pairs(definition: str) -> BytePairs:
    return BytePairs(definition)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row's whole text; ``ranks`` is the text of a rank file.

    A null or empty text has an empty list.  Rows are never dropped or merged.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(shipped.value).encoder
        for batch in batches:
            for first, texts in blocks(batch.column(1), BLOCK):
                found = encoder(texts)
                ends = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), ids], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``decoded`` bytes; a null or empty list gives no bytes."""
    shipped = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_pairs(shipped.value)
        for batch in batches:
            column = batch.column(1)
            ends = np.cumsum(np.diff(column.offsets.to_numpy())) if len(column) else []
            first = 0
            while first < batch.num_rows:  # 200,000 ids at a time, or one text
                held = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, held + 200_000, "right")))
                part = batch.slice(first, last - first)
                texts = [np.zeros(0, np.int32) if not x.is_valid else x.values.to_numpy() for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.decode(texts), pa.binary())], names=["doc_id", "ids", "decoded"])
                first = last

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` as from ``encode`` and ``decode``, in one Python worker per task."""
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_pairs(shipped.value)
        for batch in batches:
            for first, texts in blocks(batch.column(1), BLOCK):
                found = [ids.astype(np.int32) for ids in model.encoder(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(found, pa.list_(pa.int32())), pa.array(model.decode(found), pa.binary())],
                    names=["doc_id", "ids", "decoded"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return encode_and_decode(documents(spark, folder), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
