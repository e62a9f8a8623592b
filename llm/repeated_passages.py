"""Removal of every passage of a fixed number of bytes that occurs more than once in a corpus.

A rolling hash picks a trigger in every window of ``length`` bytes: the 32-byte
string with the smallest hash.  Equal windows have equal triggers at equal
places, so the triggers part the corpus into phrases whose windows can only
repeat where the trigger does; most text ends there, with one small row per
phrase.  The dictionary of repeated triggers is then refined to cells of 32
neighbouring windows.  A cell whose whole extent occurs twice repeats
throughout; one whose common middle is unique holds no repeat; only the cells
between, at the edges of repeated passages, are compared window by window.
Every step is a grouping of hashes, so passages shared by very many documents
are counted where they are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.flat_text import FlatText, blocks, mix
from llm.stages import documents, settle

LENGTH = 400
TRIGGER = 32
CELL = 32


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima within blocks of that width."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def phrases(flat: FlatText, length: int) -> tuple[np.ndarray, ...]:
    """Hash and place of each phrase's trigger, and the first and last window start that it stands for."""
    sites = np.arange(max(0, len(flat.data) - TRIGGER + 1))
    hashes = flat.window_hash(sites, sites + TRIGGER)
    bits = np.uint64(max(1, len(flat.data)).bit_length())
    lowest = sliding_minimum((hashes >> bits << bits) | sites.astype(np.uint64), length - TRIGGER + 1)
    at = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(at) + 1, np.int64)
    long_enough = flat.end - flat.start >= length
    np.add.at(inside, flat.start[long_enough], 1)
    np.add.at(inside, flat.end[long_enough] - length + 1, -1)
    start = np.flatnonzero(np.cumsum(inside)[:-1])
    at = at[start]
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    return hashes[at[first]], at[first], start[first], start[last]


PARSED = "doc_id long, n_bytes long, text_sha256 string, phrases array<struct<trigger:long, at:int, first:int, last:int>>"


def parse(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The phrases of every text, with its size in bytes and its digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column(1)):
                flat = FlatText(texts)
                trigger, at, first, last = phrases(flat, length)
                owner = np.searchsorted(flat.start, at, "right") - 1
                places = [pa.array((x - flat.start[owner]).astype(np.int32)) for x in (at, first, last)]
                found = pa.StructArray.from_arrays([pa.array(trigger.view(np.int64)), *places], names=["trigger", "at", "first", "last"])
                ends = np.searchsorted(owner, np.arange(flat.n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, flat.n), pa.array(flat.end - flat.start), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                     pa.ListArray.from_arrays(pa.array(ends), found)],
                    names=["doc_id", "n_bytes", "text_sha256", "phrases"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, PARSED)


def _flat_rows(batch: pa.RecordBatch) -> Iterator[tuple[FlatText, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Texts in blocks with their doc ids and the fields of the places listed for them (doc_id, text, places)."""
    for row, texts in blocks(batch.column(1)):
        flat = FlatText(texts)
        listed = batch.column(2).slice(row, flat.n)
        size = listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(flat.n), size)
        fields = [x.to_numpy(zero_copy_only=False).astype(np.int64) + flat.start[owner] for x in listed.flatten().flatten()]
        yield flat, batch.column(0).slice(row, flat.n).to_numpy(zero_copy_only=False), owner, fields


def _cells(texts: DataFrame, length: int) -> DataFrame:
    """Cells of the listed phrases: hashes of what their windows share and of all they cover, and their window starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flat, ids, owner, (at, first, last) in _flat_rows(batch):
                low, high = (at - last) // CELL, (at - first) // CELL
                size = high - low + 1
                phrase = np.repeat(np.arange(len(at)), size)
                cell = np.arange(len(phrase)) - np.repeat(np.cumsum(size) - size, size) + low[phrase]
                owner, at = owner[phrase], at[phrase]
                end = at - CELL * cell  # start of the cell's last window
                begin = end - CELL + 1
                middle = flat.window_hash(end, begin + length)
                whole_inside = (begin >= flat.start[owner]) & (end + length <= flat.end[owner])
                a, b = np.where(whole_inside, begin, 0), np.where(whole_inside, end + length, 0)
                alone = mix(mix(ids[owner].astype(np.uint64)) + end.astype(np.uint64) - flat.start[owner].astype(np.uint64))
                extent = np.where(whole_inside, flat.window_hash(a, b), alone)
                tag = cell.astype(np.uint64)
                windows = np.maximum(begin, first[phrase]), np.minimum(end, last[phrase])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (
                        mix(middle + tag).view(np.int64), mix(extent + tag).view(np.int64), whole_inside, ids[owner],
                        *(x - flat.start[owner] for x in (begin, *windows)))],
                    names=["middle", "extent", "whole", "doc_id", "begin", "first", "last"],
                )

    return texts.mapInArrow(run, "middle long, extent long, whole boolean, doc_id long, begin long, first long, last long")


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """Hash and place of every window in the listed ranges of starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flat, ids, owner, (first, last) in _flat_rows(batch):
                size = last - first + 1
                spot = np.repeat(np.arange(len(first)), size)
                start = np.arange(len(spot)) - np.repeat(np.cumsum(size) - size, size) + first[spot]
                hashes = flat.window_hash(start, start + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(ids[owner[spot]]), pa.array(start - flat.start[owner[spot]])], names=["window", "doc_id", "start"]
                )

    return texts.mapInArrow(run, "window long, doc_id long, start long")


def _cut(texts: DataFrame) -> DataFrame:
    """Texts without the listed spans: the merged spans and the bytes that are left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.large_binary()).to_pylist(), batch.column(2)):
                start, end = (x.to_numpy() for x in spans.values.flatten())
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(end[order])
                new = np.append(True, start[1:] > reach[:-1])
                start, end = start[new].tolist(), reach[np.append(new[1:], True)].tolist()
                kept = b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)]))
                rows.append(([{"start": a, "end": b} for a, b in zip(start, end)], kept))
            spans, kept = zip(*rows) if rows else ((), ())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "spans", "kept"])

    return texts.mapInArrow(run, "doc_id long, spans array<struct<start:long, end:long>>, kept binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What remains of every text without the ``length``-byte strings that start at two or more places.

    Gives ``doc_id, n_bytes, text_sha256, spans, kept``: the removed byte spans
    [start, end), maximal and in order, and the remaining bytes; both are null
    where nothing repeats.  All copies of a passage go, the first included.
    Null, empty and short texts stay as they are.  ``doc_id`` must be unique.
    """
    parsed = settle(parse(docs, length), "phrases")
    # Of equal texts only the first is compared; if long enough, all of them repeat throughout.
    texts = parsed.where(F.col("n_bytes") >= length).groupBy("text_sha256").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    copied = texts.where("copies > 1").select("text_sha256")
    single = parsed.join(texts.select("doc_id"), "doc_id", "left_semi")
    found = single.select("doc_id", F.inline("phrases"))
    twice = found.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").select("trigger")
    places = found.join(twice, "trigger").groupBy("doc_id").agg(F.collect_list(F.struct("at", "first", "last")).alias("places"))
    listed = settle(docs.select("doc_id", "text").join(places, "doc_id").select("doc_id", "text", "places"), "phrase-texts")

    cells = settle(_cells(listed, length), "cells")
    extents = cells.groupBy("middle", "extent").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "begin")).alias("one"))
    middles = extents.groupBy("middle").agg(F.sum("n").alias("all"), F.count("*").alias("kinds")).where("all > 1")
    judged = settle(cells.join(extents.join(middles, "middle"), ["middle", "extent"]), "judged-cells")
    # One cell of each repeated extent stands for the others when edges are compared with it.
    edges = judged.where("kinds > 1 AND (n = 1 OR (one.doc_id = doc_id AND one.begin = begin))")
    open_ = edges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    windows = settle(_windows(listed.select("doc_id", "text").join(open_, "doc_id").select("doc_id", "text", "ranges"), length), "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")

    spans = judged.where("n > 1").select("doc_id", F.col("begin").alias("start"), (F.col("begin") + CELL - 1 + length).alias("end")).unionAll(
        windows.join(again, "window").select("doc_id", "start", (F.col("start") + length).alias("end"))
    )
    by_text = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = _cut(listed.select("doc_id", "text").join(by_text, "doc_id").select("doc_id", "text", "spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    return (
        parsed.drop("phrases").join(copied.withColumn("copied", F.lit(True)), "text_sha256", "left").join(cut, "doc_id", "left")
        .select(
            "doc_id", "n_bytes", "text_sha256",
            F.when(F.col("copied"), whole).otherwise(F.col("spans")).alias("spans"),
            F.when(F.col("copied"), F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
        )
    )


def repeated_byte_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats in the corpus and a digest of the rest."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda a, x: a + x["end"] - x["start"]), F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.when(F.col("kept").isNull(), F.col("text_sha256")).otherwise(F.sha2("kept", 256)).alias("kept_sha256"),
    )
