"""Removal of every passage of more than 50 words that occurs more than once in a corpus.

Passages are compared word for word, so neither their length in bytes nor the
white space between their words matters.  Every window of ``length`` words has
a trigger, the run of 16 words with the smallest hash.  Neighbouring windows
with one trigger make a phrase.  Equal windows have equal triggers at equal
places, so each different phrase goes into a dictionary once, and only phrases
with one trigger are compared: a suffix array puts their suffixes in order, and
a window repeats where a suffix shares ``length`` words with a neighbour.  The
dictionary is dealt to tasks by trigger.  Phrases whose trigger has very many
others are dealt window by window instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.flat_text import FlatText, blocks, mix, word_runs
from llm.repeated_passages import sliding_minimum
from llm.stages import settle
from llm.word_runs import shared_lengths, suffix_order

#: The shortest passage of more than 50 words.
LENGTH = 51
TRIGGER = 16
#: The most phrases of one trigger that are put in order together.
MOST_PHRASES = 1_000


def _phrases(docs: DataFrame, length: int) -> DataFrame:
    """Runs of windows with one trigger: its hash, that of the phrase, and the first and last word at which such a window starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column(1)):
                flat = FlatText(texts)
                start, end = flat.words()
                text = flat.text_of(start)
                words = flat.span_hash(start, end)
                hashes, whole = word_runs(words, TRIGGER), word_runs(words, length)
                bits = np.uint64(len(start).bit_length())
                lowest = sliding_minimum((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64), length - TRIGGER + 1)
                window = np.flatnonzero(text[: len(lowest)] == text[length - 1 :])
                at = (lowest[window] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                new = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
                first, last = window[new], window[np.append(new[1:], len(at))[: len(new)] - 1]
                before = np.searchsorted(start, flat.start)[text[first]]
                phrase = mix(whole[first] + mix(whole[last] + (last - first).astype(np.uint64)))  # these two windows cover it
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[at[new]].view(np.int64)), pa.array(phrase.view(np.int64)), batch.column(0).take(pa.array(row + text[first])), pa.array(first - before), pa.array(last - before)],
                    names=["trigger", "phrase", "doc_id", "first", "last"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "trigger long, phrase long, doc_id long, first long, last long")


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ``size`` numbers from each ``first`` on, end to end."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def _entries(listed: DataFrame, length: int) -> DataFrame:
    """The listed phrases as hashes of their words; those to be ``parted`` as single windows, with the window's hash and no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column(1)):
                flat = FlatText(texts)
                start, end = flat.words()
                words = flat.span_hash(start, end)
                listed = batch.column(2).slice(row, flat.n)
                owner = np.repeat(np.arange(flat.n), listed.value_lengths().to_numpy())
                trigger, first, last, parted = (x.to_numpy(zero_copy_only=False) for x in listed.flatten().flatten())
                before = np.searchsorted(start, flat.start)[owner]
                whole, single = np.flatnonzero(~parted), np.flatnonzero(parted)
                size = (last - first)[whole] + length
                ends = np.append(0, np.cumsum(size)).astype(np.int32)
                held = pa.ListArray.from_arrays(pa.array(ends), pa.array(words[_spread((before + first)[whole], size)].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger[whole]), batch.column(0).take(pa.array(row + owner[whole])), pa.array(first[whole]), held], names=["key", "doc_id", "first", "words"]
                )
                size = (last - first)[single] + 1
                at, of = _spread(first[single], size), np.repeat(single, size)
                window = word_runs(words, length)[before[of] + at] if len(of) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window.view(np.int64)), batch.column(0).take(pa.array(row + owner[of])), pa.array(at), pa.nulls(len(of), held.type)],
                    names=["key", "doc_id", "first", "words"],
                )

    return listed.mapInArrow(run, "key long, doc_id long, first long, words array<long>")


def repeated_starts(words: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """Where in ``words``, phrases of the given sizes end to end, a window starts that occurs twice or more; ascending.

    Windows do not reach from one phrase into the next.
    """
    ends = np.cumsum(size)
    symbols = np.unique(words, return_inverse=True)[1]
    # A symbol of its own after each phrase ends what its suffixes share with others.
    symbols = np.insert(symbols, ends, len(words) + np.arange(len(size)))
    order, _ = suffix_order(symbols)
    shared = np.append(shared_lengths(symbols, order), 0)
    at = np.sort(order[np.maximum(shared[:-1], shared[1:]) >= length])
    return at - np.searchsorted(ends + np.arange(len(size)), at)


def _shared_windows(entries: DataFrame, length: int) -> DataFrame:
    """First and last start of the windows that phrases of one key share, from a suffix array over the phrases of some keys."""

    def judge(rows: pa.Table) -> pa.RecordBatch:
        listed = rows.column("words").combine_chunks()
        size = listed.value_lengths().to_numpy().astype(np.int64)
        at = repeated_starts(listed.flatten().to_numpy(), size, length)
        owner = np.searchsorted(np.cumsum(size), at, "right")
        new = np.append(True, (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1]))[: len(at)]
        begin, end = at[new], at[np.append(new[1:], True)[: len(at)]]
        owner = owner[new]
        shift = rows.column("first").to_numpy()[owner] - (np.cumsum(size) - size)[owner]
        ids = rows.column("doc_id").combine_chunks().take(pa.array(owner))
        return pa.RecordBatch.from_arrays([ids, pa.array(begin + shift), pa.array(end + shift)], names=["doc_id", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            key = held.column("key").to_numpy()
            whole = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
            if whole:
                yield judge(held.slice(0, whole))
                held = held.slice(whole)
        if held:
            yield judge(held)

    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(run, "doc_id long, first long, last long")


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """Texts without the windows that start in the listed ranges of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column(1)):
                flat = FlatText(texts)
                start, end = flat.words()
                listed = batch.column(2).slice(row, flat.n)
                before = np.repeat(np.searchsorted(start, flat.start), listed.value_lengths().to_numpy())
                first, last = (x.to_numpy() + before for x in listed.flatten().flatten())
                depth = np.zeros(len(flat.data) + 1, np.int64)
                np.add.at(depth, start[first], 1)
                np.add.at(depth, end[last + length - 1], -1)
                stays = np.cumsum(depth)[:-1] == 0
                kept = [flat.data[a:b][stays[a:b]].tobytes().decode(errors="replace") for a, b in zip(flat.start, flat.end)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, flat.n), pa.array(kept, pa.string())], names=["doc_id", "kept"])

    return texts.mapInArrow(run, "doc_id long, kept string")


def remove_repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``kept``, the remaining text, of every document that shares ``length`` or more consecutive words.

    All copies of a passage go, the first included, also those within one
    document.  Other documents are not listed.  ``doc_id`` must be unique.
    """
    found = settle(_phrases(docs, length), "word-phrases")
    twice = settle(found.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").select("trigger"), "word-triggers")
    again = settle(found.join(twice, "trigger"), "word-phrases-to-compare")
    phrases = settle(again.groupBy("trigger", "phrase").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("one")), "word-dictionary")
    kinds = settle(phrases.groupBy("trigger").agg(F.count("*").alias("kinds")).where("kinds > 1"), "word-trigger-phrases")

    place = F.struct("trigger", "one.first", "one.last", (F.col("kinds") > MOST_PHRASES).alias("parted"))
    places = phrases.join(kinds, "trigger").groupBy("one.doc_id").agg(F.collect_list(place).alias("places"))
    entries = settle(_entries(docs.select("doc_id", "text").join(places, "doc_id").select("doc_id", "text", "places"), length), "word-entries")
    windows = entries.where("words IS NULL").select("key", "doc_id", "first", F.col("first").alias("last"))
    common = settle(windows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "word-windows")

    ranges = (
        again.join(phrases.where("n > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select("doc_id", "first", "last")
        .unionAll(_shared_windows(entries.where("words IS NOT NULL"), length))
        .unionAll(windows.join(common, "key").select("doc_id", "first", "last"))
    )
    by_text = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return _cut(docs.select("doc_id", "text").join(by_text, "doc_id").select("doc_id", "text", "ranges"), length)
