"""Periodic runs of words: stretches in which the same few words come again and again.

Every text gets an enhanced suffix array over its words: the order of all
suffixes, the place of each in it, and how many words neighbours share.  A
square (a phrase right after itself) whose two halves go on differently has
both halves in one interval of that array, at a distance equal to the
interval's shared length.  So it is enough to ask, for each interval and all of
its suffixes but those of the largest part, whether the suffix that many words
on or back is in the interval too.  Squares found so are rotated to the left as
far as they repeat, which gives whole runs.  No suffix tree is built: intervals
are pairs of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.flat_text import FlatText, blocks, mix

#: A run holds its period this many times at least, and so many words.
TIMES = 4
LEAST_WORDS = 6
BLOCK = 1 << 20


def agreement(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols are equal from each ``a`` and ``b`` (a < b) on."""
    same = np.zeros(len(a), np.int64)
    going = np.arange(len(a))
    for step in range(16):
        inside = b[going] + step < len(symbols)
        going = going[inside]
        going = going[symbols[a[going] + step] == symbols[b[going] + step]]
        if not len(going):
            return same
        same[going] += 1
    for k in going.tolist():  # few are left; these agree for long
        x, y, size = int(a[k]) + 16, int(b[k]) + 16, 64
        while y < len(symbols):
            size = min(size, len(symbols) - y)
            differ = symbols[x : x + size] != symbols[y : y + size]
            if differ.any():
                x += int(differ.argmax())
                break
            x, y, size = x + size, y + size, 2 * size
        same[k] = x - a[k]
    return same


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and the place of each, by doubling the sorted length of those not yet told apart."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    place = np.empty(n + 1, np.int64)
    place[n] = -1
    ordered = symbols[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:n]
    place[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    slots, length = np.flatnonzero(~(new & np.append(new[1:], True)[:n])), 1
    while len(slots):
        suffix = order[slots]
        group, then = place[suffix], place[np.minimum(suffix + length, n)]
        by = np.argsort(group * (n + 1) + then + 1, kind="stable")
        suffix, group, then = suffix[by], group[by], then[by]
        order[slots] = suffix
        new = np.append(True, (group[1:] != group[:-1]) | (then[1:] != then[:-1]))
        place[suffix] = slots[new][np.cumsum(new) - 1]
        slots = slots[~(new & np.append(new[1:], True))]
        length *= 2
    return order, place[:n]


def shared_lengths(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many symbols each suffix in ``order`` shares with the one before it.

    Where both follow equal symbols, they share one less than the suffixes that
    start there; only the others are compared.
    """
    n = len(symbols)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (before > 0)
    follows[follows] = symbols[at[follows] - 1] == symbols[before[follows] - 1]
    fresh = np.flatnonzero(~follows)
    pairs = fresh[before[fresh] >= 0]
    shared = np.zeros(n, np.int64)
    shared[pairs] = agreement(symbols, np.minimum(pairs, before[pairs]), np.maximum(pairs, before[pairs]))
    origin = fresh[np.cumsum(~follows) - 1]
    return (shared[origin] - (at - origin))[order]


def intervals(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Intervals of suffixes that share a length greater than around them, as (low, high, length).

    Also the places that part each interval, ascending, and the interval of each.
    """
    parting = np.flatnonzero(shared > 0)
    low: list[int] = []
    high: list[int] = []
    lengths: list[int] = []
    owner: list[int] = []
    held: list[int] = []  # intervals that are still open, each within the one before it
    after = -1
    for at, length in zip(parting.tolist(), shared[parting].tolist()):
        if at != after:
            for k in held:
                high[k] = after
            held = []
        after = at + 1
        begin = at - 1
        while held and lengths[held[-1]] > length:
            k = held.pop()
            high[k] = at
            begin = low[k]
        if not held or lengths[held[-1]] < length:
            held.append(len(low))
            low.append(begin)
            high.append(0)
            lengths.append(length)
        owner.append(held[-1])
    for k in held:
        high[k] = after
    return *(np.array(x, np.int64) for x in (low, high, lengths)), parting, np.array(owner, np.int64)


def squares(symbols: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of squares whose halves go on differently, in phrases that may come ``times`` times."""
    order, place = suffix_order(symbols)
    low, high, length, parting, owner = intervals(shared_lengths(symbols, order))
    # A phrase that comes so often has as many suffixes in its interval.
    wide = high - low >= times
    parting, owner = parting[wide[owner]], owner[wide[owner]]
    own, start = np.concatenate((np.flatnonzero(wide), owner)), np.concatenate((low[wide], parting))
    by = np.lexsort((start, own))
    own, start = own[by], start[by]
    last = np.append(own[1:] != own[:-1], True)[: len(own)]
    size = np.where(last, high[own], np.append(start[1:], 0)[: len(own)]) - start
    by = np.lexsort((size, own))
    small = np.sort(by[~last])  # all parts but the largest of each interval
    own, start, size = own[small], start[small], size[small]
    suffix = order[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]
    own = np.repeat(own, size)
    half, low, high = length[own], low[own], high[own]

    found = []
    for other, begin in ((suffix + half, suffix), (suffix - half, suffix - half)):
        at = np.flatnonzero((other >= 0) & (other < len(symbols)))
        at = at[(place[other[at]] >= low[at]) & (place[other[at]] < high[at])]
        begin, size = begin[at], half[at]
        end = begin + 2 * size
        parts = (end == len(symbols)) | (symbols[np.minimum(end, len(symbols) - 1)] != symbols[end - size])
        found.append(np.stack((begin, size))[:, parts])
    return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def runs(symbols: np.ndarray, times: int = TIMES, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal run, by start and period.

    A run has ``least`` symbols or more and holds its period ``times`` times or more.
    """
    start, half = squares(symbols, times)
    end = start + 2 * half
    by = np.lexsort((half, end))
    start, half, end = start[by], half[by], end[by]
    backwards, n = symbols[::-1], len(symbols)
    out = [np.zeros((3, 0), np.int64)]
    while len(end):
        # Of the squares that end at one place the shortest is rotated; those made of several of its periods are the same run.
        first = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
        begin = start[first] - agreement(backwards, n - start[first] - half[first], n - start[first])
        out.append(np.stack((begin, end[first] - begin, half[first])))
        which = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(end))))
        rest = (half % half[first][which] != 0) | (start < begin[which])
        rest[first] = False
        start, half, end = start[rest], half[rest], end[rest]
    begin, length, period = np.concatenate(out, axis=1)
    long = length >= np.maximum(least, times * period)
    begin, length, period = begin[long], length[long], period[long]
    by = np.lexsort((period, begin))
    return begin[by], length[by], period[by]


RUNS = "n_words long, runs array<struct<start:long, length:long, period:long>>, collapsed string"


def find_runs(docs: DataFrame, times: int = TIMES, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text of every row of ``docs``.

    Words are runs of characters other than ASCII white space, numbered from 0.
    A run is a stretch with smallest period q (words q apart are equal) that no
    neighbouring word extends, of at least ``least`` words and ``times`` * q.
    ``collapsed`` keeps the first q words of each run, joined by single spaces.
    Null, empty and blank texts have no words, no runs and an empty collapsed
    text.  Rows are judged one by one, so repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column(1), BLOCK):
                flat = FlatText(texts)
                start, end = flat.words()
                text = flat.text_of(start)
                # Texts have symbols of their own, so no suffix agrees with one of another text.
                symbols = np.unique(mix(flat.span_hash(start, end) + mix(text.astype(np.uint64))), return_inverse=True)[1]
                begin, length, period = runs(symbols, times, least)
                first = np.searchsorted(text, np.arange(flat.n + 1))
                owner = text[begin]
                found = pa.StructArray.from_arrays([pa.array(x) for x in (begin - first[owner], length, period)], names=["start", "length", "period"])
                ends = np.searchsorted(owner, np.arange(flat.n + 1)).astype(np.int32)

                depth = np.zeros(len(start) + 1, np.int64)
                np.add.at(depth, begin + period, 1)
                np.add.at(depth, begin + length, -1)
                kept = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
                data = flat.data.copy()
                data[end[kept]] = ord(" ")
                stays = np.zeros(len(data) + 1, np.int8)
                stays[start[kept]] += 1
                stays[end[kept] + 1] -= 1
                left = data[np.cumsum(stays[:-1], dtype=np.int8) > 0].tobytes()
                at = np.concatenate(([0], np.cumsum(end[kept] + 1 - start[kept])))[np.searchsorted(text[kept], np.arange(flat.n + 1))].tolist()
                collapsed = [left[a : max(a, b - 1)] for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, flat.n), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(ends), found), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {RUNS}")


def run_digests(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` how many runs it has, the one that comes most times, and digests of all runs and of the collapsed text."""
    found = find_runs(docs)
    # Times are fractions, compared by cross products; of equal ones the first run wins.
    most = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
