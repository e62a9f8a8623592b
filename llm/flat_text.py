"""Texts of an Arrow batch as one flat byte array, with hashes of words, lines and windows.

All functions here are array arithmetic over blocks of at most a megabyte, so
their memory does not depend on the size of a batch or partition; only a
single text larger than a block gets a block of its own.  Hashes are 64-bit:
a random value per byte, weighted by powers of an odd base, so the hash of any
window comes from two prefix sums.  Such sums are blind to some differences
between strings of a thousand bytes or more, so longer spans are hashed piece
by piece.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
PIECE_BYTES = 64
BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Space, tab, newline, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2)), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n > 8 * BLOCK_BYTES:
            return table  # for one huge text; not worth keeping
        _powers[kind] = table
    return _powers[kind]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class FlatText:
    """Several texts end to end, each followed by one newline byte that belongs to none."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        self.n = len(texts)
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.data = LOWER[data] if lower else data
        sizes = np.fromiter(map(len, texts), np.int64, self.n)
        self.end = np.cumsum(sizes + 1) - 1
        self.start = self.end - sizes
        self._prefix = None

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes in each span [start, end), whatever its length."""
        size = end - start
        long = np.flatnonzero(size > PIECE_BYTES)
        if not len(long):
            return self.window_hash(start, end)
        hashes = self.window_hash(start, np.minimum(end, start + PIECE_BYTES))
        pieces = -(-size[long] // PIECE_BYTES)
        first = np.cumsum(pieces) - pieces
        nth = np.arange(first[-1] + pieces[-1]) - np.repeat(first, pieces)
        begin = np.repeat(start[long], pieces) + PIECE_BYTES * nth
        each = self.window_hash(begin, np.minimum(begin + PIECE_BYTES, np.repeat(end[long], pieces)))
        hashes[long] = mix(np.add.reduceat(mix(each + mix(nth.astype(np.uint64))), first))
        return hashes

    def window_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes in each window [start, end) of up to some 500 bytes; windows may overlap at no cost."""
        if self._prefix is None:
            n = len(self.data)
            self._prefix = np.zeros(n + 1, np.uint64)
            np.cumsum(_VALUES[self.data] * _power("up", BASE, n)[:n], out=self._prefix[1:])
        down = _power("down", pow(BASE, -1, 2**64), len(self.data) + 1)
        return mix((self._prefix[end] - self._prefix[start]) * down[start] + (end - start).astype(np.uint64))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.end] - total[self.start]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each of the ascending ``positions``."""
        return np.repeat(np.arange(self.n), np.diff(np.searchsorted(positions, np.append(self.start, len(self.data)))))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of non-space bytes, in order."""
        space = np.concatenate(([True], SPACE[self.data]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        return edges[0::2], edges[1::2]


def shingles(words: np.ndarray, text: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` consecutive words of a text, and the window's first word."""
    last = len(words) - size + 1
    if last <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(last, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k : k + last]
    first = np.flatnonzero(text[:last] == text[size - 1 :])
    return mix(total[first]), first


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, also across texts; the work does not depend on ``size``."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(words * _power("up", BASE, n)[:n], out=prefix[1:])
    return mix((prefix[size:] - prefix[:-size]) * _power("down", pow(BASE, -1, 2**64), n)[: n - size + 1])


def places(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of every key in the ascending ``known``, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def once_per_text(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index for each different key of each text, and how often the text has that key."""
    _, first, times = np.unique(mix(keys + mix(text.astype(np.uint64) + np.uint64(1))), return_index=True, return_counts=True)
    return first, times


def hand_back() -> None:
    """Return freed memory to the system, where that can be asked for.

    Workers outlive their tasks, so tasks that need much memory end with this; it is too slow for every batch.
    """
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):
        ctypes.CDLL(None).malloc_trim(0)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive runs of texts of about ``limit`` bytes, each with its first row; null is an empty text."""
    first, held, size = 0, [], 0
    texts = (x for k in range(0, len(column), 256) for x in column.slice(k, 256).cast(pa.large_binary()).to_pylist())
    for row, text in enumerate(texts):
        text = text or b""
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = row, [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield first, held


_MARK = np.zeros(256, bool)
_MARK[np.frombuffer(b".,;:!?|*$%&#()", np.uint8)] = True
_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True


def pretokens(flat: FlatText) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of chunks that byte-pair tokenizers never merge across, covering every text.

    A chunk starts at each run of white space and at its last character when a
    word follows (so the blank stays with its word), at the word after any
    other white space, and at a punctuation mark after a letter.  This holds
    for texts whose white space is ASCII; see ``UNUSUAL_SPACE``.
    """
    data = flat.data
    space = SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    after = np.concatenate((space[1:], [True]))
    cut = space & (~before | ~after)
    cut[1:] |= ~space[1:] & space[:-1] & (data[:-1] != 0x20)
    letter = _LETTER[data]
    # Accented Latin letters: two bytes, the first of them 0xC3.
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:] |= _MARK[data[1:]] & letter[:-1]
    cut[flat.end] = True
    cut[flat.start] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data))
    inside = np.ones(len(data) + 1, bool)
    inside[flat.end] = False
    keep = inside[start]
    return start[keep], end[keep]


#: White space beyond ASCII's six characters; texts with any are encoded whole.
UNUSUAL_SPACE = re.compile(
    rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)
_LEADS = np.zeros(256, bool)
_LEADS[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def unusual(flat: FlatText, texts: list[bytes]) -> list[int]:
    """The texts that hold white space beyond ASCII's."""
    leads = _LEADS[flat.data]
    if not leads.any():
        return []
    return [k for k in np.flatnonzero(flat.per_text(leads)) if UNUSUAL_SPACE.search(texts[k])]
