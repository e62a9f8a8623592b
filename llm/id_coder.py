"""Range coder for token ids whose predictions mix three context orders.

Ids are cut into blocks that are coded on their own: every block starts with
empty statistics, so it can be read without the others.  For each id, the id
that last followed the same two ids (order 2) and the one that last followed
the same id (order 1) compete with the block's id frequencies (order 0); how
far each is trusted follows from its hits so far.  Many blocks are coded in
step with each other, one array operation for all of them.

A coded block is a header of three little-endian 32-bit integers (number of
ids, number of words, CRC-32 of the ids), followed by its 32-bit words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 4096
BLOCKS_AT_ONCE = 1024
SLOTS = 2048  # remembered contexts of each order in a block
MAX_ID = (1 << 16) - 1

U = np.uint64
WORD, LOW_WORD = U(32), U(2**32 - 1)
# A span is shared out in 64 parts among the predictions. Ids that none foretold split theirs
# evenly by their low byte (8 bits), then by the frequency of their high byte (12 bits).
SOURCE_BITS, REST_BITS, CLASS_BITS = 6, 20, 12
SPAN_BITS = U(SOURCE_BITS + REST_BITS)
# Which count of hits grows (order 2, order 1 or the rest), by which predictions held: neither, order 1, order 2, both.
HIT = np.array([2, 1, 0, 0])


class Mixture:
    """Statistics of ``n`` blocks in step, updated alike while writing and reading."""

    def __init__(self, n: int):
        self.n = n
        self.slot, self.kind, self.high = (np.arange(n) * size for size in (SLOTS, 16, 256))
        self.last = [np.zeros(n * SLOTS, np.uint16) for _ in range(2)]
        self.hits = np.tile(np.array([1, 1, 4]), n * 16)
        self.counts = np.ones(n * 256, np.int64)

    def share_out(self) -> None:
        """Turn the hits and counts so far into shares; each keeps at least one part."""
        hits = np.cumsum(self.hits.reshape(-1, 3), axis=1)
        parts = (1 << SOURCE_BITS) - 3
        self.edge = [parts * hits[:, k] // hits[:, 2] + k + 1 << REST_BITS for k in range(2)]
        total = np.zeros((self.n, 257), np.int64)
        np.cumsum(self.counts.reshape(self.n, 256), axis=1, out=total[:, 1:])
        total = total * ((1 << CLASS_BITS) - 256) // total[:, -1:] + np.arange(257)
        self.start, self.share = total[:, :-1].ravel(), np.diff(total, axis=1).ravel()

    def contexts(self, two: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids that followed the last two ids, and the last one, are remembered."""
        return self.slot + ((one * 40503 + two * 30011 >> 4) & (SLOTS - 1)), self.slot + (one & (SLOTS - 1))

    def states(self, right: np.ndarray) -> np.ndarray:
        """What held in the two steps before each; the first two rows of ``right`` belong to earlier steps."""
        return self.kind + (right[:-2] << 2 | right[1:-1])

    def count(self, ids: np.ndarray, right: np.ndarray) -> None:
        """Add the ids of some steps, and which predictions held, to the statistics."""
        self.hits += np.bincount((self.states(right) * 3 + HIT[right[2:]]).ravel(), minlength=len(self.hits))
        self.counts += 8 * np.bincount((self.high + (ids >> 8)).ravel(), minlength=len(self.counts))


def _stretches(steps: int) -> Iterator[tuple[int, int]]:
    """First and last step (exclusive) of the stretches that keep their shares: short ones first, then 256 steps."""
    first = [k for k in range(steps) if k % 256 == 0 or k & (k - 1) == 0]
    return zip(first, [*first[1:], steps])


def write_blocks(ids: np.ndarray) -> bytes:
    """Code ``ids`` (each below 2**16) as consecutive blocks."""
    if len(ids) and int(ids.max()) > MAX_ID:
        raise ValueError(f"ids above {MAX_ID} can't be coded")
    out = []
    for k in range(0, len(ids), BLOCK_IDS * BLOCKS_AT_ONCE):
        out += _write(ids[k : k + BLOCK_IDS * BLOCKS_AT_ONCE])
    return b"".join(out)


def _places(model: Mixture, table: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of the ids in ``table`` start in a span of 2**26, and how long they are.

    The first two rows of ``table`` and ``right`` belong to the steps before; ``right`` tells which
    predictions held and is filled in.
    """
    ids = table[2:]
    guesses = []
    for last, at in zip(model.last, model.contexts(table[:-2], table[1:-1])):
        guess = np.empty(ids.shape, np.uint16)
        for k, now in enumerate(ids.astype(np.uint16)):
            guess[k] = last[at[k]]
            last[at[k]] = now
        guesses.append(guess == ids)
    by_two, by_one = guesses
    right[2:] = by_two * np.uint8(2) + by_one
    state = model.states(right)
    first, second = model.edge[0][state], model.edge[1][state]
    high, rest = model.high + (ids >> 8), (1 << SOURCE_BITS) - (second >> REST_BITS)
    start = np.where(by_two, 0, np.where(by_one, first, second + rest * (((ids & 255) << CLASS_BITS) + model.start[high])))
    length = np.where(by_two, first, np.where(by_one, second - first, rest * model.share[high]))
    model.count(ids, right)
    return start.astype(U), length.astype(U)


def _write(ids: np.ndarray) -> list[bytes]:
    n, steps = -(-len(ids) // BLOCK_IDS), min(len(ids), BLOCK_IDS)
    table = np.zeros(n * steps, np.int64)  # a last block that is shorter is filled up with zeros
    table[: len(ids)] = ids
    # Two rows before the first step stand for what came before it.
    table = np.concatenate((np.zeros((2, n), np.int64), table.reshape(n, steps).T))
    right = np.zeros((steps + 2, n), np.uint8)
    model, low, span, row = Mixture(n), np.zeros(n, U), np.full(n, 2**64 - 1, U), np.arange(n)
    words, used = np.zeros((steps + 2) * n, U), np.zeros(n, np.int64)
    for first, end in _stretches(steps):
        model.share_out()
        for start, length in zip(*_places(model, table[first : end + 2], right[first : end + 2])):
            unit = span >> SPAN_BITS
            start, span = unit * start, unit * length
            low += start
            over = np.flatnonzero(low < start)
            if len(over):
                words[(used[over] - 1) * n + over] += U(1)
            full = np.flatnonzero(span <= LOW_WORD)
            at, moved = used[full], low[full]
            words[at * n + full] = moved >> WORD
            used[full] = at + 1
            low[full] = moved << WORD
            span[full] <<= WORD
    for _ in range(2):
        words[used * n + row] = low >> WORD
        used += 1
        low <<= WORD
    words = words.reshape(-1, n)
    while (over := words > LOW_WORD).any():
        words &= LOW_WORD
        words[:-1] += over[1:]
    words = np.ascontiguousarray(words.T.astype("<u4"))
    coded = []
    for k in range(n):
        part = ids[k * BLOCK_IDS : (k + 1) * BLOCK_IDS].astype("<u4")
        coded.append(np.array([len(part), used[k], zlib.crc32(part.tobytes())], "<u4").tobytes() + words[k, : used[k]].tobytes())
    return coded


def read_blocks(coded: bytes) -> np.ndarray:
    """The ids of consecutive blocks; raises ValueError where a checksum does not match."""
    data = np.frombuffer(coded, "<u4")
    heads, at = [], 0
    while at < len(data):
        heads.append((at + 3, *data[at : at + 3].tolist()))
        at += 3 + heads[-1][2]
    out = [_read(data, heads[k : k + BLOCKS_AT_ONCE]) for k in range(0, len(heads), BLOCKS_AT_ONCE)]
    return np.concatenate([*out, np.zeros(0, np.uint32)]).astype(np.uint32)


def _read(data: np.ndarray, heads: list[tuple[int, int, int, int]]) -> np.ndarray:
    at, length, _, sums = (np.array(x, np.int64) for x in zip(*heads))
    n, steps, final = len(heads), int(length.max()), len(data) - 1
    model, span = Mixture(n), np.full(n, 2**64 - 1, U)
    code = (data[at].astype(U) << WORD) | data[at + 1]
    at = at + 2
    block = np.arange(n) << CLASS_BITS
    table, right = np.zeros((steps, n), np.uint16), np.zeros((steps + 2, n), np.uint8)
    one = two = np.zeros(n, np.int64)
    last_two, last_one = model.last
    for begin, end in _stretches(steps):
        model.share_out()
        class_at = np.repeat(np.tile(np.arange(256, dtype=np.uint8), n), model.share)
        for step in range(begin, end):
            at_two, at_one = model.contexts(two, one)
            guess_one = last_one[at_one]
            state = model.kind + (right[step] << 2 | right[step + 1])
            first, second = model.edge[0][state], model.edge[1][state]
            unit = span >> SPAN_BITS
            place = (code // unit).view(np.int64)
            by_two = place < first
            now = np.where(by_two, last_two[at_two], guess_one)
            start = np.where(by_two, 0, first)
            width = np.where(by_two, first, second - first)
            new = np.flatnonzero(place >= second)  # neither prediction held
            behind = second[new]
            rest = (1 << SOURCE_BITS) - (behind >> REST_BITS)
            among = ((place[new] - behind).astype(np.uint32) // rest.astype(np.uint32)).astype(np.int64) & ((1 << REST_BITS) - 1)
            byte = among >> CLASS_BITS
            high = class_at[block[new] + (among & ((1 << CLASS_BITS) - 1))].astype(np.int64)
            now[new] = high << 8 | byte
            high += model.high[new]
            start[new] = behind + rest * ((byte << CLASS_BITS) + model.start[high])
            width[new] = rest * model.share[high]
            code -= unit * start.view(U)
            span = unit * width.view(U)
            full = np.flatnonzero(span <= LOW_WORD)
            read = at[full]
            code[full] = (code[full] << WORD) | data[np.minimum(read, final)]  # damaged blocks may read on
            at[full] = read + 1
            span[full] <<= WORD
            last_two[at_two] = now
            last_one[at_one] = now
            table[step] = now
            right[step + 2] = by_two * np.uint8(2) + (now == guess_one)
            two, one = one, now.astype(np.int64)
        model.count(table[begin:end], right[begin : end + 2])
    parts = []
    for k, ids in enumerate(np.ascontiguousarray(table.T)):
        part = ids[: length[k]].astype("<u4")
        if zlib.crc32(part.tobytes()) != sums[k]:
            raise ValueError(f"checksum of block {k} does not match")
        parts.append(part)
    return np.concatenate(parts)
