"""Token ids of whole texts, encoding each distinct word once per worker.

Byte-pair tokenizers never merge across the chunks of
``flat_text.pretokens``, so a text's ids are the ids of its chunks in order.
A worker keeps the ids of the chunks it has met (up to a fixed number) and
calls the tokenizer only for new ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

from llm.flat_text import FlatText, hand_back, pretokens, unusual

#: Bytes of text to encode at once: more than elsewhere, as each block looks up its distinct chunks.
BLOCK = 1 << 20


class ChunkEncoder:
    """Encodes texts through ``encode``, which takes strings and returns a list of ids for each."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remembered: int = 2_000_000):
        self.encode = encode
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        """Add the ids of new chunks, whose ascending hashes are ``keys``."""
        if len(self.keys) + len(keys) > self.remembered:
            self.forget()
        found = self.encode(chunks)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        slots = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(keys), dtype=np.int32)
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))
        self.pool = np.concatenate((self.pool, flat))
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.slots = np.insert(self.slots, at, slots)

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text."""
        flat = FlatText(texts)
        whole = unusual(flat, texts)
        if whole:
            rest = list(texts)
            for k in whole:
                rest[k] = b""
            flat = FlatText(rest)
        start, end = pretokens(flat)
        distinct, first, which = np.unique(flat.span_hash(start, end), return_index=True, return_inverse=True)
        known = np.isin(distinct, self.keys, assume_unique=True)
        if not known.all():
            data = flat.data.tobytes()
            if len(self.keys) + len(distinct) > self.remembered:
                self.forget()
                known[:] = False
            new = first[~known]
            self.learn(distinct[~known], [data[a:b].decode("utf-8", "replace") for a, b in zip(start[new].tolist(), end[new].tolist())])
        slot = self.slots[np.searchsorted(self.keys, distinct)][which] if len(distinct) else np.zeros(0, np.int32)
        origin = self.starts[slot]
        size = self.starts[slot + 1] - origin
        total = np.concatenate(([0], np.cumsum(size)))
        ids = self.pool[np.arange(total[-1]) + np.repeat(origin - total[:-1], size)]
        bounds = total[np.searchsorted(start, flat.end)]
        out = np.split(ids, bounds[:-1]) if texts else []
        if whole:
            for k, ids in zip(whole, self.encode([texts[k].decode("utf-8", "replace") for k in whole])):
                out[k] = np.array(ids, np.uint32)
        return out


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> ChunkEncoder:
    """Encoder for a tokenizer of the ``tokenizers`` library, given the text of its JSON file.

    Spark runs a task per core, so the library starts no threads of its own unless
    ``TOKENIZERS_PARALLELISM`` asks for them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> list[list[int]]:
        out: list[list[int]] = []
        for k in range(0, len(texts), 20_000):
            out += [e.ids for e in tokenizer.encode_batch_fast(texts[k : k + 20_000], add_special_tokens=False)]
        return out

    return ChunkEncoder(encode)


def free_encoders() -> None:
    """Drop what this worker kept for tokenizing."""
    if library_encoder.cache_info().currsize:
        library_encoder.cache_clear()
        hand_back()
