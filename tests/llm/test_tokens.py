"""Tokenizing, packing and byte-pair encoding against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from llm import byte_pairs, packing, quality_rules, token_ids
from llm.stages import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def reference(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_packed_pieces_hold_all_ids(corpus, texts):
    tokenizer = reference("word_bpe_49k.json")
    rows = packing.pack_texts(corpus).collect()
    want = {}
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 4096):
            part = np.array(ids[k : k + 4096], "<u4")
            want[doc_id, k // 4096] = (k, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    check_places([(r.sequence_id, r.offset, r.length) for r in rows], 4096)


def check_places(places, capacity) -> int:
    held = {}
    for sequence, offset, length in sorted(places):
        assert offset == held.get(sequence, 0)
        held[sequence] = offset + length
    assert all(x <= capacity for x in held.values())
    return len(held)


def test_packing_equals_sequential_best_fit(spark):
    rng = np.random.default_rng(5)
    lengths = [int(x) for x in np.minimum(100, rng.geometric(0.04, 3000))] + [7] * 1500 + [100, 51, 50, 50, 49]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lengths)], "id long, length long").repartition(4)
    packed = packing.pack(rows, 100).collect()
    assert sorted(r.id for r in packed) == list(range(len(lengths)))
    gaps: list[int] = []
    for x in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= x]
        if fits:
            gaps.remove(min(fits))
            gaps.append(min(fits) - x)
        else:
            gaps.append(100 - x)
    assert check_places([(r.sequence_id, r.offset, r.length) for r in packed], 100) == len(gaps)


def test_byte_pairs_match_library(corpus, texts):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in (x.split() for x in ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    encoded = byte_pairs.encode(corpus, ranks)
    got = {r.doc_id: r for r in byte_pairs.decode(encoded, ranks).collect()}
    assert got.keys() == texts.keys()
    assert {r.doc_id: r for r in byte_pairs.encode_and_decode(corpus, ranks).collect()} == got
    for doc_id, text in texts.items():
        assert got[doc_id].ids == library.encode_ordinary(text), text[:80]
        assert bytes(got[doc_id].decoded) == text.encode()


def test_split_pattern_knows_the_library_white_space():
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in (x.split() for x in ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    model = byte_pairs.byte_pairs(ranks)
    odd = [f"a {chr(c)} {chr(c)}b" for c in [*range(0x20), 0x7F, 0x85, 0xA0, 0xAD, 0x1680, 0x180E, *range(0x2000, 0x2070), 0x3000, 0xFEFF]]
    assert model.encode_chunks(odd) == [library.encode_ordinary(x) for x in odd]


def test_empty_tables(empty):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    assert packing.pack_texts(empty).collect() == []
    assert byte_pairs.decode(byte_pairs.encode(empty, ranks), ranks).collect() == []


def test_round_trip_digests(spark, sf_tiny):
    for r in byte_pairs.byte_pair_round_trip(spark, sf_tiny).join(spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")), "doc_id").collect():
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()


def swapped_twins(length: int = 1024) -> tuple[str, str]:
    """Made-up text and its twin with a and b swapped, alike in every sum of bytes times powers of one base."""
    text = "a"
    while len(text) < length:
        text += text.translate({97: "b", 98: "a"})
    return text, text.translate({97: "b", 98: "a"})


def test_long_words_that_weigh_the_same_keep_their_own_ids(spark):
    twins = swapped_twins()
    docs = spark.createDataFrame([(0, " ".join(twins)), (1, twins[1])], "doc_id long, text string").coalesce(1)
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    for r in byte_pairs.encode_and_decode(docs, ranks).collect():
        assert bytes(r.decoded).decode() == (" ".join(twins) if r.doc_id == 0 else twins[1])
    tokenizer = reference("word_bpe_49k.json")
    want = {k: zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes()) for k, t in enumerate((" ".join(twins), twins[1]))}
    assert {r.doc_id: r.ids_crc32 for r in packing.pack_texts(docs).collect()} == want
    figures = quality_rules.judge(spark.createDataFrame([(0, "\n".join(twins))], "doc_id long, text string")).first()
    assert figures.n_dup_lines == 0


@pytest.mark.parametrize("chosen, used", [(None, "false"), ("true", "true")])
def test_tokenizer_starts_threads_only_if_asked(monkeypatch, chosen, used):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", chosen or "")
    if chosen is None:
        monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    token_ids.library_encoder.cache_clear()
    token_ids.library_encoder(tokenizer_file("byte_bpe_50k.json"))
    assert os.environ["TOKENIZERS_PARALLELISM"] == used
