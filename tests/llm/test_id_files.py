"""Coded ids: exact round trips, damage and file order."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from llm import id_coder, id_files
from llm.stages import tokenizer_file
from menuflow.session import scratch

RANDOM = np.random.default_rng(1)


@pytest.mark.parametrize(
    "ids",
    [[], [0], [65535, 0, 65535], RANDOM.integers(0, 65536, 4097), [7] * 9000, list(range(50)) * 300, np.minimum(RANDOM.zipf(1.3, 20000), 65535)],
    ids=["none", "one", "edges", "noise", "constant", "cycle", "skewed"],
)
def test_blocks_round_trip(ids):
    coded = id_coder.write_blocks(np.array(ids, np.int64))
    assert id_coder.read_blocks(coded).tolist() == list(ids)


def test_coded_bytes_stay_the_same():
    """Files written earlier can be read only as long as the same ids give the same bytes."""
    ids = np.arange(20_000) ** 2 % 1009 * 61
    assert zlib.crc32(id_coder.write_blocks(ids)) == 2575992919


def test_damage_is_noticed():
    coded = bytearray(id_coder.write_blocks(np.arange(3000) % 500))
    coded[200] ^= 1
    with pytest.raises(ValueError):
        id_coder.read_blocks(bytes(coded))
    with pytest.raises(ValueError):
        id_coder.write_blocks(np.array([65536]))


def test_files_give_back_all_documents_in_order(spark, corpus, texts, empty):
    definition = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    path = scratch(spark, "ids")
    id_files.write_ids(corpus, definition, path)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in id_files.read_ids(spark, path).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, ids)
        start += len(ids)
    assert len(got) == len(texts)
    path = scratch(spark, "ids")
    id_files.write_ids(empty, definition, path)
    assert id_files.read_ids(spark, path).collect() == []
