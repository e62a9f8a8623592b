"""Periodic runs of words against a search of every period, and odd rows."""

from __future__ import annotations

import random
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from llm.word_runs import find_runs, run_digests, runs


def all_runs(words: list, times: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """Every period tried over the whole text; the smallest period of each stretch counts."""
    n, found = len(words), {}
    for q in range(1, n // times + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(least, times * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_a_search_of_every_period(seed):
    rng = random.Random(seed)
    words = rng.choices(range(rng.choice([1, 2, 3, 5])), k=rng.randint(0, 60))
    for _ in range(rng.randint(0, 4)):
        phrase = rng.choices(range(4), k=rng.randint(1, 7))
        words += phrase * rng.randint(2, 9) + phrase[: rng.randint(0, len(phrase))] + rng.choices(range(6), k=rng.randint(0, 9))
    for times, least in ((4, 6), (2, 2), (3, 1)):
        got = list(zip(*(x.tolist() for x in runs(np.array(words, np.int64), times, least))))
        assert got == all_runs(words, times, least)


def collapse(words: list[str], found: list[tuple[int, int, int]]) -> str:
    dropped = {k for start, length, q in found for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_documents(spark, corpus, texts, empty):
    texts = texts | {-1: "no no no no no no\tyes", -2: "a b a b a b a b a b c " * 5, -3: "x " * 50_000, -4: " ".join(f"w{k % 7001}" for k in range(30_000))}
    docs = spark.createDataFrame([(k, texts[k], "clash") for k in (-1, -2, -3, -4)], "doc_id long, text string, runs string")
    docs = docs.unionByName(corpus.select("doc_id", "text").selectExpr("*", "'clash' AS runs")).unionByName(docs.where("doc_id = -1"))
    got = find_runs(docs).collect()
    assert len(got) == len(texts) + 1 and {r.doc_id for r in got} == texts.keys()
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    for r in got:
        words = (texts[r.doc_id] or "").encode().split()
        words = [w.decode() for w in words]
        want = {-3: [(0, 50_000, 1)], -4: [(0, 30_000, 7001)]}.get(r.doc_id) or all_runs(words)
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == want
        assert r.collapsed == collapse(words, want)
        d = digests[r.doc_id]
        best = min(want, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None, None, None))
        assert (d.n_runs, d.start, d.length, d.period) == (len(want), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if want else None)
        assert d.runs_sha256 == sha256("".join(f"{a},{b},{c}\n" for a, b, c in want).encode()).hexdigest()
        assert d.collapsed_sha256 == sha256(r.collapsed.encode()).hexdigest()
    assert find_runs(empty).collect() == []
