"""Removed passages against a count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import cut_repeated_passages
from llm import repeated_passages, repeated_word_runs


def brute(texts: dict[int, bytes], length: int) -> dict:
    times = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = {}
    for key, t in texts.items():
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if times[t[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        spans, at = [], 0
        while at < len(t):
            end = at
            while end < len(t) and gone[end] == gone[at]:
                end += 1
            if gone[at]:
                spans.append((at, end))
            at = end
        out[key] = spans, bytes(b for b, g in zip(t, gone) if not g)
    return out


def check(df, length):
    texts = {r.doc_id: (r.text or "").encode() for r in df.collect()}
    want = brute(texts, length)
    rows = repeated_passages.remove_repeats(df, length).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = [tuple(s) for s in r.spans or []], texts[r.doc_id] if r.kept is None else bytes(r.kept)
        assert got == want[r.doc_id], (r.doc_id, got[0], want[r.doc_id][0])


@pytest.mark.parametrize("length", [60, 400])
def test_odd_corpus(corpus, length):
    check(corpus, length)


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_of_about_the_length(spark, seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcde fghi", k=rng.choice([99, 100, 101, 130, 250]))) for _ in range(8)]
    texts = []
    for _ in range(80):
        parts = []
        for _ in range(rng.randrange(4)):
            parts += ["".join(rng.choices("klmno pqé", k=rng.randrange(150))), rng.choice(passages)[rng.choice([0, 0, 1, 20]) :]]
        texts.append("".join(parts))
    texts += ["ab" * 200, "ab" * 60 + "c", "z" * 101, "y" * 100]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), 100)


def test_empty_table(empty):
    assert repeated_passages.remove_repeats(empty).collect() == []


def test_suffix_array_finds_windows_that_phrases_share():
    rng = np.random.default_rng(3)
    for _ in range(50):
        size = rng.integers(4, 12, rng.integers(1, 12))
        words = rng.integers(-2, 2, size.sum())
        begin = np.cumsum(size) - size
        starts = [k for b, n in zip(begin, size) for k in range(b, b + n - 3)]
        times = Counter(tuple(words[k : k + 4]) for k in starts)
        assert repeated_word_runs.repeated_starts(words, size, 4).tolist() == [k for k in starts if times[tuple(words[k : k + 4])] > 1]


def test_word_runs_against_all_windows(spark, corpus):
    rng = random.Random(5)
    shared = [" ".join(rng.choices("abcdefghijklmnop", k=k)) for k in (6, 7, 8, 12, 30)]
    made = ["\n".join(" ".join(rng.choices("qrstuvwxyzé", k=rng.randrange(9))) + " " + rng.choice(shared) for _ in range(rng.randrange(4))) for _ in range(60)]
    made = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(3)
    for docs, length in ((made, 20), (corpus, 51)):
        texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
        words = {key: [(m.start(), m.end()) for m in re.finditer(rb"[^ \t\n\v\f\r]+", t)] for key, t in texts.items()}
        runs = {key: [tuple(texts[key][a:b] for a, b in w[k : k + length]) for k in range(len(w) - length + 1)] for key, w in words.items()}
        times, want = Counter(x for r in runs.values() for x in r), {}
        for key, t in texts.items():
            gone = set()
            for k, x in enumerate(runs[key]):
                if times[x] > 1:
                    gone.update(range(words[key][k][0], words[key][k + length - 1][1]))
            if gone:
                want[key] = bytes(b for k, b in enumerate(t) if k not in gone).decode()
        assert want and {r.doc_id: r.kept for r in repeated_word_runs.remove_repeated_runs(docs, length).collect()} == want


def test_triggers_with_many_phrases_are_compared_by_window(spark, monkeypatch):
    rng = random.Random(8)
    shared = " ".join(f"w{k}" for k in range(24))
    made = [f"{' '.join(rng.choices('abc', k=5))} {shared} {' '.join(rng.choices('de', k=3))}" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    want = {r.doc_id: r.kept for r in repeated_word_runs.remove_repeated_runs(docs, 26).collect()}
    monkeypatch.setattr(repeated_word_runs, "MOST_PHRASES", 2)
    assert want and {r.doc_id: r.kept for r in repeated_word_runs.remove_repeated_runs(docs, 26).collect()} == want


def test_stage_cuts_short_passages_of_more_than_50_words(spark):
    long, short = (" ".join(f"{c}{k}" for k in range(n)) for c, n in (("a", 51), ("b", 50)))
    assert len(long) < 400
    docs = spark.createDataFrame([(k, f"first{k} {long} then{k} {short} last{k}", 0) for k in range(3)], "doc_id long, text string, n_chars long")
    for r in cut_repeated_passages(spark, docs, "").collect():
        assert r.text == f"first{r.doc_id}  then{r.doc_id} {short} last{r.doc_id}" and r.n_chars == len(r.text)
