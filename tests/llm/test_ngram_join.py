"""Components of near copies against all pairs."""

from __future__ import annotations

import random
import re

from llm import ngram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str) -> set:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets = {k: shingle_set(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(k for k in texts if sets[k])
    for i, a in enumerate(ids):
        for b in ids[:i]:
            common = len(sets[a] & sets[b])
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in texts}


def check(df, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(df).collect()}
    assert got == components(texts)


def test_odd_corpus(corpus, texts):
    check(corpus, texts)


def test_families_around_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_SIZE", 4)
    rng = random.Random(11)
    texts, passage = {}, [f"p{k}" for k in range(30)]
    for family in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 40, 120]))]
        for _ in range(rng.choice([2, 5, 40])):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts[len(texts) * 7 % 1009 + 1] = " ".join(words + (passage if family % 3 == 0 else []))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    check(rows, texts)


def test_empty_table(empty):
    assert ngram_join.similar_documents(empty).collect() == []
