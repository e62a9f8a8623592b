"""Trained models: held-out separation of labelled texts, and odd rows."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from llm import cross_entropy, importance_sampling
from llm.stages import documents


def separation(rows, value) -> float:
    """Chance that a good text gets more than a bad one."""
    good = np.array([value(r) for r in rows if r.quality == 1 and not r.toxic])
    bad = np.array([value(r) for r in rows if r.quality == 0])
    return float((good[:, None] > bad).mean())


@pytest.fixture(scope="module")
def halves(spark, sf_small):
    """Labels to learn from, and others to judge by."""
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    return labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")


def test_resampling_on_held_out_labels(spark, sf_small, halves):
    rows = importance_sampling.resample(documents(spark, sf_small), halves[0]).join(halves[1], "doc_id").collect()
    assert separation(rows, lambda r: r.log_weight) > 0.95
    good = [r.kept for r in rows if r.quality == 1 and not r.toxic]
    assert np.mean(good) > 0.97 and np.mean([r.kept for r in rows if r.quality == 0]) < 0.5


def test_resampling_drops_toxic_texts_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = importance_sampling.resample(documents(spark, folder), labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([r.kept for r in rows if r.toxic]) < 0.3
    assert np.mean([r.kept for r in rows if r.quality == 1 and not r.toxic]) > 0.97


def test_cross_entropy_on_held_out_labels(spark, sf_small, halves):
    rows = cross_entropy.score(documents(spark, sf_small), halves[0]).join(halves[1], "doc_id").collect()
    assert separation(rows, lambda r: r.score) > 0.9


def test_cross_entropy_counts_every_word_and_pair(spark, monkeypatch):
    """Losses against plain counts of all other texts, over more different words and pairs than any fixed table would tell apart."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{k}" for k in np.concatenate((rng.integers(0, 40, 300), rng.integers(0, 300_000, 1200)))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 120, 3)], "doc_id long, quality int, toxic int")
    words = [t.split() for t in texts]
    models = [(Counter(w for t in chosen for w in t), Counter(p for t in chosen for p in pairwise(t))) for chosen in (words[::3], words)]

    def losses(k):
        own, own_pairs = Counter(words[k]), Counter(pairwise(words[k]))
        (few, few_pairs), (all_, all_pairs) = [
            (single - own, pairs - own_pairs) if k % 3 == 0 or single is models[1][0] else (single, pairs) for single, pairs in models
        ]
        n_few, n_all = few.total(), all_.total()
        out = np.zeros(2)
        for before, word in zip([None, *words[k]], words[k]):
            usual, seen = max(1, all_[word]) / n_all, all_[before]
            share = cross_entropy.PAIR_SHARE * seen / (seen + 5)
            background = share * all_pairs[before, word] / max(seen, 1) + (1 - share) * usual
            tilt = (few[word] + cross_entropy.LEANING * usual) / (n_few + cross_entropy.LEANING) / usual
            target = few_pairs[before, word] + cross_entropy.PAIR_LEANING * background * tilt
            out -= np.log((target / (few[before] + cross_entropy.PAIR_LEANING), background))
        return out / len(words[k])

    want = {k: losses(k) for k in range(len(texts))}
    for block in (cross_entropy.BLOCK, 1 << 16):
        monkeypatch.setattr(cross_entropy, "BLOCK", block)
        rows = cross_entropy.score(docs, labels).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert np.allclose((r.target_loss, r.background_loss), want[r.doc_id])


def test_labelled_texts_gain_nothing_from_their_label(spark):
    """Made-up texts of one source, a quarter of them labelled good."""
    rng = np.random.default_rng(8)
    rows = [(k, " ".join(f"w{int(x)}" for x in rng.zipf(1.3, 200) % 5000)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 400, 4)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in cross_entropy.score(docs, labels).collect()}
    labelled, others = (np.array([s for k, s in scores.items() if (k % 4 == 0) == own]) for own in (True, False))
    assert abs(labelled.mean() - others.mean()) < 0.3 * others.std()


def test_odd_rows(spark, corpus, texts, empty):
    labels = spark.createDataFrame([(d, 1, None) for d in list(texts)[20:60]] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    for run in (importance_sampling.resample, cross_entropy.score):
        assert sorted(r.doc_id for r in run(corpus, labels).collect()) == sorted(texts)
        assert run(empty, labels).collect() == []
        assert run(corpus, labels.limit(0)).count() == len(texts)
    assert all(r.kept for r in importance_sampling.resample(corpus, labels.limit(0)).collect())
