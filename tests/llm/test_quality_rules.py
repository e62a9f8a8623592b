"""Quality figures against a plain reading of their definitions."""

from __future__ import annotations

import re
from collections import Counter

from llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if times[w] > 1 for i in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


def test_figures(corpus, texts):
    got = {r.doc_id: r for r in quality_rules.judge(corpus).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == figures(text), text[:80]
        assert r.kept == (not r.base_failed and r.broken_rule is None)


def test_order_of_rules_does_not_change_verdicts(corpus):
    one = {(r.doc_id, r.kept) for r in quality_rules.judge(corpus).collect()}
    other = {(r.doc_id, r.kept) for r in quality_rules.judge(corpus, quality_rules.RULES[::-1]).collect()}
    assert one == other


def test_labelled_junk_is_rejected_and_prose_kept(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = quality_rules.quality_verdicts(spark, sf_small).join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1 and not r.base_failed]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.05 * len(bad)


def test_empty_table(empty):
    assert quality_rules.judge(empty).collect() == []
