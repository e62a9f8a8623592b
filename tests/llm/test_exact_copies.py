"""Exact copies: which row of equal texts stays, also for frequent texts, odd rows and repeated rows."""

from __future__ import annotations


import pytest

from llm import exact_copies
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equals_sql(spark, sf_small, odd, name):
    folder = odd if name == "odd" else sf_small
    assert_same(exact_copies.marked_documents(spark, folder), folder, exact_copies.EXACT_COPIES_SQL)


def test_frequent_texts_are_decided_without_a_shuffle_and_rare_ones_with_it(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "TRACKED", 64)
    monkeypatch.setattr(exact_copies, "MOST_FREQUENT", 2)
    rows = [(i, "hot" if i % 3 == 0 else "warm" if i % 3 == 1 else f"text {i // 6}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups: dict[str, list[int]] = {}
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_copies(docs).collect()}
    assert got == {i: (max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in rows}


def test_odd_rows(spark):
    rows = [(None, "a", "x"), (1, "a", "x"), (1, "a", "x"), (2, None, "x"), (3, "", "x"), (None, " ", "x"), (4, "A", "x"), (5, "é" * 3_000_000, "x"), (6, "é" * 3_000_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_copies.mark_copies(docs).collect())
    assert got == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True), (2, 3, 2, False), (3, 3, 2, True), (4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True)]
    assert exact_copies.mark_copies(docs.limit(0)).collect() == []


def test_drop_copies_keeps_all_columns(spark, corpus):
    left = exact_copies.drop_copies(corpus)
    assert left.columns == corpus.columns
    texts = [r.text or "" for r in corpus.collect()]
    assert sorted(r.text or "" for r in left.collect()) == sorted(set(texts))
