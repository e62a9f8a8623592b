"""Merkle manifests against a plain computation over all rows, with rows that were changed on the way."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import dataset_manifest as manifest
from menuflow.session import scratch


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in manifest.FIELDS))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """Root of the leaves and each one's place and siblings by level."""
    paths, at, line = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(line) > 1:
        groups = [line[k : k + 3] for k in range(0, len(line), 3)]
        for k, path in enumerate(paths):
            group, place = groups[at[k] // 3], at[k] % 3
            path.append((place, group[:place] + group[place + 1 :]))
            at[k] //= 3
        line = [h(*g) for g in groups]
    return line[0], paths


def expected(rows, received: dict) -> list[tuple]:
    sources: dict = {}
    for row in rows:
        sources.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, leaf(row), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([x[2] for x in sorted(sources[name], key=lambda x: x[:3])]) for name in names}
    root, over = tree([trees[name][0] for name in names])
    out = []
    for k, name in enumerate(names):
        subroot, paths = trees[name]
        for (*_, own, row), path in zip(sorted(sources[name], key=lambda x: x[:3]), paths):
            path = path + over[k]
            node = received.get(row.doc_id)
            for place, siblings in path if node else ():
                node = h(*siblings[:place], node, *siblings[place:])
            out.append((row.doc_id, own, subroot, root, h(*(s for _, group in path for s in group)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", range(1, 9))
def test_layout_holds_every_node_once_and_subtrees_together(levels):
    places = [manifest.address(levels, depth, np.arange(3**depth)) for depth in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range(manifest.tree_size(levels)))
    if levels > 1:
        upper = levels // 2
        assert max(p.max() for p in places[:upper]) == manifest.tree_size(upper) - 1
        below = np.concatenate([p[: 3 ** (d)] for d, p in enumerate(places[upper:])])
        assert below.max() - below.min() == manifest.tree_size(levels - upper) - 1


@pytest.mark.parametrize("levels", [2, 8])
def test_proofs_equal_a_plain_tree(spark, corpus, levels):
    """Subtrees of two levels give many tiers, those of eight a single one."""
    docs = corpus.withColumn("source", F.when(F.col("doc_id") % 7 > 0, F.when(F.col("doc_id") % 11 == 0, F.concat(F.lit("é"), "doc_id")).otherwise("source")))
    received = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))).where("doc_id <> 4")
    path = scratch(spark, "manifest")
    manifest.write_manifest(docs, path, levels=levels)
    got = sorted(map(tuple, manifest.verify(received, path, levels=levels).collect()), key=str)
    want = expected(docs.collect(), {r.doc_id: leaf(r) for r in received.collect()})
    assert got == want
    assert {r[0] for r in got if not r[-1]} >= {4} and sum(r[-1] for r in got) > len(got) / 2


def test_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string, root string"
    rows = [(None, None, None, None, None, "x"), (None, None, None, None, None, "x"), (1, "a", "en", 3, "abc", "x"), (1, "a", "en", 3, "abc", "x"), (1, "a", "en", 3, "other", "x")]
    docs = spark.createDataFrame(rows, schema)
    path = scratch(spark, "manifest")
    manifest.write_manifest(docs, path)
    got = manifest.verify(docs, path).collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert not any(r.verified for r in manifest.verify(docs.limit(0), path).collect())
    empty = scratch(spark, "manifest")
    manifest.write_manifest(docs.limit(0), empty)
    assert manifest.verify(docs, empty).collect() == []
