"""Exact Jaccard self-join over word shingles with groups of similar documents.

Texts with the same shingles count as one.  Two sets that are similar enough
must share one of their rarest shingles (prefix filtering), so only documents
with such a shingle in common are compared at all.  They are dealt into groups
of bounded size around the document with which they share most; each group has
a row in the token-group matrix: the union of its members' shingles.  A document
is first held against that union, which bounds its overlap with every member,
and only groups that may hold a partner are opened.

Groups are visited in two rounds.  The first joins every document with its own
group and with that of its family's first document.  The second visits the other groups
that share a rare shingle, but only for documents that are not yet linked with
the family's first one; so a family of near copies costs work in proportion to
its size, not to its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.flat_text import FlatText, blocks, hand_back, mix, shingles
from llm.stages import documents, settle
from menuflow.operators.components import connected_components

PERCENT = 80
WORDS = 5
GROUP_SIZE = 64
#: Most frequent shingles that are ranked last; this only saves comparisons, whatever it holds.
FREQUENT = 500_000


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Distinct shingles of each text as ascending 63-bit hashes; shorter texts have their whole sequence."""
    flat = FlatText(texts, lower=True)
    start, end = flat.words()
    text, words = flat.text_of(start), flat.span_hash(start, end)
    window, first = shingles(words, text, WORDS)
    owner = text[first]
    for size in range(1, WORDS):
        few = np.flatnonzero(np.bincount(text, minlength=flat.n) == size)
        if len(few):
            one, at = shingles(words, text, size)
            short = np.isin(text[at], few)
            window = np.concatenate((window, mix(one[short] + np.uint64(size))))
            owner = np.concatenate((owner, text[at][short]))
    window = window >> np.uint64(1)
    order = np.lexsort((window, owner))
    window, owner = window[order], owner[order]
    new = np.ones(len(window), bool)
    new[1:] = (window[1:] != window[:-1]) | (owner[1:] != owner[:-1])
    window, owner = window[new], owner[new]
    return np.split(window, np.searchsorted(owner, np.arange(1, flat.n))) if flat.n else []


def frequent_shingles(docs: DataFrame, most: int = FREQUENT) -> np.ndarray:
    """Ascending hashes of shingles that many documents share, counted over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, texts in blocks(batch.column(0)) for s in shingle_sets(texts)]
            found, times = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            often = times >= 2
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], names=["shingle", "n"])
        hand_back()

    top = (
        docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(most)
    )
    return np.sort(np.array([r.shingle for r in top.toLocalIterator()], np.int64).view(np.uint64))


def signatures(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and the ``rarest`` shingles to search by."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = sent.value
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                sizes, keys, rare = [], [], []
                for found in shingle_sets(texts):
                    n = len(found)
                    sizes.append(n)
                    keys.append(int(np.sum(mix(found), dtype=np.uint64).view(np.int64)))
                    last = often[np.minimum(np.searchsorted(often, found), len(often) - 1)] == found if len(often) else found != found
                    rare.append(np.concatenate((found[~last], found[last]))[: n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
                ends = np.concatenate(([0], np.cumsum([len(x) for x in rare]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare)))],
                    names=["doc_id", "n_shingles", "set_key", "rarest"],
                )
        hand_back()

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key long, rarest array<long>")


def _linked(members: list[np.ndarray], queries: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (query, member) of similar sets, opening the group only for queries that its union may match."""
    owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
    flat = np.concatenate(members)
    order = np.argsort(flat, kind="stable")
    union, first = np.unique(flat[order], return_index=True)
    owner, ends = owner[order], np.append(first[1:], len(flat))
    sizes = np.array([len(m) for m in members])
    pairs = []
    for k, query in enumerate(queries):
        at = np.minimum(np.searchsorted(union, query), len(union) - 1)
        held = at[union[at] == query]
        if 100 * len(held) < percent * len(query):
            continue
        count = ends[held] - first[held]
        spots = np.arange(count.sum()) + np.repeat(first[held] - np.cumsum(count) + count, count)
        common = np.bincount(owner[spots], minlength=len(members))
        pairs += [(k, int(m)) for m in np.flatnonzero(100 * common >= percent * (sizes + len(query) - common))]
    return pairs


def open_groups(visits: DataFrame, members: DataFrame, percent: int = PERCENT, unvisited: str = "inner") -> DataFrame:
    """Links (``doc_id``, ``hub``) between the documents of ``visits`` (doc_id, group) and those groups' members.

    ``members`` has doc_id, group and text.  Visitors come in parts of bounded
    size, each with a copy of the group, so no task gathers a whole family.
    With ``unvisited="left"``, groups without visitors compare their members too.
    Documents that are linked, directly or through others, get the same hub.
    """
    parts = visits.groupBy("group").agg(F.ceil(F.count("*") / (4 * GROUP_SIZE)).cast("int").alias("parts"))
    own = members.join(parts, "group", unvisited).select(
        "group", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"), "doc_id", F.lit(False).alias("visits"), "text"
    )
    guests = (
        visits.join(parts, "group").select("group", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"), "doc_id", F.lit(True).alias("visits"))
        .join(members.select("doc_id", "text"), "doc_id").select("group", "part", "doc_id", "visits", "text")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("visits", "ascending"), ("doc_id", "ascending")])
        ids, guest = table["doc_id"].to_numpy(), table["visits"].to_numpy()
        sets = [s for _, texts in blocks(table["text"].combine_chunks()) for s in shingle_sets(texts)]
        n = int((~guest).sum())
        root = np.arange(len(ids))
        if n:
            pairs = np.array(_linked(sets[:n], sets, percent), np.int64).reshape(-1, 2)
            while True:  # each document takes the smallest number among those it is linked with
                low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
                new = root.copy()
                np.minimum.at(new, pairs[:, 0], low)
                np.minimum.at(new, pairs[:, 1], low)
                if (new == root).all():
                    break
                root = new
        out = root != np.arange(len(ids))
        hubs = np.unique(root[out])
        return pa.table({"doc_id": np.concatenate((ids[out], ids[hubs])), "hub": np.concatenate((ids[root[out]], ids[hubs]))})

    return own.unionAll(guests).groupBy("group", "part").applyInArrow(compare, "doc_id long, hub long")


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents link when their 5-word shingle sets (A-Z lower-cased) have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    ``doc_id`` reachable by links.  Documents without words have no shingles
    and no links.  ``doc_id`` must be unique and not null.
    """
    signed = settle(signatures(docs, percent), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("n_shingles", "set_key").agg(
        F.min("doc_id").alias("first"), F.min_by("rarest", "doc_id").alias("rarest")
    )
    postings = classes.select(F.col("first").alias("doc_id"), F.explode("rarest").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    hits = settle(postings.join(shared.drop("last"), "shingle"), "shared-shingles")

    family = (
        hits.groupBy("doc_id", "head").count().groupBy("doc_id")
        .agg(F.max_by("head", F.struct("count", -F.col("head"))).alias("head"))
    )
    sizes = family.groupBy("head").agg(F.ceil(F.count("*") / GROUP_SIZE).cast("int").alias("parts"))
    group_of = lambda doc: F.xxhash64("head", F.pmod(F.xxhash64(doc), F.col("parts")))
    dealt = (
        family.join(sizes, "head").join(classes.select(F.col("first").alias("doc_id"), F.col("n_shingles").alias("n")), "doc_id")
        .select("doc_id", "n", group_of("doc_id").alias("group"), group_of("head").alias("home"))
    )
    members = settle(dealt.join(docs.select("doc_id", "text"), "doc_id"), "group-members")
    near = settle(open_groups(members.where("group <> home").select("doc_id", F.col("home").alias("group")), members, percent, "left"), "links")

    linked = settle(connected_components(near, "doc_id", "hub"), "linked")
    component = F.coalesce("component", "doc_id")
    known = members.join(linked, "doc_id", "left").select("doc_id", "n", "group", "home", component.alias("own"))
    heads = known.select(F.col("doc_id").alias("head"), F.col("own").alias("head_own"))
    spread = hits.join(known, "doc_id").join(heads, "head", "left")
    apart = spread.where("head_own IS NULL OR own <> head_own").select("shingle", "doc_id", "n", "group", "home", "own")
    matrix = spread.groupBy("shingle", "group").agg(
        F.min("own").alias("low"), F.max("own").alias("high"), F.min("n").alias("least"), F.max("n").alias("most")
    )
    # Similar sets are of similar size, and the shared part can't hide outside their rarest shingles.  Each of two
    # documents sees those lists in which it is apart from the head, so one of them sees half of what they share.
    together = percent / (100 + percent)
    missing = lambda size: together * (F.col("n") + F.col(size)) - percent / 100 * F.greatest("n", size)
    visits = (
        apart.join(matrix.withColumnRenamed("group", "other"), "shingle")
        .where("other <> group AND other <> home AND (low <> own OR high <> own)")
        .where((100 * F.col("most") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("least")))
        .groupBy("doc_id", "n", "other").agg(F.count("*").alias("common"), F.min("least").alias("least"), F.max("most").alias("most"))
        .where(2 * F.col("common") >= F.least(missing("least"), missing("most")))
        .select("doc_id", F.col("other").alias("group"))
    )
    links = near.unionAll(open_groups(settle(visits, "visits"), members, percent))
    found = connected_components(links, "doc_id", "hub")
    return (
        signed.join(classes.drop("rarest"), ["n_shingles", "set_key"], "left")
        .join(found.withColumnRenamed("doc_id", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_documents(documents(spark, folder))
