"""Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Rows are leaves, in the order of their ids within each source; every three
neighbours are digested into one node, level by level, up to one root for a
source and then one for all.  The manifest keeps the nodes in aligned subtrees of
eight levels.  Inside a subtree they lie in van Emde Boas order: the upper half of
the levels first, then each tree below it, every part laid out in the same way, so
the nodes of a path lie close together whatever the size of a disk block or cache
line.  The place of a node is computed, never stored.  The roots of subtrees are
the leaves of the next tier of subtrees, until one is left.

A manifest is a folder of Parquet tables: ``leaves`` (a row's id, source and
digest), ``sources`` (their subtrees, by tier), ``subroots`` (a source's digest) and
``roots`` (the subtrees over those).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.stages import settle

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 3
#: Levels of a subtree, which so has 2,187 leaves.
LEVELS = 8

SUBTREES = "source string, block long, total long, root binary, nodes binary"
PATH = "array<struct<place:int, siblings:string>>"


# --- one subtree ----------------------------------------------------------

def tree_size(levels: int) -> int:
    return (WIDTH**levels - 1) // (WIDTH - 1)


def leaves_of(levels: int) -> int:
    return WIDTH ** (levels - 1)


def address(levels: int, depth: int, nth: np.ndarray) -> np.ndarray:
    """Places of the ``nth`` nodes at ``depth`` in the van Emde Boas layout of a tree of so many levels."""
    if levels == 1:
        return np.zeros_like(nth)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, nth)
    width = WIDTH ** (depth - upper)
    return tree_size(upper) + nth // width * tree_size(levels - upper) + address(levels - upper, depth - upper, nth % width)


@lru_cache(maxsize=64)
def level_addresses(levels: int, depth: int) -> np.ndarray:
    return address(levels, depth, np.arange(WIDTH**depth))


def shape(block: int, total: int, levels: int) -> tuple[int, int]:
    """Levels and leaves of one subtree of a tier with ``total`` leaves: at most ``levels``, and fewer if it is alone and they suffice."""
    most = leaves_of(levels)
    if total <= most:
        while levels > 1 and leaves_of(levels - 1) >= total:
            levels -= 1
    return levels, min(most, total - block * most)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def lay_out(leaves: list[bytes], levels: int) -> bytes:
    """The nodes over ``leaves``, each 32 bytes, in layout order; what has no leaf below it is zero."""
    nodes, line = np.zeros((tree_size(levels), 32), np.uint8), leaves
    for depth in range(levels - 1, -1, -1):
        nodes[level_addresses(levels, depth)[: len(line)]] = np.frombuffer(b"".join(line), np.uint8).reshape(-1, 32)
        line = [bytes.fromhex(digest(*(x.hex() for x in line[k : k + WIDTH]))) for k in range(0, len(line), WIDTH)] if depth else line
    return nodes.tobytes()


def paths(nodes: bytes, levels: int, leaves: int) -> list[list[tuple[int, str]]]:
    """For every leaf and each level up to the root: how many siblings stand before the node, and all its siblings."""
    table, found = np.frombuffer(nodes, np.uint8).reshape(-1, 32), [[] for _ in range(leaves)]
    for depth in range(levels - 1, 0, -1):
        below = WIDTH ** (levels - 1 - depth)
        line = [x.tobytes().hex() for x in table[level_addresses(levels, depth)[: -(-leaves // below)]]]
        steps = []
        for k in range(len(line)):
            first = k - k % WIDTH
            steps.append((k - first, "".join(line[first:k] + line[k + 1 : first + WIDTH])))
        for leaf, path in enumerate(found):
            path.append(steps[leaf // below])
    return found


# --- building -------------------------------------------------------------

def row_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row: each field as ``-`` if null, else its size in bytes, a colon and its text."""
    texts = [F.col(f"`{name}`").cast("string") for name in fields]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` from 0 in each source and the source's ``total`` of rows.

    Rows are sorted over range partitions, so a large source is spread over many
    tasks; only the counts of each source and partition are added up.
    """
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = settle(
        rows.repartitionByRange("source", *order).sortWithinPartitions("source", *order)
        .withColumns({"part": F.spark_partition_id(), "at": in_partition}),
        "manifest-order",
    )
    own = Window.partitionBy("source")
    counts = ranged.groupBy("source", "part").agg(F.count("*").alias("n"), F.min("at").alias("first")).select(
        F.col("source").alias("of"), F.col("part").alias("in"), F.sum("n").over(own).alias("total"),
        (F.coalesce(F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first")).alias("ahead"),
    )
    return (
        ranged.join(counts, (F.col("part") == F.col("in")) & F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rank", F.col("at") + F.col("ahead")).select(*rows.columns, "rank", "total")
    )


def write_subtrees(leaves: DataFrame, path: str, levels: int) -> DataFrame:
    """Write all subtrees over ``leaves`` (source, rank, total, digest) below ``path``, tier by tier.

    Returns ``source`` and ``root`` of every source.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block, total, digests = (batch.column(c)[k].as_py() for c in (1, 2, 3))
                nodes = lay_out(digests, shape(block, total, levels)[0])
                yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns[:3], pa.array([nodes[:32]]), pa.array([nodes])], names=["source", "block", "total", "root", "nodes"])

    spark, full = leaves.sparkSession, leaves_of(levels)
    tier, most = 0, leaves.agg(F.max("total")).first()[0] or 0
    while True:
        members = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"]
        grouped = leaves.groupBy("source", F.expr(f"rank div {full}").alias("block"), "total").agg(members.alias("digests"))
        grouped.mapInArrow(build, SUBTREES).write.parquet(f"{path}/tier={tier}")
        if most <= full:
            break
        written = spark.read.schema(SUBTREES).parquet(f"{path}/tier={tier}").where(F.col("total") > full)
        leaves = written.select("source", F.col("block").alias("rank"), F.ceil(F.col("total") / full).alias("total"), F.col("root").alias("digest"))
        tier, most = tier + 1, -(-most // full)
    return subtrees(spark, path).where(F.col("total") <= full).select("source", "root")


def subtrees(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SUBTREES}, tier int").parquet(path)


def write_manifest(docs: DataFrame, path: str, fields: tuple[str, ...] = FIELDS, levels: int = LEVELS) -> None:
    """Write the manifest of ``docs`` into the new folder ``path``.

    Leaves follow ``doc_id`` (null first; rows with the same id by their digest)
    within each ``source``, and sources follow each other in byte order, null
    first.  Every row is a leaf, repeated ones too; other columns than
    ``fields`` are not covered.  Without rows there is no root.
    """
    leaves = numbered(docs.select("doc_id", "source", row_digest(fields).alias("digest")), ["doc_id", "digest"])
    leaves.write.parquet(f"{path}/leaves")
    leaves = docs.sparkSession.read.parquet(f"{path}/leaves")
    roots = write_subtrees(leaves, f"{path}/sources", levels)
    # One tree over all sources: the column that tells trees apart is null for it.
    named = roots.select(F.lit(None).cast("string").alias("source"), F.col("source").alias("name"), F.col("root").alias("digest"))
    numbered(named, ["name"]).write.parquet(f"{path}/subroots")
    write_subtrees(docs.sparkSession.read.parquet(f"{path}/subroots"), f"{path}/roots", levels)


# --- proving --------------------------------------------------------------

def descend(blocks: DataFrame, levels: int) -> DataFrame:
    """The path of every leaf of the subtrees in ``blocks`` (with their own ``path``): ``source``, ``child`` and ``path``."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))
        for batch in batches:
            for row in batch.to_pylist():
                above = [tuple(x.values()) for x in row["path"]]
                found = [[{"place": p, "siblings": s} for p, s in own + above] for own in paths(row["nodes"], *shape(row["block"], row["total"], levels))]
                first = row["block"] * leaves_of(levels)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["source"]] * len(found), pa.string()), pa.array(range(first, first + len(found)), pa.int64()), pa.array(found, kind)],
                    names=["source", "child", "path"],
                )

    return blocks.select("source", "block", "total", "nodes", "path").mapInArrow(walk, f"source string, child long, path {PATH}")


def with_paths(blocks: DataFrame, tops: DataFrame, levels: int) -> DataFrame:
    """The lowest subtrees of all trees with the ``path`` from their roots on; ``tops`` has that of each tree's own root."""
    of_source = F.col("source").eqNullSafe(F.col("of"))
    tops = tops.select(F.col("source").alias("of"), "path")
    paths_down, full = None, leaves_of(levels)
    for tier in range(blocks.agg(F.max("tier")).first()[0] or 0, -1, -1):
        level = blocks.where(F.col("tier") == tier)
        known = level.where(F.col("total") <= full).join(tops, of_source).drop("of")
        if paths_down is not None:
            inner = level.where(F.col("total") > full).join(
                paths_down.withColumnRenamed("source", "of"), of_source & (F.col("block") == F.col("child"))
            )
            known = known.unionByName(inner.drop("of", "child"))
        if tier:
            paths_down = settle(descend(known, levels), "manifest-paths")
    return known


def prove(rows: DataFrame, levels: int) -> DataFrame:
    """Fold the received digests of each subtree's leaves up to the root of all."""
    out = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                own = paths(row["nodes"], *shape(row["block"], row["total"], levels))
                above = [tuple(x.values()) for x in row["path"]]
                rest, root, found = "".join(s for _, s in above), row["top"].hex(), []
                for leaf in row["members"]:
                    path = own[leaf["rank"] - row["block"] * leaves_of(levels)]
                    node = leaf["received"].hex() if leaf["received"] else None
                    for place, siblings in path + above if node else ():
                        node = digest(siblings[: 64 * place], node, siblings[64 * place :])
                    proof = digest(*(s for _, s in path), rest)
                    found.append((leaf["doc_id"], leaf["digest"].hex(), row["subroot"].hex(), root, proof, node, node == root))
                kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)], names=[x.split()[0] for x in out.split(", ")])

    return rows.select("block", "total", "nodes", "path", "subroot", "top", "members").mapInArrow(fold, out)


def verify(received: DataFrame, path: str, fields: tuple[str, ...] = FIELDS, levels: int = LEVELS) -> DataFrame:
    """Check ``received`` rows against the manifest in ``path``: one result for each row that the manifest lists.

    Gives ``doc_id``, the listed ``leaf``, ``subroot`` and ``root``, a digest of
    the row's siblings, the root that follows from what was received, and
    whether it is the listed one.  A row that did not arrive has no
    ``folded_root`` and fails; unlisted rows are left out.  If an id arrives with
    several contents, the listed content counts if it is among them.
    ``fields`` and ``levels`` are those of the manifest.
    """
    spark = received.sparkSession
    leaves = spark.read.parquet(f"{path}/leaves")
    subroots = spark.read.parquet(f"{path}/subroots")
    roots = subtrees(spark, f"{path}/roots")
    top = roots.orderBy(F.desc("tier")).select("root").first()
    if top is None:
        top = (b"",)

    whole = spark.createDataFrame([(None, [])], f"source string, path {PATH}")
    over = descend(with_paths(roots, whole, levels), levels).select("child", "path")
    tops = settle(subroots.join(over, F.col("rank") == F.col("child")).select(F.col("name").alias("source"), "path", F.col("digest").alias("subroot")), "manifest-tops")
    blocks = with_paths(subtrees(spark, f"{path}/sources"), tops.select("source", "path"), levels)

    arrived = settle(received.select("doc_id", row_digest(fields).alias("digest")).distinct(), "received")
    same = arrived.select(F.col("doc_id").alias("id"), F.col("digest").alias("alike"))
    other = arrived.groupBy(F.col("doc_id").alias("any_id")).agg(F.min("digest").alias("other"))
    members = (
        leaves.join(same, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("alike")), "left")
        .join(other, F.col("doc_id").eqNullSafe(F.col("any_id")), "left")
        .groupBy(F.col("source").alias("from"), F.expr(f"rank div {leaves_of(levels)}").alias("nth"))
        .agg(F.collect_list(F.struct("rank", F.col("doc_id").cast("long").alias("doc_id"), "digest", F.coalesce("alike", "other").alias("received"))).alias("members"))
    )
    rows = (
        blocks.join(members, F.col("source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("nth")))
        .join(tops.select(F.col("source").alias("of"), "subroot"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("top", F.lit(bytes(top[0])))
    )
    return prove(rows, levels)
