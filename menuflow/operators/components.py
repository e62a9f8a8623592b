"""Connected components of nodes linked through shared hubs.

Links that come from sharing a key are modelled as edges from each node to a
hub (the key), never as all pairs of nodes.  Each hub first becomes a star:
every member is linked to the hub's smallest member.  Components of the
resulting node graph are found with alternating large-star and small-star
rounds (Kiveris et al., "Connected Components in MapReduce and Beyond"),
which need a number of rounds logarithmic in the number of nodes rather
than one per step of the longest chain.  Every round is a pair of ordinary
aggregations and joins, and its edges are checkpointed to the shared folder,
so the lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuflow.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node's neighbourhood."""
    adjacent = _both_ways(edges)
    smallest = adjacent.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        adjacent.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    adjacent = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = adjacent.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = adjacent.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centres = smallest.select("u", F.col("m").alias("v"))
    return neighbours.unionByName(centres).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, node: str, hub: str) -> DataFrame:
    """``node`` and ``component``: the smallest node reachable through shared hubs.

    Every node appearing in ``edges`` gets a row.  ``node`` must be an
    orderable type (ids).  The smallest member of a hub is found with map-side
    combining, but the join that hands it to the members is dealt by hub, so a
    hub shared by a third of all nodes makes one task long.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select(node, hub).where(F.col(node).isNotNull() & F.col(hub).isNotNull()).distinct().checkpoint()
    nodes = links.select(F.col(node).alias("u")).distinct()
    hub_min = links.groupBy(hub).agg(F.min(node).alias("m"))
    current = (
        links.join(hub_min, hub)
        .where(F.col(node) != F.col("m"))
        .select(F.col(node).alias("u"), F.col("m").alias("v"))
        .distinct()
        .checkpoint()
    )
    while True:
        after = _small_star(_large_star(current)).checkpoint()
        changed = (
            after.join(current, ["u", "v"], "left_anti").limit(1).count()
            + current.join(after, ["u", "v"], "left_anti").limit(1).count()
        )
        current = after
        if changed == 0:
            break
    # At the fixed point every non-minimal node has one edge, to its component's minimum.
    parent = current.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.join(parent, "u", "left").select(
        F.col("u").alias(node), F.coalesce(F.col("component"), F.col("u")).alias("component")
    )
