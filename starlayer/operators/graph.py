"""Connected components of a graph held as an edge DataFrame.

Uses the alternating *large-star* / *small-star* rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is a group-by (the minimum neighbour of every node)
and a join, and the number of rounds grows with the logarithm of the component size, not with the
length of the longest chain. No node's neighbour list is ever gathered in one place; a hub with a
huge degree only produces many rows on one join key, which Spark's skew handling splits.

Every round's edges are checkpointed to the shared checkpoint folder, which cuts the lineage (the
plan would otherwise grow with every round) and lets a lost executor recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.sources.workdir import shared_dir

MAX_ROUNDS = 100


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Link every member of a group to the group's smallest member: a star with the same
    connectivity as linking all pairs, but one edge per member instead of one per pair."""
    smallest = members.groupBy(group).agg(F.min(node).alias("__root"))
    return (
        members.join(smallest, group)
        .select(F.col(node).alias("src"), F.col("__root").alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("m"))
    return (
        both.join(smallest, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    smallest = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    to_min = oriented.join(smallest, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = smallest.select("src", F.col("m").alias("dst"))
    return to_min.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """``node, component`` for every node of ``nodes`` (column ``node``); the component is the
    smallest node of its connected component under ``edges`` (columns ``src``, ``dst``)."""
    shared_dir(edges.sparkSession)
    current = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    current = current.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    previous = _fingerprint(current)
    for _ in range(MAX_ROUNDS):
        current = _small_star(_large_star(current)).checkpoint()
        fingerprint = _fingerprint(current)
        if fingerprint == previous:
            break
        previous = fingerprint
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    # At convergence every non-root node has exactly its component's root as neighbour below it.
    roots = current.groupBy("src").agg(F.min("dst").alias("component"))
    labelled = nodes.select(F.col(node).alias("src")).distinct().join(roots, "src", "left")
    return labelled.select(F.col("src").alias(node), F.coalesce("component", "src").alias("component"))
