"""The trie of conversations by their first turns, and what sharing the common starts would save.

A node stands for all conversations that begin with the same turns. Counts of members and children come from
grouping. Sums over whole subtrees use a centroid decomposition of the parent edges: a component with too many
nodes for one task is split at its centroid, below which lies about half of it; the total from there on is
added to the nodes on the path from the centroid up to the component's top, and the parts go on by themselves.
The number of rounds grows with the logarithm of the trie, not with the length of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.tables import stored

#: A component with at most this many nodes is added up in one task.
TASK_NODES = 100_000
#: Turns of one conversation that are ordered together, and ids of members that are joined in one piece.
PIECE = 1024
_SUMS = ("h1", "h2", "h3", "h4")


def _running_sums(rows: DataFrame, columns: tuple[str, ...], order: list[Column]) -> DataFrame:
    """Replace ``columns`` by their sums over a conversation up to each row. Rows are ordered within a
    ``piece``; a table with one row for each piece carries the sums on, so no task orders a whole conversation."""
    within = Window.partitionBy("conv_id", "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv_id", "piece").agg(*[F.sum(c).alias(c) for c in columns])
    before = pieces.select("conv_id", "piece", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])
    summed = rows.withColumns({c: F.sum(c).over(within) for c in columns}).join(before, ["conv_id", "piece"])
    return summed.withColumns({c: F.col(c) + F.col(f"{c}_before") for c in columns}).select(*rows.columns)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the turns of each conversation numbered from 1.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null turn comes first, equal turns are ordered by
    role and text, and a null role or text counts as empty."""
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / PIECE).cast("long"), F.lit(-(1 << 60))).alias("piece"),
        F.lit(1).cast("long").alias("position"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return _running_sums(rows, ("position",), order).select("conv_id", "position", "role", "text")


def _node(depth: Column, sums: list[Column]) -> Column:
    return F.md5(F.concat_ws(",", depth, *sums).cast("binary"))


ROOT = hashlib.md5(b"0,0,0,0,0").hexdigest()


def _paths(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, length``: the nodes that each conversation passes, without the root.

    A node is named by the sum of four 32-bit hashes of all turns so far, each hashed with its position."""
    first, second = F.xxhash64("position", "role", "text"), F.xxhash64("text", "role", "position")
    low = F.lit(0xFFFFFFFF)
    own = [first.bitwiseAND(low), F.shiftrightunsigned(first, 32), second.bitwiseAND(low), F.shiftrightunsigned(second, 32)]
    rows = turns.select(
        "conv_id",
        F.col("position").alias("depth"),
        F.floor(F.col("position") / PIECE).alias("piece"),
        F.char_length("text").cast("long").alias("length"),
        *[h.alias(f"own_{name}") for name, h in zip(_SUMS, own)],
        *[h.alias(name) for name, h in zip(_SUMS, own)],
    )
    summed = _running_sums(rows, _SUMS, [F.col("depth")])
    parent = _node(F.col("depth") - 1, [F.col(h) - F.col(f"own_{h}") for h in _SUMS])
    return summed.select("conv_id", "depth", _node(F.col("depth"), [F.col(h) for h in _SUMS]).alias("node"), parent.alias("parent"), "length")


def _checksums(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the checksum of the ascending, comma-joined ids of ``ends`` (``node, conv_id``).

    Ids are joined in pieces that cover a fixed range each; one task then reads a node's pieces in order."""
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_set("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"], batch["ids"]):
                if name == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"], dtype=object)
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInPandas(hashed, "node string, ends_sha256 string")


def _subtree_nodes(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``node, below``: how many nodes each subtree has. Every node is counted on the path of its smallest
    member, whose nodes of this kind are the last ones of that path."""
    own = paths.join(nodes.select("node", F.col("conv_id").alias("first_member")), "node").where("conv_id = first_member")
    spans = own.groupBy("conv_id").agg(F.min("depth").alias("from"), F.max("depth").alias("to"))
    counted = paths.join(spans, "conv_id").withColumn("below", F.col("to") - F.greatest("from", "depth") + 1)
    all_nodes = spans.select(F.lit(ROOT).alias("node"), (F.col("to") - F.col("from") + 1).alias("below"))
    below = counted.select("node", "below").union(all_nodes).groupBy("node").agg(F.sum("below").alias("below"))
    root = F.when(F.col("node") == ROOT, 1).otherwise(0)
    return nodes.select("node").join(below, "node", "left").select("node", (F.coalesce("below", F.lit(0)) + root).alias("below"))


def _summed_in_tasks(parts: DataFrame) -> DataFrame:
    """``node, leaves, saved`` over the subtree of each node within its component."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top, waiting = None, {}
        for batch in batches:
            done = []
            columns = (batch[c] for c in ("top", "node", "parent", "leaves", "saved"))
            for own_top, node, parent, leaves, saved in zip(*columns):
                if own_top != top:
                    top, waiting = own_top, {}
                below = waiting.pop(node, (0, 0))
                total = (leaves + below[0], saved + below[1])
                above = waiting.get(parent, (0, 0))
                waiting[parent] = (above[0] + total[0], above[1] + total[1])
                done.append((node, *total))
            yield pd.DataFrame(done, columns=["node", "leaves", "saved"])

    deepest_first = parts.repartition("top").sortWithinPartitions("top", F.desc("depth"))
    return deepest_first.mapInPandas(summed, "node string, leaves long, saved long")


def subtree_sums(nodes: DataFrame, paths: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """``node, leaves, saved`` summed over every subtree.

    ``nodes`` has ``node, parent, depth, conv_id`` (a member), ``below`` (nodes in the subtree) and the values
    ``leaves`` and ``saved``; ``paths`` the nodes of each conversation."""
    parts = nodes.withColumn("top", F.lit(ROOT)).withColumn("top_depth", F.lit(0).cast("long"))
    finished, added = [], []
    while True:
        large = parts.where("node = top").where(F.col("below") > task_nodes).select("top", F.col("below").alias("size"))
        large = stored(large, "large-components")
        if large.isEmpty():
            break
        split = parts.join(large, "top")
        # The deepest node that still has half of the component below it.
        order = F.struct("below", (-F.col("depth")).alias("height"), "node")
        centroids = split.where(2 * F.col("below") >= F.col("size")).groupBy("top", "top_depth").agg(
            F.min(F.struct(order.alias("order"), F.struct("node", "depth", "conv_id", "below").alias("is"))).alias("found")
        )
        centroids = stored(centroids.select("top", "top_depth", *[F.col(f"found.is.{c}").alias(f"c_{c}") for c in ("node", "depth", "conv_id", "below")]), "centroids")
        # Where a node's path goes on after the centroid's depth tells whether it lies below the centroid, and in which part.
        steps = paths.select("conv_id", F.col("depth").alias("step"), F.col("node").alias("part"), F.col("parent").alias("from"))
        placed = split.join(centroids.select("top", "c_node", "c_depth"), "top").withColumn("step", F.col("c_depth") + 1)
        placed = placed.join(steps, ["conv_id", "step"], "left")
        lower = (F.col("depth") > F.col("c_depth")) & (F.col("from") == F.col("c_node"))
        is_centroid = F.col("node") == F.col("c_node")
        placed = stored(placed.withColumn("lower", F.coalesce(lower, F.lit(False))).withColumn("is_centroid", is_centroid), "placed-nodes")
        totals = placed.where("lower OR is_centroid").groupBy("c_node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        finished.append(totals.select(F.col("c_node").alias("node"), "leaves", "saved"))
        root = centroids.where(F.col("top_depth") == 0).select(F.lit(ROOT).alias("node"), "c_node", "c_below", F.lit(0).alias("depth"), "c_depth")
        above = paths.join(centroids, paths["conv_id"] == centroids["c_conv_id"]).where("depth >= top_depth").select("node", "c_node", "c_below", "depth", "c_depth")
        above = stored(above.union(root).where("depth < c_depth").join(totals, "c_node"), "paths-to-top")
        added.append(above.select("node", "leaves", "saved"))
        rest = placed.where("NOT is_centroid").join(above.select("node", "c_below"), "node", "left")
        parts = rest.select(
            *nodes.drop("below").columns,
            (F.col("below") - F.coalesce("c_below", F.lit(0))).alias("below"),
            F.when(F.col("lower"), F.col("part")).otherwise(F.col("top")).alias("top"),
            F.when(F.col("lower"), F.col("step")).otherwise(F.col("top_depth")).alias("top_depth"),
        ).unionByName(parts.join(large, "top", "left_anti").select(*nodes.drop("below").columns, "below", "top", "top_depth"))
        parts = stored(parts, "components")
    sums = _summed_in_tasks(parts)
    for more in finished + added:
        sums = sums.union(more)
    return sums.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def conversation_trie(turns: DataFrame, conversations: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row for every distinct start of the conversations, the empty one included.

    ``turns`` has ``conv_id, position`` (from 1, without gaps), ``role`` and ``text``; ``conversations`` has the
    ``conv_id`` of each, also of those without turns. A node's ``conv_id`` is its smallest member, ``n_convs`` the
    number of members, ``n_leaves`` the nodes without children from it on, ``saved_tokens`` the code points that
    members repeat from it on, and ``ends_sha256`` the checksum of the members that end there. Without
    conversations there are no rows."""
    members = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    paths = stored(_paths(turns), "conversation-paths")
    grouped = paths.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.first("length").alias("length"),
    )
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("length"))
    nodes = grouped.unionByName(root)
    children = paths.select("parent", "node").distinct().groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")

    values = nodes.join(_subtree_nodes(nodes, paths), "node").select(
        "node", "parent", "depth", "conv_id", "below",
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("length")).alias("saved"),
    )
    sums = subtree_sums(stored(values, "trie-values"), paths, task_nodes)
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = members.join(last, "conv_id", "left").select(F.coalesce("node", F.lit(ROOT)).alias("node"), "conv_id")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        nodes.join(sums, "node")
        .join(_checksums(ends), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
        )
    )
