"""Distributed connected components, and selection of a representative row for each component."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.runtime import map_blocks, stage
from rowferry.operators.joins import skew_join

# Approximate number of edges that a task merges at a time (about 50 MB).
BLOCK_LINKS = 250_000


def connected_components(links: DataFrame, level: int = 0) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list with columns ``left``, ``right``.

    Each node is assigned a leader, and edges between different leaders form a contracted graph that
    is processed recursively until no edges remain. A component is labelled with an arbitrary member
    node. Duplicate edges and self-loops are allowed. Empty input produces empty output.
    """
    links = links.select("left", "right")
    leaders = stage(_elect_leaders(links, level), "leaders")
    num_nodes = leaders.count()

    joined = links
    for side in links.columns:
        lookup = leaders.toDF(side, f"{side}_leader")
        joined = skew_join(
            joined, lookup, [side], "inner", right_size=num_nodes, skewed_like=links
        )
    endpoints = ("left_leader", "right_leader")
    edges = joined.select(
        F.least(*endpoints).alias("left"), F.greatest(*endpoints).alias("right")
    )
    contracted = stage(edges.where(F.col("left") != F.col("right")).distinct(), "links")
    if contracted.isEmpty():
        return leaders.toDF("node", "component")

    leader_labels = connected_components(contracted, level + 1).withColumnRenamed(
        "node", "leader"
    )
    labels = skew_join(leaders, leader_labels, ["leader"], "left", right_size=num_nodes)
    component = F.coalesce("component", "leader").alias("component")
    return stage(labels.select("node", component), "components")


def assign_component_ids(
    members: DataFrame, labels: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id`` (the component's smallest id) and flag one row of each as ``kept``.

    ``members`` must have a unique ``row`` column and a ``node`` column, which is null for isolated
    rows. A node without a label forms its own component.
    """
    node, member_id = F.col("node"), F.col(id_column)
    labelled = skew_join(members.where(node.isNotNull()), labels, ["node"], "left")
    labelled = stage(
        labelled.withColumn("component", F.coalesce("component", node)), "members"
    )
    sort_key = F.struct(
        member_id.isNull().alias("unnamed"), member_id.alias("id"), "row"
    )
    representatives = labelled.groupBy("component").agg(F.min(sort_key).alias("keeper"))
    connected = skew_join(labelled, representatives, ["component"], "inner").select(
        *members.columns,
        F.col("keeper.id").alias("component_id"),
        (F.col("keeper.row") == F.col("row")).alias("kept"),
    )
    isolated = members.where(node.isNull()).withColumns(
        {"component_id": member_id, "kept": F.lit(True)}
    )
    return connected.unionByName(isolated)


def local_connected_components(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of ``size`` in-memory nodes with the smallest node index in its component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _elect_leaders(links: DataFrame, level: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the lowest-hash node connected to it within any block.

    Edges are emitted in both directions, sorted and split into blocks. This co-locates each node
    with its neighbours, which shrinks any graph by a constant factor, while spreading the edges of
    a high-degree node across many tasks.
    """
    endpoints = links.columns
    dtype = links.schema["left"].dataType.simpleString()
    symmetric = links.union(links.select(*reversed(endpoints)))
    ranks = {f"{side}_rank": F.xxhash64(side, F.lit(level)) for side in endpoints}
    edges = (
        symmetric.repartitionByRange(*endpoints)
        .sortWithinPartitions(*endpoints)
        .withColumns(ranks)
    )
    candidates = map_blocks(
        edges, BLOCK_LINKS, _union_block, f"node {dtype}, rank long, leader {dtype}"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "leader"))["leader"].alias("leader")
    )


def _union_block(links: pa.Table):
    nodes = pa.concat_arrays(
        [*links["left"].chunks, *links["right"].chunks]
    ).dictionary_encode()
    indices = nodes.indices.to_numpy()
    ranks = np.empty(len(nodes.dictionary), np.int64)
    ranks[indices] = np.concatenate([links["left_rank"], links["right_rank"]])
    by_rank = np.argsort(ranks)
    left, right = np.split(np.argsort(by_rank)[indices], 2)
    leaders = by_rank[local_connected_components(len(ranks), left, right)]
    return (
        nodes.dictionary.take(by_rank),
        ranks[leaders],
        nodes.dictionary.take(leaders),
    )
