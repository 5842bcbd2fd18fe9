"""Connected components by iterative contraction of graph partitions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from roadrisk.session import checkpoint, materialise
from roadrisk.skew import salted_join

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge (``src``, ``dst``) to another with the smallest node of its ``component``.

    Each iteration splits the edges into partitions of about ``edges_per_task``; the first uses at least one partition
    per core. A task contracts each local component of its partition into a leader node. Leaders that share a node are
    linked, and those links form the next iteration's graph, until no edges remain.
    """
    edges = checkpoint(edges.filter(col("src") != col("dst")).select("src", "dst"))
    node_type = edges.schema["src"].dataType.simpleString()
    num_edges = edges.count()
    num_partitions = max(
        math.ceil(num_edges / edges_per_task),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    leader_maps = []
    while num_partitions:
        partitioned = _partition_edges(
            edges,
            num_partitions,
            seed=len(leader_maps),
            hub_edges=edges_per_task if num_edges > edges_per_task else None,
        )
        local_labels = partitioned.groupBy("part").applyInArrow(
            _contract_partition, f"node {node_type}, leader {node_type}"
        )
        nodes = checkpoint(
            local_labels.groupBy("node").agg(
                sort_array(collect_set("leader")).alias("leaders")
            )
        )
        min_leader = col("leaders")[0]
        other_leaders = F.slice("leaders", 2, size("leaders"))
        leader_maps.append(nodes.select("node", min_leader.alias("leader")))
        edges = nodes.select(
            min_leader.alias("src"), explode(other_leaders).alias("dst")
        )
        num_edges = edges.count()
        num_partitions = math.ceil(num_edges / edges_per_task)

    labels = leader_maps.pop().withColumnRenamed("leader", "component")
    while leader_maps:
        joined = salted_join(
            leader_maps.pop(),
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
        labels = materialise(labels) if leader_maps else labels
    return labels


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node 0 to ``num_nodes`` - 1 of a graph that fits in one task.

    Uses union-find: hook each tree onto a neighbour with a lower root and compress paths until no edge joins two trees.
    """
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _partition_edges(
    edges: DataFrame, num_partitions: int, seed: int, hub_edges: int | None
) -> DataFrame:
    """Assign each edge to the partition (``part``) of its endpoint with the lower hash.

    Adjacent edges are then co-located often enough to shrink even a path graph by a third per iteration. A hub, a node
    that would be assigned more than ``hub_edges`` edges, is salted instead. There are fewer hubs than partitions.
    """
    key = least(xxhash64(lit(seed), "src"), xxhash64(lit(seed), "dst"))
    if hub_edges is not None:
        hot_keys = [
            hot_key
            for hot_key, _ in edges.groupBy(key)
            .count()
            .filter(col("count") > hub_edges)
            .collect()
        ]
        key = when(
            key.isin(hot_keys), xxhash64(key, "src", "dst", spark_partition_id())
        ).otherwise(key)
    return edges.withColumn("part", pmod(key, lit(num_partitions)))


def _contract_partition(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays([*edges["src"].chunks, *edges["dst"].chunks])
    nodes = pc.unique(endpoints).sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    return pa.table(
        {
            "node": nodes,
            "leader": nodes.take(local_connected_components(len(nodes), src, dst)),
        }
    )
