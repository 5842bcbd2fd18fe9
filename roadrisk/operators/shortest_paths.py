"""Distributed shortest paths to the nearest of multiple targets in a road network of any size.

The network is split into bounded partitions of nearby links, keyed by ``patch``. In each iteration, every partition
with an improved node cost runs Dijkstra's algorithm from those frontier nodes and propagates improvements through the
boundary nodes it shares with other partitions. The iteration count therefore scales with the number of partitions a
path crosses rather than its number of links.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    explode,
    floor,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadrisk.operators.components import connected_components
from roadrisk.operators.numbering import number_rows_per_group
from roadrisk.session import checkpoint, materialise
from roadrisk.skew import LookupTable, salted_join

LINKS_PER_PARTITION = 50_000

_LABEL_SCHEMA = pa.schema(
    {
        "node": pa.string(),
        "cost": pa.float64(),
        "links": pa.int64(),
        "next_link": pa.int64(),
    }
)
_Z_ORDER_BITS = 20


def least_cost_paths(
    links: DataFrame, targets: DataFrame, patch_links: int = LINKS_PER_PARTITION
) -> DataFrame:
    """Return the minimum ``cost`` and that path's ``next_link`` for each ``node`` that can reach any of ``targets``.

    ``links`` are undirected and have a ``link`` id, string node ids ``src`` and ``dst``, a non-negative ``cost`` and an
    approximate ``lon`` and ``lat``. Targets have cost 0 and a null next link. Ties on cost go to the path with the
    fewest ``links``, so following ``next_link`` never forms a cycle.
    """
    links = materialise(
        _partition_links(checkpoint(links.where(col("src") != col("dst"))), patch_links)
    )
    nodes = materialise(
        links.select(explode(array("src", "dst")).alias("node"), "patch").distinct()
    )
    boundary_nodes = materialise(
        nodes.join(
            nodes.groupBy("node").count().where(col("count") > 1), "node", "left_semi"
        )
    )
    target_label = {
        "cost": lit(0.0),
        "links": lit(0).cast("bigint"),
        "next_link": lit(None).cast("bigint"),
    }
    labels = materialise(targets.select("node").withColumns(target_label))
    frontier = materialise(labels.join(nodes, "node"))
    while not frontier.isEmpty():
        active = (
            LookupTable(frontier.select("patch").distinct())
            .join(links, ["patch"], "left_semi")
            .groupBy("patch")
        )
        updates = (
            frontier.groupBy("patch")
            .cogroup(active)
            .applyInArrow(_search, from_arrow_schema(_LABEL_SCHEMA))
        )
        candidates = labels.withColumn("is_new", lit(False)).unionByName(
            updates.withColumn("is_new", lit(True))
        )
        best = F.min(struct("cost", "links", "is_new", "next_link")).alias("best")
        labels = materialise(
            candidates.groupBy("node").agg(best).select("node", "best.*")
        )
        frontier = materialise(labels.where("is_new").join(boundary_nodes, "node"))
    return labels.select(*_LABEL_SCHEMA.names)


def _partition_links(links: DataFrame, patch_links: int) -> DataFrame:
    """Assign each link a ``patch`` key by connected component, splitting large components along a Z-order curve."""
    components = connected_components(links.select("src", "dst")).withColumnRenamed(
        "node", "src"
    )
    with_z_order = salted_join(links, components, ["src"]).withColumn(
        "place", _z_order()
    )
    numbered = number_rows_per_group(
        checkpoint(with_z_order), "component", ["place", "link"], "number"
    )
    partition_key = xxhash64("component", floor(col("number") / patch_links))
    return numbered.select("link", "src", "dst", "cost", partition_key.alias("patch"))


def _z_order() -> Column:
    """Compute a Z-order index, interleaving longitude and latitude bits by parsing their binary digits in base 4."""
    quantised = (
        floor((col(axis) + 180) / 360 * (1 << _Z_ORDER_BITS)) for axis in ("lon", "lat")
    )
    lon_bits, lat_bits = (
        conv(F.bin(coord), 4, 10).cast("bigint") for coord in quantised
    )
    return lon_bits + 2 * lat_bits


def _search(offers: pa.Table, links: pa.Table) -> pa.Table:
    adjacency = defaultdict(list)
    for link, src, dst, cost in zip(
        *(links[name].to_pylist() for name in ("link", "src", "dst", "cost"))
    ):
        adjacency[src].append((dst, cost, link))
        adjacency[dst].append((src, cost, link))
    heap = list(
        zip(
            *(
                offers[name].to_pylist()
                for name in ("cost", "links", "node", "next_link")
            )
        )
    )
    heapq.heapify(heap)
    settled = {}
    while heap:
        cost, hops, node, next_link = heapq.heappop(heap)
        if node not in settled:
            settled[node] = {
                "node": node,
                "cost": cost,
                "links": hops,
                "next_link": next_link,
            }
            for neighbour, link_cost, link in adjacency[node]:
                heapq.heappush(heap, (cost + link_cost, hops + 1, neighbour, link))
    return pa.Table.from_pylist(list(settled.values()), _LABEL_SCHEMA)
