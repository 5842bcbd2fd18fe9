"""Detect districts that touch or overlap in a boundary layer, in planar degrees.

Two interiors intersect if and only if two edges cross, a ring of one area starts inside the other, or both cover the
same angular sector at a point where their borders meet. All three checks use equi-joins on grid cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    atan2,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    reverse,
    struct,
    transform,
    when,
)

from roadrisk.functions.columns import pushdown_barrier
from roadrisk.functions.planar import Edge, line_edges, ring_area
from roadrisk.operators.areas import CELL_DEGREES, AreaIndex, explode_edges_by_cell
from roadrisk.schemas import POSITION
from roadrisk.session import checkpoint, repartition_small_input
from roadrisk.skew import salted_join

AREA_PAIR_KEY = ["area_id", "other_area_id"]

_EDGES_PER_SALT = 500


def audit_boundaries(areas: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return each pair of intersecting areas, lower id first, classified as ``overlaps`` or ``touches``.

    ``shared_rows`` and ``shared_events`` total the monthly rows strictly inside both areas, which the rate model
    double-counts.
    """
    index = AreaIndex(areas, attributes=())
    rings = _oriented_rings(areas)
    ring_starts = rings.select(
        col("area_id").alias("other_area_id"), get("ring", 0).alias("start")
    )
    nested = index.locate(ring_starts, "inner", ("start.x", "start.y")).filter(
        col("area_id") != col("other_area_id")
    )
    intersections = _find_border_intersections(rings).union(
        nested.select(least(*AREA_PAIR_KEY), greatest(*AREA_PAIR_KEY), lit(True))
    )
    relation = (
        when(bool_or("overlaps"), "overlaps").otherwise("touches").alias("relation")
    )
    return (
        intersections.groupBy(*AREA_PAIR_KEY)
        .agg(relation)
        .join(_shared_counts(monthly, index), AREA_PAIR_KEY, "left")
        .fillna(0)
    )


def _oriented_rings(areas: DataFrame) -> DataFrame:
    """Return every ``ring``, oriented so that the area's interior is on its left."""
    polygons = repartition_small_input(areas.select("area_id", "geom")).select(
        "area_id", explode("geom").alias("polygon")
    )
    rings = polygons.select("area_id", posexplode("polygon").alias("number", "ring"))
    has_correct_winding = (ring_area(col("ring")) > 0) == (col("number") == 0)
    oriented_ring = when(has_correct_winding, col("ring")).otherwise(reverse("ring"))
    return rings.select("area_id", pushdown_barrier(oriented_ring).alias("ring"))


def _find_border_intersections(rings: DataFrame) -> DataFrame:
    """Find border intersections for each pair of areas, with ``overlaps`` true where their interiors intersect."""
    edges = rings.select("area_id", explode(line_edges("ring")).alias("_edge"))
    edges = explode_edges_by_cell(
        edges.filter(col("_edge.start") != col("_edge.end")), CELL_DEGREES
    )
    fields = ["area_id", *Edge._fields]
    left_df = checkpoint(edges.select("_column", "_row", *fields))
    right_df = left_df.withColumnsRenamed({name: f"other_{name}" for name in fields})
    left_edge, right_edge = (
        Edge(*(col(prefix + name) for name in Edge._fields))
        for prefix in ("", "other_")
    )
    intersects = (col("area_id") < col("other_area_id")) & left_edge.meets(right_edge)
    edge_pairs = salted_join(
        left_df,
        right_df,
        ["_column", "_row"],
        condition=intersects,
        rows_per_salt=_EDGES_PER_SALT,
    )

    # Edges that intersect with no endpoint on the other edge cross properly; they get a single null contact point.
    touching_endpoints = [
        when(edge.touches(x, y), struct((x + 0.0).alias("x"), (y + 0.0).alias("y")))
        for source_edge, edge in ((left_edge, right_edge), (right_edge, left_edge))
        for x, y in (source_edge[:2], source_edge[2:])
    ]
    contacts = edge_pairs.withColumn(
        "at", explode_outer(array_distinct(array_compact(array(*touching_endpoints))))
    )
    rays = (
        flatten(collect_set(_edge_rays(edge))).alias(name)
        for name, edge in (("ours", left_edge), ("theirs", right_edge))
    )
    overlaps = (
        col("at").isNull()
        | _sector_starts_inside("ours", "theirs")
        | _sector_starts_inside("theirs", "ours")
    )
    return (
        contacts.groupBy(*AREA_PAIR_KEY, "at")
        .agg(*rays)
        .select(*AREA_PAIR_KEY, overlaps.alias("overlaps"))
    )


def _edge_rays(edge: Edge) -> Column:
    """Return the rays along an edge from contact ``at``. The forward ray ``opens`` an interior sector anticlockwise."""
    x, y = col("at.x"), col("at.y")
    rays = (
        struct(
            (to_x - x).alias("x"),
            (to_y - y).alias("y"),
            lit(opens_sector).alias("opens"),
        )
        for (to_x, to_y), opens_sector in ((edge[:2], False), (edge[2:], True))
    )
    return F.filter(array(*rays), lambda ray: (ray["x"] != 0) | (ray["y"] != 0))


def _sector_starts_inside(rays_col: str, other_rays_col: str) -> Column:
    """Return whether an interior sector of one area starts inside a sector of the other.

    This holds when the other area's nearest ray clockwise from an opening ray also opens a sector.
    """

    def opens_inside_other(ray: Column) -> Column:
        def angle_from(other: Column) -> Column:
            cross = other["x"] * ray["y"] - other["y"] * ray["x"]
            dot = other["x"] * ray["x"] + other["y"] * ray["y"]
            angle = atan2(cross + 0.0, dot) + when(cross < 0, 2 * math.pi).otherwise(
                0.0
            )
            return struct(angle.alias("turn"), (~other["opens"]).alias("closes"))

        return (
            ray["opens"] & ~array_min(transform(other_rays_col, angle_from))["closes"]
        )

    return exists(rays_col, opens_inside_other)


def _shared_counts(monthly: DataFrame, index: AreaIndex) -> DataFrame:
    location_totals = monthly.groupBy(*POSITION).agg(
        count("*").alias("rows"), F.sum("events").alias("events")
    )
    located = index.locate(location_totals, "inner", costly=True)
    containing_areas = located.groupBy(*location_totals.columns).agg(
        collect_list("area_id").alias("ids")
    )
    pairs = containing_areas.withColumn("area_id", explode("ids"))
    pairs = pairs.withColumn(
        "other_area_id",
        explode(F.filter("ids", lambda other_id: other_id > col("area_id"))),
    )
    return pairs.groupBy(*AREA_PAIR_KEY).agg(
        F.sum("rows").alias("shared_rows"), F.sum("events").alias("shared_events")
    )
