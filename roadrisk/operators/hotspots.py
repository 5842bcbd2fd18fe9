"""Hotspot detection with grid-based DBSCAN (Gan and Tao, 2015). A hotspot is a connected component of core points.

Points are bucketed into 3D grid cells small enough that all points in a cell are neighbours. A cell with at least
``min_events`` points is *dense*: all of its points are core points, with no distance computation needed. Only points
in sparse cells, which hold few points each, need a neighbourhood search. The cost is therefore linear rather than
quadratic in the number of points, even under heavy skew such as a third of them lying in one town.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    shiftleft,
    shiftright,
    struct,
    transform,
)

from roadrisk.functions.geodesy import SPHERE_RADIUS_KM, Vector, to_sphere_xyz_km
from roadrisk.functions.planar import is_valid_position
from roadrisk.operators.components import connected_components
from roadrisk.operators.neighbours import CELL_TO_RADIUS_RATIO, join_within_radius
from roadrisk.operators.proximity import DEFAULT_RADIUS_M, RoadIndex
from roadrisk.schemas import POSITION
from roadrisk.session import checkpoint, materialise
from roadrisk.skew import LookupTable

# At this radius or above, a cell's three grid indices can be packed into one bigint.
_MIN_RADIUS_KM = 0.02
_AXIS_BITS = 21


def event_hotspots(
    events: DataFrame, radius_km: float = 5.0, min_events: int = 25
) -> DataFrame:
    """Return each hotspot's lowest event id, counts of ``events`` and distinct ``points``, and mean event position.

    ``events`` must be deduplicated. An event is a core point if at least ``min_events`` events, including itself, lie
    within ``radius_km``. Events with an invalid position or at (0, 0), a geocoder placeholder, are ignored.
    """
    mean_lon, mean_lat = (
        F.sum(col(name) * col("events")) / F.sum("events") for name in POSITION
    )
    return (
        cluster_dense_points(events, radius_km, min_events)
        .groupBy("hotspot")
        .agg(
            F.min("first_event_id").alias("hotspot_id"),
            F.sum("events").alias("events"),
            count("*").alias("points"),
            mean_lon.alias("lon"),
            mean_lat.alias("lat"),
        )
        .drop("hotspot")
    )


def roads_near_hotspots(
    points: DataFrame, roads: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Join each hotspot to every road within ``radius_m``, given ``points`` from :func:`cluster_dense_points`.

    ``distance_m`` is measured to the hotspot's closest point, and ``events`` counts its events within the radius.
    """
    points = checkpoint(points)
    hotspot_ids = LookupTable(
        points.groupBy("hotspot").agg(F.min("first_event_id").alias("hotspot_id"))
    )
    labelled_points = hotspot_ids.join(points, ["hotspot"]).select(
        "hotspot_id", *POSITION, "events"
    )
    return (
        RoadIndex(roads, radius_m)
        .distances(labelled_points)
        .groupBy("hotspot_id", "road_id")
        .agg(F.min("distance_m").alias("distance_m"), F.sum("events").alias("events"))
    )


def cluster_dense_points(
    events: DataFrame, radius_km: float = 5.0, min_events: int = 25
) -> DataFrame:
    """Return the DBSCAN core points with their ``events`` count, ``first_event_id`` and ``hotspot`` cluster label."""
    if radius_km < _MIN_RADIUS_KM:
        raise ValueError(f"radius_km must be at least {_MIN_RADIUS_KM}")
    chord_km = 2 * SPHERE_RADIUS_KM * math.sin(radius_km / (2 * SPHERE_RADIUS_KM))
    cell_size = chord_km / math.sqrt(3) * (1 - 1e-9)
    cell_key = reduce(
        lambda acc, index: shiftleft(acc, _AXIS_BITS) + index, _grid_indices(cell_size)
    )
    points = checkpoint(
        events.filter(
            is_valid_position() & ((col("longitude") != 0) | (col("latitude") != 0))
        )
        .groupBy(*POSITION)
        .agg(count("*").alias("events"), F.min("event_id").alias("first_event_id"))
        .withColumns(to_sphere_xyz_km(*POSITION).columns("_at"))
        .withColumn("cube", cell_key)
    )
    dense_cells = LookupTable(
        points.groupBy("cube").count().filter(col("count") >= min_events).select("cube")
    )
    sparse_points = dense_cells.join(points, ["cube"], "left_anti")
    neighbour_counts = (
        _pairs_within_radius(sparse_points, points, chord_km)
        .groupBy("origin")
        .agg(F.sum("events").alias("around"))
    )
    core_points = sparse_core_points = checkpoint(
        neighbour_counts.filter(col("around") >= min_events).select("origin.*")
    )

    edges = []
    if dense_cells.count:
        dense_cell_points = checkpoint(dense_cells.join(points, ["cube"], "left_semi"))
        core_points = core_points.unionByName(dense_cell_points)
        edges.append(_link_dense_cells(dense_cell_points, cell_size, chord_km))
    edges.append(
        _pairs_within_radius(sparse_core_points, core_points, chord_km)
        .select("origin.cube", "cube")
        .toDF("src", "dst")
    )
    labels = LookupTable(
        connected_components(reduce(DataFrame.unionByName, edges)).withColumnRenamed(
            "node", "cube"
        )
    )
    return labels.join(core_points, ["cube"], "left").select(
        *POSITION,
        "events",
        "first_event_id",
        coalesce("component", "cube").alias("hotspot"),
    )


def _grid_indices(cell_size: float) -> list[Column]:
    return [floor(col(f"_at_{axis}") / cell_size) for axis in "xyz"]


def _pairs_within_radius(
    origins: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Join each row of ``points`` to every row of ``origins`` within ``radius``, nested in the ``origin`` struct."""
    centred = origins.withColumns(Vector.named("_at").columns("_centre"))
    spheres = centred.withColumns(
        {"origin": struct(*origins.columns), "_reach": lit(radius)}
    ).drop(*origins.columns)
    return join_within_radius(points, spheres, CELL_TO_RADIUS_RATIO * radius)


def _link_dense_cells(points: DataFrame, cell_size: float, radius: float) -> DataFrame:
    """Return an edge for each pair of dense cells whose closest points are within ``radius`` of each other.

    A pair is accepted if its sample points are within the radius, and pruned if its bounding boxes are not. The boxes
    of unresolved pairs are subdivided and checked again until every pair is resolved.
    """
    cells = checkpoint(
        _cell_bounding_boxes(points, cell_size).select("cube", "box", "box.sample.*")
    )
    # A sample is within the radius of every point in its cell, so samples of linked cells are at most 3 radii apart.
    pairs = (
        _pairs_within_radius(cells, cells, 3 * radius)
        .filter(col("origin.cube") < col("cube"))
        .select(
            col("origin.cube").alias("src"),
            col("cube").alias("dst"),
            col("origin.box").alias("a"),
            col("box").alias("b"),
        )
    )
    sample_offset = Vector(
        *(col(f"a.sample._at_{axis}") - col(f"b.sample._at_{axis}") for axis in "xyz")
    )
    bbox_gap = Vector(*(_axis_gap(axis) for axis in "xyz"))
    edges = []
    while True:
        pairs = materialise(pairs.filter(bbox_gap.length() <= radius))
        new_edges = (
            pairs.filter(sample_offset.length() <= radius)
            .select("src", "dst")
            .distinct()
        )
        edges.append(new_edges)
        pairs = pairs.join(new_edges, ["src", "dst"], "left_anti")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, edges)
        unresolved_cells = LookupTable(
            pairs.select(explode(array("src", "dst")).alias("cube")).distinct()
        )
        points = materialise(unresolved_cells.join(points, ["cube"], "left_semi"))
        cell_size /= 2
        parent = transform("box.steps", lambda index: shiftright(index, 1)).alias(
            "parent"
        )
        child_boxes = _cell_bounding_boxes(points, cell_size).select(parent, "box")
        for box_col in ("a", "b"):
            subdivided = pairs.join(
                child_boxes, col(f"{box_col}.steps") == col("parent")
            )
            pairs = subdivided.withColumn(box_col, col("box")).drop("parent", "box")


def _cell_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return a ``box`` struct per non-empty cell, with its grid indices, a sample point and its points' bounds."""
    bounds = [
        agg_func(f"_at_{axis}").alias(f"{prefix}_{axis}")
        for axis in "xyz"
        for prefix, agg_func in (("low", F.min), ("high", F.max))
    ]
    sample = F.min(struct("_at_x", "_at_y", "_at_z")).alias("sample")
    indexed_points = points.withColumn("steps", array(*_grid_indices(cell_size)))
    return indexed_points.groupBy("cube", "steps").agg(
        struct("steps", sample, *bounds).alias("box")
    )


def _axis_gap(axis: str) -> Column:
    a_low, a_high, b_low, b_high = (
        col(f"{box}.{bound}_{axis}") for box in "ab" for bound in ("low", "high")
    )
    return greatest(a_low - b_high, b_low - a_high, lit(0.0))
