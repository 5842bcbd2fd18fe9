"""Spatial joins between events and nearby roads, using point-to-line distance on the spheroid.

Events are reported by place, so many share a position. Distances are computed once per distinct position and joined
back to event rows only when needed. Events without a valid position never match a road.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    xxhash64,
)

from roadrisk.functions.columns import null_to_nan
from roadrisk.functions.geodesy import (
    EQUATOR_RADIUS_M,
    Vector,
    arc_m,
    chord_to_edge_m,
    to_ecef_m,
    project_to_spheroid_m,
)
from roadrisk.functions.planar import line_edges, is_valid_position
from roadrisk.functions.text import parse_fatalities
from roadrisk.operators.events import get_current_events
from roadrisk.operators.neighbours import (
    CELL_TO_RADIUS_RATIO,
    with_cell_key,
    explode_to_cells,
    is_within_radius,
)
from roadrisk.operators.sheets import sum_measures
from roadrisk.schemas import POSITION
from roadrisk.session import checkpoint
from roadrisk.skew import LookupTable

DEFAULT_RADIUS_M = 5_000.0
ROAD_KEY = ("road_id",)

# Long edges are split into segments. The target length is the search radius, with this as a lower bound.
_MIN_PIECE_LENGTH_M = 500.0
# Only an edge with near-antipodal endpoints, which has no unique shortest path, passes closer to the Earth's centre.
_LOWEST_CHORD_M = 20_000.0
_RADIUS_SAFETY_FACTOR = 1.005


class RoadIndex:
    """Reusable spatial index of road lines for searches within ``radius_m``.

    Lines with the same values in the ``by`` columns are treated as one road. Each run of short edges shares one
    bounding sphere, so join size scales with road length rather than vertex count.
    """

    def __init__(
        self,
        roads: DataFrame,
        radius_m: float = DEFAULT_RADIUS_M,
        by: Sequence[str] = ROAD_KEY,
    ):
        segment_m = max(radius_m, _MIN_PIECE_LENGTH_M)
        # A sphere covers its edges plus the search radius, and those edges are replicated to every cell it overlaps.
        self._radius_m = radius_m
        self._by = by
        self._cube_m = CELL_TO_RADIUS_RATIO * (segment_m + radius_m)
        lines = roads.select(*by, xxhash64("geom").alias("_line"), "geom")
        spheres = _merge_bounding_spheres(
            _build_bounding_spheres(lines, [*by, "_line"], radius_m, segment_m),
            [*by, "_line"],
            segment_m,
        )
        self._balls = LookupTable(explode_to_cells(spheres.drop("_line"), self._cube_m))

    def distances(self, points: DataFrame) -> DataFrame:
        """Join ``points``, which must be distinct positions, to every road within the radius and add ``distance_m``."""
        point, start, end, normal = map(
            Vector.named, ("_at", "_start", "_end", "_normal")
        )
        return (
            self._balls.join(
                self._located(points),
                ["_cube"],
                "inner",
                is_within_radius(),
                costly=True,
            )
            .select(*points.columns, *self._by, *point, inline("_edges"))
            .withColumns(start.cross(end - start).columns("_normal"))
            .groupBy(*points.columns, *self._by)
            .agg(
                arc_m(F.min(chord_to_edge_m(point, start, end, normal))).alias(
                    "distance_m"
                )
            )
            .filter(col("distance_m") <= self._radius_m)
        )

    def narrow(self, events: DataFrame) -> DataFrame:
        """Filter out events far from every road if the index is small enough to broadcast; otherwise keep them all."""
        if not self._balls.is_small:
            return events
        return self._balls.join(self._located(events), ["_cube"], "left_semi").select(
            *events.columns
        )

    def _located(self, df: DataFrame) -> DataFrame:
        return with_cell_key(
            df.filter(is_valid_position()).withColumns(
                to_ecef_m(*POSITION).columns("_at")
            ),
            self._cube_m,
        )


def _ensure_road_index(
    roads: DataFrame | RoadIndex, radius_m: float, by: Sequence[str] = ROAD_KEY
) -> RoadIndex:
    """Build an index from a DataFrame, or reuse an existing index, in which case its own radius and keys apply."""
    return roads if isinstance(roads, RoadIndex) else RoadIndex(roads, radius_m, by)


def _merge_bounding_spheres(
    spheres: DataFrame, line_keys: Sequence[str], cell_size_m: float
) -> DataFrame:
    """Merge a line's spheres centred in the same grid cell into one bounding sphere, collecting their ``_edges``."""
    centre = Vector.named("_centre")
    low, high = (Vector(*map(agg_func, centre)) for agg_func in (F.min, F.max))
    centre_cols = (
        coord.alias(name)
        for name, coord in ((low + high) * 0.5).columns("_centre").items()
    )
    sphere_radius = null_to_nan((high - low).length() / 2 + F.max("_reach")).alias(
        "_reach"
    )
    edges = collect_list(struct(*Vector.named("_start"), *Vector.named("_end"))).alias(
        "_edges"
    )
    cell_key = xxhash64(*(floor(coord / cell_size_m) for coord in centre)).alias("_run")
    return (
        spheres.groupBy(*line_keys, cell_key)
        .agg(*centre_cols, sphere_radius, edges)
        .drop("_run")
    )


def _build_bounding_spheres(
    roads: DataFrame, by: Sequence[str], radius_m: float, segment_m: float
) -> DataFrame:
    """Build spheres along each edge that together cover every point within ``radius_m`` of it.

    The chord between the edge's endpoints is split into equal segments, whose midpoints are projected to the spheroid.
    """
    start = Vector.named("_start")
    end = Vector.named("_end")
    # The closer the chord passes to the Earth's centre, the more the projection stretches a segment.
    min_geocentric_m = greatest((start + end).length() / 2, lit(_LOWEST_CHORD_M))
    max_arc_m = null_to_nan(
        (end - start).length() * EQUATOR_RADIUS_M / min_geocentric_m
    )
    midpoint = start + (end - start) * ((col("_piece") - 0.5) / col("_pieces"))
    endpoint_cols = to_ecef_m("start.x", "start.y").columns("_start") | to_ecef_m(
        "end.x", "end.y"
    ).columns("_end")
    sphere_radius = null_to_nan(
        (col("_longest_m") / col("_pieces") / 2 + radius_m) * _RADIUS_SAFETY_FACTOR
    )
    return (
        roads.select(*by, inline(line_edges("geom")))
        .withColumns(endpoint_cols)
        .withColumn("_longest_m", max_arc_m)
        .withColumn("_pieces", floor(col("_longest_m") / segment_m) + 1)
        .withColumn("_piece", explode(sequence(lit(1), "_pieces")))
        .withColumns(midpoint.columns("_middle"))
        .withColumns(project_to_spheroid_m(Vector.named("_middle")).columns("_centre"))
        .select(
            *by, *start, *end, *Vector.named("_centre"), sphere_radius.alias("_reach")
        )
    )


def events_near_roads(
    events: DataFrame,
    roads: DataFrame | RoadIndex,
    radius_m: float = DEFAULT_RADIUS_M,
    by: Sequence[str] = ROAD_KEY,
) -> DataFrame:
    """Join each event row to every road within ``radius_m`` and add ``distance_m``."""
    distances = _ensure_road_index(roads, radius_m, by).distances(
        events.select(*POSITION).distinct()
    )
    return LookupTable(distances).join(events, POSITION)


def nearest_road(
    events: DataFrame, roads: DataFrame | RoadIndex, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Left-join each event row to its nearest road within ``radius_m``, breaking ties by lowest ``road_id``."""
    distances = _ensure_road_index(roads, radius_m).distances(
        events.select(*POSITION).distinct()
    )
    nearest = distances.groupBy(*POSITION).agg(
        F.min(struct("distance_m", "road_id")).alias("_road")
    )
    return LookupTable(
        nearest.select(*POSITION, "_road.road_id", "_road.distance_m")
    ).join(events, POSITION, "left")


def road_event_counts(
    events: DataFrame, roads: DataFrame | RoadIndex, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Count the event rows near each road, omitting roads with none."""
    point_counts = events.groupBy(*POSITION).agg(count("*").alias("events"))
    return (
        _ensure_road_index(roads, radius_m)
        .distances(point_counts)
        .groupBy("road_id")
        .agg(F.sum("events").alias("events"))
    )


def road_monthly_exposure(
    events: DataFrame, roads: DataFrame | RoadIndex, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Aggregate nearby current events and their fatalities by road and month, omitting months with no events."""
    point_totals = (
        get_current_events(events, "fatalities")
        .groupBy(*POSITION, "month_start")
        .agg(
            count("*").alias("events"),
            F.sum(parse_fatalities("fatalities")).alias("fatalities"),
        )
    )
    nearby_totals = events_near_roads(checkpoint(point_totals), roads, radius_m)
    return nearby_totals.groupBy("road_id", "month_start").agg(*sum_measures())
