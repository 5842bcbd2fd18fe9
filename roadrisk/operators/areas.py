"""Exact spatial joins of points and lines to district boundaries, in planar degrees.

Spark has no spatial index, so boundaries are split along a grid and the joins are equi-joins on the grid cell. An area
has one row for each cell that it intersects, holding only the edges that pass through that cell. A detailed boundary is
therefore never replicated in full, and a point in an interior cell is located without testing any edge.

The point-in-polygon test uses the even-odd rule with an eastward ray, although most of the edges on that ray lie in
other cells. Because rings are closed, all edges entirely east of the point's grid column can be replaced by the edges
that *exit* the column eastward: each of these flips the parity if its east endpoint lies above the point. Combined
with its own crossing of the ray, such an edge always flips the parity if it passes above the cell, and never if it
passes below. A cell therefore needs only one parity bit for all the edges that it does not store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    struct,
    try_divide,
    try_element_at,
    when,
)

from roadrisk.functions.planar import Edge, line_edges, is_valid_position, make_point
from roadrisk.functions.text import normalise_country_code, parse_fatalities, folded
from roadrisk.operators.events import get_current_events, get_latest_versions
from roadrisk.operators.roads import with_measures
from roadrisk.operators.sheets import sum_measures
from roadrisk.schemas import POSITION
from roadrisk.session import repartition_small_input
from roadrisk.skew import LookupTable

# About 7 km, which suits districts tens of kilometres across. The cell size does not affect the results.
CELL_DEGREES = 1 / 16
AREA_NAMES = ("admin2_name", "admin1_name")

# Tolerance in degrees for assigning edges to cells, so that floating-point error never drops an edge.
_EPSILON = 1e-9


class AreaIndex:
    """Grid index of district boundaries, built once and reused across spatial joins.

    ``areas`` has a unique ``area_id``, a multipolygon ``geom``, and the ``attributes`` to include in join results.
    """

    def __init__(
        self,
        areas: DataFrame,
        attributes: Sequence[str] = AREA_NAMES,
        cell_degrees: float = CELL_DEGREES,
    ):
        self._columns = ["area_id", *attributes]
        self._cell_degrees = cell_degrees
        self._cells = LookupTable(
            self._cut_along_grid(areas.select(*self._columns, "geom"))
        )

    def locate(
        self,
        points: DataFrame,
        how: str = "left",
        position: Sequence[str] = POSITION,
        costly: bool = False,
    ) -> DataFrame:
        """Add the id and attributes of each area that strictly contains the row's point.

        A point on a border or in a hole is not contained, and overlapping areas duplicate the row. A left join keeps
        unmatched rows, with nulls. For ``costly`` see :meth:`roadrisk.skew.LookupTable.join`.
        """
        x, y = map(col, position)
        contains = _is_inside(x, y) & ~exists(
            "_edges", lambda edge: _edge_from_struct(edge).touches(x, y)
        )
        keyed = points.withColumn(
            "_cell", when(is_valid_position(x, y), self._cell_of(x, y))
        )
        return self._cells.join(keyed, ["_cell"], how, contains, costly).drop(
            "_cell", "_edges", "_flipped"
        )

    def met_by(self, roads: DataFrame) -> DataFrame:
        """Return one row per ``road_id`` and area that the road crosses, touches or lies within."""
        edges = roads.select(
            "road_id", posexplode(line_edges("geom")).alias("_number", "_edge")
        )
        segment = _edge_from_columns()
        # A line that intersects no border is entirely inside or outside, so testing its first vertex is enough.
        starts_in_cell = (col("_number") == 0) & (
            col("_cell") == self._cell_of(segment.x1, segment.y1)
        )
        keyed = (
            explode_edges_by_cell(edges, self._cell_degrees)
            .withColumn("_cell", _cell_key(col("_column"), col("_row")))
            .select(
                "road_id", "_cell", *Edge._fields, starts_in_cell.alias("_starts_here")
            )
        )
        starts_inside = col("_starts_here") & _is_inside(segment.x1, segment.y1)
        intersects_border = exists(
            "_edges", lambda edge: _edge_from_struct(edge).meets(segment)
        )
        matches = self._cells.join(
            keyed, ["_cell"], "inner", starts_inside | intersects_border
        )
        return matches.select("road_id", *self._columns).distinct()

    def _cut_along_grid(self, areas: DataFrame) -> DataFrame:
        ring = col("_ring")
        closed_ring = when(
            get(ring, 0) == try_element_at(ring, lit(-1)), ring
        ).otherwise(concat(ring, F.slice(ring, 1, 1)))
        # Full geometries are shuffled only once, here. The groupBy and window below reuse this partitioning.
        edges = (
            repartition_small_input(areas, "area_id")
            .select(*self._columns, explode(flatten("geom")).alias("_ring"))
            .select(*self._columns, closed_ring.alias("_ring"))
            .select(*self._columns, explode(line_edges(ring)).alias("_edge"))
        )
        edge, row = _edge_from_columns(), col("_row")
        exits_east = self._line_of(greatest(edge.x1, edge.x2)) > col("_column")
        east_end_y = when(
            exits_east, when(edge.x1 > edge.x2, edge.y1).otherwise(edge.y2)
        )
        border_cells = (
            explode_edges_by_cell(edges, self._cell_degrees)
            .groupBy(*self._columns, "_column", "_row")
            .agg(
                collect_list(
                    struct(*Edge._fields, east_end_y.alias("east_end_y"))
                ).alias("_edges"),
                count_if(exits_east & (row == col("_lowest_row"))).alias("_leaving"),
            )
        )
        north_to_south = Window.partitionBy("area_id", "_column").orderBy(row.desc())
        cells = border_cells.withColumns(
            {
                "_passed": F.sum("_leaving").over(north_to_south),
                "_next_row": lead(row).over(north_to_south),
            }
        )
        # Below an odd number of exiting edges, the cells down to the next border cell lie entirely inside the area.
        last_row = when(
            col("_passed") % 2 == 1, coalesce(col("_next_row") + 1, row)
        ).otherwise(row)
        is_border = col("_filled_row") == row
        return cells.withColumn("_filled_row", explode(sequence(last_row, row))).select(
            _cell_key(col("_column"), col("_filled_row")).alias("_cell"),
            *self._columns,
            when(is_border, col("_edges")).otherwise(array()).alias("_edges"),
            (~is_border | ((col("_passed") - col("_leaving")) % 2 == 1)).alias(
                "_flipped"
            ),
        )

    def _line_of(self, degrees: Column) -> Column:
        return floor(degrees / self._cell_degrees)

    def _cell_of(self, x: Column, y: Column) -> Column:
        return _cell_key(self._line_of(x), self._line_of(y))


def explode_edges_by_cell(edges: DataFrame, cell_degrees: float) -> DataFrame:
    """Flatten each ``_edge`` to coordinates and emit one row per cell (``_column``, ``_row``) it passes through."""
    flattened = edges.withColumns(Edge.of(col("_edge"))._asdict()).drop("_edge")
    edge = _edge_from_columns()
    column = col("_column")

    def grid_index(degrees: Column) -> Column:
        return floor(degrees / cell_degrees)

    def interpolate_y(x: Column, fraction_if_vertical: float) -> Column:
        fraction = coalesce(
            try_divide(x - edge.x1, edge.x2 - edge.x1), lit(fraction_if_vertical)
        )
        return edge.y1 + greatest(least(fraction, lit(1.0)), lit(0.0)) * (
            edge.y2 - edge.y1
        )

    west_y = interpolate_y(column * cell_degrees - _EPSILON, 0.0)
    east_y = interpolate_y((column + 1) * cell_degrees + _EPSILON, 1.0)
    return (
        flattened.withColumn(
            "_column", explode(sequence(grid_index(edge.x1), grid_index(edge.x2)))
        )
        .withColumns(
            {
                "_lowest_row": grid_index(least(west_y, east_y) - _EPSILON),
                "_highest_row": grid_index(greatest(west_y, east_y) + _EPSILON),
            }
        )
        .withColumn("_row", explode(sequence("_lowest_row", "_highest_row")))
    )


def _cell_key(column: Column, row: Column) -> Column:
    return shiftleft(column, 32) + row


def _edge_from_columns() -> Edge:
    return Edge(*map(col, Edge._fields))


def _edge_from_struct(edge: Column) -> Edge:
    return Edge(*(edge[name] for name in Edge._fields))


def _is_inside(x: Column, y: Column) -> Column:
    def update_parity(inside: Column, edge: Column) -> Column:
        return inside != (
            _edge_from_struct(edge).crosses_ray(x, y)
            != (edge["east_end_y"] > y).eqNullSafe(True)
        )

    return aggregate("_edges", "_flipped", update_parity)


def ensure_area_index(areas: DataFrame | AreaIndex) -> AreaIndex:
    """Build an index from a boundary DataFrame, or return an existing index so that operators can share it."""
    return areas if isinstance(areas, AreaIndex) else AreaIndex(areas)


def enrich_with_areas(df: DataFrame, areas: DataFrame | AreaIndex) -> DataFrame:
    """Add a point ``geom`` where it is missing, and the id and names of every area that contains the point."""
    point = make_point(
        "longitude", "latitude", "geom" if "geom" in df.columns else None
    )
    return ensure_area_index(areas).locate(
        df.withColumn("geom", point), position=("geom.x", "geom.y")
    )


def join_roads_to_areas(roads: DataFrame, areas: DataFrame | AreaIndex) -> DataFrame:
    """Left-join each road's measures to the areas it intersects. The length is the full, unclipped road length."""
    measures = with_measures(roads.select("road_id", "geom")).drop("geom")
    return measures.join(
        ensure_area_index(areas).met_by(roads), "road_id", "left"
    ).withColumnRenamed("admin2_name", "admin2")


def join_roads_to_regions(roads: DataFrame, areas: DataFrame | AreaIndex) -> DataFrame:
    """Return one row per ``road_id`` and named region that the road intersects."""
    road_areas = ensure_area_index(areas).met_by(roads)
    return (
        road_areas.filter(col("admin1_name").isNotNull())
        .select("road_id", "admin1_name")
        .distinct()
    )


def events_to_area_monthly(
    events: DataFrame, areas: DataFrame | AreaIndex
) -> DataFrame:
    """Aggregate current events and fatalities by area and month. Unmatched events count under a null ``area_id``."""
    location_totals = (
        get_current_events(events, "fatalities")
        .groupBy("longitude", "latitude", "month_start")
        .agg(
            count("*").alias("events"),
            F.sum(parse_fatalities("fatalities")).alias("fatalities"),
        )
    )
    located = ensure_area_index(areas).locate(location_totals, costly=True)
    return located.groupBy("area_id", "month_start", *AREA_NAMES).agg(*sum_measures())


def area_label_agreement(events: DataFrame, areas: DataFrame | AreaIndex) -> DataFrame:
    """Count events per country by whether their reported district matches an area that contains their point.

    The ``verdict`` is the first of these that applies: no_point, outside, unlabelled, agrees, differs.
    """
    report_key = ("iso", "longitude", "latitude", "label")
    reports = (
        get_latest_versions(events, "iso", "longitude", "latitude", "admin2")
        .withColumns({"iso": normalise_country_code("iso"), "label": folded("admin2")})
        .groupBy(*report_key)
        .agg(count("*").alias("events"))
    )
    verdict = (
        when(~is_valid_position().eqNullSafe(True), "no_point")
        .when(count("area_id") == 0, "outside")
        .when(col("label").isNull(), "unlabelled")
        .when(bool_or(folded("admin2_name") == col("label")), "agrees")
        .otherwise("differs")
    )
    classified = (
        ensure_area_index(areas)
        .locate(reports, costly=True)
        .groupBy(*report_key, "events")
        .agg(verdict.alias("verdict"))
    )
    return classified.groupBy("iso", "verdict").agg(F.sum("events").alias("events"))
