"""Planar geometry functions on longitude/latitude coordinates, in degrees.

A point is ``struct<x, y>``, a line or ring is an array of points, a polygon is an array of rings with its shell
first, and an area's geometry is an array of polygons.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    exists,
    get,
    greatest,
    hypot,
    least,
    lit,
    signum,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from roadrisk.functions.columns import ColumnOrName, as_column, bind_once


class Edge(NamedTuple):
    """The coordinate columns of a line segment, with the predicates used by spatial joins."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, edge: Column) -> Edge:
        """Build an edge from an element of :func:`line_edges`."""
        start, end = edge["start"], edge["end"]
        return cls(start["x"], start["y"], end["x"], end["y"])

    def side(self, x: Column, y: Column) -> Column:
        """Return 1 if the point is left of the edge, -1 if it is right of it, and 0 if it is collinear."""
        return signum(
            (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)
        )

    def touches(self, x: Column, y: Column) -> Column:
        """Return whether the point lies on the edge, including its endpoints."""
        return self._boxes_meet(Edge(x, y, x, y)) & (self.side(x, y) == 0)

    def crosses_ray(self, x: Column, y: Column) -> Column:
        """Return whether the edge crosses a ray cast east from the point. A vertex on the ray counts as below it."""
        ends_above = self.y2 > y
        return ((self.y1 > y) != ends_above) & ((self.side(x, y) > 0) == ends_above)

    def meets(self, other: Edge) -> Column:
        """Return whether the two edges intersect in at least one point."""
        return self._boxes_meet(other) & self._separates(other) & other._separates(self)

    def _separates(self, other: Edge) -> Column:
        return self.side(other.x1, other.y1) * self.side(other.x2, other.y2) <= 0

    def _boxes_meet(self, other: Edge) -> Column:
        return _intervals_overlap(
            self.x1, self.x2, other.x1, other.x2
        ) & _intervals_overlap(self.y1, self.y2, other.y1, other.y2)


def _intervals_overlap(a1: Column, a2: Column, b1: Column, b2: Column) -> Column:
    return (least(a1, a2) <= greatest(b1, b2)) & (least(b1, b2) <= greatest(a1, a2))


def make_point(
    lon: ColumnOrName, lat: ColumnOrName, existing: ColumnOrName | None = None
) -> Column:
    """Build a point, or null if either coordinate is null. A non-null ``existing`` point takes precedence."""
    lon = as_column(lon).cast("double")
    lat = as_column(lat).cast("double")
    point = when(
        lon.isNotNull() & lat.isNotNull(), struct(lon.alias("x"), lat.alias("y"))
    )
    return point if existing is None else coalesce(existing, point)


def is_valid_position(
    lon: ColumnOrName = "longitude", lat: ColumnOrName = "latitude"
) -> Column:
    """Return true if both coordinates are non-null and in range."""
    return as_column(lon).between(-180, 180) & as_column(lat).between(-90, 90)


def is_line(line: ColumnOrName = "geom") -> Column:
    """Return true if the geometry has at least two vertices."""
    return array_size(line) >= 2


def line_edges(line: ColumnOrName) -> Column:
    """Return consecutive vertex pairs as ``array<struct<start, end>>``, or null for fewer than two vertices."""
    edge_count = array_size(line) - 1
    pairs = arrays_zip(
        F.slice(line, 1, edge_count).alias("start"),
        F.slice(line, 2, edge_count).alias("end"),
    )
    return when(is_line(line), pairs)


def transform_edges(
    line: ColumnOrName, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``func(start, end)`` for each edge of a line, or null for fewer than two vertices."""
    edge_count = array_size(line) - 1
    return when(
        is_line(line),
        zip_with(F.slice(line, 1, edge_count), F.slice(line, 2, edge_count), func),
    )


def line_midpoint(line: ColumnOrName) -> Column:
    """Return the point at half a line's planar length (not its centroid), or null for fewer than two vertices."""

    def advance(state: Column, length: Column) -> Column:
        """Advance to the next vertex, or stop and record the fraction along this edge if it contains the midpoint."""
        vertex_idx, remaining = state[0], state[1]
        final_state = array(vertex_idx, lit(0.0), remaining / length)
        next_state = array(vertex_idx + 1, remaining - length, lit(0.0))
        return (
            when(remaining <= 0, state)
            .when(remaining < length, final_state)
            .otherwise(next_state)
        )

    def locate_midpoint(edge_lengths: Column) -> Column:
        half_length = (
            aggregate(edge_lengths, lit(0.0), lambda acc, length: acc + length) / 2
        )
        return aggregate(edge_lengths, array(lit(0.0), half_length, lit(0.0)), advance)

    def interpolate_point(state: Column) -> Column:
        vertex_idx = state[0].cast("int")
        fraction = state[2]
        start = get(line, vertex_idx)
        end = get(line, vertex_idx + 1)
        return make_point(
            *(start[axis] + fraction * (end[axis] - start[axis]) for axis in "xy")
        )

    edge_lengths = transform_edges(
        line, lambda start, end: hypot(end["x"] - start["x"], end["y"] - start["y"])
    )
    return bind_once(bind_once(edge_lengths, locate_midpoint), interpolate_point)


def line_extent(line: ColumnOrName) -> dict[str, Column]:
    """Return a line's ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat``, all null for fewer than two vertices."""
    vertices = when(is_line(line), as_column(line))
    return {
        "min_lon": array_min(vertices["x"]),
        "min_lat": array_min(vertices["y"]),
        "max_lon": array_max(vertices["x"]),
        "max_lat": array_max(vertices["y"]),
    }


def ring_area(ring: Column) -> Column:
    """Return the signed area of a ring in square degrees. Clockwise rings have a negative area."""
    origin = get(ring, 0)
    x, y = origin["x"], origin["y"]

    def add_cross_product(acc: Column, element: Column) -> Column:
        edge = Edge.of(element)
        return acc + ((edge.x1 - x) * (edge.y2 - y) - (edge.x2 - x) * (edge.y1 - y))

    return aggregate(line_edges(ring), lit(0.0), add_cross_product) / 2


def assemble_polygons(rings: ColumnOrName) -> Column:
    """Group a flat list of rings into polygons, following the shapefile winding order convention.

    Every clockwise ring is a shell. Every counter-clockwise ring is a hole of the smallest shell that encloses it,
    regardless of its position in the list. The order of shells and holes is preserved.
    """
    rings_with_area = transform(
        rings,
        lambda ring, index: struct(
            ring_area(ring).alias("area"), index.alias("number"), ring.alias("ring")
        ),
    )

    def get_shells(parts: Column) -> Column:
        return F.filter(parts, lambda part: part["area"] < 0)

    def assign_holes_to_shells(parts: Column) -> Column:
        def find_parent_shell(hole: Column) -> Column:
            enclosing_shells = F.filter(
                get_shells(parts),
                lambda shell: (-shell["area"] >= hole["area"])
                & _contains_ring(shell["ring"], hole["ring"]),
            )
            # Shell areas are negative, so the maximum is the smallest shell.
            return when(hole["area"] > 0, array_max(enclosing_shells)["number"])

        return transform(
            parts, lambda part: part.withField("owner", find_parent_shell(part))
        )

    def build_polygons(parts: Column) -> Column:
        def get_holes(shell: Column) -> Column:
            return F.filter(parts, lambda part: part["owner"] == shell["number"])[
                "ring"
            ]

        return transform(
            get_shells(parts),
            lambda shell: concat(array(shell["ring"]), get_holes(shell)),
        )

    return bind_once(bind_once(rings_with_area, assign_holes_to_shells), build_polygons)


def _contains_ring(shell: Column, ring: Column) -> Column:
    """Return whether ``ring`` lies within ``shell``.

    Rings may touch but not cross, so it is enough to test one vertex that is not on the shell's boundary.
    """
    edges = line_edges(shell)

    def is_inside(vertex: Column) -> Column:
        x, y = vertex["x"], vertex["y"]
        crossings = size(F.filter(edges, lambda edge: Edge.of(edge).crosses_ray(x, y)))
        return when(
            ~exists(edges, lambda edge: Edge.of(edge).touches(x, y)), crossings % 2 == 1
        )

    first_result = aggregate(
        ring,
        lit(None).cast("boolean"),
        lambda acc, vertex: coalesce(acc, is_inside(vertex)),
    )
    return coalesce(first_result, lit(True))
