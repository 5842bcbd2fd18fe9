"""Geodesic distances. Functions ending in ``_m`` use the WGS84 spheroid; those ending in ``_km`` use a sphere."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    asin,
    atan,
    col,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    tan,
    transform,
    when,
)

from roadrisk.functions.columns import ColumnOrName, as_column, null_to_nan, bind_once
from roadrisk.functions.planar import Edge, line_edges, transform_edges

SPHERE_RADIUS_KM = 6371.0

# WGS84 spheroid parameters.
EQUATOR_RADIUS_M = 6_378_137.0
FLATTENING = 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)


@dataclass(frozen=True, eq=False)
class Vector:
    """A 3D vector of columns in Earth-centred Cartesian coordinates.

    These coordinates avoid special cases at the poles and the antimeridian, and distances need no trigonometry.
    """

    x: Column
    y: Column
    z: Column

    @classmethod
    def named(cls, prefix: str) -> Vector:
        """Build a vector that references the columns produced by :meth:`columns`."""
        return cls(*(col(f"{prefix}_{axis}") for axis in "xyz"))

    def columns(self, prefix: str) -> dict[str, Column]:
        """Return the components as ``<prefix>_x``, ``<prefix>_y`` and ``<prefix>_z``, for ``withColumns``."""
        return {
            f"{prefix}_{axis}": null_to_nan(component)
            for axis, component in zip("xyz", self)
        }

    def __iter__(self) -> Iterator[Column]:
        return iter((self.x, self.y, self.z))

    def __add__(self, other: Vector) -> Vector:
        return Vector(self.x + other.x, self.y + other.y, self.z + other.z)

    def __sub__(self, other: Vector) -> Vector:
        return Vector(self.x - other.x, self.y - other.y, self.z - other.z)

    def __mul__(self, factor: Column | float) -> Vector:
        return Vector(self.x * factor, self.y * factor, self.z * factor)

    def dot(self, other: Vector) -> Column:
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: Vector) -> Vector:
        return Vector(
            self.y * other.z - self.z * other.y,
            self.z * other.x - self.x * other.z,
            self.x * other.y - self.y * other.x,
        )

    def length(self) -> Column:
        return sqrt(_square(self.x) + _square(self.y) + _square(self.z))


def _square(value: Column) -> Column:
    return F.pow(value, 2.0)


def _clamp_to_one(value: Column) -> Column:
    """Cap ``value`` at 1. Unlike ``least``, this preserves nulls."""
    return when(value > 1, 1.0).otherwise(value)


def to_sphere_xyz_km(lon: ColumnOrName, lat: ColumnOrName) -> Vector:
    """Convert longitude and latitude to Earth-centred Cartesian coordinates on the sphere, in kilometres."""
    lon, lat = radians(lon), radians(lat)
    xy_radius = cos(lat) * SPHERE_RADIUS_KM
    return Vector(
        xy_radius * cos(lon), xy_radius * sin(lon), sin(lat) * SPHERE_RADIUS_KM
    )


def to_ecef_m(lon: ColumnOrName, lat: ColumnOrName) -> Vector:
    """Convert longitude and latitude on the spheroid to Earth-centred, Earth-fixed (ECEF) coordinates in metres."""
    lon, lat = radians(lon), radians(lat)
    normal_radius = EQUATOR_RADIUS_M / sqrt(
        1 - ECCENTRICITY_SQUARED * _square(sin(lat))
    )
    xy_radius = normal_radius * cos(lat)
    return Vector(
        xy_radius * cos(lon),
        xy_radius * sin(lon),
        normal_radius * (1 - ECCENTRICITY_SQUARED) * sin(lat),
    )


def project_to_spheroid_m(direction: Vector) -> Vector:
    """Project ``direction`` radially onto the surface of the spheroid."""
    scaled = Vector(direction.x, direction.y, direction.z / (1 - FLATTENING))
    return direction * (EQUATOR_RADIUS_M / scaled.length())


def arc_m(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle arc length, in metres."""
    diameter = 2000 * SPHERE_RADIUS_KM
    return asin(_clamp_to_one(chord_m / diameter)) * diameter


def haversine_km(
    lon1: ColumnOrName, lat1: ColumnOrName, lon2: ColumnOrName, lat2: ColumnOrName
) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    lon1, lat1, lon2, lat2 = map(as_column, (lon1, lat1, lon2, lat2))
    lat_term = _square(sin(radians(lat2 - lat1) / 2))
    lon_term = (
        cos(radians(lat1)) * cos(radians(lat2)) * _square(sin(radians(lon2 - lon1) / 2))
    )
    return asin(sqrt(_clamp_to_one(lat_term + lon_term))) * (2 * SPHERE_RADIUS_KM)


def line_length_m(line: ColumnOrName) -> Column:
    """Return the geodesic length of a line, or null if it has fewer than two vertices.

    Each edge is measured by Lambert's formula for long lines (1942), with its flattening correction kept under the
    square root. That makes it exact for short edges, and accurate to a millimetre at 100 km and 0.1 m at 1,000 km.
    """
    edges = bind_once(
        transform(line, _half_angles),
        lambda vertices: transform_edges(vertices, _haversines),
    )
    return aggregate(edges, lit(0.0), lambda acc, edge: acc + _edge_length_m(edge))


def _half_angles(vertex: Column) -> Column:
    """Return half of a vertex's longitude and half of its reduced latitude, in radians."""
    reduced_latitude = atan(tan(radians(vertex["y"])) * (1 - FLATTENING))
    return array(radians(vertex["x"]) / 2, reduced_latitude / 2)


def _haversines(start: Column, end: Column) -> Column:
    """Return the haversines of an edge's latitude sum, latitude difference and longitude difference."""
    return array(
        *(
            _square(sin(angle))
            for angle in (end[1] + start[1], end[1] - start[1], end[0] - start[0])
        )
    )


def _edge_length_m(haversines: Column) -> Column:
    hav_lat_sum, hav_dlat, hav_dlon = (haversines[index] for index in range(3))

    def compute_length(hav_arc: Column) -> Column:
        half_angle = asin(sqrt(hav_arc))
        half_sine = sqrt(hav_arc * (1 - hav_arc))
        correction = (half_angle - half_sine) * hav_lat_sum * (1 - hav_dlat) / (
            1 - hav_arc
        ) + (half_angle + half_sine) * (1 - hav_lat_sum) * hav_dlat / hav_arc
        corrected_half_angle = sqrt(
            half_angle * (half_angle - correction * (ECCENTRICITY_SQUARED / 2))
        )
        return when(
            hav_arc > 0, corrected_half_angle * (2 * EQUATOR_RADIUS_M)
        ).otherwise(0.0)

    # Clamp the haversine of the central angle just below 1, since the formula is undefined for antipodal points.
    return bind_once(
        least(hav_dlat + (1 - hav_lat_sum - hav_dlat) * hav_dlon, lit(1 - 1e-15)),
        compute_length,
    )


def chord_to_edge_m(
    point: Vector, start: Vector, end: Vector, normal: Vector
) -> Column:
    """Return the chord distance from ``point`` to the nearest point on the geodesic from ``start`` to ``end``.

    ``normal`` must be ``start.cross(end - start)``. It is passed in so that it can be precomputed as a column.
    """
    from_start, from_end = point - start, point - end
    projects_onto_edge = (start.cross(from_start).dot(normal) > 0) & (
        end.cross(from_end).dot(normal) < 0
    )
    plane_distance = F.abs(from_start.dot(normal)) / normal.length()
    # Correct for the Earth's curvature: the geodesic is slightly farther from the point than its plane is.
    cos_cross_track = sqrt(F.abs(1 - _square(plane_distance / EQUATOR_RADIUS_M)))
    cross_track_chord = plane_distance * sqrt(2 / (1 + cos_cross_track))
    return least(
        from_start.length(),
        from_end.length(),
        when(projects_onto_edge, cross_track_chord),
    )


def point_line_distance_m(point: ColumnOrName, line: ColumnOrName) -> Column:
    """Return the minimum distance from a point to a line, accurate to a few centimetres at 5 km."""
    point = as_column(point)
    point_ecef = to_ecef_m(point["x"], point["y"])

    def pack_coords(element: Column) -> Column:
        edge = Edge.of(element)
        start = to_ecef_m(edge.x1, edge.y1)
        end = to_ecef_m(edge.x2, edge.y2)
        return array(*point_ecef, *start, *end)

    def compute_chord(coords: Column) -> Column:
        query_point, start, end = (
            Vector(coords[i], coords[i + 1], coords[i + 2]) for i in (0, 3, 6)
        )
        return chord_to_edge_m(query_point, start, end, start.cross(end - start))

    return array_min(
        transform(
            transform(transform(line_edges(line), pack_coords), compute_chord), arc_m
        )
    )
