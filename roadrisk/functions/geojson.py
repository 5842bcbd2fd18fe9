"""Serialise geometry columns to GeoJSON (RFC 7946). Coordinates round-trip without loss of precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    struct,
    to_json,
    transform,
)

from roadrisk.functions.columns import ColumnOrName, as_column


def _position(point: Column) -> Column:
    return array(point["x"], point["y"])


def _positions(line: Column) -> Column:
    return transform(line, _position)


def _geometry(geometry_type: str, coordinates: Column) -> Column:
    return struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))


def point(geom: ColumnOrName) -> Column:
    return _geometry("Point", _position(as_column(geom)))


def line_string(geom: ColumnOrName) -> Column:
    return _geometry("LineString", _positions(as_column(geom)))


def multi_polygon(geom: ColumnOrName) -> Column:
    return _geometry(
        "MultiPolygon", transform(geom, lambda polygon: transform(polygon, _positions))
    )


def feature(geometry: Column, *properties: ColumnOrName) -> Column:
    """Serialise a geometry from this module and the given property columns as a single-line GeoJSON Feature."""
    feature_struct = struct(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        struct(*properties).alias("properties"),
    )
    return to_json(feature_struct, {"ignoreNullFields": "false"})


def feature_collection(features: ColumnOrName) -> Column:
    """Combine an array of :func:`feature` strings into a single-line GeoJSON FeatureCollection, skipping nulls."""
    return concat(
        lit('{"type":"FeatureCollection","features":['),
        array_join(features, ","),
        lit("]}"),
    )
