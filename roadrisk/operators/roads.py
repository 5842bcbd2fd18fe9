"""Filter, validate, measure and simplify road geometries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    get,
    lit,
    try_element_at,
    when,
)

from roadrisk.functions import geojson
from roadrisk.functions.columns import ColumnOrName, as_column
from roadrisk.functions.geodesy import line_length_m
from roadrisk.functions.planar import is_line, line_extent, line_midpoint
from roadrisk.functions.simplify import MAP_TOLERANCE_DEGREES, simplify_line
from roadrisk.operators.numbering import limit_per_group
from roadrisk.schemas import NULL_SHAPE, POLYLINE

PRIMARY_CLASSES = ("primary",)
WGS84_SRID = 4326


def filter_roads_by_class(
    roads: DataFrame, classes: Sequence[str] = PRIMARY_CLASSES
) -> DataFrame:
    """Filter to roads whose ``highway`` exactly matches one of ``classes``, regardless of geometry."""
    return roads.filter(col("highway").isin(list(classes)))


def filter_lines_by_class(
    roads: DataFrame,
    classes: Sequence[str] = PRIMARY_CLASSES,
    limit: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Filter to roads in ``classes`` that have at least two vertices.

    If ``limit`` is set, keep that many rows with the lowest ``road_id``, overall or per group of the ``by`` columns.
    """
    return limit_per_group(
        filter_roads_by_class(roads, classes).filter(is_line()), by, "road_id", limit
    )


def end_vertex(index: int) -> Column:
    """Return a road's first (1) or last (-1) vertex."""
    return try_element_at("geom", lit(index))


def junction_key(vertex: Column) -> Column:
    """Build a string join key from a vertex's exact coordinates. Adding zero normalises -0.0 to 0.0."""
    return concat_ws(" ", *((vertex[axis] + 0.0).cast("string") for axis in "xy"))


def road_counts_by_type(roads: DataFrame) -> DataFrame:
    """Count segments per road class, sorted by descending count."""
    return (
        roads.groupBy("highway")
        .agg(count("*").alias("cnt"))
        .orderBy(desc("cnt"), "highway")
    )


def to_linestrings(records: DataFrame) -> DataFrame:
    """Convert imported road records to linestrings and set their SRID to WGS84, without reprojecting.

    Anything other than a null shape or a single-part line with at least two vertices is flagged in ``problem``.
    """
    line = get("geom", 0)
    is_valid = (
        (col("shape_type") == POLYLINE) & (array_size("geom") == 1) & is_line(line)
    )
    shape_error = when(
        (col("shape_type") != NULL_SHAPE) & ~is_valid,
        "holds shapes that are not single lines",
    )
    return records.withColumns(
        {
            "srid": when(is_valid, WGS84_SRID),
            "geom": line,
            "problem": coalesce("problem", shape_error),
        }
    ).drop("shape_type")


def with_measures(roads: DataFrame) -> DataFrame:
    """Add each road's midpoint (``lon``, ``lat``) and ``length_m``. All are null for fewer than two vertices."""
    measures = {
        "lon": col("_middle.x"),
        "lat": col("_middle.y"),
        "length_m": line_length_m("geom"),
    }
    return (
        roads.withColumn("_middle", line_midpoint("geom"))
        .withColumns(measures)
        .drop("_middle")
    )


def with_measures_and_bounds(roads: DataFrame) -> DataFrame:
    """Add each road's midpoint, length and bounding box."""
    return with_measures(roads).withColumns(line_extent("geom"))


def per_metre(amount: ColumnOrName) -> Column:
    """Divide ``amount`` by ``length_m``, treating zero-length roads as one metre long."""
    return as_column(amount) / when(col("length_m") == 0, 1.0).otherwise(
        col("length_m")
    )


def simplify_roads(
    roads: DataFrame, tolerance: float = MAP_TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify road geometries for map rendering, recording the original vertex count in ``vertices_before``."""
    other_cols = (name for name in roads.columns if name != "geom")
    simplified = simplify_line("geom", tolerance).alias("geom")
    return roads.select(
        *other_cols, array_size("geom").alias("vertices_before"), simplified
    )


def road_features(lines: DataFrame) -> DataFrame:
    """Convert each line to a GeoJSON ``feature`` with its id and road class."""
    feature = geojson.feature(geojson.line_string("geom"), "road_id", "highway")
    return lines.select("road_id", "highway", feature.alias("feature"))
