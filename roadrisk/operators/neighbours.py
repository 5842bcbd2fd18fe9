"""Grid-based distance join used for proximity searches, hotspots and long tours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, xxhash64

from roadrisk.functions.geodesy import Vector
from roadrisk.skew import salted_join

# With cells 4x the radius, each sphere is replicated to 3-4 cells and checks about 10 candidate points per match.
CELL_TO_RADIUS_RATIO = 4


def join_within_radius(
    points: DataFrame,
    spheres: DataFrame,
    cell_size: Column | float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each point (vector ``_at``) to the spheres (centre ``_centre``, radius ``_reach``) that contain it.

    Each point falls in one 3D grid cell of ``cell_size`` and each sphere is replicated to every cell it overlaps, so
    an equi-join on the cell key and any additional ``keys`` finds every pair exactly once.
    """
    join_inputs = with_cell_key(points, cell_size), explode_to_cells(spheres, cell_size)
    return salted_join(
        *join_inputs, ["_cube", *keys], condition=is_within_radius()
    ).drop("_cube")


def with_cell_key(points: DataFrame, cell_size: Column | float) -> DataFrame:
    return points.withColumn(
        "_cube", xxhash64(*(floor(coord / cell_size) for coord in Vector.named("_at")))
    )


def explode_to_cells(spheres: DataFrame, cell_size: Column | float) -> DataFrame:
    centre_coords = dict(
        zip(("_step_x", "_step_y", "_step_z"), Vector.named("_centre"))
    )
    radius = col("_reach")
    for index_col, coord in centre_coords.items():
        index_range = sequence(
            floor((coord - radius) / cell_size), floor((coord + radius) / cell_size)
        )
        spheres = spheres.withColumn(index_col, explode(index_range))
    return spheres.withColumn("_cube", xxhash64(*centre_coords)).drop(*centre_coords)


def is_within_radius() -> Column:
    return (Vector.named("_at") - Vector.named("_centre")).length() <= col("_reach")
