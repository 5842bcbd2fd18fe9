"""Clip road geometries to Web Mercator map tiles.

At zoom ``z`` the world is ``2 ** z`` tiles wide. ``tile_x`` increases eastward from the antimeridian and ``tile_y``
southward from the top. Only a tile's west and north boundaries are inclusive.

A *segment* is the part of one edge inside one tile. Segments far outnumber roads and are expensive to shuffle, so they
never become Spark rows: each task clips and merges them as arrays, in batches of complete roads.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asinh,
    collect_list,
    count,
    radians,
    signum,
    struct,
    tan,
    transform,
)

from roadrisk.functions.planar import is_line
from roadrisk.schemas import LINE
from roadrisk.session import repartition_small_input
from roadrisk.skew import get_shuffle_partitions

ZOOM_LEVELS = range(5, 13)
TILE_KEY = ["zoom", "tile_x", "tile_y"]

_ROAD_COLUMNS = ["road_id", "highway"]
_SEGMENTS_PER_BATCH = 1 << 15

_Arrays = dict[str, np.ndarray]


def clip_roads_to_tiles(
    roads: DataFrame, zooms: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Return the clipped ``pieces`` and their ``line_length`` for each road and tile with a positive-length overlap.

    Coordinates and lengths are in tile widths, with the origin at the tile's north-west corner. Edges are straight in
    the projection. Geometry beyond the top or bottom of the map is dropped, as are edges with a missing coordinate.

    The result is range-partitioned by each road's minimum longitude.
    """
    if not zooms or not all(1 <= zoom <= 30 for zoom in zooms):
        raise ValueError("zooms must be from 1 to 30")
    zoom_levels = sorted(set(zooms))

    def clip_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = _extract_edges(batch["lines"])
            for zoom in zoom_levels:
                for edge_batch in _batch_edges(edges, zoom):
                    yield _merge_segments(
                        _split_edges_by_tile(edge_batch, zoom),
                        zoom,
                        batch.select(_ROAD_COLUMNS),
                    )

    lines = repartition_small_input(
        roads.select(*_ROAD_COLUMNS, "geom").filter(is_line()), "road_id"
    )
    by_road = lines.groupBy(*_ROAD_COLUMNS).agg(
        collect_list(transform("geom", _project_point)).alias("lines"),
        F.min(array_min("geom.x")).alias("west"),
    )
    # Set the partition count explicitly so Spark does not coalesce by input size, which clipping multiplies.
    partitioned = by_road.repartitionByRange(
        get_shuffle_partitions(roads.sparkSession), "west", "road_id"
    ).drop("west")
    output_types = dict.fromkeys(TILE_KEY, "int") | dict(
        by_road.select(*_ROAD_COLUMNS).dtypes
    )
    output_types |= {"pieces": f"array<{LINE}>", "line_length": "double"}
    return partitioned.mapInArrow(
        clip_partition, ", ".join(map(" ".join, output_types.items()))
    )


def tile_index(clipped: DataFrame) -> DataFrame:
    """Count ``roads`` and sum ``line_length`` per tile in the output of :func:`clip_roads_to_tiles`."""
    return clipped.groupBy(*TILE_KEY).agg(
        count("*").alias("roads"), F.sum("line_length").alias("line_length")
    )


def _project_point(point: Column) -> Column:
    """Project a point to Web Mercator, in world widths east and south of the map's centre."""
    mercator_y = (
        asinh(tan(radians(F.abs(point["y"])))) * -signum(point["y"]) / (2 * math.pi)
    )
    return struct((point["x"] / 360).alias("x"), mercator_y.alias("y"))


def _take_rows(arrays: _Arrays, indexer: np.ndarray | slice) -> _Arrays:
    return {name: values[indexer] for name, values in arrays.items()}


def _extract_edges(roads: pa.ListArray) -> _Arrays:
    """Extract the edges of non-zero length, with endpoints ``a`` and ``b``, ordered by road."""
    lines = roads.flatten()
    x, y = (axis.to_numpy(zero_copy_only=False) for axis in lines.flatten().flatten())
    sizes = pc.list_value_length(lines).to_numpy()
    line = np.repeat(np.arange(len(lines)), sizes)
    finite = np.isfinite(x) & np.isfinite(y)
    start = np.flatnonzero(
        (line[:-1] == line[1:])
        & finite[:-1]
        & finite[1:]
        & ((x[:-1] != x[1:]) | (y[:-1] != y[1:]))
    )
    # Clip each edge from its lexicographically smaller endpoint so rounding does not depend on line direction.
    flipped = np.where(
        x[start] == x[start + 1], y[start] > y[start + 1], x[start] > x[start + 1]
    )
    a, b = start + flipped, start + ~flipped
    road = np.repeat(np.arange(len(roads)), pc.list_value_length(roads).to_numpy())[
        line[start]
    ]
    edge_idx = start - (sizes.cumsum() - sizes)[line[start]]
    return {
        "road": road,
        "number": edge_idx,
        "turned": flipped,
        "a_x": x[a],
        "a_y": y[a],
        "b_x": x[b],
        "b_y": y[b],
    }


def _batch_edges(edges: _Arrays, zoom: int) -> Iterator[_Arrays]:
    """Batch complete roads into about ``_SEGMENTS_PER_BATCH`` segments each, exceeding that by at most one road."""
    extents = sum(
        np.abs(edges[f"b_{axis}"] - edges[f"a_{axis}"]).clip(max=1) for axis in "xy"
    )
    overflow_idx = (
        np.flatnonzero(
            np.diff(np.cumsum(1 + extents * 2**zoom).astype(int) // _SEGMENTS_PER_BATCH)
        )
        + 1
    )
    splits = np.searchsorted(edges["road"], edges["road"][overflow_idx], side="right")
    return (
        _take_rows(edges, slice(*bounds))
        for bounds in pairwise(sorted({0, *splits, len(extents)}))
    )


def _split_edges_by_tile(edges: _Arrays, zoom: int) -> _Arrays:
    """Split edges into segments with ``first`` and ``last`` points, sorted by road, tile and position in the line."""
    half_width = 2 ** (zoom - 1)
    num_edges = len(edges["road"])
    scaled = {
        name: edges[name] * 2 * half_width for name in ("a_x", "a_y", "b_x", "b_y")
    }
    unclipped = edges | scaled | {"from": np.zeros(num_edges), "to": np.ones(num_edges)}
    clipped = _clip_along_axis(
        _clip_along_axis(unclipped, "x", half_width), "y", half_width
    )

    segments = {name: clipped[name] for name in ("road", "tile_x", "tile_y", "number")}
    fractions = np.where(
        clipped["turned"],
        [clipped["to"], clipped["from"]],
        [clipped["from"], clipped["to"]],
    )
    for endpoint, fraction in zip(("first", "last"), fractions):
        for axis in "xy":
            position = (
                clipped[f"a_{axis}"] * (1 - fraction) + clipped[f"b_{axis}"] * fraction
            )
            segments[f"{endpoint}_{axis}"] = position - (
                clipped[f"tile_{axis}"] - half_width
            )
    length = (clipped["to"] - clipped["from"]) * np.hypot(
        *(clipped[f"b_{axis}"] - clipped[f"a_{axis}"] for axis in "xy")
    )
    order = pc.sort_indices(
        pa.record_batch(segments), [(name, "ascending") for name in segments]
    )
    return _take_rows(segments | {"length": length}, order.to_numpy().astype(int))


def _clip_along_axis(edges: _Arrays, axis: str, half_width: int) -> _Arrays:
    """Split each edge's parametric interval [``from``, ``to``] at the tile boundaries along one axis."""
    a, b = edges[f"a_{axis}"], edges[f"b_{axis}"]
    endpoints = [a + edges[bound] * (b - a) for bound in ("from", "to")]
    first_tile = np.floor(
        np.maximum(np.minimum(*endpoints) - 1e-6, np.minimum(a, b))
    ).clip(min=-half_width)
    last_tile = np.floor(
        np.minimum(np.maximum(*endpoints) + 1e-6, np.maximum(a, b))
    ).clip(max=half_width - 1)
    tile_counts = np.where(
        first_tile <= last_tile, last_tile - first_tile + 1, 0
    ).astype(int)
    edge_idx = np.repeat(np.arange(len(tile_counts)), tile_counts)
    grid_line = (
        np.arange(len(edge_idx))
        + (first_tile - tile_counts.cumsum() + tile_counts)[edge_idx]
    )
    # An edge parallel to the boundaries never crosses them; its crossings are NaN, which fmax and fmin ignore.
    origin = a[edge_idx]
    span = np.where(a != b, b - a, np.nan)[edge_idx]
    crossings = [(grid_line + side - origin) / span for side in (0, 1)]
    clipped = {
        "from": np.fmax(edges["from"][edge_idx], np.minimum(*crossings)),
        "to": np.fmin(edges["to"][edge_idx], np.maximum(*crossings)),
        f"tile_{axis}": (grid_line + half_width).astype(np.int32),
    }
    non_empty = clipped["from"] < clipped["to"]
    return _take_rows(edges, edge_idx[non_empty]) | _take_rows(clipped, non_empty)


def _merge_segments(
    segments: _Arrays, zoom: int, roads: pa.RecordBatch
) -> pa.RecordBatch:
    """Merge consecutive segments that connect end to start into lines, returning one row per road and tile."""
    road = segments["road"]
    tile_x = segments["tile_x"]
    tile_y = segments["tile_y"]
    is_row_start = np.diff([road, tile_x, tile_y], prepend=-1).any(axis=0)
    endpoints = [(segments[f"first_{axis}"], segments[f"last_{axis}"]) for axis in "xy"]
    is_line_start = is_row_start | np.any(
        [first != np.roll(last, 1) for first, last in endpoints], axis=0
    )
    vertex_mask = np.column_stack([is_line_start, np.ones_like(is_line_start)])
    points = pa.StructArray.from_arrays(
        [np.column_stack(pair)[vertex_mask] for pair in endpoints], ["x", "y"]
    )
    lines = _to_list_array(
        points, np.flatnonzero(is_line_start) + np.arange(is_line_start.sum())
    )
    pieces = _to_list_array(lines, np.flatnonzero(is_row_start[is_line_start]))

    offsets = np.flatnonzero(is_row_start)
    tile_key = np.full(len(offsets), zoom, np.int32), tile_x[offsets], tile_y[offsets]
    columns = [
        *tile_key,
        *roads.take(road[offsets]).columns,
        pieces,
        np.add.reduceat(segments["length"], offsets),
    ]
    return pa.record_batch(
        columns, [*TILE_KEY, *_ROAD_COLUMNS, "pieces", "line_length"]
    )


def _to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[offsets, len(values)], pa.int32()), values
    )
