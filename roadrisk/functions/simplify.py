"""Line simplification that does not introduce self-intersections.

Douglas-Peucker (1973) has a data-dependent recursion depth, which built-in functions cannot express, so it runs as
an Arrow UDF. All lines in a batch are flattened into one vertex array and processed one recursion level at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from roadrisk.functions.columns import ColumnOrName
from roadrisk.schemas import LINE

MAP_TOLERANCE_DEGREES = 0.0005

_MIN_RING_VERTICES = 4
_APART, _TOUCHING, _CROSSING = 0, 1, 2


def simplify_line(
    line: ColumnOrName, tolerance: float = MAP_TOLERANCE_DEGREES
) -> Column:
    """Drop the vertices that lie within ``tolerance`` planar degrees of the edge replacing them.

    Endpoints are preserved, a closed line keeps at least four vertices, and a line that did not cross or touch itself
    remains simple. Null lines and lines with fewer than three vertices are returned unchanged.
    """

    @arrow_udf(LINE)
    def simplify_batch(lines: pa.Array) -> pa.Array:
        vertices = lines.flatten()
        points = np.column_stack(
            [vertices.field(axis).to_numpy(zero_copy_only=False) for axis in "xy"]
        )
        sizes = pc.list_value_length(lines).fill_null(0).to_numpy()
        keep_mask = simplification_mask(points, sizes, tolerance)
        offsets = np.r_[0, keep_mask.cumsum()][np.r_[0, sizes.cumsum()]]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            vertices.filter(keep_mask),
            mask=lines.is_null(),
        )

    return simplify_batch(line)


def simplification_mask(
    points: np.ndarray, sizes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the vertices to keep, for lines of the given sizes concatenated in ``points``."""
    sizes = sizes[sizes > 0]
    line_ids = np.repeat(np.arange(len(sizes)), sizes)
    last = sizes.cumsum() - 1
    first = last - sizes + 1
    is_closed = (points[first] == points[last]).all(axis=1) & (
        sizes >= _MIN_RING_VERTICES
    )
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    _split_spans(points, keep_mask, first, last, tolerance)

    needs_check = np.bincount(line_ids[keep_mask], minlength=len(sizes)) < sizes
    while needs_check.any():
        start, end, severity = _find_self_intersections(
            points, line_ids, keep_mask & needs_check[line_ids]
        )
        intersecting_mask = np.isin(line_ids, line_ids[start[severity > _APART]])
        original_start, _, original_severity = _find_self_intersections(
            points, line_ids, intersecting_mask
        )
        allowed_severity = np.zeros(len(sizes), dtype=int)
        np.maximum.at(allowed_severity, line_ids[original_start], original_severity)
        is_collapsed = is_closed & (
            np.bincount(line_ids[keep_mask], minlength=len(sizes)) < _MIN_RING_VERTICES
        )
        needs_split = (
            (severity > allowed_severity[line_ids[start]])
            | is_collapsed[line_ids[start]]
        ) & (end - start > 1)
        _split_spans(
            points,
            keep_mask,
            start[needs_split],
            end[needs_split],
            tolerance,
            force=True,
        )
        needs_check = (
            np.bincount(line_ids[start[needs_split]], minlength=len(sizes)) > 0
        )
    return keep_mask


def _split_spans(
    points: np.ndarray,
    keep_mask: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    tolerance: float,
    force: bool = False,
) -> None:
    """Repeatedly split each span at its farthest vertex while that distance exceeds ``tolerance``.

    Updates ``keep_mask`` in place. Ties go to the first vertex, and ``force`` makes the first split unconditional.
    """
    while (has_interior := end - start > 1).any():
        start = start[has_interior]
        end = end[has_interior]
        counts = end - start - 1
        offsets = counts.cumsum() - counts
        span_ids = np.repeat(np.arange(len(start)), counts)
        interior_idx = np.arange(len(span_ids)) + (start + 1 - offsets)[span_ids]
        distance = _distance_to_edge(
            points[interior_idx], points[start[span_ids]], points[end[span_ids]]
        )
        max_distance = np.maximum.reduceat(distance, offsets)
        farthest = np.minimum.reduceat(
            np.where(distance < max_distance[span_ids], len(points), interior_idx),
            offsets,
        )
        split = force | (max_distance > tolerance)
        keep_mask[farthest[split]] = True
        start = np.r_[start[split], farthest[split]]
        end = np.r_[farthest[split], end[split]]
        force = False


def _distance_to_edge(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    direction, offset = end - start, point - start
    squared_length = (direction * direction).sum(axis=1)
    fraction = (offset * direction).sum(axis=1) / np.where(
        squared_length > 0, squared_length, 1
    )
    return np.hypot(*(offset - fraction.clip(0, 1)[:, None] * direction).T)


def _find_self_intersections(
    points: np.ndarray, line_ids: np.ndarray, vertex_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, end index and intersection severity of each edge between consecutive selected vertices.

    Severity is the maximum over the other edges of the same line: ``_APART`` < ``_TOUCHING`` < ``_CROSSING``.
    """
    vertices = np.flatnonzero(vertex_mask)
    same_line = line_ids[vertices[:-1]] == line_ids[vertices[1:]]
    start = vertices[:-1][same_line]
    end = vertices[1:][same_line]
    a = points[start]
    b = points[end]
    edge_line_ids = line_ids[start]
    bbox_min = np.minimum(a, b)
    bbox_max = np.maximum(a, b)

    # Skip zero-length edges when numbering, so that edges on either side of a duplicate vertex remain adjacent.
    has_length = (a != b).any(axis=1)
    edge_number = has_length.cumsum()
    edge_count = np.bincount(edge_line_ids, weights=has_length)
    sweep_order = np.lexsort((bbox_min[:, 0], edge_line_ids))
    sweep_order = sweep_order[has_length[sweep_order]]

    # Sweep from west to east, comparing each edge with subsequent edges only while their x ranges overlap.
    severity = np.zeros(len(start), dtype=int)
    active = np.arange(len(sweep_order))
    for offset in range(1, len(sweep_order)):
        active = active[active + offset < len(sweep_order)]
        i = sweep_order[active]
        j = sweep_order[active + offset]
        overlapping = (edge_line_ids[i] == edge_line_ids[j]) & (
            bbox_min[j, 0] <= bbox_max[i, 0]
        )
        if not overlapping.any():
            break
        active, i, j = (
            active[overlapping],
            np.minimum(i, j)[overlapping],
            np.maximum(i, j)[overlapping],
        )
        edge_gap = edge_number[j] - edge_number[i]
        is_adjacent = (edge_gap == 1) | (
            (edge_gap == edge_count[edge_line_ids[i]] - 1) & (a[i] == b[j]).all(axis=1)
        )
        is_candidate = (
            ~is_adjacent
            & (bbox_min[i, 1] <= bbox_max[j, 1])
            & (bbox_min[j, 1] <= bbox_max[i, 1])
        )
        i, j = i[is_candidate], j[is_candidate]
        orientation = np.maximum(
            _orientation_product(a[i], b[i], a[j], b[j]),
            _orientation_product(a[j], b[j], a[i], b[i]),
        )
        pair_severity = np.select(
            [orientation < 0, orientation == 0], [_CROSSING, _TOUCHING], _APART
        )
        np.maximum.at(severity, np.r_[i, j], np.r_[pair_severity, pair_severity])
    return start, end, severity


def _orientation_product(
    start: np.ndarray, end: np.ndarray, p1: np.ndarray, p2: np.ndarray
) -> np.ndarray:
    """Return -1 if two points lie on opposite sides of the line through an edge, 1 if on the same side, else 0."""
    (dx, dy), (x1, y1), (x2, y2) = (end - start).T, (p1 - start).T, (p2 - start).T
    return np.sign(dx * y1 - dy * x1) * np.sign(dx * y2 - dy * x2)
