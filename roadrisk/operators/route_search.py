"""Sequential route planning algorithms that run within a single task on a bounded number of stops.

Stops are indexed in id order, so the lowest index corresponds to the lowest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from roadrisk.functions.geodesy import SPHERE_RADIUS_KM

UNITS_PER_KM = 1000

# Sums of quantised costs up to this limit are exact in a double. Above it, rounding could cause an infinite loop.
_MAX_UNITS = 2.0**50
_MAX_MATRIX_STOPS = 128
_NEIGHBOURHOOD_SHARE = 16
_PAIRS_PER_BLOCK = 32_768
_TOLERANCE_KM = 1e-6


@dataclass(frozen=True)
class Stops:
    """Stop coordinates and risks, with cost functions for the legs between stops."""

    lon: np.ndarray
    lat: np.ndarray
    risk: np.ndarray
    risk_weight: float
    whole_units: bool

    def km(self, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        lat_term = np.sin(np.radians(self.lat[b] - self.lat[a]) / 2) ** 2
        lon_term = np.sin(np.radians(self.lon[b] - self.lon[a]) / 2) ** 2
        haversine = (
            lat_term
            + np.cos(np.radians(self.lat[a]))
            * np.cos(np.radians(self.lat[b]))
            * lon_term
        )
        return 2 * SPHERE_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(0, 1)))

    def mean_risk(self, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        return (self.risk[a] + self.risk[b]) / 2

    def cost(self, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        return self.km(a, b) * (1 + self.risk_weight * self.mean_risk(a, b))

    def price(self, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        """Return the cost used by the search, quantised to integer units if ``whole_units`` is set."""
        cost = self.cost(a, b)
        if not self.whole_units:
            return cost
        if cost.max(initial=0) * UNITS_PER_KM > _MAX_UNITS:
            raise ValueError(
                "A risk or its weight is too large for a tour to be priced exactly"
            )
        return np.floor(cost * UNITS_PER_KM)


def tie_tolerance_km(whole_units: bool) -> float:
    """Return the cost difference below which two legs may tie after quantisation."""
    return 1 / UNITS_PER_KM if whole_units else 0.0


def greedy_order(stops: Stops, start: int) -> np.ndarray:
    """Order all stops from ``start`` by repeatedly taking the cheapest unvisited one, breaking ties by lowest index."""
    return np.concatenate(
        [
            [start],
            *_greedy_segments(
                stops, start, np.delete(np.arange(len(stops.lon)), start)
            ),
        ]
    )


def _greedy_segments(
    stops: Stops, current: int, unvisited: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield segments of the greedy path through ``unvisited``, processing large inputs one neighbourhood at a time."""
    while len(unvisited) > _MAX_MATRIX_STOPS:
        km = stops.km(current, unvisited)
        by_distance = np.argsort(
            np.maximum(km, tie_tolerance_km(stops.whole_units)), kind="stable"
        )
        size = max(len(unvisited) // _NEIGHBOURHOOD_SHARE, _MAX_MATRIX_STOPS - 1)
        candidates = np.union1d(
            by_distance[:size], stops.price(current, unvisited).argmin()
        )
        path = []
        for segment in greedy_prefix_segments(
            stops, current, unvisited[candidates], km[by_distance[size:]].min()
        ):
            path.append(segment)
            yield segment
        current = path[-1][-1]
        unvisited = np.delete(
            unvisited, np.searchsorted(unvisited, np.concatenate(path))
        )

    cost_matrix = stops.price(np.append(unvisited, current)[:, None], unvisited)
    order, index = [], -1
    for _ in unvisited:
        index = cost_matrix[index].argmin()
        cost_matrix[:, index] = np.inf
        order.append(index)
    if order:
        yield unvisited[order]


def greedy_prefix_segments(
    stops: Stops, centre: int, candidates: np.ndarray, radius_km: float
) -> Iterator[np.ndarray]:
    """Yield greedy path segments from ``centre`` through ``candidates`` until an excluded stop could change a step.

    ``candidates`` contains the cheapest stop from the centre and its nearest neighbours, with distance ties broken by
    index. All other stops are at least ``radius_km`` from the centre, and a leg costs at least its length, which gives
    a lower bound on their cost.
    """
    current = centre
    for segment in _greedy_segments(stops, centre, candidates):
        origins = np.append(current, segment[:-1])
        km_from_centre = stops.km(centre, origins)
        lower_bound = (radius_km - km_from_centre - _TOLERANCE_KM) * (
            1 + stops.risk_weight * stops.risk[origins] / 2
        )
        is_confirmed = (
            (origins == centre)
            | (
                stops.cost(origins, segment) + tie_tolerance_km(stops.whole_units)
                < lower_bound
            )
            | ((km_from_centre == 0) & (stops.price(origins, segment) == 0))
        )
        prefix_length = len(segment) if is_confirmed.all() else is_confirmed.argmin()
        if prefix_length:
            yield segment[:prefix_length]
        if prefix_length < len(segment):
            return
        current = segment[-1]


def improve_tour(stops: Stops, tour: np.ndarray, closed: bool = True) -> np.ndarray:
    """Reverse tour segments until no reversal lowers the cost (2-opt; Croes, 1958), keeping the first stop fixed.

    Pass ``closed=False`` for a subpath of a longer tour, which keeps the last stop fixed too.
    """
    lon = np.radians(stops.lon)
    lat = np.radians(stops.lat)
    points = SPHERE_RADIUS_KM * np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    all_legs = np.arange(len(tour) if closed else len(tour) - 1)
    legs = all_legs
    # After a swap, rescan only the adjacent legs. The tour has converged once a full scan finds no improvement.
    while len(
        swaps := _find_improving_swaps(stops, points, tour, legs, all_legs)
    ) or len(legs) < len(all_legs):
        affected_stops = tour[np.concatenate([swaps, swaps + 1]) % len(tour)]
        tour = tour[apply_leg_swaps(len(tour), swaps)]
        search_locally = len(swaps) and len(tour) > _MAX_MATRIX_STOPS
        legs = (
            np.flatnonzero(np.isin(tour[all_legs], affected_stops))
            if search_locally
            else all_legs
        )
    return tour


def _find_improving_swaps(
    stops: Stops,
    points: np.ndarray,
    tour: np.ndarray,
    legs: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Find the best improving 2-opt swap among ``candidates`` for each of ``legs``, sorted by descending gain.

    A swap improves the tour only if one of the new legs is cheaper than the old leg at the same stop, so a leg's own
    cost bounds the search radius around each of its endpoints.
    """
    successors = np.roll(tour, -1)
    costs = stops.price(tour, successors)
    gains = np.zeros(len(tour))
    partners = np.zeros(len(tour), dtype=int)
    for src, dst in ((tour, successors), (successors, tour)):
        radii = (
            costs / UNITS_PER_KM / (1 + stops.risk_weight * stops.risk[src] / 2)
            + _TOLERANCE_KM
        )
        for leg, other in _pairs_within_radius(
            points[:, src], radii, legs[costs[legs] > 0], candidates
        ):
            gain = (
                costs[leg]
                + costs[other]
                - stops.price(src[leg], src[other])
                - stops.price(dst[leg], dst[other])
            )
            np.maximum.at(gains, leg, gain)
            is_best = gain == gains[leg]
            partners[leg[is_best]] = other[is_best]
    improvable_legs = np.argsort(-gains, kind="stable")[: np.count_nonzero(gains)]
    return np.column_stack([improvable_legs, partners[improvable_legs]])


def _pairs_within_radius(
    points: np.ndarray,
    search_radii: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, candidate) pairs within each query's radius, using recursive spatial partitioning."""
    if not len(queries):
        return
    centres = points[:, queries]
    radii = search_radii[queries]
    for axis, query_coords in zip(points, centres):
        coords = axis[candidates]
        candidates = candidates[
            (coords >= (query_coords - radii).min())
            & (coords <= (query_coords + radii).max())
        ]
    if len(queries) > 1 and len(queries) * len(candidates) > _PAIRS_PER_BLOCK:
        # Treat the radius as a fourth axis so that a few long legs do not widen the search for many short ones.
        axes = np.vstack([centres, 2 * radii])
        split_axis = axes[np.ptp(axes, axis=1).argmax()]
        is_lower = split_axis < (split_axis.min() + split_axis.max()) / 2
        for half in (
            (queries[is_lower], queries[~is_lower])
            if is_lower.any()
            else np.array_split(queries, 2)
        ):
            yield from _pairs_within_radius(points, search_radii, half, candidates)
    else:
        dist_sq = sum(
            (query_coords[:, None] - axis[candidates]) ** 2
            for axis, query_coords in zip(points, centres)
        )
        rows, columns = np.nonzero(
            (dist_sq <= radii[:, None] ** 2) & (queries[:, None] != candidates)
        )
        yield queries[rows], candidates[columns]


def apply_leg_swaps(size: int, swaps: np.ndarray) -> np.ndarray:
    """Apply a 2-opt swap to each pair of legs in a closed tour and return the resulting permutation of positions.

    Leg ``i`` connects position ``i`` to the next. A pair is skipped if an earlier swap removed one of its legs or
    reversed only one of them.
    """
    order = np.arange(size)
    positions = np.arange(size)
    for i, j in swaps.tolist():
        starts = (positions[i], positions[j])
        ends = (positions[(i + 1) % size], positions[(j + 1) % size])
        for sources, targets in ((starts, ends), (ends, starts)):
            if all(
                (target - source) % size == 1
                for source, target in zip(sources, targets)
            ):
                segment = slice(min(sources) + 1, max(sources) + 1)
                order[segment] = order[segment][::-1]
                positions[order[segment]] = np.arange(segment.start, segment.stop)
    return order
