"""Brute-force reference implementations of geometry and routing that share no code or algorithms with the library.

Points are ``(lon, lat)`` tuples, lines and rings are lists of points, and a shape is a list of lists of rings.
"""

import math
from fractions import Fraction
from itertools import pairwise

A, F = 6378137.0, 1 / 298.257223563
B = A * (1 - F)


def haversine_km(p, q):
    dlat = math.radians(q[1] - p[1])
    dlon = math.radians(q[0] - p[0])
    h = (
        math.sin(dlat / 2) ** 2
        + math.cos(math.radians(p[1]))
        * math.cos(math.radians(q[1]))
        * math.sin(dlon / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(h))


def vincenty_m(p, q):
    """Return the geodesic distance in metres using Vincenty's inverse formula (1975)."""
    u1, u2 = (math.atan((1 - F) * math.tan(math.radians(lat))) for lat in (p[1], q[1]))
    sin1 = math.sin(u1)
    cos1 = math.cos(u1)
    sin2 = math.sin(u2)
    cos2 = math.cos(u2)
    lam = dlon = math.radians((q[0] - p[0] + 180) % 360 - 180)
    for _ in range(8):
        sin_sigma = math.hypot(
            cos2 * math.sin(lam), cos1 * sin2 - sin1 * cos2 * math.cos(lam)
        )
        if sin_sigma == 0:
            return 0.0
        cos_sigma = sin1 * sin2 + cos1 * cos2 * math.cos(lam)
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cos1 * cos2 * math.sin(lam) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sigma_m = (
            cos_sigma - 2 * sin1 * sin2 / cos_sq_alpha if cos_sq_alpha else 0.0
        )
        c = F / 16 * cos_sq_alpha * (4 + F * (4 - 3 * cos_sq_alpha))
        lam = dlon + (1 - c) * F * sin_alpha * (
            sigma
            + c * sin_sigma * (cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1))
        )
    u_sq = cos_sq_alpha * (A**2 - B**2) / B**2
    scale = 1 + u_sq / 16384 * (4096 + u_sq * (u_sq * (320 - 175 * u_sq) - 768))
    k = u_sq / 1024 * (256 + u_sq * (u_sq * (74 - 47 * u_sq) - 128))
    second_order = cos_sigma * (2 * cos_2sigma_m**2 - 1) - k / 6 * cos_2sigma_m * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sigma_m**2 - 3)
    return B * scale * (sigma - k * sin_sigma * (cos_2sigma_m + k / 4 * second_order))


def length_m(line):
    return sum(vincenty_m(p, q) for p, q in pairwise(line))


def midpoint(line):
    remaining = sum(math.dist(p, q) for p, q in pairwise(line)) / 2
    for p, q in pairwise(line):
        edge_length = math.dist(p, q)
        if 0 < remaining <= edge_length:
            return (
                p[0] + (q[0] - p[0]) * remaining / edge_length,
                p[1] + (q[1] - p[1]) * remaining / edge_length,
            )
        remaining -= edge_length
    return line[0]


def _interpolate_great_circle(p, q, fraction):
    """Interpolate a point on the great-circle arc between two positions."""
    x = y = z = 0.0
    for (lon, lat), weight in ((p, 1 - fraction), (q, fraction)):
        lon, lat = math.radians(lon), math.radians(lat)
        x += weight * math.cos(lat) * math.cos(lon)
        y += weight * math.cos(lat) * math.sin(lon)
        z += weight * math.sin(lat)
    return math.degrees(math.atan2(y, x)), math.degrees(math.atan2(z, math.hypot(x, y)))


def distance_to_line_m(point, line, max_distance_m=math.inf):
    """Return the minimum distance by searching along each edge, or infinity if it clearly exceeds ``max_distance_m``."""
    approx_distances = [1000 * haversine_km(point, vertex) for vertex in line]
    min_distance = math.inf
    upper_bound = min(max_distance_m, min(approx_distances) * 1.007)
    for (p, q), (dist_p, dist_q) in zip(pairwise(line), pairwise(approx_distances)):
        if (dist_p + dist_q - 1000 * haversine_km(p, q)) / 2 * 0.993 > upper_bound:
            continue
        low, high = 0.0, 1.0
        for _ in range(24):
            mid, delta = (low + high) / 2, (high - low) / 50
            is_closer_to_p = vincenty_m(
                point, _interpolate_great_circle(p, q, mid - delta)
            ) < vincenty_m(point, _interpolate_great_circle(p, q, mid + delta))
            low, high = (low, mid + delta) if is_closer_to_p else (mid - delta, high)
        min_distance = min(
            min_distance,
            vincenty_m(point, _interpolate_great_circle(p, q, (low + high) / 2)),
        )
    return min_distance


def side(p, q, r):
    """Return the exact orientation of p, q, r: 1 if counterclockwise, -1 if clockwise and 0 if collinear."""
    px, py, qx, qy, rx, ry = map(Fraction, (*p, *q, *r))
    cross_product = (qx - px) * (ry - py) - (qy - py) * (rx - px)
    return (cross_product > 0) - (cross_product < 0)


def bounding_boxes_intersect(points_a, points_b):
    return all(
        min(p[axis] for p in points_a) <= max(p[axis] for p in points_b)
        and min(p[axis] for p in points_b) <= max(p[axis] for p in points_a)
        for axis in (0, 1)
    )


def edges_meet(p, q, r, s):
    return (
        bounding_boxes_intersect((p, q), (r, s))
        and side(p, q, r) * side(p, q, s) <= 0
        and side(r, s, p) * side(r, s, q) <= 0
    )


def edges_cross(p, q, r, s):
    return (
        bounding_boxes_intersect((p, q), (r, s))
        and side(p, q, r) * side(p, q, s) < 0
        and side(r, s, p) * side(r, s, q) < 0
    )


def _boundary_edges(shape):
    return [
        edge for polygon in shape or [] for ring in polygon for edge in pairwise(ring)
    ]


def contains(shape, point):
    edges = _boundary_edges(shape)
    crossings = sum(
        (p[1] > point[1]) != (q[1] > point[1])
        and (side(p, q, point) > 0) == (q[1] > p[1])
        for p, q in edges
    )
    return crossings % 2 == 1 and not any(
        edges_meet(p, q, point, point) for p, q in edges
    )


def meets(shape, line):
    edges = _boundary_edges(shape)
    if (
        not edges
        or len(line or []) < 2
        or not bounding_boxes_intersect([p for p, _ in edges], line)
    ):
        return False
    bbox = [
        tuple(bound(p[axis] for p in line) for axis in (0, 1)) for bound in (min, max)
    ]
    candidates = [edge for edge in edges if bounding_boxes_intersect(edge, bbox)]
    return any(
        edges_meet(*edge, *segment) for edge in candidates for segment in pairwise(line)
    ) or contains(shape, line[0])


def distance_to_edge(point, p, q):
    dx, dy = q[0] - p[0], q[1] - p[1]
    fraction = (
        min(
            1,
            max(
                0,
                ((point[0] - p[0]) * dx + (point[1] - p[1]) * dy) / (dx * dx + dy * dy),
            ),
        )
        if p != q
        else 0
    )
    return math.dist(point, (p[0] + fraction * dx, p[1] + fraction * dy))


def douglas_peucker(line, tolerance):
    distances = [distance_to_edge(point, line[0], line[-1]) for point in line[1:-1]]
    if not distances or max(distances) <= tolerance:
        return [line[0], line[-1]]
    split = distances.index(max(distances)) + 1
    return douglas_peucker(line[: split + 1], tolerance)[:-1] + douglas_peucker(
        line[split:], tolerance
    )


def self_intersects(line, predicate=edges_meet):
    edges = [(p, q) for p, q in pairwise(line) if p != q]
    return any(
        predicate(*edges[i], *edges[j])
        for i in range(len(edges))
        for j in range(i + 2, len(edges))
        if (i, j) != (0, len(edges) - 1) or line[0] != line[-1]
    )


def connected_components(nodes, edges):
    """Return the connected components as sets of nodes, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    components = []
    while neighbours:
        component, stack = set(), [next(iter(neighbours))]
        while stack:
            component.add(node := stack.pop())
            stack += neighbours.pop(node, [])
        components.append(component)
    return components


def leg_cost(a, b, weight=1):
    """Return the risk-weighted distance between two ``(id, lon, lat, risk)`` stops."""
    return haversine_km(a[1:3], b[1:3]) * (1 + weight * (a[3] + b[3]) / 2)


def leg_units(a, b, weight=1):
    return int(leg_cost(a, b, weight) * 1000)


def greedy_route(stops, weight=1, start=0, price=leg_cost):
    unvisited = sorted(stops)
    path = [unvisited.pop(start % len(unvisited))]
    while unvisited:
        path.append(min(unvisited, key=lambda stop: price(path[-1], stop, weight)))
        unvisited.remove(path[-1])
    return path


def tour_units(tour):
    return sum(leg_units(a, b) for a, b in pairwise([*tour, tour[0]]))


def has_two_opt_improvement(tour):
    legs = [(a, b, leg_units(a, b)) for a, b in pairwise([*tour, tour[0]])]
    return any(
        leg_units(a, c) + leg_units(b, d) < cost_ab + cost_cd
        for i, (a, b, cost_ab) in enumerate(legs)
        for c, d, cost_cd in legs[:i]
    )
