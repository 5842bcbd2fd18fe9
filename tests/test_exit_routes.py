import math
import random

import pytest

from roadrisk.operators.shortest_paths import least_cost_paths
from roadrisk.plans import risk, routes
from tests import brute_force
from tests.frames import make_df, to_coordinate_pairs, read_stored_rows, collect_tuples

LINKS_SCHEMA = (
    "link bigint, src string, dst string, cost double, lon double, lat double"
)


def assert_shortest_paths(actual, links, targets):
    """Assert that costs match Bellman-Ford and each path reaches a target without cycles.

    ``actual`` maps nodes to (cost, next link), and ``links`` maps undirected link IDs to (src, dst, cost).
    """
    costs, changed = dict.fromkeys(targets, 0.0), True
    while changed:
        changed = False
        for src, dst, cost in links.values():
            for u, v in ((src, dst), (dst, src)):
                if costs.get(u, math.inf) + cost < costs.get(v, math.inf):
                    costs[v], changed = costs[u] + cost, True
    assert {node: cost for node, (cost, _) in actual.items()} == pytest.approx(costs)
    for start in actual:
        node, path_cost, visited = start, 0, {start}
        while actual[node][1] is not None:
            src, dst, cost = links[actual[node][1]]
            (node,), path_cost = {src, dst} - {node}, path_cost + cost
            assert node not in visited
            visited.add(node)
        assert node in targets and path_cost == pytest.approx(costs[start])


def test_shortest_paths_across_spatial_partitions_with_zero_cost_links(spark):
    rng = random.Random(1)
    edges = [
        ((x, y), end)
        for x in range(14)
        for y in range(14)
        for end in ((x + 1, y), (x, y + 1))
        if rng.random() < 0.8
    ]
    edges += [((50, 50), (50, 51)), ((0, 0), (0, 0)), edges[0]]
    rows = [
        (link_id, str(src), str(dst), rng.choice([0, 1, 1, 5 * rng.random()]), *src)
        for link_id, (src, dst) in enumerate(edges)
    ]
    targets = ["(1, 1)", "(3, 12)", "alone"]
    paths = least_cost_paths(
        make_df(spark, LINKS_SCHEMA, rows),
        make_df(spark, "node string", zip(targets)),
        patch_links=90,
    )
    actual = {
        node: rest for node, *rest in collect_tuples(paths, "node", "cost", "next_link")
    }
    assert_shortest_paths(actual, {row[0]: row[1:4] for row in rows}, targets)


def test_exit_routes_match_brute_force(spark, land_dir):
    rates = dict(
        collect_tuples(risk.area_event_rates(spark, land_dir), "admin2", "pred_rate")
    )
    areas = [
        (rates.get(area["admin2_name"]), to_coordinate_pairs(area["geom"]))
        for area in read_stored_rows(land_dir, "admin_areas")
    ]
    areas = [
        (rate, geom, [point for polygon in geom for point in polygon[0]])
        for rate, geom in areas
        if rate and geom
    ]
    areas = [
        (rate, geom, [tuple(map(bound, zip(*points))) for bound in (min, max)])
        for rate, geom, points in areas
    ]

    def get_max_rate(line, predicate):
        return max(
            (
                rate
                for rate, geom, bbox in areas
                if brute_force.bounding_boxes_intersect(bbox, line) and predicate(geom)
            ),
            default=0,
        )

    links = {}
    for road in read_stored_rows(land_dir, "road_segments"):
        if len(line := to_coordinate_pairs(road["geom"]) or []) > 1:
            rate = get_max_rate(line, lambda geom: brute_force.meets(geom, line))
            links[road["road_id"]] = (
                line[0],
                line[-1],
                brute_force.length_m(line) / 1000 * (1 + rate),
            )
    junctions = {end for link in links.values() for end in link[:2]}
    safe_junctions = {
        point
        for point in junctions
        if 0 < get_max_rate([point], lambda geom: brute_force.contains(geom, point)) < 1
    }

    actual = collect_tuples(routes.safest_exit_routes(spark, land_dir))
    assert sorted(row[:2] for row in actual) == sorted(junctions)
    assert all(road is None for _, _, cost, road in actual if cost is None)
    assert_shortest_paths(
        {row[:2]: row[2:] for row in actual if row[2] is not None},
        links,
        safe_junctions,
    )
