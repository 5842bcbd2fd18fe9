import json
import math
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from roadrisk.functions import geojson
from roadrisk.functions.geodesy import (
    haversine_km,
    line_length_m,
    point_line_distance_m,
)
from roadrisk.functions.planar import assemble_polygons, line_midpoint, make_point
from roadrisk.functions.simplify import simplification_mask, simplify_line
from roadrisk.plans import layers
from roadrisk.schemas import LINE, MULTILINE, MULTIPOLYGON, POINT
from tests import brute_force
from tests.frames import (
    assert_same_rows,
    make_df,
    to_coordinate_pairs,
    collect_dicts,
    read_stored_rows,
    collect_tuples,
)


def evaluate(spark, schema, rows, column):
    return [
        value
        for (value,) in collect_tuples(make_df(spark, schema, rows).select(column))
    ]


def evaluate_on_lines(spark, lines, function):
    return evaluate(
        spark, f"geom {LINE}", [(line,) for line in lines], function("geom")
    )


def square(low, high):
    """Return a square as a closed clockwise ring."""
    return [(low, low), (low, high), (high, high), (high, low), (low, low)]


def test_haversine_known_distances_and_edge_cases(spark):
    rows = [
        (0, 0, 0, 1),
        (5, 5, 5, 5),
        (179.5, 0, -179.5, 0),
        (0, 10, 180, -10),
        (None, 0, 0, 1),
    ]
    actual = evaluate(
        spark, "a double, b double, c double, d double", rows, haversine_km(*"abcd")
    )
    assert actual == pytest.approx([111.19, 0, 111.19, 6371 * math.pi, None], abs=0.005)


def test_make_point_fills_only_missing_points(spark):
    rows = [(1, 2, None), (1, 2, (7, 8)), (1, None, None)]
    actual = evaluate(
        spark, f"x double, y double, geom {POINT}", rows, make_point("x", "y", "geom")
    )
    assert to_coordinate_pairs(actual) == [(1, 2), (7, 8), None]


def test_length_of_known_and_degenerate_lines(spark):
    lines = [
        [(0, 0), (0, 1)],
        [(0, 0), (0, 0), (0, 1)],
        [(3, 3), (3, 3)],
        [(3, 3)],
        [],
        None,
    ]
    assert evaluate_on_lines(spark, lines, line_length_m) == pytest.approx(
        [110574.39, 110574.39, 0, None, None, None], abs=0.005
    )
    assert evaluate_on_lines(
        spark, [[(0, 0), (180, 0)], [(0, 90), (0, -90)]], line_length_m
    ) == pytest.approx([2.002e7] * 2, rel=0.01)


@pytest.mark.parametrize(
    "degrees, tolerance_m",
    [(0.0001, 1e-6), (0.02, 1e-6), (0.6, 1e-3), (6, 0.1), (50, 20)],
)
def test_length_matches_vincenty(spark, degrees, tolerance_m):
    rng = random.Random(1)
    starts = [
        (rng.uniform(-120, 120), rng.uniform(-89 + degrees, 89 - degrees))
        for _ in range(300)
    ]
    lines = [
        [
            (x, y),
            (x + rng.uniform(-degrees, degrees), y + rng.uniform(-degrees, degrees)),
        ]
        for x, y in starts
    ]
    assert evaluate_on_lines(spark, lines, line_length_m) == pytest.approx(
        list(map(brute_force.length_m, lines)), abs=tolerance_m
    )


def test_midpoint_is_halfway_along_the_line(spark):
    lines = [
        [(0, 0), (1, 0), (1, 3)],
        [(0, 0), (0, 0), (2, 0), (2, 0), (4, 0)],
        [(3, 4), (3, 4)],
        [(3, 4)],
        [],
        None,
    ]
    assert to_coordinate_pairs(evaluate_on_lines(spark, lines, line_midpoint)) == [
        (1, 1),
        (2, 0),
        (3, 4),
        None,
        None,
        None,
    ]


def test_distance_is_to_nearest_point_on_line(spark):
    cases = [
        ((30.01, 15.02), [(30, 15), (30.03, 15)]),
        ((29.98, 15.01), [(30, 15), (30, 15), (30.03, 15)]),
        ((30.01, 15.02), [(30, 15), (30, 15)]),
        ((180, 65.02), [(179.9, 65), (-179.9, 65)]),
        ((10.3, 70.03), [(10, 70), (11, 70)]),
        ((90, 89.99), [(0, 89.98), (180, 89.98)]),
    ]
    invalid_cases = [(None, [(0, 0), (1, 1)]), ((0, 0), [(1, 1)]), ((0, 0), None)]
    actual = evaluate(
        spark,
        f"at {POINT}, geom {LINE}",
        cases + invalid_cases,
        point_line_distance_m("at", "geom"),
    )
    assert actual == pytest.approx(
        [brute_force.distance_to_line_m(*case) for case in cases] + [None] * 3, abs=0.2
    )


def test_holes_are_assigned_to_smallest_enclosing_shell(spark):
    outer_shell = square(0, 10)
    inner_shell = square(3, 7)
    disjoint_shell = square(20, 21)
    outer_hole = square(2, 8)[::-1]
    inner_hole = square(4, 5)[::-1]
    orphan_hole = square(40, 41)[::-1]
    touching_hole = [(0, 0), (1, 0.5), (0.5, 1), (0, 0)]
    rows = [
        (
            [
                inner_hole,
                outer_shell,
                disjoint_shell,
                inner_shell,
                outer_hole,
                orphan_hole,
                touching_hole,
            ],
        ),
        ([outer_shell],),
        ([],),
        (None,),
    ]
    actual = to_coordinate_pairs(
        evaluate(spark, f"rings {MULTILINE}", rows, assemble_polygons("rings"))
    )
    assert actual == [
        [
            [outer_shell, outer_hole, touching_hole],
            [disjoint_shell],
            [inner_shell, inner_hole],
        ],
        [[outer_shell]],
        [],
        None,
    ]


def test_geojson_round_trip_is_lossless(spark):
    geom = [[[(0.1 + 0.2, 1e-9), (-179.99999999999997, 2), (3, 4), (0.1 + 0.2, 1e-9)]]]
    geojson_col = geojson.feature_collection(
        array(geojson.feature(geojson.multi_polygon("geom"), "name", "note"))
    )
    (actual,) = evaluate(
        spark,
        f"geom {MULTIPOLYGON}, name string, note string",
        [(geom, 'a "b"\nc', None)],
        geojson_col,
    )
    (feature,) = json.loads(actual)["features"]
    assert "\n" not in actual
    assert feature["properties"] == {"name": 'a "b"\nc', "note": None}
    assert feature["geometry"] == {
        "type": "MultiPolygon",
        "coordinates": [[[list(point) for point in geom[0][0]]]],
    }


def assert_valid_simplification(line, simplified_line, tolerance):
    """Assert that retained vertices can be matched to the original line with every dropped vertex within tolerance."""
    reachable = {0} if simplified_line[0] == line[0] else set()
    for p, q in pairwise(simplified_line):
        reachable = {
            end
            for start in reachable
            for end in range(start + 1, len(line))
            if line[end] == q
            and all(
                brute_force.distance_to_edge(r, p, q) <= tolerance + 1e-12
                for r in line[start:end]
            )
        }
    assert len(line) - 1 in reachable
    for predicate in (brute_force.edges_meet, brute_force.edges_cross):
        assert not brute_force.self_intersects(
            simplified_line, predicate
        ) or brute_force.self_intersects(line, predicate)
    assert len(simplified_line) >= 4 or line[0] != line[-1] or len(line) < 4


def test_simplification_preserves_short_lines_loops_and_topology(spark):
    spiral = [(0, 0), (5, 0.9), (10, 0), (10, -5), (5, -5), (5, 0.5)]
    loop = [(0, 0), (0.2, 0), (0.2, 0.2), (0.1, 0.3), (0, 0.2), (0, 0)]
    lines = [
        None,
        [],
        [(1, 1)],
        [(1, 1), (1, 1)],
        [(0, 0), (1, 0.1), (2, 0)],
        spiral,
        loop,
    ]
    *simplified_lines, simplified_spiral, simplified_loop = to_coordinate_pairs(
        evaluate_on_lines(spark, lines, lambda geom: simplify_line(geom, 1.0))
    )
    assert simplified_lines == [None, [], [(1, 1)], [(1, 1), (1, 1)], [(0, 0), (2, 0)]]
    assert (
        brute_force.self_intersects(brute_force.douglas_peucker(spiral, 1.0))
        and simplified_spiral == spiral
    )
    assert_valid_simplification(loop, simplified_loop, 1.0)


grid_lines = st.lists(
    st.tuples(st.integers(0, 8).map(float), st.integers(0, 8).map(float)),
    min_size=2,
    max_size=10,
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        grid_lines | grid_lines.map(lambda line: [*line, line[0]]),
        min_size=1,
        max_size=4,
    ),
    st.floats(0.1, 4),
)
def test_simplification_invariants_hold_for_arbitrary_lines(lines, tolerance):
    sizes = np.array([len(line) for line in lines])
    mask = simplification_mask(np.concatenate(lines), sizes, tolerance)
    for line, line_mask in zip(lines, np.split(mask, sizes.cumsum())):
        assert_valid_simplification(
            line,
            [point for point, is_retained in zip(line, line_mask) if is_retained],
            tolerance,
        )


def test_simplified_roads_match_douglas_peucker_when_topology_is_preserved(
    spark, data_dir
):
    lines = {
        road["road_id"]: to_coordinate_pairs(road["geom"])
        for road in read_stored_rows(data_dir, "road_segments")
    }
    simplified_roads = collect_dicts(layers.simplify_roads(spark, data_dir))
    assert len(simplified_roads) == len(lines)
    for road in simplified_roads:
        line = lines[road["road_id"]]
        simplified_line = to_coordinate_pairs(road["geom"])
        assert road["vertices_before"] == (None if line is None else len(line))
        if len(line or []) < 3:
            assert simplified_line == line
            continue
        assert_valid_simplification(line, simplified_line, 0.0005)
        reference = brute_force.douglas_peucker(line, 0.0005)
        ring_collapsed = line[0] == line[-1] and len(reference) < 4 <= len(line)
        assert (
            simplified_line == reference
            or ring_collapsed
            or (
                brute_force.self_intersects(reference)
                and not brute_force.self_intersects(line)
            )
        )


def test_road_measures_match_brute_force(spark, data_dir):
    measures = {
        road_id: rest
        for road_id, *rest in collect_tuples(layers.road_measures(spark, data_dir))
    }
    for road in read_stored_rows(data_dir, "road_segments"):
        line = to_coordinate_pairs(road["geom"]) or []
        expected = [None] * 7
        if len(line) >= 2:
            xs, ys = zip(*line)
            expected = [
                *brute_force.midpoint(line),
                brute_force.length_m(line),
                min(xs),
                min(ys),
                max(xs),
                max(ys),
            ]
        assert_same_rows([measures.pop(road["road_id"])], [expected])
    assert not measures


def test_road_map_export_matches_stored_geometries(spark, data_dir):
    roads = [
        road
        for road in read_stored_rows(data_dir, "road_segments")
        if road["highway"] == "primary" and len(road["geom"] or []) > 1
    ]
    features = dict(
        collect_tuples(
            layers.export_primary_road_map(spark, data_dir), "road_id", "feature"
        )
    )
    assert len(features) == len(roads)
    for road in roads:
        assert json.loads(features[road["road_id"]]) == {
            "type": "Feature",
            "geometry": {
                "type": "LineString",
                "coordinates": [
                    list(point) for point in to_coordinate_pairs(road["geom"])
                ],
            },
            "properties": {"road_id": road["road_id"], "highway": "primary"},
        }
