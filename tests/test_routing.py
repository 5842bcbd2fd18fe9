import json
import random
import statistics
from collections import defaultdict
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pytest

from roadrisk.jobs.exports import export_route_layers
from roadrisk.jobs.risk import plan_route
from roadrisk.operators.roads import filter_lines_by_class
from roadrisk.operators.route_search import Stops, greedy_order, improve_tour
from roadrisk.operators.routing import (
    plan_routes,
    route_cost_matrix,
    route_features,
    with_tour_totals,
)
from roadrisk.plans import routes
from tests import brute_force
from tests.frames import (
    assert_same_rows,
    make_df,
    collect_dicts,
    read_route_stops,
    collect_tuples,
)

STOPS_SCHEMA = "route_id bigint, stop_id bigint, lon double, lat double, risk double"


def generate_stops(size, layout, seed=4):
    """Generate ``(id, lon, lat, risk)`` stops in layouts that cause ties and mislead a distance-only search."""
    rng = random.Random(seed)
    sample_stop = {
        "uniform": lambda: (
            rng.uniform(20, 22),
            rng.uniform(10, 12),
            rng.choice([0, rng.random(), 50 * rng.random()]),
        ),
        "lattice": lambda: (rng.randint(-12, 12) / 8, rng.randint(-12, 12) / 8, 0),
        "few places": lambda: (
            *rng.choice([(20, 10), (20, 10), (20.5, 10), (21, 11)]),
            rng.choice([0, 3]),
        ),
        "one yard": lambda: (
            20 + rng.uniform(0, 4e-5),
            10 + rng.uniform(0, 4e-5),
            rng.random(),
        ),
        "whole globe": lambda: (
            rng.uniform(-180, 180),
            rng.uniform(-90, 90),
            rng.random(),
        ),
    }[layout]
    return [(stop_id, *sample_stop()) for stop_id in range(size)]


def group_by_route(routes_df):
    rows_by_route = defaultdict(list)
    for row in sorted(collect_dicts(routes_df), key=lambda row: row["stop_order"]):
        assert row["stop_order"] == len(rows_by_route[row["route_id"]])
        rows_by_route[row["route_id"]].append(row)
    return rows_by_route


def assert_two_opt_tour(tour, stops):
    assert sorted(tour) == sorted(stops) and tour[0] == min(stops)
    assert brute_force.tour_units(tour) <= brute_force.tour_units(
        brute_force.greedy_route(stops, price=brute_force.leg_units)
    )
    assert not brute_force.has_two_opt_improvement(tour)


@pytest.mark.parametrize(
    "layout", ["uniform", "lattice", "few places", "one yard", "whole globe"]
)
@pytest.mark.parametrize("size", [1, 2, 3, 4, 30, 450])
def test_single_task_search_matches_brute_force(size, layout):
    stops = generate_stops(size, layout)
    _, *columns = np.array(stops, dtype=float).T
    for use_integer_units, cost_fn in (
        (False, brute_force.leg_cost),
        (True, brute_force.leg_units),
    ):
        order = greedy_order(Stops(*columns, 1.0, use_integer_units), 0)
        assert [stops[index] for index in order] == brute_force.greedy_route(
            stops, price=cost_fn
        )
    assert_two_opt_tour(
        [stops[index] for index in improve_tour(Stops(*columns, 1.0, True), order)],
        stops,
    )


def test_greedy_order_with_nested_neighbourhoods():
    _, *columns = np.array(generate_stops(6000, "uniform"), dtype=float).T
    stops = Stops(*columns, 1.0, False)
    order = greedy_order(stops, 0)
    assert sorted(order) == list(range(6000))
    assert all(
        stops.cost(order[step], order[step + 1 :]).argmin() == 0 for step in range(5999)
    )


@pytest.mark.parametrize("layout", ["uniform", "few places"])
def test_distributed_greedy_order_matches_brute_force(spark, layout):
    stops_by_route = {
        1: generate_stops(26, layout),
        None: generate_stops(23, layout, seed=5),
        3: generate_stops(5, layout),
    }
    stops_df = make_df(
        spark,
        STOPS_SCHEMA,
        [
            (route_id, *stop)
            for route_id in stops_by_route
            for stop in stops_by_route[route_id]
        ],
    )
    planned_routes = group_by_route(
        plan_routes(stops_df, start=2, risk_weight=0.05, task_stops=16)
    )
    for route_id in stops_by_route:
        expected_route = brute_force.greedy_route(
            stops_by_route[route_id], weight=0.05, start=2
        )
        assert [row["stop_id"] for row in planned_routes[route_id]] == [
            stop[0] for stop in expected_route
        ]
        expected_costs = [
            0,
            *(brute_force.leg_cost(a, b, 0.05) for a, b in pairwise(expected_route)),
        ]
        assert [row["leg_cost"] for row in planned_routes[route_id]] == pytest.approx(
            expected_costs
        )


def test_grid_neighbourhood_search_finds_distant_low_cost_and_isolated_stops(spark):
    stops = [
        (n, lon, lat, 60 if n % 50 else 0)
        for n, lon, lat, _ in generate_stops(100, "uniform")
    ] + [(100, 25, 11, 0)]
    stops += [(n, 26 + n / 100, 11, 0) for n in range(101, 400)]
    planned_routes = group_by_route(
        plan_routes(
            make_df(spark, STOPS_SCHEMA, [(1, *stop) for stop in stops]),
            risk_weight=0.1,
            task_stops=110,
        )
    )
    assert [row["stop_id"] for row in planned_routes[1]] == [
        stop[0] for stop in brute_force.greedy_route(stops, weight=0.1)
    ]


def test_improve_tour_preserves_endpoints_of_open_path():
    _, *columns = np.array(generate_stops(200, "uniform"), dtype=float).T
    stops = Stops(*columns, 1.0, True)
    order = improve_tour(stops, np.arange(200), closed=False)
    starts, ends = order[:-1], order[1:]
    leg_costs = stops.price(starts, ends)
    gains = (
        leg_costs[:, None]
        + leg_costs
        - stops.price(starts[:, None], starts)
        - stops.price(ends[:, None], ends)
    )
    assert (order[0], order[-1], len(set(order))) == (0, 199, 200)
    assert np.triu(gains, 1).max() == 0


def test_rejects_risk_too_large_for_integer_costs():
    with pytest.raises(ValueError, match="too large"):
        greedy_order(
            Stops(np.array([0.0, 1.0]), np.zeros(2), np.array([0, 1e15]), 1.0, True), 0
        )


def test_limit_keeps_lowest_ids_per_group(spark):
    stops_df = make_df(
        spark,
        STOPS_SCHEMA,
        [
            (route_id, *stop)
            for route_id in (1, None)
            for stop in generate_stops(9, "uniform")
        ],
    )
    planned_routes = group_by_route(plan_routes(stops_df, limit=3))
    assert [
        sorted(row["stop_id"] for row in planned_routes[route_id])
        for route_id in (1, None)
    ] == [[0, 1, 2]] * 2
    roads_df = make_df(
        spark,
        "road_segments",
        [(n, "primary", None, "ab"[n % 2], [(0, 0)] * n) for n in range(9)],
    )
    assert sorted(
        collect_tuples(
            filter_lines_by_class(roads_df, limit=2, by=["surface"]), "road_id"
        )
    ) == [(2,), (3,), (4,), (5,)]


def test_long_route_linestring_is_split_into_parts(spark):
    route_df = make_df(
        spark, f"{STOPS_SCHEMA}, stop_order int", [(1, n, n, 0, 0, n) for n in range(9)]
    )
    features = [
        json.loads(text)
        for (text,) in collect_tuples(route_features(route_df, legs_per_feature=4))
    ]
    coords_by_part = {
        feature["properties"].get("part"): feature["geometry"]["coordinates"]
        for feature in features
    }
    assert len(features) == 11
    assert [[x for x, _ in coords_by_part[part]] for part in (0, 1)] == [
        [0, 1, 2, 3, 4],
        [4, 5, 6, 7, 8],
    ]


def test_distributed_tours_have_no_two_opt_improvement(spark):
    stops_by_route = {
        1: generate_stops(50, "uniform"),
        2: generate_stops(44, "lattice"),
        3: generate_stops(6, "uniform"),
    }
    stops_df = make_df(
        spark,
        STOPS_SCHEMA,
        [
            (route_id, *stop)
            for route_id in stops_by_route
            for stop in stops_by_route[route_id]
        ],
    )
    planned_routes = group_by_route(
        plan_routes(stops_df, method="optimised", task_stops=42)
    )
    for route_id in stops_by_route:
        tour = [
            stops_by_route[route_id][row["stop_id"]] for row in planned_routes[route_id]
        ]
        assert_two_opt_tour(tour, stops_by_route[route_id])
        assert sum(
            row["leg_units"] for row in planned_routes[route_id]
        ) == brute_force.tour_units(tour)


def test_risk_weight_changes_route_and_null_values_are_handled(spark):
    rows = [
        (1, 1, 0, 0, None),
        (1, 2, 0.1, 0, 9),
        (1, 3, -0.2, 0, 0),
        (1, 4, None, 0, 0),
        (2, 5, 1, None, 0),
    ]
    stops_df = make_df(spark, STOPS_SCHEMA, rows)
    for weight, expected in ((0, [1, 2, 3]), (1, [1, 3, 2])):
        planned_routes = group_by_route(plan_routes(stops_df, risk_weight=weight))
        assert {
            route_id: [row["stop_id"] for row in rows]
            for route_id, rows in planned_routes.items()
        } == {1: expected}


@pytest.mark.parametrize("by", [(), ("route_id",)])
def test_tour_totals_with_null_route_id(spark, by):
    stops = generate_stops(3, "uniform")
    tours_df = plan_routes(
        make_df(spark, STOPS_SCHEMA, [(None, *stop) for stop in stops]),
        by,
        method="optimised",
    )
    assert (
        collect_tuples(with_tour_totals(tours_df, by), "stops", "tour_units")
        == [(3, brute_force.tour_units(stops))] * 3
    )


def test_rejects_invalid_arguments(spark):
    stops_df = make_df(spark, STOPS_SCHEMA, [])
    for kwargs in ({"method": "fastest"}, {"risk_weight": -1}):
        with pytest.raises(ValueError):
            plan_routes(stops_df, **kwargs)


@pytest.mark.parametrize("method", ["greedy", "optimised"])
def test_empty_input_returns_empty_route(spark, method):
    assert (
        collect_tuples(
            plan_route(
                make_df(spark, "road_segments", []),
                make_df(spark, "events_raw", []),
                method=method,
            )
        )
        == []
    )


def test_cost_matrix_for_single_long_route(spark):
    stops = generate_stops(230, "uniform")
    matrix_df = route_cost_matrix(
        make_df(spark, STOPS_SCHEMA, [(0, *stop) for stop in stops]),
        by=(),
        risk_weight=2,
    )
    expected = [
        (a[0], b[0], brute_force.leg_cost(a, b, 0), brute_force.leg_cost(a, b, 2))
        for a in stops
        for b in stops
    ]
    assert_same_rows(collect_tuples(matrix_df), expected)


def test_optimised_tours(spark, data_dir):
    stops_by_route = read_route_stops(data_dir)
    planned_routes = group_by_route(routes.optimised_tours(spark, data_dir))
    assert planned_routes.keys() == stops_by_route.keys()
    for route_id, rows in planned_routes.items():
        stops_by_id = {stop[0]: stop for stop in stops_by_route[route_id]}
        tour = [stops_by_id[row["stop_id"]] for row in rows]
        assert_two_opt_tour(tour, stops_by_route[route_id])
        assert {(row["stops"], row["tour_units"]) for row in rows} == {
            (len(tour), brute_force.tour_units(tour))
        }


def test_risk_weight_tradeoff(spark, data_dir):
    expected = []
    for route_id, stops in read_route_stops(data_dir).items():
        for weight in (0, 1, 10):
            legs = [
                (brute_force.leg_cost(a, b, 0), (a[3] + b[3]) / 2)
                for a, b in pairwise(brute_force.greedy_route(stops, weight))
            ]
            expected.append(
                (
                    route_id,
                    weight,
                    len(stops),
                    sum((km for km, _ in legs), 0.0),
                    sum((km * mean_risk for km, mean_risk in legs), 0.0),
                )
            )
    assert_same_rows(
        collect_tuples(routes.risk_weight_tradeoff(spark, data_dir)), expected
    )


def test_route_layers_are_written_to_timestamped_directory(spark, tmp_path):
    stops_by_route = {1: generate_stops(7, "uniform"), 2: generate_stops(1, "uniform")}
    stops_df = make_df(
        spark,
        STOPS_SCHEMA,
        [
            (route_id, *stop)
            for route_id in stops_by_route
            for stop in stops_by_route[route_id]
        ],
    )
    layers = collect_dicts(
        export_route_layers(
            stops_df, tmp_path, run_at=datetime(2025, 5, 15, 6, 7, 8, tzinfo=UTC)
        )
    )
    written_lines = [
        line
        for file in tmp_path.glob("routes_20250515_060708/part-*")
        for line in file.read_text().splitlines()
    ]
    returned_features = [
        feature
        for layer in layers
        for feature in json.loads(layer["geojson"])["features"]
    ]
    written_records, returned_records = (
        sorted(
            (
                feature["properties"]["route_id"],
                feature["properties"].get("order", -1),
                feature["geometry"],
            )
            for feature in source_features
        )
        for source_features in (map(json.loads, written_lines), returned_features)
    )
    assert written_records == returned_records and len(layers) == 2
    for layer in layers:
        stop_ids, lons, lats, _ = zip(
            *brute_force.greedy_route(stops_by_route[layer["route_id"]])
        )
        positions = [list(position) for position in zip(lons, lats)]
        assert layer["stop_ids"] == list(stop_ids)
        assert [layer["centre_lon"], layer["centre_lat"]] == pytest.approx(
            [statistics.fmean(lons), statistics.fmean(lats)]
        )
        features = json.loads(layer["geojson"])["features"]
        line = (
            [{"type": "LineString", "coordinates": positions}]
            if len(stop_ids) > 1
            else []
        )
        assert [feature["geometry"] for feature in features] == line + [
            {"type": "Point", "coordinates": position} for position in positions
        ]
        assert [
            feature["properties"]["order"] for feature in features[len(line) :]
        ] == list(range(len(stop_ids)))
