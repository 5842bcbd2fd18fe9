"""Test the road risk queries against a brute-force reference model built from the same tables."""

import json
import statistics
from collections import Counter, defaultdict
from datetime import date
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import pytest

from roadrisk.jobs.exports import MAP_PACKAGES, export_map_packages
from roadrisk.operators.risk import compare_risks, risk_class_breaks
from roadrisk.plans import layers, risk, routes, streams
from roadrisk.plans.events import roads_near_hotspots
from roadrisk.sources.tables import read_tables
from tests import brute_force
from tests.frames import (
    assert_same_rows,
    make_df,
    to_coordinate_pairs,
    collect_dicts,
    read_route_stops,
    read_stored_rows,
    collect_tuples,
)

TOLERANCE = 1e-8


class ReferenceModel:
    def __init__(self, land_dir):
        self.events = read_stored_rows(land_dir, "events_raw")
        self.monthly = read_stored_rows(land_dir, "area_months")
        self.areas = [
            area | {"geom": to_coordinate_pairs(area["geom"])}
            for area in read_stored_rows(land_dir, "admin_areas")
        ]
        primary_roads = [
            road
            for road in read_stored_rows(land_dir, "road_segments")
            if road["highway"] == "primary"
        ]
        self.lines = {
            road["road_id"]: to_coordinate_pairs(road["geom"])
            for road in primary_roads
            if len(road["geom"] or []) > 1
        }
        self.lineless = [
            road["road_id"]
            for road in primary_roads
            if road["road_id"] not in self.lines
        ]
        self.length = {
            road_id: brute_force.length_m(line) for road_id, line in self.lines.items()
        }
        self.middle = {
            road_id: brute_force.midpoint(line) for road_id, line in self.lines.items()
        }
        self.latest = list(
            {
                row["event_id"]: row
                for row in sorted(self.events, key=lambda row: row["pulled_at"])
            }.values()
        )
        self.current = [
            row | {"day": event_date}
            for row in self.latest
            if (event_date := parse_date_or_none(row["event_date"]))
        ]

    @cached_property
    def near(self):
        """Map each event position to ``{road_id: distance_m}`` for roads within 5 km."""
        distances_by_point = defaultdict(dict)
        points = {position(row) for row in self.events} - {None}
        for road_id, line in self.lines.items():
            for point in filter_points_near_bbox(line, points, margin=0.1):
                if (
                    distance := brute_force.distance_to_line_m(point, line, 5000)
                ) <= 5000:
                    distances_by_point[point][road_id] = distance
        return distances_by_point

    @cached_property
    def containing(self):
        areas_by_point = defaultdict(list)
        points = {position(row) for row in self.monthly + self.events} - {None}
        for area in self.areas:
            for point in filter_points_near_bbox(
                vertices(area["geom"]), points, margin=0
            ):
                if brute_force.contains(area["geom"], point):
                    areas_by_point[point].append(area)
        return areas_by_point

    @cached_property
    def met(self):
        return {
            road_id: [
                area for area in self.areas if brute_force.meets(area["geom"], line)
            ]
            for road_id, line in self.lines.items()
        }

    @cached_property
    def rows_near(self):
        events_by_road = defaultdict(list)
        for row in self.events:
            for road_id in self.near[position(row)]:
                events_by_road[road_id].append(row)
        return events_by_road

    @cached_property
    def observed(self):
        return {
            road_id: len(self.rows_near.get(road_id, [])) / (self.length[road_id] or 1)
            for road_id in self.lines
        }

    @cached_property
    def predicted(self):
        """Return predicted risk as ``(road_id, area_id, area_name, rate, risk)`` tuples."""
        counts_by_area = defaultdict(list)
        for row in self.monthly:
            for area in self.containing[position(row)]:
                counts_by_area[area["admin2_name"]] += (
                    [] if row["events"] is None else [row["events"]]
                )
        rates = {
            area_name: (1 + sum(counts)) / (1 + len(counts))
            for area_name, counts in counts_by_area.items()
            if area_name is not None
        }
        return [
            (
                road_id,
                area_id,
                area_name,
                rates.get(area_name),
                rates.get(area_name, 0) / (self.length[road_id] or 1),
            )
            for road_id, intersecting_areas in self.met.items()
            for area_id, area_name in [
                (area["area_id"], area["admin2_name"]) for area in intersecting_areas
            ]
            or [(None, None)]
        ]

    @cached_property
    def regions(self):
        roads_by_region = defaultdict(set)
        for road_id, intersecting_areas in self.met.items():
            for area in intersecting_areas:
                roads_by_region[area["admin1_name"]].add(road_id)
        return {
            region: road_ids
            for region, road_ids in roads_by_region.items()
            if region is not None
        }

    def route(self, risk_by_road):
        return list(
            enumerate(
                brute_force.greedy_route(
                    [
                        (road_id, *self.middle[road_id], risk)
                        for road_id, risk in risk_by_road.items()
                    ]
                )
            )
        )


def vertices(multipolygon):
    return [
        vertex for polygon in multipolygon or [] for ring in polygon for vertex in ring
    ]


def filter_points_near_bbox(geom_vertices, points, margin):
    """Return the points within ``margin`` degrees of the bounding box of ``geom_vertices``."""
    if not geom_vertices:
        return []
    (west, east), (south, north) = (
        (min(coords) - margin, max(coords) + margin) for coords in zip(*geom_vertices)
    )
    return [(x, y) for x, y in points if west <= x <= east and south <= y <= north]


def position(row):
    lon, lat = row["longitude"], row["latitude"]
    return (
        (lon, lat)
        if lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90
        else None
    )


def parse_date_or_none(text):
    try:
        return date.fromisoformat(text or "")
    except ValueError:
        return None


def parse_fatalities(text):
    try:
        return int(float(text or 0))
    except ValueError:
        return 0


@pytest.fixture(scope="module")
def world(land_dir):
    return ReferenceModel(land_dir)


def test_proximity_view(spark, land_dir, world):
    view_rows = collect_dicts(layers.events_near_primary_roads(spark, land_dir))
    columns = ("event_id", "pulled_at", "event_date", "longitude", "latitude")
    expected = Counter(
        (road_id, *map(row.get, columns))
        for road_id, rows in world.rows_near.items()
        for row in rows
    )
    assert (
        Counter((row["road_id"], *map(row.get, columns)) for row in view_rows)
        == expected
    )
    assert (
        max(
            abs(row["distance_m"] - world.near[position(row)][row["road_id"]])
            for row in view_rows
        )
        < 0.05
    )


def test_nearest_road(spark, land_dir, world):
    nearest_by_event = {
        event_id: values
        for event_id, *values in collect_tuples(
            layers.nearest_primary_road(spark, land_dir)
        )
    }
    assert len(nearest_by_event) == len(world.latest)
    for row in world.latest:
        (road_id, distance), road_distances = (
            nearest_by_event[row["event_id"]],
            world.near[position(row)],
        )
        assert [distance, road_distances.get(road_id)] == pytest.approx(
            [min(road_distances.values(), default=None)] * 2, abs=0.05
        )


def test_monthly_exposure(spark, land_dir, world):
    fatalities_by_road_month = defaultdict(list)
    for row in world.current:
        for road_id in world.near[position(row)]:
            fatalities_by_road_month[road_id, row["day"].replace(day=1)].append(
                parse_fatalities(row["fatalities"])
            )
    expected = [
        (*key, len(fatalities), sum(fatalities))
        for key, fatalities in fatalities_by_road_month.items()
    ]
    assert_same_rows(
        collect_tuples(layers.road_monthly_exposure(spark, land_dir)), expected
    )


def test_observed_risk(spark, land_dir, world):
    expected = [(road_id, 0, None, None, None, None) for road_id in world.lineless] + [
        (
            road_id,
            len(world.rows_near.get(road_id, [])),
            *world.middle[road_id],
            world.length[road_id],
            world.observed[road_id],
        )
        for road_id in world.lines
    ]
    assert_same_rows(
        collect_tuples(risk.observed_road_risk(spark, land_dir)), expected, TOLERANCE
    )


def test_predicted_risk(spark, land_dir, world):
    expected = [(road_id, *[None] * 7) for road_id in world.lineless] + [
        (
            road_id,
            area_id,
            *world.middle[road_id],
            world.length[road_id],
            area_name,
            rate,
            score,
        )
        for road_id, area_id, area_name, rate, score in world.predicted
    ]
    assert_same_rows(
        collect_tuples(risk.road_segment_risk(spark, land_dir)), expected, TOLERANCE
    )
    assert_same_rows(
        collect_tuples(risk.update_road_risk_scores(spark, land_dir)),
        [(row[0], row[-1]) for row in expected],
        TOLERANCE,
    )
    expected_by_area = [
        (road_id, area_id, area_name, lon, lat, length)
        for road_id, area_id, lon, lat, length, area_name, *_ in expected
    ]
    assert_same_rows(
        collect_tuples(layers.roads_by_area(spark, land_dir)),
        expected_by_area,
        TOLERANCE,
    )


def test_event_based_risk(spark, land_dir, world):
    month_indices = [row["day"].year * 12 + row["day"].month for row in world.current]
    event_counts = Counter(
        area["area_id"]
        for row in world.current
        for area in world.containing[position(row)]
    )
    expected = []
    for road_id, intersecting_areas in world.met.items():
        rate = max(
            (
                (1 + event_counts[area["area_id"]])
                / (2 + max(month_indices) - min(month_indices))
                for area in intersecting_areas
            ),
            default=0.0,
        )
        expected.append(
            (
                road_id,
                len(intersecting_areas),
                rate,
                world.length[road_id],
                rate / (world.length[road_id] or 1),
            )
        )
    assert_same_rows(
        collect_tuples(risk.event_based_road_risk(spark, land_dir)), expected, TOLERANCE
    )


def test_riskiest_roads_per_region(spark, land_dir, world):
    expected = [
        (
            region,
            rank,
            road_id,
            len(world.rows_near.get(road_id, [])),
            world.observed[road_id],
        )
        for region, road_ids in world.regions.items()
        for rank, road_id in enumerate(
            sorted(road_ids, key=lambda road_id: (-world.observed[road_id], road_id))[
                :10
            ],
            1,
        )
    ]
    assert_same_rows(
        collect_tuples(risk.riskiest_roads_per_region(spark, land_dir)),
        expected,
        TOLERANCE,
    )


def test_class_breaks(spark, land_dir, world):
    risks = sorted(score for score in world.observed.values() if score > 0)
    expected = [
        (percentile, len(risks), risks[-(-len(risks) * percentile // 100) - 1])
        for percentile in (20, 40, 60, 80)
    ]
    assert_same_rows(
        collect_tuples(risk.approx_risk_class_breaks(spark, land_dir)),
        expected,
        TOLERANCE,
    )


def test_class_breaks_are_empty_without_positive_risk(spark):
    assert (
        collect_tuples(
            risk_class_breaks(make_df(spark, "risk double", [(0,), (None,)]))
        )
        == []
    )


def test_predicted_vs_observed_risk(spark, land_dir, world):
    max_predicted = {
        road_id: max(row[-1] for row in world.predicted if row[0] == road_id)
        for road_id in world.lines
    }
    false_negatives = sum(
        max_predicted[road_id] == 0 and world.observed[road_id] > 0
        for road_id in world.lines
    )
    correlation = statistics.correlation(
        list(max_predicted.values()), list(world.observed.values()), method="ranked"
    )
    assert_same_rows(
        collect_tuples(risk.predicted_vs_observed_risk(spark, land_dir)),
        [(len(max_predicted), false_negatives, correlation)],
    )


@pytest.mark.parametrize(
    "predicted, observed, expected",
    [
        ([0, 0, 1, 2], [3, 0, 3, 5], (4, 1, 5 / 6)),
        ([1, 1], [1, 2], (2, 0, None)),
        ([0], [1], (1, 1, None)),
        ([], [], (0, 0, None)),
    ],
)
def test_rank_correlation_handles_ties_and_zero_variance(
    spark, predicted, observed, expected
):
    risk_dfs = (
        make_df(spark, "road_id bigint, risk double", list(enumerate(scores)))
        for scores in (predicted, observed)
    )
    assert_same_rows(collect_tuples(compare_risks(*risk_dfs)), [expected])


def test_corridors(spark, land_dir, world):
    endpoints = {road_id: {line[0], line[-1]} for road_id, line in world.lines.items()}
    expected = []
    for road_ids in brute_force.connected_components(
        endpoints,
        [(a, b) for a in endpoints for b in endpoints if endpoints[a] & endpoints[b]],
    ):
        length = sum(world.length[road_id] for road_id in road_ids)
        event_count = len(
            {
                row["event_id"]
                for road_id in road_ids
                for row in world.rows_near.get(road_id, [])
            }
        )
        expected.append(
            (
                min(road_ids),
                len(road_ids),
                length,
                event_count,
                event_count / (length or 1),
            )
        )
    assert_same_rows(
        collect_tuples(risk.primary_road_corridors(spark, land_dir)),
        expected,
        TOLERANCE,
    )


def test_roads_near_hotspots(spark, land_dir, world):
    event_ids_by_point = defaultdict(list)
    for row in world.current:
        if row["day"] >= date(2024, 6, 1) and position(row) not in (None, (0, 0)):
            event_ids_by_point[position(row)].append(row["event_id"])
    neighbours = {
        point: [
            other
            for other in event_ids_by_point
            if brute_force.haversine_km(point, other) <= 5
        ]
        for point in event_ids_by_point
    }
    core_points = {
        point
        for point in event_ids_by_point
        if sum(len(event_ids_by_point[other]) for other in neighbours[point]) >= 25
    }
    expected = []
    for hotspot in brute_force.connected_components(
        core_points,
        [
            (point, other)
            for point in core_points
            for other in neighbours[point]
            if other in core_points
        ],
    ):
        hotspot_id = min(min(event_ids_by_point[point]) for point in hotspot)
        for road_id in {road_id for point in hotspot for road_id in world.near[point]}:
            nearby_points = [point for point in hotspot if road_id in world.near[point]]
            expected.append(
                (
                    hotspot_id,
                    road_id,
                    min(world.near[point][road_id] for point in nearby_points),
                    sum(len(event_ids_by_point[point]) for point in nearby_points),
                )
            )
    assert_same_rows(
        collect_tuples(roads_near_hotspots(spark, land_dir)), expected, margin=0.05
    )


def test_leg_alerts(spark, land_dir, world):
    recent_points = [
        position(row)
        for row in world.current
        if date(2025, 5, 1) <= row["day"] <= date(2025, 5, 15)
    ]
    expected = []
    for route_id, stops in read_route_stops(land_dir).items():
        for order, (origin, destination) in enumerate(
            pairwise(brute_force.greedy_route(stops)), 1
        ):
            distances = [
                brute_force.distance_to_line_m(
                    point, [origin[1:3], destination[1:3]], 5000
                )
                for point in recent_points
                if point
            ]
            if nearby_distances := [
                distance for distance in distances if distance <= 5000
            ]:
                expected.append(
                    (
                        route_id,
                        order,
                        destination[0],
                        len(nearby_distances),
                        min(nearby_distances),
                    )
                )
    assert_same_rows(
        collect_tuples(routes.route_leg_alerts(spark, land_dir)), expected, margin=2
    )


def test_streamed_road_counts(spark, land_dir, world):
    expected = [
        (
            road_id,
            len({row["event_id"] for row in rows}),
            max(row["pulled_at"] for row in rows),
        )
        for road_id, rows in world.rows_near.items()
    ]
    assert_same_rows(
        collect_tuples(streams.stream_road_event_counts(spark, land_dir)), expected
    )


def test_exposure_forecast_outperforms_best_constant_baseline(spark, land_dir, world):
    roads_exposed_in_may = {
        road_id
        for row in world.current
        if f"{row['day']:%Y-%m}" == "2025-05"
        for road_id in world.near[position(row)]
    }
    forecasts = collect_tuples(risk.forecast_road_exposure(spark, land_dir))
    assert sorted(
        (road_id, had_event) for road_id, _, had_event in forecasts
    ) == sorted((road_id, road_id in roads_exposed_in_may) for road_id in world.lines)
    assert all(0 <= probability <= 1 for _, probability, _ in forecasts)
    brier_score = statistics.fmean(
        (probability - had_event) ** 2 for _, probability, had_event in forecasts
    )
    assert brier_score < statistics.pvariance(
        [float(had_event) for _, _, had_event in forecasts]
    )


def test_single_route(spark, land_dir, world):
    route = world.route(
        {road_id: world.observed[road_id] for road_id in sorted(world.lines)[:50]}
    )
    expected = [
        (
            order,
            road_id,
            len(world.rows_near.get(road_id, [])),
            lon,
            lat,
            world.length[road_id],
            score,
        )
        for order, (road_id, lon, lat, score) in route
    ]
    assert_same_rows(
        collect_tuples(routes.plan_route(spark, land_dir)), expected, TOLERANCE
    )


def test_region_routes(spark, land_dir, world):
    expected = [
        (region, order, *stop)
        for region, road_ids in world.regions.items()
        for order, stop in world.route(
            {road_id: world.observed[road_id] for road_id in road_ids}
        )
    ]
    assert_same_rows(
        collect_tuples(routes.plan_region_routes(spark, land_dir)), expected, TOLERANCE
    )


def test_district_routes(spark, land_dir, world):
    expected = [
        (area_id, order, *stop)
        for area_id in {row[1] for row in world.predicted} - {None}
        for order, stop in world.route(
            {
                road_id: score
                for road_id, road_area_id, _, _, score in world.predicted
                if road_area_id == area_id
            }
        )
    ]
    assert_same_rows(
        collect_tuples(routes.predicted_risk_routes(spark, land_dir)),
        expected,
        TOLERANCE,
    )


def test_offline_packages(spark, land_dir, world, warehouse):
    input_dfs = read_tables(
        spark, land_dir, "road_segments", "admin_areas", "area_months", "events_raw"
    )
    package_index = collect_dicts(
        export_map_packages(*input_dfs, warehouse, date(2025, 5, 15))
    )
    valid_areas = [
        area for area in world.areas if area["geom"] and area["admin1_name"] is not None
    ]
    assert sorted(entry["admin1_name"] for entry in package_index) == sorted(
        {area["admin1_name"] for area in valid_areas}
    )
    for entry in package_index:
        part_files = Path(
            warehouse.location(MAP_PACKAGES), f"package={entry['package']}"
        ).glob("part-*")
        content = b"".join(file.read_bytes() for file in part_files)
        properties_by_layer = defaultdict(list)
        for feature in map(json.loads, content.splitlines()):
            properties_by_layer[feature["properties"]["layer"]].append(
                feature["properties"]
            )
        assert len(content) == entry["size_bytes"]
        assert all(
            len(properties_by_layer[layer]) == entry[layer]
            for layer in ("roads", "boundaries", "events")
        )

        region_area_ids = {
            area["area_id"]
            for area in valid_areas
            if area["admin1_name"] == entry["admin1_name"]
        }
        assert sorted(
            area["area_id"] for area in properties_by_layer["boundaries"]
        ) == sorted(region_area_ids)
        expected_risks = dict(
            sorted(
                (road_id, score)
                for road_id, area_id, _, _, score in world.predicted
                if area_id in region_area_ids
            )
        )
        assert {
            road["road_id"]: road["risk"]
            for road in properties_by_layer["roads"]
            if road["highway"] == "primary"
        } == pytest.approx(expected_risks)
        assert sorted(
            event["event_id"] for event in properties_by_layer["events"]
        ) == sorted(
            row["event_id"]
            for row in world.current
            if date(2025, 5, 1) <= row["day"] <= date(2025, 5, 15)
            and any(
                area["area_id"] in region_area_ids
                for area in world.containing[position(row)]
            )
        )
