"""Named queries for route planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.jobs import exports
from roadrisk.jobs import risk as risk_jobs
from roadrisk.operators import routing
from roadrisk.operators.events import get_current_events, in_lookback_window
from roadrisk.operators.risk import regional_road_risk, road_segment_risk
from roadrisk.operators.roads import filter_lines_by_class
from roadrisk.plans import REPORT_DATE
from roadrisk.session import checkpoint, new_run_path
from roadrisk.sinks.warehouse import Warehouse
from roadrisk.sources.tables import read_table, read_tables

_ROAD_STOP_COLUMNS = ("road_id", "lon", "lat", "risk")


def _plan_road_routes(scored_roads: DataFrame, by: str) -> DataFrame:
    routes = routing.plan_routes(
        scored_roads.select(by, *_ROAD_STOP_COLUMNS).dropna(subset=[by]),
        [by],
        stop="road_id",
    )
    return routes.select(by, "stop_order", *_ROAD_STOP_COLUMNS)


def plan_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a single greedy route of 50 stops on primary roads, weighted by observed risk."""
    return risk_jobs.plan_route(
        *read_tables(spark, data_dir, "road_segments", "events_raw")
    )


def plan_region_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one route per region through all its primary roads, weighted by observed risk."""
    roads, areas, events = read_tables(
        spark, data_dir, "road_segments", "admin_areas", "events_raw"
    )
    return _plan_road_routes(
        regional_road_risk(filter_lines_by_class(roads), areas, events), "admin1_name"
    )


def predicted_risk_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one route per district through all its primary roads, weighted by predicted risk."""
    roads, areas, monthly = read_tables(
        spark, data_dir, "road_segments", "admin_areas", "area_months"
    )
    return _plan_road_routes(
        road_segment_risk(filter_lines_by_class(roads), areas, monthly), "area_id"
    )


def greedy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested route's stops in greedy order, with the cost of each leg."""
    routes = routing.plan_routes(read_table(spark, data_dir, "route_stops"))
    return routes.select("route_id", "stop_order", "stop_id", "leg_cost")


def optimised_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each requested route as a closed tour that is locally optimal under 2-opt."""
    tours = routing.plan_routes(
        read_table(spark, data_dir, "route_stops"), method="optimised"
    )
    return routing.with_tour_totals(tours).select(
        "route_id", "stop_id", "stop_order", "stops", "tour_units"
    )


def risk_weight_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested route's distance and exposure for risk weights of 0, 1 and 10."""
    return routing.risk_weight_tradeoff(read_table(spark, data_dir, "route_stops"))


def route_leg_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the greedy route legs that pass within 5 km of an event from the last two weeks."""
    stops, events = read_tables(spark, data_dir, "route_stops", "events_raw")
    recent_events = get_current_events(events).filter(in_lookback_window(REPORT_DATE))
    return routing.leg_alerts(checkpoint(routing.plan_routes(stops)), recent_events)


def safest_exit_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each junction's minimum risk-weighted cost to a low-risk district, and the next road to take."""
    inputs = read_tables(spark, data_dir, "road_segments", "admin_areas", "area_months")
    return risk_jobs.refresh_exit_routes(*inputs, Warehouse.scratch(spark))


def route_cost_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances and costs between the stops of each requested route."""
    return routing.route_cost_matrix(read_table(spark, data_dir, "route_stops"))


def export_route_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each requested route's map layers as GeoJSON and return them."""
    return exports.export_route_layers(
        read_table(spark, data_dir, "route_stops"), new_run_path(spark)
    )
