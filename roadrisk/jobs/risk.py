"""Jobs for road risk scoring, score validation and risk-weighted route planning."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadrisk.operators.areas import AreaIndex, ensure_area_index
from roadrisk.operators.exits import safest_exit_routes
from roadrisk.operators.proximity import RoadIndex, road_event_counts
from roadrisk.operators.rates import (
    DEFAULT_PRIOR,
    Prior,
    area_event_rates,
    event_rates,
    rate_rmse,
)
from roadrisk.operators.risk import predicted_road_risk, risk_from_counts
from roadrisk.operators.roads import filter_lines_by_class, filter_roads_by_class
from roadrisk.operators.routing import plan_routes
from roadrisk.schemas import POSITION
from roadrisk.session import checkpoint
from roadrisk.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

RISK_SCORES = "road_risk_scores"
PLANNED_ROUTE = "planned_route"
EXIT_ROUTES = "exit_routes"
ROUTE_STOPS = 50


def area_counts(enriched: DataFrame) -> DataFrame:
    """Select event counts from the enriched monthly table, keyed by the containing area instead of the reported one."""
    return enriched.select(col("admin2_name").alias("admin2"), "month_start", "events")


def road_risk_scores(
    roads: DataFrame, areas: DataFrame | AreaIndex, rates: DataFrame
) -> DataFrame:
    """Return the predicted ``risk`` of each primary road, with one row per area it intersects."""
    return predicted_road_risk(filter_roads_by_class(roads), areas, rates).select(
        "road_id", "risk"
    )


def update_risk_table(
    roads: DataFrame,
    areas: DataFrame,
    monthly: DataFrame,
    warehouse: Warehouse,
    prior: Prior = DEFAULT_PRIOR,
) -> DataFrame:
    """Fit district rates to the monthly counts and overwrite the :func:`road_risk_scores` table."""
    index = ensure_area_index(areas)
    return warehouse.replace(
        RISK_SCORES,
        road_risk_scores(roads, index, area_event_rates(monthly, index, prior)),
    )


def validate_rates(
    monthly: DataFrame, areas: DataFrame, as_of: date, prior: Prior = DEFAULT_PRIOR
) -> DataFrame:
    """Compute the RMSE of the district rates from the month before ``as_of`` onward.

    This is an in-sample error. For out-of-sample errors, see :mod:`roadrisk.operators.forecasts`.
    """
    counts = checkpoint(
        area_counts(
            ensure_area_index(areas).locate(
                monthly.select(*POSITION, "month_start", "events"), "inner"
            )
        )
    )
    return rate_rmse(counts, event_rates(counts, prior), as_of)


def refresh_exit_routes(
    roads: DataFrame,
    areas: DataFrame,
    monthly: DataFrame,
    warehouse: Warehouse,
    rate_weight: float = 1.0,
    safe_rate: float = 1.0,
) -> DataFrame:
    """Fit district rates, overwrite the safest exit routes table, and log the number of junctions with no route."""
    index = ensure_area_index(areas)
    routes = safest_exit_routes(
        roads, index, area_event_rates(monthly, index), rate_weight, safe_rate
    )
    saved_routes = warehouse.replace(EXIT_ROUTES, routes)
    no_route_count = saved_routes.filter(col("cost").isNull()).count()
    log.log(
        logging.WARNING if no_route_count else logging.INFO,
        "%d junctions reach no safe one",
        no_route_count,
    )
    return saved_routes


def plan_route(
    roads: DataFrame,
    events: DataFrame,
    limit: int | None = ROUTE_STOPS,
    risk_weight: float = 1.0,
    method: str = "greedy",
) -> DataFrame:
    """Plan a route through the midpoints of the first ``limit`` primary roads by id, weighted by observed risk."""
    lines = checkpoint(
        filter_lines_by_class(roads, limit=limit).select("road_id", "geom")
    )
    index = RoadIndex(lines)
    return plan_route_from_counts(
        lines,
        road_event_counts(index.narrow(events.select(*POSITION)), index),
        risk_weight,
        method,
    )


def plan_route_from_counts(
    lines: DataFrame,
    counts: DataFrame,
    risk_weight: float = 1.0,
    method: str = "greedy",
) -> DataFrame:
    """Return the lines in stop order with their observed risk, given the count of ``events`` near each ``road_id``."""
    stops = risk_from_counts(lines, counts)
    route = plan_routes(
        stops, by=(), stop="road_id", risk_weight=risk_weight, method=method
    )
    return route.select("stop_order", *stops.columns)
