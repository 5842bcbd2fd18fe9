"""Risk-aware stop sequencing for many routes in parallel.

A leg costs its great-circle kilometres times ``1 + risk_weight * r``, where ``r`` is the mean risk of its two stops.
``by`` lists the route key columns; if empty, all stops form one route. ``stop`` names a column that is unique within
a route. Stops with missing coordinates are dropped, and a missing or negative risk is treated as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    nanvl,
    size,
    sort_array,
    struct,
    transform,
    try_sum,
    when,
)

from roadrisk.functions import geojson
from roadrisk.functions.planar import make_point
from roadrisk.operators.greedy_paths import greedy_paths
from roadrisk.operators.numbering import limit_per_group
from roadrisk.operators.proximity import DEFAULT_RADIUS_M, RoadIndex
from roadrisk.operators.route_tasks import (
    MAX_STOPS_PER_TASK,
    leg_km,
    leg_cost,
    leg_risk,
)
from roadrisk.operators.tours import improve_tours
from roadrisk.schemas import POSITION
from roadrisk.session import checkpoint
from roadrisk.skew import LookupTable, salted_join

METHODS = ("greedy", "optimised")
ROUTE_KEY = ("route_id",)

_MATRIX_TILE_STOPS = 100
_LEGS_PER_FEATURE = 1000


def plan_routes(
    stops: DataFrame,
    by: Sequence[str] = ROUTE_KEY,
    stop: str = "stop_id",
    risk_weight: float | Column = 1.0,
    method: str = "greedy",
    start: int = 0,
    task_stops: int = MAX_STOPS_PER_TASK,
    limit: int | None = None,
) -> DataFrame:
    """Add each stop's 0-based ``stop_order`` and the ``leg_km``, ``leg_risk`` and ``leg_cost`` of its inbound leg.

    A route begins at index ``start`` in id order, modulo its stop count. The greedy method builds an open path by
    always taking the cheapest unvisited stop, breaking ties by lowest id. The optimised method improves a closed
    greedy tour with 2-opt until convergence, using ``leg_units`` (the cost in thousandths, rounded down). Its first
    stop's inbound leg is the return leg.

    Every stop is visited, unless ``limit`` restricts each route to that many of its lowest ids. A task processes
    ``task_stops`` stops at a time, regardless of route length.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {', '.join(METHODS)}")
    optimise = method == "optimised"
    valid_stops = checkpoint(
        limit_per_group(_prepare_stops(stops, by, stop, risk_weight), by, stop, limit)
    )
    stop_count = valid_stops.count()
    planned = greedy_paths(valid_stops, stop_count, start, optimise, task_stops)
    if optimise:
        planned = improve_tours(planned, stop_count, task_stops)

    leg_cols = (col("leg_km"), col("leg_risk"))
    cost_cols = {"leg_cost": leg_cost(*leg_cols)}
    if optimise:
        cost_cols["leg_units"] = leg_cost(*leg_cols, whole_units=True)
    return planned.withColumns(cost_cols).drop("_route", "_stop", "_weight")


def _route_key(by: Sequence[str]) -> Column:
    """Build a route key that is never null, even if the columns in ``by`` are."""
    return struct(*by) if by else lit(0)


def _prepare_stops(
    stops: DataFrame, by: Sequence[str], stop: str, risk_weight: float | Column
) -> DataFrame:
    if not isinstance(risk_weight, Column) and risk_weight < 0:
        raise ValueError("risk_weight must not be negative")
    return stops.dropna(subset=["lon", "lat"]).withColumns(
        {
            "risk": greatest(nanvl("risk", lit(0.0)), lit(0.0)),
            "_route": _route_key(by),
            "_stop": col(stop),
            "_weight": lit(risk_weight).cast("double"),
        }
    )


def with_tour_totals(tours: DataFrame, by: Sequence[str] = ROUTE_KEY) -> DataFrame:
    """Add each optimised tour's stop count (``stops``) and total cost (``tour_units``) to all of its rows."""
    keyed = checkpoint(tours).withColumn("_route", _route_key(by))
    totals = (
        count("*").cast("int").alias("stops"),
        try_sum("leg_units").alias("tour_units"),
    )
    return (
        LookupTable(keyed.groupBy("_route").agg(*totals))
        .join(keyed, ["_route"])
        .drop("_route")
    )


def risk_weight_tradeoff(
    stops: DataFrame,
    weights: Sequence[float] = (0, 1, 10),
    by: Sequence[str] = ROUTE_KEY,
    stop: str = "stop_id",
) -> DataFrame:
    """Compute the greedy path's length and ``exposure`` (kilometres times mean risk) per route and ``risk_weight``."""
    if min(weights) < 0:
        raise ValueError("weights must not be negative")
    weighted = stops.withColumn("risk_weight", explode(lit(list(weights))))
    planned = plan_routes(weighted, [*by, "risk_weight"], stop, col("risk_weight"))
    return planned.groupBy(*by, "risk_weight").agg(
        count("*").cast("int").alias("stops"),
        F.sum("leg_km").alias("distance_km"),
        F.sum(col("leg_km") * col("leg_risk")).alias("exposure"),
    )


def route_cost_matrix(
    stops: DataFrame,
    by: Sequence[str] = ROUTE_KEY,
    stop: str = "stop_id",
    risk_weight: float = 1.0,
) -> DataFrame:
    """Compute ``distance_km`` and ``cost`` for every (``src``, ``dst``) pair of stops within a route.

    This is an export for external solvers and has n squared rows for n stops; the built-in planners never materialise
    it. A salted join distributes a long route's matrix across tasks in tiles.
    """
    valid_stops = _prepare_stops(stops, by, stop, risk_weight)
    stop_struct = struct("lon", "lat", "risk")
    origins = valid_stops.select(
        *by, "_route", "_weight", col("_stop").alias("src"), stop_struct.alias("_from")
    )
    targets = valid_stops.select(
        "_route", col("_stop").alias("dst"), stop_struct.alias("_to")
    )
    legs = salted_join(origins, targets, ["_route"], rows_per_salt=_MATRIX_TILE_STOPS)
    km = leg_km("_from", "_to")
    cost = leg_cost(km, leg_risk("_from", "_to"))
    return legs.select(*by, "src", "dst", km.alias("distance_km"), cost.alias("cost"))


def leg_alerts(
    routes: DataFrame, events: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Return the planned legs within ``radius_m`` of any event, with the event count and minimum distance.

    The planner only evaluates risk at the stops; this checks the full length of each leg. ``stop_order`` refers to the
    leg's destination stop.
    """
    point = make_point("lon", "lat")
    leg_keys = ["route_id", "stop_order", "stop_id"]
    departures = routes.select(
        "route_id",
        (col("stop_order") + 1).alias("stop_order"),
        point.alias("departure"),
    )
    legs = routes.join(departures, ["route_id", "stop_order"]).withColumn(
        "geom", array("departure", point)
    )
    locations = events.groupBy(*POSITION).agg(count("*").alias("events"))
    distances = RoadIndex(legs, radius_m, by=leg_keys).distances(locations)
    return distances.groupBy(*leg_keys).agg(
        F.sum("events").alias("events"), F.min("distance_m").alias("closest_m")
    )


def route_features(
    routes: DataFrame,
    by: Sequence[str] = ROUTE_KEY,
    stop: str = "stop_id",
    legs_per_feature: int = _LEGS_PER_FEATURE,
) -> DataFrame:
    """Convert planned routes to one GeoJSON ``feature`` per row, keeping row size bounded regardless of route length.

    Each stop becomes a point with its ``order``. The route line is split into numbered ``part``s that share their
    endpoints.
    """
    order = col("stop_order")
    parts = array_distinct(
        array(floor(order / legs_per_feature), ceil(order / legs_per_feature) - 1)
    )
    visits = sort_array(collect_list(_visit_struct(stop))).alias("visits")
    lines = (
        routes.withColumn("part", explode(parts))
        .groupBy(*by, "part")
        .agg(visits)
        .filter(size("visits") > 1)
    )
    points = routes.select(
        _stop_feature(_visit_struct(stop), by, stop).alias("feature")
    )
    return points.union(
        lines.select(geojson.feature(geojson.line_string("visits"), *by, "part"))
    )


def _visit_struct(stop: str) -> Column:
    return struct(
        "stop_order",
        col(stop).alias("id"),
        col("lon").alias("x"),
        col("lat").alias("y"),
    )


def _stop_feature(visit: Column, by: Sequence[str], stop: str) -> Column:
    return geojson.feature(
        geojson.point(visit),
        *by,
        visit["id"].alias(stop),
        visit["stop_order"].alias("order"),
    )


def route_layers(
    routes: DataFrame, by: Sequence[str] = ROUTE_KEY, stop: str = "stop_id"
) -> DataFrame:
    """Return each planned route's ``stop_ids`` in visiting order, centroid and ``geojson`` FeatureCollection.

    The collection contains the route line, if there are at least two stops, followed by each stop with its ``order``.
    Row size grows with route length; use :func:`route_features` for bounded rows.
    """
    aggregated = routes.groupBy(*by).agg(
        sort_array(collect_list(_visit_struct(stop))).alias("visits"),
        avg("lon").alias("centre_lon"),
        avg("lat").alias("centre_lat"),
    )
    centre_cols = ("centre_lon", "centre_lat")
    line = when(
        size("visits") > 1,
        geojson.feature(geojson.line_string("visits"), *by, *centre_cols),
    )
    markers = transform("visits", lambda visit: _stop_feature(visit, by, stop))
    collection = geojson.feature_collection(concat(array(line), markers))
    return aggregated.select(
        *by,
        col("visits.id").alias("stop_ids"),
        *centre_cols,
        collection.alias("geojson"),
    )
