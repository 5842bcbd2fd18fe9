"""Greedy stop ordering for routes of any length, computed in passes of bounded size.

Each step depends on the previous one. In each pass, a task therefore receives one route's *neighbourhood*, the
unvisited stops nearest to its head (the last visited stop), and extends the path as long as no stop outside the
neighbourhood could change a step. A route that fits in one neighbourhood completes in the first pass. Longer routes
take further passes, each of which looks up its neighbourhood by grid cell from stops that are materialised once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    shiftleft,
    sqrt,
    struct,
    when,
)

from roadrisk.functions.geodesy import SPHERE_RADIUS_KM, haversine_km
from roadrisk.operators.numbering import number_rows_per_group
from roadrisk.operators.route_search import tie_tolerance_km
from roadrisk.operators.route_tasks import (
    STOP_COLUMNS,
    partition_and_group,
    leg_km,
    leg_cost,
    leg_risk,
    planned_route_schema,
    walk_neighbourhood,
)
from roadrisk.session import checkpoint, materialise, new_run_path
from roadrisk.skew import LookupTable, skew_aware_sort

_CELLS_PER_NEIGHBOURHOOD = 256
_KM_PER_DEGREE = math.radians(SPHERE_RADIUS_KM)
_TOLERANCE_KM = 1e-3
_CELL_KEY = ["_route", "_cell"]


def greedy_paths(
    stops: DataFrame, num_stops: int, start: int, whole_units: bool, stops_per_task: int
) -> DataFrame:
    """Add ``stop_order`` and incoming legs to the ``num_stops`` stops, using neighbourhoods of ``stops_per_task``."""

    def run_pass(neighbourhoods: DataFrame) -> DataFrame:
        schema = planned_route_schema(neighbourhoods.drop("_head", "_reach"))
        groups = partition_and_group(neighbourhoods, ["_route"], num_stops)
        return groups.applyInArrow(
            lambda group: walk_neighbourhood(group, start, whole_units), schema
        )

    extent = greatest(F.max("lon") - F.min("lon"), F.max("lat") - F.min("lat"))
    cell_degrees = greatest(
        extent * sqrt(stops_per_task / count("*") / _CELLS_PER_NEIGHBOURHOOD), lit(1e-6)
    )
    routes = stops.groupBy("_route").agg(
        count("*").alias("_size"), cell_degrees.alias("_side")
    )
    long_routes = LookupTable(routes.filter(col("_size") > stops_per_task))
    short_paths = run_pass(long_routes.join(stops, ["_route"], "left_anti"))
    if not long_routes.count:
        return short_paths

    row, column = (floor(col(axis) / col("_side")) for axis in ("lat", "lon"))
    gridded = long_routes.join(stops, ["_route"]).withColumn(
        "_cell", shiftleft(row, 32) + column
    )
    ranked = number_rows_per_group(gridded, "_route", ["_stop"], "_rank")
    start_stops = ranked.filter(col("_rank") == pmod(lit(start), "_size")).select(
        *stops.columns, "_cell"
    )
    sorted_stops = materialise(
        skew_aware_sort(gridded.select(*start_stops.columns), "_cell")
    )
    return short_paths.unionByName(
        _extend_paths(
            sorted_stops, start_stops, run_pass, whole_units, stops_per_task
        ).drop("_cell")
    )


def _extend_paths(
    stops: DataFrame,
    neighbourhoods: DataFrame,
    run_pass: Callable[[DataFrame], DataFrame],
    whole_units: bool,
    stops_per_task: int,
) -> DataFrame:
    """Extend the paths one pass at a time, starting from ``neighbourhoods``, until no cell has unvisited stops."""
    midpoints = {axis: (F.min(axis) + F.max(axis)) / 2 for axis in ("lon", "lat")}
    radius = (
        sum(F.max(axis) - centre for axis, centre in midpoints.items()) * _KM_PER_DEGREE
        + _TOLERANCE_KM
    )
    position = (centre.alias(axis) for axis, centre in midpoints.items())
    bounds = struct(*position, radius.alias("km"), F.max("risk").alias("risk"))
    cell_stats = stops.groupBy(*_CELL_KEY).agg(
        count("*").alias("waiting"), bounds.alias("shape")
    )
    output_path = new_run_path(stops.sparkSession)
    while True:
        steps = checkpoint(run_pass(neighbourhoods))
        steps.write.mode("append").parquet(output_path)
        all_steps = stops.sparkSession.read.schema(steps.schema).parquet(output_path)
        count_deltas = steps.groupBy(*_CELL_KEY).agg((-count("*")).alias("waiting"))
        cell_stats = cell_stats.unionByName(
            count_deltas, allowMissingColumns=True
        ).groupBy(*_CELL_KEY)
        cell_stats = cell_stats.agg(
            F.sum("waiting").alias("waiting"), F.max("shape").alias("shape")
        )
        cell_stats = materialise(cell_stats.filter(col("waiting") > 0))
        if cell_stats.isEmpty():
            return all_steps

        head = max_by(
            struct(*STOP_COLUMNS, "stop_order", "_weight"), "stop_order"
        ).alias("_head")
        heads = LookupTable(steps.groupBy("_route").agg(head))
        cells = LookupTable(
            _find_candidate_cells(
                heads.join(cell_stats, ["_route"]), whole_units, stops_per_task
            )
        )
        in_cell_range = col("_cell").between(
            *cells.rows.agg(F.min("_cell"), F.max("_cell")).first()
        )
        candidates, visited = (
            cells.join(df.filter(in_cell_range), _CELL_KEY, "left_semi")
            for df in (stops, all_steps)
        )
        unvisited = candidates.join(
            visited.hint("merge"), ["_route", "_stop"], "left_anti"
        ).select(*stops.columns)
        neighbourhoods = _build_neighbourhoods(
            unvisited, heads, whole_units, stops_per_task
        )


def _find_candidate_cells(
    cell_stats: DataFrame, whole_units: bool, stops_per_task: int
) -> DataFrame:
    """Return cells guaranteed to hold the cheapest stop and over ``stops_per_task`` of those nearest to ``_head``."""
    centre_km = haversine_km("_head.lon", "_head.lat", "shape.lon", "shape.lat")
    min_km = centre_km - col("shape.km")
    max_km = centre_km + col("shape.km")
    # A leg costs at least its length, so an upper bound on any stop's cost also bounds the cheapest stop's distance.
    max_cost = max_km * (1 + col("_head._weight") * leg_risk("_head", "shape"))
    distance_bands = cell_stats.groupBy(
        "_route", ceil(log2(max_km) * 8).alias("ring")
    ).agg(
        F.sum("waiting").alias("waiting"),
        F.max(max_km).alias("farthest"),
        F.min(max_cost).alias("dearest"),
    )
    num_closer_stops = F.sum("waiting").over(
        Window.partitionBy("_route").orderBy("ring")
    ) - col("waiting")
    bands_by_route = distance_bands.withColumn(
        "farthest", when(num_closer_stops <= stops_per_task, col("farthest"))
    ).groupBy("_route")
    search_radii = bands_by_route.agg(
        (
            greatest(F.max("farthest"), F.min("dearest"))
            + tie_tolerance_km(whole_units)
        ).alias("radius")
    )
    return (
        LookupTable(search_radii)
        .join(cell_stats, ["_route"])
        .filter(min_km <= col("radius"))
        .select(*_CELL_KEY)
    )


def _build_neighbourhoods(
    unvisited: DataFrame, heads: LookupTable, whole_units: bool, stops_per_task: int
) -> DataFrame:
    """Select each route's ``stops_per_task`` unvisited stops nearest to its ``_head``, plus the cheapest stop.

    All excluded stops are at least ``_reach`` kilometres from the head.
    """
    candidates = checkpoint(
        heads.join(
            unvisited.withColumn("_spot", struct(*STOP_COLUMNS)),
            ["_route"],
            costly=True,
        )
    )
    nearest_first = [greatest("_km", lit(tie_tolerance_km(whole_units))), "_stop"]
    ranked = number_rows_per_group(
        candidates.withColumn("_km", leg_km("_head", "_spot")),
        "_route",
        nearest_first,
        "_rank",
    )
    is_near = col("_rank") < stops_per_task
    cost = leg_cost(col("_km"), leg_risk("_head", "_spot"), whole_units)
    route_stats = ranked.groupBy("_route").agg(
        F.min(when(is_near, math.inf).otherwise(col("_km"))).alias("_reach"),
        min_by("_stop", struct(cost, "_stop")).alias("_cheapest"),
    )
    neighbourhoods = (
        LookupTable(route_stats)
        .join(ranked, ["_route"])
        .filter(is_near | (col("_stop") == col("_cheapest")))
    )
    return materialise(neighbourhoods.select(*unvisited.columns, "_head", "_reach"))
