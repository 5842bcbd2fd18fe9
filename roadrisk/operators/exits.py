"""Risk-weighted shortest paths over the road network, from every junction to a low-risk district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from roadrisk.functions.geodesy import line_length_m
from roadrisk.functions.planar import is_line
from roadrisk.operators.areas import AreaIndex, ensure_area_index
from roadrisk.operators.roads import end_vertex, junction_key
from roadrisk.operators.shortest_paths import LINKS_PER_PARTITION, least_cost_paths
from roadrisk.session import checkpoint, repartition_small_input
from roadrisk.skew import LookupTable


def safest_exit_routes(
    roads: DataFrame,
    areas: DataFrame | AreaIndex,
    rates: DataFrame,
    rate_weight: float = 1.0,
    safe_rate: float = 1.0,
    links_per_partition: int = LINKS_PER_PARTITION,
) -> DataFrame:
    """Return each junction's ``lon``, ``lat``, minimum ``cost`` to a safe junction, and the ``next_road_id`` to take.

    Roads of any class connect their endpoints in both directions. A road's cost is its length in kilometres times
    ``1 + rate_weight * r``, where ``r`` is the highest of the ``rates`` of the areas it intersects. A junction is safe
    if at least one area containing it has a rate and all such rates are below ``safe_rate``. A safe junction has cost
    0, a junction with no path to a safe one has a null cost, and neither has a next road.
    """
    if rate_weight < 0:
        raise ValueError("rate_weight must not be negative")
    areas = ensure_area_index(areas)
    rates = LookupTable(rates.select(col("admin2").alias("admin2_name"), "pred_rate"))
    lines = checkpoint(
        repartition_small_input(roads.select("road_id", "geom")).filter(is_line())
    )

    def get_max_rate(area_matches: DataFrame, key: str) -> DataFrame:
        return (
            rates.join(area_matches, ["admin2_name"], costly=True)
            .groupBy(key)
            .agg(F.max("pred_rate").alias("rate"))
        )

    first_vertex = end_vertex(1)
    last_vertex = end_vertex(-1)
    endpoints = lines.select(explode(array(first_vertex, last_vertex)).alias("at"))
    junctions = checkpoint(
        endpoints.groupBy(junction_key(col("at")).alias("node")).agg(
            F.min("at").alias("at")
        )
    )
    safe_junctions = get_max_rate(
        areas.locate(junctions, "inner", ("at.x", "at.y")), "node"
    ).filter(col("rate") < safe_rate)

    roads_with_rates = lines.join(
        get_max_rate(areas.met_by(lines), "road_id").hint("merge"), "road_id", "left"
    ).fillna(0, "rate")
    links = roads_with_rates.select(
        col("road_id").alias("link"),
        junction_key(first_vertex).alias("src"),
        junction_key(last_vertex).alias("dst"),
        (line_length_m("geom") / 1000 * (1 + rate_weight * col("rate"))).alias("cost"),
        first_vertex["x"].alias("lon"),
        first_vertex["y"].alias("lat"),
    )
    routes = junctions.join(
        least_cost_paths(links, safe_junctions, links_per_partition), "node", "left"
    )
    return routes.select("at.x", "at.y", "cost", "next_link").toDF(
        "lon", "lat", "cost", "next_road_id"
    )
