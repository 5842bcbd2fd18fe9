"""Group road segments into corridors by shared endpoints, and score each corridor's risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct

from roadrisk.functions.geodesy import line_length_m
from roadrisk.operators.components import connected_components
from roadrisk.operators.proximity import DEFAULT_RADIUS_M, events_near_roads
from roadrisk.operators.roads import end_vertex, junction_key, per_metre
from roadrisk.schemas import POSITION
from roadrisk.session import checkpoint
from roadrisk.skew import salted_join


def with_corridors(lines: DataFrame) -> DataFrame:
    """Add a ``corridor`` label shared by lines connected through equal endpoints. Crossings do not connect lines."""
    src = junction_key(end_vertex(1))
    dst = junction_key(end_vertex(-1))
    labels = connected_components(lines.select(src.alias("src"), dst.alias("dst")))
    labelled = salted_join(lines.withColumn("node", src), labels, ["node"], "left")
    return labelled.select(
        *lines.columns, coalesce("component", "node").alias("corridor")
    )


def corridor_risk(
    lines: DataFrame, events: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Return each corridor's road count, length, distinct nearby event count and events per metre.

    A corridor is identified by its lowest road id.
    """
    corridor_roads = checkpoint(with_corridors(lines.select("road_id", "geom")))
    corridors = corridor_roads.groupBy("corridor").agg(
        F.min("road_id").alias("corridor_id"),
        count("*").alias("roads"),
        F.sum(line_length_m("geom")).alias("length_m"),
    )
    nearby_events = events_near_roads(
        events.select("event_id", *POSITION), corridor_roads, radius_m, by=["corridor"]
    )
    event_counts = nearby_events.groupBy("corridor").agg(
        count_distinct("event_id").alias("events")
    )
    corridor_stats = corridors.join(event_counts, "corridor", "left").fillna(
        0, "events"
    )
    return corridor_stats.withColumn("risk", per_metre("events")).drop("corridor")
