"""Build the contents of offline map packages, each holding everything a field device needs to render one region."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    concat_ws,
    count_if,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    substring,
)

from roadrisk.functions import geojson
from roadrisk.functions.planar import is_line, make_point
from roadrisk.functions.text import parse_fatalities
from roadrisk.operators.areas import AreaIndex
from roadrisk.operators.events import (
    LOOKBACK_DAYS,
    get_current_events,
    in_lookback_window,
)
from roadrisk.operators.risk import road_segment_risk
from roadrisk.operators.roads import simplify_roads
from roadrisk.session import repartition_small_input

LAYERS = ("roads", "boundaries", "events")


def package_features(
    roads: DataFrame,
    areas: DataFrame,
    monthly: DataFrame,
    events: DataFrame,
    as_of: date,
    days_back: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return one GeoJSON ``feature`` per row, with its ``layer``, region and filesystem-safe ``package`` name.

    A region's package contains its district boundaries, the simplified roads of every class that intersect them (with
    their maximum predicted risk in the region), and the current events inside them from the last ``days_back`` days.
    """
    area_index = AreaIndex(areas)
    lines = repartition_small_input(roads.filter(is_line()))

    def build_layer(
        name: str, df: DataFrame, geometry: Column, *properties: str
    ) -> DataFrame:
        labelled = df.filter(col("admin1_name").isNotNull()).withColumn(
            "layer", lit(name)
        )
        return labelled.select(
            "admin1_name",
            "layer",
            geojson.feature(geometry, "layer", *properties).alias("feature"),
        )

    risks = (
        road_segment_risk(lines, area_index, monthly)
        .groupBy("road_id", "admin1_name")
        .agg(F.max("risk").alias("risk"))
    )
    scored_roads = simplify_roads(
        lines.select("road_id", "highway", "road_name", "geom")
    ).join(risks, "road_id")
    non_empty_areas = areas.filter(array_size("geom") > 0)
    recent_events = (
        get_current_events(events, "event_type", "fatalities")
        .filter(in_lookback_window(as_of, days_back))
        .withColumn("fatalities", parse_fatalities("fatalities"))
    )
    located_events = (
        area_index.locate(recent_events, "inner", costly=True)
        .drop("area_id", "admin2_name")
        .distinct()
    )
    event_geometry = geojson.point(make_point("longitude", "latitude"))
    layers = (
        build_layer(
            "roads",
            scored_roads,
            geojson.line_string("geom"),
            "road_id",
            "highway",
            "road_name",
            "risk",
        ),
        build_layer(
            "boundaries",
            non_empty_areas,
            geojson.multi_polygon("geom"),
            "area_id",
            "admin2_name",
        ),
        build_layer(
            "events",
            located_events,
            event_geometry,
            "event_id",
            "event_date",
            "event_type",
            "fatalities",
        ),
    )
    return reduce(DataFrame.unionByName, layers).withColumn(
        "package", _package_name("admin1_name")
    )


def _package_name(region_col: str) -> Column:
    """Build a short ASCII slug. A hash suffix distinguishes regions that differ only in case, accents or script."""
    slug = btrim(
        substring(regexp_replace(lower(region_col), "[^a-z0-9]+", "-"), 1, 40), lit("-")
    )
    return concat_ws("-", nullif(slug, lit("")), substring(md5(region_col), 1, 16))


def package_index(features: DataFrame) -> DataFrame:
    """Return each region's package name, feature count per layer and ``size_bytes``."""
    layer_counts = (count_if(col("layer") == layer).alias(layer) for layer in LAYERS)
    size_bytes = F.sum(octet_length("feature") + 1).alias("size_bytes")
    return features.groupBy("admin1_name", "package").agg(*layer_counts, size_bytes)
