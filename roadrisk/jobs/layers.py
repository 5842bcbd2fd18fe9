"""Jobs that load road and boundary layers, and rebuild the tables that join them to events."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    posexplode,
    size,
    when,
    xxhash64,
)

from roadrisk.functions.planar import make_point
from roadrisk.functions.simplify import MAP_TOLERANCE_DEGREES
from roadrisk.jobs.loading import loading
from roadrisk.operators.areas import AreaIndex, enrich_with_areas
from roadrisk.operators.numbering import assign_ids, get_max_id
from roadrisk.operators.proximity import DEFAULT_RADIUS_M, events_near_roads
from roadrisk.operators.roads import (
    filter_lines_by_class,
    with_measures_and_bounds,
    simplify_roads,
    to_linestrings,
)
from roadrisk.operators.screening import (
    ValidationResult,
    split_by_validity,
    validate_files,
)
from roadrisk.schemas import POSITION
from roadrisk.session import checkpoint, repartition_small_input
from roadrisk.sinks.files import prepare_geo_layer
from roadrisk.sinks.warehouse import Release, Warehouse
from roadrisk.skew import LookupTable
from roadrisk.sources.shapefiles import (
    BoundaryNames,
    to_boundaries,
    to_roads,
    get_attribute,
    read_shapefiles,
)

log = logging.getLogger(__name__)

IMPORTED_ROADS = "roads_imported"
ROAD_BACKUP = "roads_backup"
ROADS = "road_segments"
SIMPLIFIED_ROADS = "roads_simplified"
MEASURED_ROADS = "roads_measured"
BOUNDARIES = "admin_areas"
UNNAMED_BOUNDARIES = "admin_areas_unnamed"
ENRICHED_MONTHLY = "monthly_enriched"
PROXIMITY = "events_near_primary_roads"
PROXIMITY_LINES = "events_near_primary_roads_lines"

_RECORD_KEY = ("layer_id", "record_no")


def _layer_columns(layers: DataFrame, *extra_columns: str) -> DataFrame:
    payload_columns = ["content"] if "content" in layers.columns else ["shp", "dbf"]
    return layers.select("layer_id", "file_name", *extra_columns, *payload_columns)


def _validate_layers(records: DataFrame) -> ValidationResult:
    accepted, rejected = validate_files(records, "layer_id")
    return ValidationResult(accepted.drop("file_name"), rejected)


def load_road_layers(
    layers: DataFrame, warehouse: Warehouse, allow_empty: bool = False
) -> DataFrame:
    """Replace the table of imported roads, with all their attributes, and its spatially sorted backup."""
    return _publish_roads(
        read_shapefiles(_layer_columns(layers)), warehouse, allow_empty
    )


def load_boundary_layers(
    layers: DataFrame,
    warehouse: Warehouse,
    allow_empty: bool = False,
    names: BoundaryNames = BoundaryNames(),
) -> DataFrame:
    """Replace the boundary table, keeping all attributes, and report layers missing any of the ``names`` fields.

    ``area_id`` is a hash of the layer ID and record number, so it is stable across runs.
    """
    return _publish_boundaries(
        read_shapefiles(_layer_columns(layers)), warehouse, allow_empty, names
    )


def load_all_layers(
    layers: DataFrame,
    warehouse: Warehouse,
    allow_empty: bool = False,
    names: BoundaryNames = BoundaryNames(),
) -> DataFrame:
    """Load road and boundary layers by ``kind``, decoding them once, and return one row per record and attribute.

    The result covers every readable layer, including those rejected for their geometry type.
    """
    kind = col("kind")
    records = checkpoint(
        read_shapefiles(
            _layer_columns(layers.filter(kind.isin("roads", "boundaries")), "kind")
        )
    )
    _publish_roads(records.filter(kind == "roads").drop("kind"), warehouse, allow_empty)
    _publish_boundaries(
        records.filter(kind == "boundaries").drop("kind"), warehouse, allow_empty, names
    )
    readable_records = split_by_validity(records, "layer_id").accepted
    fields = readable_records.select(
        *_RECORD_KEY, kind, posexplode("attributes").alias("at", "field")
    )
    attributes = fields.select(
        *_RECORD_KEY, (col("at") + 1).alias("field_no"), kind, "field.*"
    )
    return attributes.withColumnsRenamed({"name": "attribute", "type": "field_type"})


def _publish_roads(
    records: DataFrame, warehouse: Warehouse, allow_empty: bool
) -> DataFrame:
    validation = _validate_layers(to_roads(records))
    with loading(warehouse, IMPORTED_ROADS, validation, allow_empty) as release:
        roads = release.replace(IMPORTED_ROADS, validation.accepted.drop("shape_type"))
        release.replace(ROAD_BACKUP, prepare_geo_layer(roads))
    return roads


def _publish_boundaries(
    records: DataFrame, warehouse: Warehouse, allow_empty: bool, names: BoundaryNames
) -> DataFrame:
    validation = validate_files(to_boundaries(records, names), "layer_id")
    missing_fields = array_compact(
        array(*(when(get_attribute(name).isNull(), name) for name in names))
    ).alias("missing")
    missing_by_layer = validation.accepted.filter(col("record_no") == 1).select(
        "layer_id", "file_name", missing_fields
    )
    with loading(warehouse, BOUNDARIES, validation, allow_empty) as release:
        if example := release.replace(
            UNNAMED_BOUNDARIES, missing_by_layer.filter(size("missing") > 0)
        ).first():
            log.warning(
                "Some boundary layers lack names, such as %s; see %s",
                example.asDict(),
                UNNAMED_BOUNDARIES,
            )
        areas = validation.accepted.drop("file_name")
        return release.replace(
            BOUNDARIES, areas.select(xxhash64(*_RECORD_KEY).alias("area_id"), "*")
        )


def bootstrap_road_layers(
    layers: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    allow_empty: bool = False,
) -> DataFrame:
    """Replace the road table with linestrings and their IDs, and rebuild the simplified layer and proximity view.

    A layer containing any other geometry type is rejected. Records already in the road table keep their ``road_id``.
    """
    validation = _validate_layers(
        to_linestrings(to_roads(read_shapefiles(_layer_columns(layers))))
    )
    with loading(warehouse, ROADS, validation, allow_empty) as release:
        records, max_id = validation.accepted, 0
        if release.exists(ROADS):
            existing_ids = release.read(ROADS).select(
                col("road_id").alias("id"), *_RECORD_KEY
            )
            records, max_id = existing_ids.join(
                records, list(_RECORD_KEY), "right"
            ), get_max_id(existing_ids)
        records_with_ids = assign_ids(records, _RECORD_KEY, max_id).withColumnRenamed(
            "id", "road_id"
        )
        roads = release.replace(
            ROADS, records_with_ids.select("road_id", *validation.accepted.columns)
        )
        release.replace(
            SIMPLIFIED_ROADS, _simplified_layer(roads, MAP_TOLERANCE_DEGREES)
        )
        write_proximity_view(release, events, roads)
    return roads


def _simplified_layer(roads: DataFrame, tolerance: float) -> DataFrame:
    return simplify_roads(
        repartition_small_input(roads.select("road_id", "highway", "geom")), tolerance
    )


def refresh_simplified_roads(
    roads: DataFrame, warehouse: Warehouse, tolerance: float = MAP_TOLERANCE_DEGREES
) -> DataFrame:
    """Replace the simplified road layer used for map rendering."""
    return warehouse.replace(SIMPLIFIED_ROADS, _simplified_layer(roads, tolerance))


def refresh_measured_roads(roads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the road layer that stores each road's midpoint, length and extent with its geometry and attributes."""
    return warehouse.replace(
        MEASURED_ROADS, with_measures_and_bounds(repartition_small_input(roads))
    )


def refresh_enriched_monthly(
    monthly: DataFrame, areas: DataFrame | AreaIndex, warehouse: Warehouse
) -> DataFrame:
    """Replace the table of monthly rows enriched with their point geometries and containing areas."""
    return warehouse.replace(ENRICHED_MONTHLY, enrich_with_areas(monthly, areas))


def refresh_proximity_view(
    events: DataFrame,
    roads: DataFrame,
    warehouse: Warehouse,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Replace the view that joins every event row to each primary road within ``radius_m``, and return its pairs."""
    with warehouse.release() as release:
        write_proximity_view(release, events, roads, radius_m)
    return warehouse.read(PROXIMITY)


def write_proximity_view(
    release: Release,
    events: DataFrame,
    roads: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
) -> None:
    """Write the view as two tables: event-road pairs with the event's point, and one geometry row per road.

    A road in a busy town can match millions of events, so a single table would duplicate its geometry for each one.
    """
    lines = filter_lines_by_class(roads)
    event_rows = events.select("event_id", "pulled_at", "event_date", *POSITION)
    pairs = events_near_roads(event_rows, lines, radius_m).select(
        "road_id", *event_rows.columns, "distance_m"
    )
    release.replace(PROXIMITY, pairs.withColumn("event_geom", make_point(*POSITION)))
    release.replace(
        PROXIMITY_LINES, lines.select("road_id", col("geom").alias("road_geom"))
    )


def read_proximity_view(warehouse: Warehouse) -> DataFrame:
    """Read the event-road pairs with ``event_geom`` and ``road_geom``. Skewed road IDs are spread across tasks."""
    return LookupTable(warehouse.read(PROXIMITY_LINES)).join(
        warehouse.read(PROXIMITY), ["road_id"], "left"
    )
