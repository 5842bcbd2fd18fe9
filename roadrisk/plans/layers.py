"""Named queries over road and boundary layers, and their spatial joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.jobs import exports
from roadrisk.jobs import layers as jobs
from roadrisk.operators import areas, boundaries, proximity, roads
from roadrisk.operators.events import get_latest_versions
from roadrisk.plans import REPORT_DATE
from roadrisk.schemas import POSITION
from roadrisk.session import checkpoint
from roadrisk.sinks.warehouse import Warehouse
from roadrisk.sources.tables import read_files_of_kind, read_table, read_tables


def load_road_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from all readable road shapefiles."""
    layers = read_files_of_kind(spark, data_dir, "layer_files", "roads")
    return jobs.load_road_layers(
        layers, Warehouse.scratch(spark), allow_empty=True
    ).drop("attributes")


def load_boundary_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from all readable boundary shapefiles as multipolygons."""
    layers = read_files_of_kind(spark, data_dir, "layer_files", "boundaries")
    return jobs.load_boundary_layers(
        layers, Warehouse.scratch(spark), allow_empty=True
    ).drop("area_id", "attributes")


def load_layer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable shapefiles as roads and boundaries, and return every record's attributes."""
    return jobs.load_all_layers(
        read_table(spark, data_dir, "layer_files"),
        Warehouse.scratch(spark),
        allow_empty=True,
    )


def audit_area_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report districts that touch or overlap, and the monthly rows double-counted by each overlap."""
    return boundaries.audit_boundaries(
        *read_tables(spark, data_dir, "admin_areas", "area_months")
    )


def bootstrap_road_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import roads, rebuild the dependent layers, and return the roads as numbered single-part lines."""
    layers = read_files_of_kind(spark, data_dir, "layer_files", "roads")
    events = read_table(spark, data_dir, "events_raw")
    numbered = jobs.bootstrap_road_layers(
        layers, events, Warehouse.scratch(spark), allow_empty=True
    )
    return numbered.select(
        numbered["road_id"].alias("id"),
        "layer_id",
        "record_no",
        "highway",
        "srid",
        "geom",
    )


def road_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count road segments per class, sorted by descending count."""
    return roads.road_counts_by_type(read_table(spark, data_dir, "road_segments"))


def road_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's midpoint, length and bounding box."""
    measured = jobs.refresh_measured_roads(
        read_table(spark, data_dir, "road_segments"), Warehouse.scratch(spark)
    )
    return measured.select(
        "road_id", "lon", "lat", "length_m", "min_lon", "min_lat", "max_lon", "max_lat"
    )


def simplify_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the simplified road layer for map rendering."""
    return jobs.refresh_simplified_roads(
        read_table(spark, data_dir, "road_segments"), Warehouse.scratch(spark)
    )


def export_primary_road_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export primary roads as GeoJSON for the map client and return the features."""
    return exports.export_road_map(
        read_table(spark, data_dir, "road_segments"), Warehouse.scratch(spark)
    )


def export_road_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write roads clipped to map tiles at zooms 5 to 12, and return the road count and line length per tile."""
    return exports.export_road_tiles(
        read_table(spark, data_dir, "road_segments"), Warehouse.scratch(spark)
    )


def offline_map_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one offline map package per region and return the package index."""
    inputs = read_tables(
        spark, data_dir, "road_segments", "admin_areas", "area_months", "events_raw"
    )
    return exports.export_map_packages(*inputs, Warehouse.scratch(spark), REPORT_DATE)


def enrich_monthly_with_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each monthly row with its point geometry and every district that contains it."""
    monthly, boundaries = read_tables(spark, data_dir, "area_months", "admin_areas")
    enriched = jobs.refresh_enriched_monthly(
        monthly, boundaries, Warehouse.scratch(spark)
    )
    return enriched.select(
        "row_id",
        "area_id",
        "month_start",
        "events",
        "fatalities",
        "geom",
        *areas.AREA_NAMES,
    )


def enrich_events_with_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event's latest position to every district that contains it."""
    events, boundaries = read_tables(spark, data_dir, "events_raw", "admin_areas")
    enriched = areas.AreaIndex(boundaries).locate(
        get_latest_versions(events, *POSITION), costly=True
    )
    return enriched.select("event_id", "area_id", *POSITION, *areas.AREA_NAMES)


def events_to_area_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geolocated events by district and month."""
    return areas.events_to_area_monthly(
        *read_tables(spark, data_dir, "events_raw", "admin_areas")
    )


def area_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per country, how often an event's reported district matches the district that contains it."""
    return areas.area_label_agreement(
        *read_tables(spark, data_dir, "events_raw", "admin_areas")
    )


def roads_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each primary road to the districts it crosses, touches or lies within."""
    segments, boundaries = read_tables(spark, data_dir, "road_segments", "admin_areas")
    road_areas = areas.join_roads_to_areas(
        roads.filter_roads_by_class(segments), boundaries
    )
    return road_areas.select("road_id", "area_id", "admin2", "lon", "lat", "length_m")


def events_near_primary_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event row to every primary road within 5 km."""
    events, segments = read_tables(spark, data_dir, "events_raw", "road_segments")
    return jobs.refresh_proximity_view(events, segments, Warehouse.scratch(spark)).drop(
        "event_geom"
    )


def nearest_primary_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each event's nearest primary road within 5 km, if any."""
    events, segments = read_tables(spark, data_dir, "events_raw", "road_segments")
    latest = checkpoint(get_latest_versions(events, *POSITION))
    return proximity.nearest_road(latest, roads.filter_lines_by_class(segments)).select(
        "event_id", "road_id", "distance_m"
    )


def road_monthly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events and fatalities near each primary road by month."""
    events, segments = read_tables(spark, data_dir, "events_raw", "road_segments")
    return proximity.road_monthly_exposure(
        events, roads.filter_lines_by_class(segments)
    )
