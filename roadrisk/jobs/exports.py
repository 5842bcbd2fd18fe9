"""Jobs that publish user-facing outputs: report tables, CSV extracts and map layers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadrisk.operators import reports
from roadrisk.operators.map_packages import package_features, package_index
from roadrisk.operators.roads import (
    PRIMARY_CLASSES,
    filter_lines_by_class,
    road_features,
)
from roadrisk.operators.routing import plan_routes, route_features, route_layers
from roadrisk.operators.tiles import (
    TILE_KEY,
    ZOOM_LEVELS,
    clip_roads_to_tiles,
    tile_index,
)
from roadrisk.session import checkpoint
from roadrisk.sinks.files import write_csv, write_geojson
from roadrisk.sinks.warehouse import RangePartitioning, Warehouse
from roadrisk.skew import skew_aware_sort

log = logging.getLogger(__name__)

LAST_TWELVE_MONTHS = "last_twelve_months"
DASHBOARD_EXTRACT = "dashboard_extract"
EVENT_MATRIX = "region_month_events"
FATALITY_MATRIX = "region_month_fatalities"
ROAD_MAP = "road_map"
ROAD_TILES = "road_tiles"
ROAD_TILE_INDEX = "road_tile_index"
MAP_PACKAGES = "map_packages"
MAP_PACKAGE_INDEX = "map_package_index"

EXTRACT_COLUMNS = ("row_id", "month_start", "admin1", "admin2", "events", "fatalities")


def refresh_last_twelve_months(
    monthly: DataFrame, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Replace the view of monthly totals starting twelve months before the month of ``as_of``."""
    return warehouse.replace(
        LAST_TWELVE_MONTHS, reports.trailing_monthly_totals(monthly, as_of)
    ).orderBy("month_start")


def export_dashboard_extract(
    monthly: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    months: int = 12,
    admin1: str | None = None,
) -> DataFrame:
    """Replace the analysts' CSV extract with the rows that the dashboard shows for these filters."""
    window = reports.dashboard_window(monthly, as_of, months, admin1)
    extract = window.select(
        *(name for name in EXTRACT_COLUMNS if name in window.columns)
    )
    if extract.isEmpty():
        log.warning(
            "No rows in the last %d months as of %s for %s",
            months,
            as_of,
            admin1 or "any region",
        )
    with warehouse.release() as release:
        release.export(DASHBOARD_EXTRACT, lambda folder: write_csv(extract, folder))
    return extract


def refresh_event_matrix(
    monthly: DataFrame, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Replace the region-by-month pivot table of the past year's events, and return the matrix in array form."""
    matrix = checkpoint(
        reports.region_month_matrix(reports.trailing_months(monthly, as_of), "events")
    )
    warehouse.replace(EVENT_MATRIX, reports.pivot_by_month(matrix, "events"))
    return matrix


def refresh_fatality_matrix(
    monthly: DataFrame, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Like :func:`refresh_event_matrix` for fatalities, with a twelve-month lookback and the highest totals first."""
    matrix = reports.ranked_region_matrix(
        reports.trailing_months(monthly, as_of, months_back=12), "fatalities"
    )
    warehouse.replace(FATALITY_MATRIX, reports.pivot_by_month(matrix, "fatalities"))
    return matrix


def export_road_map(
    roads: DataFrame,
    warehouse: Warehouse,
    classes: Sequence[str] = PRIMARY_CLASSES,
    limit: int | None = None,
) -> DataFrame:
    """Replace the GeoJSON export of roads in the given classes, and return its features."""
    features = road_features(filter_lines_by_class(roads, classes, limit))
    with warehouse.release() as release:
        release.export(ROAD_MAP, lambda folder: write_geojson(features, folder))
    return features


def export_route_layers(
    stops: DataFrame,
    folder: str,
    risk_weight: float = 1.0,
    method: str = "greedy",
    run_at: datetime | None = None,
) -> DataFrame:
    """Plan every route and write its features as newline-delimited GeoJSON to ``<folder>/routes_<UTC time>``.

    Only the returned DataFrame aggregates each route's layers into a single row, and it is evaluated lazily.
    """
    output_path = (
        f"{folder}/routes_{(run_at or datetime.now(UTC)).astimezone(UTC):%Y%m%d_%H%M%S}"
    )
    routes = checkpoint(plan_routes(stops, risk_weight=risk_weight, method=method))
    log.info("Writing route layers to %s", output_path)
    write_geojson(route_features(routes), output_path)
    return route_layers(routes)


def export_road_tiles(
    roads: DataFrame, warehouse: Warehouse, zooms: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Replace the table of roads clipped to map tiles together with its index, and return the index.

    Each file holds one zoom level of one strip of roads, sorted by tile, so a single-tile query can skip unrelated
    files and row groups. The clipped roads are many times the layer's size, so the task that clips them also writes
    them, avoiding a shuffle.
    """
    sorted_segments = skew_aware_sort(
        clip_roads_to_tiles(roads, zooms), *TILE_KEY, within_partitions=True
    )
    with warehouse.release() as release:
        segments = release.replace(
            ROAD_TILES, sorted_segments, RangePartitioning(col("zoom"), by_value=True)
        )
        return release.replace(ROAD_TILE_INDEX, tile_index(segments))


def export_map_packages(
    roads: DataFrame,
    areas: DataFrame,
    monthly: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    as_of: date,
) -> DataFrame:
    """Replace the offline map packages, one folder of GeoJSON per region, and return the package index."""
    features = checkpoint(package_features(roads, areas, monthly, events, as_of))
    with warehouse.release() as release:
        release.export(
            MAP_PACKAGES,
            lambda folder: write_geojson(features, folder, partition_by=["package"]),
        )
        return release.replace(MAP_PACKAGE_INDEX, package_index(features))
