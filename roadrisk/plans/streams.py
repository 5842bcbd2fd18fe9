"""Named streaming queries. Each processes all files of an input table and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.jobs.staging import CLEAN
from roadrisk.operators.staging import CLEAN_COLUMNS
from roadrisk.plans import RETENTION_DATE
from roadrisk.sinks.warehouse import Warehouse
from roadrisk.sources.tables import read_table, table_path
from roadrisk.streaming import events, monthly
from roadrisk.streaming.runner import read_parquet_stream


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(spark, data_dir, table), table)


def stream_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed responses and return the latest version of each event."""
    warehouse = Warehouse.scratch(spark)
    events.stream_event_feed(
        _read_table_stream(spark, data_dir, "feed_pulls"), warehouse
    ).awaitTermination()
    latest_events = warehouse.read(events.FEED_EVENTS)
    return latest_events.select(
        "event_id",
        "pull_id",
        "pulled_at",
        "event_date",
        "iso",
        "fatalities",
        "longitude",
        "latitude",
    )


def stream_events_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return the monthly country totals."""
    warehouse = Warehouse.scratch(spark)
    events.stream_monthly_events(
        _read_table_stream(spark, data_dir, "events_raw"), warehouse
    ).awaitTermination()
    return warehouse.read(events.LIVE_MONTHLY_EVENTS)


def stream_road_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return each primary road's count of distinct nearby events and latest report time."""
    warehouse = Warehouse.scratch(spark)
    roads = read_table(spark, data_dir, "road_segments")
    events.stream_road_event_counts(
        _read_table_stream(spark, data_dir, "events_raw"), roads, warehouse
    ).awaitTermination()
    return warehouse.read(events.ROAD_EVENT_COUNTS)


def stream_fortnight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return distinct event counts per country over a two-week window that slides daily."""
    warehouse = Warehouse.scratch(spark)
    events.stream_fortnight_counts(
        _read_table_stream(spark, data_dir, "events_raw"), warehouse
    ).awaitTermination()
    return warehouse.read(events.FORTNIGHT_COUNTS)


def stream_sync_monthly_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream monthly loads and return the clean monthly table."""
    warehouse = Warehouse.scratch(spark)
    raw_loads = _read_table_stream(spark, data_dir, "monthly_sheets")
    monthly.stream_monthly_clean(
        raw_loads, warehouse, as_of=RETENTION_DATE
    ).awaitTermination()
    return warehouse.read(CLEAN).select(*CLEAN_COLUMNS)


def stream_area_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream monthly rows and return the district event rates."""
    warehouse = Warehouse.scratch(spark)
    areas = read_table(spark, data_dir, "admin_areas")
    monthly.stream_area_event_rates(
        _read_table_stream(spark, data_dir, "area_months"), areas, warehouse
    ).awaitTermination()
    return warehouse.read(monthly.AREA_RATES)
