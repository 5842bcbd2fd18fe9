"""Named queries over the event feed and the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.functions.dates import first_of_month
from roadrisk.jobs import events as jobs
from roadrisk.operators import events, hotspots, places, profiles
from roadrisk.operators.roads import filter_lines_by_class
from roadrisk.plans import REPORT_DATE
from roadrisk.sinks.warehouse import Warehouse
from roadrisk.sources.tables import read_files_of_kind, read_table, read_tables

WATCHED_PLACES = ("Ostrevane", "eastern_africa")

_DETAIL_COLUMNS = ("event_type", "fatalities", "longitude", "latitude")


def pull_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events from valid feed pulls into the raw events table and dated CSV snapshots, and return them."""
    pulls, countries = read_tables(spark, data_dir, "feed_pulls", "country_codes")
    landed = jobs.pull_event_feed(
        pulls, countries, Warehouse.scratch(spark), allow_empty=True
    )
    return landed.select(
        "pull_id",
        "element_no",
        "event_id",
        "event_date",
        "iso",
        "country",
        *_DETAIL_COLUMNS,
        "notes",
    )


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's countries sorted by name, read from a newly written CSV cache."""
    countries = read_table(spark, data_dir, "country_codes")
    return places.list_countries(
        jobs.cache_countries(countries, Warehouse.scratch(spark))
    )


def resolve_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each place name requested by a pull to a country or region code, or mark it as missing."""
    pulls, countries = read_tables(spark, data_dir, "feed_pulls", "country_codes")
    return places.resolve_places(places.explode_requested_places(pulls), countries)


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw event rows from the last 14 days in ``WATCHED_PLACES``."""
    raw, countries = read_tables(spark, data_dir, "events_raw", "country_codes")
    recent = places.recent_events(raw, countries, WATCHED_PLACES, REPORT_DATE)
    return recent.select(
        "event_id",
        "event_date",
        "iso",
        "country",
        "region_code",
        *_DETAIL_COLUMNS,
        "pulled_at",
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed event rows for analysis."""
    cleaned = events.clean_events(read_table(spark, data_dir, "events_raw"))
    return cleaned.select(
        "event_id",
        "pulled_at",
        "iso",
        "country",
        "event_date",
        "year",
        "month",
        "fatalities",
    )


def events_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events and fatalities by country and month from the raw events table."""
    return jobs.refresh_monthly_events(
        read_table(spark, data_dir, "events_raw"), Warehouse.scratch(spark)
    )


def event_snapshots_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events and fatalities by country and month from landed CSV snapshots."""
    files = read_files_of_kind(spark, data_dir, "sheet_files", "event_snapshot")
    return jobs.monthly_events_from_snapshots(
        files, Warehouse.scratch(spark), allow_empty=True
    )


def upsert_event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's latest version, with its first pull timestamp and pull count.

    Pulls before the report date are written first, and the remaining pulls are then upserted into that table.
    """
    raw = read_table(spark, data_dir, "events_raw").select(
        "event_id", "event_date", "iso", *_DETAIL_COLUMNS, "pulled_at"
    )
    warehouse = Warehouse.scratch(spark)
    is_initial_load = raw["pulled_at"] < REPORT_DATE
    jobs.upsert_event_revisions(raw.filter(is_initial_load), warehouse)
    return jobs.upsert_event_revisions(raw.filter(~is_initial_load), warehouse)


def event_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by month, type and grid cell for the frames of the animated event map."""
    return events.event_map_frames(read_table(spark, data_dir, "events_raw"))


def event_reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving events per country that missed the feed's 14-day lookback window."""
    return events.reporting_delays(read_table(spark, data_dir, "events_raw"))


def _read_past_year(spark: SparkSession, data_dir: str) -> DataFrame:
    current = events.get_current_events(read_table(spark, data_dir, "events_raw"))
    return current.filter(
        current["event_date"] >= first_of_month(REPORT_DATE, months_back=11)
    )


def event_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the past year's events into hotspots to use as avoidance zones."""
    return hotspots.event_hotspots(_read_past_year(spark, data_dir))


def roads_near_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the primary roads within 5 km of each of the past year's hotspots."""
    lines = filter_lines_by_class(read_table(spark, data_dir, "road_segments"))
    return hotspots.roads_near_hotspots(
        hotspots.cluster_dense_points(_read_past_year(spark, data_dir)), lines
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event and position counts per country and month."""
    return profiles.distinct_event_estimates(read_table(spark, data_dir, "events_raw"))


def approx_fatality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fatality quantiles for each event type."""
    return profiles.fatality_quantiles(read_table(spark, data_dir, "events_raw"))


def approx_hotspot_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently reported places per country."""
    return profiles.most_reported_places(read_table(spark, data_dir, "events_raw"))
