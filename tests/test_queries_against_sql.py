"""Check that every query with a SQL equivalent returns the same result as that SQL run in DuckDB."""

import duckdb
import pytest

from roadrisk.plans import (
    events,
    events_sql,
    layers,
    layers_sql,
    reports,
    reports_sql,
    risk,
    risk_sql,
    routes,
    routes_sql,
    sheets,
    sheets_sql,
    streams,
)
from roadrisk.schemas import TABLES
from tests.frames import assert_same_rows, collect_tuples

SQL_BY_QUERY = {
    events.pull_event_feed: events_sql.ACCEPTED_FEED_EVENTS,
    events.list_countries: events_sql.COUNTRY_LIST,
    events.resolve_places: events_sql.RESOLVED_PLACES,
    events.recent_events: events_sql.RECENT_EVENTS,
    events.clean_events: events_sql.CLEAN_EVENTS,
    events.events_to_monthly: events_sql.MONTHLY_EVENTS,
    events.upsert_event_revisions: events_sql.EVENT_REVISIONS,
    events.event_map_frames: events_sql.MAP_FRAMES,
    events.event_reporting_delays: events_sql.REPORTING_DELAYS,
    events.event_hotspot_clusters: events_sql.HOTSPOTS,
    events.approx_hotspot_places: events_sql.MOST_REPORTED_PLACES,
    sheets.match_resources: sheets_sql.MATCHING_RESOURCES,
    sheets.preferred_resource: sheets_sql.PREFERRED_RESOURCES,
    sheets.changed_resources: sheets_sql.PENDING_DOWNLOADS,
    sheets.refresh_area_datasets: sheets_sql.REFRESHED_MANIFEST,
    sheets.tidy_area_monthly: sheets_sql.CURRENT_AREA_MONTHLY,
    sheets.invalid_month_rows: sheets_sql.INVALID_MONTH_ROWS,
    sheets.country_monthly: sheets_sql.COUNTRY_MONTHLY,
    sheets.country_series: sheets_sql.COUNTRY_SERIES,
    sheets.reconcile_country_monthly: sheets_sql.RECONCILED_COUNTRY_MONTHS,
    sheets.monthly_revisions: sheets_sql.MONTHLY_REVISIONS,
    sheets.stage_and_expire_loads: sheets_sql.RETAINED_STAGING_ROWS,
    sheets.sync_monthly_clean: sheets_sql.CLEAN_WITH_EXISTING_ROWS,
    sheets.dedup_latest_monthly: sheets_sql.COMPACTED_MONTHLY,
    reports.monthly_totals: reports_sql.MONTHLY_TOTALS,
    reports.last_twelve_months_view: reports_sql.LAST_TWELVE_MONTHS,
    reports.dashboard_extract: reports_sql.DASHBOARD_ROWS,
    reports.headline_totals: reports_sql.HEADLINE_TOTALS,
    reports.dashboard_all_filters: reports_sql.TOTALS_FOR_ALL_FILTERS,
    reports.distinct_regions: reports_sql.REGION_LIST,
    reports.monthly_metric_series: reports_sql.METRIC_SERIES,
    reports.area_month_heatmap: reports_sql.AREA_MONTH_GRID,
    reports.top_areas: reports_sql.TOP_AREAS,
    reports.top_regions: reports_sql.TOP_REGIONS,
    reports.top_months: reports_sql.TOP_MONTHS,
    reports.region_month_pivot: reports_sql.REGION_EVENT_MATRIX,
    reports.ranked_fatality_pivot: reports_sql.REGION_FATALITY_MATRIX,
    layers.road_counts_by_type: layers_sql.ROAD_COUNTS,
    layers.enrich_monthly_with_areas: layers_sql.MONTHLY_ROWS_WITH_AREAS,
    layers.enrich_events_with_areas: layers_sql.EVENTS_WITH_AREAS,
    layers.events_to_area_monthly: layers_sql.AREA_MONTHLY_EVENTS,
    layers.area_label_agreement: layers_sql.LABEL_AGREEMENT,
    risk.area_event_rates: risk_sql.AREA_RATES,
    risk.validate_risk_rmse: risk_sql.RECENT_RATE_ERROR,
    risk.tune_rate_prior: risk_sql.PRIOR_ERRORS,
    risk.backtest_event_rates: risk_sql.BACKTEST_ERRORS,
    routes.route_cost_matrix: routes_sql.COST_MATRIX,
    routes.greedy_routes: routes_sql.GREEDY_ROUTES,
    streams.stream_event_feed: events_sql.LATEST_FEED_EVENTS,
    streams.stream_events_to_monthly: events_sql.MONTHLY_EVENTS,
    streams.stream_fortnight_counts: events_sql.FORTNIGHT_COUNTS,
    streams.stream_sync_monthly_clean: sheets_sql.CLEAN_FROM_LOADS,
    streams.stream_area_event_rates: risk_sql.AREA_RATES,
}


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, database, query):
    actual = query(spark, data_dir)
    expected = database.sql(SQL_BY_QUERY[query])
    assert actual.columns == expected.columns
    assert_same_rows(collect_tuples(actual), expected.fetchall())
