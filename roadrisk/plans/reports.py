"""Named queries for the dashboard and the monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.jobs import exports
from roadrisk.operators import reports
from roadrisk.plans import REPORT_DATE
from roadrisk.sinks.warehouse import Warehouse
from roadrisk.sources.tables import read_table


def _read_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_months")


def _read_past_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trailing_months(_read_monthly(spark, data_dir), REPORT_DATE)


def _read_dashboard_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_window(_read_monthly(spark, data_dir), REPORT_DATE)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum events and fatalities by month over the full history."""
    return reports.monthly_totals(_read_monthly(spark, data_dir))


def last_twelve_months_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the materialised view of monthly totals, starting twelve months before the report month."""
    return exports.refresh_last_twelve_months(
        _read_monthly(spark, data_dir), Warehouse.scratch(spark), REPORT_DATE
    )


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard rows as a CSV download for analysts and return them."""
    return exports.export_dashboard_extract(
        _read_monthly(spark, data_dir), Warehouse.scratch(spark), REPORT_DATE
    )


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum events and fatalities over the dashboard window."""
    return reports.headline_totals(_read_dashboard_window(spark, data_dir))


def dashboard_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline totals for every combination of the month range and region filters."""
    return reports.totals_for_all_filters(_read_past_year(spark, data_dir))


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct regions for the dashboard's region filter."""
    return reports.distinct_regions(_read_past_year(spark, data_dir))


def monthly_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly event and fatality series for the dashboard's line chart."""
    return reports.metric_series(_read_dashboard_window(spark, data_dir))


def area_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense grid of event counts by district and month for the dashboard's heatmap."""
    return reports.area_month_heatmap(_read_dashboard_window(spark, data_dir))


def top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten districts by event count in the dashboard window."""
    return reports.top_areas(_read_dashboard_window(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by event count in the past year."""
    return reports.top_regions(_read_past_year(spark, data_dir))


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten months by event count in the past year."""
    return reports.top_months(_read_past_year(spark, data_dir))


def region_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past year's event counts by region and month, and write a table pivoted by month."""
    return exports.refresh_event_matrix(
        _read_monthly(spark, data_dir), Warehouse.scratch(spark), REPORT_DATE
    )


def ranked_fatality_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fatalities per region, ranked by descending total, and write a table pivoted by month."""
    return exports.refresh_fatality_matrix(
        _read_monthly(spark, data_dir), Warehouse.scratch(spark), REPORT_DATE
    )
