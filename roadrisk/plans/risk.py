"""Named queries for district event rates, road risk and model validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.functions.dates import first_of_month
from roadrisk.jobs import daily
from roadrisk.jobs import risk as jobs
from roadrisk.operators import forecasts, priors, rates, risk
from roadrisk.operators.corridors import corridor_risk
from roadrisk.operators.proximity import road_monthly_exposure
from roadrisk.operators.roads import filter_lines_by_class, filter_roads_by_class
from roadrisk.plans import REPORT_DATE
from roadrisk.sinks.warehouse import Warehouse
from roadrisk.sources.tables import read_table, read_tables


def area_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected number of events per month for each district."""
    return rates.area_event_rates(
        *read_tables(spark, data_dir, "area_months", "admin_areas")
    )


def rate_credible_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's rate, 90% credible interval and probability of at least one event next month."""
    return rates.credible_intervals(read_table(spark, data_dir, "area_months"))


def validate_risk_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the district rates over the most recent months."""
    return jobs.validate_rates(
        *read_tables(spark, data_dir, "area_months", "admin_areas"), REPORT_DATE
    )


def fit_rate_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gamma prior to all districts' event counts by maximum likelihood."""
    return priors.fit_prior(read_table(spark, data_dir, "area_months"))


def tune_rate_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 25 candidate priors on a holdout period that starts the month before the report month."""
    return priors.tune_prior(
        read_table(spark, data_dir, "area_months"),
        first_of_month(REPORT_DATE, months_back=1),
    )


def backtest_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rate model, returning each month's error when fitted to earlier months only."""
    return forecasts.backtest_rates(read_table(spark, data_dir, "area_months"))


def area_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district-months whose event count has a tail probability below 0.5%, given the district's history."""
    return forecasts.surge_alerts(read_table(spark, data_dir, "area_months"))


def forecast_area_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-month-ahead event forecasts per district for the past year, alongside the full-history rate."""
    monthly = read_table(spark, data_dir, "area_months")
    return forecasts.forecast_area_events(
        monthly, since=first_of_month(REPORT_DATE, months_back=10)
    )


def road_segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict events per metre for each primary road in each district it intersects."""
    roads, areas, monthly = read_tables(
        spark, data_dir, "road_segments", "admin_areas", "area_months"
    )
    scored_roads = risk.road_segment_risk(filter_roads_by_class(roads), areas, monthly)
    return scored_roads.select(
        "road_id", "area_id", "lon", "lat", "length_m", "admin2", "pred_rate", "risk"
    )


def update_road_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return the predicted road risk table."""
    inputs = read_tables(spark, data_dir, "road_segments", "admin_areas", "area_months")
    return jobs.update_risk_table(*inputs, Warehouse.scratch(spark))


def event_based_road_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each primary road's risk using district rates fitted directly to geolocated events."""
    roads, areas, events = read_tables(
        spark, data_dir, "road_segments", "admin_areas", "events_raw"
    )
    return risk.event_based_road_risk(filter_lines_by_class(roads), areas, events)


def observed_road_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each primary road's observed risk: events within 5 km, per metre of road."""
    roads, events = read_tables(spark, data_dir, "road_segments", "events_raw")
    return risk.observed_road_risk(filter_roads_by_class(roads), events)


def riskiest_roads_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a watchlist of the top ten primary roads by observed risk in each region."""
    roads, areas, events = read_tables(
        spark, data_dir, "road_segments", "admin_areas", "events_raw"
    )
    ranked_roads = risk.riskiest_roads(
        risk.regional_road_risk(filter_lines_by_class(roads), areas, events)
    )
    return ranked_roads.select("admin1_name", "ranking", "road_id", "events", "risk")


def approx_risk_class_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quintile breaks of observed risk for primary roads."""
    roads, events = read_tables(spark, data_dir, "road_segments", "events_raw")
    return risk.risk_class_breaks(
        risk.observed_road_risk(filter_lines_by_class(roads), events)
    )


def predicted_vs_observed_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the district model's ranking of primary roads against their observed risk."""
    areas, monthly, events = read_tables(
        spark, data_dir, "admin_areas", "area_months", "events_raw"
    )
    lines = filter_lines_by_class(read_table(spark, data_dir, "road_segments"))
    return risk.compare_risks(
        risk.road_segment_risk(lines, areas, monthly),
        risk.observed_road_risk(lines, events),
    )


def primary_road_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connected primary roads into corridors and score each by distinct nearby events per metre."""
    roads, events = read_tables(spark, data_dir, "road_segments", "events_raw")
    return corridor_risk(filter_lines_by_class(roads), events)


def forecast_road_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each primary road's probability of a nearby event in the report month, training on earlier months."""
    roads, events = read_tables(spark, data_dir, "road_segments", "events_raw")
    lines = filter_lines_by_class(roads)
    return forecasts.forecast_road_exposure(
        lines, road_monthly_exposure(events, lines), REPORT_DATE
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily workflow and return its summary."""
    inputs = read_tables(spark, data_dir, *daily.INPUT_TABLES)
    return daily.DailyRefresh(*inputs, REPORT_DATE).run(Warehouse.scratch(spark))
