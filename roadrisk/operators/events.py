"""Clean, deduplicate and aggregate event rows.

Pulls of the feed overlap, so the raw table holds an event once per pull that returned it, sometimes revised.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    floor,
    lit,
    max_by,
    month,
    struct,
    trunc,
    year,
)
from pyspark.sql.types import StringType

from roadrisk.functions.columns import require_columns, add_missing_columns
from roadrisk.functions.dates import iso_date, utc_date
from roadrisk.functions.planar import is_valid_position
from roadrisk.functions.text import normalise_country_code, parse_fatalities, strip

REQUIRED_COLUMNS = ("iso", "event_date")
MONTHLY_KEY = ("iso", "country", "year", "month")
MONTHLY_ORDER = ("iso", "year", "month", "country")
MAP_CELL_DEGREES = 0.125

# Lookback window of each pull of the feed.
LOOKBACK_DAYS = 14


def filter_valid_dates(events: DataFrame) -> DataFrame:
    """Convert ``event_date`` to a date and drop rows without a valid one. Strings must match yyyy-MM-dd exactly."""
    is_string = isinstance(events.schema["event_date"].dataType, StringType)
    parsed_date = (
        iso_date("event_date") if is_string else col("event_date").cast("date")
    )
    return events.withColumn("event_date", parsed_date).filter(
        col("event_date").isNotNull()
    )


def in_lookback_window(as_of: date, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Return whether ``event_date`` is between ``lookback_days`` days before ``as_of`` and ``as_of``, inclusive.

    Valid ISO dates sort lexicographically, so this also works on raw rows, where it enables Parquet row group skipping.
    """
    return col("event_date").between(
        (as_of - timedelta(days=lookback_days)).isoformat(), as_of.isoformat()
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Return typed event rows with ``year`` and ``month``. Other columns pass through, and cleaning is idempotent.

    Rows without a country code or a valid date are dropped. The code is stripped and upper-cased, and is the fallback
    for a missing country name. Unparseable fatality counts become 0.
    """
    events = add_missing_columns(
        require_columns(events, REQUIRED_COLUMNS), country="string", fatalities="string"
    )
    normalised = filter_valid_dates(events.filter(col("iso").isNotNull())).withColumn(
        "iso", normalise_country_code("iso")
    )
    return normalised.withColumns(
        {
            "country": coalesce(strip("country"), "iso"),
            "year": year("event_date"),
            "month": month("event_date"),
            "fatalities": parse_fatalities("fatalities"),
        }
    )


def events_to_monthly(events: DataFrame) -> DataFrame:
    """Count cleaned rows and sum their fatalities by country and month. Also supports streaming DataFrames."""
    totals = (count("*").alias("events"), F.sum("fatalities").alias("fatalities"))
    return clean_events(events).groupBy(*MONTHLY_KEY).agg(*totals)


def get_latest_versions(
    events: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``event_id``, taking ``columns`` from the latest pull and ``aggregates`` over all pulls."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    latest = events.groupBy("event_id").agg(
        max_by(struct(*columns), "pulled_at").alias("_latest"), *agg_exprs
    )
    return latest.select("event_id", "_latest.*", *aggregates)


def get_current_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return each event's latest version if that version has a valid date, with its position and ``month_start``."""
    latest = get_latest_versions(
        events, "event_date", "longitude", "latitude", *columns
    )
    return filter_valid_dates(latest).withColumn(
        "month_start", trunc("event_date", "month")
    )


def prepare_revisions(versions: DataFrame) -> DataFrame:
    """Prepare rows, one per event and pull, for :func:`merge_revisions`."""
    return versions.withColumns(
        {"first_pulled_at": col("pulled_at"), "pulls": lit(1).cast("bigint")}
    )


def merge_revisions(revisions: DataFrame) -> DataFrame:
    """Return each event's latest version, ``first_pulled_at`` and total ``pulls``. The result can be merged again."""
    history_aggs = {
        "first_pulled_at": F.min("first_pulled_at"),
        "pulls": F.sum("pulls"),
    }
    value_columns = [
        name
        for name in revisions.columns
        if name != "event_id" and name not in history_aggs
    ]
    return get_latest_versions(revisions, *value_columns, **history_aggs)


def reporting_delays(
    events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each country's current event count, late-arriving event count and longest reporting delay.

    An event is late if it first arrived over ``lookback_days`` days after its date. Pulls with that lookback miss it.
    """
    latest = filter_valid_dates(
        get_latest_versions(
            events, "iso", "event_date", first_pulled_at=F.min("pulled_at")
        )
    )
    delay = date_diff(utc_date("first_pulled_at"), "event_date")
    return latest.groupBy(normalise_country_code("iso").alias("iso")).agg(
        count("*").alias("events"),
        count_if(delay > lookback_days).alias("late_events"),
        F.max(delay).alias("longest_delay_days"),
    )


def event_map_frames(
    events: DataFrame, cell_degrees: float = MAP_CELL_DEGREES
) -> DataFrame:
    """Bin current events by month, type and grid cell, and return each bin's count and mean position."""
    located = get_current_events(events, "event_type").filter(is_valid_position())
    return located.groupBy(
        "month_start",
        "event_type",
        floor(col("longitude") / cell_degrees).cast("int").alias("cell_x"),
        floor(col("latitude") / cell_degrees).cast("int").alias("cell_y"),
    ).agg(
        count("*").alias("events"),
        avg("longitude").alias("lon"),
        avg("latitude").alias("lat"),
    )
