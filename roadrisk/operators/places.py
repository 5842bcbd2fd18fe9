"""Resolve and validate the place names in feed requests: country names and world region aliases."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    try_element_at,
    when,
)

from roadrisk.functions.text import normalise_country_code
from roadrisk.operators.events import (
    LOOKBACK_DAYS,
    filter_valid_dates,
    in_lookback_window,
)
from roadrisk.operators.numbering import number_rows
from roadrisk.skew import LookupTable

log = logging.getLogger(__name__)

# The feed's world regions and their codes.
REGION_CODES = {
    "western_africa": 1,
    "middle_africa": 2,
    "eastern_africa": 3,
    "southern_africa": 4,
    "northern_africa": 5,
    "south_asia": 7,
    "southeast_asia": 9,
    "middle_east": 11,
    "europe": 12,
    "caucasus_central_asia": 13,
    "central_america": 14,
    "south_america": 15,
    "caribbean": 16,
    "east_asia": 17,
    "north_america": 18,
    "oceania": 19,
    "antarctica": 20,
}


def list_countries(countries: DataFrame) -> DataFrame:
    """Return the countries sorted by name, with a 1-based ``line_no``."""
    return number_rows(countries, ["country"], "line_no").withColumn(
        "line_no", col("line_no").cast("int")
    )


def explode_requested_places(pulls: DataFrame) -> DataFrame:
    """Explode each pull's ``places`` into one row per name, with a 0-based ``place_no``."""
    return pulls.select("pull_id", posexplode("places").alias("place_no", "place"))


def resolve_places(places: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ``kind`` (country, region or missing) and ``code`` of each ``place``. Names must match exactly."""
    region_map = map_from_arrays(
        lit(list(REGION_CODES)), lit([str(code) for code in REGION_CODES.values()])
    )
    country_code = col("_iso")
    region_code = try_element_at(region_map, col("place"))
    kind = (
        when(country_code.isNotNull(), "country")
        .when(region_code.isNotNull(), "region")
        .otherwise("missing")
    )
    joined = LookupTable(countries.select("country", "iso").toDF("place", "_iso")).join(
        places, ["place"], "left"
    )
    return joined.select(
        *places.columns,
        kind.alias("kind"),
        coalesce(country_code, region_code).alias("code"),
    )


def find_invalid_requests(pulls: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the ``pull_id`` and ``problem`` of each pull that requests no places or an unknown place."""
    places = pulls.select(
        "pull_id", posexplode_outer("places").alias("place_no", "place")
    )
    error_message = when(col("place_no").isNull(), "no places requested").otherwise(
        format_string("unknown place: '%s'", "place")
    )
    unmatched = resolve_places(places, countries).filter(col("kind") == "missing")
    return unmatched.groupBy("pull_id").agg(F.min(error_message).alias("problem"))


def recent_events(
    events: DataFrame,
    countries: DataFrame,
    places: Sequence[str],
    as_of: date,
    days_back: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Serve a feed request by filtering stored events to ``places`` and the ``days_back`` days up to ``as_of``.

    The date range is inclusive at both ends. ``event_date`` is converted to a date; other columns are unchanged.
    """
    country_codes = dict(
        countries.filter(col("country").isin(list(places)))
        .select("country", "iso3")
        .collect()
    )
    region_codes = [
        REGION_CODES[place]
        for place in places
        if place in REGION_CODES and place not in country_codes
    ]
    if unknown := [
        place
        for place in places
        if place not in country_codes and place not in REGION_CODES
    ]:
        log.warning("These places are not known and match nothing: %s", unknown)
    in_places = normalise_country_code("iso").isin(list(country_codes.values())) | col(
        "region_code"
    ).isin(region_codes)
    return filter_valid_dates(
        events.filter(in_lookback_window(as_of, days_back) & in_places)
    )
