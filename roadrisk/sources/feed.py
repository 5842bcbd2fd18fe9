"""Readers for the event feed's landed JSON responses: events and the country list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    inline,
    lit,
    posexplode_outer,
    when,
)

from roadrisk.functions.columns import pushdown_barrier
from roadrisk.functions.text import (
    parse_finite_number,
    parse_json_object,
    strip,
    whole_number,
)
from roadrisk.schemas import EVENT_FIELDS, TABLES
from roadrisk.sources.tables import read_csv

COUNTRY_COLUMNS = ("country", "iso", "iso3")


def read_feed_responses(
    responses: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Explode the ``data`` array in each response's ``body`` into one row per event.

    The output has the other input columns, a 0-based ``element_no``, the given event ``fields`` and ``problem``.
    IDs, region codes and coordinates are parsed as numbers, or null if invalid; other fields remain strings. An
    unreadable or empty response produces a single row with the reason in ``problem``.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    event_schema = ", ".join(f"{name} string" for name in fields)
    response = col("_response")
    error_message = when(response.isNull(), "unreadable response").when(
        coalesce(array_size(response["data"]), lit(0)) == 0, "response without rows"
    )
    events = (
        responses.select(
            *passthrough_cols,
            pushdown_barrier(
                parse_json_object("body", f"data array<struct<{event_schema}>>")
            ).alias("_response"),
        )
        .withColumn("problem", error_message)
        .select(
            *passthrough_cols,
            "problem",
            posexplode_outer(response["data"]).alias("element_no", "_event"),
        )
        .select(*passthrough_cols, "element_no", "_event.*", "problem")
    )
    numeric_cols = {
        "event_id": whole_number(strip("event_id")),
        "region_code": whole_number(strip("region_code")).try_cast("int"),
        "longitude": parse_finite_number(strip("longitude")),
        "latitude": parse_finite_number(strip("latitude")),
    }
    return events.withColumns(
        {name: expr for name, expr in numeric_cols.items() if name in fields}
    )


def read_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed's country list from a landed ``.json`` response or its CSV cache."""
    if str(path).lower().endswith(".json"):
        schema = f"data array<struct<{TABLES['country_codes']}>>"
        return spark.read.json(
            str(path), schema, multiLine=True, mode="FAILFAST"
        ).select(inline("data"))
    return read_csv(spark, path, required=COUNTRY_COLUMNS).select(*COUNTRY_COLUMNS)
