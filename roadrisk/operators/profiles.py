"""Lightweight profiling of the raw events table. Overlapping pulls do not need to be deduplicated first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    row_number,
    trunc,
    when,
    xxhash64,
)

from roadrisk.functions.text import normalise_country_code, parse_fatalities
from roadrisk.operators.events import filter_valid_dates

# 2^13 HyperLogLog registers give a standard error of 1.2% and near-exact counts at low cardinality.
_SKETCH_BITS = 13
QUANTILE_ACCURACY = 10_000


def distinct_event_estimates(events: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct event and position counts per country and month."""

    def estimate_cardinality(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

    has_coordinates = col("longitude").isNotNull() & col("latitude").isNotNull()
    return (
        filter_valid_dates(events.filter(col("iso").isNotNull()))
        .groupBy(
            normalise_country_code("iso").alias("iso"),
            trunc("event_date", "month").alias("month_start"),
        )
        .agg(
            count("*").alias("row_count"),
            estimate_cardinality(col("event_id")).alias("distinct_events"),
            estimate_cardinality(
                when(has_coordinates, xxhash64("longitude", "latitude"))
            ).alias("distinct_points"),
        )
    )


def fatality_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the row count and fatality percentiles (e.g. ``p50``) per event type, with at most 0.01% rank error."""
    quantiles = percentile_approx(
        parse_fatalities("fatalities"),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    summary = events.groupBy("event_type").agg(
        count("*").alias("row_count"), quantiles.alias("quantiles")
    )
    quantile_cols = (
        col("quantiles")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return summary.select("event_type", "row_count", *quantile_cols)


def most_reported_places(events: DataFrame, n: int = 10) -> DataFrame:
    """Return each country's top ``n`` places by ``reports``, with the country's count of rows that have a place name.

    Counts are exact. A frequent-items sketch would barely reduce the shuffle compared with one count per place, and
    it returns too few places when a country's reports are evenly distributed.
    """
    counts = (
        events.filter(col("iso").isNotNull() & col("place_name").isNotNull())
        .groupBy(normalise_country_code("iso").alias("iso"), "place_name")
        .agg(count("*").alias("reports"))
    )
    rank_window = Window.partitionBy("iso").orderBy(desc("reports"), "place_name")
    top_places = counts.withColumn("_rank", row_number().over(rank_window)).filter(
        col("_rank") <= n
    )
    return top_places.drop("_rank").join(
        counts.groupBy("iso").agg(F.sum("reports").alias("country_rows")), "iso"
    )
