"""Streaming jobs for feed responses and raw events. See :func:`roadrisk.streaming.runner.maintain` for ``every``.

Counting distinct events without a watermark requires state for every event. Instead of the state store, that state
is kept in Parquet tables alongside the results, where it is compact and can be inspected. The state tables are
range-partitioned by event id, so a micro-batch reads only the ranges that cover its own events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from roadrisk.functions.text import normalise_country_code
from roadrisk.jobs.events import event_id_partitioning, read_rows_for_batch
from roadrisk.jobs.loading import report_rejections
from roadrisk.operators.events import (
    LOOKBACK_DAYS,
    MONTHLY_KEY,
    filter_valid_dates,
    events_to_monthly,
)
from roadrisk.operators.proximity import DEFAULT_RADIUS_M, RoadIndex, events_near_roads
from roadrisk.operators.roads import filter_lines_by_class
from roadrisk.operators.screening import split_by_validity
from roadrisk.schemas import POSITION
from roadrisk.session import checkpoint
from roadrisk.sinks.warehouse import RangePartitioning, Release, Warehouse
from roadrisk.skew import merged_in_ranges
from roadrisk.sources.feed import read_feed_responses
from roadrisk.streaming.runner import maintain

FEED_EVENTS = "feed_events"
LIVE_MONTHLY_EVENTS = "events_monthly_live"
ROAD_EVENT_COUNTS = "road_event_counts"
ROAD_EVENT_OBSERVATIONS = "road_event_sightings"
FORTNIGHT_COUNTS = "fortnight_counts"
COUNTRY_EVENT_OBSERVATIONS = "country_event_sightings"


def stream_event_feed(
    pulls: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each event from feed responses, reporting invalid responses in each batch."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        fields = struct(*(name for name in df.columns if name != "event_id"))
        latest_record = max_by(fields, struct("pulled_at", "pull_id", "element_no"))
        return (
            df.groupBy("event_id")
            .agg(latest_record.alias("_newest"))
            .select("event_id", "_newest.*")
        )

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        valid_df, rejected_df = split_by_validity(
            checkpoint(read_feed_responses(batch_df)), "pull_id", about=["pulled_at"]
        )
        report_rejections(release, FEED_EVENTS, rejected_df, accumulate_by="pull_id")
        release.upsert(
            FEED_EVENTS,
            valid_df.filter(col("event_id").isNotNull()),
            ["event_id"],
            get_latest_records,
            event_id_partitioning(),
        )

    return maintain(pulls.drop("places"), warehouse, FEED_EVENTS, process_batch, every)


def stream_monthly_events(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly totals per country for the streamed events.

    The state store holds one running total per country and month, and each updated total replaces the stored row.
    The stream writes to a dedicated table because a batch job's totals cover a different set of events.
    """

    def process_batch(release: Release, updated_totals: DataFrame) -> None:
        release.upsert(LIVE_MONTHLY_EVENTS, updated_totals, MONTHLY_KEY)

    return maintain(
        events_to_monthly(events),
        warehouse,
        LIVE_MONTHLY_EVENTS,
        process_batch,
        every,
        output_mode="update",
    )


def stream_road_event_counts(
    events: DataFrame,
    roads: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
) -> StreamingQuery:
    """Maintain the cumulative count of distinct nearby events and ``last_pulled_at`` for each primary road."""
    road_index = RoadIndex(filter_lines_by_class(roads), radius_m)
    pair_key = ["road_id", "event_id"]

    def aggregate_by_road(counts: DataFrame) -> DataFrame:
        return counts.groupBy("road_id").agg(
            F.sum("events").alias("events"),
            F.max("last_pulled_at").alias("last_pulled_at"),
        )

    def deduplicate_pairs(observations: DataFrame) -> DataFrame:
        return observations.groupBy(*pair_key).agg(F.every("is_new").alias("is_new"))

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        nearby_events = events_near_roads(
            _deduplicate_if_mostly_duplicates(batch_df), road_index
        )
        observations = nearby_events.select(
            *pair_key, "pulled_at", lit(True).alias("is_new")
        )
        if release.exists(ROAD_EVENT_OBSERVATIONS):
            # Pairs with a null id never match across batches.
            existing_df = (
                read_rows_for_batch(release, ROAD_EVENT_OBSERVATIONS, batch_df)
                .dropna()
                .withColumn("is_new", lit(False))
            )
            observations = observations.unionByName(
                existing_df, allowMissingColumns=True
            )
        observations = checkpoint(observations)
        # Pairs outnumber events, so use one shuffle to deduplicate, detect existing pairs and range-partition.
        pairs = merged_in_ranges(
            observations.drop("pulled_at"), ["event_id", "road_id"], deduplicate_pairs
        )
        release.append(
            ROAD_EVENT_OBSERVATIONS,
            pairs.filter("is_new").select(*pair_key),
            event_id_partitioning(partitioned=True),
        )

        increments = release.read_new(ROAD_EVENT_OBSERVATIONS).select(
            "road_id", lit(1).alias("events")
        )
        pull_times = observations.filter("is_new").select(
            "road_id", col("pulled_at").alias("last_pulled_at")
        )
        updates = increments.unionByName(
            pull_times.withColumn("events", lit(0)), allowMissingColumns=True
        )
        release.upsert(
            ROAD_EVENT_COUNTS,
            aggregate_by_road(updates),
            ["road_id"],
            aggregate_by_road,
            RangePartitioning(col("road_id")),
        )

    return maintain(
        events.select("event_id", "pulled_at", *POSITION),
        warehouse,
        ROAD_EVENT_COUNTS,
        process_batch,
        every,
    )


def _deduplicate_if_mostly_duplicates(df: DataFrame) -> DataFrame:
    """Keep the latest row per event and position if most rows are duplicates, as in a backlog of overlapping pulls.

    Otherwise return ``df`` unchanged, since processing the duplicates is cheaper than the shuffle to remove them.
    """
    dedup_key = ["event_id", *POSITION]
    row_count, distinct_count = df.agg(
        count("*"), approx_count_distinct(xxhash64(*dedup_key))
    ).first()
    if row_count <= 2 * distinct_count:
        return df
    return checkpoint(df.groupBy(*dedup_key).agg(F.max("pulled_at").alias("pulled_at")))


def stream_fortnight_counts(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    days_back: int = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Maintain distinct event counts per country in sliding windows starting ``days_back`` days before ``window_end``."""
    window_key = ["iso", "window_end"]

    def aggregate_by_window(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*window_key).agg(F.sum("events").alias("events"))

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        if not release.exists(COUNTRY_EVENT_OBSERVATIONS):
            new_df = checkpoint(batch_df.distinct())
            increments = _count_events_by_window(new_df, days_back)
        else:
            existing_df = checkpoint(
                read_rows_for_batch(release, COUNTRY_EVENT_OBSERVATIONS, batch_df)
            )
            new_df = checkpoint(batch_df.subtract(existing_df))
            retractions = _count_events_by_window(existing_df, days_back).withColumn(
                "events", -col("events")
            )
            increments = aggregate_by_window(
                _count_events_by_window(
                    existing_df.unionByName(new_df), days_back
                ).unionByName(retractions)
            )
        release.append(COUNTRY_EVENT_OBSERVATIONS, new_df, event_id_partitioning())
        date_partitioning = RangePartitioning(unix_date("window_end"))
        release.upsert(
            FORTNIGHT_COUNTS,
            increments.filter(col("events") > 0),
            window_key,
            aggregate_by_window,
            date_partitioning,
        )

    normalised_df = events.select(
        "event_id", normalise_country_code("iso").alias("iso"), "event_date"
    )
    observations = filter_valid_dates(normalised_df.filter(col("iso").isNotNull()))
    return maintain(observations, warehouse, FORTNIGHT_COUNTS, process_batch, every)


def _count_events_by_window(observations: DataFrame, days_back: int) -> DataFrame:
    """Compute partial event counts per window from distinct rows of ``event_id``, ``iso`` and ``event_date``.

    An event is counted in every window that ends between its date and ``days_back`` days later. If it has several
    dates, each contributes only the windows not covered by the previous date. Identical date ranges are aggregated
    before being exploded.
    """
    window_spec = Window.partitionBy("event_id", "iso").orderBy("event_date")
    first_window_end = greatest(
        "event_date", date_add(lag("event_date").over(window_spec), days_back + 1)
    )
    range_counts = (
        observations.withColumn("first_end", first_window_end)
        .groupBy("iso", "first_end", "event_date")
        .count()
    )
    window_ends = sequence(unix_date("first_end"), unix_date("event_date") + days_back)
    return range_counts.withColumn("day", explode(window_ends)).select(
        "iso",
        date_from_unix_date("day").alias("window_end"),
        col("count").alias("events"),
    )
