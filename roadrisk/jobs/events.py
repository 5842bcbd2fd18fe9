"""Jobs that ingest events and aggregate them by month."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from roadrisk.functions.dates import utc_date
from roadrisk.jobs.loading import loading, log_rejections
from roadrisk.operators.events import (
    MONTHLY_ORDER,
    REQUIRED_COLUMNS,
    prepare_revisions,
    events_to_monthly,
    merge_revisions,
)
from roadrisk.operators.places import find_invalid_requests
from roadrisk.operators.screening import split_by_validity, validate_files
from roadrisk.schemas import EVENT_FIELDS
from roadrisk.session import checkpoint
from roadrisk.sinks.files import write_csv
from roadrisk.sinks.warehouse import (
    RangePartitioning,
    Release,
    Warehouse,
    check_table_name,
)
from roadrisk.skew import LookupTable, merged_in_ranges
from roadrisk.sources.csv_files import read_csv_files
from roadrisk.sources.feed import (
    COUNTRY_COLUMNS,
    read_country_codes,
    read_feed_responses,
)
from roadrisk.sources.headers import SheetLayout

RAW_EVENTS = "events_raw"
EVENT_SNAPSHOTS = "event_snapshots"
CURRENT_EVENTS = "events_current"
EVENT_SIGHTINGS = "events_current_sightings"
MONTHLY_EVENTS = "events_monthly"
COUNTRY_CACHE = "country_cache"

_SNAPSHOT_LAYOUT = SheetLayout.named(
    "iso", "country", "event_date", "fatalities", required=REQUIRED_COLUMNS
)


def pull_event_feed(
    pulls: DataFrame,
    countries: DataFrame,
    warehouse: Warehouse,
    allow_empty: bool = False,
) -> DataFrame:
    """Replace the raw events table with events from all valid pulls, and export them as CSV partitioned by pull date.

    A pull is rejected if its place is missing or unknown, or if its response is unparseable or empty. Snapshots from
    earlier runs are retained because the table keeps no history.
    """
    request_errors = LookupTable(
        find_invalid_requests(pulls, countries).withColumnRenamed("problem", "_fault")
    )
    records = read_feed_responses(
        request_errors.join(pulls.drop("places"), ["pull_id"], "left")
    )
    flagged_records = records.withColumn("problem", coalesce("_fault", "problem")).drop(
        "_fault"
    )
    validation = split_by_validity(
        checkpoint(flagged_records), "pull_id", about=["pulled_at"]
    )
    with loading(warehouse, RAW_EVENTS, validation, allow_empty) as release:
        events = release.replace(RAW_EVENTS, validation.accepted)
        snapshots = events.select(
            *EVENT_FIELDS, utc_date("pulled_at").alias("pulled_on")
        )
        release.export(
            EVENT_SNAPSHOTS,
            partial(write_csv, snapshots, partition_by=["pulled_on"]),
            keep_earlier=True,
        )
    return events


def refresh_monthly_events(
    events: DataFrame,
    warehouse: Warehouse,
    table: str = MONTHLY_EVENTS,
    dry_run: bool = False,
) -> DataFrame:
    """Replace the table of events and fatalities per country and month. A dry run only returns the totals."""
    check_table_name(table)
    totals = events_to_monthly(events).orderBy(*MONTHLY_ORDER)
    return (
        totals if dry_run else warehouse.replace(table, totals).orderBy(*MONTHLY_ORDER)
    )


def monthly_events_from_snapshots(
    files: DataFrame,
    warehouse: Warehouse,
    table: str = MONTHLY_EVENTS,
    dry_run: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Like :func:`refresh_monthly_events`, but from CSV snapshots. Rejects files missing ``iso`` or ``event_date``."""
    check_table_name(table)
    validation = validate_files(
        read_csv_files(
            files.select("file_id", "file_name", "content"), _SNAPSHOT_LAYOUT
        )
    )
    totals = events_to_monthly(validation.accepted).orderBy(*MONTHLY_ORDER)
    if dry_run:
        log_rejections(table, validation.refused)
        return totals
    with loading(warehouse, table, validation, allow_empty) as release:
        return release.replace(table, totals).orderBy(*MONTHLY_ORDER)


def upsert_event_revisions(batch: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a batch of raw rows into the table of each event's latest version, and return that table.

    An older version never overwrites a newer one, and a second table tracks which pulls of each event were counted,
    so the upsert is idempotent and batches may arrive out of order. Both tables are range-partitioned by event ID,
    and a batch reads and rewrites only the ranges that contain its events.
    """
    dedup_keys = ["event_id", "pulled_at"]
    partitioning = event_id_partitioning(partitioned=True)

    def deduplicate_and_merge(revisions: DataFrame) -> DataFrame:
        return merge_revisions(revisions.dropDuplicates(dedup_keys))

    with warehouse.release() as release:
        if release.exists(EVENT_SIGHTINGS):
            processed_keys = read_rows_for_batch(release, EVENT_SIGHTINGS, batch)
            new_rows = checkpoint(
                batch.dropDuplicates(dedup_keys).join(
                    processed_keys, dedup_keys, "left_anti"
                )
            )
            merge = partial(merged_in_ranges, keys=["event_id"], merge=merge_revisions)
        else:
            # There is no join shuffle to reuse on the first load, so deduplicate in the merge's shuffle.
            new_rows = checkpoint(batch)
            merge = partial(
                merged_in_ranges, keys=["event_id"], merge=deduplicate_and_merge
            )
        new_keys = merged_in_ranges(
            new_rows.select(*dedup_keys), dedup_keys, DataFrame.distinct
        )
        release.append(EVENT_SIGHTINGS, new_keys, partitioning)
        release.upsert(
            CURRENT_EVENTS,
            prepare_revisions(new_rows),
            ["event_id"],
            merge,
            partitioning,
        )
        return release.read(CURRENT_EVENTS)


def event_id_partitioning(partitioned: bool = False) -> RangePartitioning:
    return RangePartitioning(col("event_id"), partitioned=partitioned)


def read_rows_for_batch(release: Release, table: str, batch: DataFrame) -> DataFrame:
    """Read the rows matching a batch's event IDs from a table written with :func:`event_id_partitioning`."""
    event_ids = LookupTable(batch.select("event_id").distinct())
    return event_ids.join(
        release.read_near(table, event_ids.rows, event_id_partitioning()),
        ["event_id"],
        "left_semi",
    )


def cache_countries(countries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the CSV cache of the feed's country list, and return the list read back from the cache."""
    with warehouse.release() as release:
        cache = release.export(
            COUNTRY_CACHE,
            lambda folder: write_csv(countries.select(*COUNTRY_COLUMNS), folder),
        )
    return read_country_codes(warehouse.spark, cache)
