"""Named queries over dataset catalogs and their published monthly sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from roadrisk.jobs import sheets as jobs
from roadrisk.jobs import staging as staging_jobs
from roadrisk.operators import resources, sheets, staging
from roadrisk.operators.events import events_to_monthly
from roadrisk.operators.screening import split_by_validity
from roadrisk.plans import RETENTION_DATE
from roadrisk.sinks.warehouse import Warehouse
from roadrisk.sources.catalogs import read_catalogs
from roadrisk.sources.files import select_last_files_by_name
from roadrisk.sources.tables import read_files_of_kind, read_table, read_tables

RESOURCE_PATTERN = "political_violence"
HOME_COUNTRY = "XAA"


def match_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The download addresses of all resources on political violence."""
    return resources.match_resources(
        read_catalogs(read_table(spark, data_dir, "dataset_catalogs")), RESOURCE_PATTERN
    )


def preferred_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the preferred area-month CSV resource for each dataset."""
    return jobs.refresh_preferred_resources(
        read_table(spark, data_dir, "dataset_catalogs"), Warehouse.scratch(spark)
    )


def changed_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending downloads for datasets that are new or whose version has changed."""
    responses, manifest = read_tables(
        spark, data_dir, "dataset_catalogs", "load_manifest"
    )
    return resources.changed_resources(
        resources.select_sheets(read_catalogs(responses)), manifest
    )


def refresh_area_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the datasets, reload the landed area sheets, and return each dataset's status and manifest entry."""
    responses, manifest = read_tables(
        spark, data_dir, "dataset_catalogs", "load_manifest"
    )
    files = read_files_of_kind(spark, data_dir, "sheet_files", "area_sheet")
    return jobs.refresh_area_datasets(
        responses, Warehouse.scratch(spark), manifest, files, allow_empty=True
    )


def load_area_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid area-month CSV files and return the cleaned rows."""
    files = read_files_of_kind(spark, data_dir, "sheet_files", "area_sheet")
    return jobs.load_area_monthly_csv(files, Warehouse.scratch(spark), allow_empty=True)


def load_country_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid country-month workbooks and return the cleaned rows."""
    files = read_files_of_kind(spark, data_dir, "sheet_files", "country_sheet")
    return jobs.load_country_workbooks(
        files, Warehouse.scratch(spark), allow_empty=True
    )


def read_area_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each area workbook's data worksheet as unvalidated strings, for backfills and audits."""
    files = read_files_of_kind(spark, data_dir, "sheet_files", "area_sheet").filter(
        col("file_name").endswith(".xlsx")
    )
    return jobs.load_area_workbook_cells(
        files, Warehouse.scratch(spark), allow_empty=True
    )


def load_latest_monthly_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly file whose name sorts last in each directory and return the typed rows."""
    files = select_last_files_by_name(read_table(spark, data_dir, "sheet_files"))
    raw_monthly = jobs.load_monthly_files(
        files, Warehouse.scratch(spark), allow_empty=True
    )
    return raw_monthly.select(
        "folder", "file_name", "record_no", *sheets.RAW_COLUMNS.values(), "month_start"
    )


def tidy_area_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the cleaned area-month table, using each dataset's latest valid load."""
    raw_loads = read_table(spark, data_dir, "monthly_sheets")
    return jobs.refresh_current_area_monthly(
        raw_loads, Warehouse.scratch(spark), allow_empty=True
    )


def invalid_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month and year values that fail load validation, so the publisher can fix them."""
    return sheets.invalid_month_rows(read_table(spark, data_dir, "monthly_sheets"))


def _read_country_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.country_monthly(
        sheets.current_area_monthly(
            read_table(spark, data_dir, "monthly_sheets")
        ).accepted
    )


def country_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current area sheets to monthly country totals."""
    return _read_country_monthly_totals(spark, data_dir).orderBy(
        asc_nulls_last("iso"), "year", "month"
    )


def country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals for ``HOME_COUNTRY`` in chronological order."""
    return sheets.country_series(
        _read_country_monthly_totals(spark, data_dir), HOME_COUNTRY
    )


def reconcile_country_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly country totals between the event feed and the published sheets."""
    feed_totals = events_to_monthly(read_table(spark, data_dir, "events_raw"))
    return sheets.reconcile_country_monthly(
        feed_totals, _read_country_monthly_totals(spark, data_dir)
    )


def monthly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts that a publisher revised between consecutive valid loads."""
    loads = sheets.clean_loads(read_table(spark, data_dir, "monthly_sheets"))
    return sheets.monthly_revisions(split_by_validity(loads, "load_id").accepted)


def stage_and_expire_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid loads to the staging table, expire those older than 30 days, and return the table."""
    raw_loads = read_table(spark, data_dir, "monthly_sheets")
    return staging_jobs.stage_loads(raw_loads, Warehouse.scratch(spark), RETENTION_DATE)


def sync_monthly_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid loads into the existing rows and return the clean monthly table."""
    raw_loads, existing_monthly = read_tables(
        spark, data_dir, "monthly_sheets", "area_months"
    )
    clean_monthly = staging_jobs.sync_monthly_clean(
        raw_loads, Warehouse.scratch(spark), RETENTION_DATE, existing_monthly
    )
    return clean_monthly.select(*staging.CLEAN_COLUMNS)


def dedup_latest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the existing monthly table, keeping the latest row per ``row_hash``."""
    deduplicated = staging.compact_monthly(
        read_table(spark, data_dir, "area_months").drop("longitude", "latitude")
    )
    return deduplicated.select(
        "row_hash", "row_id", "events", "loaded_at", "copies", "regions"
    )
