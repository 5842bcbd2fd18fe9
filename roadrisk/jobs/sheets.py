"""Jobs that select monthly sheets to download and load the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadrisk.functions.text import folded, snake_case, whole_number
from roadrisk.jobs.loading import loading, report_rejections
from roadrisk.operators import resources, sheets
from roadrisk.operators.screening import validate_files
from roadrisk.schemas import TABLES
from roadrisk.session import checkpoint
from roadrisk.sinks.files import write_csv
from roadrisk.sinks.warehouse import Warehouse
from roadrisk.skew import skew_aware_sort
from roadrisk.sources.catalogs import read_catalogs
from roadrisk.sources.csv_files import read_csv_files
from roadrisk.sources.headers import SheetLayout
from roadrisk.sources.workbooks import read_workbooks

AREA_MONTHLY = "area_monthly"
AREA_COUNTRY_TOTALS = "area_country_totals"
CURRENT_AREA_MONTHLY = "area_monthly_current"
AREA_WORKBOOK_CELLS = "area_workbook_cells"
COUNTRY_MONTHLY = "country_monthly"
COUNTRY_MONTHLY_CSV = "country_monthly_csv"
RAW_MONTHLY = "monthly_raw"
PREFERRED_RESOURCES = "preferred_resources"
MANIFEST = "load_manifest"

_FILE_COLUMNS = ("file_id", "file_name", "content")
_AREA_LAYOUT = SheetLayout.named(
    *sheets.AREA_COLUMNS, required=sheets.AREA_COLUMNS, tidy=snake_case
)
_COUNTRY_LAYOUT = SheetLayout.named(
    *sheets.COUNTRY_COLUMNS, required=sheets.COUNTRY_COLUMNS, tidy=folded
)
_COUNTRY_SHEET_INDEX = 1


def load_area_monthly_csv(
    files: DataFrame, warehouse: Warehouse, allow_empty: bool = False
) -> DataFrame:
    """Overwrite the area-month table and per-file country totals in one release, using the CSV files in ``files``.

    An entire file is rejected if it is missing a column or contains an invalid month, year or count.
    """
    records = read_csv_files(
        files.filter(col("file_name").ilike("%.csv")).select(*_FILE_COLUMNS),
        _AREA_LAYOUT,
    )
    validated = validate_files(sheets.clean_area_monthly(records))
    with loading(warehouse, AREA_MONTHLY, validated, allow_empty) as release:
        cleaned = release.replace(
            AREA_MONTHLY,
            skew_aware_sort(validated.accepted.drop("file_name"), *sheets.AREA_ORDER),
        )
        totals = sheets.country_monthly(cleaned, by=["file_id"])
        release.replace(
            AREA_COUNTRY_TOTALS, skew_aware_sort(totals, *sheets.COUNTRY_KEY)
        )
    return cleaned


def load_country_workbooks(
    files: DataFrame, warehouse: Warehouse, allow_empty: bool = False
) -> DataFrame:
    """Overwrite the country-month table and its CSV export, using the second worksheet of each workbook."""
    records = read_workbooks(
        files.select(*_FILE_COLUMNS), _COUNTRY_LAYOUT, _COUNTRY_SHEET_INDEX
    ).drop("tab_name")
    validated = validate_files(sheets.clean_country_monthly(records))
    with loading(warehouse, COUNTRY_MONTHLY, validated, allow_empty) as release:
        cleaned = release.replace(COUNTRY_MONTHLY, validated.accepted.drop("file_name"))
        sorted_df = skew_aware_sort(
            cleaned.select(*sheets.COUNTRY_COLUMNS), "year", "month", "country"
        )
        release.export(
            COUNTRY_MONTHLY_CSV, lambda output_dir: write_csv(sorted_df, output_dir)
        )
    return cleaned


def load_area_workbook_cells(
    files: DataFrame, warehouse: Warehouse, allow_empty: bool = False
) -> DataFrame:
    """Overwrite the cell audit table with unvalidated text from each workbook's first worksheet with a Month column."""
    validated = validate_files(
        read_workbooks(files.select(*_FILE_COLUMNS), SheetLayout(sheets.RAW_COLUMNS))
    )
    with loading(warehouse, AREA_WORKBOOK_CELLS, validated, allow_empty) as release:
        return release.replace(
            AREA_WORKBOOK_CELLS, validated.accepted.drop("file_name")
        )


def load_monthly_files(
    files: DataFrame, warehouse: Warehouse, allow_empty: bool = False
) -> DataFrame:
    """Overwrite the raw monthly table with typed rows from ``files``, read as CSV or workbook by file extension.

    Use :func:`roadrisk.sources.files.select_last_files_by_name` to load only the last file in each folder.
    """
    files = checkpoint(files.select("folder", "modified_at", *_FILE_COLUMNS))
    if not allow_empty and files.isEmpty():
        raise FileNotFoundError("No monthly file to load")
    layout = SheetLayout(sheets.RAW_COLUMNS, required=sheets.RAW_COLUMNS)
    is_csv = col("file_name").ilike("%.csv")
    workbook_records = read_workbooks(files.filter(~is_csv), layout).drop("tab_name")
    records = read_csv_files(files.filter(is_csv), layout).unionByName(workbook_records)
    validated = validate_files(
        sheets.clean_monthly_raw(records, read_count=whole_number)
    )
    with loading(warehouse, RAW_MONTHLY, validated, allow_empty) as release:
        return release.replace(RAW_MONTHLY, validated.accepted)


def refresh_current_area_monthly(
    landed: DataFrame, warehouse: Warehouse, allow_empty: bool = False
) -> DataFrame:
    """Overwrite the current area-month table with the cleaned rows from each dataset's latest valid load."""
    validated = sheets.current_area_monthly(landed)
    with loading(warehouse, CURRENT_AREA_MONTHLY, validated, allow_empty) as release:
        return skew_aware_sort(
            release.replace(CURRENT_AREA_MONTHLY, validated.accepted),
            *sheets.AREA_ORDER,
        )


def refresh_preferred_resources(
    responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the table of each dataset's preferred area-month CSV resource, and report datasets that have none."""
    selected_sheets = checkpoint(resources.select_sheets(read_catalogs(responses)))
    with warehouse.release() as release:
        report_rejections(
            release,
            PREFERRED_RESOURCES,
            resources.datasets_without_sheet(selected_sheets),
        )
        return release.replace(
            PREFERRED_RESOURCES, resources.preferred_resources(selected_sheets)
        )


def refresh_area_datasets(
    responses: DataFrame,
    warehouse: Warehouse,
    initial_manifest: DataFrame | None = None,
    files: DataFrame | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Sync the download manifest with the catalogs, then load the landed ``files`` if provided.

    ``initial_manifest`` is used only if the warehouse has none yet. Returns each dataset's status and manifest entry.
    """
    selected_sheets = checkpoint(resources.select_sheets(read_catalogs(responses)))
    with warehouse.release() as release:
        manifest = (
            release.read(MANIFEST) if release.exists(MANIFEST) else initial_manifest
        )
        if manifest is None:
            manifest = warehouse.spark.createDataFrame([], TABLES[MANIFEST])
        refreshed = checkpoint(resources.refresh_manifest(selected_sheets, manifest))
        report_rejections(
            release, MANIFEST, resources.datasets_without_sheet(selected_sheets)
        )
        release.replace(
            MANIFEST,
            refreshed.filter(col("entry").isNotNull()).select("dataset", "entry.*"),
        )
    if files is not None:
        load_area_monthly_csv(files, warehouse, allow_empty)
    return refreshed.select("dataset", "status", "entry.*")
