"""Parse, validate and aggregate published monthly sheets.

``clean_area_monthly``, ``clean_country_monthly`` and ``clean_monthly_raw`` convert string columns to typed ones and
add a ``problem`` column that is null for valid rows. :mod:`roadrisk.operators.screening` then rejects any file or load
that contains an invalid row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lag,
    lit,
    make_date,
    struct,
    upper,
    when,
)

from roadrisk.functions.columns import normalise_columns
from roadrisk.functions.dates import month_number, year_number
from roadrisk.functions.text import digits, strip, whole_number
from roadrisk.operators.screening import ValidationResult
from roadrisk.session import checkpoint
from roadrisk.skew import LookupTable

MEASURES = ("events", "fatalities")
AREA_COLUMNS = (
    "country",
    "iso3",
    "admin1",
    "admin1_pcode",
    "admin2",
    "admin2_pcode",
    "month",
    "year",
    *MEASURES,
)
AREA_ORDER = ("iso3", "admin1_pcode", "admin2_pcode", "year", "month")
COUNTRY_COLUMNS = ("country", "year", "month", *MEASURES)
COUNTRY_KEY = ("iso", "year", "month")

# Maps monthly sheet headers to column names in the raw, staging and clean monthly tables.
RAW_COLUMNS = {
    "Month": "event_month",
    "Year": "event_year",
    "Admin1": "admin1",
    "Admin2": "admin2",
    "Events": "events",
    "Fatalities": "fatalities",
}


def clean_area_monthly(raw_df: DataFrame) -> DataFrame:
    """Clean area-month rows: trim strings, upper-case ``iso3``, parse the month to 1-12 and fill null counts with 0.

    Column names may use the published spelling. Month and year are required. Extra columns come first, unchanged.
    """
    raw_df = normalise_columns(raw_df, required=AREA_COLUMNS)
    trimmed = raw_df.withColumns({name: strip(name) for name in AREA_COLUMNS})
    parsed = _parse_cells(trimmed, "month", "year", digits, month_required=True)
    cleaned = parsed.withColumns(
        {"iso3": upper("iso3"), "month": col("_month")}
    ).fillna(0, MEASURES)
    return _move_columns_to_end(cleaned, *AREA_COLUMNS, "problem")


def clean_country_monthly(raw_df: DataFrame) -> DataFrame:
    """Clean country-month rows, parsing the month to 1-12. Strings are not trimmed; null months and counts stay null."""
    raw_df = normalise_columns(raw_df, required=COUNTRY_COLUMNS)
    parsed = _parse_cells(raw_df, "month", "year", whole_number).withColumn(
        "month", col("_month")
    )
    return _move_columns_to_end(parsed, *COUNTRY_COLUMNS, "problem")


def clean_monthly_raw(
    raw_df: DataFrame, read_count: Callable[[Column], Column] = digits
) -> DataFrame:
    """Parse rows for the raw monthly table and add ``month_start``, preserving nulls and the original month text."""
    parsed = _parse_cells(
        raw_df.withColumnsRenamed(RAW_COLUMNS), "event_month", "event_year", read_count
    )
    return parsed.withColumn(
        "month_start", make_date("event_year", "_month", lit(1))
    ).drop("_month")


def _parse_cells(
    df: DataFrame,
    month_col: str,
    year_col: str,
    read_count: Callable[[Column], Column],
    month_required: bool = False,
) -> DataFrame:
    """Parse the year and counts in place and the month into ``_month``, recording the first error in ``problem``."""
    parsers = {
        month_col: month_number,
        year_col: year_number,
        **dict.fromkeys(MEASURES, read_count),
    }
    parsed = {name: parse(col(name).cast("string")) for name, parse in parsers.items()}
    required = (month_col, year_col) if month_required else (year_col,)
    errors = [
        when(
            (
                value.isNull()
                if name in required
                else col(name).isNotNull() & value.isNull()
            ),
            format_string(f"bad {name}: '%s'", name),
        )
        for name, value in parsed.items()
    ]
    prior_errors = ["problem"] if "problem" in df.columns else []
    return df.withColumns(
        {
            "_month": parsed.pop(month_col),
            **parsed,
            "problem": coalesce(*prior_errors, *errors),
        }
    )


def _move_columns_to_end(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*df.drop("_month", *columns).columns, *columns)


def clean_loads(sheets: DataFrame) -> DataFrame:
    """Apply :func:`clean_area_monthly` to the landed sheets table, which contains multiple loads."""
    return clean_area_monthly(
        sheets.withColumnsRenamed({"event_month": "month", "event_year": "year"})
    )


def current_area_monthly(sheets: DataFrame) -> ValidationResult:
    """Return the cleaned rows of each dataset's latest valid load, along with the invalid loads.

    Each load is a full snapshot that supersedes earlier loads. Ties on ``loaded_at`` go to the higher ``load_id``.
    """
    cleaned = clean_loads(sheets)
    load_problems = cleaned.select(
        "load_id", "dataset", "loaded_at", "problem"
    ).distinct()
    loads = checkpoint(
        load_problems.groupBy("load_id").agg(
            F.min("dataset").alias("dataset"),
            F.max("loaded_at").alias("loaded_at"),
            F.min("problem").alias("reason"),
        )
    )
    is_valid = col("reason").isNull()
    latest = (
        loads.filter(is_valid)
        .groupBy("dataset")
        .agg(F.max(struct("loaded_at", "load_id")).alias("load"))
    )
    latest_ids = LookupTable(latest.select("load.load_id"))
    current = latest_ids.join(
        cleaned.select("load_id", *AREA_COLUMNS), ["load_id"], "left_semi"
    )
    return ValidationResult(current, loads.filter(~is_valid))


def invalid_month_rows(sheets: DataFrame) -> DataFrame:
    """Count ``bad_rows`` per load for each raw month and year pair that fails to parse.

    ``dataset`` is the minimum value across all rows of the load, including valid ones.
    """
    is_invalid = (
        month_number(strip("event_month")).isNull()
        | year_number(strip("event_year")).isNull()
    )
    group_keys = ["load_id", "event_month", "event_year"]
    aggregates = F.min("dataset").alias("least"), count("*").alias("bad_rows")
    month_counts = checkpoint(sheets.groupBy(*group_keys).agg(*aggregates))
    loads = LookupTable(
        month_counts.groupBy("load_id").agg(F.min("least").alias("dataset"))
    )
    return loads.join(month_counts.filter(is_invalid), ["load_id"]).select(
        *group_keys, "dataset", "bad_rows"
    )


def sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURES]


def country_monthly(area_monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum cleaned area-month rows by ``iso``, year, month and any extra grouping columns in ``by``."""
    return area_monthly.groupBy(*by, col("iso3").alias("iso"), "year", "month").agg(
        *sum_measures()
    )


def country_series(monthly: DataFrame, iso: str) -> DataFrame:
    """Return one country's rows from a country-month table in chronological order."""
    return (
        monthly.filter(col("iso") == iso)
        .select("year", "month", *MEASURES)
        .orderBy("year", "month")
    )


def reconcile_country_monthly(feed: DataFrame, sheets: DataFrame) -> DataFrame:
    """Reconcile country-month totals between the event feed and the sheets, returning both with a ``status``.

    The status is equal, different, feed_only or sheet_only. Rows without a country code cannot be compared and are
    dropped.
    """
    sources = {"feed": feed, "sheet": sheets}
    feed_rows, sheet_rows = (
        df.select(
            *COUNTRY_KEY, *(col(name).alias(f"{source}_{name}") for name in MEASURES)
        )
        for source, df in sources.items()
    )
    totals = (
        feed_rows.unionByName(sheet_rows, allowMissingColumns=True)
        .filter(col("iso").isNotNull())
        .groupBy(*COUNTRY_KEY)
        .agg(
            *(
                F.sum(f"{source}_{name}").alias(f"{source}_{name}")
                for source in sources
                for name in MEASURES
            )
        )
    )
    is_equal = (col("feed_events") == col("sheet_events")) & (
        col("feed_fatalities") == col("sheet_fatalities")
    )
    status = (
        when(col("sheet_events").isNull(), "feed_only")
        .when(col("feed_events").isNull(), "sheet_only")
        .when(is_equal, "equal")
        .otherwise("different")
    )
    return totals.withColumn("status", status)


def monthly_revisions(loads: DataFrame) -> DataFrame:
    """Return area-months whose measures changed since the previous load containing them, with old and new values.

    ``loads`` contains the cleaned rows of valid loads. Duplicates within a load take the maximum of each measure.
    """
    area_month_key = ("dataset", "admin2_pcode", "year", "month")
    deduplicated = (
        loads.filter(col("admin2_pcode").isNotNull())
        .groupBy(*area_month_key, "load_id")
        .agg(*(F.max(name).alias(name) for name in ("loaded_at", *MEASURES)))
    )
    load_window = Window.partitionBy(*area_month_key).orderBy("loaded_at", "load_id")
    with_previous = deduplicated.withColumns(
        {f"old_{name}": lag(name).over(load_window) for name in MEASURES}
    )
    is_revised = (col("old_events") != col("events")) | (
        col("old_fatalities") != col("fatalities")
    )
    return with_previous.filter(is_revised).select(
        "load_id",
        "admin2_pcode",
        "year",
        "month",
        "dataset",
        "old_events",
        "events",
        "old_fatalities",
        "fatalities",
    )
