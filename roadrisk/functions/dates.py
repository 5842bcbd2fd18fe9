"""Strict parsers for dates, month names and years, plus month arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    lower,
    map_from_arrays,
    sequence,
    substring,
    try_element_at,
    unix_seconds,
)

from roadrisk.functions.columns import ColumnOrName
from roadrisk.functions.text import cast_if_matches

MONTH_ABBREVIATIONS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR = "(?!0000)[0-9]{4}"
_SECONDS_PER_DAY = 86_400


def iso_date(text: ColumnOrName) -> Column:
    """Parse ``text`` as a date in strict yyyy-MM-dd format, or return null if it is invalid."""
    return cast_if_matches(text, _YEAR + "-[0-9]{2}-[0-9]{2}", "date")


def year_number(text: ColumnOrName) -> Column:
    """Parse ``text`` as a four-digit year, or return null if it is invalid."""
    return cast_if_matches(text, _YEAR, "int")


def month_number(text: ColumnOrName) -> Column:
    """Map an English month (``JAN``, ``Sept``) to 1-12 by its first three letters, ignoring case; null if unknown."""
    month_lookup = map_from_arrays(
        lit(list(MONTH_ABBREVIATIONS)), sequence(lit(1), lit(12))
    )
    return try_element_at(month_lookup, lower(substring(text, 1, 3)))


def month_index(date_col: ColumnOrName) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def utc_date(timestamp_col: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def first_of_month(reference_date: date, months_back: int = 0) -> date:
    """Return the first day of the month ``months_back`` months before ``reference_date``."""
    year, month = divmod(
        reference_date.year * 12 + reference_date.month - 1 - months_back, 12
    )
    return date(year, month + 1, 1)
