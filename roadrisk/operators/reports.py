"""Dashboard and monthly report datasets, aggregated from the area-month table.

Sets of months are passed as arrays and scalar subqueries, since their cardinality stays low regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    substring,
    transform,
    trunc,
    try_element_at,
    when,
)

from roadrisk.functions.dates import first_of_month, month_index
from roadrisk.operators.numbering import number_rows, rank_top_n
from roadrisk.operators.sheets import MEASURES, sum_measures

# Window lengths, in months, supported by the dashboard.
WINDOW_MONTHS = range(3, 13)


def trailing_months(
    monthly: DataFrame, as_of: date, months_back: int = 11
) -> DataFrame:
    """Filter to rows starting ``months_back`` months before the month of ``as_of``, with no upper bound."""
    return monthly.filter(col("month_start") >= first_of_month(as_of, months_back))


def latest_months(
    monthly: DataFrame, months: int = 12, admin1: str | None = None
) -> DataFrame:
    """Filter to the latest ``months`` calendar months in the data, optionally for one region.

    The latest month is computed before the region filter, so a region that stopped reporting returns no rows.
    """
    recent = monthly.filter(
        col("month_start") >= add_months(_last_month(monthly), 1 - months)
    )
    return recent if admin1 is None else recent.filter(col("admin1") == admin1)


def dashboard_window(
    monthly: DataFrame, as_of: date, months: int = 12, admin1: str | None = None
) -> DataFrame:
    """Apply the dashboard's month window and region filters."""
    if months not in WINDOW_MONTHS:
        raise ValueError(
            f"months must be from {WINDOW_MONTHS[0]} to {WINDOW_MONTHS[-1]}"
        )
    return latest_months(trailing_months(monthly, as_of), months, admin1)


def _last_month(monthly: DataFrame) -> Column:
    return monthly.agg(trunc(F.max("month_start"), "month")).scalar()


def _totals_by(monthly: DataFrame, *keys: str) -> DataFrame:
    return monthly.groupBy(*keys).agg(*sum_measures())


def monthly_totals(monthly: DataFrame, descending: bool = False) -> DataFrame:
    """Sum events and fatalities per month, sorted by month with nulls last. A sum over only nulls is null."""
    sort_order = desc_nulls_last if descending else asc_nulls_last
    return _totals_by(monthly, "month_start").orderBy(sort_order("month_start"))


def trailing_monthly_totals(
    monthly: DataFrame, as_of: date, months_back: int = 12
) -> DataFrame:
    """Apply :func:`monthly_totals` to :func:`trailing_months`. These are per-month totals, not a rolling sum."""
    return monthly_totals(trailing_months(monthly, as_of, months_back))


def headline_totals(monthly: DataFrame) -> DataFrame:
    """Return a single row of total events and fatalities, defaulting to 0 when there is no data."""
    return _totals_by(monthly).fillna(0)


def metric_series(monthly: DataFrame) -> DataFrame:
    """Unpivot monthly totals into ``month_start``, ``metric`` and ``count`` for a line chart."""
    return (
        _totals_by(monthly, "month_start")
        .fillna(0)
        .unpivot("month_start", MEASURES, "metric", "count")
    )


def distinct_regions(monthly: DataFrame) -> DataFrame:
    """Return the sorted distinct region names, without normalisation, with a 1-based ``line_no``."""
    regions = monthly.filter(col("admin1").isNotNull()).select("admin1").distinct()
    return number_rows(regions, ["admin1"], "line_no").withColumn(
        "line_no", col("line_no").cast("int")
    )


def top_areas(monthly: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` districts by event count, excluding null districts."""
    totals = (
        _totals_by(monthly.filter(col("admin2").isNotNull()), "admin2")
        .select("admin2", "events")
        .fillna(0)
    )
    return rank_top_n(totals, "events", "admin2", n)


def top_regions(monthly: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` regions by event count, with their fatalities. Null regions form one group."""
    return rank_top_n(_totals_by(monthly, "admin1"), "events", "admin1", n)


def top_months(monthly: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` months by event count, with their fatalities."""
    return rank_top_n(_totals_by(monthly, "month_start"), "events", "month_start", n)


def _zero_fill_months(monthly: DataFrame, key: str, measure: str) -> DataFrame:
    """Return parallel arrays per ``key``: all ``months`` in the dataset and the zero-filled sums of ``measure``."""
    monthly = monthly.filter(col("month_start").isNotNull()).withColumn(
        "month_start", trunc("month_start", "month")
    )
    months = (
        monthly.select("month_start")
        .distinct()
        .agg(sort_array(collect_list("month_start")))
        .scalar()
    )
    totals = monthly.groupBy(key, "month_start").agg(F.sum(measure).alias(measure))
    by_month = map_from_entries(collect_list(struct("month_start", measure)))
    sparse = (
        totals.groupBy(key).agg(by_month.alias("_sums")).withColumn("months", months)
    )
    sums = transform(
        "months", lambda month: coalesce(try_element_at("_sums", month), lit(0))
    )
    return sparse.select(key, "months", sums.alias(measure))


def area_month_heatmap(monthly: DataFrame) -> DataFrame:
    """Return zero-filled event counts for each non-null district and each month present for any of them."""
    dense = _zero_fill_months(
        monthly.filter(col("admin2").isNotNull()), "admin2", "events"
    )
    return dense.select(
        "admin2", inline(arrays_zip("months", "events"))
    ).withColumnRenamed("months", "month")


def region_month_matrix(monthly: DataFrame, measure: str = "events") -> DataFrame:
    """Return parallel arrays per region: yyyy-MM labels for all months present and zero-filled sums of ``measure``."""
    dense = _zero_fill_months(monthly, "admin1", measure)
    return dense.withColumn(
        "months",
        transform("months", lambda month: substring(month.cast("string"), 1, 7)),
    )


def ranked_region_matrix(monthly: DataFrame, measure: str = "fatalities") -> DataFrame:
    """Return :func:`region_month_matrix` with each region's ``total`` and 1-based ``ranking`` by descending total."""
    total = aggregate(measure, lit(0).cast("bigint"), lambda acc, value: acc + value)
    matrix = region_month_matrix(monthly, measure).withColumn("total", total)
    ranked = number_rows(matrix, [desc("total"), asc_nulls_last("admin1")], "ranking")
    return ranked.select(
        col("ranking").cast("int"), "admin1", "total", "months", measure
    )


def pivot_by_month(matrix: DataFrame, measure: str) -> DataFrame:
    """Pivot the ``measure`` array of a region-month matrix into one yyyy-MM column per month."""
    first = matrix.select("months").first()
    month_cols = (
        col(measure)[index].alias(label)
        for index, label in enumerate(first["months"] if first else [])
    )
    return matrix.select(
        *(name for name in matrix.columns if name not in ("months", measure)),
        *month_cols,
    )


def totals_for_all_filters(
    monthly: DataFrame, windows: Sequence[int] = WINDOW_MONTHS
) -> DataFrame:
    """Compute headline totals for each ``months`` window and region. A null ``admin1`` marks the grand total."""
    age = month_index(_last_month(monthly)) - month_index("month_start")
    totals = _totals_by(monthly, "admin1", "month_start").select(
        "admin1", age.alias("age"), *MEASURES
    )
    # An all-null seed row ensures that the grand total rows are emitted even for empty input.
    seed = monthly.sparkSession.range(1, numPartitions=1).select(
        *(lit(None).alias(name) for name in totals.columns)
    )
    return (
        totals.unionByName(seed)
        .withColumn("admin1", explode(array_distinct(array("admin1", lit(None)))))
        .withColumn("months", explode(lit(list(windows))))
        .groupBy("months", "admin1")
        .agg(
            *(
                F.sum(when(col("age") < col("months"), col(name))).alias(name)
                for name in MEASURES
            )
        )
        .fillna(0)
    )
