"""Helpers for building column expressions, normalising column names and validating schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    get,
    lit,
    struct,
    transform,
)

from roadrisk.errors import MissingColumnsError

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Spark re-evaluates each reference in a lambda."""
    return get(transform(array(value), lambda x: func(x)), 0)


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator that blocks predicate pushdown when used in a ``select``.

    Spark pushes filters below ordinary projections, re-evaluating an expensive expression wherever a filter references
    it. Filters on a generator's output cannot be pushed down.
    """
    return explode(array(value))


def null_to_nan(column: Column) -> Column:
    """Replace nulls in ``column`` with NaN.

    For a nullable column in a join condition, Spark pushes an inferred null check down to the source, inlining the
    column's full expression. After a few steps of vector arithmetic those checks cost more than the join.
    """
    return coalesce(column, lit(float("nan")))


def sort_key(*columns: ColumnOrName) -> Column:
    """Build a composite sort key from ``columns``, ascending with nulls last, for ``min_by`` and array sorts."""
    return struct(
        *(
            field
            for column in map(as_column, columns)
            for field in (column.isNull(), column)
        )
    )


def descending_key(column: ColumnOrName) -> Column:
    """Reverse an integer column's order for :func:`sort_key`. Unlike negation, bitwise NOT cannot overflow."""
    return bitwise_not(column)


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` with the sorted names of any missing required columns."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
    return df


def add_missing_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Add any of the named columns missing from ``df`` as nulls of the given type."""
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def normalise_columns(df: DataFrame, required: Iterable[str] = ()) -> DataFrame:
    """Normalise column names (`` Admin2 Pcode`` becomes ``admin2_pcode``), then check that required columns exist."""
    return require_columns(
        df.toDF(*(name.strip().lower().replace(" ", "_") for name in df.columns)),
        required,
    )
