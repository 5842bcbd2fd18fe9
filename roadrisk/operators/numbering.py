"""Distributed row numbering and ranking that never shuffle a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from roadrisk.functions.columns import ColumnOrName, descending_key, sort_key
from roadrisk.session import checkpoint
from roadrisk.skew import LookupTable

# monotonically_increasing_id stores the per-partition row index in these low bits and the partition id above them.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers as ``output_col``, counting from ``start`` in ``order_by`` order.

    Rows are range-sorted and numbered within each partition, then offset by the row count of the preceding partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=start,
        )
    )
    return sorted_df.withColumn(
        output_col,
        get(lit(offsets), partition_id) + col(output_col) % (1 << _POSITION_BITS),
    )


def number_rows_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Like :func:`number_rows`, but count from 0 per non-null ``group_col`` value. Scales to groups of any size."""
    numbered = number_rows(df, [group_col, *order_by], output_col)
    offsets = LookupTable(
        numbered.groupBy(group_col).agg(F.min(output_col).alias("_first"))
    )
    return (
        offsets.join(numbered, [group_col])
        .withColumn(output_col, col(output_col) - col("_first"))
        .drop("_first")
    )


def limit_per_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, limit: int | None
) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``order_col`` in each group, or all rows if ``limit`` is None."""
    if limit is None:
        return df
    if not group_cols:
        return df.orderBy(order_col).limit(limit)
    numbered = number_rows_per_group(
        df.withColumn("_group", struct(*group_cols)), "_group", [order_col], "_number"
    )
    return numbered.filter(col("_number") < limit).drop("_group", "_number")


def assign_ids(
    df: DataFrame, order_by: Sequence[ColumnOrName], last_id: int | None = None
) -> DataFrame:
    """Assign a sequential ``id`` to rows without one, in ``order_by`` order. Existing ids are preserved.

    New ids start after ``last_id``, which defaults to the maximum id in ``df``, or 0 if there is none.
    """
    if "id" not in df.columns:
        return number_rows(df, order_by, "id", (last_id or 0) + 1).select(
            "id", *df.columns
        )
    if last_id is None:
        last_id = get_max_id(df)
    numbered = number_rows(
        df, [col("id").isNotNull(), *order_by], "_next_id", last_id + 1
    )
    return numbered.withColumn("id", coalesce("id", "_next_id")).drop("_next_id")


def get_max_id(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0


def rank_top_n(df: DataFrame, measure: str, tie_breaker: str, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``ranking``.

    Rows are ordered by the integer column ``measure`` descending, then ``tie_breaker`` ascending, with nulls last.
    """
    key = sort_key(descending_key(measure), tie_breaker)
    top_rows = (
        df.orderBy(key)
        .limit(n)
        .agg(sort_array(collect_list(struct(key, "*"))).alias("rows"))
    )
    ranked = top_rows.select(posexplode("rows").alias("position", "row"))
    return ranked.select(
        (col("position") + 1).alias("ranking"), *(f"row.{name}" for name in df.columns)
    )
