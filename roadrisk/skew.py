"""Joins and sorts that handle data skew.

Event data is naturally skewed: one town, district or file can account for a third of a table. Adaptive query execution
only splits partitions that are large in bytes, so it misses keys that are expensive because of join fan-out.
"""

from __future__ import annotations

import math
import operator
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from roadrisk.functions.columns import ColumnOrName
from roadrisk.session import checkpoint

ROWS_PER_SALT = 2_000

# Only the hottest keys are salted: up to this many, plus one per shuffle partition per side. Any key beyond that limit
# therefore has fewer rows than an average partition.
_MAX_SALTED_KEYS = 1_000
_SALTS_PER_PARTITION = 8

# High enough that a bucket of non-skewed keys stays well below half the average partition size.
_BUCKETS_PER_PARTITION = 16
# Minimum target row count per range, so that small batches produce few tasks and files.
_SMALL_RANGE_ROWS = 50_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Equi-join on ``keys`` and an optional ``condition``, salting hot keys to spread them across tasks.

    ``how`` is inner, left, left_semi or left_anti. A key that is hot on one side gets one salt per ``rows_per_salt``
    rows, and the other side's rows are replicated once per salt, so the replicas are a small fraction of the candidate
    pairs. Inner joins salt both sides; other join types salt only ``left``. Each side eligible for salting is first
    scanned to count its keys, so checkpoint it if it is expensive to recompute.
    """
    hot_keys = _find_hot_keys(
        {"left": left, "right": right} if how == "inner" else {"left": left},
        keys,
        rows_per_salt,
    )
    salt_cols = []
    if hot_keys["left"] or how != "inner":
        left, right = _salt_and_replicate(
            left, right, keys, hot_keys["left"], "_left_salt"
        )
        salt_cols.append("_left_salt")
    if hot_keys["right"]:
        right, left = _salt_and_replicate(
            right, left, keys, hot_keys["right"], "_right_salt"
        )
        salt_cols.append("_right_salt")
    # Force a sort-merge join: Spark's size estimates ignore the rows added by explode and could trigger a broadcast.
    return _join(left, right.hint("merge"), [*keys, *salt_cols], how, condition).drop(
        *salt_cols
    )


def _find_hot_keys(
    sides: Mapping[str, DataFrame], keys: Sequence[str], rows_per_salt: int
) -> dict[str, dict[int, int]]:
    """Return a mapping of hot key hash to salt count for each side of the join."""
    key_hash_dfs = (
        rows.dropna(subset=list(keys)).select(
            lit(side).alias("side"), xxhash64(*keys).alias("key")
        )
        for side, rows in sides.items()
    )
    key_counts = (
        reduce(DataFrame.union, key_hash_dfs)
        .groupBy("side", "key")
        .count()
        .filter(col("count") > rows_per_salt)
    )
    num_partitions = get_shuffle_partitions(key_counts.sparkSession)
    hot_keys = defaultdict(dict)
    for side, key, count in key_counts.orderBy(desc("count")).take(
        _MAX_SALTED_KEYS + len(sides) * num_partitions
    ):
        hot_keys[side][key] = min(
            math.ceil(count / rows_per_salt), _SALTS_PER_PARTITION * num_partitions
        )
    return hot_keys


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of ``skewed_df`` and replicate each row of ``other_df`` for every salt of its key."""
    num_salts = _salt_count(keys, hot_keys)
    row_hash = _row_hash(skewed_df)
    # Rows with a null join key never match, so they can take any salt.
    has_key = reduce(operator.and_, (col(name).isNotNull() for name in keys))
    return (
        skewed_df.withColumn(
            salt_col, coalesce(when(has_key, pmod(row_hash, num_salts)), row_hash)
        ),
        other_df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
    )


def _salt_count(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    if not hot_keys:
        return lit(1)
    key_hash = xxhash64(*keys)
    salt_counts = map_from_arrays(
        lit(list(hot_keys)).cast("array<bigint>"), lit(list(hot_keys.values()))
    )
    return when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)


def _row_hash(rows: DataFrame) -> Column:
    hashable_cols = (
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    )
    # Including the partition ID spreads duplicate rows too. Unlike a random value, it is stable across task retries.
    return F.hash(
        *(f"`{name.replace('`', '``')}`" for name in hashable_cols),
        spark_partition_id(),
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {name: f"_other_{name}" for name in keys}
    key_conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    on = key_conditions if condition is None else [*key_conditions, condition]
    return left.join(right.withColumnsRenamed(key_aliases), on, how).drop(
        *key_aliases.values()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, salting any key that exceeds half the average partition size.

    Keys are counted first. The number of hot keys is always less than twice the number of partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    target_rows = max(rows.count() // (2 * num_partitions), ROWS_PER_SALT)
    hot_keys = (
        rows.groupBy(xxhash64(*keys))
        .count()
        .filter(col("count") > target_rows)
        .collect()
    )
    salt = pmod(
        _row_hash(rows),
        _salt_count(
            keys, {key: math.ceil(count / target_rows) for key, count in hot_keys}
        ),
    )
    return (
        rows.withColumn("_salt", salt)
        .repartition(num_partitions, *keys, "_salt")
        .drop("_salt")
    )


def merged_in_ranges(
    rows: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``merge(rows)`` range-partitioned by ``keys``, using one shuffle for both the merge and the partitioning.

    ``merge`` must group by ``keys``, preserve the columns and be idempotent. Each range targets half the average
    partition size, since its task may hold both the input and the output of the merge. Spark does no partial
    aggregation before a range shuffle, so hash buckets of keys that exceed the target size are pre-aggregated.
    ``rows`` is scanned several times, so checkpoint it if it is expensive to recompute.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS_PER_PARTITION * num_partitions))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    target_rows = max(math.ceil(total_rows / (2 * num_partitions)), _SMALL_RANGE_ROWS)
    if hot_buckets := [
        bucket_id for bucket_id, count in bucket_counts.items() if count > target_rows
    ]:
        rows = rows.filter(~bucket.isin(hot_buckets)).unionByName(
            merge(rows.filter(bucket.isin(hot_buckets)))
        )
    return merge(
        rows.repartitionByRange(
            max(math.ceil(total_rows / target_rows), 1), *map(asc_nulls_last, keys)
        )
    )


def skew_aware_sort(
    rows: DataFrame, *columns: ColumnOrName, within_partitions: bool = False
) -> DataFrame:
    """Sort ``rows`` ascending with nulls last. Unlike a plain sort, this can split a hot key across partitions.

    If the input is already range-partitioned, set ``within_partitions`` to avoid a shuffle.
    """
    if within_partitions:
        return rows.sortWithinPartitions(*map(asc_nulls_last, columns))
    return rows.orderBy(*map(asc_nulls_last, columns), spark_partition_id())


class LookupTable:
    """A lookup table for joins with larger tables. It is materialized once and its size is measured in the same pass.

    It is broadcast if its size is at most ``broadcast_bytes`` (default: ``spark.sql.autoBroadcastJoinThreshold``),
    which avoids shuffling the larger side. Otherwise joins fall back to :func:`salted_join`.
    """

    def __init__(self, rows: DataFrame, broadcast_bytes: int | None = None):
        row_bytes = sum(
            (_estimate_bytes(col(field.name), field.dataType) for field in rows.schema),
            lit(8),
        )
        observation = Observation()
        self.rows = checkpoint(
            rows.observe(
                observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
            )
        )
        self.count, size_bytes = operator.itemgetter("rows", "bytes")(observation.get)
        threshold = (
            _get_broadcast_threshold(rows.sparkSession)
            if broadcast_bytes is None
            else broadcast_bytes
        )
        self.is_small = (size_bytes or 0) <= threshold

    def join(
        self,
        left: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
        costly: bool = False,
    ) -> DataFrame:
        """Join ``left`` to this table, with the same semantics as :func:`salted_join`.

        Salting scans ``left`` twice. Set ``costly`` to checkpoint an expensive input, such as a shuffle result, first.
        """
        if how == "left_anti" and not self.count:
            return left
        if self.is_small:
            return _join(left, broadcast(self.rows), keys, how, condition)
        return salted_join(
            checkpoint(left) if costly else left, self.rows, keys, how, condition
        )


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the in-memory size of a value in bytes. Returns a constant for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 16
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            16,
        )
    if isinstance(data_type, ArrayType):
        if isinstance(
            element_bytes := _estimate_bytes(value[0], data_type.elementType), int
        ):
            return (
                coalesce(array_size(value).cast("bigint"), lit(0)) * element_bytes + 24
            )
        overhead = lit(24).cast("bigint")
        total = aggregate(
            value,
            overhead,
            lambda acc, element: acc + _estimate_bytes(element, data_type.elementType),
        )
        return coalesce(total, overhead)
    return 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
