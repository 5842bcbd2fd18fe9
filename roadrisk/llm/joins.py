"""Join helpers that avoid shuffling text columns and mitigate skew from large groups."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from roadrisk.skew import LookupTable, get_shuffle_partitions

# Maximum number of 16-byte rows in a Bloom filter, regardless of the number of keys.
BLOOM_FILTER_SLOTS = 1 << 20


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this does not shuffle a whole group into one task. Rows are salted by a hash of
    ``salt_columns``, and aggregates are computed in two phases and replicated only to the salts present in their group.
    ``df`` is scanned twice, and ``keys`` must not be null.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_lane", pmod(F.hash(*salt_columns), lit(num_salts)))
    groups = salted.groupBy(*keys).agg(
        collect_set("_lane").alias("_lanes"),
        (lit(True) if having is None else having).alias("_wanted"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    replicated = groups.filter("_wanted").select(
        *keys, *aggregates, explode("_lanes").alias("_lane")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_lane"]).drop("_lane")


def row_key(id_column: str, content_column: str) -> Column:
    """Build a non-null composite key from the id and a content hash, to distinguish rows with duplicate or null ids."""
    return struct(col(id_column), xxhash64(content_column).alias("content_hash"))


def bloom_prefilter(
    df: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``key`` is in the single-column table ``keys``, plus false positives, without shuffling ``df``.

    The keys are hashed into a size-bounded Bloom filter, which is broadcast. More keys only raise the false positive
    rate. ``left_anti`` returns the rows the filter rejects, whose keys are guaranteed not to be in ``keys``.
    """
    temp_column = _temp_column_name()
    slot, bitmask = _bloom_position(col(temp_column))
    bloom_filter = (
        keys.toDF(temp_column)
        .groupBy(slot.alias(f"{temp_column}_slot"))
        .agg(bit_or(bitmask).alias(temp_column))
    )
    slot, bitmask = _bloom_position(key)
    return df.join(
        broadcast(bloom_filter),
        [
            slot == col(f"{temp_column}_slot"),
            col(temp_column).bitwiseAND(bitmask) == bitmask,
        ],
        how,
    )


def bloom_anti_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return exactly the rows whose ``key`` is not in ``keys``, shuffling at most those that match the Bloom filter."""
    temp_column = _temp_column_name()
    excluded_keys = LookupTable(keys.toDF(temp_column).distinct())
    candidates = (
        df if excluded_keys.is_small else bloom_prefilter(df, key, excluded_keys.rows)
    )
    unmatched = excluded_keys.join(
        candidates.withColumn(temp_column, key), [temp_column], "left_anti"
    ).drop(temp_column)
    return (
        unmatched
        if excluded_keys.is_small
        else bloom_prefilter(df, key, excluded_keys.rows, "left_anti").union(unmatched)
    )


def _temp_column_name() -> str:
    return f"key_{uuid.uuid4().hex}"


def _bloom_position(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter slot and two-bit mask. Shifts use only the low six bits of the shift amount."""
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    first_bit, second_bit = (
        call_function("shiftleft", one, shiftright(key_hash, shift).cast("int"))
        for shift in (40, 48)
    )
    return pmod(key_hash, lit(BLOOM_FILTER_SLOTS)), first_bit.bitwiseOR(second_bit)
