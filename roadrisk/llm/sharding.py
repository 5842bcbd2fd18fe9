"""Stable shard assignment using weighted rendezvous hashing.

For each record, every shard derives an exponentially distributed arrival time from the hash of the record key and the
shard id, using the shard weight as the rate. The record is assigned to the shard with the earliest time (Thaler and
Ravishankar, 1998; Schindelhauer and Schomaker, 2005). Arrival times are independent across shards, so adding a shard
only moves rows into it, retiring a shard only moves its own rows, and shard sizes are proportional to the weights.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from roadrisk.functions.columns import ColumnOrName, as_column, bind_once
from roadrisk.operators.numbering import number_rows_per_group

Shards = int | Sequence[float]


def rendezvous_shard(key: ColumnOrName, shards: Shards) -> Column:
    """Return the shard id for each ``key``. ``shards`` is a number of equally weighted shards or a list of weights.

    A shard with weight 0 is retired and receives no rows. Keys are hashed as strings, so widening an id's type does not
    change its shard. All null keys map to the same shard.
    """
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def select_shard(key_hash: Column) -> Column:
        def draw_arrival_time(weight: Column, shard: Column) -> Column:
            uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / float(
                1 << 52
            )
            arrival_time = when(weight > 0, -log(uniform) / weight).otherwise(math.inf)
            return struct(arrival_time.alias("time"), shard.alias("shard"))

        return array_min(transform(lit(weights), draw_arrival_time))["shard"]

    return bind_once(_hash_key(as_column(key)), select_shard)


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column with the contiguous, zero-based row number within the shard.

    Slots are ordered by key hash, which gives each shard a reproducible pseudo-random order. Rows with duplicate keys,
    including null, share a shard and get distinct slots, ordered by the ``tie_break`` columns. Numbering uses a
    range-partitioned sort, so neither a shard nor the duplicates of a row have to fit in one task. Existing ``shard``
    and ``slot`` columns are replaced and all other columns are preserved. Empty input produces empty output.
    """
    df = df.drop("shard", "slot")
    packed_df = df.select(
        struct("*").alias("row"), rendezvous_shard(key, shards).alias("shard")
    )
    row = col("row")
    sort_keys = [
        _hash_key(row[key]),
        *(row[name] for name in (key, *tie_break)),
        spark_partition_id(),
    ]
    return number_rows_per_group(packed_df, "shard", sort_keys, "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new ``output_dir`` as Parquet, partitioned by ``shard``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        str(output_dir)
    )


def _hash_key(key: Column) -> Column:
    return xxhash64(key.cast("string"))
