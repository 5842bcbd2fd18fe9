"""Tests for the utilities that distribute large, skewed tables across tasks."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, desc, expr, lit, spark_partition_id

from roadrisk.jobs.layers import PROXIMITY, PROXIMITY_LINES, read_proximity_view
from roadrisk.operators.numbering import assign_ids, number_rows, number_rows_per_group
from roadrisk.plans import events, reports, risk
from roadrisk.session import (
    CHECKPOINT_SETTING,
    checkpoint,
    materialise,
    get_checkpoint_dir,
)
from roadrisk.skew import LookupTable, merged_in_ranges, salted_join, skew_aware_sort
from tests.frames import make_df, collect_tuples
from tests.shuffles import shuffled_rows


@pytest.fixture
def many_partitions(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows share one hot key and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(60_000, numPartitions=32).withColumn("key", key)


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_lookup_joins_match_unsalted_join(spark, lopsided, how):
    right_df = make_df(
        spark, "key bigint, label int", [(0, 1), (0, 2), (4, 3), (5, 4), (None, 5)]
    )
    condition = (col("id") + col("label")) % 5 > 0
    unsalted_df = lopsided.join(
        right_df.withColumnRenamed("key", "other"),
        (col("key") == col("other")) & condition,
        how,
    )
    expected = Counter(collect_tuples(unsalted_df.drop("other")))
    assert (
        Counter(
            collect_tuples(salted_join(lopsided, right_df, ["key"], how, condition))
        )
        == expected
    )
    assert (
        Counter(
            collect_tuples(
                LookupTable(right_df).join(lopsided, ["key"], how, condition)
            )
        )
        == expected
    )


def test_lookup_table_row_count_handles_empty_relations(spark, lopsided):
    empty_df = lopsided.filter(col("id") < 0)
    assert LookupTable(lopsided).count == 60_000
    for df in (
        spark.range(0),
        lopsided.limit(0),
        empty_df.distinct(),
        empty_df.join(lopsided.drop("key"), "id"),
    ):
        lookup = LookupTable(df)
        assert (lookup.count, lookup.is_small) == (0, True)


def largest_partition_fraction(df):
    partition_sizes = [
        count
        for _, count in collect_tuples(
            checkpoint(df).groupBy(spark_partition_id()).count()
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_keys_null_keys_and_duplicates_are_spread_across_partitions(
    spark, lopsided, many_partitions
):
    duplicates_df = lopsided.drop("id")
    hot_key_df = make_df(spark, "key bigint", [(0,)])
    assert (
        largest_partition_fraction(
            salted_join(lopsided, hot_key_df, ["key"], "left", rows_per_salt=200)
        )
        < 1 / 4
    )
    assert (
        largest_partition_fraction(
            salted_join(hot_key_df, lopsided, ["key"], rows_per_salt=200)
        )
        < 1 / 4
    )
    assert (
        largest_partition_fraction(
            salted_join(duplicates_df, hot_key_df, ["key"], "left", rows_per_salt=200)
        )
        < 1 / 4
    )
    assert largest_partition_fraction(skew_aware_sort(duplicates_df, "key")) < 1 / 4


def test_hot_and_null_keys_are_preaggregated_before_range_partitioning(spark):
    skewed_df = spark.range(180_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "1L AS n"
    )
    with shuffled_rows(spark) as shuffle_counts:
        merged_rows = collect_tuples(
            merged_in_ranges(
                skewed_df,
                ["key"],
                lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
            )
        )
    assert Counter(merged_rows) == Counter(
        [(0, 60_000), (None, 60_000), *((key, 1) for key in range(1, 180_000, 3))]
    )
    assert max(shuffle_counts) == 60_002


def test_proximity_view_spreads_hot_road_id_across_partitions(
    spark, lopsided, warehouse, many_partitions, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines_df = make_df(spark, "road_id bigint, road_geom string", [(0, "line")])
    warehouse.publish(
        {
            PROXIMITY: lopsided.select("id", lit(0).cast("bigint").alias("road_id")),
            PROXIMITY_LINES: lines_df,
        }
    )
    assert largest_partition_fraction(read_proximity_view(warehouse).dropna()) < 1 / 3


def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(spark):
    left_df, right_df = (
        spark.range(90).select(col("id").alias(name), (col("id") < 80).alias("key"))
        for name in "ab"
    )
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_salt=20)
    assert sorted(collect_tuples(joined_df, "a", "b")) == [
        (a, b) for a in range(90) for b in range(90) if (a < 80) == (b < 80)
    ]


def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, lopsided, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "100KB")
    for array_length, expect_broadcast in ((10, True), (10_000, False)):
        right_df = spark.range(10).select(
            col("id").alias("key"),
            array_repeat(lit("text"), array_length).alias("load"),
        )
        assert (
            "Broadcast"
            in capture_plan(LookupTable(right_df).join(lopsided, ["key"]), capsys)
        ) == expect_broadcast


@pytest.mark.parametrize(
    "query, pushed, unread",
    [
        (events.recent_events, "GreaterThanOrEqual(event_date,2025-05-01)", "notes"),
        (
            reports.area_month_heatmap,
            "GreaterThanOrEqual(month_start,2024-06-01)",
            "fatalities",
        ),
        (risk.observed_road_risk, "EqualTo(highway,primary)", "road_name"),
        (risk.road_segment_risk, "EqualTo(highway,primary)", "surface"),
    ],
)
def test_plans_use_predicate_pushdown_column_pruning_and_equi_joins(
    spark, small_data_dir, capsys, query, pushed, unread
):
    plan = capture_plan(query(spark, small_data_dir), capsys)
    assert pushed in plan
    assert not any(
        fragment in plan
        for fragment in (unread, "NestedLoop", "CartesianProduct", "EvalPython")
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    df = spark.range(1000).withColumn("group", (col("id") < 100).cast("int"))
    assert sorted(collect_tuples(number_rows(df, [desc("id")], "n"), "id", "n")) == [
        (n, 1000 - n) for n in range(1000)
    ]
    per_group_df = number_rows_per_group(df, "group", ["id"], "n")
    assert sorted(collect_tuples(per_group_df, "id", "n")) == [
        (n, n if n < 100 else n - 100) for n in range(1000)
    ]
    assert collect_tuples(number_rows(df.limit(0), ["id"], "n")) == []


def test_assign_ids_preserves_existing_ids(spark):
    df = make_df(
        spark, "id bigint, name string", [(None, "d"), (7, "c"), (None, "a"), (2, "b")]
    )
    assert sorted(collect_tuples(assign_ids(df, ["name"]))) == [
        (2, "b"),
        (7, "c"),
        (8, "a"),
        (9, "d"),
    ]
    assert sorted(collect_tuples(assign_ids(df.drop("id"), ["name"]))) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]


def test_materialise_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialise(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    configured_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=configured_dirs.append,
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=mock_context))
    assert (
        [
            get_checkpoint_dir(
                SimpleNamespace(
                    conf={CHECKPOINT_SETTING: "/shared"}, sparkContext=mock_context
                )
            )
        ]
        == configured_dirs
        == ["/shared"]
    )
