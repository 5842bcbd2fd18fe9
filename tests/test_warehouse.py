from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, raise_error

from roadrisk.errors import MissingColumnsError, MissingTableError
from roadrisk.sinks.files import prepare_geo_layer, write_csv
from roadrisk.sinks.warehouse import RangePartitioning, Warehouse
from roadrisk.sources.tables import find_table, read_csv, read_table
from tests.frames import make_df, collect_tuples


def make_counts_df(spark, *rows):
    return make_df(spark, "key bigint, n bigint", rows).coalesce(1)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_replace_with_empty_input_preserves_schema(spark, warehouse):
    previous_df = warehouse.replace("monthly.totals", make_counts_df(spark, (1, 2)))
    warehouse.replace("monthly.totals", make_counts_df(spark))
    assert warehouse.read("monthly.totals").dtypes == [
        ("key", "bigint"),
        ("n", "bigint"),
    ]
    assert collect_tuples(warehouse.read("monthly.totals")) == []
    assert collect_tuples(previous_df) == [(1, 2)]


def test_multi_table_publish_is_atomic(spark, warehouse):
    warehouse.publish(
        {"a": make_counts_df(spark, (1, 1)), "b": make_counts_df(spark, (2, 2))}
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.publish(
            {
                "a": make_counts_df(spark, (3, 3)),
                "b": spark.range(1).select(
                    raise_error("disk full").cast("int").alias("n")
                ),
            }
        )
    assert [collect_tuples(warehouse.read(table)) for table in "ab"] == [
        [(1, 1)],
        [(2, 2)],
    ]
    warehouse.publish(
        {"a": make_counts_df(spark, (3, 3)), "b": make_counts_df(spark, (4, 4))}
    )
    assert [collect_tuples(warehouse.read(table)) for table in "ab"] == [
        [(3, 3)],
        [(4, 4)],
    ]


@pytest.mark.parametrize(
    "name", ["t; DROP TABLE u", "a.b.c", "../t", "1st", "", "t\n", "a."]
)
def test_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.publish({"fine": make_counts_df(spark), name: make_counts_df(spark)})
    assert not Path(warehouse.root).exists()


def test_reads_marker_from_latest_release(warehouse):
    for step in range(18):
        with warehouse.release() as release:
            release.markers["step"] = step
        assert warehouse.marker("step") == step


def test_concurrent_writer_fails_on_commit_conflict(warehouse):
    with pytest.raises(FileExistsError), warehouse.release() as outer_release:
        outer_release.markers["writer"] = "slow"
        with warehouse.release() as inner_release:
            inner_release.markers["writer"] = "quick"
    assert warehouse.marker("writer") == "quick"


def test_upserts_and_deletes_rewrite_only_affected_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "a folder, with spaces")
    with warehouse.release() as release:
        release.upsert("t", make_counts_df(spark, (1, 1), (2, None)), ["key"], add_up)
        initial_files = set(release.read("t").inputFiles())
        release.append("t", make_counts_df(spark, (3, 1), (4, 1), (5, 1)))
    with warehouse.release() as release:
        release.upsert("t", make_counts_df(spark, (3, 5), (6, 1)), ["key"], add_up)
        release.upsert("t", make_counts_df(spark, (7, 1)), ["key"], add_up)
        release.delete("t", col("key") == 4)
    assert initial_files < set(warehouse.read("t").inputFiles())
    assert sorted(collect_tuples(warehouse.read("t"))) == [
        (1, 1),
        (2, None),
        (3, 6),
        (5, 1),
        (6, 1),
        (7, 1),
    ]
    with warehouse.release() as release:
        release.delete("t", col("n") == 1)
    assert sorted(collect_tuples(warehouse.read("t"))) == [(2, None), (3, 6)]


def test_batch_reads_and_rewrites_only_matching_range_partitions(
    spark, warehouse, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partitioning = RangePartitioning(col("key"))
    with warehouse.release() as release:
        release.append(
            "t",
            make_counts_df(
                spark, *((n * 10**15, 1) for n in range(-400, 400))
            ).repartition(2),
            partitioning,
        )
    initial_paths = warehouse.paths_in_use()
    batch_df = make_counts_df(
        spark, (-400 * 10**15, 5), (399 * 10**15, 5), (2**63 - 1, 7)
    )
    with warehouse.release() as release:
        assert len(release.read_near("t", batch_df, partitioning).inputFiles()) == 2
        release.upsert("t", batch_df, ["key"], add_up, partitioning)
        release.upsert("t", make_counts_df(spark), ["key"], add_up, partitioning)
    assert len(initial_paths) == 8 and set(initial_paths) & set(
        warehouse.paths_in_use()
    ) == set(initial_paths[1:-1])
    assert sorted(collect_tuples(warehouse.read("t").groupBy("n").count())) == [
        (1, 798),
        (6, 2),
        (7, 1),
    ]


def test_upsert_without_merge_function_overwrites_existing_row(spark, warehouse):
    with warehouse.release() as release:
        for batch_df in (
            make_counts_df(spark, (1, 9), (2, 9)),
            make_counts_df(spark, (2, 3)),
        ):
            release.upsert("t", batch_df, ["key"])
    assert sorted(collect_tuples(warehouse.read("t"))) == [(1, 9), (2, 3)]


def test_skewed_partition_from_single_file_is_written_by_multiple_tasks(
    spark, tmp_path
):
    spark.range(60_000, numPartitions=1).withColumn(
        "day", least("id", lit(3))
    ).write.parquet(str(tmp_path / "in"))
    write_csv(
        spark.read.parquet(str(tmp_path / "in")),
        str(tmp_path / "out"),
        partition_by=["day"],
    )
    small_partition_files, skewed_partition_files = (
        len(list(tmp_path.glob(f"out/day={day}/*.csv"))) for day in (0, 3)
    )
    assert small_partition_files == 1 and skewed_partition_files > 4
    assert read_csv(spark, tmp_path / "out").count() == 60_000


def test_exports_replace_or_retain_previous_versions(spark, warehouse):
    write_fn = partial(write_csv, make_counts_df(spark, (1, 1)))
    export_dirs = []
    for _ in range(2):
        with warehouse.release() as release:
            export_dirs += [
                release.export("latest", write_fn),
                release.export("history", write_fn, keep_earlier=True),
            ]
    assert sorted(warehouse.paths_in_use()) == sorted(export_dirs[1:])
    assert [warehouse.location("latest"), warehouse.location("history")] == export_dirs[
        2:
    ]
    with pytest.raises(MissingTableError):
        warehouse.read("latest")


def test_find_table_resolves_warehouse_parquet_and_catalog_tables(
    spark, warehouse, tmp_path
):
    warehouse.replace("published", make_counts_df(spark, (1, 1)))
    make_counts_df(spark, (2, 2)).write.parquet(str(tmp_path / "plain.parquet"))
    search_dirs = [str(tmp_path), warehouse.root]
    make_counts_df(spark, (3, 3)).createOrReplaceTempView("catalogued")
    actual = [
        collect_tuples(find_table(spark, search_dirs, table))
        for table in ("published", "plain", "catalogued")
    ]
    assert actual == [[(1, 1)], [(2, 2)], [(3, 3)]]
    for read_fn in (
        warehouse.read,
        lambda table: find_table(spark, search_dirs, table),
        lambda table: read_table(spark, tmp_path, table),
    ):
        with pytest.raises(MissingTableError):
            read_fn("events_raw")


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    rows = [
        ("1", ' padded, "quoted"\nand broken\t'),
        ("2", None),
        ("3", "Île d'Ом \\"),
        ("4", ""),
    ]
    write_csv(make_df(spark, "id string, text string", rows), str(tmp_path / "out"))
    assert sorted(collect_tuples(read_csv(spark, tmp_path / "out"))) == rows
    with pytest.raises(MissingColumnsError, match="event_date, iso"):
        read_csv(spark, tmp_path / "out", required=["iso", "id", "event_date"])
    with pytest.raises(FileNotFoundError):
        read_csv(spark, tmp_path / "absent")


def test_geo_layer_has_bounding_boxes_and_is_spatially_sorted(spark):
    geometries = {
        1: [[[(5, 9), (6, 9), (5, 11), (5, 9)]]],
        2: [[[(7, 1), (8, 1), (7, 2), (7, 1)]], [[(0, 3), (1, 3), (0, 4), (0, 3)]]],
    }
    layer_df = prepare_geo_layer(
        make_df(
            spark,
            "admin_areas",
            [
                {"area_id": area_id, "geom": geom}
                for area_id, geom in geometries.items()
            ],
        )
    )
    assert collect_tuples(
        layer_df, "area_id", "min_lon", "min_lat", "max_lon", "max_lat"
    ) == [(2, 0, 1, 8, 4), (1, 5, 9, 6, 11)]
