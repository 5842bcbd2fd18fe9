import math
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadrisk.jobs.exports import ROAD_TILES, export_road_tiles
from roadrisk.operators.tiles import TILE_KEY, clip_roads_to_tiles
from roadrisk.plans import layers
from tests.frames import (
    assert_same_rows,
    make_df,
    to_coordinate_pairs,
    read_stored_rows,
    collect_tuples,
)
from tests.shuffles import shuffled_rows


def roads(spark, *lines):
    return make_df(
        spark,
        "road_segments",
        [
            {"road_id": n, "highway": "track", "geom": line}
            for n, line in enumerate(lines)
        ],
    )


def test_road_tiles_match_reference_implementation(spark, data_dir):
    lengths_by_tile = defaultdict(lambda: defaultdict(float))
    for road in read_stored_rows(data_dir, "road_segments"):
        projected_line = [
            (x / 360 + 0.5, 0.5 - math.atanh(math.sin(math.radians(y))) / math.tau)
            for x, y in to_coordinate_pairs(road["geom"]) or []
        ]
        for zoom in range(5, 13):
            for p, q in pairwise((x * 2**zoom, y * 2**zoom) for x, y in projected_line):
                crossings = {
                    (n - a) / (b - a)
                    for a, b in zip(p, q)
                    for n in range(int(min(a, b)) + 1, math.ceil(max(a, b)))
                }
                for start, end in pairwise(
                    sorted({0, 1, *crossings}) if p != q else []
                ):
                    tile = (int(a + (b - a) * (start + end) / 2) for a, b in zip(p, q))
                    lengths_by_tile[zoom, *tile][road["road_id"]] += (
                        end - start
                    ) * math.dist(p, q)
    expected = [
        (*tile, len(by_road), sum(by_road.values()))
        for tile, by_road in lengths_by_tile.items()
    ]
    assert_same_rows(
        collect_tuples(layers.export_road_tiles(spark, data_dir)), expected, margin=1e-8
    )


def test_clipping_handles_tile_edges_corners_and_map_bounds(spark):
    lines = [
        [(-90, 0), (90, 0), (0, 0)],
        [(0, 10), (0, 20)],
        [(-10, -10), (10, 10)],
        [(10, 10), (-10, -10)],
        [(10, 0), (10, 89)],
        *([(180, 0), (180, 5)], [(0, 86), (9, 87)], [(5, 5), (5, 5)], [(5, 5)], None),
    ]
    lengths = {
        row[:3]: row[3]
        for row in collect_tuples(
            clip_roads_to_tiles(roads(spark, *lines), [1]),
            "road_id",
            "tile_x",
            "tile_y",
            "line_length",
        )
    }
    assert lengths.keys() == {
        (0, 0, 1),
        (0, 1, 1),
        (1, 1, 0),
        (2, 0, 1),
        (2, 1, 0),
        (3, 0, 1),
        (3, 1, 0),
        (4, 1, 0),
    }
    assert [lengths[0, 0, 1], lengths[0, 1, 1], lengths[4, 1, 0]] == pytest.approx(
        [0.5, 1, 1]
    )
    assert lengths[2, 0, 1] == lengths[3, 0, 1]


def test_road_reentering_a_tile_is_stored_as_two_pieces(spark, warehouse):
    export_road_tiles(
        roads(
            spark,
            [(-90, 0), (-45, 0), (45, 0), (-135, 0)],
            [(-90, 0), (0, 0), (0, -20), (-9, -20)],
        ),
        warehouse,
        [1],
    )
    pieces_by_road = {
        road_id: to_coordinate_pairs(lines)
        for road_id, lines in collect_tuples(
            warehouse.read(ROAD_TILES).filter("tile_x = 0"), "road_id", "pieces"
        )
    }
    assert pieces_by_road[0] == [[(0.5, 0), (0.75, 0), (1, 0), (0.25, 0)]]
    assert [[x for x, _ in piece] for piece in pieces_by_road[1]] == [
        [0.5, 1],
        [1, 0.95],
    ]


def max_operator_row_count(plan):
    row_metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_counts = (
        max_operator_row_count(children.apply(n)) for n in range(children.size())
    )
    return max(
        [row_metric.get().value() if row_metric.isDefined() else 0, *child_counts]
    )


def test_clipping_does_not_explode_road_into_one_row_per_edge(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    tiled_df = clip_roads_to_tiles(
        roads(spark, [(0.01 + n * 1e-5, 0.01 + n % 2 * 1e-3) for n in range(2000)])
    )
    assert [[len(piece) for piece in row["pieces"]] for row in tiled_df.collect()] == [
        [2000]
    ] * 8
    assert (
        0 < max_operator_row_count(tiled_df._jdf.queryExecution().executedPlan()) <= 8
    )


def test_roads_spanning_many_tiles_yield_one_row_per_road_and_tile(spark, setting):
    setting("spark.sql.shuffle.partitions", "1")
    round_trip_line = [(0, 1), (90, 1), (0, 1)]
    tiled_df = clip_roads_to_tiles(
        roads(spark, *[round_trip_line] * 3, [(0, 1), (180, 1), (0, 1)]), [16]
    )
    expected = [
        (road_id, 2**15 + n, 2)
        for road_id, num_tiles in enumerate([2**14] * 3 + [2**15])
        for n in range(num_tiles)
    ]
    assert (
        sorted(collect_tuples(tiled_df, "road_id", "tile_x", "line_length")) == expected
    )


@pytest.mark.parametrize("road_id", [7, None])
def test_rows_with_same_road_id_count_as_one_road(spark, warehouse, setting, road_id):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    lines = [[(0, 0), (45, 0)], [(0, 0), (45, 0)], [(90, 0), (180, 0)]]
    roads_df = make_df(
        spark, "road_segments", [{"road_id": road_id, "geom": line} for line in lines]
    )
    assert collect_tuples(export_road_tiles(roads_df, warehouse, [1])) == [
        (1, 1, 1, 1, 1.0)
    ]


@pytest.mark.parametrize("gap", [None, (None, 0), (60, math.nan), (math.inf, 0)])
def test_invalid_vertex_splits_line(spark, gap):
    # The invalid vertices are synthetic test data.
    tiled_df = clip_roads_to_tiles(
        roads(spark, [(0, 0), (45, 0), gap, (90, 0), (135, 0)], [(5, 5), gap]), [1]
    )
    [(road_id, pieces, length)] = collect_tuples(
        tiled_df, "road_id", "pieces", "line_length"
    )
    assert (road_id, to_coordinate_pairs(pieces), length) == (
        0,
        [[(0, 0), (0.25, 0)], [(0.5, 0), (0.75, 0)]],
        0.5,
    )


@pytest.mark.parametrize("line", [[(0, 86), (9, 87)], [(5, 5), (5, 5)]])
def test_out_of_bounds_or_zero_length_roads_produce_no_tiles(spark, warehouse, line):
    assert export_road_tiles(roads(spark, line), warehouse).isEmpty()


def read_tiles_by_file(warehouse):
    files = Path(warehouse.root, ROAD_TILES).rglob("*.parquet")
    return [
        [tuple(row.values()) for row in pq.ParquetFile(file).read(TILE_KEY).to_pylist()]
        for file in files
    ]


def test_export_shuffles_roads_but_not_clipped_pieces(spark, warehouse):
    with shuffled_rows(spark) as shuffle_counts:
        export_road_tiles(
            roads(spark, *[[(10.01, 10.01), (10.02, 10.02)]] * 400), warehouse
        )
    assert max(shuffle_counts) == 400
    assert (
        max(tiles.count((5, 16, 15)) for tiles in read_tiles_by_file(warehouse)) < 100
    )


def test_files_are_partitioned_by_zoom_and_x_range_and_sorted_by_tile(spark, warehouse):
    lines = [
        [(x, y), (x + 0.2, y + 0.2)] for y in (-40, 5, 40) for x in range(-160, 160, 4)
    ]
    export_road_tiles(roads(spark, *lines), warehouse, [9, 10])
    files = sorted(read_tiles_by_file(warehouse))
    assert all(
        tiles == sorted(tiles) and tiles[0][0] == tiles[-1][0] for tiles in files
    )
    assert len(files) == 16 and all(
        prev_file[-1][:2] <= next_file[0][:2]
        for prev_file, next_file in pairwise(files)
    )


@pytest.mark.parametrize("road_id", [7, None])
def test_distant_lines_of_same_road_share_a_partition(spark, warehouse, road_id):
    # The invalid vertices are synthetic test data.
    lines = [[(x, 0), (x + 11.25, 0)] for x in range(0, 160, 10)] + [
        [None, (None, 0)],
        [],
        None,
    ]
    roads_df = make_df(
        spark, "road_segments", [{"road_id": road_id, "geom": line} for line in lines]
    )
    assert_same_rows(
        collect_tuples(export_road_tiles(roads_df, warehouse, [1])), [(1, 1, 1, 1, 1.0)]
    )
