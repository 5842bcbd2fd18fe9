import math

import numpy as np
import pytest

from roadrisk.llm import queries
from roadrisk.llm.partitioning import partition_graph, find_nearest_neighbours
from roadrisk.llm.vector_search import PartitionIndex
from tests.frames import assert_same_rows, make_df, read_stored_rows, collect_tuples
from tests.llm.texts import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def exact_neighbours(vectors, query_ids, k):
    return [
        (query_id, rank, neighbour_id, distance)
        for query_id in query_ids
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                (math.dist(vectors[query_id], vector), neighbour_id)
                for neighbour_id, vector in vectors.items()
                if neighbour_id != query_id
            )[:k],
            1,
        )
    ]


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16)) * 3
    return dict(
        enumerate(
            (
                centres[rng.integers(40, size=3000)] + rng.normal(size=(3000, 16))
            ).tolist()
        )
    )


def test_few_probes_reach_target_recall_on_clustered_vectors(spark, clustered):
    df = make_df(spark, VECTORS_SCHEMA, clustered.items())
    index = PartitionIndex(df, sample_size=1024)
    num_probes = index.probes_for(0.95, k=10)
    actual = collect_tuples(index.search(df.filter("vec_id % 20 = 0"), 10, num_probes))
    assert (len(index.sizes), index.sizes.sum()) == (32, 3000)
    assert num_probes <= 4
    assert recall(actual, exact_neighbours(clustered, range(0, 3000, 20), 10)) >= 0.9


def test_partition_count_scales_with_row_count_despite_small_sample(spark, clustered):
    df = make_df(spark, VECTORS_SCHEMA, clustered.items())
    index = PartitionIndex(df, sample_size=200, partition_rows=40)
    num_probes = index.probes_for(0.95, k=10)
    actual = collect_tuples(index.search(df.filter("vec_id % 20 = 0"), 10, num_probes))
    # A sample of 200 yields eight regions, so without subpartitioning even one probe would scan 1/8 of the rows.
    assert len(index.sizes) > 32 and index.sizes.sum() == 3000
    assert num_probes / len(index.sizes) < 1 / 8
    assert recall(actual, exact_neighbours(clustered, range(0, 3000, 20), 10)) >= 0.9


def test_probing_all_partitions_is_exact_with_small_blocks_and_duplicate_vectors(
    spark, clustered
):
    vectors = {
        vec_id: clustered[0 if vec_id % 3 == 0 else vec_id] for vec_id in range(600)
    }
    df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    index = PartitionIndex(df, partition_rows=15, block_rows=25)
    neighbours_df = index.search(df.filter("vec_id % 10 = 0"), 10, len(index.sizes))
    assert_same_rows(
        collect_tuples(neighbours_df), exact_neighbours(vectors, range(0, 600, 10), 10)
    )


def test_recall_on_stored_vectors(spark, data_dir):
    rows = read_stored_rows(data_dir, "embeddings")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in rows
        if row["embedding"] and None not in row["embedding"]
    }
    expected = exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    actual = collect_tuples(queries.nearest_embeddings(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert all(
        score
        == pytest.approx(math.dist(vectors[query_id], vectors[neighbour_id]), 1e-12)
        for query_id, _, neighbour_id, score in actual
    )
    assert recall(actual, expected) >= 0.9


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0, 0.0],
        5: [1e9, 1e9],
        6: [1e9, 1e9 + 1e-3],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 0.0]),
        (2, [7.0, 7.0]),
    ]
    df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, [*valid_vectors.items(), *edge_case_rows]),
        "partition",
        "rank",
        "score",
    )
    assert_same_rows(
        collect_tuples(PartitionIndex(df).search(df, 10, probes=1)),
        exact_neighbours(valid_vectors, valid_vectors, 10),
    )


@pytest.mark.parametrize("vectors", [[], [(1, [1.0])]])
def test_search_is_empty_with_fewer_than_two_vectors(spark, vectors):
    df = make_df(spark, VECTORS_SCHEMA, vectors)
    index = PartitionIndex(df)
    assert index.search(df, 10, index.probes_for(0.9, 10)).isEmpty()


def test_graph_partitions_are_balanced_with_low_edge_cut():
    rng = np.random.default_rng(2)
    points = rng.random((1600, 2))
    ids = np.arange(1600)
    src, dst, _ = find_nearest_neighbours(points, ids, points, ids, 10)
    partition_ids = partition_graph(1600, src, dst, 4, rng)
    assert np.bincount(partition_ids).tolist() == [100] * 16
    assert np.mean(partition_ids[src] != partition_ids[dst]) < 0.2
