import zlib
from collections import Counter, defaultdict

import pytest

from roadrisk.llm import queries
from roadrisk.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.frames import make_df, read_stored_rows, collect_tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, with_conflicting_columns

NUM_KEYS = 40_000


def count_shard_moves(spark, old_shards, new_shards):
    assignments_df = spark.range(NUM_KEYS).select(
        rendezvous_shard("id", old_shards).alias("old"),
        rendezvous_shard("id", new_shards).alias("new"),
    )
    return Counter(collect_tuples(assignments_df.filter("old != new")))


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_tuples(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        collect_tuples(
            spark.range(NUM_KEYS)
            .groupBy(rendezvous_shard("id", [1, 0, 2, 5]).alias("shard"))
            .count()
        )
    )
    assert counts == pytest.approx(
        {0: NUM_KEYS / 8, 2: NUM_KEYS / 4, 3: NUM_KEYS * 5 / 8}, rel=0.05
    )


def test_adding_shard_moves_keys_from_all_shards_to_new_shard_only(spark):
    move_counts = count_shard_moves(spark, 16, 17)
    assert move_counts.keys() == {(old_shard, 16) for old_shard in range(16)}
    assert move_counts.total() == pytest.approx(NUM_KEYS / 17, rel=0.06)


def test_removing_or_reweighting_shard_only_moves_keys_to_or_from_it(spark):
    assert count_shard_moves(spark, 3, [1, 0, 1]).keys() == {(1, 0), (1, 2)}
    assert count_shard_moves(spark, 3, [1, 1, 2]).keys() == {(0, 2), (1, 2)}


@pytest.mark.parametrize("shards", [0, [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        rendezvous_shard("id", shards)


def test_assigns_shards_to_stored_documents(spark, data_dir):
    sharded_df = queries.document_shards(spark, data_dir)
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_stored_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(collect_tuples(sharded_df, "doc_id", "size", "text_crc32")) == sorted(
        expected
    )
    assert all(
        new_shard in (shard, 16) and shard < 16
        for shard, new_shard in collect_tuples(sharded_df, "shard", "grown_shard")
    )
    assert_contiguous_slots(sharded_df)


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = [
        *[(7, "repeated")] * 300,
        *((None, str(n)) for n in range(50)),
        (1, None),
        (2, ""),
        (3, "x" * 2_000_000),
    ]
    df = make_df(
        spark, DOCUMENTS_SCHEMA, [*docs, *((n, "plain") for n in range(10, 400))]
    )
    df = with_conflicting_columns(df, "shard", "slot", "row", "_first")
    sharded_df, repartitioned_df = (
        assign_shards(input_df, 4, tie_break=["text"])
        for input_df in (df, df.repartition(3))
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "row",
        "_first",
        "odd.name",
        "shard",
        "slot",
    ]
    assert Counter(collect_tuples(sharded_df, "doc_id", "text")) == Counter(
        collect_tuples(df, "doc_id", "text")
    )
    assert set(collect_tuples(sharded_df)) == set(collect_tuples(repartitioned_df))
    assert_contiguous_slots(sharded_df)

    write_shards(sharded_df, tmp_path / "shards")
    columns = ["doc_id", "text", "shard", "slot"]
    assert set(
        collect_tuples(spark.read.parquet(str(tmp_path / "shards")), *columns)
    ) == set(collect_tuples(sharded_df, *columns))


def test_handles_empty_input(spark):
    assert assign_shards(make_df(spark, DOCUMENTS_SCHEMA, []), 16).isEmpty()
