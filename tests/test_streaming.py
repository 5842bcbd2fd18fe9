"""Streaming jobs produce the same tables regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from roadrisk.jobs.events import MONTHLY_EVENTS, refresh_monthly_events
from roadrisk.jobs.loading import rejections_table_name
from roadrisk.streaming import events, monthly
from roadrisk.streaming.runner import read_parquet_stream
from tests.frames import make_arrow_table, make_df, collect_tuples, parse_utc
from tests.shuffles import shuffled_rows


def write_landed_file(landing_dir, table, rows):
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )


def test_invalid_responses_are_rejected_without_failing_the_stream(
    spark, warehouse, tmp_path
):
    # Synthetic responses: one truncated, one with two versions of the same event, and one with no rows.
    revised_body = '{"data": [{"event_id": "1", "iso": "old"}, {"event_id": "1.5"}, {"event_id": "1", "iso": "new"}]}'
    for pull_id, body in enumerate([revised_body[:30], revised_body, '{"data": []}']):
        write_landed_file(
            tmp_path / "landing",
            "feed_pulls",
            [(pull_id, parse_utc("2025-01-01"), [], body)],
        )
    events.stream_event_feed(
        read_parquet_stream(spark, tmp_path / "landing", "feed_pulls", 1), warehouse
    ).awaitTermination()
    assert collect_tuples(warehouse.read(events.FEED_EVENTS), "event_id", "iso") == [
        (1, "new")
    ]
    rejected_df = warehouse.read(rejections_table_name(events.FEED_EVENTS))
    assert sorted(collect_tuples(rejected_df, "pull_id", "reason")) == [
        (0, "unreadable response"),
        (2, "response without rows"),
    ]


def test_streaming_and_batch_jobs_share_warehouse_without_data_loss(
    spark, warehouse, tmp_path
):
    def make_event_rows(count, fatalities):
        return [
            {
                "event_id": n,
                "iso": "XAA",
                "event_date": "2025-01-01",
                "fatalities": fatalities,
            }
            for n in range(count)
        ]

    refresh_monthly_events(
        make_df(spark, "events_raw", make_event_rows(9, "1")), warehouse
    )
    for count, fatalities in ((2, "5"), (1, "-1")):
        write_landed_file(
            tmp_path / "landing", "events_raw", make_event_rows(count, fatalities)
        )
        stream_df = read_parquet_stream(spark, tmp_path / "landing", "events_raw")
        events.stream_monthly_events(stream_df, warehouse).awaitTermination()
    assert collect_tuples(
        warehouse.read(events.LIVE_MONTHLY_EVENTS), "events", "fatalities"
    ) == [(3, 9)]
    assert collect_tuples(warehouse.read(MONTHLY_EVENTS), "events", "fatalities") == [
        (9, 9)
    ]


@pytest.fixture
def road_counts(spark, warehouse, monkeypatch):
    """Process ``(event_id, longitude, day)`` reports as one micro-batch against ``(road_id, longitude)`` roads."""

    def apply_single_batch(batch, warehouse, name, apply, every):
        with warehouse.release() as release:
            apply(release, batch)

    def run_micro_batch(roads, reports):
        road_rows = [
            {"road_id": road_id, "highway": "primary", "geom": [(lon, 0), (lon, 0.01)]}
            for road_id, lon in roads
        ]
        event_rows = [
            (event_id, lon, 0, day and parse_utc(f"2025-01-{day:02d}"))
            for event_id, lon, day in reports
        ]
        batch_df = make_df(
            spark,
            "event_id bigint, longitude double, latitude double, pulled_at timestamp",
            event_rows,
        )
        events.stream_road_event_counts(
            batch_df, make_df(spark, "road_segments", road_rows), warehouse
        )
        counts = collect_tuples(warehouse.read(events.ROAD_EVENT_COUNTS))
        return {
            road_id: (count, last_pulled_at and last_pulled_at.day)
            for road_id, count, last_pulled_at in counts
        }

    monkeypatch.setattr(events, "maintain", apply_single_batch)
    return run_micro_batch


def test_event_road_pairs_are_shuffled_once_per_batch(spark, road_counts):
    roads = [(road_id, 10) for road_id in range(30)]
    for event_ids, expected_shuffle_rows in (
        (range(200), 200 * 30),
        (range(100, 300), (200 + 100) * 30),
    ):
        with shuffled_rows(spark) as shuffle_counts:
            actual = road_counts(roads, [(event_id, 10, 1) for event_id in event_ids])
        assert actual == dict.fromkeys(range(30), (event_ids.stop, 1))
        assert [count for count in shuffle_counts if count >= 100 * 30] == [
            expected_shuffle_rows
        ]


def test_overlapping_pulls_do_not_cause_join_fan_out(spark, road_counts):
    reports = [(event_id, 10, day) for event_id in range(100) for day in range(1, 15)]
    with shuffled_rows(spark) as shuffle_counts:
        assert road_counts(
            [(road_id, 10) for road_id in range(30)], reports
        ) == dict.fromkeys(range(30), (100, 14))
    assert max(shuffle_counts) < 2 * 100 * 30


def test_road_counts_handle_moved_events_duplicate_roads_and_nulls(road_counts):
    roads = [(1, 10), (1, 10), (2, 20), (None, 30), (4, 40)]
    assert road_counts(roads, []) == {}
    first_batch = [
        (1, 10, 2),
        (1, 10.01, 3),
        (2, None, 9),
        (None, 20, 1),
        (None, 20, 2),
        (3, 30, 1),
        (4, 40, None),
    ]
    assert road_counts(roads, first_batch + first_batch[:1]) == {
        1: (1, 3),
        2: (1, 2),
        None: (1, 1),
        4: (1, None),
    }
    second_batch = [(1, 10, 5), (1, 20, 6), (None, 20, 1), (3, 30, 1), (4, 50, 7)]
    assert road_counts(roads, second_batch) == {
        1: (1, 5),
        2: (3, 6),
        None: (2, 1),
        4: (1, None),
    }
    assert road_counts(roads, [(1, 10, 8)]) == {
        1: (1, 8),
        2: (3, 6),
        None: (2, 1),
        4: (1, None),
    }
