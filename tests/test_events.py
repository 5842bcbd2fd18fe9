"""Tests for event cleaning and ingestion. All feed responses and snapshots, including malformed ones, are synthetic."""

import csv
import io
import json
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, expr, lit

from roadrisk.errors import MissingColumnsError, NoValidInputError
from roadrisk.jobs import events as jobs
from roadrisk.jobs.loading import rejections_table_name
from roadrisk.operators.events import clean_events, events_to_monthly
from roadrisk.operators.places import recent_events
from roadrisk.operators.profiles import distinct_event_estimates, fatality_quantiles
from roadrisk.plans import events as plans
from roadrisk.sinks.warehouse import Warehouse
from roadrisk.sources.feed import read_country_codes
from roadrisk.sources.files import read_landed_files
from tests.frames import (
    assert_same_rows,
    make_df,
    collect_dicts,
    read_stored_rows,
    collect_tuples,
    parse_utc,
)
from tests.shuffles import shuffled_rows

RAW_EVENTS_SCHEMA = "iso string, country string, event_date string, fatalities string"
COUNTRIES = [("Norland", "101", "XNO"), ("Île d'Or, Union of", "007", None)]


def test_fatalities_are_truncated_or_default_to_zero(spark):
    expected = {
        "2.7": 2,
        "-1": -1,
        "-2.9": -2,
        "\t3\xa0": 3,
        "1e2": 100,
        ".9": 0,
        "9007199254740993": 9007199254740993,
    }
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "", "x", "5d", "0x10", "1 2", None], 0
    )
    events = make_df(
        spark,
        f"{RAW_EVENTS_SCHEMA}, text string",
        [("a", "A", "2024-01-15", text, text) for text in expected],
    )
    assert dict(collect_tuples(clean_events(events), "text", "fatalities")) == expected


def test_keeps_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-3",
        " 2024-02-03",
        "2024-02-03\n",
        "2024-02-03T01:00",
        "0000-01-01",
        "3 May 2024",
        "",
        None,
    ]
    cleaned = clean_events(
        make_df(
            spark, RAW_EVENTS_SCHEMA, [("a", "A", text, "1") for text in date_strings]
        )
    )
    assert collect_tuples(cleaned, "event_date", "year", "month") == [
        (date(2024, 2, 29), 2024, 2)
    ]


def test_normalizes_country_codes_and_names_idempotently(spark):
    rows = [
        (iso, country, "2024-01-15", "1")
        for iso, country in [
            (" xno\t", "\xa0Norland "),
            ("xso", None),
            (" ", "B"),
            (None, "C"),
        ]
    ]
    cleaned = clean_events(make_df(spark, RAW_EVENTS_SCHEMA, rows))
    assert collect_tuples(cleaned, "iso", "country") == [
        ("XNO", "Norland"),
        ("XSO", "XSO"),
        ("", "B"),
    ]
    assert collect_tuples(clean_events(cleaned)) == collect_tuples(cleaned)


def test_only_iso_and_event_date_columns_are_required(spark):
    events = make_df(
        spark,
        "iso string, event_date string",
        [("xno", "2024-01-15"), ("XNO", "2024-01-20")],
    )
    assert collect_tuples(events_to_monthly(events)) == [("XNO", "XNO", 2024, 1, 2, 0)]
    typed_events = make_df(
        spark, "iso int, event_date date", [(101, date(2024, 1, 15))]
    )
    assert collect_tuples(events_to_monthly(typed_events)) == [
        ("101", "101", 2024, 1, 1, 0)
    ]
    with pytest.raises(MissingColumnsError, match="event_date, iso"):
        events_to_monthly(make_df(spark, "country string", []))


def test_monthly_table_is_sorted_and_dry_run_writes_nothing(spark, warehouse):
    rows = [
        ("xso", "Sud", "2024-02-01", "3"),
        ("xno", "Norland", "2024-10-15", "1"),
        ("xno", "Norland", "2024-09-20", None),
    ]
    expected = [
        ("XNO", "Norland", 2024, 9, 1, 0),
        ("XNO", "Norland", 2024, 10, 1, 1),
        ("XSO", "Sud", 2024, 2, 1, 3),
    ]
    assert (
        collect_tuples(
            jobs.refresh_monthly_events(
                make_df(spark, RAW_EVENTS_SCHEMA, rows), warehouse, dry_run=True
            )
        )
        == expected
    )
    assert not Path(warehouse.root).exists()
    assert (
        collect_tuples(
            jobs.refresh_monthly_events(
                make_df(spark, RAW_EVENTS_SCHEMA, rows), warehouse
            )
        )
        == expected
    )
    assert (
        collect_tuples(
            jobs.refresh_monthly_events(
                make_df(spark, RAW_EVENTS_SCHEMA, []), warehouse
            )
        )
        == []
    )


def test_snapshots_are_parsed_with_per_file_headers(spark, warehouse, tmp_path):
    (tmp_path / "a.csv").write_text(
        'notes,iso,event_date,fatalities\r\n"two\nlines",xno,2024-01-01,2\r\n',
        "utf-8-sig",
    )
    (tmp_path / "b.csv").write_text(
        "event_date,iso\n2024-01-09,XNO\n2024-01-09,\n2024-01-09,NA\n"
    )
    (tmp_path / "c.csv").write_text("ISO,country\nXNO,Norland\n")
    totals = jobs.monthly_events_from_snapshots(
        read_landed_files(spark, tmp_path, "*.csv"), warehouse
    )
    assert collect_tuples(totals) == [
        ("NA", "NA", 2024, 1, 1, 0),
        ("XNO", "XNO", 2024, 1, 2, 2),
    ]
    rejections = warehouse.read(rejections_table_name(jobs.MONTHLY_EVENTS))
    assert collect_tuples(rejections, "file_name", "reason") == [
        ("c.csv", "missing columns: event_date, iso")
    ]
    with pytest.raises(FileNotFoundError):
        read_landed_files(spark, tmp_path / "absent")


def test_snapshot_totals_match_stdlib_csv_reader(spark, data_dir):
    csv_texts = [
        file["content"].decode("utf-8-sig")
        for file in read_stored_rows(data_dir, "sheet_files")
        if file["kind"] == "event_snapshot"
    ]
    rows = [
        {name: cell or None for name, cell in row.items()}
        for text in csv_texts
        for row in csv.DictReader(io.StringIO(text, ""))
    ]
    assert_same_rows(
        collect_tuples(plans.event_snapshots_to_monthly(spark, data_dir)),
        collect_tuples(events_to_monthly(make_df(spark, RAW_EVENTS_SCHEMA, rows))),
    )


def test_pulls_are_accepted_or_rejected_with_reason(spark, warehouse, setting):
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    event = {
        "event_id": "7",
        "notes": ' say "no",\nthen go ',
        "longitude": "1.5",
        "latitude": "NaN",
        "extra": [1],
    }
    body = json.dumps({"data": [event, {"event_id": "x"}]})
    pulls = {
        1: (["Norland", "europe"], body, None),
        2: ([], body, "no places requested"),
        3: (["Norland", "norland"], body, "unknown place: 'norland'"),
        4: ([None], body, "unknown place: 'null'"),
        5: (["europe"], body[:-1], "unreadable response"),
        6: (["europe"], body + "}", "unreadable response"),
        7: (["europe"], f"[{body}]", "unreadable response"),
        8: (["europe"], None, "unreadable response"),
        9: (["europe"], '{"data": []}', "response without rows"),
        10: (["europe"], '{"success": false}', "response without rows"),
    }
    pulls_df = make_df(
        spark,
        "feed_pulls",
        [
            (pull_id, parse_utc("2025-05-01T23:30"), *pull[:2])
            for pull_id, pull in pulls.items()
        ],
    )
    countries = make_df(spark, "country_codes", COUNTRIES)
    raw_events = jobs.pull_event_feed(pulls_df, countries, warehouse)
    expected = [(1, 0, 7, 1.5, None, event["notes"]), (1, 1, None, None, None, None)]
    assert (
        sorted(
            collect_tuples(
                raw_events,
                "pull_id",
                "element_no",
                "event_id",
                "longitude",
                "latitude",
                "notes",
            )
        )
        == expected
    )
    rejections = dict(
        collect_tuples(
            warehouse.read(rejections_table_name(jobs.RAW_EVENTS)), "pull_id", "reason"
        )
    )
    assert rejections == {
        pull_id: pull[2] for pull_id, pull in pulls.items() if pull[2]
    }
    (snapshot,) = Path(warehouse.location(jobs.EVENT_SNAPSHOTS)).glob(
        "pulled_on=2025-05-01/*.csv"
    )
    assert sorted(
        row["notes"] for row in csv.DictReader(io.StringIO(snapshot.read_text()))
    ) == ["", event["notes"]]

    with pytest.raises(NoValidInputError):
        jobs.pull_event_feed(pulls_df.filter("pull_id = 9"), countries, warehouse)
    assert warehouse.read(jobs.RAW_EVENTS).count() == 2
    assert collect_tuples(
        warehouse.read(rejections_table_name(jobs.RAW_EVENTS)), "pull_id"
    ) == [(9,)]


def test_country_list_from_json_round_trips_through_cache(spark, warehouse, tmp_path):
    response = {
        "data": [
            {"iso3": iso3, "iso": iso, "country": country}
            for country, iso, iso3 in COUNTRIES
        ]
    }
    (tmp_path / "countries.json").write_text(json.dumps(response, indent=1))
    assert (
        sorted(
            collect_tuples(
                jobs.cache_countries(
                    read_country_codes(spark, tmp_path / "countries.json"), warehouse
                )
            )
        )
        == COUNTRIES
    )


def test_country_cache_distinguishes_empty_strings_from_nulls(spark, warehouse):
    countries = [("A", "", None), ("B", "1", ""), ("C", '""', " ")]
    assert (
        sorted(
            collect_tuples(
                jobs.cache_countries(
                    make_df(spark, "country_codes", countries), warehouse
                )
            )
        )
        == countries
    )


def test_recent_events_match_country_or_region_within_inclusive_date_range(spark):
    rows = [
        (1, "2025-05-01", " xno", None),
        (2, "2025-05-15", "XNO", 12),
        (3, "2025-05-10", None, 12),
        (4, "2025-04-30", "XNO", 12),
        (5, "2025-05-16", "XNO", 12),
        (6, "2025-05-1", "XNO", 12),
        (7, "2025-05-10", None, None),
    ]
    events = make_df(
        spark, "event_id bigint, event_date string, iso string, region_code int", rows
    )
    places = [country for country, _, _ in COUNTRIES] + ["europe", "Atlantis"]
    recent = recent_events(
        events, make_df(spark, "country_codes", COUNTRIES), places, date(2025, 5, 15)
    )
    assert sorted(collect_tuples(recent, "event_id")) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_revision_upsert_is_order_independent(spark, tmp_path, order):
    may = parse_utc("2025-05-01")
    june = parse_utc("2025-06-01")
    july = parse_utc("2025-07-01")
    batches = [
        [(1, "3", may), (1, "3", may), (2, "0", may)],
        [(1, "4", june), (3, "1", june)],
        [(1, None, july), (2, "0", may)],
    ]
    for batch_index in order:
        batch = make_df(
            spark,
            "event_id bigint, fatalities string, pulled_at timestamp",
            batches[batch_index],
        )
        current = jobs.upsert_event_revisions(batch, Warehouse(spark, tmp_path))
    assert sorted(collect_tuples(current)) == [
        (1, None, july, may, 3),
        (2, "0", may, may, 1),
        (3, "1", june, june, 1),
    ]


def test_revisions_with_null_id_or_timestamp_count_once_per_batch(spark, warehouse):
    may = parse_utc("2025-05-01")
    june = parse_utc("2025-06-01")
    rows = [
        (None, "1", may),
        (None, "2", june),
        (1, "3", None),
        (2, "4", None),
        (2, None, may),
    ] * 2

    def upsert_and_collect(rows):
        batch = make_df(
            spark, "event_id bigint, fatalities string, pulled_at timestamp", rows
        )
        return sorted(
            collect_tuples(jobs.upsert_event_revisions(batch, warehouse)), key=str
        )

    expected_first_load = [
        (1, None, None, None, 1),
        (2, None, may, may, 2),
        (None, "2", june, may, 2),
    ]
    assert upsert_and_collect(rows) == upsert_and_collect([]) == expected_first_load
    assert upsert_and_collect(rows) == [
        (1, None, None, None, 2),
        (2, None, may, may, 3),
        (None, "2", june, may, 4),
    ]


def make_pulled_events(spark, count, event_id_expr, seconds_expr):
    columns = (
        f"{event_id_expr} AS event_id",
        f"string({seconds_expr}) AS fatalities",
        f"timestamp_seconds({seconds_expr}) AS pulled_at",
    )
    return spark.range(count).selectExpr(*columns)


def test_initial_load_shuffles_once_per_table(spark, warehouse):
    with shuffled_rows(spark) as counts:
        current = jobs.upsert_event_revisions(
            make_pulled_events(spark, 120_000, "id", "0"), warehouse
        )
    assert [count for count in counts if count > 60_000] == [120_000] * 2
    assert current.count() == 120_000

    paths_before = set(warehouse.paths_in_use())
    current = jobs.upsert_event_revisions(
        make_pulled_events(spark, 20, "id DIV 2", "id % 2"), warehouse
    )
    assert (
        len(paths_before) > 2 and len(paths_before - set(warehouse.paths_in_use())) == 1
    )
    assert sorted(collect_tuples(current.groupBy("fatalities", "pulls").count())) == [
        ("0", 1, 119_990),
        ("1", 2, 10),
    ]


def test_upsert_with_skewed_event_id_counts_each_pull_once(spark, warehouse):
    batch = make_pulled_events(spark, 180_000, "IF(id < 60000, 0, id)", "id % 500")
    for _ in range(2):
        current = jobs.upsert_event_revisions(batch, warehouse)
        assert collect_tuples(
            current.filter("event_id = 0"), "fatalities", "pulls"
        ) == [("499", 500)]
        assert (current.count(), warehouse.read(jobs.EVENT_SIGHTINGS).count()) == (
            120_001,
            120_500,
        )


def test_distinct_estimates_are_within_tolerance_for_small_and_large_groups(spark):
    sizes = [1, 2, 30, 400, 3_000, 20_000, 150_000]
    events = (
        spark.range(1)
        .select(explode(lit(sizes)).alias("size"))
        .select("size", explode(expr("sequence(1, 2 * size)")))
    )
    events = events.selectExpr(
        "string(size) AS iso",
        "'2024-01-31' AS event_date",
        "bigint(col % size) AS event_id",
        "col % size / 7 AS longitude",
        "IF(size > 1, 0D, NULL) AS latitude",
    )
    estimates = collect_dicts(distinct_event_estimates(events))
    assert sorted(row["row_count"] for row in estimates) == [2 * size for size in sizes]
    for row in estimates:
        size = int(row["iso"])
        assert [row["distinct_events"], row["distinct_points"]] == pytest.approx(
            [size, size if size > 1 else 0], rel=0.03
        )


def test_fatality_quantiles_are_observed_values_within_rank_tolerance(spark):
    rows = [("large", str(n * n % 9973)) for n in range(60_000)] + [
        (None, "2.7"),
        (None, "x"),
        (None, "9"),
        ("one", "4"),
    ]
    histograms = defaultdict(Counter)
    for event_type, text in rows:
        histograms[event_type][0 if text == "x" else int(float(text))] += 1
    quantiles = collect_dicts(
        fatality_quantiles(make_df(spark, "event_type string, fatalities string", rows))
    )
    assert {row["event_type"]: row["row_count"] for row in quantiles} == {
        event_type: counts.total() for event_type, counts in histograms.items()
    }
    for row in quantiles:
        for percentile in (50, 90, 99):
            counts, value = histograms[row["event_type"]], row[f"p{percentile}"]
            count_below = sum(
                count for fatalities, count in counts.items() if fatalities < value
            )
            assert (
                counts[value]
                and count_below / counts.total() - 0.001
                <= percentile / 100
                <= (count_below + counts[value]) / counts.total() + 0.001
            )
