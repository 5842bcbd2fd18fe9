"""Test named queries on small synthetic inputs against hand-computed results. The report date is 15 May 2025."""

import json
import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from roadrisk.plans import events, layers, reports, risk, sheets, streams
from tests.frames import make_arrow_table, assert_same_rows, collect_tuples, parse_utc
from tests.made_up_land import box

EARLY = parse_utc("2025-01-20")
LATE = parse_utc("2025-02-20")
AREAS = [
    {
        "area_id": 1,
        "admin2_name": "Île",
        "admin1_name": "Coast",
        "geom": [[box(0, 0, 2, 2), box(0.25, 0.25, 0.5, 0.5)]],
    },
    {"area_id": 2, "admin2_name": "Bay", "geom": [[box(1, 1, 3, 3)]]},
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for table, rows in tables.items():
            pq.write_table(make_arrow_table(table, rows), tmp_path / f"{table}.parquet")
        return collect_tuples(query(spark, str(tmp_path)))

    return run_query


def make_event(event_id, at=(0, 0), day="2025-01-15", pulled_at=EARLY, **fields):
    return {
        "event_id": event_id,
        "longitude": at[0],
        "latitude": at[1],
        "event_date": day,
        "pulled_at": pulled_at,
        **fields,
    }


def make_sheet_row(load_id, month="Jan", counts=("1", "0"), loaded_at=EARLY, **fields):
    row = {
        "load_id": load_id,
        "dataset": "d",
        "loaded_at": loaded_at,
        "iso3": "XAA",
        "admin2_pcode": "P",
    }
    return (
        row
        | {
            "event_month": month,
            "event_year": "2025",
            "events": counts[0],
            "fatalities": counts[1],
        }
        | fields
    )


def month(year_month):
    return year_month and date.fromisoformat(f"{year_month}-01")


def count(
    year_month, event_count, fatalities=None, admin1=None, admin2=None, at=(None, None)
):
    location = {
        "admin1": admin1,
        "admin2": admin2,
        "longitude": at[0],
        "latitude": at[1],
    }
    return {
        "month_start": month(year_month),
        "events": event_count,
        "fatalities": fatalities,
        **location,
    }


def catalog(dataset, *resources):
    return dataset, EARLY, json.dumps({"result": {"resources": resources}})


def test_resolve_places_matches_exactly_and_prefers_country_over_alias(run):
    pulls = [
        (
            1,
            EARLY,
            [
                "Ostrevane",
                "ostrevane",
                "oceania",
                None,
                "europe",
                "oceania ",
                "oceania",
            ],
            None,
        ),
        (2, EARLY, [], None),
    ]
    actual = run(
        events.resolve_places,
        feed_pulls=pulls,
        country_codes=[("Ostrevane", "007", None), ("europe", "9", None)],
    )
    region = ("region", "19")
    missing = ("missing", None)
    assert [row[3:] for row in sorted(actual)] == [
        ("country", "007"),
        missing,
        region,
        missing,
        ("country", "9"),
        missing,
        region,
    ]


def test_map_frames_floor_grid_cells_and_use_latest_event_versions(run):
    rows = [
        make_event(1),
        make_event(1),
        make_event(2, (0.1, 0.12)),
        make_event(3, (0.125, -0.01)),
        make_event(4, (181, 0)),
        make_event(5, (None, 0)),
    ]
    rows += [
        make_event(6),
        make_event(6, day="soon", pulled_at=LATE),
        make_event(7),
        make_event(7, (0, 0), "2025-02-01", LATE, event_type="riot"),
    ]
    january = month("2025-01")
    february = month("2025-02")
    expected = [
        (january, None, 0, 0, 2, 0.05, 0.06),
        (january, None, 1, -1, 1, 0.125, -0.01),
        (february, "riot", 0, 0, 1, 0.0, 0.0),
    ]
    assert_same_rows(run(events.event_map_frames, events_raw=rows), expected)


def test_event_is_late_from_15_days_after_latest_event_date(run):
    rows = [
        make_event(1, day="2025-01-06", iso="xaa"),
        make_event(2, day="2025-01-05", iso="XAA "),
        make_event(3, day=None, iso="XAA"),
    ]
    rows += [
        make_event(4, day="2024-01-01"),
        make_event(4, day="2025-01-19", pulled_at=LATE),
    ]
    assert_same_rows(
        run(events.event_reporting_delays, events_raw=rows),
        [("XAA", 2, 1, 15), (None, 1, 0, 1)],
    )


def test_hotspots_return_top_ten_places_per_country(run):
    rows = [
        make_event(1, iso=" xaa", place_name=f"p{n}")
        for n in range(1, 13)
        for _ in range(n)
    ]
    rows += [
        make_event(2, iso="XAB", place_name=name) for name in ("Town", "town", None)
    ] + [make_event(3, place_name="Town")]
    expected = [("XAA", f"p{n}", n, 78) for n in range(3, 13)] + [
        ("XAB", "Town", 1, 2),
        ("XAB", "town", 1, 2),
    ]
    assert_same_rows(run(events.approx_hotspot_places, events_raw=rows), expected)


def test_events_are_counted_in_every_containing_area_or_as_unmatched(run):
    fatalities_by_point = {
        (1.5, 1.5): " 2.9",
        (0.75, 0.75): "-1.5",
        (0, 1): "4",
        (0.3, 0.3): "NaN",
        (None, None): "1",
    }
    rows = [
        make_event(event_id, point, fatalities=fatalities)
        for event_id, (point, fatalities) in enumerate(fatalities_by_point.items())
    ]
    january = month("2025-01")
    expected = [
        (1, january, "Île", "Coast", 2, 1),
        (2, january, "Bay", None, 1, 2),
        (None, january, None, None, 3, 5),
    ]
    assert_same_rows(
        run(layers.events_to_area_monthly, events_raw=rows, admin_areas=AREAS), expected
    )


def test_label_agreement_uses_first_matching_rule(run):
    labelled_points = [
        ((0, 91), "Île"),
        ((2, 0.5), None),
        ((1.5, 1.5), None),
        ((1.5, 1.5), " ÎLE\xa0"),
        ((1.5, 1.5), "bay"),
        ((0.75, 0.75), "Bay"),
    ]
    rows = [
        make_event(event_id, point, admin2=label)
        for event_id, (point, label) in enumerate(labelled_points)
    ]
    expected = {"no_point": 1, "outside": 1, "unlabelled": 1, "agrees": 2, "differs": 1}
    actual = run(
        layers.area_label_agreement, events_raw=rows + rows[:1], admin_areas=AREAS
    )
    assert_same_rows(actual, [(None, *item) for item in expected.items()])


def test_event_with_revised_date_is_counted_once_per_sliding_window(run):
    rows = [make_event(1, day="2025-01-01", iso="xaa")] * 2 + [
        make_event(1, (0, 0), "2025-01-10", LATE, iso="XAA"),
        make_event(2, iso="XAA"),
        make_event(3),
    ]
    expected = [
        ("XAA", date(2025, 1, 1) + timedelta(n), event_count)
        for n, event_count in enumerate([1] * 14 + [2] * 10 + [1] * 5)
    ]
    assert sorted(run(streams.stream_fortnight_counts, events_raw=rows)) == expected


def test_resource_name_matching_is_case_insensitive(run):
    resource = {"id": "r", "name": "x_POLITICAL_violence"}
    catalog_row = catalog("a", {"name": "political violence"}, resource, {}, resource)
    actual = run(
        sheets.match_resources,
        dataset_catalogs=[
            catalog_row,
            ("cut", EARLY, catalog_row[2][:-1]),
            ("none", EARLY, None),
        ],
    )
    assert sorted(actual) == [
        ("a", position, "r", resource["name"], None) for position in (1, 3)
    ]


def test_name_match_takes_precedence_over_earlier_format_match(run):
    format_match = {"id": "f", "format": "CSV"}
    name_match = {"id": "n", "name": "X_pv - data.CSV", "url": "u.CSV"}
    catalogs = [
        catalog("a", format_match, name_match, name_match),
        catalog("b", name_match | {"url": "u.csv?x"}, format_match),
        catalog("c", {"format": " csv"}),
    ]
    assert sorted(run(sheets.preferred_resource, dataset_catalogs=catalogs)) == [
        ("a", 1, "n", "u.CSV", "name"),
        ("b", 1, "f", None, "format"),
    ]


def test_changed_resources_compares_versions_as_strings(run):
    versions = {
        "new": (None, None),
        "same": ("1", "9"),
        "both null": (None, None),
        "fallback": ("", "2"),
        "lost": (None, None),
    }
    catalogs = [
        catalog(
            dataset,
            {
                "id": "r",
                "url": "u",
                "format": "csv",
                "last_modified": modified,
                "revision_timestamp": revised,
            },
        )
        for dataset, (modified, revised) in versions.items()
    ]
    manifest = [
        (dataset, "other", loaded_version, "old")
        for dataset, loaded_version in {
            "same": "1",
            "both null": None,
            "fallback": "3",
            "lost": "1",
        }.items()
    ]
    assert sorted(
        run(sheets.changed_resources, dataset_catalogs=catalogs, load_manifest=manifest)
    ) == [
        ("fallback", "r", "2", "u", "changed"),
        ("lost", "r", None, "u", "changed"),
        ("new", "r", None, "u", "new"),
    ]


def test_invalid_months_are_reported_with_raw_values_and_load_dataset(run):
    rows = [
        make_sheet_row(1, " Sept", ("n/a", None), dataset="a"),
        make_sheet_row(1, "13 "),
        make_sheet_row(1, "13 "),
        make_sheet_row(1, None),
        make_sheet_row(2, event_year="25"),
    ]
    expected = [
        (1, "13 ", "2025", "a", 2),
        (1, None, "2025", "a", 1),
        (2, "Jan", "25", "d", 1),
    ]
    assert_same_rows(run(sheets.invalid_month_rows, monthly_sheets=rows), expected)


def test_country_series_uses_latest_valid_load(run):
    rows = [
        make_sheet_row(1, "Mar"),
        make_sheet_row(2, "Feb", (None, " 2"), iso3=" xaa"),
        make_sheet_row(2),
        make_sheet_row(2),
        make_sheet_row(2, iso3="XAB"),
        make_sheet_row(3, "Total", loaded_at=LATE),
    ]
    assert run(sheets.country_series, monthly_sheets=rows) == [
        (2025, 1, 2, 0),
        (2025, 2, 0, 2),
    ]


def test_feed_and_sheets_are_reconciled(run):
    country_by_date = {
        "2025-01-01": "A",
        "2025-01-31": "a",
        "2025-02-01": "A",
        "2025-03-01": "A",
    }
    feed_rows = [
        make_event(1, day=day, iso="XAA", country=country)
        for day, country in country_by_date.items()
    ]
    sheet_rows = [
        make_sheet_row(1, "Jan", ("2", None)),
        make_sheet_row(1, "Feb", ("1", "1")),
        make_sheet_row(1, "Apr", ("0", "0")),
        make_sheet_row(1, iso3=None),
    ]
    actual = run(
        sheets.reconcile_country_monthly,
        events_raw=feed_rows,
        monthly_sheets=sheet_rows,
    )
    assert [row[2:] for row in sorted(actual)] == [
        (1, 2, 0, 2, 0, "equal"),
        (2, 1, 0, 1, 1, "different"),
        (3, 1, 0, None, None, "feed_only"),
        (4, None, None, 0, 0, "sheet_only"),
    ]


def test_revisions_are_ordered_by_load_time_and_skip_invalid_loads(run):
    rows = [
        make_sheet_row(9, counts=("5", None)),
        make_sheet_row(9, counts=("1", "2")),
        make_sheet_row(1, counts=("5", "2"), loaded_at=LATE),
    ]
    rows += [
        make_sheet_row(2, counts=("7", "x"), loaded_at=LATE),
        make_sheet_row(3, counts=(None, "2"), loaded_at=LATE),
        make_sheet_row(3, "Feb", loaded_at=LATE),
    ]
    assert run(sheets.monthly_revisions, monthly_sheets=rows) == [
        (3, "P", 2025, 1, "d", 5, 0, 2, 2)
    ]


def test_distinct_regions_are_sorted_by_code_point(run):
    rows = [
        count("2024-06", 1, admin1=name) for name in ("b", "É", " b", "B", "b", None)
    ] + [count("2024-05", 1, admin1="old")]
    assert_same_rows(
        run(reports.distinct_regions, area_months=rows),
        [(" b", 1), ("B", 2), ("b", 3), ("É", 4)],
    )


def test_metric_series_ends_at_latest_month_in_data(run):
    rows = [
        count("2024-06", 9),
        count("2024-07", 2),
        count("2024-07", 3),
        count("2025-06", None, 4),
        count(None, 9),
    ]
    first, last = month("2024-07"), month("2025-06")
    expected = [
        (first, "events", 5),
        (first, "fatalities", 0),
        (last, "events", 0),
        (last, "fatalities", 4),
    ]
    assert sorted(run(reports.monthly_metric_series, area_months=rows)) == expected


def test_heatmap_zero_fills_only_observed_months(run):
    rows = [
        count("2024-06", 9, admin2="old"),
        count("2024-07", 1, None, "x", "A"),
        count("2024-07", 2, None, "y", "A"),
    ]
    rows += [count("2024-09", None, admin2="a"), count("2025-06", 9)]
    july = month("2024-07")
    september = month("2024-09")
    expected = [
        ("A", july, 3),
        ("A", september, 0),
        ("a", july, 0),
        ("a", september, 0),
    ]
    assert sorted(run(reports.area_month_heatmap, area_months=rows)) == expected


def test_twelve_month_view_has_one_year_lookback_and_no_upper_bound(run):
    rows = [
        count("2030-01", None, 1),
        count("2024-05", 2),
        count("2024-05", 2),
        count("2024-04", 9),
        count(None, 9),
    ]
    assert run(reports.last_twelve_months_view, area_months=rows) == [
        (month("2024-05"), 4, None),
        (month("2030-01"), None, 1),
    ]


def test_dashboard_filters_use_latest_month_across_all_regions(run):
    rows = [
        count("2025-06", 1),
        count("2025-03", 10, 2, "quiet"),
        count("2024-06", 100, 9, "gone"),
    ]
    expected = [(3, None, 1, 0), (3, "quiet", 0, 0)] + [
        (months, "gone", 0, 0) for months in range(3, 13)
    ]
    expected += [
        (months, *totals)
        for months in range(4, 13)
        for totals in ((None, 11, 2), ("quiet", 10, 2))
    ]
    assert_same_rows(run(reports.dashboard_all_filters, area_months=rows), expected)


def test_road_counts_by_type_are_case_sensitive(run):
    rows = [
        {"road_id": n, "highway": road_type}
        for n, road_type in enumerate(
            ["Primary", None, "primary", None, "primary", None]
        )
    ]
    assert run(layers.road_counts_by_type, road_segments=rows) == [
        (None, 3),
        ("primary", 2),
        ("Primary", 1),
    ]


def test_backtest_predicts_from_strictly_earlier_months(run):
    rows = [
        count("2025-01", 4, admin2="a"),
        count("2025-01", 1, admin2="a"),
        count("2025-03", 6, admin2="a"),
    ]
    rows += [
        count("2025-03", 0, admin2="b"),
        count("2025-02", None, admin2="a"),
        count(None, 9, admin2="a"),
        count("2025-01", 9),
    ]
    expected = [
        (month("2025-01"), 2, math.sqrt(9 / 2), 1.5, 1.0),
        (month("2025-03"), 2, math.sqrt(17 / 2), 2.5, 1.5),
    ]
    assert_same_rows(run(risk.backtest_event_rates, area_months=rows), expected)


def test_row_in_overlapping_areas_is_scored_against_both_rates(run):
    rows = [
        count("2025-04", 5, at=(1.5, 1.5)),
        count("2025-03", 0, at=(0.75, 0.75)),
        count("2025-05", None, at=(1.5, 1.5)),
    ]
    actual = run(
        risk.validate_risk_rmse,
        area_months=[*rows, count("2025-05", 9, at=(3, 3))],
        admin_areas=AREAS,
    )
    assert_same_rows(
        actual, [(2, math.sqrt(((5 - 6 / 3) ** 2 + (5 - 6 / 2) ** 2) / 2))]
    )


def test_prior_tuning_breaks_ties_by_lowest_prior(run):
    rows = [
        count("2025-03", 2, admin2="a"),
        count("2025-04", 2, admin2="a"),
        count("2025-05", 2, admin2="new"),
    ]
    actual = {row[:2]: row[2:] for row in run(risk.tune_rate_prior, area_months=rows)}
    assert len(actual) == 25 and [
        prior for prior, (_, _, is_best) in actual.items() if is_best
    ] == [(0.5, 0.25)]
    assert actual[1, 1] == (2, pytest.approx(math.sqrt((0.25 + 1) / 2)), False)
    assert actual[4, 2] == (2, 0, False)
