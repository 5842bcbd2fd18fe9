"""A small synthetic geospatial dataset covering edge cases for districts, roads, events and stops."""

from datetime import date

import pyarrow.parquet as pq

from roadrisk.functions.dates import first_of_month
from tests.frames import make_arrow_table, parse_utc

TOWN = (10.125, 50.125)
SUBURB = (10.16, 50.13)
ON_BORDER = (10.5, 50.25)
IN_LAKE = (10.75, 50.25)
IN_OVERLAP = (10.4, 50.45)
ON_ISLAND = (12.1, 50.1)
AT_SEA = (9.0, 49.0)


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


# Each entry is (name, region, shape).
DISTRICTS = [
    ("Bay", "Coast", [[box(10, 50, 10.5, 50.5)]]),
    (
        "Lakeside",
        "Coast",
        [[box(10.5, 50, 11, 50.5)[::-1], box(10.625, 50.125, 10.875, 50.375)]],
    ),
    ("Bay", "Hills", [[box(10.25, 50.375, 11, 51)], [box(12, 50, 12.25, 50.25)]]),
    (None, None, [[box(11, 50, 11.5, 50.5)]]),
    ("Quiet", "Холмы / 2", [[box(13, 50, 13.5, 50.5)]]),
    ("Shapeless", "Nowhere", None),
]

PRIMARY_LINES = [
    [TOWN, (10.15, 50.14), (10.17, 50.135)],
    [TOWN, (10.15, 50.14), (10.17, 50.135)],
    [(10.19, 50.15), (10.17, 50.135)],
    [(10.11, 50.12), (10.11, 50.12)],
    [(10.48, 50.26), ON_BORDER],
    [(10.74, 50.24), (10.76, 50.245)],
    [(10.99, 50.1), (11.02, 50.11)],
    [(10.41, 50.44), (10.42, 50.46), (10.43, 50.44), (10.41, 50.44)],
    [(12.11, 50.11), (12.12, 50.13)],
    [(13.1, 50.1), (13.11, 50.1)],
    [(9.01, 49.0), (9.02, 49.01)],
    *(
        [(10.05 + n / 70, 50.3 + n * n / 2000), (10.06 + n / 65, 50.305 + n * n / 2000)]
        for n in range(9)
    ),
    [TOWN],
    [],
    None,
]


def _make_events():
    first_pulled_at = parse_utc("2025-05-20")
    last_pulled_at = parse_utc("2025-06-20")
    months = [
        first_of_month(date(2025, 5, 1), months_back).isoformat()
        for months_back in range(30)
    ]
    events = [
        (event_date, point, "1")
        for event_date in months
        for point in (TOWN, TOWN, SUBURB)
    ]
    edge_case_points = (
        ON_BORDER,
        IN_LAKE,
        IN_OVERLAP,
        ON_ISLAND,
        AT_SEA,
        (0, 0),
        (370.125, 50.125),
        (10.125, None),
    )
    events += [("2025-04-10", point, "2.7") for point in edge_case_points]
    events += [
        (event_date, TOWN, fatalities)
        for event_date, fatalities in [
            ("2025-02-30", "1"),
            (None, "1"),
            ("2025-05-15", "NaN"),
        ]
    ]
    rows = [
        (event_id, first_pulled_at, *event) for event_id, event in enumerate(events)
    ]
    rows += [
        rows[0],
        (1, last_pulled_at, "2025-05-02", ON_BORDER, "-1"),
        (2, last_pulled_at, "unknown", SUBURB, None),
    ]
    columns = (
        "event_id",
        "pulled_at",
        "event_date",
        "longitude",
        "latitude",
        "fatalities",
    )
    return [
        dict(zip(columns, (event_id, pulled_at, event_date, *point, fatalities)))
        for event_id, pulled_at, event_date, point, fatalities in rows
    ]


def write_tables(output_dir):
    event_counts = [
        (TOWN, 4),
        (TOWN, 4),
        (TOWN, None),
        (IN_OVERLAP, 9),
        (ON_ISLAND, 1),
        (ON_BORDER, 50),
        (IN_LAKE, 50),
    ]
    event_counts += [((10.55, 50.05), None), ((11.2, 50.2), 7), ((None, None), 50)]
    roads = [("primary", line) for line in PRIMARY_LINES] + [
        (road_class, [TOWN, SUBURB]) for road_class in ("Primary", None)
    ]
    stops = [
        (1, 10.0, 50.1, None),
        (1, 10.3, 50.2, 2),
        (1, 10.3, 50.2, 0),
        (1, None, 50.0, 1),
        (2, *TOWN, 0),
    ]
    tables = {
        "events_raw": _make_events(),
        "admin_areas": [
            (n, name, region, None, None, shape)
            for n, (name, region, shape) in enumerate(DISTRICTS)
        ],
        "road_segments": [
            (100 - n, road_class, None, None, line)
            for n, (road_class, line) in enumerate(roads)
        ],
        "area_months": [
            {"longitude": x, "latitude": y, "events": events}
            for (x, y), events in event_counts
        ],
        "route_stops": [(n, *stop) for n, stop in enumerate(stops)],
    }
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), output_dir / f"{table}.parquet")
    return str(output_dir)
