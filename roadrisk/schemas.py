"""Input table schemas, as DDL strings.

``admin1`` is a region and ``admin2`` is a district, or *area*, within it. Coordinates are in WGS84 degrees, where
``x`` is the longitude.
"""

POINT = "struct<x:double,y:double>"
LINE = f"array<{POINT}>"
MULTILINE = f"array<{LINE}>"
MULTIPOLYGON = f"array<array<{LINE}>>"

# Shapefile shape type codes.
NULL_SHAPE, POLYLINE, POLYGON = 0, 3, 5

POSITION = ("longitude", "latitude")

# Event fields as provided by the feed and its CSV snapshots.
EVENT_FIELDS = (
    "event_id",
    "event_date",
    "iso",
    "country",
    "region_code",
    "admin1",
    "admin2",
    "place_name",
    "longitude",
    "latitude",
    "event_type",
    "fatalities",
    "notes",
)

TABLES = {
    "events_raw": """
        event_id bigint, event_date string, iso string, country string, region_code int, admin1 string,
        admin2 string, place_name string, longitude double, latitude double, event_type string, fatalities string,
        notes string, pulled_at timestamp""",
    "feed_pulls": "pull_id bigint, pulled_at timestamp, places array<string>, body string",
    "country_codes": "country string, iso string, iso3 string",
    "monthly_sheets": """
        load_id bigint, dataset string, loaded_at timestamp, country string, admin1 string, admin2 string,
        iso3 string, admin2_pcode string, admin1_pcode string, event_month string, event_year string,
        events string, fatalities string""",
    "area_months": """
        row_id bigint, event_month string, event_year int, admin1 string, admin2 string, events bigint,
        fatalities bigint, month_start date, longitude double, latitude double, loaded_at timestamp""",
    "road_segments": f"road_id bigint, highway string, road_name string, surface string, geom {LINE}",
    "admin_areas": f"""
        area_id bigint, admin2_name string, admin1_name string, admin2_pcode string, iso3 string,
        geom {MULTIPOLYGON}""",
    "route_stops": "stop_id bigint, route_id bigint, lon double, lat double, risk double",
    "sheet_files": """
        file_id bigint, kind string, folder string, file_name string, modified_at timestamp, content binary""",
    "layer_files": "layer_id bigint, kind string, file_name string, content binary",
    "dataset_catalogs": "dataset string, fetched_at timestamp, body string",
    "load_manifest": "dataset string, resource_id string, last_modified string, download_url string",
}
