"""Tests for reading and loading shapefiles. All archives, including corrupt ones, are synthetic."""

from roadrisk.jobs import layers as jobs
from roadrisk.jobs.loading import rejections_table_name
from roadrisk.schemas import POLYGON, POLYLINE
from roadrisk.sources.files import read_landed_files
from roadrisk.sources.shapefiles import (
    BoundaryNames,
    to_boundaries,
    join_shapefile_components,
    read_shapefiles,
)
from tests.frames import (
    make_df,
    to_coordinate_pairs,
    collect_dicts,
    collect_tuples,
    parse_utc,
)
from tests.made_up_files import make_dbf, make_shapefile, make_shp, make_zip

STREET = [(30.1, 15.1), (30.10001, 15.105), (30.1, 15.11)]
LANE = [(0.1 + 0.2, -1.0), (2.0, 3.0)]
SHELL = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]
HOLE = [(1, 1), (2, 1), (1, 2), (1, 1)]
ISLAND = [(8, 8), (8, 9), (9, 8), (8, 8)]


def layer_files(spark, contents):
    return make_df(
        spark,
        "layer_files",
        [
            (layer_id, None, f"{layer_id}.zip", content)
            for layer_id, content in contents.items()
        ],
    )


def read_rejection_reasons(warehouse, table):
    return {
        layer_id: reason.split(":")[0]
        for layer_id, reason in collect_tuples(
            warehouse.read(rejections_table_name(table)), "layer_id", "reason"
        )
    }


def test_road_archives_are_fully_loaded_or_rejected(spark, warehouse):
    valid_archive = make_shapefile(
        POLYLINE,
        ["HIGHWAY", "name", "way_id"],
        [("primary", "Шоссе é", "  12", [STREET, LANE]), (None, "", "", None)],
    )
    shp = make_shp(POLYLINE, [[STREET], [LANE]])
    dbf = make_dbf(["name"], [("a",), ("b",)])
    contents = {
        1: valid_archive,
        2: valid_archive[:-30],
        3: make_zip({"a.shp": shp}),
        4: make_zip({"a.dbf": dbf}),
        5: make_zip({"a.shp": shp[:-8], "a.dbf": dbf}),
        6: make_zip({"a.shp": shp, "a.dbf": make_dbf(["name"], [("a",)])}),
    }
    roads = sorted(
        collect_tuples(jobs.load_road_layers(layer_files(spark, contents), warehouse))
    )
    assert [(*road[:6], to_coordinate_pairs(road[6])) for road in roads] == [
        (1, 1, 12, "Шоссе é", "primary", None, [STREET, LANE]),
        (1, 2, None, None, None, None, None),
    ]
    assert (
        sorted(row[:8] for row in collect_tuples(warehouse.read(jobs.ROAD_BACKUP)))
        == roads
    )
    assert read_rejection_reasons(warehouse, jobs.IMPORTED_ROADS) == {
        3: "no .dbf member",
        4: "no .shp member",
    } | dict.fromkeys([2, 5, 6], "unreadable")


def test_boundaries_are_loaded_as_multipolygons(spark, warehouse):
    districts = [
        ("Coast", "Bay", [SHELL, ISLAND, HOLE]),
        ("Coast", None, [ISLAND]),
        (None, "Void", None),
    ]
    contents = {
        1: make_shapefile(POLYGON, ["admin1", "admin2"], districts),
        2: make_shapefile(POLYLINE, ["admin2"], [("Road", [LANE])]),
    }
    areas = collect_dicts(
        jobs.load_boundary_layers(layer_files(spark, contents), warehouse).orderBy(
            "record_no"
        )
    )
    assert [
        (area["admin2_name"], area["admin1_name"], to_coordinate_pairs(area["geom"]))
        for area in areas
    ] == [
        ("Bay", "Coast", [[SHELL, HOLE], [ISLAND]]),
        (None, "Coast", [[ISLAND]]),
        ("Void", None, None),
    ]
    assert len({area["area_id"] for area in areas}) == 3
    assert read_rejection_reasons(warehouse, jobs.BOUNDARIES) == {
        2: "holds shapes that are not polygons"
    }


def test_all_attributes_are_preserved_and_boundary_name_fields_are_configurable(
    spark, warehouse
):
    contents = [
        (
            "roads",
            make_shapefile(
                POLYLINE, ["Lanes", "name", "name"], [("02", None, "second", [LANE])]
            ),
        ),
        (
            "boundaries",
            make_shapefile(
                POLYGON,
                ["adm2_en", "ADM1_EN"],
                [("Bay", "Coast", [SHELL]), ("Void", None, None)],
            ),
        ),
        ("boundaries", make_shapefile(POLYGON, ["ADM1_EN"], [("Hills", [ISLAND])])),
        ("boundaries", make_shapefile(POLYLINE, ["ADM2_EN"], [("Road", [LANE])])),
        ("roads", b"not an archive"),
        ("other", make_shapefile(POLYLINE, ["name"], [("ignored", [LANE])])),
    ]
    layers = make_df(
        spark,
        "layer_files",
        [(n, kind, f"{n}.zip", content) for n, (kind, content) in enumerate(contents)],
    )
    attributes = jobs.load_all_layers(
        layers, warehouse, names=BoundaryNames("ADM2_EN", "ADM1_EN")
    )
    assert sorted(
        collect_tuples(
            attributes, "layer_id", "record_no", "field_no", "attribute", "value"
        )
    ) == [
        *[
            (0, 1, 1, "Lanes", "02"),
            (0, 1, 2, "name", None),
            (0, 1, 3, "name", "second"),
        ],
        *[(1, 1, 1, "adm2_en", "Bay"), (1, 1, 2, "ADM1_EN", "Coast")],
        *[(1, 2, 1, "adm2_en", "Void"), (1, 2, 2, "ADM1_EN", None)],
        *[(2, 1, 1, "ADM1_EN", "Hills"), (3, 1, 1, "ADM2_EN", "Road")],
    ]
    for table in (jobs.IMPORTED_ROADS, jobs.ROAD_BACKUP):
        assert collect_dicts(warehouse.read(table))[0]["attributes"][0] == {
            "name": "Lanes",
            "type": "C",
            "value": "02",
        }
    areas = warehouse.read(jobs.BOUNDARIES).orderBy("layer_id", "record_no")
    assert collect_tuples(areas, "admin2_name", "admin1_name") == [
        ("Bay", "Coast"),
        ("Void", None),
        (None, "Hills"),
    ]
    assert collect_tuples(warehouse.read(jobs.UNNAMED_BOUNDARIES)) == [
        (2, "2.zip", ["ADM2_EN"])
    ]
    assert read_rejection_reasons(warehouse, jobs.IMPORTED_ROADS) == {4: "unreadable"}


def test_unzipped_shapefile_components_are_joined_by_name(spark, tmp_path):
    for name, content in {
        "a.shp": make_shp(POLYGON, [[SHELL]]),
        "a.dbf": make_dbf(["admin2"], [("Bay",)]),
        "b.shp": make_shp(POLYGON, []),
    }.items():
        (tmp_path / name).write_bytes(content)
    boundaries = to_boundaries(
        read_shapefiles(join_shapefile_components(read_landed_files(spark, tmp_path)))
    )
    assert sorted(
        collect_tuples(boundaries, "file_name", "admin2_name", "problem")
    ) == [
        ("a.shp", "Bay", None),
        ("b.shp", None, "no .dbf member"),
    ]


def test_bootstrap_assigns_stable_road_ids_and_rebuilds_derived_tables(
    spark, warehouse
):
    def make_road_archive(*shapes):
        return make_shapefile(
            POLYLINE, ["highway"], [("primary", shape) for shape in shapes]
        )

    contents = {
        7: make_road_archive([LANE]),
        3: make_road_archive(None, [STREET]),
        4: make_road_archive([LANE], [LANE, STREET]),
        5: make_road_archive([LANE[:1]]),
    }
    events = make_df(
        spark,
        "events_raw",
        [
            {
                "event_id": 9,
                "pulled_at": parse_utc("2025-01-01"),
                "longitude": 30.11,
                "latitude": 15.1,
            }
        ],
    )
    columns = ("road_id", "layer_id", "record_no", "srid")
    expected = [
        (1, 3, 1, None),
        (2, 3, 2, 4326),
        (3, 7, 1, 4326),
    ]
    assert (
        sorted(
            collect_tuples(
                jobs.bootstrap_road_layers(
                    layer_files(spark, contents), events, warehouse
                ),
                *columns,
            )
        )
        == expected
    )
    assert read_rejection_reasons(warehouse, jobs.ROADS) == dict.fromkeys(
        [4, 5], "holds shapes that are not single lines"
    )
    simplified = {
        road_id: to_coordinate_pairs(geom)
        for road_id, geom in collect_tuples(
            warehouse.read(jobs.SIMPLIFIED_ROADS), "road_id", "geom"
        )
    }
    assert simplified == {1: None, 2: STREET[::2], 3: LANE}
    (pair,) = collect_dicts(jobs.read_proximity_view(warehouse))
    assert (
        pair["road_id"],
        pair["event_id"],
        to_coordinate_pairs(pair["event_geom"]),
        to_coordinate_pairs(pair["road_geom"]),
    ) == (2, 9, (30.11, 15.1), STREET)

    rerun = jobs.bootstrap_road_layers(
        layer_files(spark, {1: make_road_archive([LANE]), **contents}),
        events,
        warehouse,
    )
    assert sorted(collect_tuples(rerun, *columns)) == [*expected, (4, 1, 1, 4326)]
