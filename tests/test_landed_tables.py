"""Compare the file-loading queries with simple, independent reference parsers run on the same stored files."""

import csv
import html
import io
import re
import struct
from datetime import date
from itertools import pairwise
from zipfile import ZipFile, is_zipfile

from roadrisk.operators.sheets import AREA_COLUMNS, COUNTRY_COLUMNS, RAW_COLUMNS
from roadrisk.plans import layers, sheets
from tests import brute_force
from tests.frames import (
    assert_same_rows,
    to_coordinate_pairs,
    read_stored_rows,
    collect_tuples,
)

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def read_zip_members(content):
    archive = ZipFile(io.BytesIO(content)) if is_zipfile(io.BytesIO(content)) else None
    return {name: archive.read(name) for name in archive.namelist()} if archive else {}


def read_tabs(file):
    """Yield (title, header, records) for each worksheet, treating a CSV file as a single worksheet."""
    if file["file_name"].endswith(".csv"):
        reader = csv.DictReader(
            io.StringIO(file["content"].decode("utf-8-sig"), newline="")
        )
        yield None, reader.fieldnames or [], [
            {name: cell or None for name, cell in row.items()} for row in reader
        ]
    parts = {
        name: content.decode()
        for name, content in read_zip_members(file["content"]).items()
    }
    shared_strings = re.findall(
        r"<si><t[^>]*>([^<]*)", parts.get("xl/sharedStrings.xml", "")
    )
    for title, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]* r:id="(\w+)"', parts.get("xl/workbook.xml", "")
    ):
        target = re.search(
            rf'Id="{rel_id}"[^>]* Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
        grid = {}
        cells = re.findall(
            r'<c r="([A-Z]+)(\d+)"( t="s")?[^>]*>(?:<v>|<is><t[^>]*>)([^<]*)',
            parts[f"xl/{target}"],
        )
        for column, row, is_shared, text in cells:
            grid.setdefault(row, {})[column] = html.unescape(
                shared_strings[int(text)] if is_shared else text
            )
        header, *rows = grid.values()
        yield title, list(header.values()), [
            {header[column]: row.get(column) for column in header} for row in rows
        ]


def read_sheet_files(data_dir, kind, suffix):
    return [
        file
        for file in read_stored_rows(data_dir, "sheet_files")
        if file["kind"] == kind and file["file_name"].endswith(suffix)
    ]


def parse_readable_files(files, parse_file):
    """Return all rows produced by ``parse_file``, skipping the entire file if parsing fails."""
    rows = []
    for file in files:
        try:
            rows += list(parse_file(file))
        except (LookupError, ValueError, TypeError):
            continue
    assert rows
    return rows


def month(text):
    return MONTHS.index(text[:3].lower()) + 1


def count(text):
    return None if text is None else int(text)


def find_month_tab(file):
    return [tab for tab in read_tabs(file) if "Month" in tab[1]][0]


def test_area_csv_files_match_reference(spark, data_dir):
    def parse_file(file):
        for row_no, record in enumerate(list(read_tabs(file))[0][2], 1):
            row = {
                name.strip().lower().replace(" ", "_"): cell and cell.strip()
                for name, cell in record.items()
            }
            row |= {
                "iso3": row["iso3"] and row["iso3"].upper(),
                "month": month(row["month"]),
                "year": int(row["year"]),
            }
            row |= {name: count(row[name]) or 0 for name in ("events", "fatalities")}
            yield file["file_id"], row_no, *(row[name] for name in AREA_COLUMNS)

    expected = parse_readable_files(
        read_sheet_files(data_dir, "area_sheet", ".csv"), parse_file
    )
    assert_same_rows(
        collect_tuples(sheets.load_area_monthly_csv(spark, data_dir)), expected
    )


def test_country_workbooks_match_reference(spark, data_dir):
    def parse_file(file):
        for row_no, record in enumerate(list(read_tabs(file))[1][2], 1):
            row = {name.strip().lower(): cell for name, cell in record.items()}
            country, year, month_name, *counts = (row[name] for name in COUNTRY_COLUMNS)
            yield file["file_id"], row_no, country, int(year), month_name and month(
                month_name
            ), *map(count, counts)

    expected = parse_readable_files(
        read_sheet_files(data_dir, "country_sheet", ".xlsx"), parse_file
    )
    assert_same_rows(
        collect_tuples(sheets.load_country_workbooks(spark, data_dir)), expected
    )


def test_area_workbooks_match_reference(spark, data_dir):
    def parse_file(file):
        title, _, rows = find_month_tab(file)
        return [
            (file["file_id"], row_no, title, *map(row.get, RAW_COLUMNS))
            for row_no, row in enumerate(rows, 1)
        ]

    expected = parse_readable_files(
        read_sheet_files(data_dir, "area_sheet", ".xlsx"), parse_file
    )
    assert_same_rows(
        collect_tuples(sheets.read_area_workbooks(spark, data_dir)), expected
    )


def test_latest_monthly_files_match_reference(spark, data_dir):
    def parse_file(file):
        for row_no, row in enumerate(find_month_tab(file)[2], 1):
            month_name, year, admin1, admin2, *counts = (
                row[header] for header in RAW_COLUMNS
            )
            month_start = month_name and date(int(year), month(month_name), 1)
            yield file["folder"], file["file_name"], row_no, month_name, int(
                year
            ), admin1, admin2, *map(count, counts), month_start

    sorted_files = sorted(
        read_stored_rows(data_dir, "sheet_files"), key=lambda file: file["file_name"]
    )
    latest_by_folder = {
        file["folder"]: file for file in sorted_files if "monthly" in file["file_name"]
    }
    assert_same_rows(
        collect_tuples(sheets.load_latest_monthly_file(spark, data_dir)),
        parse_readable_files(latest_by_folder.values(), parse_file),
    )


def shapes(layer):
    """Yield (layer ID, record number, attributes, parts) for each record in the .shx index."""
    by_suffix = {
        name[-3:]: content
        for name, content in read_zip_members(layer["content"]).items()
    }
    shp = by_suffix["shp"]
    shx = by_suffix["shx"]
    dbf = io.BytesIO(by_suffix["dbf"])
    header = dbf.read(int.from_bytes(by_suffix["dbf"][8:10], "little"))
    widths = {
        name.rstrip(b"\0").decode(): width
        for name, width in struct.iter_unpack("11s5xB15x", header[32:-1])
    }
    for record_no, (offset, length_words) in enumerate(
        struct.iter_unpack(">ii", shx[100:]), 1
    ):
        attributes = {
            name: dbf.read(width).decode().strip(" ") or None
            for name, width in ({"": 1} | widths).items()
        }
        body = shp[2 * offset + 8 :][: 2 * length_words]
        parts = None
        if body[0]:
            part_offsets = struct.unpack_from(f"<{body[36]}i", body, 44)
            points = list(struct.iter_unpack("<2d", body[44 + 4 * len(part_offsets) :]))
            parts = [
                points[start:end] for start, end in pairwise([*part_offsets, None])
            ]
        yield layer["layer_id"], record_no, attributes, parts


def read_layer_records(data_dir, kind):
    return parse_readable_files(
        [
            layer
            for layer in read_stored_rows(data_dir, "layer_files")
            if layer["kind"] == kind
        ],
        shapes,
    )


def collect_with_coordinate_pairs(df):
    return [(*row[:-1], to_coordinate_pairs(row[-1])) for row in collect_tuples(df)]


def test_road_layers_match_reference(spark, data_dir):
    records = sorted(
        read_layer_records(data_dir, "roads"), key=lambda record: record[:2]
    )
    field_names = ("way_id", "name", "highway", "surface")
    expected = [
        (
            *key,
            count(attributes["way_id"]),
            *map(attributes.get, field_names[1:]),
            parts,
        )
        for *key, attributes, parts in records
    ]
    assert_same_rows(
        collect_with_coordinate_pairs(layers.load_road_layers(spark, data_dir)),
        expected,
    )

    rejected_ids = {
        layer_id
        for layer_id, _, _, parts in records
        if parts and (len(parts) > 1 or len(parts[0]) < 2)
    }
    expected = [
        (road_id, *key, attributes["highway"], parts and 4326, parts and parts[0])
        for road_id, (*key, attributes, parts) in enumerate(
            (record for record in records if record[0] not in rejected_ids), 1
        )
    ]
    assert_same_rows(
        collect_with_coordinate_pairs(layers.bootstrap_road_layers(spark, data_dir)),
        expected,
    )


def test_boundary_layers_match_reference(spark, data_dir):
    def clockwise_area(ring):
        return sum((q[0] - p[0]) * (q[1] + p[1]) for p, q in pairwise(ring))

    def assemble_polygons(rings):
        polygons = [[ring] for ring in rings if clockwise_area(ring) > 0]
        for hole in (ring for ring in rings if clockwise_area(ring) < 0):
            enclosing = [
                polygon
                for polygon in polygons
                if brute_force.contains([polygon[:1]], hole[0])
            ]
            min(enclosing, key=lambda polygon: clockwise_area(polygon[0])).append(hole)
        return polygons

    expected = [
        (
            *key,
            attributes["admin2"],
            attributes["admin1"],
            rings and assemble_polygons(rings),
        )
        for *key, attributes, rings in read_layer_records(data_dir, "boundaries")
    ]
    assert_same_rows(
        collect_with_coordinate_pairs(layers.load_boundary_layers(spark, data_dir)),
        expected,
    )
