"""Bulk reader for line and polygon shapefiles (ESRI, 1998), parallelized by file.

Each input row is one layer: a ZIP archive in ``content``, or the component files in ``shp`` and ``dbf``. Coordinates
are read as is, without Z values or reprojection. Attributes are UTF-8 strings with padding stripped, or null if blank.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lower, regexp_replace, when

from roadrisk.functions.planar import assemble_polygons
from roadrisk.functions.text import whole_number
from roadrisk.schemas import MULTILINE, NULL_SHAPE, POLYGON, POLYLINE
from roadrisk.sources.files import UnusableFileError, decode_files

_FILE_CODE = 9994
_HEADER_BYTES = 100

# Maps each road column to its source attribute.
ROAD_ATTRIBUTES = {
    "way_id": "way_id",
    "road_name": "name",
    "highway": "highway",
    "surface": "surface",
}


class BoundaryNames(NamedTuple):
    """The boundary layer attributes that contain the district and region names."""

    district: str = "admin2"
    region: str = "admin1"


def join_shapefile_components(files: DataFrame) -> DataFrame:
    """Join landed ``.shp`` and ``.dbf`` files on directory and file stem to produce one row per layer."""
    files_with_stem = files.withColumn(
        "stem", regexp_replace("file_name", r"\.[^.]*$", "")
    )
    shp_files = files_with_stem.filter(
        col("file_name").ilike("%.shp")
    ).withColumnRenamed("content", "shp")
    dbf_files = files_with_stem.filter(col("file_name").ilike("%.dbf")).select(
        "folder", "stem", col("content").alias("dbf")
    )
    return shp_files.join(dbf_files, ["folder", "stem"], "left").drop("stem")


def read_shapefiles(layers: DataFrame) -> DataFrame:
    """Parse each layer into records, as described in :mod:`roadrisk.sources.files`.

    ``shape_type`` is the ESRI type code, and ``parts`` lists the parts of a polyline or the rings of a polygon; it is
    null for any other shape. ``attributes`` contains the ``name``, ``type`` code and ``value`` of every declared
    attribute, in file order. It is an array rather than a map because truncated DBF field names may be duplicated.
    """
    fields = f"shape_type int, parts {MULTILINE}, attributes array<struct<name: string, type: string, value: string>>"
    if "content" in layers.columns:
        return decode_files(layers, _parse_zipped_records, fields)
    return decode_files(layers, _parse_records, fields, payload=("shp", "dbf"))


def get_attribute(name: str) -> Column:
    """Return a record's first attribute matching ``name`` case-insensitively, or null if its layer declares none."""
    return get(
        F.filter("attributes", lambda field: lower(field["name"]) == name.lower()), 0
    )


def to_roads(records: DataFrame) -> DataFrame:
    """Convert records to roads with ``way_id``, ``road_name``, ``highway``, ``surface``, and their parts as ``geom``."""
    roads = _with_named_attributes(records, ROAD_ATTRIBUTES).withColumnRenamed(
        "parts", "geom"
    )
    return roads.withColumn(
        "way_id", whole_number(regexp_replace("way_id", r"\.0*$", ""))
    )


def to_boundaries(
    records: DataFrame, name_fields: BoundaryNames = BoundaryNames()
) -> DataFrame:
    """Convert records to boundaries with ``admin2_name``, ``admin1_name``, and their rings as a multipolygon ``geom``."""
    boundaries = _with_named_attributes(
        records,
        {"admin2_name": name_fields.district, "admin1_name": name_fields.region},
    )
    shape_error = when(
        ~col("shape_type").isin(NULL_SHAPE, POLYGON),
        "holds shapes that are not polygons",
    )
    polygons = boundaries.withColumns(
        {
            "parts": assemble_polygons("parts"),
            "problem": coalesce("problem", shape_error),
        }
    )
    return polygons.withColumnRenamed("parts", "geom").drop("shape_type")


def _with_named_attributes(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    shape_type_index = records.columns.index("shape_type")
    attribute_cols = (
        get_attribute(name)["value"].alias(column) for column, name in columns.items()
    )
    return records.select(
        *records.columns[:shape_type_index],
        *attribute_cols,
        *records.columns[shape_type_index:],
    )


def _parse_zipped_records(content: bytes) -> Iterator[tuple]:
    archive = ZipFile(io.BytesIO(content))
    members = {
        name.lower(): name
        for name in archive.namelist()
        if not name.startswith("__MACOSX/")
    }
    stem = next((name[:-4] for name in members if name.endswith(".shp")), "")
    shp, dbf = (
        archive.read(members[stem + ext]) if stem + ext in members else None
        for ext in (".shp", ".dbf")
    )
    return _parse_records(shp, dbf)


def _parse_records(shp: bytes | None, dbf: bytes | None) -> Iterator[tuple]:
    if shp is None or dbf is None:
        raise UnusableFileError("no .shp member" if shp is None else "no .dbf member")
    for attributes, shape in zip(
        _parse_attributes(dbf), _parse_shapes(shp), strict=True
    ):
        if attributes is not None:
            yield *shape, attributes


def _parse_shapes(shp: bytes) -> Iterator[tuple[int, list | None]]:
    file_code, file_words = struct.unpack_from(">i20xI", shp)
    if file_code != _FILE_CODE:
        raise ValueError("not a shapefile")
    offset = _HEADER_BYTES
    while offset < 2 * file_words:
        (record_words,) = struct.unpack_from(">4xI", shp, offset)
        record = shp[offset + 8 : offset + 8 + 2 * record_words]
        offset += 8 + 2 * record_words
        # The Z and M variants add 10 and 20 to the type code, and begin with the same fields.
        shape_type = struct.unpack_from("<i", record)[0] % 10
        if shape_type not in (POLYLINE, POLYGON):
            yield shape_type, None
            continue
        part_count, point_count = struct.unpack_from("<36xII", record)
        part_offsets = struct.unpack_from(f"<44x{part_count}I", record)
        coords = struct.unpack_from(f"<{2 * point_count}d", record, 44 + 4 * part_count)
        points = list(zip(coords[0::2], coords[1::2]))
        yield shape_type, [
            points[start:end] for start, end in pairwise((*part_offsets, point_count))
        ]


def _parse_attributes(dbf: bytes) -> Iterator[list[tuple[str, str, str | None]] | None]:
    """Yield each record's attributes as (name, type, value) tuples, or ``None`` if it is marked as deleted."""
    record_count, header_size, record_size = struct.unpack_from("<4xIHH", dbf)
    if len(dbf) < header_size + record_count * record_size:
        raise EOFError("the attribute table is cut off")
    fields, offset = [], 1
    for position in range(32, header_size - 32, 32):
        if dbf.startswith(b"\r", position):
            break
        name, field_type, width = struct.unpack_from("<11sc4xB", dbf, position)
        fields.append(
            (
                _decode_text(name.partition(b"\0")[0]),
                _decode_text(field_type),
                slice(offset, offset + width),
            )
        )
        offset += width
    for start in range(
        header_size, header_size + record_count * record_size, record_size
    ):
        record = dbf[start : start + record_size]
        attributes = [
            (name, field_type, _decode_text(record[span]) or None)
            for name, field_type, span in fields
        ]
        yield None if record.startswith(b"*") else attributes


def _decode_text(raw: bytes) -> str:
    return raw.strip(b" \0").decode(errors="replace")
