"""Builders for small XLSX workbooks and shapefiles. All generated files contain synthetic test data."""

import io
import struct
from itertools import accumulate
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw cell XML inserted after the cell reference attribute, such as ``t="b"><v>1</v>``."""


def make_zip(members):
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(sheets, use_shared_strings=True):
    """Build an XLSX file from ``{title: rows}``. Sheet files are numbered in reverse so names don't imply sheet order."""
    shared_strings = []
    members = {}
    sheets_xml = ""
    relationships_xml = ""

    def render_cell(row, column, value):
        address = f"{'' if column < 26 else chr(64 + column // 26)}{chr(65 + column % 26)}{row}"
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if not use_shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    for position, (title, rows) in enumerate(sheets.items()):
        sheet_path = f"worksheets/sheet{len(sheets) - position}.xml"
        sheets_xml += (
            f'<sheet name="{title}" sheetId="{position + 1}" r:id="rId{position}"/>'
        )
        relationships_xml += f'<Relationship Id="rId{position}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{sheet_path}"/>'
        body = "".join(
            f'<row r="{row_number}">{"".join(render_cell(row_number, *item) for item in enumerate(row))}</row>'
            for row_number, row in enumerate(rows, 1)
        )
        members[f"xl/{sheet_path}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
    if use_shared_strings:
        relationships_xml += f'<Relationship Id="rIdS" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
        members["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
        )
    members["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    members["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    return make_zip(members)


def make_shp(shape_type, shapes):
    """Build the bytes of a .shp file. Each shape is ``None`` or a list of parts, each a list of ``(x, y)`` points."""
    body = b""
    for record_number, parts in enumerate(shapes, 1):
        record = struct.pack("<i", 0)
        if parts is not None:
            *part_offsets, num_points = accumulate(map(len, parts), initial=0)
            record = struct.pack(
                f"<i32xii{len(parts)}i",
                shape_type,
                len(parts),
                num_points,
                *part_offsets,
            )
            record += b"".join(
                struct.pack("<2d", *point) for part in parts for point in part
            )
        body += struct.pack(">ii", record_number, len(record) // 2) + record
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, shape_type)
        + body
    )


def make_dbf(field_names, rows, width=40):
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(rows),
        33 + 32 * len(field_names),
        1 + width * len(field_names),
    )
    fields = b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", width) for name in field_names
    )
    values = b"".join(
        b" " + b"".join(str(value or "").encode().ljust(width) for value in row)
        for row in rows
    )
    return header + fields + b"\r" + values


def make_shapefile(shape_type, field_names, records):
    """Build a zipped shapefile. Each record contains its attribute values followed by its shape."""
    shapes = [record[-1] for record in records]
    rows = [record[:-1] for record in records]
    return make_zip(
        {
            "README.txt": "",
            "layer.shp": make_shp(shape_type, shapes),
            "layer.dbf": make_dbf(field_names, rows),
        }
    )
