"""Test helpers for building small DataFrames and comparing rows."""

import math
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrisk.schemas import TABLES


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples, or from dicts that may omit null columns.

    ``schema`` is a DDL string or the name of a standard table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    return [
        tuple(record.values())
        for record in collect_dicts(df.select(*columns) if columns else df)
    ]


def read_stored_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_route_stops(data_dir):
    """Read each route's stops as ``(id, lon, lat, risk)`` tuples, skipping those with null coordinates."""
    stops_by_route = defaultdict(list)
    for stop in read_stored_rows(data_dir, "route_stops"):
        if stop["lon"] is not None and stop["lat"] is not None:
            stops_by_route[stop["route_id"]].append(
                (stop["stop_id"], stop["lon"], stop["lat"], stop["risk"] or 0)
            )
    return stops_by_route


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_coordinate_pairs(geom):
    """Convert nested ``{"x": ..., "y": ...}`` points to ``(x, y)`` tuples."""
    if isinstance(geom, dict):
        return geom["x"], geom["y"]
    return None if geom is None else [to_coordinate_pairs(part) for part in geom]


def assert_same_rows(actual, expected, tolerance=1e-9, margin=1e-12):
    """Assert that two lists of tuples are equal, ignoring order.

    Floats may differ by a relative ``tolerance`` or an absolute ``margin``.
    """
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            use_tolerance = isinstance(a, float) and isinstance(b, (int, float))
            is_equal = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=margin)
                if use_tolerance
                else a == b
            )
            assert is_equal, f"{actual_row} != {expected_row}"


def _row_sort_key(row):
    non_float_values = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_values, [value for value in row if isinstance(value, float)]
