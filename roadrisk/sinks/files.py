"""Writers for CSV, GeoJSON and map layer files.

Each writer writes to a new directory in parallel and fails if the directory exists. To replace a previous export,
call it through :meth:`roadrisk.sinks.warehouse.Release.export`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import array_max, array_min, col, flatten, floor
from pyspark.sql.types import ArrayType

from roadrisk.skew import repartition_by_keys, skew_aware_sort

# By default Spark escapes quotes with a backslash and trims values. These options follow RFC 4180 and keep whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files with headers, partitioned by the ``partition_by`` columns."""
    _create_writer(rows, partition_by).options(**_CSV_OPTIONS).csv(folder)


def write_geojson(
    rows: DataFrame,
    folder: str,
    column: str = "feature",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a column of GeoJSON strings as newline-delimited GeoJSON."""
    _create_writer(rows.select(column, *partition_by), partition_by).text(folder)


def _create_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Create a writer that produces few files for small output partitions and splits large ones across tasks."""
    return (
        repartition_by_keys(rows, partition_by).write.partitionBy(*partition_by)
        if partition_by
        else rows.write
    )


def prepare_geo_layer(layer: DataFrame) -> DataFrame:
    """Prepare a line or polygon layer for storage as Parquet.

    Adds bounding box columns and sorts rows by location, so that queries filtering on the bounding box can skip
    irrelevant files and row groups.
    """
    vertices = col("geom")
    element_type = layer.schema["geom"].dataType.elementType
    while isinstance(element_type, ArrayType):
        vertices = flatten(vertices)
        element_type = element_type.elementType
    bbox_df = layer.withColumns(
        {
            "min_lon": array_min(vertices["x"]),
            "min_lat": array_min(vertices["y"]),
            "max_lon": array_max(vertices["x"]),
            "max_lat": array_max(vertices["y"]),
        }
    )
    return skew_aware_sort(bbox_df, floor("min_lat"), "min_lon")
