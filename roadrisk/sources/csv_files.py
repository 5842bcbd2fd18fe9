"""Bulk reader for CSV files with differing headers.

Spark's CSV source applies one column order to all files and does not number their records. This module parses the
text with regular expressions instead, which keeps the work in the JVM.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

from roadrisk.functions.columns import pushdown_barrier
from roadrisk.session import repartition_small_input
from roadrisk.sources.headers import SheetLayout

# RFC 4180. Only a leading quote opens a quoted cell. Possessive quantifiers prevent stack overflows on long cells.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
_QUOTED_CELL = rf'\A"({_INSIDE_QUOTES})"'
_UNFINISHED_RECORD = rf'\A(?:{_CELL},)*+"{_INSIDE_QUOTES}\z'


def read_csv_files(files: DataFrame, layout: SheetLayout) -> DataFrame:
    """Parse UTF-8 CSV files into records, as described in :mod:`roadrisk.sources.files`.

    Cells are untrimmed strings, or null if empty. Blank lines are skipped, and quoted line breaks are preserved.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    start_pos = when(
        substring("content", 1, len(BOM_UTF8)) == BOM_UTF8, len(BOM_UTF8) + 1
    ).otherwise(1)
    text = try_validate_utf8(substr("content", start_pos).cast("string"))
    records = col("_records")
    positions = col("_positions")
    error_message = coalesce(
        when(records.isNull(), "unreadable: not UTF-8 text"),
        when(size(records) == 0, "empty file"),
        when(
            try_element_at(records, lit(-1)).rlike(_UNFINISHED_RECORD),
            "unreadable: ends inside a quoted cell",
        ),
        layout.problem(positions),
    )
    data_rows = when(
        col("problem").isNull(), F.slice(records, 2, size(records))
    ).otherwise(array(lit(None)))
    parsed_df = (
        repartition_small_input(files)
        .select(
            *passthrough_cols,
            pushdown_barrier(regexp_extract_all(text, lit(_RECORD), 0)).alias(
                "_records"
            ),
        )
        .withColumn("_header", transform(_cells(get(records, 0)), _unquote))
        .withColumn("_positions", pushdown_barrier(layout.positions(col("_header"))))
        .withColumn("problem", error_message)
        .select(
            *passthrough_cols,
            "_positions",
            "problem",
            posexplode(data_rows).alias("_index", "_record"),
        )
        .withColumn("_cells", pushdown_barrier(_cells(col("_record"))))
        .withColumns(layout.pick(col("_cells"), positions))
    )
    return parsed_df.select(
        *passthrough_cols,
        when(col("problem").isNull(), col("_index") + 1).alias("record_no"),
        *(_unquote(col(name)).alias(name) for name in layout.columns.values()),
        "problem",
    )


def _cells(record: Column) -> Column:
    quote_aware_cells = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CELL}),"), 1
    )
    return when(record.contains('"'), quote_aware_cells).otherwise(split(record, ","))


def _unquote(cell: Column) -> Column:
    unescaped = replace(regexp_replace(cell, _QUOTED_CELL, "$1"), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unescaped)
        .otherwise(cell)
    )
