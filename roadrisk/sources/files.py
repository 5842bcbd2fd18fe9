"""Shared utilities for loading landed files as binary rows and decoding them into records.

Every file reader takes a DataFrame with a binary ``content`` column and returns one row per record: the file's other
columns, a 1-based ``record_no``, the record's fields, and ``problem``. An invalid file produces a row with the reason
in ``problem``, so that one bad file never fails a bulk load; see :mod:`roadrisk.operators.screening`.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, substring_index, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrisk.folders import StoragePath
from roadrisk.session import repartition_small_input
from roadrisk.skew import LookupTable

_RECORDS_PER_BATCH = 2_000

# Exceptions raised by the standard library for corrupt archives, XML or packed binary data.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    struct.error,
    ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)


class UnusableFileError(Exception):
    """Raised by a decoder when a file is readable but lacks the expected content. The message gives the reason."""


def read_landed_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively load the files at ``path`` whose names match a glob pattern.

    Columns: ``file_id`` (a hash of the path), ``folder``, ``file_name``, ``modified_at`` and ``content``.
    """
    if not StoragePath(spark, path).matches_anything():
        raise FileNotFoundError(path)
    files = spark.read.load(
        str(path), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(
        xxhash64("path").alias("file_id"),
        regexp_replace("path", "/[^/]*$", "").alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def select_last_files_by_name(
    files: DataFrame, name_contains: str = "monthly"
) -> DataFrame:
    """Select each directory's last file by name among those matching ``name_contains``, ignoring modification times."""
    candidates = files.where(col("file_name").contains(name_contains))
    max_file_names = candidates.groupBy("folder").agg(
        F.max("file_name").alias("file_name")
    )
    return LookupTable(max_file_names).join(
        candidates, ["folder", "file_name"], "left_semi"
    )


def decode_files(
    files: DataFrame,
    decode: Callable[..., Iterable[tuple]],
    fields: str,
    payload: Sequence[str] = ("content",),
) -> DataFrame:
    """Apply ``decode`` to the ``payload`` columns of each file. It must yield one tuple of ``fields`` per record.

    Records are streamed to the JVM in small batches, so a large file is never held in memory fully decoded.
    """
    passthrough_cols = [name for name in files.columns if name not in payload]
    record_schema = StructType.fromDDL(f"record_no int, {fields}, problem string")
    arrow_schema = to_arrow_schema(record_schema)
    null_fields = (None,) * (len(record_schema) - 1)

    def iter_records(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row_index in range(batch.num_rows):
            try:
                for record_no, record in enumerate(
                    decode(*(batch[name][row_index].as_py() for name in payload)), 1
                ):
                    yield row_index, record_no, *record, None
            except UnusableFileError as reason:
                yield row_index, *null_fields, str(reason)
            except _CORRUPT_FILE_ERRORS as error:
                yield row_index, *null_fields, f"unreadable: {error}"

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            record_iter = iter_records(batch)
            while chunk := list(islice(record_iter, _RECORDS_PER_BATCH)):
                row_indices, *values = zip(*chunk)
                record_arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(values, arrow_schema)
                ]
                passthrough_arrays = [
                    batch[name].take(pa.array(row_indices)) for name in passthrough_cols
                ]
                yield pa.RecordBatch.from_arrays(
                    passthrough_arrays + record_arrays,
                    passthrough_cols + arrow_schema.names,
                )

    output_schema = StructType(
        [*(files.schema[name] for name in passthrough_cols), *record_schema]
    )
    return repartition_small_input(files).mapInArrow(decode_batches, output_schema)
