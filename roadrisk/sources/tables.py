"""Readers for Parquet and CSV tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from roadrisk.errors import MissingTableError
from roadrisk.folders import StoragePath
from roadrisk.functions.columns import require_columns
from roadrisk.schemas import TABLES
from roadrisk.sinks.warehouse import Warehouse, check_table_name


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of the Parquet file or directory ``<data_dir>/<table>.parquet``, which must exist."""
    path = f"{str(data_dir).rstrip('/')}/{check_table_name(table)}.parquet"
    if not StoragePath(spark, path).exists():
        raise MissingTableError(f"No table {table} in {data_dir}")
    return path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard input table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(spark, data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_files_of_kind(
    spark: SparkSession, data_dir: str, table: str, kind: str
) -> DataFrame:
    """Read a table of raw landed files, filtered to the given ``kind``."""
    files = read_table(spark, data_dir, table)
    return files.filter(files["kind"] == kind).drop("kind")


def find_table(
    spark: SparkSession, search_paths: Iterable[str], table: str
) -> DataFrame:
    """Look up a table by name and read all of its columns.

    Checks ``search_paths`` in order for a published or plain Parquet table, then falls back to the Spark catalog.
    """
    search_paths = list(search_paths)
    for folder in search_paths:
        warehouse = Warehouse(spark, folder)
        parquet_path = StoragePath(spark, f"{folder}/{check_table_name(table)}.parquet")
        if warehouse.exists(table):
            return warehouse.read(table)
        if parquet_path.exists():
            return spark.read.parquet(str(parquet_path))
    if spark.catalog.tableExists(check_table_name(table)):
        return spark.table(table)
    raise MissingTableError(
        f"No table {table} in {' or '.join([*search_paths, 'the catalog'])}"
    )


def read_csv(spark: SparkSession, path: str, required: Iterable[str] = ()) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings. Empty cells are null; ``""`` is an empty string.

    A mismatched header raises an error. For files with differing layouts, see :mod:`roadrisk.sources.csv_files`.
    """
    if not StoragePath(spark, path).matches_anything():
        raise FileNotFoundError(path)
    # Spark's default nullValue also matches quoted empty strings, so use a sentinel that won't appear in the data.
    null_sentinel = uuid.uuid4().hex
    df = spark.read.csv(
        str(path),
        header=True,
        multiLine=True,
        escape='"',
        enforceSchema=False,
        nullValue=null_sentinel,
    )
    return require_columns(df, required)
