"""Validation that rejects an entire file or load if any of its rows is invalid."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadrisk.session import checkpoint
from roadrisk.skew import LookupTable

_MAX_EXAMPLES = 5


class ValidationResult(NamedTuple):
    """The accepted rows, and one row with a ``reason`` for each rejected file, load or pull."""

    accepted: DataFrame
    refused: DataFrame


def split_by_validity(
    df: DataFrame, key: str, about: Sequence[str] = ()
) -> ValidationResult:
    """Split ``df`` into accepted rows and a rejection report, rejecting a ``key`` if any row has a ``problem``.

    The columns in ``about``, such as the file name, are copied to the report. ``df`` is scanned twice.
    """
    invalid_rows = df.filter(col("problem").isNotNull())
    detail_cols = (F.min(name).alias(name) for name in about)
    rejected = LookupTable(
        invalid_rows.groupBy(key).agg(*detail_cols, F.min("problem").alias("reason"))
    )
    return ValidationResult(
        rejected.join(df.drop("problem"), [key], "left_anti"), rejected.rows
    )


def validate_files(records: DataFrame, key: str = "file_id") -> ValidationResult:
    """Apply :func:`split_by_validity` to records from landed files, checkpointing so they are decoded only once."""
    return split_by_validity(checkpoint(records), key, about=["file_name"])


def raise_if_invalid(df: DataFrame) -> DataFrame:
    """Return a single sheet's rows, or raise ``ValueError`` with sample errors if any row has a ``problem``."""
    errors = (
        df.select("problem").dropna().distinct().orderBy("problem").take(_MAX_EXAMPLES)
    )
    if errors:
        raise ValueError("; ".join(row["problem"] for row in errors))
    return df.drop("problem")
