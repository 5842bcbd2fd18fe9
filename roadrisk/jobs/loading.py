"""Shared helpers for load jobs: report rejected input and avoid overwriting a table when no input is valid."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from roadrisk.errors import NoValidInputError
from roadrisk.operators.screening import ValidationResult
from roadrisk.sinks.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_REJECTIONS = 3


def rejections_table_name(table: str) -> str:
    """Return the name of the table that lists the rejected input for ``table``."""
    return f"{table}_refused"


def log_rejections(table: str, rejected: DataFrame) -> None:
    if examples := [row.asDict() for row in rejected.take(_MAX_LOGGED_REJECTIONS)]:
        log.warning("Some input for %s was refused, such as %s", table, examples)


def report_rejections(
    release: Release, table: str, rejected: DataFrame, accumulate_by: str | None = None
) -> None:
    """Write all rejections to the rejections table for ``table``, and log the first few.

    Previous rejections are overwritten unless ``accumulate_by`` is set, in which case rows are upserted on that key.
    """
    if accumulate_by:
        release.upsert(
            rejections_table_name(table),
            rejected,
            [accumulate_by],
            lambda df: df.dropDuplicates([accumulate_by]),
        )
    else:
        release.replace(rejections_table_name(table), rejected)
    log_rejections(table, rejected)


@contextmanager
def loading(
    warehouse: Warehouse, table: str, screened: ValidationResult, allow_empty: bool
) -> Iterator[Release]:
    """Yield a release for replacing ``table``, with the rejection report already staged.

    If no rows were accepted, only the report is published and :class:`NoValidInputError` is raised. Set
    ``allow_empty`` to permit an empty table instead.
    """
    should_load = allow_empty or not screened.accepted.isEmpty()
    with warehouse.release() as release:
        report_rejections(release, table, screened.refused)
        if should_load:
            yield release
    if not should_load:
        raise NoValidInputError(
            f"No input for {table} was accepted; see {rejections_table_name(table)}"
        )
