"""Reader for the data portal's landed JSON catalogs, one per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadrisk.functions.columns import pushdown_barrier
from roadrisk.functions.text import parse_json_object

RESOURCE_SCHEMA = "id string, name string, format string, url string, last_modified string, revision_timestamp string"


def read_catalogs(responses: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``catalog``, a struct containing the dataset's ``resources`` in their original order.

    ``catalog`` is null if the body is missing, is malformed JSON, or reports an error instead of a result.
    """
    catalog = parse_json_object(
        "body", f"result struct<resources array<struct<{RESOURCE_SCHEMA}>>>"
    )["result"]
    return responses.select("dataset", pushdown_barrier(catalog).alias("catalog"))
