"""Select resources to download from dataset catalogs parsed by :func:`roadrisk.sources.catalogs.read_catalogs`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    when,
)

# Substring of the portal's resource name that identifies a dataset's area-month sheet.
SHEET_NAME_PART = "_PV - Data.csv"

MANIFEST_FIELDS = ("resource_id", "last_modified", "download_url")


def match_resources(catalogs: DataFrame, pattern: str) -> DataFrame:
    """Return the resources, with their URLs, whose name matches an unanchored, case-insensitive regex."""
    resources = catalogs.select(
        "dataset", posexplode("catalog.resources").alias("resource_no", "resource")
    )
    return resources.filter(col("resource.name").rlike(f"(?iu){pattern}")).select(
        "dataset",
        "resource_no",
        col("resource.id").alias("resource_id"),
        col("resource.name").alias("resource_name"),
        "resource.url",
    )


def select_sheets(
    catalogs: DataFrame, name_substring: str = SHEET_NAME_PART
) -> DataFrame:
    """Select each dataset's area-month sheet, if any, as ``choice`` and flag whether its catalog was ``reachable``.

    Prefer the first resource with a ``.csv`` URL and a name containing ``name_substring``, falling back to the first
    in CSV format. Matching is case-insensitive. ``version`` is the modification time, or the revision time if blank.
    """

    def matches_name(resource: Column) -> Column:
        return lower(resource["url"]).endswith(".csv") & lower(
            resource["name"]
        ).contains(name_substring.lower())

    def matches_format(resource: Column) -> Column:
        return lower(resource["format"]) == "csv"

    selection = coalesce(
        _first_resource(matches_name, "name"), _first_resource(matches_format, "format")
    )
    return catalogs.select(
        "dataset",
        col("catalog").isNotNull().alias("reachable"),
        selection.alias("choice"),
    )


def _first_resource(predicate: Callable[[Column], Column], rule_name: str) -> Column:
    def extract_if_matched(resource: Column, index: Column) -> Column:
        modified = resource["last_modified"]
        metadata = struct(
            index.alias("resource_no"),
            resource["id"].alias("resource_id"),
            resource["url"].alias("url"),
            lit(rule_name).alias("matched_by"),
            when(modified != "", modified)
            .otherwise(resource["revision_timestamp"])
            .alias("version"),
        )
        return when(predicate(resource), metadata)

    return get(array_compact(transform("catalog.resources", extract_if_matched)), 0)


def preferred_resources(selections: DataFrame) -> DataFrame:
    """Return the selected resource for each dataset that has one."""
    return (
        selections.filter(col("choice").isNotNull())
        .select("dataset", "choice.*")
        .drop("version")
    )


def datasets_without_sheet(selections: DataFrame) -> DataFrame:
    """Return the datasets with no selected resource, along with the ``reason``."""
    reason = when(col("reachable"), "no CSV resource").otherwise("catalog unreachable")
    return selections.filter(col("choice").isNull()).select(
        "dataset", reason.alias("reason")
    )


def changed_resources(selections: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return pending downloads with a ``reason``: the dataset is ``new``, or its version has ``changed``."""
    pending = selections.join(_manifest_entries(manifest), "dataset", "left").filter(
        _needs_download()
    )
    reason = when(col("landed").isNull(), "new").otherwise("changed")
    return pending.withColumn("entry", _selected_entry()).select(
        "dataset", "entry.*", reason.alias("reason")
    )


def refresh_manifest(selections: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each dataset's ``status`` and manifest ``entry`` (null if none) after pending downloads complete.

    The status is unreachable, no_csv, refreshed or current. Only refreshed datasets get a new entry.
    """
    status = (
        when(~col("reachable").eqNullSafe(True), "unreachable")
        .when(col("choice").isNull(), "no_csv")
        .when(_needs_download(), "refreshed")
        .otherwise("current")
    )
    entry = when(_needs_download(), _selected_entry()).otherwise(col("landed"))
    joined = selections.join(_manifest_entries(manifest), "dataset", "full")
    return joined.select("dataset", status.alias("status"), entry.alias("entry"))


def _manifest_entries(manifest: DataFrame) -> DataFrame:
    return manifest.select("dataset", struct(*MANIFEST_FIELDS).alias("landed"))


def _selected_entry() -> Column:
    source_fields = ("choice.resource_id", "choice.version", "choice.url")
    return struct(
        *(col(field).alias(name) for field, name in zip(source_fields, MANIFEST_FIELDS))
    )


def _needs_download() -> Column:
    is_new_or_changed = col("landed").isNull() | ~col(
        "landed.last_modified"
    ).eqNullSafe(col("choice.version"))
    return col("choice").isNotNull() & is_new_or_changed
