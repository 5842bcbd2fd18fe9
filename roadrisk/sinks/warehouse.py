"""Atomic publishing of Parquet tables.

Overwriting a directory in place leaves it unreadable if the job fails midway, and cannot update two tables atomically.
Instead, every write goes to a new directory, and a small numbered manifest lists the directories of each table::

    <root>/<table>/<version>/part-*.parquet
    <root>/_releases/<number>.json

Incrementally loaded tables are partitioned by a :class:`RangePartitioning`, with partition bounds stored in the
manifest. Each batch then reads and rewrites only the partitions it overlaps.

Files are never overwritten or deleted, so a reader's snapshot stays valid for as long as it is needed. A warehouse
supports one writer at a time; a concurrent writer fails rather than overwriting the other's changes.
"""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, regexp_extract, spark_partition_id
from pyspark.sql.types import StructType

from roadrisk.errors import MissingTableError
from roadrisk.folders import StoragePath
from roadrisk.session import checkpoint, new_run_path
from roadrisk.skew import LookupTable, get_shuffle_partitions, skew_aware_sort

log = logging.getLogger(__name__)

_IDENTIFIER = "[A-Za-z_][A-Za-z0-9_]*"
_TABLE_NAME = re.compile(rf"{_IDENTIFIER}(\.{_IDENTIFIER})?")

# Upper limits on the range partitions per write, and on the min/max spans that summarize a batch for partition pruning.
_RANGES_PER_WRITE = 1024
_SPANS_PER_BATCH = 8192


class RangePartitioning(NamedTuple):
    """A table's partitioning scheme. ``position`` is a non-null integer expression derived from the table's key.

    By default, positions are split into ranges of similar size. ``by_value`` creates one partition per value instead,
    which suits low-cardinality values, such as months, when the input is already sorted by them. Set ``partitioned``
    if the input is already range-partitioned, to reuse its ranges and avoid another shuffle.
    """

    position: Column
    by_value: bool = False
    partitioned: bool = False


def check_table_name(name: str) -> str:
    """Return ``name`` if it is one plain identifier, or two joined by a dot; otherwise raise ``ValueError``."""
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"Not a valid table name: {name!r}")
    return name


class Warehouse:
    """A directory of published tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, new_run_path(spark))

    def exists(self, table: str) -> bool:
        return self._latest().exists(table)

    def read(self, table: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self._latest().read(table)

    def location(self, name: str) -> str:
        """Return the most recently written directory of a table or export."""
        return self._latest().paths(name)[-1]

    def paths_in_use(self) -> list[str]:
        """List the directories of current tables and exports. Other versions can be deleted once they have no readers."""
        latest = self._latest()
        return [path for name in latest.tables for path in latest.paths(name)]

    def marker(self, name: str) -> str | int | None:
        """Return the progress marker last stored under ``name`` in :attr:`Release.markers`."""
        return self._latest().markers.get(name)

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically replace the given tables and return the stored versions."""
        for table in tables:
            check_table_name(table)
        with self.release() as release:
            return {table: release.replace(table, df) for table, df in tables.items()}

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace one table and return the stored version."""
        return self.publish({table: df})[table]

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage changes and commit them atomically when the block exits. Nothing is committed if it raises."""
        release = self._latest()
        yield release
        manifest = json.dumps({"tables": release.tables, "markers": release.markers})
        self._release_file(release.number + 1).create_text(manifest)

    def _release_file(self, number: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/_releases/{number:010d}.json")

    def _latest(self) -> Release:
        # Release numbers are contiguous, so an exponential search finds the latest without listing every manifest.
        upper = 1
        while self._release_file(upper).exists():
            upper *= 2
        number = (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._release_file(n).exists(),
            )
            - 1
        )
        manifest = (
            json.loads(self._release_file(number).read_text())
            if number
            else {"tables": {}, "markers": {}}
        )
        return Release(self, number, manifest["tables"], manifest["markers"])


class Release:
    """A pending warehouse version. Changes are written immediately and can be read here before they are committed."""

    def __init__(self, warehouse: Warehouse, number: int, tables: dict, markers: dict):
        self._spark = warehouse.spark
        self._root = warehouse.root
        self.number = number
        self.tables = tables
        self.markers = markers

    def exists(self, table: str) -> bool:
        return table in self.tables

    def paths(self, table: str) -> list[str]:
        return [f"{self._root}/{folder}" for folder in self._folders(table)]

    def read(self, table: str) -> DataFrame:
        return self._read(table, self._folders(table))

    def read_near(
        self, table: str, batch: DataFrame, partitioning: RangePartitioning
    ) -> DataFrame:
        """Read only the partitions that may share keys with ``batch``. File listing is skipped for the rest."""
        return self._read(table, self._folders_near(table, batch, partitioning))

    def read_new(self, table: str) -> DataFrame:
        """Read only the data written to a table in this release."""
        prefix = f"{table}/{self.number + 1:010d}-"
        return self._read(
            table,
            [folder for folder in self._folders(table) if folder.startswith(prefix)],
        )

    def replace(
        self, table: str, df: DataFrame, partitioning: RangePartitioning | None = None
    ) -> DataFrame:
        """Replace a table with ``df`` and return the stored version. Empty input gives an empty table with its schema."""
        self.tables.pop(table, None)
        self._write(table, df, partitioning)
        return self.read(table)

    def append(
        self, table: str, df: DataFrame, partitioning: RangePartitioning | None = None
    ) -> None:
        """Append rows to a table, creating it if needed. Columns missing from either side are filled with nulls."""
        if self.exists(table):
            df = self._read(table, []).unionByName(df, allowMissingColumns=True)
        self._write(table, df, partitioning)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        partitioning: RangePartitioning | None = None,
    ) -> None:
        """Upsert rows into a table on non-null ``keys``, creating it if needed.

        ``merge`` receives the union of existing and incoming rows and reduces it to one row per key. Without it,
        incoming rows replace existing ones. Only directories that contain an incoming key are rewritten.
        """
        affected_folders = []
        if self.exists(table):
            df = checkpoint(df)
            incoming_keys = LookupTable(df.select(*keys).distinct())
            candidates = self._with_folder(
                table, self._folders_near(table, df, partitioning)
            )
            affected_folders = self._folders_of(
                incoming_keys.join(
                    candidates.select(*keys, "_folder"), keys, "left_semi"
                )
            )
            existing_df = self._read(table, affected_folders)
            retained_df = (
                existing_df
                if merge
                else incoming_keys.join(existing_df, keys, "left_anti")
            )
            df = retained_df.unionByName(df, allowMissingColumns=True)
        self._write(table, merge(df) if merge else df, partitioning, affected_folders)

    def delete(self, table: str, condition: Column) -> None:
        """Delete rows where ``condition`` is true, rewriting only the affected directories."""
        if affected_folders := self._folders_of(
            self._with_folder(table, self._folders(table)).filter(condition)
        ):
            self._write(
                table,
                self._read(table, affected_folders).filter(~condition.eqNullSafe(True)),
                replaced=affected_folders,
            )

    def export(
        self, name: str, write: Callable[[str], None], keep_earlier: bool = False
    ) -> str:
        """Export to a new directory in any format using ``write``. Replaces previous exports unless ``keep_earlier``."""
        folder = self._new_folder(name)
        write(f"{self._root}/{folder}")
        retained_folders = (
            self.tables[name]["paths"] if keep_earlier and self.exists(name) else []
        )
        self.tables[name] = {"paths": [*retained_folders, folder]}
        return self.paths(name)[-1]

    def _new_folder(self, name: str) -> str:
        folder = (
            f"{check_table_name(name)}/{self.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        )
        log.info("Writing %s to %s/%s", name, self._root, folder)
        return folder

    def _write(
        self,
        table: str,
        df: DataFrame,
        partitioning: RangePartitioning | None = None,
        replaced: Sequence[str] = (),
    ) -> None:
        """Write ``df`` to a table and remove the ``replaced`` directories from its manifest entry."""
        folder = self._new_folder(table)
        previous_entry = self.tables.get(table, {})
        ranges = dict.fromkeys(previous_entry.get("paths", [])) | previous_entry.get(
            "ranges", {}
        )
        for name in replaced:
            del ranges[name]
        if partitioning:
            partition_bounds = self._write_parts(
                f"{self._root}/{folder}", df, partitioning
            )
            ranges |= {
                f"{folder}/_part={partition_id}": bounds
                for partition_id, bounds in sorted(partition_bounds.items())
            }
        else:
            df.write.parquet(f"{self._root}/{folder}")
            ranges[folder] = None
        known_ranges = {name: bounds for name, bounds in ranges.items() if bounds}
        self.tables[table] = {
            "paths": list(ranges) or [folder],
            "ranges": known_ranges,
            "schema": df.schema.jsonValue(),
        }

    def _write_parts(
        self, path: str, df: DataFrame, partitioning: RangePartitioning
    ) -> dict[int, list[int]]:
        """Write partition directories under ``path`` and return the min and max position of each."""
        position = partitioning.position
        if partitioning.by_value:
            df.withColumn("_part", position).write.partitionBy("_part").parquet(path)
            values = (
                int(str(folder).rpartition("=")[2])
                for folder in StoragePath(self._spark, f"{path}/_part=*").matches()
            )
            return {value: [value, value] for value in values}
        partition_id = floor(
            spark_partition_id()
            / math.ceil(get_shuffle_partitions(self._spark) / _RANGES_PER_WRITE)
        )
        if partitioning.partitioned:
            sorted_df = skew_aware_sort(
                df.withColumn("_part", partition_id),
                "_part",
                position,
                within_partitions=True,
            )
        else:
            sorted_df = skew_aware_sort(df, position).withColumn("_part", partition_id)
        sorted_df.write.partitionBy("_part").parquet(path)
        written_df = self._spark.read.schema(sorted_df.schema).parquet(path)
        bounds_df = written_df.groupBy("_part").agg(F.min(position), F.max(position))
        return {partition_id: bounds for partition_id, *bounds in bounds_df.collect()}

    def _folders(self, table: str) -> list[str]:
        if not self.exists(table):
            raise MissingTableError(f"No table {table} in {self._root}")
        return self.tables[table]["paths"]

    def _folders_near(
        self, table: str, batch: DataFrame, partitioning: RangePartitioning | None
    ) -> list[str]:
        """Return the directories whose bounds overlap the positions in ``batch``, plus those without bounds."""
        folders = self._folders(table)
        ranges = self.tables[table].get("ranges")
        if not (partitioning and ranges):
            return folders
        lows, highs = zip(*ranges.values())
        position = partitioning.position
        bucket_width = (max(highs) - min(lows)) // _SPANS_PER_BATCH + 1
        buckets = batch.filter(position.between(min(lows), max(highs))).groupBy(
            floor(position / bucket_width)
        )
        spans = sorted(
            (end, start)
            for _, start, end in buckets.agg(F.min(position), F.max(position)).collect()
        )

        def overlaps_batch(low: int, high: int) -> bool:
            index = bisect_left(spans, (low,))
            return index < len(spans) and spans[index][1] <= high

        return [
            folder
            for folder in folders
            if folder not in ranges or overlaps_batch(*ranges[folder])
        ]

    def _read(self, table: str, folders: Sequence[str]) -> DataFrame:
        if "schema" not in self.tables[table]:
            raise MissingTableError(f"{table} is an export, not a table")
        reader = self._spark.read.schema(
            StructType.fromJson(self.tables[table]["schema"])
        )
        return reader.parquet(*(f"{self._root}/{folder}" for folder in folders))

    def _with_folder(self, table: str, folders: Sequence[str]) -> DataFrame:
        folder = regexp_extract(
            "_metadata.file_path", r"([^/]+/\d+-\p{XDigit}+(/_part=[^/]+)?)/[^/]+$", 1
        )
        return self._read(table, folders).withColumn("_folder", folder)

    @staticmethod
    def _folders_of(df: DataFrame) -> list[str]:
        """Return the distinct ``_folder`` values in ``df``, a subset of the directories in the manifest."""
        return sorted(folder for (folder,) in df.select("_folder").distinct().collect())
