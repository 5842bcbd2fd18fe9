"""Helpers to read incoming files as a stream and apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadrisk.folders import StoragePath
from roadrisk.schemas import TABLES
from roadrisk.sinks.warehouse import Release, Warehouse


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet directory or single file at ``path`` as a stream, using the schema of ``table``."""
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = str(path)
    # The file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if StoragePath(spark, path).is_file() else path
    )


def maintain(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Release, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch, with one release per batch.

    The query processes the available data and stops, unless ``every`` sets a trigger interval such as
    ``"5 minutes"``. Its checkpoint is stored in the warehouse. Each release records its batch id, so a batch that
    Spark replays after a restart is not applied twice.
    """
    marker_key = f"stream.{stream_name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.marker(marker_key) == batch_id:
            # A replayed batch must still be evaluated, or a stateful query will not commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.release() as release:
            process_batch(release, batch_df)
            release.markers[marker_key] = batch_id

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_once
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{stream_name}"
    ).start()
