"""Streaming jobs for monthly sheets and counts. See :func:`roadrisk.streaming.runner.maintain` for ``every``."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadrisk.jobs.staging import CLEAN, promote_loads
from roadrisk.operators.areas import AreaIndex
from roadrisk.operators.rates import (
    DEFAULT_PRIOR,
    Prior,
    area_event_rates,
    rates_from_totals,
)
from roadrisk.sinks.warehouse import Release, Warehouse
from roadrisk.streaming.runner import maintain

AREA_RATES = "area_event_rates"


def stream_monthly_clean(
    sheets: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    as_of: date | None = None,
) -> StreamingQuery:
    """Promote each new load to the clean table. A load must arrive complete, in a single file.

    Staging rows expire relative to ``as_of``, which defaults to the UTC date on which the batch runs.
    """

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        promote_loads(release, batch_df, as_of or datetime.now(UTC).date())

    return maintain(sheets, warehouse, CLEAN, process_batch, every)


def stream_area_event_rates(
    monthly: DataFrame,
    areas: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    prior: Prior = DEFAULT_PRIOR,
) -> StreamingQuery:
    """Maintain event rates per district. Batch totals are added to the stored totals, so the prior is applied once."""
    area_index = AreaIndex(areas, attributes=["admin2_name"])

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        batch_totals = area_event_rates(batch_df, area_index)
        release.upsert(
            AREA_RATES,
            batch_totals,
            ["admin2"],
            lambda df: rates_from_totals(df, prior),
        )

    return maintain(
        monthly.select("longitude", "latitude", "events"),
        warehouse,
        AREA_RATES,
        process_batch,
        every,
    )
