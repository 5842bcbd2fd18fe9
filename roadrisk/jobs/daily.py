"""Daily workflow that computes risk scores and a route from raw events and monthly counts."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct, lit, xxhash64

from roadrisk.jobs.events import MONTHLY_EVENTS
from roadrisk.jobs.exports import LAST_TWELVE_MONTHS
from roadrisk.jobs.layers import ENRICHED_MONTHLY, PROXIMITY, write_proximity_view
from roadrisk.jobs.risk import (
    PLANNED_ROUTE,
    RISK_SCORES,
    ROUTE_STOPS,
    area_counts,
    road_risk_scores,
    plan_route_from_counts,
)
from roadrisk.operators.areas import AreaIndex, enrich_with_areas
from roadrisk.operators.events import MONTHLY_ORDER, events_to_monthly
from roadrisk.operators.rates import event_rates
from roadrisk.operators.reports import trailing_monthly_totals
from roadrisk.operators.roads import filter_lines_by_class
from roadrisk.sinks.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

INPUT_TABLES = ("events_raw", "area_months", "admin_areas", "road_segments")

_RUN = "daily_refresh.run"
_STEPS_DONE = "daily_refresh.steps_done"


@dataclass
class DailyRefresh:
    """A six-step workflow over the :data:`INPUT_TABLES`. Each step replaces its output atomically.

    Each step's release also records the run's progress. An incomplete run is resumed if the date and the input files
    (path, size and modification time) are unchanged. Otherwise the workflow starts from the first step.
    """

    events: DataFrame
    monthly: DataFrame
    areas: DataFrame
    roads: DataFrame
    as_of: date

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Run or resume the workflow, and return the result of :func:`summarise_outputs`."""
        steps = (
            self.total_events,
            self.total_recent_months,
            self.enrich_monthly,
            self.link_events_to_roads,
            self.score_roads,
            self.plan_route,
        )
        fingerprint = self._identity()
        completed_steps = (
            warehouse.marker(_STEPS_DONE) % len(steps)
            if warehouse.marker(_RUN) == fingerprint
            else 0
        )
        for step_number, step in enumerate(
            steps[completed_steps:], completed_steps + 1
        ):
            log.info("Step %d of %d: %s", step_number, len(steps), step.__name__)
            with warehouse.release() as release:
                step(release)
                release.markers.update({_RUN: fingerprint, _STEPS_DONE: step_number})
        return summarise_outputs(warehouse)

    def total_events(self, release: Release) -> None:
        release.replace(
            MONTHLY_EVENTS, events_to_monthly(self.events).orderBy(*MONTHLY_ORDER)
        )

    def total_recent_months(self, release: Release) -> None:
        release.replace(
            LAST_TWELVE_MONTHS, trailing_monthly_totals(self.monthly, self.as_of)
        )

    def enrich_monthly(self, release: Release) -> None:
        release.replace(
            ENRICHED_MONTHLY, enrich_with_areas(self.monthly, self._area_index)
        )

    def link_events_to_roads(self, release: Release) -> None:
        write_proximity_view(release, self.events, self.roads)

    def score_roads(self, release: Release) -> None:
        rates = event_rates(area_counts(release.read(ENRICHED_MONTHLY)))
        release.replace(
            RISK_SCORES, road_risk_scores(self.roads, self._area_index, rates)
        )

    def plan_route(self, release: Release) -> None:
        lines = filter_lines_by_class(self.roads, limit=ROUTE_STOPS)
        nearby_events = release.read(PROXIMITY).join(
            broadcast(lines.select("road_id")), "road_id", "left_semi"
        )
        counts = nearby_events.groupBy("road_id").agg(count("event_id").alias("events"))
        release.replace(PLANNED_ROUTE, plan_route_from_counts(lines, counts))

    @cached_property
    def _area_index(self) -> AreaIndex:
        return AreaIndex(self.areas)

    def _identity(self) -> str:
        """Return a fingerprint of the run's inputs. If any is not file-backed, it is random and never matches."""
        files_by_table = [
            table.inputFiles()
            for table in (self.events, self.monthly, self.areas, self.roads)
        ]
        if not all(files_by_table):
            return uuid.uuid4().hex
        input_files = self.events.sparkSession.read.load(
            [unquote(path) for paths in files_by_table for path in paths], "binaryFile"
        )
        metadata_hash = xxhash64("path", "length", "modificationTime").cast(
            "decimal(38, 0)"
        )
        return f"{self.as_of} {input_files.agg(F.sum(metadata_hash)).first()[0]}"


def summarise_outputs(warehouse: Warehouse) -> DataFrame:
    """Return one row per ``job`` with its output table's ``row_count`` and a ``total`` for day-over-day comparison."""
    totals: dict[str, tuple[str, Column]] = {
        "events_to_monthly": (MONTHLY_EVENTS, F.sum("events")),
        "last_twelve_months_view": (LAST_TWELVE_MONTHS, F.sum("events")),
        "enrich_monthly_with_areas": (ENRICHED_MONTHLY, F.sum("events")),
        "events_near_primary_roads": (PROXIMITY, count_distinct("road_id")),
        "update_road_risk_scores": (RISK_SCORES, F.sum("risk")),
        "plan_route": (PLANNED_ROUTE, F.sum("events")),
    }
    summaries = (
        warehouse.read(table).agg(
            lit(job).alias("job"),
            count("*").alias("row_count"),
            total.cast("double").alias("total"),
        )
        for job, (table, total) in totals.items()
    )
    return reduce(DataFrame.unionByName, summaries).fillna(0.0, "total")
