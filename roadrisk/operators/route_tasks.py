"""Arrow grouped-map functions that apply :mod:`roadrisk.operators.route_search` to one group of stops.

Each group's table contains the stop id in ``_stop``, its ``lon``, ``lat`` and ``risk``, and the route's ``_weight``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from roadrisk.functions.geodesy import haversine_km
from roadrisk.operators.route_search import (
    UNITS_PER_KM,
    Stops,
    greedy_prefix_segments,
    apply_leg_swaps,
    greedy_order,
    improve_tour,
)

STOP_COLUMNS = ("lon", "lat", "risk")

# Maximum number of stops that a task processes at once (tens of megabytes).
MAX_STOPS_PER_TASK = 250_000

_MIN_STOPS_PER_TASK = 300
_LEG_FIELDS = "stop_order int, leg_km double, leg_risk double"


def partition_and_group(
    stops: DataFrame, keys: Sequence[str], approx_count: int
) -> GroupedData:
    """Repartition and group stops by ``keys``. Planning is CPU-bound, so partitions are sized by rows, not bytes."""
    parallelism = stops.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        approx_count // MAX_STOPS_PER_TASK,
        min(approx_count // _MIN_STOPS_PER_TASK, parallelism),
        1,
    )
    return stops.repartition(num_partitions, *keys).groupBy(*keys)


def leg_km(a: str, b: str) -> Column:
    """Return the haversine distance between two structs of ``lon``, ``lat`` and ``risk``."""
    return haversine_km(f"{a}.lon", f"{a}.lat", f"{b}.lon", f"{b}.lat")


def leg_risk(a: str, b: str) -> Column:
    return (col(f"{a}.risk") + col(f"{b}.risk")) / 2


def leg_cost(km: Column, risk: Column, whole_units: bool = False) -> Column:
    """Return the risk-weighted cost of a leg, quantised to integer units if ``whole_units`` is set."""
    cost = km * (1 + col("_weight") * risk)
    return floor(cost * UNITS_PER_KM) if whole_units else cost


def planned_route_schema(stops: DataFrame) -> StructType:
    return StructType([*stops.schema, *StructType.fromDDL(_LEG_FIELDS)])


def walk_neighbourhood(candidates: pa.Table, start: int, whole_units: bool) -> pa.Table:
    """Return a route's next greedy steps that can be confirmed from the stops within ``_reach`` of its ``_head``.

    On the first pass the route has no head yet, and begins at index ``start`` among the candidates.
    """
    candidates = candidates.sort_by("_stop")
    if "_head" not in candidates.column_names:
        stops = _stops_from_table(candidates, whole_units)
        order = greedy_order(stops, start % candidates.num_rows)
        return _with_legs(candidates, stops, order, origin=order[0], first_number=0)
    head = candidates["_head"][0].as_py()
    radius_km = candidates["_reach"][0].as_py()
    candidates = candidates.drop_columns(["_head", "_reach"])
    stops = _stops_from_table(candidates, whole_units, head)
    centre = candidates.num_rows
    order = np.concatenate(
        list(greedy_prefix_segments(stops, centre, np.arange(centre), radius_km))
    )
    return _with_legs(
        candidates, stops, order, origin=centre, first_number=head["stop_order"] + 1
    )


def improve_block(block: pa.Table, block_size: int) -> pa.Table:
    """Optimise a block of up to ``block_size`` consecutive tour stops with 2-opt.

    If the first block is not full, it is the whole tour, and its first stop's inbound leg is the return leg. Any other
    block keeps both endpoints fixed, and its first stop's inbound leg cannot be determined here.
    """
    block = block.sort_by("stop_order")
    first_number = block["stop_order"][0].as_py()
    stops = _stops_from_table(block, whole_units=True)
    order = improve_tour(
        stops,
        np.arange(len(block)),
        closed=first_number == 0 and len(block) < block_size,
    )
    return _with_legs(
        block.drop_columns(["stop_order", "leg_km", "leg_risk"]),
        stops,
        order,
        order[-1],
        first_number,
    )


def rearrange_runs(exchanges: pa.Table) -> pa.Table:
    """Apply 2-opt swaps to a long tour without loading its stops, returning each segment's new offset and direction."""
    exchanges = exchanges.sort_by("_rank")
    legs = np.column_stack(
        [exchanges["leg"].to_numpy(), exchanges["partner"].to_numpy()]
    )
    ends = np.union1d(legs, exchanges["_size"][0].as_py() - 1)
    bounds = np.column_stack([np.append(0, ends[:-1] + 1), ends]).ravel()
    # In a reduced tour of only the segment endpoints, the cut after segment r is leg 2r + 1.
    entry_pos, exit_pos = (
        bounds[apply_leg_swaps(len(bounds), 2 * np.searchsorted(ends, legs) + 1)]
        .reshape(-1, 2)
        .T
    )
    lengths = np.abs(exit_pos - entry_pos) + 1
    route = exchanges["_route"].take(np.zeros(len(lengths), dtype=int))
    return pa.table(
        {
            "_route": route,
            "entered_at": entry_pos,
            "left_at": exit_pos,
            "offset": lengths.cumsum() - lengths,
        }
    )


def _stops_from_table(
    table: pa.Table, whole_units: bool, head: dict | None = None
) -> Stops:
    columns = (
        np.append(table[name].to_numpy(), head[name] if head else [])
        for name in ("lon", "lat", "risk")
    )
    return Stops(*columns, table["_weight"][0].as_py(), whole_units)


def _with_legs(
    table: pa.Table, stops: Stops, order: np.ndarray, origin: int, first_number: int
) -> pa.Table:
    previous = np.append(origin, order[:-1])
    return (
        table.take(order)
        .append_column(
            "stop_order", pa.array(np.arange(len(order)) + first_number, pa.int32())
        )
        .append_column("leg_km", pa.array(stops.km(previous, order)))
        .append_column("leg_risk", pa.array(stops.mean_risk(previous, order)))
    )
