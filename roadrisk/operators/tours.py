"""Optimise closed tours of any length with 2-opt, until no segment reversal lowers their cost.

Tours are split into blocks of consecutive stops, which are optimised in parallel. That leaves swaps between legs in
different blocks. Spark searches for these across all legs at once, and one task per tour applies a bounded number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from roadrisk.functions.columns import pushdown_barrier
from roadrisk.functions.geodesy import to_sphere_xyz_km
from roadrisk.operators.neighbours import CELL_TO_RADIUS_RATIO, join_within_radius
from roadrisk.operators.numbering import number_rows_per_group
from roadrisk.operators.route_search import UNITS_PER_KM
from roadrisk.operators.route_tasks import (
    STOP_COLUMNS,
    improve_block,
    partition_and_group,
    leg_km,
    leg_cost,
    leg_risk,
    rearrange_runs,
)
from roadrisk.session import checkpoint, materialise
from roadrisk.skew import LookupTable

_POSITION_KEY = ["_route", "stop_order"]


def improve_tours(paths: DataFrame, total_stops: int, stops_per_task: int) -> DataFrame:
    """Close ``paths`` into tours and optimise them. The incoming leg of each tour's first stop is its return leg."""
    blocks = paths.withColumn("_block", floor(col("stop_order") / stops_per_task))
    groups = partition_and_group(blocks, ["_route", "_block"], total_stops)
    improved = groups.applyInArrow(
        lambda block: improve_block(block, stops_per_task), blocks.schema
    )
    tours = checkpoint(improved.drop("_block"))
    overflow = tours.filter(col("stop_order") >= stops_per_task - 1)
    if not overflow.count():
        return tours
    sizes = LookupTable(
        overflow.groupBy("_route").agg(
            (F.max("stop_order").cast("bigint") + 1).alias("_size")
        )
    )
    optimised = _two_opt_across_blocks(sizes.join(tours, ["_route"]), stops_per_task)
    return sizes.join(tours, ["_route"], "left_anti").unionByName(
        optimised.drop("_size")
    )


def _two_opt_across_blocks(initial: DataFrame, stops_per_task: int) -> DataFrame:
    """Run 2-opt on each closed tour until convergence, applying up to ``stops_per_task`` swaps per iteration.

    After a change, only the adjacent legs are searched again. The loop ends when a full search finds no improvement.
    """
    tours = materialise(
        initial.select(
            *_POSITION_KEY,
            "_stop",
            "_size",
            "_weight",
            struct(*STOP_COLUMNS).alias("_from"),
        )
    )
    legs = active_legs = _with_outgoing_legs(tours)
    while True:
        swaps = materialise(_find_improving_swaps(active_legs, legs))
        if not swaps.isEmpty():
            tours = _apply_swaps(tours.drop("_at_cut"), swaps, stops_per_task)
            legs = _with_outgoing_legs(tours)
            active_legs = legs.filter(col("_at_cut"))
        elif active_legs is not legs:
            active_legs = legs
        else:
            break

    incoming_legs = legs.select(
        "_route",
        col("_next_stop").alias("_stop"),
        ((col("stop_order") + 1) % col("_size")).cast("int").alias("stop_order"),
        leg_km("_from", "_to").alias("leg_km"),
        leg_risk("_from", "_to").alias("leg_risk"),
    )
    return initial.drop("stop_order", "leg_km", "leg_risk").join(
        incoming_legs, ["_route", "_stop"]
    )


def _units(src: str, dst: str) -> Column:
    return leg_cost(leg_km(src, dst), leg_risk(src, dst), whole_units=True)


def _with_outgoing_legs(tours: DataFrame) -> DataFrame:
    """Join each stop to the next one and add the cost of its outgoing leg."""
    previous_order = pmod(col("stop_order") - 1, "_size")
    next_stops = tours.select("_route", previous_order, "_from", "_stop").toDF(
        *_POSITION_KEY, "_to", "_next_stop"
    )
    return materialise(
        tours.join(next_stops, _POSITION_KEY).withColumn(
            "units", _units("_from", "_to")
        )
    )


def _explode_leg_endpoints(legs: DataFrame, struct_col: str, vector: str) -> DataFrame:
    """Explode each leg into one ``struct_col`` row per direction, with the XYZ position of its ``near`` endpoint."""
    leg = col("stop_order").cast("bigint").alias("leg")
    directions = [
        struct(leg, "units", col(near).alias("near"), col(far).alias("far"))
        for near, far in (("_from", "_to"), ("_to", "_from"))
    ]
    endpoints = legs.select(
        "_route",
        "_size",
        "_weight",
        posexplode(array(*directions)).alias("direction", struct_col),
    )
    return endpoints.withColumns(
        to_sphere_xyz_km(f"{struct_col}.near.lon", f"{struct_col}.near.lat").columns(
            vector
        )
    )


def _find_improving_swaps(active_legs: DataFrame, legs: DataFrame) -> DataFrame:
    """Return each ``leg`` in ``active_legs`` that has an improving 2-opt swap, with its best ``partner``.

    A swap can only improve a tour if a new leg is cheaper than the old leg at the same stop, so a leg's cost bounds the
    search radius around its endpoints. Short and long legs use different grid cell sizes.
    """
    radius = (
        col("own.units")
        / UNITS_PER_KM
        / (1 + col("_weight") * col("own.near.risk") / 2)
        * (1 + 1e-6)
    )
    probes = materialise(
        _explode_leg_endpoints(active_legs.filter(col("units") > 0), "own", "_centre")
        .withColumn("_reach", radius)
        .withColumn("level", ceil(log(float(CELL_TO_RADIUS_RATIO), col("_reach") * 2)))
    )
    # Radii range from a metre to the Earth's diameter, so there are only a dozen grid levels to collect.
    levels = lit(
        [level for (level,) in probes.select("level").distinct().collect()]
    ).cast("array<bigint>")
    candidates = (
        _explode_leg_endpoints(legs, "other", "_at")
        .drop("_size", "_weight")
        .withColumn("level", explode(levels))
    )
    pairs = join_within_radius(
        candidates,
        probes,
        F.pow(lit(CELL_TO_RADIUS_RATIO), "level"),
        ["_route", "direction", "level"],
    )
    gain = (
        col("own.units")
        + col("other.units")
        - _units("own.near", "other.near")
        - _units("own.far", "other.far")
    )
    return (
        pairs.filter(col("own.leg") != col("other.leg"))
        .select(
            "_route",
            "_size",
            "own.leg",
            col("other.leg").alias("partner"),
            pushdown_barrier(gain).alias("gain"),
        )
        .filter(col("gain") > 0)
        .groupBy("_route", "_size", "leg")
        .agg(F.max(struct("gain", "partner")).alias("best"))
        .select("_route", "_size", "leg", "best.*")
    )


def _apply_swaps(tours: DataFrame, swaps: DataFrame, max_swaps: int) -> DataFrame:
    """Apply each tour's top ``max_swaps`` swaps by gain, flagging the stops at segment boundaries with ``_at_cut``."""
    route_type = tours.schema["_route"].dataType.simpleString()
    segments = (
        number_rows_per_group(swaps, "_route", [desc("gain"), "leg"], "_rank")
        .filter(col("_rank") < max_swaps)
        .groupBy("_route")
        .applyInArrow(
            rearrange_runs,
            f"_route {route_type}, entered_at bigint, left_at bigint, offset bigint",
        )
    )
    # Tours with no remaining swaps have no segments and keep their current order.
    joined = tours.join(
        _expand_segments_to_positions(segments, max_swaps), _POSITION_KEY, "left"
    )
    return materialise(
        joined.withColumn("stop_order", coalesce("_new_order", "stop_order")).drop(
            "_new_order"
        )
    )


def _expand_segments_to_positions(segments: DataFrame, chunk_size: int) -> DataFrame:
    """Explode segments in chunks to one row per stop, mapping its current ``stop_order`` to its ``_new_order``."""
    step = col("step")
    last_step = F.abs(col("left_at") - col("entered_at"))
    chunks = segments.withColumn(
        "first_step", explode(sequence(lit(0), last_step, lit(chunk_size)))
    )
    steps = sequence(
        "first_step", least(col("first_step") + (chunk_size - 1), last_step)
    )
    direction = when(col("left_at") < col("entered_at"), -1).otherwise(1)
    positions = chunks.repartition("_route", "offset", "first_step").withColumn(
        "step", explode(steps)
    )
    return positions.select(
        "_route",
        (col("entered_at") + direction * step).alias("stop_order"),
        (col("offset") + step).alias("_new_order"),
        ((step == 0) | (step == last_step)).alias("_at_cut"),
    ).hint("merge")
