"""Road risk in events per metre, either *predicted* from district rates or *observed* from nearby events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    inline,
    lit,
    percentile_approx,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from roadrisk.functions.dates import month_index
from roadrisk.operators.areas import (
    AreaIndex,
    ensure_area_index,
    join_roads_to_regions,
    join_roads_to_areas,
)
from roadrisk.operators.events import get_current_events
from roadrisk.operators.numbering import number_rows
from roadrisk.operators.profiles import QUANTILE_ACCURACY
from roadrisk.operators.proximity import DEFAULT_RADIUS_M, road_event_counts
from roadrisk.operators.rates import DEFAULT_PRIOR, Prior, area_event_rates
from roadrisk.operators.roads import per_metre, with_measures
from roadrisk.schemas import POSITION
from roadrisk.session import checkpoint
from roadrisk.skew import LookupTable


def attach_rates(
    df: DataFrame, rates: DataFrame, join_key: str = "admin2"
) -> DataFrame:
    """Left join ``pred_rate`` on ``join_key``, leaving it null for unmatched rows."""
    return LookupTable(rates.select(join_key, "pred_rate")).join(
        df, [join_key], "left", costly=True
    )


def predicted_road_risk(
    roads: DataFrame, areas: DataFrame | AreaIndex, rates: DataFrame
) -> DataFrame:
    """Score each intersecting road-area pair as the area's ``pred_rate`` divided by the road's full length.

    A missing rate stays null but gives a ``risk`` of 0. Roads without a line geometry have null measures and risk.
    """
    roads_with_rates = attach_rates(join_roads_to_areas(roads, areas), rates)
    return roads_with_rates.withColumn(
        "risk", per_metre(coalesce("pred_rate", lit(0.0)))
    )


def road_segment_risk(
    roads: DataFrame,
    areas: DataFrame | AreaIndex,
    monthly: DataFrame,
    prior: Prior = DEFAULT_PRIOR,
) -> DataFrame:
    """Fit district rates to monthly counts and apply them to roads with :func:`predicted_road_risk`."""
    areas = ensure_area_index(areas)
    return predicted_road_risk(roads, areas, area_event_rates(monthly, areas, prior))


def event_based_road_risk(
    lines: DataFrame,
    areas: DataFrame | AreaIndex,
    events: DataFrame,
    prior: Prior = DEFAULT_PRIOR,
) -> DataFrame:
    """Score each road by the highest rate among the ``areas`` it intersects, fitting rates directly to current events.

    Unlike rates from the monthly sheets, this counts zero-event months between the first and last event, and
    distinguishes areas that share a name.
    """
    areas = ensure_area_index(areas)
    month = month_index("event_date")
    locations = checkpoint(
        get_current_events(events)
        .groupBy(*POSITION)
        .agg(
            count("*").alias("events"),
            F.min(month).alias("first"),
            F.max(month).alias("last"),
        )
    )
    (num_months,) = locations.agg(F.max("last") - F.min("first") + 1).first()
    area_totals = (
        areas.locate(locations, "inner")
        .groupBy("area_id")
        .agg(F.sum("events").alias("total_events"))
    )
    road_rates = (
        LookupTable(area_totals)
        .join(areas.met_by(lines), ["area_id"], "left", costly=True)
        .groupBy("road_id")
        .agg(count("*").alias("areas"), F.max("total_events").alias("total_events"))
        .withColumn("pred_rate", prior.posterior_mean(months=lit(num_months)))
    )
    scored = (
        with_measures(lines)
        .join(road_rates, "road_id", "left")
        .fillna(0, ["areas", "pred_rate"])
    )
    return scored.select(
        "road_id",
        "areas",
        "pred_rate",
        "length_m",
        per_metre("pred_rate").alias("risk"),
    )


def risk_from_counts(roads: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each road's nearby ``events`` from ``counts`` (0 if unmatched), midpoint, length and events per metre."""
    scored = (
        with_measures(roads.select("road_id", "geom"))
        .join(counts, "road_id", "left")
        .fillna(0, "events")
    )
    return scored.select(
        "road_id", "events", "lon", "lat", "length_m", per_metre("events").alias("risk")
    )


def observed_road_risk(
    roads: DataFrame, events: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Compute :func:`risk_from_counts` from all event rows within ``radius_m``, regardless of date."""
    return risk_from_counts(roads, road_event_counts(events, roads, radius_m))


def regional_road_risk(
    lines: DataFrame, areas: DataFrame | AreaIndex, events: DataFrame
) -> DataFrame:
    """Return :func:`observed_road_risk` with one row per named region (``admin1_name``) that the road intersects."""
    return observed_road_risk(lines, events).join(
        join_roads_to_regions(lines, areas), "road_id"
    )


def riskiest_roads(
    scored: DataFrame, by: str = "admin1_name", n: int = 10
) -> DataFrame:
    """Return each group's top ``n`` roads by risk, with a ``ranking``. Tasks apply the limit before the shuffle."""
    ranking = row_number().over(Window.partitionBy(by).orderBy(desc("risk"), "road_id"))
    return scored.withColumn("ranking", ranking).filter(col("ranking") <= n)


def risk_class_breaks(
    scored: DataFrame, percentiles: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Compute approximate quantiles of the positive risks, as equal-count class breaks for a map legend."""
    quantiles = percentile_approx(
        "risk", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    summary = scored.filter(col("risk") > 0).agg(
        count("*").alias("roads"), quantiles.alias("risk")
    )
    breaks = inline(arrays_zip(lit(list(percentiles)).alias("percent"), "risk"))
    return summary.select("roads", breaks).select("percent", "roads", "risk")


def compare_risks(predicted: DataFrame, observed: DataFrame) -> DataFrame:
    """Return a single row of metrics comparing each road's maximum predicted risk with its observed risk.

    ``missed_roads`` counts roads with observed events but zero predicted risk. ``rank_correlation`` is Spearman's
    coefficient, using average ranks for ties; it is null if either risk is constant.
    """
    pairs = observed.select("road_id", col("risk").alias("observed")).join(
        predicted.groupBy("road_id").agg(F.max("risk").alias("predicted")), "road_id"
    )
    # Rank both risks in one sort. This offsets the predicted ranks by a constant, which does not affect correlation.
    keys = ("kind", "risk")
    ranked = number_rows(
        pairs.unpivot("road_id", ["observed", "predicted"], *keys),
        [*keys, "road_id"],
        "rank",
    )
    mean_ranks = LookupTable(
        ranked.groupBy(*keys).agg(((F.min("rank") + F.max("rank")) / 2).alias("rank"))
    )
    road_ranks = (
        mean_ranks.join(ranked.drop("rank"), keys)
        .groupBy("road_id")
        .agg(
            *(
                F.max(when(col("kind") == kind, col(name))).alias(f"{kind}_{name}")
                for kind in ("observed", "predicted")
                for name in ("risk", "rank")
            )
        )
    )
    stddev_product = stddev_pop("observed_rank") * stddev_pop("predicted_rank")
    return road_ranks.agg(
        count("*").alias("roads"),
        count_if((col("predicted_risk") == 0) & (col("observed_risk") > 0)).alias(
            "missed_roads"
        ),
        try_divide(covar_pop("observed_rank", "predicted_rank"), stddev_product).alias(
            "rank_correlation"
        ),
    )
