"""One-month-ahead forecasts and their out-of-sample errors.

Histories are aggregated to one row per area and month before any window, so windows run over months, not raw rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expm1,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    unix_date,
    zip_with,
)

from roadrisk.functions.columns import pushdown_barrier
from roadrisk.functions.dates import month_index
from roadrisk.functions.negative_binomial import gamma_poisson_tail
from roadrisk.operators.rates import (
    DEFAULT_PRIOR,
    TOTAL_COLUMNS,
    Prior,
    aggregate_counts,
    filter_valid_counts,
)
from roadrisk.session import checkpoint
from roadrisk.skew import LookupTable

# District forecasts: the candidate discount factors (a month's weight relative to the next month), and the weight of
# the full-history baseline rate.
DISCOUNT_FACTORS = (0.3, 0.45, 0.6, 0.75, 0.9)
_BASELINE_WEIGHT = 0.1

# Road forecasts: the monthly discount factor, the resolution of the rate bands used for calibration, and the number of
# zero-error pseudo-observations added to each band.
_EXPOSURE_DISCOUNT = 0.85
_BANDS_PER_DOUBLING = 2
_PRIOR_TRIALS = 50

SURGE_PROBABILITY_THRESHOLD = 0.005


def _dated_counts(monthly: DataFrame) -> DataFrame:
    return filter_valid_counts(monthly).filter(col("month_start").isNotNull())


def _area_history_window() -> WindowSpec:
    return Window.partitionBy("admin2").orderBy(unix_date("month_start"))


def _discounted_past_sums(
    values: Column, months: Column, discount: Column | float
) -> Column:
    """Return the exponentially discounted sum of all earlier ``values`` for each of the ascending calendar ``months``.

    The previous month has weight 1. Each sum is computed incrementally from the last, so any history length works.
    """

    def append_next_sum(sums: Column, i: Column) -> Column:
        gap_months = get(months, i + 1) - get(months, i) - 1
        return array_append(
            sums,
            (get(sums, i) * discount + get(values, i)) * F.pow(discount, gap_months),
        )

    num_months = size(months)
    return aggregate(
        F.slice(sequence(lit(0), num_months), 1, num_months - 1),
        array(lit(0.0)),
        append_next_sum,
    )


def _preceding_totals() -> dict[str, Column]:
    """Return the area's running totals over strictly earlier months. They are null in its first month."""
    preceding_window = _area_history_window().rangeBetween(
        Window.unboundedPreceding, -1
    )
    return {name: F.sum(name).over(preceding_window) for name in TOTAL_COLUMNS}


def _preceding_rate(prior: Prior) -> Column:
    return prior.posterior_mean(**_preceding_totals())


def surge_alerts(
    monthly: DataFrame,
    prior: Prior = DEFAULT_PRIOR,
    below: float = SURGE_PROBABILITY_THRESHOLD,
) -> DataFrame:
    """Return the rows whose count has a tail probability less than ``below``, given the area's earlier months.

    ``tail_probability`` is the predictive probability of at least that many events. An area's first month never alerts.
    """
    if not 0 < below <= 0.1:
        raise ValueError("below must be positive and at most 0.1")
    counts = _dated_counts(monthly).select("row_id", "admin2", "month_start", "events")
    histories = (
        aggregate_counts(counts, "admin2", "month_start")
        .withColumns(_preceding_totals())
        .filter(col("months") > 0)
    )
    predicted = (
        LookupTable(histories)
        .join(counts, ["admin2", "month_start"])
        .withColumn("pred_rate", prior.posterior_mean())
    )
    # A count within half a standard deviation of the mean is never rare, so most rows can skip the tail probability.
    stddev = sqrt(col("pred_rate") * (1 + 1 / prior.rate()))
    candidates = predicted.filter(col("events") > col("pred_rate") + stddev / 2)
    tail_probability = gamma_poisson_tail(col("events"), prior.shape(), prior.rate())
    scored = candidates.select(
        *counts.columns,
        "pred_rate",
        pushdown_barrier(tail_probability).alias("tail_probability"),
    )
    return scored.filter(col("tail_probability") < below)


def backtest_rates(monthly: DataFrame, prior: Prior = DEFAULT_PRIOR) -> DataFrame:
    """Return monthly error metrics for predicting each row with the rate estimated from its area's earlier months."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("months") * value) / F.sum("months")

    predicted = aggregate_counts(
        _dated_counts(monthly), "admin2", "month_start", "events"
    ).withColumn("rate", _preceding_rate(prior))
    error = col("events") - col("rate")
    return predicted.groupBy("month_start").agg(
        F.sum("months").alias("scored"),
        sqrt(weighted_mean(error * error)).alias("rmse"),
        weighted_mean(F.abs(error)).alias("mae"),
        weighted_mean(col("rate")).alias("mean_prediction"),
    )


def forecast_area_events(
    monthly: DataFrame, since: date, prior: Prior = DEFAULT_PRIOR
) -> DataFrame:
    """Return a ``forecast`` and an undiscounted ``baseline`` for each area and month from ``since`` onwards.

    The forecast is a Gamma-Poisson rate over all earlier months, each discounted by its age in calendar months, and
    shrunk towards the full-history rate. The discount factor is learned: each month uses the factor with the lowest
    absolute error across all areas in the preceding months.
    """
    area_months = checkpoint(
        _candidate_forecasts(
            aggregate_counts(_dated_counts(monthly), "admin2", "month_start"), prior
        )
    )
    # One row per calendar month is always small enough to broadcast.
    selected = area_months.filter(col("month_start") >= since).join(
        broadcast(_best_candidate_by_month(area_months)), "month_start"
    )
    return selected.select(
        "admin2",
        "month_start",
        get("candidates", "choice").alias("forecast"),
        "baseline",
    )


def _candidate_forecasts(area_months: DataFrame, prior: Prior) -> DataFrame:
    """Add the ``baseline`` and ``candidates`` (one forecast per discount factor) to each area-month's totals."""
    month_entry = struct(
        "month_start",
        month_index("month_start").alias("index"),
        *TOTAL_COLUMNS,
        "baseline",
    )
    history = sort_array(collect_list(month_entry)).alias("history")
    histories = (
        area_months.withColumn("baseline", _preceding_rate(prior))
        .groupBy("admin2")
        .agg(history)
    )

    def compute_forecasts(discount: Column) -> Column:
        months, events = (
            _discounted_past_sums(col("history")[name], col("history.index"), discount)
            for name in TOTAL_COLUMNS
        )
        smoothed_events = zip_with(
            events,
            "history.baseline",
            lambda total, baseline: total + baseline * _BASELINE_WEIGHT,
        )
        return zip_with(
            smoothed_events,
            months,
            lambda total, weight: total / (weight + _BASELINE_WEIGHT),
        )

    def with_candidates(entry: Column, i: Column) -> Column:
        return entry.withField(
            "candidates", transform("by_discount", lambda series: get(series, i))
        )

    forecasts = histories.withColumn(
        "by_discount",
        pushdown_barrier(transform(lit(list(DISCOUNT_FACTORS)), compute_forecasts)),
    )
    return forecasts.select(
        "admin2", inline(transform("history", with_candidates))
    ).drop("index")


def _best_candidate_by_month(area_months: DataFrame) -> DataFrame:
    """Return, per month, the index of the candidate with the lowest past error. Ties go to the slowest decay."""
    # Sum errors as integer thousandths so that the choice does not depend on summation order.
    error = floor(F.abs(col("total_events") - col("months") * col("rate")) * 1000)
    preceding_window = (
        Window.partitionBy("choice")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        area_months.select("*", posexplode("candidates").alias("choice", "rate"))
        .groupBy("month_start", "choice")
        .agg(F.sum(error).alias("error"))
        .withColumn(
            "record", struct(F.sum("error").over(preceding_window), -col("choice"))
        )
        .groupBy("month_start")
        .agg(min_by("choice", "record").alias("choice"))
    )


def forecast_road_exposure(
    lines: DataFrame, exposure: DataFrame, month: date
) -> DataFrame:
    """Forecast each road's ``probability`` of a nearby event in ``month``, with the actual outcome in ``had_event``.

    ``exposure`` holds nearby ``events`` per road and month. A road's discounted rate over all earlier months gives an
    initial Poisson probability. To calibrate it, the same forecast is backtested on every earlier month that has a
    history, and the bias observed for roads with a similar rate is subtracted. A month with no events on any road is
    treated as not covered by the feed.
    """
    trials = checkpoint(_exposure_trials(lines, exposure, month))
    # Decimal sums are exact, so the result does not depend on summation order.
    residual_sum = F.sum(
        (col("had_event").cast("int") - col("chance")).cast("decimal(8,6)")
    ).cast("double")
    correction = (residual_sum / (count("*") + _PRIOR_TRIALS)).alias("correction")
    corrections = trials.filter(col("age") > 0).groupBy("band").agg(correction)
    # Rates fit in a bigint and there are two bands per doubling, so at most about 140 rows are broadcast.
    forecasts = (
        trials.filter(col("age") == 0)
        .join(broadcast(corrections), "band", "left")
        .fillna(0.0, "correction")
    )
    probability = greatest(least(col("chance") + col("correction"), lit(1.0)), lit(0.0))
    return forecasts.select("road_id", probability.alias("probability"), "had_event")


def _exposure_trials(lines: DataFrame, exposure: DataFrame, month: date) -> DataFrame:
    """Return the Poisson probability (``chance``), rate ``band`` and outcome per road and forecast month ``age``."""
    offset = (month_index("month_start") - month_index(lit(month))).alias("offset")
    observed = checkpoint(
        exposure.select("road_id", offset, "events").filter(col("offset") <= 0)
    )
    # Safe to collect: there is at most one offset per calendar month.
    covered_offsets = sorted(
        {0, *(row.offset for row in observed.select("offset").distinct().collect())}
    )
    weights = [
        sum(
            _EXPOSURE_DISCOUNT ** (current - earlier - 1)
            for earlier in covered_offsets[:i]
        )
        for i, current in enumerate(covered_offsets)
    ]

    months = lit(covered_offsets)
    events_by_offset = map_from_entries(collect_list(struct("offset", "events"))).alias(
        "seen"
    )
    histories = observed.groupBy("road_id").agg(events_by_offset)
    counts = transform(
        months,
        lambda month_offset: coalesce(try_element_at("seen", month_offset), lit(0)),
    )
    roads = lines.select("road_id").join(histories, "road_id", "left")
    trials = arrays_zip(
        months.alias("offset"),
        col("counts").alias("events"),
        _discounted_past_sums(col("counts"), months, _EXPOSURE_DISCOUNT).alias("past"),
        lit([float(weight) or 1.0 for weight in weights]).alias("weight"),
    )
    rate = col("past") / col("weight")
    return (
        roads.select("road_id", pushdown_barrier(counts).alias("counts"))
        .select("road_id", inline(trials))
        .filter((col("offset") > covered_offsets[0]) | (col("offset") == 0))
        .select(
            "road_id",
            (-col("offset")).alias("age"),
            (-expm1(-rate)).alias("chance"),
            floor(log2(rate + 0.01) * _BANDS_PER_DOUBLING).alias("band"),
            (col("events") > 0).alias("had_event"),
        )
    )
