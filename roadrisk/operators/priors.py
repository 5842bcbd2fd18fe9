"""Estimate the rate model's prior by maximum marginal likelihood or by grid search on held-out months."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date
from itertools import pairwise, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from roadrisk.operators.rates import (
    Prior,
    count_moments,
    squared_error,
    aggregate_counts,
    filter_valid_counts,
)

CANDIDATE_VALUES = (0.25, 0.5, 1.0, 2.0, 4.0)

# Shape values searched for local likelihood maxima. Above this range, the prior is effectively a point mass.
_ALPHA_GRID = np.geomspace(1e-12, 1e8, 101)


def fit_prior(monthly: DataFrame) -> DataFrame:
    """Return one row with the area and row counts used, and the maximum marginal likelihood ``alpha`` and ``beta``.

    Both estimates are null if there is no finite maximum, e.g. when counts show no overdispersion across areas.

    The likelihood depends only on the histograms of per-area event totals and row counts. At most sqrt(2N) + 1
    distinct non-negative integers can sum to N, so both are small enough to collect to the driver at any scale.
    """
    area_totals = aggregate_counts(filter_valid_counts(monthly), "admin2")
    bins = (
        area_totals.withColumn("total", col("total_events"))
        .groupingSets([["months"], ["total"]], "months", "total")
        .agg(F.count("*").alias("areas"), F.sum("total_events").alias("events"))
        .collect()
    )
    months_hist = sorted(
        (row.months, row.areas, row.events) for row in bins if row.months is not None
    )
    totals_hist = sorted(
        (row.total, row.areas) for row in bins if row.total is not None
    )
    prior = (
        _ProfileLikelihood(months_hist, totals_hist).peak()
        if any(total for total, _ in totals_hist)
        else None
    )
    return monthly.sparkSession.range(1, numPartitions=1).select(
        lit(sum(count for _, count in totals_hist)).cast("bigint").alias("areas"),
        lit(sum(months * count for months, count, _ in months_hist))
        .cast("bigint")
        .alias("row_count"),
        lit(prior and prior.alpha).cast("double").alias("alpha"),
        lit(prior and prior.beta).cast("double").alias("beta"),
    )


class _ProfileLikelihood:
    """Negative binomial profile log-likelihood of ``alpha``, with ``beta`` optimised for each value."""

    def __init__(
        self,
        months_hist: list[tuple[int, int, int]],
        totals_hist: list[tuple[int, int]],
    ):
        self.months, self.areas, self.events = np.array(months_hist, dtype=float).T
        self.totals, self.areas_with_total = np.array(totals_hist, dtype=float).T

    def peak(self) -> Prior | None:
        is_increasing = [self.slope(alpha) > 0 for alpha in _ALPHA_GRID]
        local_maxima = [
            _bisect_root(self.slope, low, high)
            for (low, high), (increasing_at_low, increasing_at_high) in zip(
                pairwise(_ALPHA_GRID), pairwise(is_increasing)
            )
            if increasing_at_low and not increasing_at_high
        ]
        alpha = max(local_maxima, key=self.gain, default=None)
        if alpha is None or (is_increasing[-1] and self.gain(alpha) <= 0):
            return None
        return Prior(alpha, alpha / self.best_mean(alpha))

    def best_mean(self, alpha: float) -> float:
        def sum_weighted_residuals(mean: float) -> float:
            return (
                (self.events - self.areas * self.months * mean)
                / (alpha + self.months * mean)
            ).sum()

        return _bisect_root(sum_weighted_residuals, 1e-30, self.events.sum())

    def slope(self, alpha: float) -> float:
        log_rate_ratios = np.log1p(self.months * self.best_mean(alpha) / alpha)
        return (
            self.areas_with_total @ _digamma_difference(alpha, self.totals)
            - self.areas @ log_rate_ratios
        )

    def gain(self, alpha: float) -> float:
        """Return the log-likelihood ratio to the Poisson limit (infinite ``alpha``), where all areas share one rate."""
        beta = alpha / self.best_mean(alpha)
        events = self.events.sum()
        lgamma_diffs = [
            math.lgamma(alpha + total) - math.lgamma(alpha) for total in self.totals
        ]
        exposure_term = alpha * self.areas @ np.log1p(
            self.months / beta
        ) + self.events @ np.log(beta + self.months)
        return (
            self.areas_with_total @ lgamma_diffs
            - exposure_term
            - events * (math.log(events / (self.areas @ self.months)) - 1)
        )


def _bisect_root(func: Callable[[float], float], low: float, high: float) -> float:
    """Find the root where ``func`` changes from positive to negative, using bisection on a log scale."""
    for _ in range(60):
        mid = math.sqrt(low * high)
        low, high = (mid, high) if func(mid) > 0 else (low, mid)
    return float(high)


def _digamma_difference(x: float, offsets: np.ndarray) -> np.ndarray:
    """Compute digamma(x + offsets) - digamma(x) by recurrence and asymptotic series, arranged to avoid cancellation."""
    shift = 30
    low, high = x + shift, x + shift + offsets
    series = np.log1p(offsets / low) + offsets / (2 * low * high)
    for power, divisor in ((2, 12), (4, -120), (6, 252)):
        series += (low**-power - high**-power) / divisor
    return series + sum(offsets / ((x + k) * (x + k + offsets)) for k in range(shift))


def tune_prior(
    monthly: DataFrame,
    holdout_start: date,
    candidates: Sequence[float] = CANDIDATE_VALUES,
) -> DataFrame:
    """Grid-search alpha and beta over ``candidates``, returning each pair's error from ``holdout_start`` onwards.

    ``is_best`` flags the lowest ``rmse``, with ties broken by lowest alpha, then beta. One pass scores all pairs.
    """
    priors = [
        Prior(float(alpha), float(beta))
        for alpha, beta in product(sorted(candidates), repeat=2)
    ]
    train_events = when(col("month_start") < holdout_start, col("events"))
    holdout_events = when(col("month_start") >= holdout_start, col("events"))
    area_stats = (
        filter_valid_counts(monthly)
        .groupBy("admin2")
        .agg(
            F.count(train_events).alias("months"),
            F.sum(train_events).alias("total_events"),
            *count_moments(holdout_events),
        )
    )
    totals = area_stats.agg(
        coalesce(F.sum("scored"), lit(0)).alias("scored"),
        array(
            *(F.sum(squared_error(prior.posterior_mean())) for prior in priors)
        ).alias("errors"),
    )
    prior_index = col("pair")
    return totals.select("*", posexplode("errors").alias("pair", "error")).select(
        lit([prior.alpha for prior in priors])[prior_index].alias("alpha"),
        lit([prior.beta for prior in priors])[prior_index].alias("beta"),
        "scored",
        sqrt(try_divide("error", "scored")).alias("rmse"),
        (
            prior_index + 1
            == coalesce(array_position("errors", array_min("errors")), lit(1))
        ).alias("is_best"),
    )
