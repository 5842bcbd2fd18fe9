"""Gamma-Poisson model of district event rates.

A district's monthly counts are Poisson with a constant rate, which has a Gamma prior (shape ``alpha``, rate ``beta``).
The sufficient statistics are two totals: the number of ``months`` with a count, and ``total_events``.
Both are additive, so they are aggregated as early as possible.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    lit,
    log1p,
    sqrt,
    try_divide,
    var_pop,
)

from roadrisk.functions.columns import ColumnOrName
from roadrisk.functions.gamma import gamma_quantile
from roadrisk.operators.areas import AreaIndex, ensure_area_index
from roadrisk.operators.reports import trailing_months
from roadrisk.schemas import POSITION

TOTAL_COLUMNS = ("months", "total_events")


@dataclass(frozen=True)
class Prior:
    """Gamma prior, equivalent to observing ``alpha`` events in ``beta`` months."""

    alpha: float = 1.0
    beta: float = 1.0

    def __post_init__(self) -> None:
        if not (self.alpha > 0 and self.beta > 0):
            raise ValueError("alpha and beta must be positive")

    def shape(self, total_events: ColumnOrName = "total_events") -> Column:
        return coalesce(total_events, lit(0)) + float(self.alpha)

    def rate(self, months: ColumnOrName = "months") -> Column:
        return coalesce(months, lit(0)) + float(self.beta)

    def posterior_mean(
        self,
        total_events: ColumnOrName = "total_events",
        months: ColumnOrName = "months",
    ) -> Column:
        """Return the expected events per month given the observed totals. Null totals are treated as zero."""
        return self.shape(total_events) / self.rate(months)


DEFAULT_PRIOR = Prior()


def aggregate_counts(monthly: DataFrame, *keys: str) -> DataFrame:
    """Aggregate totals per key. ``months`` counts rows with non-null ``events``, so a duplicated month counts twice."""
    totals = (
        count("events").alias("months"),
        coalesce(F.sum("events"), lit(0)).alias("total_events"),
    )
    return monthly.groupBy(*keys).agg(*totals)


def rates_from_totals(totals: DataFrame, prior: Prior = DEFAULT_PRIOR) -> DataFrame:
    """Sum the totals for each non-null ``admin2`` and add the posterior mean as ``pred_rate``."""
    valid_totals = totals.filter(col("admin2").isNotNull())
    area_totals = valid_totals.groupBy("admin2").agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )
    return area_totals.withColumn("pred_rate", prior.posterior_mean())


def event_rates(
    monthly: DataFrame, prior: Prior = DEFAULT_PRIOR, key: str = "admin2"
) -> DataFrame:
    """Compute the totals and ``pred_rate`` for each non-null ``key`` from monthly ``events`` counts."""
    return aggregate_counts(monthly.filter(col(key).isNotNull()), key).withColumn(
        "pred_rate", prior.posterior_mean()
    )


def area_event_rates(
    monthly: DataFrame, areas: DataFrame | AreaIndex, prior: Prior = DEFAULT_PRIOR
) -> DataFrame:
    """Compute :func:`event_rates` per area using a point-in-polygon join. Areas with the same name are pooled."""
    located = ensure_area_index(areas).locate(
        aggregate_counts(monthly, *POSITION), "inner", costly=True
    )
    return rates_from_totals(located.withColumnRenamed("admin2_name", "admin2"), prior)


def count_moments(events: ColumnOrName = "events") -> list[Column]:
    """Return count, mean and variance aggregates, so :func:`squared_error` needs no join back to a group's rows."""
    return [
        count(events).alias("scored"),
        avg(events).alias("_mean"),
        var_pop(events).alias("_variance"),
    ]


def squared_error(prediction: Column) -> Column:
    """Compute the sum of squared errors of ``prediction`` from the :func:`count_moments` aggregates."""
    return col("scored") * (col("_variance") + F.pow(col("_mean") - prediction, 2.0))


def rate_rmse(monthly: DataFrame, rates: DataFrame, as_of: date) -> DataFrame:
    """Evaluate ``rates`` on counts since the start of last month. Return one row: the ``scored`` count and ``rmse``."""
    recent_moments = (
        trailing_months(monthly, as_of, months_back=1)
        .groupBy("admin2")
        .agg(*count_moments())
    )
    return recent_moments.join(
        rates.filter(col("pred_rate").isNotNull()), "admin2"
    ).agg(
        coalesce(F.sum("scored"), lit(0)).alias("scored"),
        sqrt(try_divide(F.sum(squared_error(col("pred_rate"))), F.sum("scored"))).alias(
            "rmse"
        ),
    )


def filter_valid_counts(monthly: DataFrame) -> DataFrame:
    """Keep rows where both ``admin2`` and ``events`` are non-null."""
    return monthly.filter(col("admin2").isNotNull() & col("events").isNotNull())


def credible_intervals(
    monthly: DataFrame, prior: Prior = DEFAULT_PRIOR, credible_mass: float = 0.9
) -> DataFrame:
    """Return each area's rate, equal-tailed credible interval and probability of at least one event next month."""
    shape, rate = prior.shape(), prior.rate()
    return aggregate_counts(filter_valid_counts(monthly), "admin2").select(
        "admin2",
        prior.posterior_mean().alias("pred_rate"),
        (gamma_quantile(shape, (1 - credible_mass) / 2) / rate).alias("rate_low"),
        (gamma_quantile(shape, (1 + credible_mass) / 2) / rate).alias("rate_high"),
        (-expm1(-shape * log1p(1 / rate))).alias("p_any_event"),
    )
