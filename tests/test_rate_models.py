import math
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from roadrisk.functions.dates import first_of_month
from roadrisk.functions.gamma import gamma_quantile
from roadrisk.functions.negative_binomial import gamma_poisson_tail
from roadrisk.operators.forecasts import (
    DISCOUNT_FACTORS,
    forecast_area_events,
    forecast_road_exposure,
)
from roadrisk.operators.priors import fit_prior, tune_prior
from roadrisk.operators.rates import Prior, event_rates, rate_rmse
from roadrisk.plans import risk
from tests.frames import assert_same_rows, make_df, read_stored_rows, collect_tuples

COUNTS_SCHEMA = "admin2 string, events bigint"
MONTHLY_SCHEMA = "admin2 string, month_start date, events bigint"
MAY = date(2025, 5, 1)


def group_counts_by_area(rows):
    counts_by_area = defaultdict(list)
    for area, events in rows:
        if area is not None and events is not None:
            counts_by_area[area].append(events)
    return counts_by_area


def read_counts_by_area(data_dir):
    return group_counts_by_area(
        (row["admin2"], row["events"])
        for row in read_stored_rows(data_dir, "area_months")
    )


def gamma_cdf(x, shape):
    """Return the gamma CDF for an integer ``shape``, computed as P(Poisson(x) >= shape)."""
    return 1 - math.fsum(
        math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(shape)
    )


def assert_maximum_likelihood(counts_by_area, alpha, beta):
    def log_likelihood(a, b):
        return math.fsum(
            math.lgamma(a + sum(counts))
            - math.lgamma(a)
            + a * math.log(b)
            - (a + sum(counts)) * math.log(b + len(counts))
            for counts in counts_by_area.values()
        )

    factors = (0.01, 0.5, 0.9999, 1, 1.0001, 2, 100)
    assert max(
        (log_likelihood(alpha * f, beta * g), f, g) for f in factors for g in factors
    )[1:] == (1, 1)


def test_posterior_means(spark):
    counts_df = make_df(
        spark, COUNTS_SCHEMA, [("a", 2), ("a", 1), ("b", 0), ("c", None), (None, 9)]
    )
    assert_same_rows(
        collect_tuples(event_rates(counts_df)),
        [("a", 2, 3, 4 / 3), ("b", 1, 0, 0.5), ("c", 0, 0, 1.0)],
    )
    assert sorted(
        collect_tuples(event_rates(counts_df, Prior(3, 2)), "admin2", "pred_rate")
    ) == [("a", 1.5), ("b", 1), ("c", 1.5)]
    with pytest.raises(ValueError):
        Prior(1, 0)


def test_rmse_is_null_without_holdout_counts(spark):
    history_df = make_df(
        spark, MONTHLY_SCHEMA, [("a", date(2020, 1, 1), 2), ("a", MAY, None)]
    )
    assert collect_tuples(rate_rmse(history_df, event_rates(history_df), MAY)) == [
        (0, None)
    ]
    tuning_results = collect_tuples(tune_prior(history_df, MAY))
    assert len(tuning_results) == 25 and [row for row in tuning_results if row[-1]] == [
        (0.25, 0.25, 0, None, True)
    ]


@pytest.mark.parametrize("probability", [0.005, 0.05, 0.95])
def test_gamma_quantiles_for_small_and_large_shapes(spark, probability):
    shapes_df = make_df(
        spark,
        "shape double",
        [(shape,) for shape in (None, -1, 0.5, 1, 2, 17, 199, 200, 201, 1500, 40_000)],
    )
    quantiles = dict(
        collect_tuples(shapes_df.select("shape", gamma_quantile("shape", probability)))
    )
    assert quantiles.pop(None) is None and quantiles.pop(-1) is None
    assert math.erf(math.sqrt(quantiles.pop(0.5))) == pytest.approx(
        probability, abs=1e-9
    )
    assert [
        gamma_cdf(x, int(shape)) for shape, x in quantiles.items()
    ] == pytest.approx([probability] * 8, abs=1e-9)


def test_credible_intervals(spark, data_dir):
    counts_by_area = read_counts_by_area(data_dir)
    intervals = collect_tuples(risk.rate_credible_intervals(spark, data_dir))
    assert len(intervals) == len(counts_by_area)
    for area, mean, lower, upper, event_probability in intervals:
        a, b = 1 + sum(counts_by_area[area]), 1 + len(counts_by_area[area])
        assert 0 < lower < mean < upper
        cdf_values = [gamma_cdf(bound * b, a) for bound in (lower, upper)]
        assert [mean, *cdf_values, event_probability] == pytest.approx(
            [a / b, 0.05, 0.95, 1 - (b / (b + 1)) ** a], abs=1e-9
        )


def test_fitted_prior_maximises_likelihood(spark, data_dir):
    counts_by_area = read_counts_by_area(data_dir)
    ((area_count, row_count, alpha, beta),) = collect_tuples(
        risk.fit_rate_prior(spark, data_dir)
    )
    assert (area_count, row_count) == (
        len(counts_by_area),
        sum(map(len, counts_by_area.values())),
    )
    assert_maximum_likelihood(counts_by_area, alpha, beta)


@pytest.mark.parametrize("alpha, beta", [(0.05, 0.01), (40, 8)])
def test_fit_prior_recovers_known_parameters(spark, alpha, beta):
    rng = np.random.default_rng(9)
    rows = [
        (str(n), int(count))
        for n in range(2000)
        for count in rng.poisson(rng.gamma(alpha, 1 / beta), 1 + n % 30)
    ]
    ((_, _, *fitted_params),) = collect_tuples(
        fit_prior(make_df(spark, COUNTS_SCHEMA, rows))
    )
    assert fitted_params == pytest.approx([alpha, beta], rel=0.25)
    assert_maximum_likelihood(group_counts_by_area(rows), *fitted_params)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("a", 0), ("b", 0)],
        [("a", 3), ("a", 9)],
        [("a", 4), ("b", 5), ("c", 4), ("c", 6), (None, 99), ("d", None)],
    ],
)
def test_fitted_prior_is_null_without_overdispersion(spark, rows):
    counts_by_area = group_counts_by_area(rows)
    assert collect_tuples(fit_prior(make_df(spark, COUNTS_SCHEMA, rows))) == [
        (len(counts_by_area), sum(map(len, counts_by_area.values())), None, None)
    ]


def test_area_forecast_outperforms_full_history_baseline(spark, data_dir):
    rows = [
        (row["admin2"], row["month_start"], row["events"])
        for row in read_stored_rows(data_dir, "area_months")
    ]
    rows = [row for row in rows if None not in row]
    holdout_rows = [row for row in rows if row[1] >= date(2024, 7, 1)]
    forecasts = {
        (area, month): predictions
        for area, month, *predictions in collect_tuples(
            risk.forecast_area_events(spark, data_dir)
        )
    }
    assert forecasts.keys() == {row[:2] for row in holdout_rows}
    for (area, month), (forecast, baseline) in forecasts.items():
        past_counts = [
            events
            for row_area, row_month, events in rows
            if row_area == area and row_month < month
        ]
        assert 0 <= forecast < math.inf and baseline == pytest.approx(
            (1 + sum(past_counts)) / (1 + len(past_counts))
        )
    forecast_mae, baseline_mae = (
        statistics.fmean(
            abs(row[2] - forecasts[row[:2]][model_index]) for row in holdout_rows
        )
        for model_index in (0, 1)
    )
    assert forecast_mae < baseline_mae


def test_forecasts_do_not_leak_future_data(spark):
    rng = np.random.default_rng(10)
    rows = [
        (str(n), first_of_month(MAY, lag), int(rng.poisson(n / 20)))
        for n in range(40)
        for lag in range(-1, 30)
    ]
    history_df = make_df(spark, MONTHLY_SCHEMA, rows + [("40", MAY, 3)])
    perturbed_df = history_df.withColumn(
        "events", when(col("month_start") >= MAY, 500).otherwise(col("events"))
    )

    def collect_forecasts(monthly_df):
        area_forecasts = forecast_area_events(monthly_df, MAY).filter(
            col("month_start") == MAY
        )
        exposure_df = monthly_df.filter("events > 0").withColumn(
            "road_id", col("admin2").cast("bigint")
        )
        road_forecasts = forecast_road_exposure(
            spark.range(42).toDF("road_id"), exposure_df, MAY
        )
        return sorted(collect_tuples(area_forecasts)), sorted(
            collect_tuples(road_forecasts, "road_id", "probability")
        )

    area_forecasts, road_forecasts = collect_forecasts(history_df)
    assert (len(area_forecasts), len(road_forecasts)) == (41, 42)
    assert collect_forecasts(perturbed_df.repartition(5)) == (
        area_forecasts,
        road_forecasts,
    )


def test_past_counts_are_discounted_by_calendar_month_lag(spark):
    lags_by_area = {
        "recent": [1],
        "aged": [12],
        "ancient": [9000],
        "long": range(40, 0, -1),
    }
    rows = [
        (area, first_of_month(MAY, lag), 60 * (lag == lags[0]))
        for area, lags in lags_by_area.items()
        for lag in lags
    ]
    history_df = make_df(
        spark, MONTHLY_SCHEMA, rows + [(area, MAY, 0) for area in lags_by_area]
    )
    forecasts = dict(
        collect_tuples(forecast_area_events(history_df, MAY), "admin2", "forecast")
    )

    def compute_expected_forecast(lags, discount):
        baseline = 61 / (1 + len(lags))
        return (60 * discount ** (lags[0] - 1) + baseline / 10) / (
            sum(discount ** (lag - 1) for lag in lags) + 0.1
        )

    assert forecasts["recent"] > forecasts["aged"]
    assert forecasts in [
        pytest.approx(
            {
                area: compute_expected_forecast(lags, d)
                for area, lags in lags_by_area.items()
            },
            1e-12,
        )
        for d in DISCOUNT_FACTORS
    ]


def test_road_forecast_includes_counts_at_forty_month_lag(spark):
    rows = [(0, first_of_month(MAY, lag), 1) for lag in range(45)]
    rows += [(events, first_of_month(MAY, 40), events) for events in (1, 2)]
    exposure_df = make_df(
        spark, "road_id bigint, month_start date, events bigint", rows
    )
    forecast_df = forecast_road_exposure(
        spark.range(3).toDF("road_id"), exposure_df, MAY
    )
    probabilities = dict(collect_tuples(forecast_df, "road_id", "probability"))
    assert probabilities[2] - probabilities[1] == pytest.approx(
        0.85**39 * 0.15, rel=0.01
    )


def exact_tail_probability(count, shape, rate):
    """Return P(fewer than ``shape`` successes in ``count + shape - 1`` trials) for an integer ``shape``."""
    trials = count + shape - 1
    return (
        sum(
            math.comb(trials, successes) * rate**successes for successes in range(shape)
        )
        / (rate + 1) ** trials
    )


def test_tail_probabilities_for_small_and_large_counts(spark):
    cases = [
        (1, 1, 2),
        (6, 1, 2),
        (9, 40, 12),
        (700, 1300, 2),
        (130, 3000, 30),
        (5000, 3, 4),
    ]
    expected = [exact_tail_probability(*case) for case in cases]
    # With mean 2e14 and variance 4e14, the normal approximation is accurate to eight decimal places.
    cases, expected = [*cases, (2 * 10**14 + 6 * 10**7, 2 * 10**14, 1)], [
        *expected,
        math.erfc(3 / math.sqrt(2)) / 2,
    ]
    cases_df = make_df(spark, "k bigint, a bigint, b bigint", [*cases, (10**18, 1, 2)])
    actual = [
        tail
        for (tail,) in collect_tuples(
            cases_df.select(gamma_poisson_tail(*map(col, "kab")))
        )
    ]
    assert actual == pytest.approx([*expected, 0], abs=3e-9)


def test_surge_alerts(spark, data_dir):
    rows = [
        tuple(row[column] for column in ("row_id", "admin2", "month_start", "events"))
        for row in read_stored_rows(data_dir, "area_months")
    ]
    rows, expected = [row for row in rows if None not in row], []
    for row in rows:
        past_counts = [
            events
            for _, area, month, events in rows
            if area == row[1] and month < row[2]
        ]
        a, b = 1 + sum(past_counts), 1 + len(past_counts)
        log_probs = (
            math.lgamma(a + k)
            - math.lgamma(a)
            - math.lgamma(k + 1)
            + a * math.log(b)
            - (a + k) * math.log(b + 1)
            for k in range(row[3])
        )
        if past_counts and (tail := 1 - math.fsum(map(math.exp, log_probs))) < 0.005:
            expected.append((*row, a / b, tail))
    assert expected
    assert_same_rows(
        collect_tuples(risk.area_surge_alerts(spark, data_dir)), expected, margin=1e-8
    )
