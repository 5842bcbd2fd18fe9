"""Negative binomial upper-tail probabilities, for which Spark has no built-in function."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_MAX_TERMS = 100_000
_STIRLING_SERIES_THRESHOLD = 30


def gamma_poisson_tail(count: Column, shape: Column, rate: Column) -> Column:
    """Return ``P(X >= count)`` for a Poisson variable whose mean is Gamma distributed with ``shape`` and ``rate``.

    The result is accurate for arbitrarily large counts above the mean, ``shape / rate``, and null for other counts.
    """

    @arrow_udf("double")
    def tail(counts: pa.Array, shapes: pa.Array, rates: pa.Array) -> pa.Array:
        k, a, b = (
            column.to_numpy(zero_copy_only=False) for column in (counts, shapes, rates)
        )
        above_mean = k * b > a
        probabilities = np.zeros(len(k))
        probabilities[above_mean] = _incomplete_beta(
            k[above_mean], a[above_mean], 1 / (b[above_mean] + 1)
        )
        return pa.array(probabilities, mask=~above_mean)

    return tail(*(column.cast("double") for column in (count, shape, rate)))


def _incomplete_beta(p: np.ndarray, q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the regularised incomplete beta function below the mean, using its continued fraction (DLMF 8.17.22)."""
    fraction, num_ratio, den_ratio = np.ones((3, len(p)))
    den_ratio[:], unconverged = np.inf, np.arange(len(p))
    for term in range(1, _MAX_TERMS):
        m = term // 2
        a = p[unconverged]
        b = q[unconverged]
        coeff = (
            (-(a + m) * (a + b + m) if term % 2 else m * (b - m))
            * x[unconverged]
            / (a + term - 1)
            / (a + term)
        )
        num_ratio[unconverged], den_ratio[unconverged] = (
            1 + coeff / num_ratio[unconverged],
            1 + coeff / den_ratio[unconverged],
        )
        delta = num_ratio[unconverged] / den_ratio[unconverged]
        fraction[unconverged] *= delta
        if term % 2 == 0 and not len(
            unconverged := unconverged[np.abs(delta - 1) > 1e-13]
        ):
            break
    # Compute the density from deviances and Stirling errors (Loader, 2000) to avoid precision loss for large arguments.
    total = p + q
    exponent = (
        _stirling_error(total)
        - _stirling_error(p)
        - _stirling_error(q)
        - _deviance(p, total * x)
        - _deviance(q, total * (1 - x))
    )
    return np.sqrt(q / (2 * math.pi * total * p)) * np.exp(exponent) / fraction


def _deviance(value: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return value * np.log1p(np.maximum((value - mean) / mean, np.nextafter(-1, 0))) - (
        value - mean
    )


def _stirling_error(z: np.ndarray) -> np.ndarray:
    """Return the error term of Stirling's approximation to the log-gamma function."""
    remainder = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    small_z = z[z < _STIRLING_SERIES_THRESHOLD]
    log_gamma = np.array([math.lgamma(value) for value in small_z])
    remainder[z < _STIRLING_SERIES_THRESHOLD] = (
        log_gamma
        - (small_z - 0.5) * np.log(small_z)
        + small_z
        - math.log(2 * math.pi) / 2
    )
    return remainder
