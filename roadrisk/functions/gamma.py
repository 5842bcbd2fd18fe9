"""Gamma distribution quantiles, for which Spark has no built-in function."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

from roadrisk.functions.columns import ColumnOrName, as_column

# At or above this shape, the Cornish-Fisher expansion is accurate to about twelve digits.
_LARGE_SHAPE = 200
_SERIES_TERMS = 800
_BISECTIONS = 64


def gamma_quantile(shape: ColumnOrName, probability: float) -> Column:
    """Return the Gamma quantile for the given shape and rate 1, or null if the shape is not positive."""
    if not 0 < probability < 1:
        raise ValueError("probability must lie strictly between 0 and 1")

    @arrow_udf("double")
    def quantile(shapes: pa.Array) -> pa.Array:
        unique_shapes, inverse = np.unique(
            shapes.to_numpy(zero_copy_only=False).astype(float), return_inverse=True
        )
        is_small = unique_shapes < _LARGE_SHAPE
        quantiles = np.empty_like(unique_shapes)
        quantiles[is_small] = _quantile_by_bisection(
            unique_shapes[is_small], probability
        )
        quantiles[~is_small] = _quantile_by_expansion(
            unique_shapes[~is_small], probability
        )
        return pa.array(quantiles[inverse], from_pandas=True)

    return quantile(when(as_column(shape) > 0, as_column(shape)))


def _quantile_by_expansion(shape: np.ndarray, probability: float) -> np.ndarray:
    z = NormalDist().inv_cdf(probability)
    sqrt_shape = np.sqrt(shape)
    return (
        shape
        + z * sqrt_shape
        + (z**2 - 1) / 3
        + (z**3 - 7 * z) / (36 * sqrt_shape)
        - (3 * z**4 + 7 * z**2 - 16) / (810 * shape)
        + (9 * z**5 + 256 * z**3 - 433 * z) / (38_880 * shape * sqrt_shape)
        + (12 * z**6 - 243 * z**4 - 923 * z**2 + 1472) / (204_120 * shape**2)
    )


def _quantile_by_bisection(shape: np.ndarray, probability: float) -> np.ndarray:
    """Invert the power series of the incomplete gamma function by bisection in log space."""
    log_gamma = np.array([math.lgamma(value + 1) for value in shape])
    divisors = shape[:, None] + np.arange(1, _SERIES_TERMS)
    low = np.full_like(shape, -700.0)
    high = np.log(shape + 10 * np.sqrt(shape) + 50)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        x = np.exp(mid)
        series = 1 + np.cumprod(x[:, None] / divisors, axis=1).sum(axis=1)
        below_target = np.exp(shape * mid - x - log_gamma) * series < probability
        low = np.where(below_target, mid, low)
        high = np.where(below_target, high, mid)
    return np.exp((low + high) / 2)
