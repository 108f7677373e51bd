"""Black-Scholes implied volatility for European options, assuming zero interest rates and no dividends.

Spark has no built-in normal CDF, so this calculation runs in NumPy on Arrow batches.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_VOLATILITY, MAX_VOLATILITY = 0.01, 5.0
_MAX_STEPS, _TOLERANCE = 100, 1e-12


def implied_volatility(
    time_value: Column, spot: Column, strike: Column, years: Column
) -> Column:
    """Return the annualized volatility, in percent, implied by ``time_value`` (price minus intrinsic value).

    At zero interest, a call and a put with the same strike have the same time value, so the side is not needed.
    The result is null if there is no solution between 1 and 500 percent.
    """

    @F.arrow_udf("double")
    def solve(
        value: pa.Array, spot: pa.Array, strike: pa.Array, years: pa.Array
    ) -> pa.Array:
        arrays = (
            array.to_numpy(zero_copy_only=False)
            for array in (value, spot, strike, years)
        )
        return pa.array(100 * _solve_implied_volatility(*arrays), from_pandas=True)

    return solve(
        *(column.cast("double") for column in (time_value, spot, strike, years))
    )


def _scaled_tail(t: np.ndarray) -> np.ndarray:
    """Return the normal tail probability at ``z = 4 / t - 4``, with its decay factored out so it is smooth in t."""
    z = 4 / t - 4
    return np.vectorize(math.erfc)(z / math.sqrt(2)) / 2 * np.exp(z * z / 2) / t


# Beyond this z-score the tail probability is below 1e-280. Up to it, the approximation is accurate to 13 digits.
_MAX_Z_SCORE = 36.0
_SCALED_TAIL_APPROX = np.polynomial.Chebyshev.interpolate(
    _scaled_tail, 20, domain=[4 / (4 + _MAX_Z_SCORE), 1]
)


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    z = np.minimum(np.abs(x), _MAX_Z_SCORE)
    t = 4 / (4 + z)
    tail = _SCALED_TAIL_APPROX(t) * t * np.exp(-z * z / 2)
    return np.where(x < 0, tail, 1 - tail)


def _time_value_and_derivative(
    min_price: np.ndarray, max_price: np.ndarray, total_vol: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the time value and its derivative with respect to total volatility (``sigma * sqrt(T)``).

    ``min_price`` and ``max_price`` are the element-wise minimum and maximum of spot and strike.
    """
    d1 = np.log(min_price / max_price) / total_vol + total_vol / 2
    value = min_price * _normal_cdf(d1) - max_price * _normal_cdf(d1 - total_vol)
    return value, min_price * np.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi)


def _solve_implied_volatility(
    target: np.ndarray, spot: np.ndarray, strike: np.ndarray, years: np.ndarray
) -> np.ndarray:
    """Apply Newton's method to the log time value, falling back to bisection when a step would leave the bracket."""
    min_price = np.minimum(spot, strike)
    max_price = np.maximum(spot, strike)
    sqrt_years = np.sqrt(years)
    low = MIN_VOLATILITY * sqrt_years
    high = MAX_VOLATILITY * sqrt_years
    min_time_value, max_time_value = (
        _time_value_and_derivative(min_price, max_price, bound)[0]
        for bound in (low, high)
    )
    solvable = (min_time_value <= target) & (target <= max_time_value)

    atm_guess = math.sqrt(2 * math.pi) * target / min_price
    total_vol = np.where(
        solvable,
        np.clip(atm_guess + np.log(max_price / min_price) / 2, low, high),
        np.nan,
    )
    rows = np.flatnonzero(solvable)
    for _ in range(_MAX_STEPS):
        if not rows.size:
            break
        guess = total_vol[rows]
        value, derivative = _time_value_and_derivative(
            min_price[rows], max_price[rows], guess
        )
        too_low = value < target[rows]
        low[rows], high[rows] = np.where(too_low, guess, low[rows]), np.where(
            too_low, high[rows], guess
        )
        with np.errstate(all="ignore"):
            next_guess = guess + np.log(target[rows] / value) * value / derivative
        total_vol[rows] = np.where(
            (next_guess >= low[rows]) & (next_guess <= high[rows]),
            next_guess,
            (low[rows] + high[rows]) / 2,
        )
        rows = rows[np.abs(total_vol[rows] - guess) > _TOLERANCE * guess]
    return total_vol / sqrt_years
