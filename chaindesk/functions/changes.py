"""Percent changes from the previous quote, whose values are in the ``prev_<measure>`` columns of the same row.

Rules and scores use decimals because prices can fall exactly on thresholds and scores exactly on rounding midpoints.
"""

from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each measure used by the strategies to its percent-change column.
PCT_COLUMNS = {
    "last_price": "price_pct",
    "oi": "oi_pct",
    "volume": "volume_pct",
    "iv": "iv_pct",
}


def pct_change_exceeds(measure: str, threshold_pct: Decimal | int) -> Column:
    """Return true if the percent change exceeds a non-negative threshold, and false or null otherwise.

    The comparison is cross-multiplied to keep it exact and avoid a division per quote.
    """
    prev_col = f"prev_{measure}"
    threshold_sql = f"{prev_col} * {1 + Decimal(threshold_pct) / 100:f}BD"
    return F.expr(
        f"({prev_col} > 0 AND {measure} > {prev_col} AND {measure} > {threshold_sql})"
        f" OR ({prev_col} < 0 AND {measure} < {threshold_sql})"
    )


def pct_change(measure: str) -> Column:
    """Return the percent change to 14 decimal places.

    The result is 0 if the previous value is null or zero. Otherwise, it is null if the current value is null.
    """
    return F.expr(_weighted_change_sql(measure, Fraction(1)))


def float_pct_change(measure: str) -> Column:
    """Compute ``pct_change`` as a double. This is much cheaper, and intended for statistics rather than rules."""
    change_sql = f"double({_difference_sql(measure)}) * 100 / double(prev_{measure})"
    return F.expr(f"CASE WHEN prev_{measure} != 0 THEN {change_sql} ELSE 0 END")


def weighted_pct_change_sum(
    weights: Mapping[str, Fraction], absolute: bool = True
) -> Column:
    """Return the weighted sum of percent changes, rounded to 13 decimal places.

    Each term has one guard digit. Rounding it off removes the per-term rounding error, so repeating decimals such as
    thirds that sum to a threshold or rounding midpoint match it exactly.
    """
    terms = [
        _weighted_change_sql(measure, weight) for measure, weight in weights.items()
    ]
    sum_sql = " + ".join(f"abs({term})" if absolute else term for term in terms)
    return F.round(F.expr(sum_sql), 13)


def _difference_sql(measure: str) -> str:
    # Adding a decimal zero promotes a bigint to decimal so the subtraction cannot overflow.
    return f"({measure} + 0BD - prev_{measure})"


def _weighted_change_sql(measure: str, weight: Fraction) -> str:
    numerator, denominator = (100 * weight).as_integer_ratio()
    # Divide first and downcast the quotient to preserve the scale within Spark's 38-digit precision limit.
    quotient = f"try_cast({_difference_sql(measure)} / (prev_{measure} * {denominator}BD) AS decimal(35,16))"
    return f"try_cast(CASE WHEN prev_{measure} != 0 THEN {quotient} ELSE 0 END * {numerator}BD AS decimal(36,14))"
