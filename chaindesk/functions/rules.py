"""Entry rules, scores and labels for the momentum and breakout strategies.

The expressions expect a quote with its ``prev_*`` columns. Level-based rules also need ``support`` and ``resistance``.
A rule evaluates to null when a required input is null, which a filter treats as false.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaindesk.functions.changes import pct_change_exceeds, weighted_pct_change_sum
from chaindesk.functions.contracts import is_call
from chaindesk.settings import Breakout, Momentum

# Score weights for the percent changes. The breakout score first divides each change by its baseline.
MOMENTUM_WEIGHTS = {
    "last_price": Fraction("0.5"),
    "oi": Fraction("0.3"),
    "volume": Fraction("0.2"),
}
BREAKOUT_WEIGHTS = {
    "last_price": Fraction("0.4"),
    "oi": Fraction("0.4"),
    "volume": Fraction("0.2"),
}
BREAKOUT_VOLUME_BASELINE = 10


def _price_and_oi_rose(price_pct: Decimal, oi_pct: Decimal) -> Column:
    return pct_change_exceeds("last_price", price_pct) & pct_change_exceeds(
        "oi", oi_pct
    )


def _is_long_buildup(strategy: Momentum | Breakout) -> Column:
    """Return true if price and open interest both rose and the contract meets the volume and delta thresholds."""
    directional_delta = F.when(is_call(), F.col("delta")).otherwise(F.abs("delta"))
    return (
        _price_and_oi_rose(strategy.min_price_pct, strategy.min_oi_pct)
        & (F.col("volume") >= strategy.min_volume)
        & (directional_delta > strategy.min_delta)
    )


def buildup_rule(strategy: Momentum = Momentum()) -> Column:
    """Match a long buildup: rising price and open interest with sufficient volume and delta."""
    return _is_long_buildup(strategy)


def burst_rule(strategy: Momentum = Momentum()) -> Column:
    """Match a spike in price and volume, regardless of open interest, absolute volume or delta."""
    return pct_change_exceeds(
        "last_price", strategy.burst_price_pct
    ) & pct_change_exceeds("volume", strategy.burst_volume_pct)


def at_support_or_resistance() -> Column:
    """Return true for a call strike at or above resistance, or a put strike at or below support."""
    strike = F.col("strike")
    return F.when(is_call(), strike >= F.col("resistance")).otherwise(
        strike <= F.col("support")
    )


def breakout_rule(strategy: Breakout = Breakout()) -> Column:
    """Match a long buildup at support or resistance with a high mean change in price, open interest and volume."""
    measures = ("last_price", "oi", "volume")
    total_change = weighted_pct_change_sum(
        dict.fromkeys(measures, Fraction(1)), absolute=False
    )
    return (
        at_support_or_resistance()
        & _is_long_buildup(strategy)
        & (total_change > len(measures) * strategy.min_mean_pct)
    )


def continuation_rule(strategy: Breakout = Breakout()) -> Column:
    """Match a move beyond the thresholds scaled by ``continuation_factor``, with rising IV, at any strike."""
    factor = strategy.continuation_factor
    return (
        _price_and_oi_rose(
            factor * strategy.min_price_pct, factor * strategy.min_oi_pct
        )
        & pct_change_exceeds("iv", strategy.continuation_iv_pct)
        & (F.col("volume") >= factor * strategy.min_volume)
    )


def reversal_rule(strategy: Breakout = Breakout()) -> Column:
    """Match a modest rise in price and open interest at support or resistance."""
    return at_support_or_resistance() & _price_and_oi_rose(
        strategy.reversal_price_pct, strategy.reversal_oi_pct
    )


def momentum_entry(strategy: Momentum) -> Column:
    """Return true if the buildup or burst rule matches."""
    return buildup_rule(strategy) | burst_rule(strategy)


def breakout_entry(strategy: Breakout) -> Column:
    """Return true if the reversal, continuation or breakout rule matches.

    The expensive breakout rule is skipped when the reversal rule subsumes it.
    """
    entry_condition = reversal_rule(strategy) | continuation_rule(strategy)
    is_subsumed = (
        strategy.min_price_pct >= strategy.reversal_price_pct
        and strategy.min_oi_pct >= strategy.reversal_oi_pct
    )
    return entry_condition if is_subsumed else entry_condition | breakout_rule(strategy)


def breakout_prefilter(strategy: Breakout) -> Column:
    """Return a cheap filter that matches a superset of ``breakout_entry`` without needing support or resistance."""
    factor = min(1, strategy.continuation_factor)
    return _price_and_oi_rose(
        min(strategy.reversal_price_pct, factor * strategy.min_price_pct),
        min(strategy.reversal_oi_pct, factor * strategy.min_oi_pct),
    )


def momentum_score() -> Column:
    """Score signal strength as the weighted sum of absolute percent changes; null if any change is null."""
    return weighted_pct_change_sum(MOMENTUM_WEIGHTS)


def breakout_score(strategy: Breakout = Breakout()) -> Column:
    """Score signal strength relative to the strategy's thresholds; null if any of them is zero."""
    baselines = {
        "last_price": strategy.min_price_pct,
        "oi": strategy.min_oi_pct,
        "volume": BREAKOUT_VOLUME_BASELINE,
    }
    if not all(baselines.values()):
        return F.lit(None)
    return weighted_pct_change_sum(
        {
            name: weight / Fraction(baselines[name])
            for name, weight in BREAKOUT_WEIGHTS.items()
        }
    )


def signal_label(strong_threshold_pct: Decimal | None = None) -> Column:
    """Return ``BUY_CE`` or ``BUY_PE``, appending ``_STRONG`` if the price change exceeds ``strong_threshold_pct``."""
    label = F.when(is_call(), "BUY_CE").otherwise("BUY_PE")
    if strong_threshold_pct is None:
        return label
    return F.concat(
        label,
        F.when(
            pct_change_exceeds("last_price", strong_threshold_pct), "_STRONG"
        ).otherwise(""),
    )
