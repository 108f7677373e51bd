"""Jobs that compute bars and positioning, volatility and liquidity metrics from the quote history."""

from pyspark.sql import DataFrame, SparkSession

from chaindesk.operators import market, volatility
from chaindesk.plans.inputs import read_complete_quotes


def contract_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into five-minute bars per contract, with open interest and traded volume."""
    return market.contract_bars(read_complete_quotes(spark, data_dir))


def put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's put/call ratios for open interest and volume over time."""
    return market.put_call_ratio(read_complete_quotes(spark, data_dir))


def max_pain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the settlement strike that minimizes the payout to option holders at each tick."""
    return market.max_pain(read_complete_quotes(spark, data_dir))


def oi_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each contract's daily activity as build-up, covering or unwinding, and rank open interest changes."""
    return market.oi_buildup(read_complete_quotes(spark, data_dir))


def greek_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the greeks of all open contracts by underlying and minute."""
    return market.greek_exposure(read_complete_quotes(spark, data_dir))


def level_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duration of each support and resistance level and when the spot price first breached it."""
    return market.level_breaches(read_complete_quotes(spark, data_dir))


def liquidity_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bid-ask spreads and depth by strike offset to show where market orders are cheap to execute."""
    return market.liquidity_by_offset(read_complete_quotes(spark, data_dir))


def atm_straddle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the at-the-money straddle's price, implied volatility and implied move over time."""
    return volatility.compute_atm_straddle(read_complete_quotes(spark, data_dir))


def iv_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skew over time as 25-delta put IV minus 25-delta call IV, in volatility points."""
    return volatility.compute_iv_skew(read_complete_quotes(spark, data_dir))


def iv_term_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare at-the-money implied volatility between adjacent expiries, which are polled at different times."""
    return volatility.iv_term_spread(
        volatility.compute_atm_straddle(read_complete_quotes(spark, data_dir))
    )


def iv_smile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the level, slope and curvature of the volatility smile at every tick."""
    return volatility.fit_iv_smile(read_complete_quotes(spark, data_dir))


def realized_vs_implied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare realized and implied volatility per underlying and day."""
    return volatility.compare_realized_to_implied(read_complete_quotes(spark, data_dir))


def solve_implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each quote's implied volatility from its price to validate the feed."""
    return volatility.solve_implied_volatility(read_complete_quotes(spark, data_dir))
