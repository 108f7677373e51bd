"""Optional screens for quotes, lookback windows and signals. Strategies do not apply them by default."""

from datetime import time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.clock import time_of_day_lit, time_of_day
from chaindesk.functions.columns import all_of, null_as_false
from chaindesk.functions.contracts import atm_distance, strike_offset, in_tradable_band
from chaindesk.operators.ordered import min_agg, total, with_trailing_aggregates
from chaindesk.schemas import CHAIN_KEYS
from chaindesk.settings import LOOKBACK, TradingBand


def screen_quotes(
    quotes: DataFrame,
    min_price: int = 1,
    min_volume: int = 1,
    max_distance: int = 50,
    max_offset: int = 150,
) -> DataFrame:
    """Flag quotes by price, volume and distance from spot. ``kept`` is true if all screens pass."""
    with_distances = quotes.withColumns(
        {"atm_distance": atm_distance(), "strike_offset": strike_offset()}
    )
    screens = {
        "priced": F.col("last_price") > min_price,
        "traded": F.col("volume") > min_volume,
        "near_money": F.col("atm_distance") <= max_distance,
        "in_range": F.abs("strike_offset") <= max_offset,
    }
    return _with_screen_flags(with_distances, screens).withColumn(
        "strike_offset", F.col("strike_offset").cast("bigint")
    )


def screen_signals(
    signals: DataFrame,
    band: TradingBand = TradingBand(),
    cutoff: time = time(9, 20),
    label_pattern: str = "%BREAKOUT%",
) -> DataFrame:
    """Flag signals that are tradable, created after ``cutoff`` and match the label. ``kept`` is true if all three hold."""
    screens = {
        "in_band": in_tradable_band(band),
        "after_opening": created_after(cutoff),
        "label_matches": label_matches(label_pattern),
    }
    return _with_screen_flags(signals, screens)


def created_after(cutoff: time) -> Column:
    return time_of_day("created_at") > time_of_day_lit(cutoff)


def label_matches(pattern: str) -> Column:
    return F.col("signal_type").ilike(pattern)


def _with_screen_flags(df: DataFrame, screens: dict[str, Column]) -> DataFrame:
    flagged = df.withColumns(
        {name: null_as_false(condition) for name, condition in screens.items()}
    )
    return flagged.withColumn("kept", all_of(map(F.col, screens)))


def check_full_window(
    quotes: DataFrame, expected_rows: int = 10, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Check, per chain and tick, whether the lookback window has exactly ``expected_rows`` quotes at its lowest strike.

    A window's lowest strike is also the lowest of every tick in it that quotes it, so one row per tick is sufficient.
    """
    tick_minimums = (
        quotes.groupBy(*CHAIN_KEYS, F.col("created_at").alias("tick_at"), "strike")
        .agg(F.count("*").alias("quotes"))
        .groupBy(*CHAIN_KEYS, "tick_at")
        .agg(F.min(F.struct("strike", "quotes")).alias("floor"))
    )
    window_minimums = with_trailing_aggregates(
        tick_minimums,
        CHAIN_KEYS,
        "tick_at",
        lookback,
        {"window_floor": min_agg("floor.strike")},
    )
    # Emit two rows per tick: the count at its own lowest strike, and a null probe row to get the total at the window's.
    stack_expr = "stack(2, floor.strike, floor.quotes, window_floor, NULL) AS (lowest_strike, quotes)"
    strike_counts = with_trailing_aggregates(
        window_minimums.selectExpr(*CHAIN_KEYS, "tick_at", stack_expr),
        (*CHAIN_KEYS, "lowest_strike"),
        "tick_at",
        lookback,
        {"strike_rows": total("quotes")},
    )
    return (
        strike_counts.filter("quotes IS NULL")
        .drop("quotes")
        .withColumn("passes", F.col("strike_rows") == expected_rows)
    )
