"""Backtests of the stored signals and of the strategies."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from chaindesk.operators import backtest, performance, research
from chaindesk.plans.inputs import (
    read_complete_quotes,
    load_signal_outcomes,
    read_testable_signals,
)
from chaindesk.schemas import EXIT_COLUMNS
from chaindesk.settings import PRESETS, Barriers, Momentum
from chaindesk.sources.inputs import read_input
from chaindesk.sources.warehouse import Warehouse

PATH_PRESETS = {name: PRESETS[name] for name in ("wide", "tight")}
STOP_GRID = (1, 2, 5, 10)
TARGET_GRID = (2, 5, 10, 50, 100)
THRESHOLD_GRID = tuple(
    Momentum(min_price_pct=Decimal(price), min_oi_pct=Decimal(oi), min_volume=volume)
    for price, oi, volume in product(
        ("0.4", "0.8", "1.2", "2.0"), ("0.5", "1.0"), (500, 1000)
    )
)


def backtest_paths(
    spark: SparkSession,
    data_dir: str,
    presets: Mapping[str, Barriers] = PATH_PRESETS,
    also: Sequence[str] = (),
) -> DataFrame:
    """List each stored signal's quotes from its entry to the first touch of its stop or target.

    ``also`` lists additional quote columns to include.
    """
    return backtest.backtest_paths(
        read_testable_signals(spark, data_dir),
        read_complete_quotes(spark, data_dir),
        presets,
        also,
    )


def label_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    barriers: Barriers = Barriers(),
) -> DataFrame:
    """Label every stored signal with the first barrier its price touched that day, and upsert the labels."""
    table = Warehouse(spark, out_dir).labelled_signals
    signals = read_input(spark, data_dir, "stored_signals")
    table.merge(
        backtest.label_signals(signals, read_complete_quotes(spark, data_dir), barriers)
    )
    return table.read().select("signal_id", "entry", *EXIT_COLUMNS, "points")


def preset_scorecard(
    spark: SparkSession, data_dir: str, presets: Mapping[str, Barriers] = PRESETS
) -> DataFrame:
    """Compare the backtest presets by underlying and signal label."""
    signals = read_testable_signals(spark, data_dir)
    quotes = read_complete_quotes(spark, data_dir)
    return performance.preset_scorecard(
        backtest.label_under_presets(signals, quotes, presets)
    )


def barrier_sweep(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[int] = STOP_GRID,
    targets: Sequence[int] = TARGET_GRID,
) -> DataFrame:
    """Backtest the stored signals of each underlying over a grid of stop and target distances."""
    grid = backtest.label_over_grid(
        read_testable_signals(spark, data_dir),
        read_complete_quotes(spark, data_dir),
        stops,
        targets,
    )
    return grid.groupBy("underlying", "stop_points", "target_points").agg(
        *performance.scorecard_aggregates()
    )


def walk_forward_barriers(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[int] = STOP_GRID,
    targets: Sequence[int] = TARGET_GRID,
) -> DataFrame:
    """Select each day's stop and target using only earlier days, and evaluate them out of sample on that day."""
    grid = backtest.label_over_grid(
        read_testable_signals(spark, data_dir),
        read_complete_quotes(spark, data_dir),
        stops,
        targets,
    )
    return performance.walk_forward(grid)


def threshold_sweep(
    spark: SparkSession, data_dir: str, variants: Sequence[Momentum] = THRESHOLD_GRID
) -> DataFrame:
    """Replay and backtest the momentum strategy over a grid of entry thresholds."""
    return research.threshold_sweep(read_complete_quotes(spark, data_dir), variants)


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and backtest both strategies, and compare their shared signals with those unique to each."""
    return research.strategy_comparison(read_complete_quotes(spark, data_dir))


def signal_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each signal's maximum favourable and adverse excursion over the rest of its day."""
    return backtest.signal_excursions(
        read_testable_signals(spark, data_dir), read_complete_quotes(spark, data_dir)
    )


def signal_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's return after one, five and fifteen minutes, to measure signal decay."""
    return backtest.signal_markouts(
        read_testable_signals(spark, data_dir), read_complete_quotes(spark, data_dir)
    )


def spread_adjusted_outcomes(
    spark: SparkSession, data_dir: str, barriers: Barriers = Barriers()
) -> DataFrame:
    """Backtest on ask and bid prices with a one-snapshot delay, to measure spread and latency costs."""
    signals = read_testable_signals(spark, data_dir)
    quotes = read_complete_quotes(spark, data_dir)
    return backtest.spread_adjusted_outcomes(signals, quotes, barriers)


def equity_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the equity curve of all backtested signals, with drawdowns and losing streaks."""
    return performance.equity_curve(load_signal_outcomes(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outcomes by score decile, to check whether higher-scoring signals perform better."""
    return performance.score_deciles(load_signal_outcomes(spark, data_dir))


def outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate backtest results by underlying, side, hour and tradable band, with all subtotals."""
    return performance.outcome_cube(load_signal_outcomes(spark, data_dir))


def non_overlapping_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the signals that a desk could have traded one at a time, within its band, cutoff and daily cap."""
    signals = performance.filter_orderable(read_testable_signals(spark, data_dir))
    return performance.non_overlapping_trades(
        backtest.label_signals(signals, read_complete_quotes(spark, data_dir))
    )
