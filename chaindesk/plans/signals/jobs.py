"""Jobs that run the strategies on the quote history, plus diagnostic views that explain their signals."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaindesk.functions.changes import PCT_COLUMNS
from chaindesk.operators import quotes, repair, research, screens, state, strategies
from chaindesk.plans.inputs import read_complete_quotes
from chaindesk.plans.reports import (
    BREAKOUT_REPORT_COLUMNS,
    LEVEL_COLUMNS,
    MOMENTUM_REPORT_COLUMNS,
    SIGNAL_SUMMARY_COLUMNS,
)
from chaindesk.schemas import CONTRACT_KEYS, SIGNALS_SCHEMA
from chaindesk.settings import LOOKBACK, Breakout, Momentum, Strategy
from chaindesk.sources.inputs import read_input
from chaindesk.sources.scratch import materialize
from chaindesk.sources.warehouse import Warehouse


def momentum_signals_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Momentum = Momentum(),
) -> DataFrame:
    """Run the momentum strategy at each chain's latest tick, and append new signals to a copy of the stored signals."""
    signals = _append_latest_signals(
        spark, data_dir, out_dir, strategy, strategies.momentum_signals
    )
    return signals.select("quote_id", *SIGNAL_SUMMARY_COLUMNS)


def breakout_signals_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Breakout = Breakout(),
) -> DataFrame:
    """Run the breakout strategy at each chain's latest tick, and append new signals to a copy of the stored signals."""
    signals = _append_latest_signals(
        spark, data_dir, out_dir, strategy, strategies.breakout_signals
    )
    return signals.select("quote_id", *SIGNAL_SUMMARY_COLUMNS, *LEVEL_COLUMNS)


def replay_momentum_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Momentum = Momentum(),
) -> DataFrame:
    """Replay the momentum strategy over the full quote history and store the resulting signals."""
    return _write_replayed_signals(spark, data_dir, out_dir, strategy).select(
        *MOMENTUM_REPORT_COLUMNS
    )


def replay_breakout_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Breakout = Breakout(),
) -> DataFrame:
    """Replay the breakout strategy over the full quote history and store the resulting signals."""
    return _write_replayed_signals(spark, data_dir, out_dir, strategy).select(
        *BREAKOUT_REPORT_COLUMNS
    )


def strongest_side_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the momentum strategy, prioritizing the higher-scoring side when both a call and a put qualify."""
    signals = strategies.replay_signals(
        read_complete_quotes(spark, data_dir), Momentum(on_conflict="strongest")
    )
    return signals.select(
        "quote_id", *CONTRACT_KEYS, "created_at", "emitted_at", "score", "contested"
    )


def repair_late_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = Momentum(),
) -> DataFrame:
    """Merge corrections for late-arriving quotes into the signal table, and report the changed signals.

    If the table does not exist yet, it is initialized by replaying the on-time quotes.
    """
    table = Warehouse(spark, out_dir).repaired_signals
    history = read_complete_quotes(spark, data_dir)
    late_id_thresholds = materialize(repair.find_late_id_thresholds(history))
    on_time_quotes = repair.flag_late_quotes(history, late_id_thresholds).filter(
        "NOT is_late"
    )
    table.replace(strategies.replay_signals(on_time_quotes, strategy), revision=0)

    corrections = materialize(
        repair.compute_signal_corrections(
            table.read(), history, late_id_thresholds, strategy
        )
    )
    updates = corrections.select(
        "quote_id", F.col("new").dropFields("quote_id").alias("new")
    )
    table.merge(updates.select("*", "new.*"), deleted=F.isnull("new"))
    return repair.describe_corrections(corrections)


def quote_changes(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the previous quote's values and the percent changes from them for each quote."""
    prev_columns = [f"prev_{name}" for name in ("quote_id", *PCT_COLUMNS)]
    changes = quotes.quote_changes(
        read_complete_quotes(spark, data_dir).select(
            *CONTRACT_KEYS, *quotes.LAG_COLUMNS
        ),
        lookback,
    )
    return changes.select("quote_id", *prev_columns, *PCT_COLUMNS.values())


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of tick-to-tick changes to assess how selective the thresholds are."""
    return research.compute_change_quantiles(read_complete_quotes(spark, data_dir))


def chain_state(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Reconstruct the chain state used by the strategies at each tick, forward-filling missing contracts."""
    return state.chain_state(
        read_complete_quotes(spark, data_dir), lookback
    ).selectExpr(
        *CONTRACT_KEYS,
        "tick_at",
        "quote_id",
        "prev_quote_id",
        "last_price",
        "oi",
        "created_at < tick_at AS is_stale",
    )


def latest_chain_state(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the latest chain state used by the live strategies, with per-contract changes, support and resistance."""
    latest_state = state.with_levels(
        state.get_latest_state(read_complete_quotes(spark, data_dir), lookback)
    )
    state_columns = (
        "tick_at",
        "quote_id",
        "created_at",
        "prev_quote_id",
        "last_price",
        "oi",
        *LEVEL_COLUMNS,
    )
    return quotes.with_pct_changes(latest_state).select(
        *CONTRACT_KEYS, *state_columns, *PCT_COLUMNS.values()
    )


def support_resistance(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Track the strikes with the highest put and call open interest over time."""
    return state.support_resistance(
        state.chain_state(read_complete_quotes(spark, data_dir), lookback)
    )


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which entry rules each quote matches at its own tick, before conflict resolution."""
    return research.rule_hits(read_complete_quotes(spark, data_dir))


def screen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the optional price, volume and distance screens to every quote."""
    screened = screens.screen_quotes(read_input(spark, data_dir, "option_quotes"))
    flags = ("priced", "traded", "near_money", "in_range", "kept")
    return screened.select("quote_id", "atm_distance", "strike_offset", *flags)


def screen_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the trading band and the optional time and label screens to every stored signal."""
    screened = screens.screen_signals(read_input(spark, data_dir, "stored_signals"))
    return screened.select(
        "signal_id", "in_band", "after_opening", "label_matches", "kept"
    )


def full_window_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check at each tick whether the lowest strike in the lookback window has exactly ten quotes."""
    return screens.check_full_window(read_complete_quotes(spark, data_dir))


def screened_momentum_signals(
    spark: SparkSession, data_dir: str, strategy: Momentum = Momentum()
) -> DataFrame:
    """Filter the history to quotes that pass the screens, then replay the momentum strategy on the result."""
    filtered_quotes = screens.screen_quotes(
        read_complete_quotes(spark, data_dir)
    ).filter("kept")
    return strategies.replay_signals(filtered_quotes, strategy).select(
        *MOMENTUM_REPORT_COLUMNS
    )


def _write_replayed_signals(
    spark: SparkSession, data_dir: str, out_dir: str | None, strategy: Strategy
) -> DataFrame:
    table = Warehouse(spark, out_dir).replayed_signals(strategy.name)
    table.insert_new(
        strategies.replay_signals(read_complete_quotes(spark, data_dir), strategy)
    )
    return table.read()


def _append_latest_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    strategy: Strategy,
    signal_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Seed the working table with the stored signals, append new signals, and return all rows for this strategy."""
    table = Warehouse(spark, out_dir).signals
    stored_signals = read_input(spark, data_dir, "stored_signals")
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in SIGNALS_SCHEMA.items()
        if name not in stored_signals.columns
    }
    table.insert_new(stored_signals.withColumns(missing_columns), in_time_order=True)

    existing = table.read()
    max_id = existing.agg(F.max("signal_id")).first()[0] or 0
    table.insert_new(
        strategies.with_signal_ids(
            signal_fn(read_complete_quotes(spark, data_dir), existing, strategy), max_id
        )
    )
    return table.read().filter(F.col("strategy") == strategy.name)
