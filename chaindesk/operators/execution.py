"""Execution analysis: compare actual trades with their originating signals and with broker-reported results."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.clock import interval, seconds_between, trade_date
from chaindesk.functions.columns import all_positive, all_not_null
from chaindesk.operators.asof import asof_join
from chaindesk.operators.backtest import label_signals
from chaindesk.operators.journal import accepted_trades
from chaindesk.operators.positions import closing_positions
from chaindesk.operators.quotes import filter_complete_rows
from chaindesk.schemas import CONTRACT_KEYS, QUOTE_ORDER, TOTAL_POINTS_TYPE
from chaindesk.settings import LOOKBACK, OrderSettings


def trade_slippage(
    journal: DataFrame,
    signals: DataFrame,
    quotes: DataFrame,
    max_signal_age: timedelta = OrderSettings.max_signal_age,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Compute each trade's delay since its signal and its slippage: the latest ask minus the signal's price."""
    valid_signals = filter_complete_rows(signals).select(
        "signal_id", *CONTRACT_KEYS, "created_at", "last_price"
    )
    trades = (
        accepted_trades(journal)
        .select("entry_id", "signal_id", "recorded_at")
        .join(valid_signals, "signal_id")
    )
    ask_quotes = quotes.filter(all_positive("top_ask_price")).select(
        *CONTRACT_KEYS, *QUOTE_ORDER, "top_ask_price"
    )
    id_desc = F.bitwise_not("quote_id")
    priced = asof_join(
        trades,
        ask_quotes,
        CONTRACT_KEYS,
        "recorded_at",
        "created_at",
        into="offer",
        within=lookback,
        ties=[id_desc],
    )
    ask = F.col("offer.top_ask_price")
    return priced.select(
        "entry_id",
        "signal_id",
        seconds_between("created_at", "recorded_at")
        .cast("double")
        .alias("delay_seconds"),
        (F.col("recorded_at") - F.col("created_at") > interval(max_signal_age)).alias(
            "was_stale"
        ),
        "offer.quote_id",
        ask.alias("ask_price"),
        (ask - F.col("last_price")).cast("decimal(21,8)").alias("slippage"),
    )


def account_daily_results(
    position_lists: DataFrame, journal: DataFrame, signals: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return the trade count, backtest points for those trades and broker-reported profit per account and date."""
    join_keys = ["account_id", "trade_date"]
    trades = accepted_trades(journal).filter(all_not_null("account_id"))
    outcomes = label_signals(
        signals.join(trades, "signal_id", "left_semi"), quotes
    ).select("signal_id", "points")
    return (
        trades.join(outcomes, "signal_id", "left")
        .groupBy("account_id", trade_date("recorded_at"))
        .agg(F.count("*").alias("trades"), F.sum("points").alias("points"))
        .join(closing_positions(position_lists), join_keys, "full")
        .selectExpr(
            *join_keys,
            "coalesce(trades, 0) AS trades",
            f"CAST(coalesce(points, 0) AS {TOTAL_POINTS_TYPE}) AS backtest_points",
            "positions",
            "realized_profit",
        )
    )
