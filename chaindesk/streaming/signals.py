"""Streaming jobs for signal generation and exit monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.operators.arrivals import compare_arrivals, live_legs, signals_by_arrival
from chaindesk.operators.backtest import label_signals, filter_backtestable
from chaindesk.operators.quotes import (
    filter_complete_rows,
    get_latest_tick,
    prune_quote_state,
)
from chaindesk.operators.strategies import replay_signals
from chaindesk.schemas import (
    LEG_KEYS,
    LIVE_LEGS_SCHEMA,
    LIVE_QUOTES_SCHEMA,
    WATCHED_PRICES_SCHEMA,
    WATCHED_SIGNALS_SCHEMA,
)
from chaindesk.session import run_concurrently
from chaindesk.settings import Barriers, Momentum, Strategy
from chaindesk.sources.scratch import materialize
from chaindesk.sources.tables import AppendTable, Period
from chaindesk.sources.warehouse import Warehouse
from chaindesk.stages import store_quotes
from chaindesk.streaming.runner import MicroBatchStream, Inbox


class StrategySignalStream(MicroBatchStream):
    """Runs a strategy on quotes. Each chain's quotes must arrive in event-time order, with ties in the same batch.

    Each chain has its own watermark, its latest quote timestamp, so chains can advance independently. State holds the
    last two quotes per contract within the lookback from that watermark, so the output matches a replay of the full
    history. A quote behind its chain's watermark emits no signal at its own tick, but is still used as history for
    later ticks.
    """

    reads, needs = "option_quotes", LIVE_QUOTES_SCHEMA

    def __init__(
        self, inbox: Inbox, warehouse: Warehouse, strategy: Strategy = Momentum()
    ):
        self.name = f"{strategy.name}_signals"
        super().__init__(inbox, warehouse)
        self.strategy = strategy
        self.signals = warehouse.replayed_signals(strategy.name)
        self._recent = self.state(LIVE_QUOTES_SCHEMA, ["quote_id"])

    def source(self) -> DataFrame:
        return filter_complete_rows(super().source())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so that the source files are scanned once and Spark knows the batch size.
        batch_df = materialize(batch_df)
        lookback = self.strategy.lookback
        period = Period.of(batch_df, "created_at")
        if period is None:
            return
        history = self._recent.read(before=batch_id)
        quotes = batch_df.unionByName(history)
        new_signals = replay_signals(
            quotes, self.strategy, after=get_latest_tick(history)
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self.signals.insert_new(
                new_signals, period.widened(before=lookback)
            ),
            lambda: self._recent.replace(
                prune_quote_state(quotes, lookback), revision=batch_id
            ),
        )


class SnapshotSignalStream(MicroBatchStream):
    """Stores quotes from raw snapshots and runs the momentum strategy after each snapshot, in snapshot ID order."""

    name, reads = "snapshot_signals", "chain_snapshots"

    def __init__(
        self, inbox: Inbox, warehouse: Warehouse, strategy: Momentum = Momentum()
    ):
        super().__init__(inbox, warehouse)
        self.strategy = strategy
        self._recent = self.state(LIVE_LEGS_SCHEMA, LEG_KEYS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        period = Period.of(batch_df, "fetched_at")
        has_redeliveries = (
            period is not None and not self._stored_quotes(batch_df, period).isEmpty()
        )
        parsed_quotes = store_quotes(batch_df, self.warehouse, period)
        if period is None:
            return
        # The table keeps the first version of each snapshot, so it can differ from the batch only on redelivery.
        quotes = (
            self._stored_quotes(batch_df, period)
            if has_redeliveries
            else parsed_quotes.filter("snapshot_id IS NOT NULL")
        )
        history = self._recent.read(before=batch_id)
        new_quotes = filter_complete_rows(quotes)
        lookback = self.strategy.lookback
        comparisons = compare_arrivals(history, new_quotes, self.strategy)
        signals = materialize(
            signals_by_arrival(history, new_quotes, self.strategy, comparisons)
        )
        self.warehouse.leg_signals.insert_new(
            signals, period.widened(lookback, lookback)
        )
        self._recent.replace(
            live_legs(comparisons, signals, self.strategy), revision=batch_id
        )

    def _stored_quotes(self, batch_df: DataFrame, period: Period) -> DataFrame:
        return self.warehouse.leg_quotes.read(period).join(
            batch_df.select("snapshot_id"), "snapshot_id", "left_semi"
        )


class ExitAlertStream(MicroBatchStream):
    """Emits one alert per signal when its stop or target is first hit.

    Quotes must arrive in event-time order, with ties in the same batch, so that every detected exit is final. Signals
    may arrive before or after their quotes: prices are retained so a late signal can be evaluated over its trade date.
    """

    name, reads, needs = "exit_alerts", "option_quotes", WATCHED_PRICES_SCHEMA

    def __init__(
        self, inbox: Inbox, warehouse: Warehouse, barriers: Barriers = Barriers()
    ):
        super().__init__(inbox, warehouse)
        self.barriers = barriers
        self._open = self.state(WATCHED_SIGNALS_SCHEMA, ["signal_id"])
        self._prices = AppendTable(
            self.folder / "prices", WATCHED_PRICES_SCHEMA, ["quote_id"], "created_at"
        )

    def source(self) -> DataFrame:
        signals = filter_backtestable(self.inbox.read("stored_signals")).select(
            F.struct(*WATCHED_SIGNALS_SCHEMA).alias("signal")
        )
        quotes = filter_complete_rows(super().source()).select(
            F.struct(*WATCHED_PRICES_SCHEMA).alias("quote")
        )
        return signals.unionByName(quotes, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        signals, quotes = (
            batch_df.filter(F.isnotnull(column)).select(f"{column}.*")
            for column in ("signal", "quote")
        )
        signal_period = Period.of(signals, "created_at")
        quote_period = Period.of(quotes, "created_at")
        if quote_period:
            self._prices.insert_new(quotes, quote_period)
        # Open signals were already checked against earlier prices. New signals need prices through the end of their day.
        scan_period = Period.covering(
            quote_period, signal_period and signal_period.to_end_of_day()
        )
        if scan_period is None:
            return
        candidate_signals = signals.unionByName(self._open.read(before=batch_id))
        labelled_signals = materialize(
            label_signals(
                candidate_signals, self._prices.read(scan_period), self.barriers
            )
        )
        self.warehouse.exit_alerts.insert_new(
            labelled_signals.filter("result IS NOT NULL"), scan_period
        )
        open_signals = labelled_signals.filter("result IS NULL")
        if quote_period:
            open_signals = open_signals.filter(
                F.col("created_at").cast("date") >= quote_period.end.date()
            )
        self._open.replace(open_signals, revision=batch_id)
