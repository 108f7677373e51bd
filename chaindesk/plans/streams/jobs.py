"""Jobs that replay a recorded table through a stream in batches and return the stream's output table.

The stream is stopped after each batch and restarted from its checkpoint. To run one live, point it at a real
inbox and call ``start``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaindesk.plans.inputs import broker_records, order_records
from chaindesk.plans.reports import (
    BREAKOUT_REPORT_COLUMNS,
    DECISION_REPORT_COLUMNS,
    FETCH_DECISION_REPORT_COLUMNS,
    LEG_SIGNAL_SUMMARY_COLUMNS,
    MOMENTUM_REPORT_COLUMNS,
)
from chaindesk.settings import Breakout, DeskSettings, Momentum
from chaindesk.sources.inputs import read_input
from chaindesk.sources.warehouse import Warehouse
from chaindesk.streaming.orders import (
    TradingPipelineStream,
    OrderDecisionStream,
    RequestTimeoutStream,
)
from chaindesk.streaming.playback import deliver_batches, replay_stream
from chaindesk.streaming.quotes import (
    QuoteBoardStream,
    QuoteIngestStream,
    SilenceAlertStream,
    SpotBarStream,
)
from chaindesk.streaming.runner import Inbox
from chaindesk.streaming.signals import (
    ExitAlertStream,
    SnapshotSignalStream,
    StrategySignalStream,
)


def stream_fetches_to_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DeskSettings = DeskSettings(),
) -> DataFrame:
    """Run ingestion, signal generation and order decisions on each micro-batch of feed responses."""
    inbox, warehouse = _create_inbox_and_warehouse(spark, out_dir)
    stream = TradingPipelineStream(
        inbox, warehouse, partial(broker_records, spark, data_dir), settings
    )
    replay_stream(stream, read_input(spark, data_dir, "chain_fetches"), "fetch_id")
    return warehouse.fetch_decisions.read().selectExpr(*FETCH_DECISION_REPORT_COLUMNS)


def stream_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and store quotes from incoming feed responses fetched during market hours."""
    inbox, warehouse = _create_inbox_and_warehouse(spark, out_dir)
    replay_stream(
        QuoteIngestStream(inbox, warehouse),
        read_input(spark, data_dir, "chain_fetches"),
        "fetch_id",
    )
    return warehouse.leg_quotes.read().withColumnRenamed("snapshot_id", "fetch_id")


def stream_snapshot_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Momentum = Momentum(),
) -> DataFrame:
    """Run the momentum strategy after each raw snapshot in arrival order, including late-arriving snapshots."""
    inbox, warehouse = _create_inbox_and_warehouse(spark, out_dir)
    replay_stream(
        SnapshotSignalStream(inbox, warehouse, strategy),
        read_input(spark, data_dir, "chain_snapshots"),
        "snapshot_id",
    )
    return warehouse.leg_signals.read().select(
        *LEG_SIGNAL_SUMMARY_COLUMNS, "emitted_by"
    )


def stream_momentum_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Momentum = Momentum(),
) -> DataFrame:
    """Emit momentum signals from a stream of quotes, at most once per quote."""
    stream = StrategySignalStream(
        *_create_inbox_and_warehouse(spark, out_dir), strategy
    )
    replay_stream(stream, read_input(spark, data_dir, "option_quotes"), "created_at")
    return stream.signals.read().select(*MOMENTUM_REPORT_COLUMNS)


def stream_breakout_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Breakout = Breakout(),
) -> DataFrame:
    """Emit breakout signals from a stream of quotes, keeping each chain's support and resistance up to date."""
    stream = StrategySignalStream(
        *_create_inbox_and_warehouse(spark, out_dir), strategy
    )
    replay_stream(stream, read_input(spark, data_dir, "option_quotes"), "created_at")
    return stream.signals.read().select(*BREAKOUT_REPORT_COLUMNS)


def stream_signal_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match the signal stream against the quote stream, and alert once when a signal first hits its stop or target."""
    inbox, warehouse = _create_inbox_and_warehouse(spark, out_dir)
    stream = ExitAlertStream(inbox, warehouse)
    signals = read_input(spark, data_dir, "stored_signals")
    quotes = read_input(spark, data_dir, "option_quotes").select(*stream.needs)
    for _ in zip(
        deliver_batches(inbox, "stored_signals", signals, "created_at"),
        deliver_batches(inbox, "option_quotes", quotes, "created_at"),
        strict=True,
    ):
        stream.drain()
    return warehouse.exit_alerts.read()


def stream_order_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DeskSettings = DeskSettings(),
) -> DataFrame:
    """Make an order decision for each incoming poll using the current signal, instrument, trade and position tables."""
    inbox, warehouse = _create_inbox_and_warehouse(spark, out_dir)
    stream = OrderDecisionStream(
        inbox, warehouse, partial(order_records, spark, data_dir), settings
    )
    replay_stream(stream, read_input(spark, data_dir, "order_polls"), "poll_id")
    return warehouse.decisions.read().select(*DECISION_REPORT_COLUMNS)


def stream_quote_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each contract's latest and previous quote."""
    inbox, warehouse = _create_inbox_and_warehouse(spark, out_dir)
    replay_stream(
        QuoteBoardStream(inbox, warehouse),
        read_input(spark, data_dir, "option_quotes"),
        "quote_id",
    )
    return warehouse.quote_board.read().drop("prev_created_at")


def stream_spot_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain one-minute OHLC bars of each underlying's spot price, updating them when late quotes arrive."""
    inbox, warehouse = _create_inbox_and_warehouse(spark, out_dir)
    replay_stream(
        SpotBarStream(inbox, warehouse),
        read_input(spark, data_dir, "option_quotes"),
        "quote_id",
    )
    ohlc_exprs = (
        "opening.spot AS open_spot",
        "high_spot",
        "low_spot",
        "closing.spot AS close_spot",
    )
    return warehouse.spot_bars.read().selectExpr(
        "underlying", "minute_start", *ohlc_exprs, "quotes"
    )


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert whenever a chain in the stream receives no quotes for more than a minute."""
    inbox, warehouse = _create_inbox_and_warehouse(spark, out_dir)
    replay_stream(
        SilenceAlertStream(inbox, warehouse),
        read_input(spark, data_dir, "option_quotes"),
        "created_at",
    )
    return warehouse.silence_alerts.read()


def stream_unanswered_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on order requests in the journal stream that receive no response within two minutes."""
    inbox, warehouse = _create_inbox_and_warehouse(spark, out_dir)
    stream = RequestTimeoutStream(inbox, warehouse)
    replay_stream(stream, read_input(spark, data_dir, "journal_entries"), "recorded_at")
    stream.finish()
    return warehouse.request_alerts.read()


def _create_inbox_and_warehouse(
    spark: SparkSession, out_dir: str | None
) -> tuple[Inbox, Warehouse]:
    warehouse = Warehouse(spark, out_dir)
    return Inbox(warehouse.root / "inbox"), warehouse
