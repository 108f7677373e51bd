"""Jobs that build and reconcile the trade journal and the broker's position history."""

from pyspark.sql import DataFrame, SparkSession

from chaindesk.operators import execution, journal, positions
from chaindesk.operators.sizing import spread
from chaindesk.plans.inputs import read_complete_quotes, read_testable_signals
from chaindesk.sources.inputs import read_input
from chaindesk.sources.warehouse import Warehouse


def journal_order_sends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Journal each order that received a broker response as a request, a response and, if accepted, a trade."""
    table = Warehouse(spark, out_dir).send_journal
    table.insert_new(
        journal.journal_events(read_input(spark, data_dir, "order_sends")),
        in_time_order=True,
    )
    return table.read()


def route_journal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route journal entries by their key into the request, response and trade books."""
    books = Warehouse(spark, out_dir).books
    books.insert_new(
        journal.route_journal(read_input(spark, data_dir, "journal_entries")),
        in_time_order=True,
    )
    return books.read()


def journal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct order attempts from the request, response and trade books, and identify those missing a step."""
    return journal.journal_reconciliation(
        read_input(spark, data_dir, "journal_entries")
    )


def trade_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that violate the daily cap or the entry cutoff, and duplicate buys of the same signal."""
    return journal.trade_limit_audit(read_input(spark, data_dir, "journal_entries"))


def broker_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise broker rejections and missing responses by day and reason."""
    return journal.broker_rejections(read_input(spark, data_dir, "order_sends"))


def trade_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency and ask price slippage between each trade and its signal."""
    entries = read_input(spark, data_dir, "journal_entries")
    signals = read_input(spark, data_dir, "stored_signals")
    return execution.trade_slippage(
        entries, signals, read_complete_quotes(spark, data_dir)
    )


def parse_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the broker's position snapshots into one row per position."""
    return positions.parse_positions(
        spread(read_input(spark, data_dir, "position_lists"))
    )


def position_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each position's open and close times from successive position snapshots."""
    return positions.position_episodes(
        spread(read_input(spark, data_dir, "position_lists"))
    )


def account_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's broker-reported daily P&L with its journalled trades and their backtest results."""
    position_snapshots = read_input(spark, data_dir, "position_lists")
    entries = read_input(spark, data_dir, "journal_entries")
    signals = read_testable_signals(spark, data_dir)
    quotes = read_complete_quotes(spark, data_dir)
    return execution.account_daily_results(position_snapshots, entries, signals, quotes)
