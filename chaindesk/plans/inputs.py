"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from chaindesk.operators.backtest import label_signals, filter_backtestable
from chaindesk.operators.orders import Records
from chaindesk.operators.quotes import filter_complete_rows
from chaindesk.sources.inputs import read_input
from chaindesk.stages import BrokerRecords

BROKER_TABLES = ("instruments", "journal_entries", "position_lists")


def read_complete_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_rows(read_input(spark, data_dir, "option_quotes"))


def read_testable_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_backtestable(read_input(spark, data_dir, "stored_signals"))


def load_signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtestable stored signals, labelled with their exits under the default stop and target."""
    return label_signals(
        read_testable_signals(spark, data_dir), read_complete_quotes(spark, data_dir)
    )


def broker_records(spark: SparkSession, data_dir: str) -> BrokerRecords:
    return BrokerRecords(
        *(read_input(spark, data_dir, table) for table in BROKER_TABLES)
    )


def order_records(spark: SparkSession, data_dir: str) -> Records:
    return Records(
        read_input(spark, data_dir, "stored_signals"), *broker_records(spark, data_dir)
    )
