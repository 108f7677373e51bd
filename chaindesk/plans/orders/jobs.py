"""Jobs that build order decisions, request payloads and the decision log. No job sends anything to a broker."""

from pyspark.sql import DataFrame, SparkSession

from chaindesk import stages
from chaindesk.operators import orders, positions
from chaindesk.operators.sizing import spread
from chaindesk.plans.inputs import BROKER_TABLES, broker_records, order_records
from chaindesk.plans.reports import (
    DECISION_REPORT_COLUMNS,
    FETCH_DECISION_REPORT_COLUMNS,
)
from chaindesk.settings import DeskSettings, OrderSettings
from chaindesk.sources.inputs import validate_input_schemas, read_input
from chaindesk.sources.tables import Period
from chaindesk.sources.warehouse import Warehouse


def fetches_to_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DeskSettings = DeskSettings(),
) -> DataFrame:
    """Run the full pipeline: ingest feed responses, store quotes, emit signals and make an order decision per fetch.

    To resume an interrupted run, rerun it with the same ``out_dir``.
    """
    validate_input_schemas(spark, data_dir, "chain_fetches", *BROKER_TABLES)
    warehouse = Warehouse(spark, out_dir)
    fetches = read_input(spark, data_dir, "chain_fetches")
    if period := Period.of(fetches, "fetched_at"):
        stages.run_desk(
            fetches, period, broker_records(spark, data_dir), warehouse, settings
        )
    return warehouse.fetch_decisions.read().selectExpr(*FETCH_DECISION_REPORT_COLUMNS)


def actionable_signals(
    spark: SparkSession, data_dir: str, ordering: OrderSettings = OrderSettings()
) -> DataFrame:
    """Select a recent, tradable signal on a listed instrument for each poll, unless the daily cap is reached."""
    tables = ("order_polls", "stored_signals", "instruments", "journal_entries")
    return orders.actionable_signals(
        *(read_input(spark, data_dir, table) for table in tables), ordering
    )


def open_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each broker position list shows an open position for the account."""
    return positions.classify_position_lists(
        spread(read_input(spark, data_dir, "position_lists"))
    )


def order_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DeskSettings = DeskSettings(),
) -> DataFrame:
    """Compute and store a decision for each poll: either an order or the first skip reason."""
    return _write_decisions(Warehouse(spark, out_dir), data_dir, settings).select(
        *DECISION_REPORT_COLUMNS
    )


def order_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DeskSettings = DeskSettings(),
) -> DataFrame:
    """Write each bracket order's request payload to the outbox, and return the parsed outbox contents."""
    outbox = Warehouse(spark, out_dir).outbox
    outbox.insert_new(
        orders.order_documents(
            _build_order_decisions(spark, data_dir, settings), settings.ordering
        )
    )
    return orders.parse_order_documents(outbox.read().drop("polled_at"))


def decision_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DeskSettings = DeskSettings(),
) -> DataFrame:
    """Write a human-readable daily log of each account's start time and skipped polls."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.decision_log.publish(
        orders.decision_log(_write_decisions(warehouse, data_dir, settings))
    )
    return warehouse.decision_log.read()


def decision_funnel(
    spark: SparkSession, data_dir: str, settings: DeskSettings = DeskSettings()
) -> DataFrame:
    """Count the polls that pass each successive pre-trade check, per account and day."""
    polls = read_input(spark, data_dir, "order_polls")
    records = order_records(spark, data_dir)
    return orders.decision_funnel(polls, records, settings.ordering, settings.hours)


def _build_order_decisions(
    spark: SparkSession, data_dir: str, settings: DeskSettings
) -> DataFrame:
    polls = read_input(spark, data_dir, "order_polls")
    records = order_records(spark, data_dir)
    return orders.order_decisions(polls, records, settings.ordering, settings.hours)


def _write_decisions(
    warehouse: Warehouse, data_dir: str, settings: DeskSettings
) -> DataFrame:
    warehouse.decisions.insert_new(
        _build_order_decisions(warehouse.spark, data_dir, settings)
    )
    return warehouse.decisions.read()
