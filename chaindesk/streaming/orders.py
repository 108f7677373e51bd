"""Streaming jobs for order decisions and journal monitoring."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.columns import all_not_null
from chaindesk.operators.journal import (
    ORDER_KEY,
    REQUEST,
    RESPONSE,
    unanswered_requests,
)
from chaindesk.operators.orders import Records, prune_position_lists, order_decisions
from chaindesk.schemas import WATCHED_ENTRIES_SCHEMA
from chaindesk.settings import DeskSettings
from chaindesk.sources.tables import Period
from chaindesk.sources.warehouse import Warehouse
from chaindesk.stages import BrokerRecords, run_desk
from chaindesk.streaming.runner import MicroBatchStream, Inbox


class TradingPipelineStream(MicroBatchStream):
    """Runs the full pipeline on each batch of feed responses: ingestion, flattening, signals and order decisions.

    ``load_broker_records`` is called for every batch. The batch's orders are written to the outbox immediately, and
    the decision log is updated for the affected dates.

    Responses may arrive out of order. A late response is processed by event time: it adds any signals it triggers, and
    its decision uses all stored signals as of its timestamp. Earlier batches' signals and decisions are never revised.
    """

    name, reads = "desk", "chain_fetches"

    def __init__(
        self,
        inbox: Inbox,
        warehouse: Warehouse,
        load_broker_records: Callable[[], BrokerRecords],
        settings: DeskSettings = DeskSettings(),
    ):
        super().__init__(inbox, warehouse)
        self.load_broker_records = load_broker_records
        self.settings = settings

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        period = Period.of(batch_df, "fetched_at")
        if period is None:
            return
        broker = self.load_broker_records()
        polls = batch_df.withColumnRenamed("fetched_at", "polled_at")
        broker = broker._replace(
            position_lists=prune_position_lists(broker.position_lists, polls, period)
        )
        run_desk(batch_df, period, broker, self.warehouse, self.settings)


class OrderDecisionStream(MicroBatchStream):
    """Makes an order decision for each poll as of its event time. ``load_records`` is called for every batch."""

    name, reads = "order_decisions", "order_polls"

    def __init__(
        self,
        inbox: Inbox,
        warehouse: Warehouse,
        load_records: Callable[[], Records],
        settings: DeskSettings = DeskSettings(),
    ):
        super().__init__(inbox, warehouse)
        self.load_records = load_records
        self.settings = settings

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        period = Period.of(batch_df, "polled_at")
        records = self.load_records()
        if period:
            position_lists = prune_position_lists(
                records.position_lists, batch_df, period
            )
            records = replace(records, position_lists=position_lists).needed_for(
                period, self.settings.ordering
            )
        decisions = order_decisions(
            batch_df, records, self.settings.ordering, self.settings.hours
        )
        self.warehouse.decisions.insert_new(decisions, period)


class RequestTimeoutStream(MicroBatchStream):
    """Alerts on order requests with no response within the timeout. Journal entries must arrive in event-time order.

    The latest journal timestamp acts as the watermark: a request is evaluated once an entry past its deadline arrives.
    State holds the journal entries that are still within the timeout window.
    """

    name, reads, needs = (
        "unanswered_requests",
        "journal_entries",
        WATCHED_ENTRIES_SCHEMA,
    )

    def __init__(
        self,
        inbox: Inbox,
        warehouse: Warehouse,
        timeout: timedelta = timedelta(minutes=2),
    ):
        super().__init__(inbox, warehouse)
        self.patience = timeout
        self._waiting = self.state(WATCHED_ENTRIES_SCHEMA, ["entry_id"])

    def source(self) -> DataFrame:
        is_order_event = all_not_null(*ORDER_KEY, "recorded_at") & F.col(
            "route_key"
        ).isin(REQUEST, RESPONSE)
        return super().source().filter(is_order_event)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = batch_df.unionByName(self._waiting.read(before=batch_id))
        period = Period.of(entries, "recorded_at")
        if period is None:
            return
        is_pending = (
            Period((period.end, period.end))
            .widened(before=self.patience)
            .contains("recorded_at")
        )
        self.warehouse.request_alerts.insert_new(
            unanswered_requests(entries, self.patience).filter(~is_pending), period
        )
        self._waiting.replace(entries.filter(is_pending), revision=batch_id)

    def finish(self) -> None:
        """Flush alerts for pending requests. Call after the journal has ended and the stream has stopped."""
        pending_entries = self._waiting.read()
        if period := Period.of(pending_entries, "recorded_at"):
            self.warehouse.request_alerts.insert_new(
                unanswered_requests(pending_entries, self.patience), period
            )
