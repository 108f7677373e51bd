"""Streaming jobs for quote ingestion, aggregation and feed monitoring."""

from datetime import timedelta

from pyspark.sql import DataFrame

from chaindesk.functions.clock import MINUTE
from chaindesk.operators.feed import land_snapshots
from chaindesk.operators.market import merge_spot_bars, spot_bars, update_quote_board
from chaindesk.operators.quality import sessionize_quotes
from chaindesk.operators.quotes import filter_complete_rows
from chaindesk.schemas import CONTRACT_KEYS, QUOTE_ORDER
from chaindesk.settings import MarketHours
from chaindesk.sources.scratch import materialize
from chaindesk.sources.tables import Period
from chaindesk.sources.warehouse import Warehouse
from chaindesk.stages import store_quotes
from chaindesk.streaming.runner import MicroBatchStream, Inbox


class QuoteIngestStream(MicroBatchStream):
    """Ingests quotes from feed responses fetched during market hours and quarantines malformed documents."""

    name, reads = "quote_ingest", "chain_fetches"

    def __init__(
        self, inbox: Inbox, warehouse: Warehouse, hours: MarketHours = MarketHours()
    ):
        super().__init__(inbox, warehouse)
        self.hours = hours

    def source(self) -> DataFrame:
        return land_snapshots(super().source(), self.hours)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        store_quotes(batch_df, self.warehouse, Period.of(batch_df, "fetched_at"))


class QuoteBoardStream(MicroBatchStream):
    """Maintains the latest and previous quote for each contract. Quotes may arrive out of order."""

    name, reads = "quote_board", "option_quotes"
    needs = (*CONTRACT_KEYS, *QUOTE_ORDER, "last_price", "oi", "volume")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        board = self.warehouse.quote_board
        board.merge(
            update_quote_board(
                board.read(before=batch_id), filter_complete_rows(batch_df)
            ),
            revision=batch_id,
        )


class SpotBarStream(MicroBatchStream):
    """Maintains one-minute spot price bars for each underlying.

    The stored bars are the only state, so arbitrarily late quotes still update their bar and no watermark is needed.
    """

    name, reads = "spot_bars", "option_quotes"
    needs = ("underlying", *QUOTE_ORDER, "spot")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        period = Period.of(batch_df, "created_at")
        if period is None:
            return
        table = self.warehouse.spot_bars
        new_bars = spot_bars(batch_df)
        existing_bars = table.read(period.widened(before=MINUTE), before=batch_id).join(
            new_bars, list(table.key), "left_semi"
        )
        table.merge(
            merge_spot_bars(new_bars.unionByName(existing_bars)), revision=batch_id
        )


class SilenceAlertStream(MicroBatchStream):
    """Alerts when a chain stops receiving quotes while the rest of the feed stays active.

    Spark's state store holds one open session window per chain. Quotes later than ``watermark_delay`` may be dropped
    and never retract an alert.
    """

    name, reads = "silence_alerts", "option_quotes"
    needs = (*CONTRACT_KEYS, "created_at")

    def __init__(
        self,
        inbox: Inbox,
        warehouse: Warehouse,
        max_silence: timedelta = MINUTE,
        watermark_delay: timedelta = MINUTE,
    ):
        super().__init__(inbox, warehouse)
        self.max_silence = max_silence
        self.lateness = watermark_delay

    def source(self) -> DataFrame:
        return sessionize_quotes(
            filter_complete_rows(super().source()), self.max_silence, self.lateness
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: Spark commits its state only if the batch is evaluated once and in full.
        alerts = materialize(batch_df)
        if period := Period.of(alerts, "silent_since"):
            self.warehouse.silence_alerts.insert_new(alerts, period)
