"""Warehouse table definitions: names, keys and storage layouts under one output directory."""

from pyspark.sql import SparkSession

from chaindesk import schemas
from chaindesk.schemas import CHAIN_KEYS, CONTRACT_KEYS, INPUT_SCHEMAS, LEG_KEYS
from chaindesk.sources.decision_log import DecisionLog
from chaindesk.sources.folders import Folder
from chaindesk.sources.scratch import create_scratch_folder
from chaindesk.sources.tables import AppendTable, KeyedTable

# This sort order lets single-contract reads use Parquet statistics to skip the rest of a date partition.
_CONTRACT_SORT_KEYS = (*CONTRACT_KEYS, "created_at")


class Warehouse:
    """The tables under ``root``. Without a root they go to a new folder under ``spark.checkpoint.dir``.

    Nothing is created until a job writes to it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = base = Folder(spark, root) if root else create_scratch_folder(spark)
        quote_schema = INPUT_SCHEMAS["option_quotes"]
        snapshot_key = ["snapshot_id"]
        quote_key = ["quote_id"]

        self.raw_snapshots = AppendTable(
            base / "raw_snapshots",
            schemas.RAW_SNAPSHOTS_SCHEMA,
            snapshot_key,
            "fetched_at",
        )
        self.rejected_snapshots = AppendTable(
            base / "rejected_snapshots",
            schemas.REJECTED_SNAPSHOTS_SCHEMA,
            snapshot_key,
            "fetched_at",
        )
        self.processed_marks = AppendTable(
            base / "processed_marks",
            schemas.PROCESSED_FLAGS_SCHEMA,
            snapshot_key,
            "fetched_at",
        )
        self.leg_quotes = AppendTable(
            base / "leg_quotes",
            schemas.LEG_QUOTES_SCHEMA,
            LEG_KEYS,
            "created_at",
            sorted_by=_CONTRACT_SORT_KEYS,
        )
        self.leg_signals = AppendTable(
            base / "leg_signals", schemas.LEG_SIGNALS_SCHEMA, LEG_KEYS, "created_at"
        )

        self.clean_quotes = AppendTable(
            base / "clean_quotes", quote_schema, quote_key, "created_at"
        )
        self.faulty_quotes = AppendTable(
            base / "faulty_quotes",
            {**quote_schema, "faults": "array<string>"},
            quote_key,
        )
        self.incomplete_quotes = AppendTable(
            base / "incomplete_quotes", quote_schema, quote_key
        )
        self.compacted_quotes = KeyedTable(
            base / "compacted_quotes",
            {**quote_schema, "copies": "bigint", "conflicting": "boolean"},
            quote_key,
            "created_at",
            sorted_by=_CONTRACT_SORT_KEYS,
        )
        self.removed_quotes = KeyedTable(
            base / "removed_quotes",
            {"quote_id": "bigint", "survivor_id": "bigint"},
            quote_key,
        )

        self.signals = AppendTable(
            base / "signals", schemas.SIGNALS_SCHEMA, ["signal_id"], "created_at"
        )
        self.repaired_signals = KeyedTable(
            base / "repaired_signals",
            schemas.REPLAYED_SIGNALS_SCHEMA,
            quote_key,
            "created_at",
        )
        self.labelled_signals = KeyedTable(
            base / "labelled_signals",
            schemas.LABELLED_SIGNALS_SCHEMA,
            ["signal_id"],
            "created_at",
        )

        self.instruments = KeyedTable(
            base / "instruments", schemas.CURRENT_INSTRUMENTS_SCHEMA, ["name"]
        )
        self.decisions = AppendTable(
            base / "decisions", schemas.DECISIONS_SCHEMA, ["poll_id"], "polled_at"
        )
        self.fetch_decisions = AppendTable(
            base / "fetch_decisions",
            schemas.FETCH_DECISIONS_SCHEMA,
            ["poll_id"],
            "polled_at",
        )
        self.send_journal = AppendTable(
            base / "send_journal",
            {"send_id": "bigint", **schemas.JOURNAL_EVENT_SCHEMA},
            ["send_id", "kind"],
            split_by=["kind"],
        )
        self.books = AppendTable(
            base / "books",
            {"entry_id": "bigint", **schemas.JOURNAL_EVENT_SCHEMA},
            ["entry_id"],
            split_by=["kind"],
        )
        self.outbox = AppendTable(
            base / "outbox",
            schemas.ORDER_DOCUMENTS_SCHEMA,
            ["poll_id"],
            "polled_at",
            file_format="json",
        )
        self.decision_log = DecisionLog(base / "decision_log")

        self.coverage_summaries = KeyedTable(
            base / "coverage_summaries",
            schemas.COVERAGE_SUMMARIES_SCHEMA,
            ["underlying", "trade_date"],
        )
        self.quote_board = KeyedTable(
            base / "quote_board", schemas.QUOTE_BOARD_SCHEMA, CONTRACT_KEYS
        )
        self.spot_bars = KeyedTable(
            base / "spot_bars",
            schemas.SPOT_BARS_SCHEMA,
            ["underlying", "minute_start"],
            "minute_start",
        )
        self.exit_alerts = AppendTable(
            base / "exit_alerts",
            {"signal_id": "bigint", **schemas.EXIT_COLUMNS},
            ["signal_id"],
            "exit_at",
        )
        self.request_alerts = AppendTable(
            base / "request_alerts",
            schemas.REQUEST_ALERTS_SCHEMA,
            ["entry_id"],
            "recorded_at",
        )
        self.silence_alerts = AppendTable(
            base / "silence_alerts",
            schemas.SILENCE_ALERTS_SCHEMA,
            [*CHAIN_KEYS, "silent_since"],
            "silent_since",
        )

        self.outcome_models = base / "outcome_models"
        self.outcome_metrics = KeyedTable(
            base / "outcome_metrics", schemas.OUTCOME_METRICS_SCHEMA, ["split"]
        )
        self.regime_model = KeyedTable(
            base / "regime_model", schemas.REGIME_MODEL_SCHEMA, key=[]
        )
        self.print_model = KeyedTable(
            base / "print_model", schemas.PRINT_MODEL_SCHEMA, key=[]
        )

    def replayed_signals(self, strategy_name: str) -> AppendTable:
        """Return the table of a strategy's signals over the quote history, with at most one signal per quote."""
        return AppendTable(
            self.root / f"{strategy_name}_signals",
            schemas.REPLAYED_SIGNALS_SCHEMA,
            ["quote_id"],
            "created_at",
        )
