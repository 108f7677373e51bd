"""Schemas (column names and Spark types) of every table the library reads or writes."""

Schema = dict[str, str]

CHAIN_KEYS = ("underlying", "expiry")
CONTRACT_KEYS = (*CHAIN_KEYS, "strike", "side")
TICK_KEYS = (*CHAIN_KEYS, "tick_at")
QUOTE_ORDER = ("created_at", "quote_id")
# A quote flattened from a snapshot is keyed by its position in the snapshot's payload.
LEG_KEYS = ("snapshot_id", "strike_position", "side")

TIMESTAMP_TYPE = "timestamp_ntz"
STRIKE_TYPE = "decimal(18,2)"
PRICE_TYPE = "decimal(18,8)"
POINTS_TYPE = "decimal(19,8)"
TOTAL_POINTS_TYPE = "decimal(38,8)"
ORDER_PRICE_TYPE = "decimal(19,6)"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


CONTRACT_COLUMNS = {
    "underlying": "string",
    "expiry": "date",
    "strike": STRIKE_TYPE,
    "side": "string",
}

QUOTE_MEASURES = {
    "iv": PRICE_TYPE,
    "last_price": PRICE_TYPE,
    "oi": "bigint",
    "previous_close_price": PRICE_TYPE,
    "previous_oi": "bigint",
    "previous_volume": "bigint",
    "top_ask_price": PRICE_TYPE,
    "top_ask_quantity": "bigint",
    "top_bid_price": PRICE_TYPE,
    "top_bid_quantity": "bigint",
    "volume": "bigint",
    "delta": PRICE_TYPE,
    "theta": PRICE_TYPE,
    "gamma": PRICE_TYPE,
    "vega": PRICE_TYPE,
    "spot": PRICE_TYPE,
}

INPUT_SCHEMAS: dict[str, Schema] = {
    "chain_fetches": {
        "fetch_id": "bigint",
        "account_id": "bigint",
        "underlying": "string",
        "expiry_text": "string",
        "fetched_at": TIMESTAMP_TYPE,
        "http_status": "int",
        "payload": "string",
    },
    "chain_snapshots": {
        "snapshot_id": "bigint",
        "fetched_at": TIMESTAMP_TYPE,
        "payload": "string",
        "is_processed": "int",
        "expiry": "date",
        "underlying": "string",
    },
    "option_quotes": {
        "quote_id": "bigint",
        **CONTRACT_COLUMNS,
        "created_at": TIMESTAMP_TYPE,
        **QUOTE_MEASURES,
    },
    "stored_signals": {
        "signal_id": "bigint",
        "quote_id": "bigint",
        **CONTRACT_COLUMNS,
        "created_at": TIMESTAMP_TYPE,
        "signal_type": "string",
        "score": "decimal(8,4)",
        "last_price": "decimal(18,6)",
        "strike_offset": "int",
        "emitted_at": TIMESTAMP_TYPE,
    },
    "instruments": {
        "security_id": "string",
        "symbol_name": "string",
        "display_name": "string",
        "recorded_at": TIMESTAMP_TYPE,
    },
    "expiry_lists": {
        "list_id": "bigint",
        "underlying": "string",
        "fetched_at": TIMESTAMP_TYPE,
        "payload": "string",
    },
    "order_polls": {
        "poll_id": "bigint",
        "account_id": "bigint",
        "underlying": "string",
        "polled_at": TIMESTAMP_TYPE,
    },
    "position_lists": {
        "observation_id": "bigint",
        "account_id": "bigint",
        "observed_at": TIMESTAMP_TYPE,
        "http_status": "int",
        "payload": "string",
    },
    "journal_entries": {
        "entry_id": "bigint",
        "account_id": "bigint",
        "signal_id": "bigint",
        "route_key": "int",
        "payload": "string",
        "recorded_at": TIMESTAMP_TYPE,
    },
    "order_sends": {
        "send_id": "bigint",
        "account_id": "bigint",
        "signal_id": "bigint",
        "sent_at": TIMESTAMP_TYPE,
        "request_payload": "string",
        "http_status": "int",
        "response_payload": "string",
    },
}

RAW_SNAPSHOTS_SCHEMA = {**INPUT_SCHEMAS["chain_snapshots"], "account_id": "bigint"}
REJECTED_SNAPSHOTS_SCHEMA = {
    "snapshot_id": "bigint",
    "fetched_at": TIMESTAMP_TYPE,
    "payload": "string",
    "reason": "string",
}
PROCESSED_FLAGS_SCHEMA = {
    "snapshot_id": "bigint",
    "fetched_at": TIMESTAMP_TYPE,
    "is_processed": "int",
}

_LEG_COLUMNS = {
    "snapshot_id": "bigint",
    "strike_position": "int",
    **CONTRACT_COLUMNS,
    "created_at": TIMESTAMP_TYPE,
}
LEG_QUOTES_SCHEMA = {**_LEG_COLUMNS, **QUOTE_MEASURES}

# Measures recorded for the quote that triggered a signal, with their storage precision and scale.
SIGNAL_MEASURES = {
    "signal_type": "string",
    "score": "decimal(8,4)",
    "last_price": "decimal(18,6)",
    "prev_last_price": "decimal(18,6)",
    "price_pct": "decimal(9,4)",
    "oi": "decimal(18,0)",
    "prev_oi": "decimal(18,0)",
    "oi_pct": "decimal(9,4)",
    "volume": "bigint",
    "prev_volume": "bigint",
    "volume_pct": "decimal(9,4)",
    "iv": "decimal(9,6)",
    "prev_iv": "decimal(9,6)",
    "iv_pct": "decimal(9,4)",
    "delta": "decimal(9,6)",
    "gamma": "decimal(9,6)",
    "vega": "decimal(9,6)",
    "strike_offset": "int",
}
_EMISSION_COLUMNS = {
    "strategy": "string",
    "emitted_at": TIMESTAMP_TYPE,
    "support": STRIKE_TYPE,
    "resistance": STRIKE_TYPE,
}

REPLAYED_SIGNALS_SCHEMA = {
    "quote_id": "bigint",
    **CONTRACT_COLUMNS,
    "created_at": TIMESTAMP_TYPE,
    **SIGNAL_MEASURES,
    **_EMISSION_COLUMNS,
}
SIGNALS_SCHEMA = {"signal_id": "bigint", **REPLAYED_SIGNALS_SCHEMA}
LEG_SIGNALS_SCHEMA = {
    **_LEG_COLUMNS,
    **SIGNAL_MEASURES,
    **_EMISSION_COLUMNS,
    "emitted_by": "bigint",
}

EXIT_COLUMNS = {
    "result": "string",
    "exit_quote_id": "bigint",
    "exit_at": TIMESTAMP_TYPE,
    "exit_price": PRICE_TYPE,
}
LABELLED_SIGNALS_SCHEMA = {
    **INPUT_SCHEMAS["stored_signals"],
    "entry": "decimal(18,2)",
    **EXIT_COLUMNS,
    "points": POINTS_TYPE,
}

ORDER_TERMS = {
    "security_id": "string",
    "quantity": "int",
    "target_price": ORDER_PRICE_TYPE,
    "stop_price": ORDER_PRICE_TYPE,
}
DECISIONS_SCHEMA = {
    **INPUT_SCHEMAS["order_polls"],
    "decision": "string",
    "signal_id": "bigint",
    **ORDER_TERMS,
}
FETCH_DECISIONS_SCHEMA = {
    **DECISIONS_SCHEMA,
    "signal_id": "string",
    "signal_fetch_id": "bigint",
    "strike": STRIKE_TYPE,
    "side": "string",
}
ORDER_DOCUMENTS_SCHEMA = {
    "poll_id": "bigint",
    "polled_at": TIMESTAMP_TYPE,
    "payload": "string",
}

JOURNAL_EVENT_SCHEMA = {
    "kind": "string",
    "account_id": "bigint",
    "signal_id": "bigint",
    "payload": "string",
    "recorded_at": TIMESTAMP_TYPE,
}

CURRENT_INSTRUMENTS_SCHEMA = {
    "name": "string",
    "security_id": "string",
    "recorded_at": TIMESTAMP_TYPE,
    "first_recorded_at": TIMESTAMP_TYPE,
}

QUOTE_BOARD_SCHEMA = {
    **CONTRACT_COLUMNS,
    "quote_id": "bigint",
    "created_at": TIMESTAMP_TYPE,
    "last_price": PRICE_TYPE,
    "oi": "bigint",
    "volume": "bigint",
    "prev_quote_id": "bigint",
    "prev_last_price": PRICE_TYPE,
    "prev_created_at": TIMESTAMP_TYPE,
}

# Each bar stores its opening and closing quotes so that a late-arriving quote can replace either one.
_SPOT_PRINT_TYPE = (
    f"struct<created_at: {TIMESTAMP_TYPE}, quote_id: bigint, spot: {PRICE_TYPE}>"
)
SPOT_BARS_SCHEMA = {
    "underlying": "string",
    "minute_start": TIMESTAMP_TYPE,
    "opening": _SPOT_PRINT_TYPE,
    "high_spot": PRICE_TYPE,
    "low_spot": PRICE_TYPE,
    "closing": _SPOT_PRINT_TYPE,
    "quotes": "bigint",
}

REQUEST_ALERTS_SCHEMA = {
    "entry_id": "bigint",
    "account_id": "bigint",
    "signal_id": "bigint",
    "recorded_at": TIMESTAMP_TYPE,
    "deadline": TIMESTAMP_TYPE,
}
SILENCE_ALERTS_SCHEMA = {
    "underlying": "string",
    "expiry": "date",
    "quoted_from": TIMESTAMP_TYPE,
    "silent_since": TIMESTAMP_TYPE,
    "quotes": "bigint",
}

COVERAGE_SUMMARIES_SCHEMA = {
    "underlying": "string",
    "trade_date": "date",
    "quotes": "bigint",
    "contracts": "binary",
    "contract_minutes": "binary",
}

# Streaming state persisted between micro-batches.
_STRATEGY_MEASURES = {
    name: QUOTE_MEASURES[name]
    for name in ("last_price", "oi", "volume", "iv", "delta", "gamma", "vega", "spot")
}
LIVE_QUOTES_SCHEMA = {
    "quote_id": "bigint",
    **CONTRACT_COLUMNS,
    "created_at": TIMESTAMP_TYPE,
    **_STRATEGY_MEASURES,
}
LIVE_LEGS_SCHEMA = {**_LEG_COLUMNS, **_STRATEGY_MEASURES, "signalled": "boolean"}
WATCHED_SIGNALS_SCHEMA = {
    "signal_id": "bigint",
    **CONTRACT_COLUMNS,
    "created_at": TIMESTAMP_TYPE,
    "last_price": "decimal(18,6)",
}
WATCHED_PRICES_SCHEMA = {
    "quote_id": "bigint",
    **CONTRACT_COLUMNS,
    "created_at": TIMESTAMP_TYPE,
    "last_price": PRICE_TYPE,
}
WATCHED_ENTRIES_SCHEMA = {
    name: dtype
    for name, dtype in INPUT_SCHEMAS["journal_entries"].items()
    if name != "payload"
}

OUTCOME_METRICS_SCHEMA = {
    "split": "string",
    "signals": "bigint",
    "log_loss": "double",
    "roc_area": "double",
    "model_path": "string",
}
REGIME_MODEL_SCHEMA = {
    "means": "array<double>",
    "deviations": "array<double>",
    "centres": "array<array<double>>",
}
PRINT_MODEL_SCHEMA = {"weights": "array<double>", "typical_errors": "array<double>"}
