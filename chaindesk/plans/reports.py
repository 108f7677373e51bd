"""Output columns shared by the signal and decision jobs. The stored tables contain additional columns."""

from chaindesk.schemas import CONTRACT_KEYS, ORDER_TERMS

SIGNAL_SUMMARY_COLUMNS = (
    *CONTRACT_KEYS,
    "created_at",
    "signal_type",
    "score",
    "last_price",
    "price_pct",
    "oi_pct",
    "volume_pct",
    "strike_offset",
)
LEVEL_COLUMNS = ("support", "resistance")
MOMENTUM_REPORT_COLUMNS = ("quote_id", *SIGNAL_SUMMARY_COLUMNS, "emitted_at")
BREAKOUT_REPORT_COLUMNS = (*MOMENTUM_REPORT_COLUMNS, *LEVEL_COLUMNS)
LEG_SIGNAL_SUMMARY_COLUMNS = ("snapshot_id", "strike_position", *SIGNAL_SUMMARY_COLUMNS)
DECISION_REPORT_COLUMNS = ("poll_id", "decision", "signal_id", *ORDER_TERMS)
FETCH_DECISION_REPORT_COLUMNS = (
    "poll_id AS fetch_id",
    "decision",
    "signal_fetch_id",
    "strike",
    "side",
    *ORDER_TERMS,
)
