"""Option-chain ingestion, signals, backtests and order decisions on Apache Spark.

A *chain* is identified by underlying and expiry. A *contract* is identified by chain, strike and side (``ce`` for a
call, ``pe`` for a put). A *snapshot* is one feed document, a *quote* is one contract in one snapshot, and a *tick* is a
distinct quote timestamp within a chain. All timestamps are in exchange-local time, without a time zone.
"""

__version__ = "0.1.0"
