"""Column expressions for option contracts: distance from spot, symbol and tradability."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaindesk.functions.columns import ColumnOrName, null_as_false, all_not_null
from chaindesk.schemas import CONTRACT_KEYS
from chaindesk.settings import TradingBand

CALL = "ce"
PUT = "pe"
STRIKE_STEP = 50

# An IN filter on case variants is pushed down to the Parquet scan and is far cheaper than lowercasing every row.
_SIDE_CASE_VARIANTS = {CALL: ("ce", "CE", "Ce", "cE"), PUT: ("pe", "PE", "Pe", "pE")}


def is_call() -> Column:
    return F.col("side") == CALL


def is_put() -> Column:
    return F.col("side") == PUT


def is_complete() -> Column:
    """Return true if a quote or signal has all contract keys, a timestamp and a valid side (case-insensitive)."""
    return all_not_null(*CONTRACT_KEYS, "created_at") & F.col("side").isin(
        *_SIDE_CASE_VARIANTS[CALL], *_SIDE_CASE_VARIANTS[PUT]
    )


def lower_case_side() -> Column:
    """Normalize ``side`` to lowercase. Assumes the row satisfies ``is_complete``."""
    return F.when(F.col("side").isin(*_SIDE_CASE_VARIANTS[CALL]), CALL).otherwise(PUT)


def has_valid_bid_ask() -> Column:
    """Return true if the bid is positive and does not exceed the ask."""
    return F.expr("top_bid_price > 0 AND top_bid_price <= top_ask_price")


def strike_offset(step: int = STRIKE_STEP) -> Column:
    """Return the strike minus the next multiple of ``step`` strictly above the spot, without truncation."""
    return F.expr(f"strike - (spot - spot % {step} + {step})")


def atm_distance() -> Column:
    """Return the absolute difference between strike and spot, each truncated to an integer."""
    return F.abs(F.col("strike").cast("bigint") - F.col("spot").cast("bigint"))


def contract_symbol() -> Column:
    """The broker's name for a contract, such as ``ABC 06 MAR 4150 CALL``. Any side but a put reads as a call."""
    expiry = F.col("expiry")
    day_and_month = F.format_string(
        " %02d %s ", F.dayofmonth(expiry), F.upper(F.monthname(expiry))
    )
    option_type = F.when(F.lower("side") == PUT, " PUT").otherwise(" CALL")
    strike = F.col("strike").cast("bigint").cast("string")
    return F.when(
        expiry.isNotNull(), F.concat("underlying", day_and_month, strike, option_type)
    )


def normalize_instrument_name(name: ColumnOrName) -> Column:
    """Normalize a symbol for comparison by uppercasing it and trimming trailing spaces."""
    return F.upper(F.rtrim(name))


def in_tradable_band(band: TradingBand = TradingBand()) -> Column:
    """Return true if a signal's strike offset and price are within the trading band."""
    in_price_range = F.col("last_price").between(band.min_price, band.max_price)
    return null_as_false(F.col("strike_offset").isin(*band.offsets) & in_price_range)
