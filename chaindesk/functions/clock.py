"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``unix_micros`` convert their argument through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers use intervals instead and are independent of that zone.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaindesk.functions.columns import ColumnOrName, as_column
from chaindesk.settings import MarketHours

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)

# All real timestamps are after this origin, so truncating an offset from it is equivalent to flooring.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def timestamp_ntz_sql(at: datetime) -> str:
    return f"TIMESTAMP_NTZ '{at.isoformat(sep=' ')}'"


def timestamp_ntz_lit(at: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret the value in the system time zone."""
    return F.expr(timestamp_ntz_sql(at))


def whole_seconds(at: ColumnOrName) -> Column:
    """Return the whole seconds elapsed since ``_ORIGIN``."""
    return (as_column(at) - F.expr(_ORIGIN)).cast("bigint")


def micros(at: ColumnOrName) -> Column:
    """Return the microseconds elapsed since ``_ORIGIN``, for use in window range frames."""
    return (seconds_between(F.expr(_ORIGIN), at) * 1_000_000).cast("bigint")


def event_time(at: ColumnOrName) -> Column:
    """Interpret the timestamp as UTC, since watermarks require a time-zone-aware timestamp."""
    return F.timestamp_seconds(
        seconds_between(timestamp_ntz_lit(datetime(1970, 1, 1)), at)
    )


def descending_time_key(at: ColumnOrName) -> Column:
    """Return a sort key that orders later timestamps first, for ranking inside a struct."""
    return F.expr(_ORIGIN) - as_column(at)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact elapsed seconds, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def period_index(at: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the tumbling window of the given duration that contains the timestamp."""
    to_units, unit = (
        (micros, MICROSECOND) if duration % SECOND else (whole_seconds, SECOND)
    )
    return F.call_function("div", to_units(at), F.lit(duration // unit))


def period_start(at: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the tumbling window of the given duration that contains the timestamp."""
    return F.expr(_ORIGIN) + period_index(at, duration) * interval(duration)


def trade_date(at: ColumnOrName) -> Column:
    """Return the timestamp's calendar date, aliased as ``trade_date``."""
    return as_column(at).cast("date").alias("trade_date")


def time_of_day(at: ColumnOrName) -> Column:
    """Return the interval since midnight, for comparison with ``time_of_day_lit``."""
    at = as_column(at)
    return at - at.cast("date").cast("timestamp_ntz")


def time_of_day_lit(at: time) -> Column:
    """Return a time of day as a literal interval since midnight."""
    return F.expr(f"INTERVAL '{at.isoformat()}' HOUR TO SECOND")


def is_before(at: ColumnOrName, cutoff: time) -> Column:
    """Return true if the time of day is strictly before the cutoff."""
    return time_of_day(at) < time_of_day_lit(cutoff)


def is_market_open(at: ColumnOrName, hours: MarketHours = MarketHours()) -> Column:
    """Return true on weekdays between market open and close, inclusive. Holidays are not accounted for."""
    return (F.weekday(at) < 5) & time_of_day(at).between(
        time_of_day_lit(hours.opens), time_of_day_lit(hours.closes)
    )


def session_cutoffs(
    at: ColumnOrName, hours: MarketHours = MarketHours()
) -> tuple[Column, Column]:
    """Return two flags: whether a response fetched at this time can be stored, and whether it can trigger an order."""
    return is_before(at, hours.closes), is_before(at, hours.entry_cutoff)


def signal_age(created_at: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Count the second boundaries crossed between two timestamps, e.g. 1 from 10:00:00.9 to 10:00:01.1."""
    return (whole_seconds(as_of) - whole_seconds(created_at)).cast("int")


def strict_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for any other format or an invalid date."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def format_log_time(at: ColumnOrName) -> Column:
    """Format the timestamp as dd-MM-yyyy HH:mm:ss, truncating fractional seconds."""
    extractors = (F.dayofmonth, F.month, F.year, F.hour, F.minute, F.second)
    return F.format_string(
        "%02d-%02d-%04d %02d:%02d:%02d", *(extract(at) for extract in extractors)
    )
