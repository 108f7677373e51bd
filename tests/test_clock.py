"""Tests for trading session boundaries and timestamp arithmetic."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from chaindesk.functions import clock
from tests.support.rows import frame


def evaluate(spark, data_type, values, expression):
    df = frame(
        spark, {"id": "bigint", "x": data_type}, [{"x": value} for value in values]
    )
    return [row[0] for row in df.orderBy("id").select(expression).collect()]


def monday(time_of_day):
    return datetime.fromisoformat(f"2025-03-03 {time_of_day}")


def test_market_hours_include_both_bounds_and_exclude_weekends(spark):
    weekday_times = map(
        monday, ["09:14:59.999999", "09:15:00", "15:30:00", "15:30:00.000001"]
    )
    times = [*weekday_times, datetime(2025, 3, 8, 10), None]
    assert evaluate(spark, "timestamp_ntz", times, clock.is_market_open("x")) == [
        False,
        True,
        True,
        False,
        False,
        None,
    ]


def test_session_cutoffs_are_exclusive(spark):
    times = map(monday, ["14:29:59.999999", "14:30:00", "15:30:00"])
    flags = evaluate(
        spark, "timestamp_ntz", times, F.array(*clock.session_cutoffs("x"))
    )
    assert flags == [[True, True], [True, False], [False, False]]


def test_signal_age_counts_second_boundaries(spark):
    age = clock.signal_age(clock.timestamp_ntz_lit(monday("10:00:00.9")), "x")
    assert evaluate(
        spark,
        "timestamp_ntz",
        map(monday, ["10:00:00.95", "10:00:01.1", "10:01:00"]),
        age,
    ) == [0, 1, 60]


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    dst_gap_times = [datetime(2025, 3, 9, 2, 32, 59, 999999)]
    assert evaluate(
        spark, "timestamp_ntz", dst_gap_times, clock.format_log_time("x")
    ) == ["09-03-2025 02:32:59"]
    bar_start = clock.period_start("x", timedelta(minutes=5))
    assert evaluate(spark, "timestamp_ntz", dst_gap_times, bar_start) == [
        datetime(2025, 3, 9, 2, 30)
    ]


def test_periods_before_1970_are_floored(spark):
    minute_start = clock.period_start("x", clock.MINUTE)
    starts = evaluate(
        spark, "timestamp_ntz", [datetime(1969, 12, 31, 23, 59, 30)], minute_start
    )
    assert starts == [datetime(1969, 12, 31, 23, 59)]


def test_strict_date_parses_only_valid_dates_in_exact_format(spark):
    date_strings = [
        "2024-02-29",
        "2025-02-29",
        "2025-3-6",
        "2025-03-06\n",
        "2025-03-06T10",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate(spark, "string", date_strings, clock.strict_date(F.col("x"))) == [
        date(2024, 2, 29),
        *[None] * 7,
    ]
