"""Test the time-sliced operators against standard window functions and joins."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import micros
from chaindesk.operators import ordered
from chaindesk.operators.asof import asof_join
from chaindesk.operators.sizing import MAX_GROUP_ROWS, is_skewed
from tests.support.comparison import assert_same_rows
from tests.support.naive import group_rows
from tests.support.rows import at, frame, collect_dicts, collect_tuples

EVENTS_SCHEMA = {
    "id": "bigint",
    "key": "string",
    "at": "timestamp_ntz",
    "value": "bigint",
}


def make_events_df(spark, seed, count=400):
    rng = Random(seed)
    timestamps = [
        None,
        *(at(60 * minute) for minute in range(-70, 70, 2)),
        at(600.000001),
        at(-0.000001),
        at(90_000),
    ]
    rows = [
        {"key": rng.choice(["hot", "hot", "cold", None]), "at": rng.choice(timestamps)}
        | {"value": rng.choice([1] * 12 + [2, -3, None])}
        for _ in range(count)
    ]
    return frame(spark, EVENTS_SCHEMA, rows)


@pytest.mark.parametrize(("backward", "exclusive"), [(False, False), (True, True)])
def test_running_aggregates_match_unbounded_window(
    spark, either_plan, backward, exclusive
):
    df = make_events_df(spark, seed=1)
    aggregates = {
        "sum": ordered.total("value"),
        "min": ordered.min_agg("id"),
        "max": ordered.max_agg("id"),
    }
    key_window = Window.partitionBy("key").orderBy(
        *map(F.desc if backward else F.asc, ["at", "id"])
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else 0
    )
    assert_same_rows(
        ordered.running(
            df,
            ["key"],
            ["at", "id"],
            aggregates,
            backward=backward,
            exclusive=exclusive,
        ),
        df.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in aggregates.items()
            }
        ),
    )


def test_trailing_aggregates_match_sliding_window(spark):
    df = make_events_df(spark, seed=2).filter("at IS NOT NULL")
    aggregates = {"sum": ordered.total("value"), "min": ordered.min_agg("id")}
    sliding_window = (
        Window.partitionBy("key").orderBy(micros("at")).rangeBetween(-600_000_000, 0)
    )
    assert_same_rows(
        ordered.with_trailing_aggregates(
            df, ["key"], "at", timedelta(minutes=10), aggregates
        ),
        df.withColumns(
            {
                name: agg.aggregate(agg.value).over(sliding_window)
                for name, agg in aggregates.items()
            }
        ),
    )


def test_runs_are_merged_across_slices(spark, either_plan):
    df = make_events_df(spark, seed=3).dropna()
    expected = []
    for series in group_rows(collect_dicts(df.orderBy("at", "id")), "key").values():
        for _, group in groupby(series, lambda row: row["value"]):
            run = list(group)
            expected.append(
                (
                    min(row["id"] for row in run),
                    len(run),
                    len({row["at"] for row in run}),
                )
            )
    aggregates = {"id": ordered.min_agg("id"), "size": ordered.count_agg()}
    runs = ordered.collapse_runs(
        df, ["key"], ["at", "id"], aggregates, starts_with="value"
    )
    assert collect_tuples(runs, "id", "size", "times") == sorted(expected)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("within", [None, timedelta(0), timedelta(minutes=10)])
def test_asof_join_finds_nearest_row(spark, either_plan, forward, within):
    left = make_events_df(spark, seed=4, count=150)
    right = make_events_df(spark, seed=5, count=60)
    right_rows = collect_dicts(right.dropna(subset=["key", "at"]))

    def find_nearest_id(left_row):
        candidates = [
            right_row
            for right_row in right_rows
            if right_row["key"] == left_row["key"] and left_row["at"]
        ]
        gaps = [
            (
                (right_row["at"] - left_row["at"]) * (1 if forward else -1),
                right_row["id"],
            )
            for right_row in candidates
        ]
        tolerance = timedelta.max if within is None else within
        return min(
            (gap for gap in gaps if timedelta(0) <= gap[0] <= tolerance),
            default=(None, None),
        )[1]

    joined = asof_join(
        left,
        right,
        ["key"],
        "at",
        "at",
        into="match",
        within=within,
        forward=forward,
        ties=["id"],
    )
    matches = joined.selectExpr("id", "match.id AS match_id")
    assert collect_tuples(matches, "id", "match_id") == [
        (row["id"], find_nearest_id(row)) for row in collect_dicts(left.orderBy("id"))
    ]


def test_single_timestamp_skew_is_detected_and_split(spark, configure):
    configure({MAX_GROUP_ROWS: "1000"})
    uniform_df = spark.range(30_000).selectExpr(
        "id", "id % 100 AS key", "TIMESTAMP_NTZ '2025-03-03 10:00:00' AS at"
    )
    skewed_df = uniform_df.withColumn("key", F.expr("if(id < 10000, 0, key)"))
    assert not is_skewed(uniform_df, ["key", "at"])
    assert is_skewed(skewed_df, ["key", "at"])
    slice_sizes = (
        ordered.with_time_slice(skewed_df, ["key"], ["at"])
        .groupBy("key", ordered.SLICE)
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 6000


def test_range_buckets_preserve_order_and_keep_equal_values_together(spark):
    df = frame(
        spark, EVENTS_SCHEMA, [{"value": value} for value in (None, -5, -5, 0, 1, 6)]
    )
    bucketed_df = df.withColumn("part", ordered.range_bucket(df, "value", 3))
    assert [bucket for _, bucket in collect_tuples(bucketed_df, "id", "part")] == [
        0,
        0,
        0,
        1,
        1,
        2,
    ]
