"""Tests that larger inputs increase the task count rather than the task size, without changing results."""

import math
import re

import pytest
from pyspark.sql import functions as F

from chaindesk.operators.sizing import (
    ROWS_PER_TASK,
    estimate_input_rows,
    repartition_by_row_count,
)
from chaindesk.plans.catalog import jobs
from chaindesk.sources.scratch import materialize
from tests.support.comparison import assert_same_rows, run_reference_sql
from tests.support.rows import quote, signal, write_tables

TASK_ROWS = 40


@pytest.fixture(scope="module")
def tasks(spark):
    return 3 * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory, tasks):
    """Write three days of volatile quotes and their signals, sized for `tasks` tasks with or without the signals."""

    def get_offset_seconds(index):
        return 86_400 * (index % 3) + index

    signal_count = 20
    signals = [
        signal(get_offset_seconds(index), strike=index % 7)
        for index in range(signal_count)
    ]
    quotes = [
        quote(
            get_offset_seconds(index),
            38 + index * 7 % 25,
            strike=index % 7,
            oi=1000 + index % 50,
        )
        for index in range(tasks * TASK_ROWS - signal_count)
    ]
    return write_tables(
        tmp_path_factory.mktemp("history"), option_quotes=quotes, stored_signals=signals
    )


@pytest.fixture
def checked_plan(spark, history_dir, configure, capsys):
    """Provide a function that runs a job with small tasks, checks it against reference SQL, and returns its plan."""
    configure(
        {ROWS_PER_TASK: str(TASK_ROWS), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )

    def validate_and_explain(job_name):
        result_df = jobs()[job_name](spark, history_dir)
        result_df.explain()
        result_table = result_df.toArrow()
        assert result_table.num_rows > 0
        assert_same_rows(result_table, run_reference_sql(job_name, history_dir))
        return capsys.readouterr().out

    return validate_and_explain


def get_repartition_counts(plan):
    return [int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]


def test_partition_size_stays_bounded_as_input_grows(spark, configure, tasks):
    configure({ROWS_PER_TASK: "1000"})
    for num_tasks in (tasks, 4 * tasks):
        sizes_df = (
            repartition_by_row_count(spark.range(1000 * num_tasks), ["id"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert sizes_df.agg(F.max("count")).first()[0] < 1200


def test_estimates_row_count_for_many_files(spark):
    df = materialize(spark.range(700, numPartitions=70))
    assert estimate_input_rows(df) == math.inf
    assert estimate_input_rows(df, estimate=True) == 700
