"""Bootstrap confidence intervals for backtested profit by resampling whole days."""

import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.clock import trade_date
from chaindesk.operators.ordered import count_agg, running
from chaindesk.operators.performance import signal_family
from chaindesk.operators.sizing import get_shuffle_partitions
from chaindesk.schemas import TOTAL_POINTS_TYPE
from chaindesk.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def edge_confidence(
    outcomes: DataFrame,
    resamples: int = 2000,
    level: float = 0.95,
    seed: int = 0,
    block_units: int = 4096,
) -> DataFrame:
    """Compute mean points per unit for each signal label, with a bootstrap standard error and percentile interval.

    The sampling unit is one underlying on one day, because its signals share the same price moves and are not
    independent. Each label's units are split into blocks. A block draws its share of every resample and emits only the
    partial sum. Draws are seeded by label and block, so results do not depend on partitioning or task retries.
    """

    def resample_block(block: pa.Table) -> pa.Table:
        label, num_units, block_id = (
            block[name][0].as_py() for name in ("signal_type", "units", "block")
        )
        points = block.sort_by("unit_no")["points"].to_numpy()
        entropy = [seed, zlib.crc32(label.encode())]
        rng = np.random.default_rng([*entropy, block_id, block_id + 1])
        draws = _draws_in_block(block_id, block_units, num_units, resamples, entropy)
        sums = [points[rng.integers(len(points), size=count)].sum() for count in draws]
        return pa.table(
            {
                "signal_type": [label] * resamples,
                "resample": np.arange(resamples),
                "points": sums,
            }
        )

    unit_keys = ["trade_date", "underlying"]
    unit_totals = materialize(
        outcomes.filter("result IS NOT NULL")
        .groupBy(signal_family(), trade_date("created_at"), "underlying")
        .agg(F.sum("points").alias("points"))
    )
    label_stats = unit_totals.groupBy("signal_type").agg(
        F.count("*").alias("units"),
        (F.sum("points").cast("double") / F.count("*")).alias("mean_points"),
    )
    resample_means = (
        running(
            unit_totals,
            ["signal_type"],
            unit_keys,
            {"unit_no": count_agg()},
            slices="trade_date",
        )
        .join(label_stats, "signal_type")
        .withColumns(
            {
                "block": F.expr(f"(unit_no - 1) div {block_units}"),
                "points": F.expr("double(nvl(points, 0))"),
            }
        )
        .repartition(get_shuffle_partitions(outcomes), "signal_type", "block")
        .groupBy("signal_type", "block")
        .applyInArrow(
            resample_block, "signal_type string, resample bigint, points double"
        )
        .groupBy("signal_type", "resample")
        .agg(
            F.sum(F.col("points").cast(TOTAL_POINTS_TYPE))
            .cast("double")
            .alias("points")
        )
        .join(label_stats, "signal_type")
        .withColumn("mean", F.col("points") / F.col("units"))
    )
    # Each label has one mean per resample. Sum them in sorted order to keep the floating-point result deterministic.
    bias, mse = (
        f"aggregate(means, 0D, (sum, m) -> sum + pow(m - mean_points, {n})) / {resamples}"
        for n in (1, 2)
    )
    std_error = f"sqrt(greatest({mse} - pow({bias}, 2), 0))"
    ci_bounds = F.percentile("mean", [(1 - level) / 2, (1 + level) / 2])
    return (
        resample_means.groupBy(*label_stats.columns)
        .agg(
            F.sort_array(F.collect_list("mean")).alias("means"),
            ci_bounds.alias("tails"),
        )
        .selectExpr(
            *label_stats.columns,
            f"{std_error} AS std_error",
            "tails[0] AS low",
            "tails[1] AS high",
        )
    )


def _draws_in_block(
    block_id: int, block_units: int, num_units: int, resamples: int, entropy: list[int]
) -> np.ndarray:
    """Return the number of draws allocated to a block in each resample.

    The block range is bisected repeatedly, with a binomial sample splitting the draws between the halves. All blocks
    in a range use the same seed for that sample, so they agree on one multinomial split without coordination.
    """
    low = 0
    high = -(-num_units // block_units)
    draws = np.full(resamples, num_units)
    while high - low > 1:
        middle = (low + high) // 2
        left_fraction = (
            (middle - low)
            * block_units
            / (min(high * block_units, num_units) - low * block_units)
        )
        left_draws = np.random.default_rng([*entropy, low, high]).binomial(
            draws, left_fraction
        )
        low, high, draws = (
            (low, middle, left_draws)
            if block_id < middle
            else (middle, high, draws - left_draws)
        )
    return draws
