"""Performance reports over backtested signals, each with a ``result`` and its profit or loss in ``points``."""

from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import (
    MICROSECOND,
    interval,
    is_before,
    seconds_between,
    trade_date,
)
from chaindesk.functions.contracts import in_tradable_band
from chaindesk.operators.asof import asof_join
from chaindesk.operators.backtest import STOPLOSS, TARGET
from chaindesk.operators.ordered import (
    SLICE,
    max_agg,
    with_range_slice,
    count_agg,
    running,
    total,
)
from chaindesk.schemas import TOTAL_POINTS_TYPE
from chaindesk.settings import TradingBand, Barriers, MarketHours, OrderSettings
from chaindesk.sources.scratch import materialize

ROLLUP_PLACEHOLDER = "*"


def scorecard_aggregates() -> list[Column]:
    """Return the shared scorecard aggregates: signal, target and stop counts, total points and hit rate."""
    target_count_sql = f"count_if(result = '{TARGET}')"
    return [
        F.expr("count(signal_id) AS signals"),
        F.expr(f"{target_count_sql} AS targets"),
        F.expr(f"count_if(result = '{STOPLOSS}') AS stops"),
        F.expr(
            f"CAST(coalesce(sum(points), 0) AS {TOTAL_POINTS_TYPE}) AS total_points"
        ),
        F.expr(f"try_divide({target_count_sql}, count(result)) AS hit_rate"),
    ]


def signal_family() -> Column:
    """Normalize the signal label to upper case for reporting, using UNKNOWN for nulls."""
    return F.coalesce(F.upper("signal_type"), F.lit("UNKNOWN")).alias("signal_type")


def preset_scorecard(outcomes: DataFrame) -> DataFrame:
    """Compute scorecard metrics and mean holding time per preset, underlying and label."""
    holding_time = F.avg(seconds_between("created_at", "exit_at").cast("double")).alias(
        "mean_seconds"
    )
    return outcomes.groupBy("preset", "underlying", signal_family()).agg(
        *scorecard_aggregates(), holding_time
    )


def outcome_cube(outcomes: DataFrame, band: TradingBand = TradingBand()) -> DataFrame:
    """Cube scorecard metrics by underlying, side, hour and band. ``rolled_up`` is a bitmask of omitted dimensions."""
    dimensions = ("underlying", "side", "hour_of_day", "band")
    enriched = outcomes.withColumns(
        {
            "hour_of_day": F.format_string("%02d", F.hour("created_at")),
            "band": F.when(in_tradable_band(band), "IN").otherwise("OUT"),
        }
    )
    cube = enriched.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *scorecard_aggregates()
    )
    return cube.fillna(ROLLUP_PLACEHOLDER, list(dimensions)).select(
        "rolled_up", *(c for c in cube.columns if c != "rolled_up")
    )


def score_deciles(outcomes: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Compute scorecard metrics for equal-sized buckets of signals, assigned by exact rank in ascending score order."""
    order_cols = ["score", "signal_id"]
    scored = with_range_slice(
        outcomes.filter("score IS NOT NULL").select(*order_cols, "result", "points"),
        order_cols,
    )
    decile = F.expr(
        f"int({num_buckets} * (place - 1) div {max(scored.count(), 1)} + 1) AS decile"
    )
    ranked = running(scored, [], order_cols, {"place": count_agg()}, slices=SLICE)
    return ranked.groupBy(decile).agg(
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        *scorecard_aggregates(),
    )


def equity_curve(outcomes: DataFrame) -> DataFrame:
    """Build a single equity curve over all exits, with the drawdown from its peak and the current losing streak."""
    order_cols = ["exit_at", "signal_id"]
    exits = with_range_slice(
        outcomes.filter("result IS NOT NULL").select(*order_cols, "result", "points"),
        order_cols,
    )
    curve = running(
        exits,
        [],
        order_cols,
        {"trade_no": count_agg(), "equity": total("points")},
        slices=SLICE,
    )
    # Reserve one digit of precision so Spark can subtract equity values without reducing the decimal scale.
    curve = curve.withColumn("equity", F.col("equity").cast("decimal(37,8)"))
    running_max_aggs = {
        "peak": max_agg("equity"),
        "last_win": max_agg(F.when(F.col("result") == TARGET, F.col("trade_no"))),
    }
    return running(curve, [], order_cols, running_max_aggs, slices=SLICE).selectExpr(
        "signal_id",
        "trade_no",
        "exit_at",
        "points",
        f"CAST(equity AS {TOTAL_POINTS_TYPE}) AS equity",
        "greatest(peak, 0) - equity AS drawdown",
        "trade_no - coalesce(last_win, 0) AS losing_streak",
    )


def walk_forward(grid: DataFrame, default_barriers: Barriers = Barriers()) -> DataFrame:
    """For each date, select the most profitable stop and target over all prior dates and evaluate them on that date."""
    barrier_cols = ("stop_points", "target_points")
    daily_metrics = grid.groupBy(trade_date("created_at"), *barrier_cols).agg(
        *scorecard_aggregates()
    )
    prior_dates_window = (
        Window.partitionBy(*barrier_cols)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    date_window = Window.partitionBy("trade_date")
    is_default = (F.col("stop_points") == default_barriers.stop) & (
        F.col("target_points") == default_barriers.target
    )
    return (
        daily_metrics.withColumn(
            "past_points", F.sum("total_points").over(prior_dates_window)
        )
        .filter("past_points IS NOT NULL")
        .withColumn(
            "default_points",
            F.max(F.when(is_default, F.col("total_points"))).over(date_window),
        )
        .withColumn(
            "choice",
            F.row_number().over(
                date_window.orderBy(F.desc("past_points"), *barrier_cols)
            ),
        )
        .filter("choice = 1")
        .selectExpr(
            "trade_date",
            *barrier_cols,
            "past_points",
            "signals",
            "total_points AS day_points",
            "default_points",
        )
    )


def filter_orderable(
    signals: DataFrame,
    band: TradingBand = TradingBand(),
    cutoff: time = MarketHours.entry_cutoff,
) -> DataFrame:
    """Return the signals in the tradable band that were created before the entry cutoff."""
    return signals.filter(in_tradable_band(band) & is_before("created_at", cutoff))


def non_overlapping_trades(
    outcomes: DataFrame, max_trades: int = OrderSettings.max_prior_trades + 1
) -> DataFrame:
    """Select each day's trades, allowing one open position per underlying, up to the daily cap.

    Each signal links to the first signal after its exit. Following the links from a day's first signal gives its trades.
    Each self-join doubles the path length (pointer jumping), so sixteen trades take four joins and no per-day loop.
    """
    day_keys = ["underlying", "trade_date"]
    rank_window = Window.partitionBy("created_at", "underlying").orderBy(
        F.desc_nulls_last("score"), "signal_id"
    )
    candidates = materialize(
        outcomes.withColumn("choice", F.row_number().over(rank_window))
        .filter("choice = 1")
        .select(
            "underlying",
            trade_date("created_at"),
            "signal_id",
            "created_at",
            "result",
            "exit_at",
            "points",
        )
    )
    entries = candidates.select(*day_keys, "created_at", "signal_id")
    after_exit = F.col("exit_at") + interval(MICROSECOND)
    links = asof_join(
        candidates.filter("exit_at IS NOT NULL"),
        entries,
        day_keys,
        after_exit,
        "created_at",
        into="next",
        forward=True,
    )
    paths = materialize(
        links.filter("next IS NOT NULL").selectExpr(
            "signal_id", "array(next.signal_id) AS onward"
        )
    )

    path_length = 1
    while path_length < max_trades - 1:
        suffixes = paths.selectExpr("signal_id AS reached", "onward AS further")
        extended_paths = paths.join(
            suffixes, F.expr("element_at(onward, -1) = reached"), "left"
        )
        paths = extended_paths.selectExpr(
            "signal_id", "concat(onward, coalesce(further, array())) AS onward"
        )
        path_length *= 2

    selected_ids_sql = (
        f"slice(concat(array(signal_id), coalesce(onward, array())), 1, {max_trades})"
    )
    return (
        entries.groupBy(*day_keys)
        .agg(F.min_by("signal_id", "created_at").alias("signal_id"))
        .join(paths, "signal_id", "left")
        .selectExpr(f"posexplode({selected_ids_sql}) AS (place, signal_id)")
        .join(candidates, "signal_id")
        .selectExpr(
            *day_keys,
            "place + 1 AS trade_no",
            "signal_id",
            "created_at",
            "result",
            "exit_at",
            "points",
        )
    )
