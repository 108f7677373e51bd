"""Detect bad prints: traded prices not explained by moves in the spot or neighbouring strikes.

A linear model predicts the price move, and a table of typical errors gives the expected size of the residual.
Scoring uses only a quote's own snapshot and earlier ones, so it can be filtered out before a strategy acts on it.
"""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import interval, seconds_between
from chaindesk.operators.backtest import label_signals
from chaindesk.operators.ordered import HOME_SLICE, SLICE, OverlappingSlices
from chaindesk.operators.quotes import get_tick_quotes
from chaindesk.schemas import CONTRACT_KEYS, TICK_KEYS
from chaindesk.settings import LOOKBACK, POLL_INTERVAL

MOVE_FEATURES = ("delta_move", "gamma_move", "neighbour_move")
# Weights implied by option pricing theory. The model fits corrections to them.
THEORETICAL_WEIGHTS = [1.0, 1.0, 0.0]

_TYPICAL_MOVE = 0.01
_PRICE_BANDS = 16
_MIN_ERROR = 0.002


def price_moves(quotes: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Compute the price ``move`` from a ``base`` price, and its explanatory features, per contract and tick.

    The base is whichever of the last two positive prices gives the smaller residual, so the reversion after a bad
    print is not flagged as well. Moves are scaled by the base plus one point, which keeps a single price step on a
    nearly worthless option from looking large.
    """
    measures = ("last_price", "spot", "delta", "gamma")
    prints = get_tick_quotes(quotes, *measures).selectExpr(
        *CONTRACT_KEYS, "tick_at", *(f"double({m}) AS {m}" for m in measures)
    )
    history_window = (
        Window.partitionBy(SLICE, *CONTRACT_KEYS)
        .orderBy("tick_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def last_with_positive_price(value: Column) -> Column:
        return F.last(F.when(F.col("last_price") > 0, value), ignorenulls=True).over(
            history_window
        )

    def abs_residual(base_col: str) -> Column:
        move, delta_move, gamma_move = _move_components_since(base_col).values()
        is_recent = F.col("tick_at") - F.col(f"{base_col}.tick_at") <= interval(
            lookback
        )
        return F.when(is_recent, F.abs(move - delta_move - gamma_move))

    contract_moves = (
        OverlappingSlices(before=lookback)
        .cut(prints, "tick_at")
        .withColumn(
            "one_back", last_with_positive_price(F.struct("tick_at", *measures))
        )
        .withColumn("two_back", last_with_positive_price(F.col("one_back")))
        .withColumns(
            {
                "misfit": abs_residual("one_back"),
                "older_misfit": abs_residual("two_back"),
            }
        )
        .filter(f"{HOME_SLICE} AND misfit IS NOT NULL")
        .withColumn("earlier", F.expr("if(older_misfit < misfit, two_back, one_back)"))
        .withColumns(
            {
                "age": seconds_between("earlier.tick_at", "tick_at"),
                **_move_components_since("earlier"),
            }
        )
        .selectExpr(
            *CONTRACT_KEYS,
            "tick_at",
            "earlier.last_price AS base",
            f"greatest(double(age) / {POLL_INTERVAL.total_seconds()}, 1) AS polls",
            "move",
            "delta_move",
            "gamma_move",
            "move - delta_move - gamma_move AS unexplained",
        )
    )
    # The median of both neighbours' residuals and zero keeps only their shared move, so one bad print cannot propagate.
    strike_window = Window.partitionBy(*TICK_KEYS, "side").orderBy("strike")
    below = F.lag("unexplained", 1, 0.0).over(strike_window)
    above = F.lead("unexplained", 1, 0.0).over(strike_window)
    median = F.greatest(
        F.least(below, above), F.least(F.greatest(below, above), F.lit(0.0))
    )
    return contract_moves.withColumn("neighbour_move", median)


def _move_components_since(base_col: str) -> dict[str, Column]:
    """Return the price move since the quote in the struct column ``base_col``, with its delta and gamma components."""
    spot_change = f"(spot - {base_col}.spot)"
    scale = f"({base_col}.last_price + 1)"
    return {
        "move": F.expr(f"(last_price - {base_col}.last_price) / {scale}"),
        "delta_move": F.expr(
            f"coalesce({base_col}.delta, delta) * {spot_change} / {scale}"
        ),
        "gamma_move": F.expr(
            f"coalesce({base_col}.gamma, 0) * pow({spot_change}, 2) / (2 * {scale})"
        ),
    }


@dataclass(frozen=True)
class PrintModel:
    """A linear model of price moves, with one weight per feature and the 90th percentile error per price band."""

    weights: list[float]
    typical_errors: list[float]

    def expected_move(self) -> Column:
        return sum(
            weight * F.col(feature)
            for feature, weight in zip(MOVE_FEATURES, self.weights, strict=True)
        )

    def flag(
        self, quotes: DataFrame, moves: DataFrame, tolerance: float = 8.0
    ) -> DataFrame:
        """Add ``expected_price``, ``surprise`` (absolute error divided by typical error) and ``is_bad`` to every quote.

        Non-positive prices are always flagged. Other quotes with no recent base price are treated as valid.
        """
        scale = F.col("base") + 1
        predictions = moves.select(
            *CONTRACT_KEYS,
            F.col("tick_at").alias("created_at"),
            (F.col("base") + self.expected_move() * scale).alias("expected_price"),
            (F.lit(self.typical_errors)[_price_band()] * F.sqrt("polls") * scale).alias(
                "typical_error"
            ),
        )
        anomaly_score = F.round(
            F.abs(F.col("last_price") - F.col("expected_price"))
            / F.col("typical_error"),
            4,
        )
        is_bad = F.expr(f"coalesce(last_price <= 0 OR surprise > {tolerance}, false)")
        return (
            quotes.join(predictions, [*CONTRACT_KEYS, "created_at"], "left")
            .withColumns(
                {
                    "surprise": anomaly_score,
                    "expected_price": F.round("expected_price", 4),
                }
            )
            .select(
                *quotes.columns, "expected_price", "surprise", is_bad.alias("is_bad")
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, numPartitions=1).select(
            *(F.lit(value).alias(name) for name, value in vars(self).items())
        )

    @staticmethod
    def from_frame(df: DataFrame) -> "PrintModel":
        return PrintModel(**df.first().asDict())


def fit_print_model(
    moves: DataFrame, max_residual: float = 0.1, prior_count: float = 50
) -> PrintModel:
    """Fit a ``PrintModel`` on the output of ``price_moves``, using the same method for any sample size.

    Args:
        max_residual: moves that deviate from theory by more are treated as bad prints and excluded from the regression.
        prior_count: strength of the prior, as a pseudo-count of typical moves. It sets both the ridge penalty that
            shrinks the weights towards theory and the shrinkage of each price band's error towards the overall error.
    """
    products = (
        F.sum(F.col(row) * F.col(column))
        for row in MOVE_FEATURES
        for column in (*MOVE_FEATURES, "unexplained")
    )
    sums = moves.filter(F.abs("unexplained") <= max_residual).agg(*products).first()
    moments = np.reshape([value or 0.0 for value in sums], (len(MOVE_FEATURES), -1))
    penalty = prior_count * _TYPICAL_MOVE**2 * np.eye(len(MOVE_FEATURES))
    corrections = np.linalg.solve(moments[:, :-1] + penalty, moments[:, -1])
    weights = np.round(THEORETICAL_WEIGHTS + corrections, 6).tolist()

    # Cap errors at 100% and round up to whole basis points so that an exact percentile is cheap to compute.
    error = F.abs(F.col("move") - PrintModel(weights, []).expected_move()) / F.sqrt(
        "polls"
    )
    basis_points = F.ceil(F.least(error, F.lit(1.0)) * 10_000)
    bands = moves.rollup(_price_band().alias("band")).agg(
        F.count("*"), F.percentile(basis_points, 0.9) / 10_000
    )
    error_stats = {band: (count, p90) for band, count, p90 in bands.collect()}
    _, overall_p90 = error_stats.get(None, (0, 0.0))
    band_stats = (error_stats.get(band, (0, 0.0)) for band in range(_PRICE_BANDS))
    smoothed_errors = (
        (count * p90 + prior_count * overall_p90) / (count + prior_count)
        for count, p90 in band_stats
    )
    return PrintModel(
        weights, [max(band_error, _MIN_ERROR) for band_error in smoothed_errors]
    )


def backtest_impact(signals: DataFrame, flagged_quotes: DataFrame) -> DataFrame:
    """Return signals whose entry or exit quote ``is_bad``, with their outcomes before and after dropping bad quotes."""
    raw_outcomes = label_signals(signals, flagged_quotes)
    clean_outcomes = label_signals(
        signals, flagged_quotes.filter("NOT is_bad")
    ).selectExpr(
        "signal_id",
        *(f"{name} AS clean_{name}" for name in ("exit_quote_id", "result", "points")),
    )
    return (
        raw_outcomes.join(clean_outcomes, "signal_id")
        .join(
            flagged_quotes.filter("is_bad").select("quote_id", "is_bad"),
            "quote_id",
            "left",
        )
        .selectExpr(
            "signal_id",
            "is_bad IS NOT NULL AS bad_entry",
            "exit_quote_id IS DISTINCT FROM clean_exit_quote_id AS bad_exit",
            "result",
            "points",
            "clean_result",
            "clean_points",
        )
        .filter("bad_entry OR bad_exit")
    )


def _price_band() -> Column:
    """Bucket the base price into bands on a log2 scale."""
    return F.least(F.floor(F.log2(F.col("base") + 1)), F.lit(_PRICE_BANDS - 1)).cast(
        "int"
    )
