"""Logistic regression for the probability that a signal reaches its target before its stop."""

from collections.abc import Collection
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.clock import trade_date
from chaindesk.operators.asof import asof_join
from chaindesk.operators.ordered import running, total
from chaindesk.schemas import CONTRACT_KEYS, QUOTE_ORDER
from chaindesk.settings import LOOKBACK
from chaindesk.sources.scratch import materialize

TRAIN, TEST = "train", "test"

# All features are available when the signal is created. Missing values are imputed with zero.
FEATURES = {
    "strength": "asinh(score)",
    "price_level": "asinh(last_price)",
    "is_put": "int(side = 'pe')",
    "is_strong": "int(signal_type ILIKE '%STRONG%')",
    "is_breakout": "int(signal_type ILIKE '%BREAKOUT%')",
    "out_of_the_money": "asinh(strike_offset / if(side = 'pe', -50, 50))",
    "hour_of_day": "hour(created_at) + minute(created_at) / 60",
    "days_left": "asinh(datediff(expiry, date(created_at)))",
    "volatility": "asinh(quote.iv)",
    "sensitivity": "least(abs(coalesce(quote.delta, 0)), 1)",
    "premium_over_book": "asinh(last_price - (quote.top_ask_price + quote.top_bid_price) / 2)",
}
BASELINE_FEATURES = ["strength"]


def training_examples(outcomes: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build the features and ``label`` for every backtested signal that has a result."""
    quote_data = quotes.select(
        *CONTRACT_KEYS, *QUOTE_ORDER, "iv", "delta", "top_ask_price", "top_bid_price"
    )
    resolved = materialize(outcomes.filter("result IS NOT NULL"))
    id_desc = F.bitwise_not("quote_id")
    joined = asof_join(
        resolved,
        quote_data,
        CONTRACT_KEYS,
        "created_at",
        "created_at",
        into="quote",
        within=LOOKBACK,
        ties=[id_desc],
    )
    features = (
        F.expr(f"coalesce(double({formula}), 0) AS {name}")
        for name, formula in FEATURES.items()
    )
    label = F.expr("int(result = 'TARGET') AS label")
    return joined.select(
        "signal_id", "underlying", trade_date("created_at"), label, *features
    )


def with_split(examples: DataFrame) -> DataFrame:
    """Add a ``split`` column that holds out the last third of the dates as the test set."""
    return examples.withColumn(
        "split", F.when(_is_holdout_date(examples), TEST).otherwise(TRAIN)
    )


def fit_outcome_model(train: DataFrame) -> LogisticRegressionModel:
    """Fit on all features if they significantly beat the score-only baseline; otherwise fit the baseline.

    The latest training dates serve as the validation set for this comparison.
    """
    is_validation = _is_holdout_date(train)
    use_all_features = _beats_baseline(
        train.filter(~is_validation), train.filter(is_validation)
    )
    return _fit(train, FEATURES if use_all_features else BASELINE_FEATURES)


def with_probability(
    examples: DataFrame, model: LogisticRegressionModel, output_col: str = "probability"
) -> DataFrame:
    """Add the predicted probability, rounded to nine decimals to mask summation-order noise in the distributed fit."""
    probability = F.round(vector_to_array(F.col("class_probabilities"))[1], 9)
    return model.transform(_with_feature_vector(examples)).select(
        *examples.columns, probability.alias(output_col)
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute log loss and exact ROC AUC per split. The AUC is null unless both classes are present."""
    by_probability = scored.groupBy("split", "probability").agg(
        F.sum("label").alias("hits"),
        F.sum(1 - F.col("label")).alias("misses"),
        F.sum(_log_loss("probability")).alias("loss"),
    )
    bucket = F.floor(F.col("probability") * 1000)
    cumulative = running(
        by_probability,
        ["split"],
        ["probability"],
        {"misses_up_to": total("misses")},
        slices=bucket,
    )
    return cumulative.groupBy("split").agg(
        F.expr("sum(hits + misses) AS signals"),
        F.expr("sum(loss) / sum(hits + misses) AS log_loss"),
        F.expr(
            "try_divide(sum(hits * (misses_up_to - misses / 2)), double(sum(hits)) * sum(misses)) AS roc_area"
        ),
    )


def _is_holdout_date(examples: DataFrame) -> Column:
    dates = sorted(
        row.trade_date for row in examples.select("trade_date").distinct().collect()
    )
    holdout_dates = dates[len(dates) - len(dates) // 3 :]
    return (
        F.col("trade_date") >= holdout_dates[0]
        if holdout_dates
        else F.col("trade_date") > date.max
    )


def _with_feature_vector(
    examples: DataFrame, features: Collection[str] = FEATURES
) -> DataFrame:
    """Add the ``features`` vector. Excluded features are zeroed and get no weight, so all models share one layout."""
    values = ", ".join(name if name in features else "0D" for name in FEATURES)
    return examples.withColumn("features", array_to_vector(F.expr(f"array({values})")))


def _fit(examples: DataFrame, features: Collection[str]) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        regParam=0.01, tol=1e-5, probabilityCol="class_probabilities"
    )
    return estimator.fit(_with_feature_vector(examples, features))


def _beats_baseline(
    train: DataFrame, validation: DataFrame, standard_errors: float = 2.0
) -> bool:
    """Check whether the full model has significantly lower validation log loss than the baseline.

    Signals for the same underlying and day are correlated, so the standard error is computed across those groups.
    """
    scored = with_probability(validation, _fit(train, BASELINE_FEATURES), "baseline")
    scored = with_probability(scored, _fit(train, FEATURES), "richer")
    gain = _log_loss("baseline") - _log_loss("richer")
    gains = scored.groupBy("underlying", "trade_date").agg(F.sum(gain).alias("gain"))
    is_significant = F.avg("gain") > standard_errors * F.stddev("gain") / F.sqrt(
        F.nullif(F.count("*"), F.lit(0))
    )
    return bool(gains.agg(is_significant).first()[0])


def _log_loss(probability_col: str) -> Column:
    return F.expr(
        f"-ln(greatest(if(label = 1, {probability_col}, 1 - {probability_col}), 1e-15))"
    )
