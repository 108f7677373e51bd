"""Jobs that train, save and apply the models."""

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaindesk.models import bad_prints, bootstrap, outcomes, regimes
from chaindesk.plans.inputs import (
    read_complete_quotes,
    load_signal_outcomes,
    read_testable_signals,
)
from chaindesk.schemas import CONTRACT_KEYS
from chaindesk.sources.folders import unique_name
from chaindesk.sources.scratch import materialize
from chaindesk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def edge_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of each signal label's backtested profit by bootstrapping whole days."""
    return bootstrap.edge_confidence(load_signal_outcomes(spark, data_dir))


def signal_outcome_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on earlier days to predict the probability that a signal hits its target first, then score all days.

    Writes each split's log loss and ROC AUC to ``outcome_metrics``, along with the saved model's path.
    """
    warehouse = Warehouse(spark, out_dir)
    quotes = read_complete_quotes(spark, data_dir)
    examples = outcomes.with_split(
        materialize(
            outcomes.training_examples(load_signal_outcomes(spark, data_dir), quotes)
        )
    )
    if examples.isEmpty():
        return examples.select(
            "signal_id",
            "split",
            "label",
            F.lit(None).cast("double").alias("probability"),
        )

    model_path = (warehouse.outcome_models / unique_name("model")).path
    outcomes.fit_outcome_model(examples.filter(F.col("split") == outcomes.TRAIN)).save(
        model_path
    )
    predictions = outcomes.with_probability(
        examples, LogisticRegressionModel.load(model_path)
    )
    warehouse.outcome_metrics.replace(
        outcomes.evaluate(predictions).withColumn("model_path", F.lit(model_path))
    )
    for metrics in warehouse.outcome_metrics.read().collect():
        log.info(
            "%s: log loss %s, ROC area %s",
            metrics.split,
            metrics.log_loss,
            metrics.roc_area,
        )
    return predictions.select("signal_id", "split", "label", "probability")


def chain_regime_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster chain snapshots into four market regimes, and save the scaling parameters and centroids."""
    model_table = Warehouse(spark, out_dir).regime_model
    features = materialize(
        regimes.regime_features(read_complete_quotes(spark, data_dir))
    )
    model_table.replace(regimes.fit_regimes(features).to_frame(spark))
    return regimes.RegimeModel.from_frame(model_table.read()).assign(features)


def bad_quote_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit price moves against moves in the spot and neighbouring prices, save the model, and flag bad prints."""
    model_table = Warehouse(spark, out_dir).print_model
    quotes = read_complete_quotes(spark, data_dir)
    moves = materialize(bad_prints.price_moves(quotes))
    model_table.replace(bad_prints.fit_print_model(moves).to_frame(spark))
    prints = quotes.select("quote_id", *CONTRACT_KEYS, "created_at", "last_price")
    return bad_prints.PrintModel.from_frame(model_table.read()).flag(prints, moves)


def bad_print_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find stored signals triggered or closed by a bad print, and rerun their backtest with bad prints excluded."""
    flagged_quotes = materialize(
        bad_quote_model(spark, data_dir, out_dir).drop("expected_price", "surprise")
    )
    return bad_prints.backtest_impact(
        read_testable_signals(spark, data_dir), flagged_quotes
    )
