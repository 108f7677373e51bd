"""Market regimes: clusters of chain snapshots with similar volatility, skew and positioning."""

import math
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaindesk.functions.columns import all_not_null
from chaindesk.functions.contracts import CALL, PUT
from chaindesk.operators.market import side_total
from chaindesk.operators.quotes import get_tick_quotes
from chaindesk.operators.volatility import nearest_to_delta, with_straddles
from chaindesk.schemas import TICK_KEYS

FEATURES = ("atm_iv", "skew", "log_oi_ratio")


def regime_features(quotes: DataFrame) -> DataFrame:
    """Compute at-the-money volatility, skew and the log put/call open interest ratio per chain and tick."""
    skew = nearest_to_delta(PUT)["iv"] - nearest_to_delta(CALL)["iv"]
    return (
        with_straddles(
            get_tick_quotes(quotes, "last_price", "iv", "spot", "delta", "oi")
        )
        .groupBy(*TICK_KEYS)
        .agg(
            F.min("straddle")["atm_iv"].alias("atm_iv"),
            skew.cast("double").alias("skew"),
            F.ln(F.try_divide(side_total(PUT, "oi"), side_total(CALL, "oi"))).alias(
                "log_oi_ratio"
            ),
        )
        .filter(all_not_null(*FEATURES))
    )


@dataclass(frozen=True)
class RegimeModel:
    """Feature means and standard deviations, and standardised cluster centres in ascending order of mean ``atm_iv``."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def scaled(self) -> list[Column]:
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                FEATURES, self.means, self.deviations, strict=True
            )
        ]

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``regime``, the 1-based index of the nearest cluster centre."""
        point = self.scaled()
        sq_distances = (
            sum(F.pow(x - c, 2) for x, c in zip(point, centre, strict=True))
            for centre in self.centres
        )
        distances = F.array(*sq_distances).cast("array<double>")
        return features.withColumn(
            "regime", F.array_position(distances, F.array_min(distances)).cast("int")
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        dtypes = {
            "means": "array<double>",
            "deviations": "array<double>",
            "centres": "array<array<double>>",
        }
        columns = (
            F.lit(getattr(self, name)).cast(dtype).alias(name)
            for name, dtype in dtypes.items()
        )
        return spark.range(1, numPartitions=1).select(*columns)

    @staticmethod
    def from_frame(model_df: DataFrame) -> "RegimeModel":
        return RegimeModel(**model_df.first().asDict())


def fit_regimes(
    features: DataFrame, num_regimes: int = 4, num_runs: int = 3, seed: int = 0
) -> RegimeModel:
    """Fit k-means on the standardised features ``num_runs`` times and return the lowest-cost model.

    Points are repartitioned and sorted by key first, so that initialisation does not depend on the storage layout.
    The model has fewer than ``num_regimes`` regimes if there are too few distinct points.
    """
    count, means, stddevs = features.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    if count == 0:
        return RegimeModel([0.0] * len(FEATURES), [0.0] * len(FEATURES), [])

    scaler = RegimeModel(means, stddevs, centres=[])
    # Every iteration is a Spark job, so grow partition count and size at the same rate: 10 partitions at 400,000 points.
    num_partitions = math.isqrt(count // 4000) or 1
    partitioned = features.repartition(num_partitions, *TICK_KEYS).sortWithinPartitions(
        *TICK_KEYS
    )
    points = partitioned.select(
        array_to_vector(F.array(*scaler.scaled())).alias("features")
    ).persist()
    try:
        kmeans = KMeans(k=num_regimes, initSteps=num_regimes - 1, maxIter=100, tol=5e-3)
        models = [kmeans.setSeed(seed + run).fit(points) for run in range(num_runs)]
    finally:
        points.unpersist()
    centres = [
        centre.tolist()
        for centre in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]

    mean_ivs = (
        replace(scaler, centres=centres)
        .assign(features)
        .groupBy("regime")
        .agg(F.avg("atm_iv").alias("level"))
    )
    centres_by_iv = sorted(
        (row.level, centres[row.regime - 1]) for row in mean_ivs.collect()
    )
    return replace(scaler, centres=[centre for _, centre in centres_by_iv])
