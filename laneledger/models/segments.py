"""Cluster lane-carrier pairs by speed, reliability and cost."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import DAY
from laneledger.functions.delivery import is_late
from laneledger.operators import totals
from laneledger.operators.marts import filter_has_carrier
from laneledger.session import run_concurrently
from laneledger.sources.scratch import materialize

_FEATURES = ("avg_transit_days", "late_share", "avg_shipping_cost")


def lane_carrier_segments(
    lifecycle: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each lane-carrier pair a ``segment`` using k-means on standardised features.

    Pairs are weighted equally regardless of volume. K-means can converge to a poor local optimum,
    so the model with the lowest training cost across ``num_runs`` seeded runs is used.
    """
    features = array_to_vector(F.array(*map(_standardise, _FEATURES)))
    pair_features = _build_pair_features(lifecycle).withColumn("features", features)
    pairs = materialize(pair_features.sortWithinPartitions("lane_id", "carrier_id"))
    num_segments = min(num_segments, pairs.select("features").distinct().count())
    if num_segments < 2:
        return pairs.withColumn("segment", F.lit(0)).drop("features")

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=seed
        )
        return kmeans.fit(pairs)

    models = run_concurrently(pairs.sparkSession, fit, range(num_runs)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(pairs).drop("features")


def _build_pair_features(lifecycle: DataFrame) -> DataFrame:
    def per_shipment(name: str) -> Column:
        return F.col(name).cast("double") / F.col("shipments")

    return (
        filter_has_carrier(lifecycle)
        .groupBy("lane_id", "carrier_id")
        .agg(*totals.row_aggregates(), F.count_if(is_late()).alias("late"))
        .select(
            "lane_id",
            "carrier_id",
            (per_shipment("transit") / DAY).alias("avg_transit_days"),
            per_shipment("late").alias("late_share"),
            # Divide as decimals before casting, so equal mean costs produce identical doubles.
            (F.col("spend") / F.col("shipments"))
            .cast("double")
            .alias("avg_shipping_cost"),
        )
    )


def _standardise(name: str) -> Column:
    """Scale a feature to mean 0 and variance 1 across all pairs; return 0 if it is constant."""
    global_window = Window.partitionBy()
    stddev = F.stddev_pop(name).over(global_window)
    return F.zeroifnull(
        F.try_divide(F.col(name) - F.avg(name).over(global_window), stddev)
    )
